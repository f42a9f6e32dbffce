"""The census income study: model features, rebalancing, classifiers and their scores.

Model features: cleaned rows, label-encoded categoricals, the seeded hash split,
and the 14 features standardised with the training rows' mean and population
deviation (a constant feature is only centred).  The table is written once per
job and every model reads the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as fx
from tessera.operators import models as md
from tessera.operators.metrics import binary_metrics as score_binary
from tessera.operators.neighbors import knn, vector_of
from tessera.operators.sampling import near_miss, smote
from tessera.plans.census import FEATURES, cleaned, encoded, hash_split
from tessera.session import materialize


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(person_id, split, features array<double>, label)`` written once under the checkpoint folder."""
    enc = hash_split(encoded(cleaned(spark, data_dir)))
    train = enc.filter(F.col("split") == "train")
    scaled = fx.apply_scaler(enc, fx.fit_standard(train, FEATURES), FEATURES)
    table = scaled.select("person_id", "split", vector_of(FEATURES).alias("features"),
                          F.col("income_label").alias("label"))
    return materialize(table, spark, "census_features")


def _split(spark, data_dir):
    feats = model_features(spark, data_dir)
    return feats.filter(F.col("split") == "train"), feats.filter(F.col("split") == "test")


def knn_predict(train: DataFrame, test: DataFrame, k: int = 17) -> DataFrame:
    nb = knn(test, train, k, query_id="person_id", point_id="person_id")
    labels = train.select(F.col("person_id").alias("point_id"), "label")
    votes = md.knn_vote(nb, labels)
    return votes.join(test.select(F.col("person_id").alias("query_id"), F.col("label").alias("actual")), "query_id").select(
        F.col("query_id").alias("person_id"), F.col("predicted").cast("int"), F.col("actual").cast("int"))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted vote of the 17 nearest training persons."""
    return knn_predict(*_split(spark, data_dir), k=17)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, positive-class F1 and accuracy of the nearest-neighbour predictions."""
    return score_binary(knn_classify(spark, data_dir))


def logistic_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression, C = 1."""
    return md.logistic(*_split(spark, data_dir), C=1.0)


def discriminant_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear discriminant analysis."""
    return md.lda_classify(*_split(spark, data_dir))


def gaussian_nb_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes."""
    return md.gaussian_nb(*_split(spark, data_dir))


def ridge_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign of a ridge regression on -1/+1 labels, alpha = 1."""
    return md.ridge_classify(*_split(spark, data_dir), alpha=1.0)


def boosted_trees_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosted trees of depth 3, rate 0.1."""
    return md.boosted_trees(*_split(spark, data_dir))


def random_forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 bootstrap trees over sqrt(14) features per split."""
    return md.random_forest(*_split(spark, data_dir), trees=100)


def bagged_trees_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 bootstrap trees over all features."""
    return md.bagged_trees(*_split(spark, data_dir), trees=10)


def kernel_svm_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM over 500 random Fourier features of the RBF kernel (gamma = 1/14)."""
    return md.kernel_svm(*_split(spark, data_dir), dims=500, seed=42)


def logistic_c_sweep(spark: SparkSession, data_dir: str, cs=(0.001, 0.01, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Hold-out positive-class F1 of logistic regression per C; the best C flagged."""
    train, test = _split(spark, data_dir)
    rows = []
    for c in cs:
        f1 = score_binary(md.logistic(train, test, C=c)).first()["f1"]
        rows.append((float(c), float(f1)))
    best = max(rows, key=lambda r: (r[1], -r[0]))[0]
    return spark.createDataFrame([(c, f, c == best) for c, f in rows], "c double, f1 double, best boolean")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows until the classes are equal."""
    train, _ = _split(spark, data_dir)
    return smote(train.select("person_id", "features", "label"), k=5, seed=0)


def near_miss_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority rows closest on average to their 3 nearest minority rows."""
    return near_miss(_split(spark, data_dir)[0], version=1, k=3)


def near_miss_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority rows closest on average to their 3 farthest minority rows."""
    return near_miss(_split(spark, data_dir)[0], version=2, k=3)


def near_miss_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most distant majority rows from the shortlist of each minority row's 3 nearest."""
    return near_miss(_split(spark, data_dir)[0], version=3, k=3, m=3)


MODELS = {
    "logistic": lambda tr, te: md.logistic(tr, te, C=1.0),
    "discriminant": md.lda_classify,
    "gaussian_nb": md.gaussian_nb,
    "ridge": md.ridge_classify,
    "boosted_trees": md.boosted_trees,
    "random_forest": lambda tr, te: md.random_forest(tr, te, trees=100),
    "kernel_svm": md.kernel_svm,
    "knn": lambda tr, te: knn_predict(tr, te, k=17),
    "bagged_trees": lambda tr, te: md.bagged_trees(tr, te, trees=10),
}


def census_model_comparison(spark: SparkSession, data_dir: str, models=None, balances=None) -> DataFrame:
    """F1 and accuracy of every model under every rebalancing of the training rows.

    Each balanced training set is written once and shared by all models; the
    score table is written as a table and read back.
    """
    spark_models = models or MODELS
    train, test = _split(spark, data_dir)
    balancers = {
        "none": lambda t: t,
        "smote": lambda t: smote(t, k=5, seed=0).select(F.col("person_id"), "features", "label"),
        "near_miss_1": lambda t: t.join(near_miss(t, 1), ["person_id", "label"], "left_semi"),
        "near_miss_2": lambda t: t.join(near_miss(t, 2), ["person_id", "label"], "left_semi"),
        "near_miss_3": lambda t: t.join(near_miss(t, 3), ["person_id", "label"], "left_semi"),
    }
    rows = []
    for bal in balances or list(balancers):
        balanced = balancers[bal](train.select("person_id", "features", "label"))
        if bal == "smote":
            # synthetic rows have no id; give them distinct negative ids for the id-keyed models
            balanced = balanced.withColumn(
                "person_id", F.coalesce(F.col("person_id"), -F.monotonically_increasing_id() - 1))
        balanced = materialize(balanced, spark, f"census_train_{bal}")
        n_train = balanced.count()
        for name, fit in spark_models.items():
            s = score_binary(fit(balanced, test)).first()
            rows.append((bal, name, n_train, float(s["f1"]), float(s["accuracy"])))
    out = spark.createDataFrame(rows, "balance string, model string, n_train bigint, f1 double, accuracy double")
    return materialize(out, spark, "census_model_scores")


def stratified_folds(df: DataFrame, key: F.Column, folds: int = 3, label: str = "label", seed: int = 0) -> DataFrame:
    """Adds ``fold``: within each class, rows ordered by the md5 draw of their key are dealt round-robin.

    Positions come from a distributed numbering of (class, draw), so a large
    class is not numbered in one task.
    """
    from tessera.functions.columns import md5_draw
    from tessera.operators.relational import global_positions

    drawn = df.withColumn("_d", md5_draw(F.concat(F.lit(f"{seed}:"), key.cast("string"))))
    pos = global_positions(drawn, [label, "_d"], "_g")
    start = pos.groupBy(label).agg(F.min("_g").alias("_s"))
    return pos.join(F.broadcast(start), label).withColumn("fold", ((F.col("_g") - F.col("_s")) % folds).cast("int")).drop(
        "_d", "_g", "_s")


def sample_settings(trees, depths, n: int, seed: int) -> list[tuple[int, int | None]]:
    """``n`` distinct (trees, depth) settings of the grid, the ones with the smallest md5 draw of ``seed:trees:depth``."""
    import hashlib

    def draw(t, d):
        return int(hashlib.md5(f"{seed}:{t}:{d}".encode()).hexdigest()[:8], 16)

    grid = [(t, d) for t in trees for d in depths]
    return sorted(grid, key=lambda s: (draw(*s), s[0], -1 if s[1] is None else s[1]))[:n]


def census_forest_search(spark: SparkSession, data_dir: str, trees=range(200, 2001, 200),
                         depths=(10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, None), n_settings: int = 10,
                         seed: int = 42, folds: int = 3, depth_limit: int = 30, parallelism: int = 6) -> DataFrame:
    """Random search over forest size and depth with stratified k-fold cross-validation, then a refit.

    Training rows are the SMOTE-balanced census training rows, written once
    with their fold.  Depths beyond the engine's limit (30) and unlimited depth
    are fitted at the limit; the table reports the grid value (null for
    unlimited).  Fold fits run ``parallelism`` at a time on the shared
    session.  One row per setting: trees, depth, mean_f1, best, test_f1 (best
    row only).
    """
    from concurrent.futures import ThreadPoolExecutor

    train, test = _split(spark, data_dir)
    balanced = smote(train.select("person_id", "features", "label"), k=5, seed=0)
    key = F.coalesce(F.col("person_id").cast("string"), F.concat(F.lit("s"), F.xxhash64("features").cast("string")))
    folded = materialize(stratified_folds(balanced, key, folds), spark, "forest_folds")
    settings = sample_settings(trees, depths, n_settings, seed)

    def capped(d):
        return depth_limit if d is None else min(d, depth_limit)

    def fit_score(fit_rows, score_rows, t, d):
        pred = md.random_forest(fit_rows, score_rows, trees=t, depth=capped(d), seed=seed)
        return float(score_binary(pred).first()["f1"])

    # settings that differ only beyond the depth limit fit the same forest: fit each once
    fits = sorted({(t, capped(d), k) for t, d in settings for k in range(folds)})
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = dict(zip(fits, pool.map(lambda j: fit_score(folded.filter(F.col("fold") != j[2]),
                                                             folded.filter(F.col("fold") == j[2]), j[0], j[1]), fits)))
    mean = {}
    for t, d in settings:
        for k in range(folds):
            mean.setdefault((t, d), []).append(scores[(t, capped(d), k)])
    mean = {s: sum(v) / len(v) for s, v in mean.items()}
    best = min(settings, key=lambda s: (-mean[s], s[0], float("inf") if s[1] is None else s[1]))
    test_f1 = fit_score(folded, test, *best)
    rows = [(t, d, mean[(t, d)], (t, d) == best, test_f1 if (t, d) == best else None) for t, d in settings]
    return spark.createDataFrame(rows, "trees int, depth int, mean_f1 double, best boolean, test_f1 double")


# Expected results as DuckDB SQL: the model features, then the 17-nearest-neighbour vote.
def _features_sql() -> str:
    from tessera.plans.census import CATEGORICAL, CENSUS_CLEAN_SQL, FEATURES
    enc = ", ".join(f"(dense_rank() OVER (ORDER BY {c}) - 1)::DOUBLE AS {c}" if c in CATEGORICAL else f"{c}::DOUBLE AS {c}"
                    for c in FEATURES)
    split = ("CASE WHEN ('0x' || substr(md5('0:' || person_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.3 "
             "THEN 'test' ELSE 'train' END")
    stats = ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}" for c in FEATURES)
    vec = "[" + ", ".join(f"({c} - m_{c}) / s_{c}" for c in FEATURES) + "]"
    return (f"c AS ({CENSUS_CLEAN_SQL}), e AS (SELECT person_id, income_label AS label, {split} AS split, {enc} FROM c), "
            f"st AS (SELECT {stats} FROM e WHERE split = 'train'), "
            f"feat AS (SELECT person_id, label, split, {vec} AS v FROM e, st)")


KNN_CLASSIFY_SQL = "WITH " + _features_sql() + """,
d AS (SELECT q.person_id AS qid, p.person_id AS pid, p.label,
             sqrt(list_sum(list_transform(range(1, 15), lambda i: (q.v[i] - p.v[i]) * (q.v[i] - p.v[i])))) AS dist
      FROM feat q, feat p WHERE q.split = 'test' AND p.split = 'train'),
nb AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY qid ORDER BY dist, pid) <= 17),
votes AS (SELECT qid, label, count(*) AS n FROM nb GROUP BY 1, 2)
SELECT qid AS person_id, arg_max(votes.label, (n, -votes.label))::INTEGER AS predicted,
       any_value(f.label)::INTEGER AS actual
FROM votes JOIN feat f ON f.person_id = qid GROUP BY qid
"""

BINARY_METRICS_SQL = "WITH k AS (" + KNN_CLASSIFY_SQL + """),
c AS (SELECT count(*) FILTER (WHERE predicted = 1 AND actual = 1) AS tp, count(*) FILTER (WHERE predicted = 1 AND actual <> 1) AS fp,
             count(*) FILTER (WHERE predicted <> 1 AND actual = 1) AS fn, count(*) FILTER (WHERE predicted <> 1 AND actual <> 1) AS tn
      FROM k),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS pr, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS rc FROM c)
SELECT tp, fp, fn, tn, CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM r
"""


def _near_miss_sql(version: int) -> str:
    dist = "sqrt(list_sum(list_transform(range(1, 15), lambda i: (a.v[i] - b.v[i]) * (a.v[i] - b.v[i]))))"
    head = ("WITH " + _features_sql() + ", tr AS (SELECT * FROM feat WHERE split = 'train'), "
            "mi AS (SELECT * FROM tr WHERE label = 1), ma AS (SELECT * FROM tr WHERE label = 0), "
            "nmin AS (SELECT count(*) AS n FROM mi)")
    if version == 3:
        head += (f", sd AS (SELECT b.person_id AS pid, a.person_id AS mid, {dist} AS d FROM mi a, ma b), "
                 "short AS (SELECT DISTINCT pid AS person_id FROM sd "
                 "QUALIFY row_number() OVER (PARTITION BY mid ORDER BY d, pid) <= 3), "
                 "cand AS (SELECT ma.* FROM ma JOIN short USING (person_id))")
    else:
        head += ", cand AS (SELECT * FROM ma)"
    order = "d DESC, mid" if version == 2 else "d, mid"
    keep = "score DESC, person_id" if version == 3 else "score, person_id"
    return head + f""",
dd AS (SELECT b.person_id, a.person_id AS mid, {dist} AS d FROM cand b, mi a),
k AS (SELECT * FROM dd QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY {order}) <= 3),
sc AS (SELECT person_id, avg(d) AS score FROM k GROUP BY 1),
kept AS (SELECT person_id FROM sc QUALIFY row_number() OVER (ORDER BY {keep}) <= (SELECT n FROM nmin))
SELECT person_id, label::INTEGER AS label FROM mi UNION ALL SELECT person_id, 0 FROM kept
"""


NEAR_MISS_1_SQL = _near_miss_sql(1)
NEAR_MISS_2_SQL = _near_miss_sql(2)
NEAR_MISS_3_SQL = _near_miss_sql(3)

GAUSSIAN_NB_CLASSIFY_SQL = "WITH " + _features_sql() + """,
tr AS (SELECT * FROM feat WHERE split = 'train'),
tl AS (SELECT label, i, v[i] AS x FROM tr, range(1, 15) r(i)),
eps AS (SELECT 1e-9 * max(vp) AS e FROM (SELECT i, var_pop(x) AS vp FROM tl GROUP BY i)),
gs AS (SELECT label, i, avg(x) AS m, var_pop(x) + (SELECT e FROM eps) AS vr FROM tl GROUP BY label, i),
pri AS (SELECT label, ln(count(*) / (SELECT count(*) FROM tr)) AS lp FROM tr GROUP BY label),
te AS (SELECT person_id, label AS actual, i, v[i] AS x FROM feat, range(1, 15) r(i) WHERE split = 'test'),
sc AS (SELECT te.person_id, any_value(te.actual) AS actual, gs.label,
              any_value(pri.lp) + sum(-0.5 * ln(2 * pi() * gs.vr) - (te.x - gs.m) ^ 2 / (2 * gs.vr)) AS s
       FROM te JOIN gs USING (i) JOIN pri ON pri.label = gs.label GROUP BY te.person_id, gs.label),
w AS (SELECT person_id, any_value(actual) AS actual, max(s) FILTER (WHERE label = 0) AS s0, max(s) FILTER (WHERE label = 1) AS s1
      FROM sc GROUP BY person_id)
SELECT person_id, (CASE WHEN s1 > s0 THEN 1 ELSE 0 END)::INTEGER AS predicted, actual::INTEGER AS actual,
       1 / (1 + exp(s0 - s1)) AS p1
FROM w
"""
