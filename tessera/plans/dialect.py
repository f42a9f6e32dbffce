"""Dialect identification of short posts: normalisation, TF-IDF features, classifiers and scores,
plus the id sequences and token vectors a neural classifier consumes.

``dialect_posts`` holds ``(post_id, dialect, text)``; the class is the dialect code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as tx
from tessera.operators.metrics import macro_metrics as score_macro
from tessera.session import materialize, read_table, run_dir

STOP_WORDS = 30


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dialect_posts").select("post_id", "dialect", "text")


def stop_list(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word list: the 30 most frequent white-space tokens of all posts."""
    return tx.top_tokens(posts(spark, data_dir), "text", STOP_WORDS)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts without their stop words."""
    p = posts(spark, data_dir)
    return p.select("post_id", "dialect", tx.remove_words(F.col("text"), stop_list(spark, data_dir)).alias("text"))


def stem_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with each token replaced by its stem from a table built from the posts."""
    p = posts(spark, data_dir)
    stems = materialize(tx.prefix_stems(p, "text"), spark, "dialect_stems")
    return tx.stem(p, "post_id", "text", stems).select("post_id", "dialect", "text")


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    p = posts(spark, data_dir)
    words = stop_list(spark, data_dir)
    stems = materialize(tx.prefix_stems(p, "text"), spark, "dialect_stems")
    cleaned = p.select("post_id", "dialect", tx.collapse_repeats(tx.strip_punctuation(
        tx.remove_words(F.col("text"), words))).alias("text"))
    return tx.stem(cleaned, "post_id", "text", stems).select("post_id", "dialect", "text")


def dialect_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop words removed, punctuation deleted, repeated characters collapsed, tokens stemmed."""
    return normalized(spark, data_dir)


def _split(df: DataFrame) -> DataFrame:
    return tx.hash_split(df.select("post_id", "dialect"), "post_id", 0.1, seed=0)


def word_features(p: DataFrame) -> DataFrame:
    counts = tx.term_counts(p, "post_id", lambda toks: tx.word_ngrams(toks, 1, 3), tx.word_tokens(F.col("text")))
    return tx.tfidf(counts, _split(p).select("post_id", "split"), "post_id")


def char_features(p: DataFrame) -> DataFrame:
    counts = tx.term_counts(p, "post_id", lambda t: tx.char_ngrams(t, 2, 5), tx.collapse_space(F.col("text")))
    return tx.tfidf(counts, _split(p).select("post_id", "split"), "post_id", max_terms=10000)


def word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word 1-3-gram TF-IDF weights fitted on training posts."""
    return word_features(posts(spark, data_dir))


def char_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character 2-5-gram TF-IDF weights over the 10000 most frequent training n-grams."""
    return char_features(posts(spark, data_dir))


def _nb(p: DataFrame, weights: DataFrame) -> DataFrame:
    return tx.multinomial_nb(weights, _split(p), "post_id", "dialect")


def multinomial_nb_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes dialect predictions for test posts."""
    p = posts(spark, data_dir)
    return _nb(p, word_features(p))


def linear_svm_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest linear SVM dialect predictions for test posts."""
    p = posts(spark, data_dir)
    return tx.linear_svm(materialize(word_features(p), spark, "word_tfidf"), _split(p), "post_id", "dialect")


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 (percent) of the naive Bayes predictions."""
    return score_macro(multinomial_nb_text(spark, data_dir))


def dialect_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise, split, build both feature sets, fit both models and score them; writes the normalised posts and scores."""
    p = materialize(normalized(spark, data_dir), spark, "dialect_normalized")
    split = _split(p)
    rows = []
    for feat, build in (("word", word_features), ("char", char_features)):
        w = materialize(build(p), spark, f"{feat}_tfidf")
        for model, fit in (("multinomial_nb", lambda w_: tx.multinomial_nb(w_, split, "post_id", "dialect")),
                           ("linear_svm", lambda w_: tx.linear_svm(w_, split, "post_id", "dialect"))):
            m = score_macro(fit(w)).first()
            rows.append((feat, model, float(m["accuracy"]), float(m["precision"]), float(m["recall"]), float(m["f1"])))
    out = spark.createDataFrame(rows, "features string, model string, accuracy double, precision double, recall double, f1 double")
    out.write.parquet(run_dir(spark, "dialect_scores"))
    return out


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the 49999 most frequent lower-cased post tokens (0 is padding)."""
    return tx.top_vocabulary(posts(spark, data_dir), "text", 50000)


def fixed_length_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post as 250 vocabulary ids, unknown tokens dropped, zeros padded on the left."""
    p = posts(spark, data_dir)
    vocab = materialize(tx.top_vocabulary(p, "text", 50000), spark, "dialect_vocab")
    return tx.fixed_length(p, "post_id", "text", vocab, 250)


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(token, vector)`` from the pretrained table; of a token listed more than once the smallest ``word_id`` counts."""
    words = read_table(spark, data_dir, "word_vectors")
    return words.groupBy("token").agg(F.min_by("vector", "word_id").alias("vector"))


def embed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every post with its pretrained word vector, null for words that have none."""
    vectors = materialize(word_vectors(spark, data_dir), spark, "word_vectors")
    return tx.embed(posts(spark, data_dir), "post_id", "text", vectors)


# Expected results as DuckDB SQL.
_TOKS = "list_filter(regexp_split_to_array({x}, '\\s+'), lambda t: t <> '')"
_STOP = f"""stop AS (SELECT t FROM (SELECT unnest({_TOKS.format(x='text')}) AS t FROM dialect_posts)
                GROUP BY t ORDER BY count(*) DESC, t LIMIT 30)"""
_REMOVE = "array_to_string(list_filter(" + _TOKS.format(x="{x}") + ", lambda t: NOT list_contains(sl, t)), ' ')"
_WITH_STOP = "dialect_posts, (SELECT list(t) AS sl FROM stop)"

REMOVE_STOPWORDS_SQL = f"WITH {_STOP} SELECT post_id, dialect, {_REMOVE.format(x='text')} AS text FROM {_WITH_STOP}"

_STEMS = f"""stems AS (SELECT DISTINCT t AS token, substr(t, 3) AS stem FROM (SELECT unnest({_TOKS.format(x='text')}) AS t FROM dialect_posts)
                 WHERE starts_with(t, 'ال') AND length(t) >= 4)"""


def _stem_sql(src: str) -> str:
    return f"""s AS (SELECT post_id, dialect, generate_subscripts(tk, 1) AS pos, unnest(tk) AS token
          FROM (SELECT post_id, dialect, {_TOKS.format(x='text')} AS tk FROM {src}))
SELECT p.post_id, p.dialect, coalesce(array_to_string(list(coalesce(stems.stem, s.token) ORDER BY s.pos), ' '), '') AS text
FROM {src} p LEFT JOIN s ON s.post_id = p.post_id LEFT JOIN stems ON stems.token = s.token
GROUP BY p.post_id, p.dialect"""


STEM_TOKENS_SQL = f"WITH {_STEMS}, {_stem_sql('dialect_posts')}"

_PUNCT = "!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~،؛؟٪٫٬٭۔"
_COLLAPSE = "array_to_string(list_filter(string_split({x}, ''), lambda c, i: i = 1 OR c <> string_split({x}, '')[i - 1]), '')"
DIALECT_NORMALIZE_SQL = (
    f"WITH {_STOP}, {_STEMS}, n AS (SELECT post_id, dialect, "
    + _COLLAPSE.format(x=f"translate({_REMOVE.format(x='text')}, '{_PUNCT}', '')")
    + f" AS text FROM {_WITH_STOP}), {_stem_sql('n')}"
)

_SPLIT = "CASE WHEN ('0x' || substr(md5('0:' || post_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.1 THEN 'test' ELSE 'train' END"
_WTOK = "regexp_extract_all(text, '[\\pL\\pM\\p{Nd}_]+|[^\\s\\pL\\pM\\p{Nd}_]')"


def _tfidf_sql(terms_cte: str, top: str) -> str:
    return f"""WITH {terms_cte},
sp AS (SELECT post_id, {_SPLIT} AS split FROM dialect_posts),
c AS (SELECT post_id, term, count(*) AS cnt FROM terms GROUP BY 1, 2),
n AS (SELECT count(*) AS n FROM sp WHERE split = 'train'),
st AS (SELECT term, count(*) AS df, sum(cnt) AS total FROM c JOIN sp USING (post_id) WHERE split = 'train' GROUP BY 1 {top}),
w AS (SELECT post_id, term, cnt * (ln((1 + n.n) / (1 + df)) + 1) AS raw FROM c JOIN st USING (term), n)
SELECT post_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id)) AS weight FROM w"""


WORD_TFIDF_SQL = _tfidf_sql(
    f"""tk AS (SELECT post_id, {_WTOK} AS t FROM dialect_posts),
terms AS (SELECT post_id, array_to_string(t[i:i + k - 1], ' ') AS term FROM tk, range(1, 4) r(k), range(1, 100000) q(i)
          WHERE i + k - 1 <= len(t))""", "")

CHAR_TFIDF_SQL = _tfidf_sql(
    """tx AS (SELECT post_id, regexp_replace(text, '\\s+', ' ', 'g') AS s FROM dialect_posts),
terms AS (SELECT post_id, substring(s, i, k) AS term FROM tx, range(2, 6) r(k), range(1, 200000) q(i)
          WHERE i + k - 1 <= length(s))""", "ORDER BY total DESC, term LIMIT 10000")

_KERAS = ("list_filter(string_split(translate(lower(text), '!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' || chr(9) || chr(10), "
          "'                                  '), ' '), lambda t: t <> '')")
TOP_VOCABULARY_SQL = f"""
SELECT token, row_number() OVER (ORDER BY freq DESC, token)::INTEGER AS token_id, freq FROM (
  SELECT t AS token, count(*) AS freq FROM (SELECT unnest({_KERAS}) AS t FROM dialect_posts) GROUP BY 1
  ORDER BY freq DESC, token LIMIT 49999)
"""

FIXED_LENGTH_SEQUENCES_SQL = f"""
WITH v AS ({TOP_VOCABULARY_SQL}),
t AS (SELECT post_id, generate_subscripts(k, 1) AS pos, unnest(k) AS token FROM (SELECT post_id, {_KERAS} AS k FROM dialect_posts)),
s AS (SELECT p.post_id, coalesce(list(v.token_id ORDER BY t.pos) FILTER (WHERE v.token_id IS NOT NULL), []) AS ids
      FROM dialect_posts p LEFT JOIN t ON t.post_id = p.post_id LEFT JOIN v ON v.token = t.token GROUP BY p.post_id)
SELECT post_id, CASE WHEN len(ids) >= 250 THEN ids[len(ids) - 249:] ELSE list_concat(list_transform(range(250 - len(ids)), lambda x: 0), ids) END AS ids
FROM s
"""

MULTINOMIAL_NB_TEXT_SQL = "WITH wt AS (" + WORD_TFIDF_SQL + f"""),
lab AS (SELECT post_id, dialect, {_SPLIT} AS split FROM dialect_posts),
tr AS (SELECT wt.*, lab.dialect FROM wt JOIN lab USING (post_id) WHERE split = 'train'),
sct AS (SELECT dialect, term, sum(weight) AS s FROM tr GROUP BY 1, 2),
v AS (SELECT count(DISTINCT term) AS v FROM tr),
cls AS (SELECT dialect, count(*) AS nc FROM lab WHERE split = 'train' GROUP BY 1),
sc AS (SELECT cls.dialect, ln(nc / (SELECT sum(nc) FROM cls)) AS prior, ln(coalesce(sum(sct.s), 0) + v.v) AS den
       FROM cls LEFT JOIN sct USING (dialect), v GROUP BY cls.dialect, nc, v.v),
te AS (SELECT lab.post_id, lab.dialect AS actual FROM lab WHERE split = 'test'),
tw AS (SELECT wt.* FROM wt JOIN te USING (post_id)),
wsum AS (SELECT te.post_id, coalesce(sum(tw.weight), 0) AS w FROM te LEFT JOIN tw USING (post_id) GROUP BY 1),
seen AS (SELECT tw.post_id, sct.dialect, sum(tw.weight * ln(sct.s + 1)) AS num FROM tw JOIN sct USING (term) GROUP BY 1, 2),
score AS (SELECT te.post_id, te.actual, sc.dialect, sc.prior + coalesce(seen.num, 0) - wsum.w * sc.den AS score
          FROM te JOIN wsum USING (post_id) CROSS JOIN sc LEFT JOIN seen ON seen.post_id = te.post_id AND seen.dialect = sc.dialect)
SELECT post_id, arg_max(dialect, (score, -rank)) AS predicted, any_value(actual) AS actual
FROM (SELECT *, dense_rank() OVER (ORDER BY dialect) AS rank FROM score) GROUP BY post_id
"""

MACRO_METRICS_SQL = "WITH p AS (" + MULTINOMIAL_NB_TEXT_SQL + """),
labels AS (SELECT actual AS l FROM p UNION SELECT predicted FROM p),
per AS (SELECT l, count(*) FILTER (WHERE actual = l AND predicted = l) AS tp, count(*) FILTER (WHERE predicted = l) AS np,
               count(*) FILTER (WHERE actual = l) AS na FROM labels, p GROUP BY l),
m AS (SELECT *, CASE WHEN np = 0 THEN 0 ELSE tp / np END AS pr, CASE WHEN na = 0 THEN 0 ELSE tp / na END AS rc FROM per)
SELECT 100 * (SELECT count(*) FILTER (WHERE actual = predicted) / count(*) FROM p) AS accuracy, 100 * avg(pr) AS precision,
       100 * avg(rc) AS recall, 100 * avg(CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END) AS f1
FROM m
"""

EMBED_TOKENS_SQL = """
WITH t AS (SELECT post_id, list_filter(string_split(translate(lower(text), '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~' || chr(9) || chr(10), repeat(' ', 34)), ' '),
                                       lambda x: x <> '') AS tokens FROM dialect_posts),
p AS (SELECT post_id, unnest(range(len(tokens)))::INTEGER AS pos, unnest(tokens) AS token FROM t),
v AS (SELECT token, arg_min(vector, word_id) AS vector FROM word_vectors GROUP BY 1)
SELECT p.post_id, p.pos, p.token, v.vector FROM p LEFT JOIN v USING (token)
"""
