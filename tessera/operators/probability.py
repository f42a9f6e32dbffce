"""Probability tables: smoothed class priors and likelihoods, categorical naive Bayes, and exact
posteriors of a boolean belief network for every row of an observation table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import attach_scalars, broadcast_if_small, to_long
from tessera.session import materialize

# Largest network enumerated exactly: the joint table has 2^nodes rows.
MAX_NETWORK_NODES = 20
# Fitting lists the full assignments that agree with each pattern, up to 4^nodes rows in all.
MAX_FITTED_NODES = 10


def class_priors(df: DataFrame, label: str) -> DataFrame:
    """``(class, n, prior)`` with prior = (n_c + 1) / (N + K)."""
    counts = df.groupBy(F.col(label).alias("class")).agg(F.count("*").alias("n"))
    totals = counts.agg(F.sum("n").alias("_N"), F.count("*").alias("_K"))
    return attach_scalars(counts, totals).select(
        "class", "n", ((F.col("n") + 1) / (F.col("_N") + F.col("_K"))).alias("prior"))


def class_likelihoods(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """``(feature, class, value, n, p)`` with p = (n + 1) / (n_c + V_f) for every class and value, unseen included.

    The grid of classes x values of each feature is the product of two
    dictionaries (bounded by the number of classes and the feature's
    cardinality), never of data rows.
    """
    long = to_long(df, [label], features, name="feature", cast="string").withColumnRenamed(label, "class")
    counts = long.groupBy("feature", "class", "value").agg(F.count("*").alias("n"))
    values = long.select("feature", "value").distinct()
    v_f = values.groupBy("feature").agg(F.count("*").alias("_V"))
    classes = df.groupBy(F.col(label).alias("class")).agg(F.count("*").alias("_nc"))
    grid = values.join(F.broadcast(classes), how="inner")
    return (
        grid.join(counts, ["feature", "class", "value"], "left")
        .join(F.broadcast(v_f), "feature")
        .select("feature", "class", "value", F.coalesce("n", F.lit(0)).alias("n"),
                ((F.coalesce("n", F.lit(0)) + 1) / (F.col("_nc") + F.col("_V"))).alias("p"))
    )


def categorical_nb(rows: DataFrame, priors: DataFrame, likelihoods: DataFrame, features: Sequence[str],
                   id_col: str, label: str) -> DataFrame:
    """Arg-max over classes of ln prior + sum of ln p(value | class); ties by smaller class.

    ``(id, predicted, actual)``.  Each row's values meet the likelihood table
    by an equi-join on (feature, value).
    """
    long = to_long(rows, [id_col], features, name="feature", cast="string")
    lk = long.join(likelihoods.select("feature", "value", "class", F.log("p").alias("lp")), ["feature", "value"])
    summed = lk.groupBy(id_col, "class").agg(F.sum("lp").alias("_s"))
    scored = summed.join(F.broadcast(priors.select("class", F.log("prior").alias("lpr"))), "class").withColumn(
        "score", F.col("_s") + F.col("lpr"))
    best = scored.groupBy(id_col).agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("class").alias("c"))).alias("b"))
    return best.join(rows.select(id_col, F.col(label).alias("actual")), id_col).select(
        id_col, F.col("b.c").cast("int").alias("predicted"), F.col("actual").cast("int"))


def network_joint(cpt: DataFrame, nodes: Sequence[str]) -> DataFrame:
    """Joint probability of every full assignment of the boolean nodes: one row per assignment.

    ``cpt`` rows are ``(node, parents array<string>, given array<boolean>, p_true)``.
    Each assignment looks up every node's row for its parents' values with an
    equi-join; the joint is the product of the factors.
    """
    n = len(nodes)
    if n > MAX_NETWORK_NODES:
        raise ValueError(f"{n} nodes: exact enumeration is limited to {MAX_NETWORK_NODES}")
    spark = cpt.sparkSession
    assign = spark.range(2 ** n).select(
        F.col("id").alias("a"),
        *[((F.shiftright(F.col("id"), i) % 2) == 1).alias(name) for i, name in enumerate(nodes)])
    names = F.array(*[F.lit(x) for x in nodes])
    values = F.array(*[F.col(x) for x in nodes])
    per_node = assign.select("a", *nodes, F.map_from_arrays(names, values).alias("m"), F.explode(names).alias("node"))
    parents = cpt.select("node", "parents").distinct()
    keyed = per_node.join(F.broadcast(parents), "node").select(
        "a", *nodes, "node", F.col("m")[F.col("node")].alias("value"),
        F.transform("parents", lambda p: F.col("m")[p]).alias("given"))
    factors = keyed.join(F.broadcast(cpt.select("node", "given", "p_true")), ["node", "given"])
    f = F.when(F.col("value"), F.col("p_true")).otherwise(1 - F.col("p_true"))
    return factors.groupBy("a", *nodes).agg(F.product(f).alias("joint"))


def posteriors(observations: DataFrame, joint: DataFrame, nodes: Sequence[str], target: str,
               id_col: str) -> DataFrame:
    """P(target = true | the row's non-null observations of the other nodes), per row: ``(id, p_true)``.

    Rows are reduced to their distinct evidence patterns (at most 3^(nodes-1)),
    each pattern is matched against the joint table, and the answers are
    joined back to the rows with null-safe equality.
    """
    evidence = [x for x in nodes if x != target]
    patterns = observations.select(*evidence).distinct()
    j = F.broadcast(joint.select(*[F.col(x).alias(f"_j_{x}") for x in nodes], "joint"))
    agree = F.lit(True)
    for x in evidence:
        agree = agree & (F.col(x).isNull() | (F.col(x) == F.col(f"_j_{x}")))
    post = patterns.join(j, agree).groupBy(*evidence).agg(
        (F.sum(F.when(F.col(f"_j_{target}"), F.col("joint")).otherwise(0.0)) / F.sum("joint")).alias("p_true"))
    post = broadcast_if_small(materialize(post, observations.sparkSession, "evidence_patterns"))
    cond = [observations[x].eqNullSafe(post[x]) for x in evidence]
    return observations.join(post, cond).select(id_col, "p_true")


def fit_network(observations: DataFrame, table: Sequence[tuple], rounds: int = 10) -> list[tuple[float, float]]:
    """Probability tables fitted to incomplete observations by expectation maximisation: ``(p_true, rows_expected)`` per table row.

    ``table`` rows are ``(node, parents, given, p_true)``; every node is a boolean column of ``observations``.  In each round an
    observation's weight of 1 is shared among the full assignments that agree with what it holds, by their
    joint probability; a node's new probability is its share of the weight with the given parents (the old one if there is none).
    Observations that no assignment of positive probability agrees with are skipped.

    Spark reduces the observations to distinct patterns (at most 3^nodes) and shares out their weights.  The
    driver only holds what has the size of the model: the table and one weight per assignment.
    """
    nodes = sorted({node for node, *_ in table})
    if len(nodes) > MAX_FITTED_NODES:
        raise ValueError(f"{len(nodes)} nodes: fitting is limited to {MAX_FITTED_NODES}")
    spark = observations.sparkSession
    bit = lambda test: sum((F.when(test(x), 1 << i).otherwise(0) for i, x in enumerate(nodes)), F.lit(0))
    patterns = observations.select(bit(lambda x: F.col(x).isNotNull()).alias("known"), bit(F.col).alias("value")).groupBy("known", "value").agg(F.count("*").alias("n"))
    everything = F.sequence(F.lit(0), F.lit((1 << len(nodes)) - 1))
    agreeing = materialize(patterns.select("known", "value", "n", F.explode(everything).alias("a")).filter(
        F.col("a").bitwiseAND(F.col("known")) == F.col("value")), spark, "agreeing_assignments")

    holds = (np.arange(1 << len(nodes))[:, None] >> np.arange(len(nodes)) & 1).astype(bool)
    true = np.array([holds[:, nodes.index(node)] for node, *_ in table])
    fits = np.array([np.all([holds[:, nodes.index(p)] == bool(v) for p, v in zip(parents, given)] or [np.ones(len(holds), bool)], axis=0)
                     for _, parents, given, _ in table])
    p = np.array([row[3] for row in table], float)
    expected = np.zeros(len(table))
    for _ in range(rounds):
        joint = np.where(fits, np.where(true, p[:, None], 1 - p[:, None]), 1).prod(axis=0)
        joint = spark.createDataFrame(list(enumerate(joint.tolist())), "a int, joint double")
        shared = agreeing.join(F.broadcast(joint), "a").withColumn("all", F.sum("joint").over(Window.partitionBy("known", "value")))
        weight = np.zeros(len(holds))
        for row in shared.filter("all > 0").groupBy("a").agg(F.sum(F.col("n") * F.col("joint") / F.col("all")).alias("w")).collect():
            weight[row["a"]] = row["w"]
        expected = fits @ weight
        p = np.where(expected > 0, (fits & true) @ weight / np.where(expected > 0, expected, 1), p)
    return list(zip(p.tolist(), expected.tolist()))
