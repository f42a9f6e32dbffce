"""Belief-network posteriors, categorical naive Bayes over the census, and route searches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as gr
from tessera.operators import probability as pr
from tessera.plans.census import CATEGORICAL, CENSUS_CLEAN_SQL, cleaned
from tessera.session import materialize, read_table

log = logging.getLogger(__name__)
ROUTE_SOURCE = "Centrum"


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-one smoothed income class priors over the cleaned census."""
    return pr.class_priors(cleaned(spark, data_dir), "income_label")


def class_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-one smoothed P(value | class) of the categorical census columns, unseen pairs included."""
    return pr.class_likelihoods(cleaned(spark, data_dir), CATEGORICAL, "income_label")


def categorical_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical naive Bayes fitted and scored on every cleaned row.

    The error ratio is reported in a one-row table ``categorical-nb-report`` beside the
    session's other job tables, and as a warning in the log, which Python shows by default.
    """
    rows = cleaned(spark, data_dir)
    priors = pr.class_priors(rows, "income_label")
    lk = pr.class_likelihoods(rows, CATEGORICAL, "income_label")
    pred = pr.categorical_nb(rows, priors, lk, CATEGORICAL, "person_id", "income_label")
    pred = materialize(pred, spark, "categorical-nb")
    ratio = error_ratio(pred)
    materialize(spark.createDataFrame([(ratio,)], "error_ratio double"), spark, "categorical-nb-report")
    log.warning("categorical naive Bayes: error ratio %.4f", ratio)
    return pred


def error_ratio(pred: DataFrame) -> float:
    """Wrong predictions over rows."""
    r = pred.agg(F.avg((F.col("predicted") != F.col("actual")).cast("double")).alias("e")).first()
    return float(r["e"]) if r["e"] is not None else 0.0


def read_cpt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network's conditional tables with the JSON lists decoded."""
    cpt = read_table(spark, data_dir, "bn_cpt")
    return cpt.select("node", F.from_json("parents", "array<string>").alias("parents"),
                      F.from_json("given", "array<boolean>").alias("given"), "p_true").dropDuplicates(["node", "given"])


def network_posteriors(spark: SparkSession, data_dir: str, target: str = "heavy_rain") -> DataFrame:
    """P(target | other observed nodes) for every observation row."""
    cpt = read_cpt(spark, data_dir)
    obs = read_table(spark, data_dir, "bn_evidence")
    nodes = [r["node"] for r in cpt.select("node").distinct().orderBy("node").collect()]
    joint = pr.network_joint(cpt, nodes)
    return pr.posteriors(obs, joint, nodes, target, "obs_id")


def network_table_fit(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """The network's probability tables fitted to all observations, most of them incomplete."""
    cpt = read_table(spark, data_dir, "bn_cpt").dropDuplicates(["node", "given"])
    rows = cpt.select("node", "given", F.from_json("parents", "array<string>").alias("parents"),
                      F.from_json("given", "array<boolean>").alias("values"), "p_true").orderBy("node", "given").collect()
    fitted = pr.fit_network(read_table(spark, data_dir, "bn_evidence"), [(r["node"], r["parents"], r["values"], r["p_true"]) for r in rows], rounds)
    return spark.createDataFrame([(r["node"], r["given"], p, n) for r, (p, n) in zip(rows, fitted)],
                                 "node string, given string, p_true double, rows_expected double")


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route graph with one weight per pair, both directions."""
    return gr.undirected_edges(read_table(spark, data_dir, "route_edges"))


def fewest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest-edge routes from Centrum."""
    return gr.fewest_hops(gr.undirected_edges(read_table(spark, data_dir, "route_edges")), ROUTE_SOURCE)


def cheapest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-cost routes from Centrum."""
    return gr.cheapest_paths(gr.undirected_edges(read_table(spark, data_dir, "route_edges")), ROUTE_SOURCE)


# Expected results as DuckDB SQL.
UNDIRECTED_EDGES_SQL = """
WITH e AS (SELECT * FROM route_edges WHERE weight IS NOT NULL AND src <> dst),
p AS (SELECT least(src, dst) AS a, greatest(src, dst) AS b, arg_min(weight, edge_id) AS weight FROM e GROUP BY 1, 2)
SELECT a AS src, b AS dst, weight FROM p UNION ALL SELECT b, a, weight FROM p
"""

CLASS_PRIORS_SQL = "WITH c AS (" + CENSUS_CLEAN_SQL + """)
SELECT income_label AS class, count(*) AS n,
       (count(*) + 1) / ((SELECT count(*) FROM c) + (SELECT count(DISTINCT income_label) FROM c)) AS prior
FROM c GROUP BY 1"""

CLASS_LIKELIHOODS_SQL = "WITH c AS (" + CENSUS_CLEAN_SQL + "), l AS (" + " UNION ALL ".join(
    f"SELECT '{x}' AS feature, income_label AS class, {x} AS value FROM c" for x in CATEGORICAL
) + """), v AS (SELECT DISTINCT feature, value FROM l), vf AS (SELECT feature, count(*) AS nv FROM v GROUP BY 1),
k AS (SELECT income_label AS class, count(*) AS nc FROM c GROUP BY 1),
n AS (SELECT feature, class, value, count(*) AS n FROM l GROUP BY ALL)
SELECT v.feature, k.class, v.value, coalesce(n.n, 0) AS n, (coalesce(n.n, 0) + 1) / (k.nc + vf.nv) AS p
FROM v CROSS JOIN k JOIN vf USING (feature) LEFT JOIN n ON n.feature = v.feature AND n.class = k.class AND n.value = v.value"""

_NODES = ["heavy_rain", "roadworks", "gridlock", "late_bus", "missed_link", "complaint"]
NETWORK_POSTERIORS_SQL = (
    "WITH c AS (SELECT DISTINCT node, CAST(parents AS VARCHAR[]) AS parents, CAST(given AS BOOLEAN[]) AS given, p_true "
    "FROM bn_cpt), a AS (SELECT " + ", ".join(f"t{i}.v AS {n}" for i, n in enumerate(_NODES)) + " FROM "
    + ", ".join(f"(VALUES (true), (false)) t{i}(v)" for i in range(len(_NODES)))
    + "), m AS (SELECT *, MAP {" + ", ".join(f"'{n}': {n}" for n in _NODES) + "} AS mp FROM a), "
    "f AS (SELECT " + ", ".join(f"m.{n}" for n in _NODES) + ", CASE WHEN m.mp[c.node] THEN c.p_true ELSE 1 - c.p_true END AS fac "
    "FROM m JOIN c ON c.given = list_transform(c.parents, lambda p: m.mp[p])), "
    "j AS (SELECT " + ", ".join(_NODES) + ", product(fac) AS joint FROM f GROUP BY ALL) "
    "SELECT o.obs_id, sum(CASE WHEN j.heavy_rain THEN j.joint ELSE 0 END) / sum(j.joint) AS p_true "
    "FROM bn_evidence o JOIN j ON " + " AND ".join(f"(o.{n} IS NULL OR o.{n} = j.{n})" for n in _NODES if n != "heavy_rain")
    + " GROUP BY o.obs_id"
)

CATEGORICAL_NB_SQL = CLASS_LIKELIHOODS_SQL.rsplit("SELECT v.feature", 1)[0] + """,
lk AS (SELECT v.feature, k.class, v.value, (coalesce(n.n, 0) + 1) / (k.nc + vf.nv) AS p
       FROM v CROSS JOIN k JOIN vf USING (feature)
       LEFT JOIN n ON n.feature = v.feature AND n.class = k.class AND n.value = v.value),
pr AS (SELECT class, (nc + 1) / ((SELECT count(*) FROM c) + (SELECT count(*) FROM k)) AS prior FROM k),
rows AS (""" + " UNION ALL ".join(f"SELECT person_id, '{x}' AS feature, {x} AS value FROM c" for x in CATEGORICAL) + """),
s AS (SELECT person_id, lk.class, sum(ln(p)) + ln(any_value(prior)) AS score
      FROM rows JOIN lk USING (feature, value) JOIN pr USING (class) GROUP BY person_id, lk.class)
SELECT s.person_id, arg_max(s.class, (s.score, -s.class))::INTEGER AS predicted, any_value(c.income_label) AS actual
FROM s JOIN c USING (person_id) GROUP BY s.person_id
"""
