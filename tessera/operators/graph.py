"""Routes over an edge table: undirected normalisation, fewest-hop and least-cost paths.

Searches are frontier iterations of joins and grouped minimums.  Each round's
state is written under the checkpoint folder, so lineage stays one round long
and a lost executor costs at most one round.  A search that has not settled
after as many rounds as there are places fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def undirected_edges(edges: DataFrame) -> DataFrame:
    """One weight per unordered pair (the row with the smallest edge_id), listed in both directions.

    Self-loops and null weights are ignored; zero weights are kept.
    """
    e = edges.filter(F.col("weight").isNotNull() & (F.col("src") != F.col("dst")))
    pairs = e.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.min_by("weight", "edge_id").alias("weight"))
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight"))


def _node_count(edges: DataFrame) -> int:
    return edges.select("src").distinct().count() + 1


def fewest_hops(edges: DataFrame, source: str, compact_every: int = 4) -> DataFrame:
    """Breadth-first search: ``(node, hops, cost, path)`` for every reachable place.

    Among the fewest-edge routes the least total weight wins, then the
    lexicographically smallest path.  Level h+1 is built from level h only;
    places already reached are removed with an anti join.  Each level is
    written once; the set of reached places is rewritten every
    ``compact_every`` levels, so plans stay a few levels deep.
    """
    spark = edges.sparkSession
    e = materialize(edges.select("src", "dst", "weight"), spark, "hops_edges")
    limit = _node_count(e)
    frontier = spark.createDataFrame([(source, 0, 0, [source])], "node string, hops int, cost bigint, path array<string>")
    reached = frontier
    hops = 0
    while True:
        step = frontier.join(e, frontier["node"] == e["src"]).select(
            F.col("dst").alias("node"), (F.col("cost") + F.col("weight")).alias("cost"),
            F.concat("path", F.array("dst")).alias("path"))
        step = step.join(reached.select("node"), "node", "left_anti")
        best = step.groupBy("node").agg(F.min(F.struct("cost", "path")).alias("b"))
        hops += 1
        frontier = materialize(best.select("node", F.lit(hops).alias("hops"), "b.cost", "b.path"), spark, "hops_level")
        if frontier.isEmpty():
            break
        if hops > limit:
            raise RuntimeError("breadth-first search did not settle")
        reached = reached.unionByName(frontier)
        if hops % compact_every == 0:
            reached = materialize(reached, spark, "hops_reached")
    return reached


def cheapest_paths(edges: DataFrame, source: str, compact_every: int = 4) -> DataFrame:
    """Least-cost routes (non-negative weights): ``(node, cost, hops, path)`` for every reachable place.

    Ties by fewer edges, then the lexicographically smallest path.  Each round
    relaxes the edges out of the places whose best route just improved; the
    improvements are written each round and the table of best routes every
    ``compact_every`` rounds.
    """
    spark = edges.sparkSession
    e = materialize(edges.select("src", "dst", "weight"), spark, "paths_edges")
    limit = _node_count(e)
    best = spark.createDataFrame([(source, 0, 0, [source])], "node string, cost bigint, hops int, path array<string>")
    frontier = best
    rounds = 0
    while True:
        step = frontier.join(e, frontier["node"] == e["src"]).select(
            F.col("dst").alias("node"), (F.col("cost") + F.col("weight")).alias("cost"),
            (F.col("hops") + 1).alias("hops"), F.concat("path", F.array("dst")).alias("path"))
        cand = step.groupBy("node").agg(F.min(F.struct("cost", "hops", "path")).alias("c"))
        cur = best.select("node", F.struct("cost", "hops", "path").alias("o"))
        improved = cand.join(cur, "node", "left").filter(F.col("o").isNull() | (F.col("c") < F.col("o"))).select(
            "node", "c.cost", "c.hops", "c.path")
        improved = materialize(improved, spark, "paths_improved")
        if improved.isEmpty():
            break
        rounds += 1
        if rounds > limit:
            raise RuntimeError("least-cost search did not settle")
        best = best.join(improved.select("node"), "node", "left_anti").unionByName(improved)
        if rounds % compact_every == 0:
            best = materialize(best, spark, "paths_best")
        frontier = improved
    return best
