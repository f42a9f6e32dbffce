"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace


def _toward_least(links: DataFrame) -> DataFrame:
    """Each row's ``u`` and ``v`` are both linked to the least of ``u`` and its ``v`` values."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return links.join(least, "u")


def connected_components(links: DataFrame, a: str, b: str, work: Workspace) -> DataFrame:
    """``(id, component_id)`` for every id in ``links``; the component id is its smallest member.

    Every round first ties each id's larger neighbours to its smallest
    neighbour, then does the same for the smaller ones, until every id hangs
    directly on the smallest of its component.  A round is two grouped minima
    and two joins, so an id with very many links is combined map-side and its
    rows can be split over tasks; the number of rounds grows with the logarithm
    of the longest chain.  Links that are null on a side or join an id with
    itself are ignored.
    """
    now = work.keep(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .filter("u <> v").distinct(), "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _toward_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = work.keep(large.filter("u <> v").distinct(), "links")
        tied = _toward_least(large)
        small = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            tied.select("u", F.col("m").alias("v")))
        after = work.keep(small.filter("u <> v").distinct(), "links")
        work.drop(now, large)
        now = after
        new = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return now.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        now.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
