"""Regularity of a bus service from its pings: stays at stops, headways, transfers and spells of congestion.

Rows that follow each other in time are compared within time slices, and the row before a slice comes from a
table with one row per slice, so a busy vehicle or stop spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import utc_date
from tessera.operators.common import broadcast_if_small


def with_previous(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "previous", slice_by: str = "hour") -> DataFrame:
    """``df`` with the ``order`` columns of the row before each, among rows equal in ``by``, as a struct ``name``.

    ``order`` starts with a timestamp.  The first row has none; among rows equal in all of ``order`` any may come first.
    """
    keys = [*by, "_slice"]
    rows = df.withColumn("_slice", F.date_trunc(slice_by, order[0])).withColumn("_own", F.struct(*order))
    ends = rows.groupBy(*keys).agg(F.max("_own").alias("_end"))
    before = ends.withColumn("_before", F.lag("_end").over(Window.partitionBy(*by).orderBy("_slice"))).drop("_end")
    near = rows.withColumn("_near", F.lag("_own").over(Window.partitionBy(*keys).orderBy(*order)))
    return near.join(before, keys).select(*df.columns, F.coalesce("_near", "_before").alias(name))


def stop_arrivals(pings: DataFrame) -> DataFrame:
    """When a vehicle came to a stop: ``(vehicle_id, day, line_id, stop_id, ts)``.

    A stay is a longest run of a vehicle's at-stop pings of one UTC date with the same line and stop, in order of
    time, line and stop.  Its first ping is the arrival.  Repeated pings count once.
    """
    rows = pings.filter((F.col("at_stop") == 1) & (F.col("stop_id") != -1)).select(
        "vehicle_id", utc_date("ts").alias("day"), "ts", "line_id", "stop_id").distinct()
    last = with_previous(rows, ["vehicle_id", "day"], ["ts", "line_id", "stop_id"])
    goes_on = (F.col("previous.line_id") == F.col("line_id")) & (F.col("previous.stop_id") == F.col("stop_id"))
    return last.filter(~F.coalesce(goes_on, F.lit(False))).drop("previous")


def stop_headways(pings: DataFrame) -> DataFrame:
    """Seconds between successive arrivals of a line at a stop, by line and stop; each UTC date starts anew."""
    arrivals = with_previous(stop_arrivals(pings), ["line_id", "stop_id", "day"], ["ts", "vehicle_id"])
    gap = (F.unix_micros("ts") - F.unix_micros("previous.ts")) / 1e6
    return arrivals.groupBy("line_id", "stop_id").agg(
        F.count("*").alias("n_arrivals"), F.count("previous.ts").alias("n_headways"),
        F.avg(gap).alias("avg_headway_s"), F.max(gap).alias("max_headway_s"))


def transfer_waits(pings: DataFrame, horizon_s: int = 1800) -> DataFrame:
    """How often and how soon a line's at-stop pings are followed by another line at the same stop, by stop and pair of lines.

    The timeline is cut into slices of ``horizon_s``: the next ping of the other line is in the same slice,
    or it is the first one of the slice after, or it comes too late.  Both ends of the horizon count.
    """
    micros = horizon_s * 1_000_000
    rows = pings.filter((F.col("at_stop") == 1) & (F.col("stop_id") != -1)).select(
        "stop_id", "line_id", F.unix_micros("ts").alias("t")).distinct()
    lines = rows.groupBy("stop_id").agg(F.collect_set("line_id").alias("lines"))
    asked = rows.join(broadcast_if_small(lines, 100_000), "stop_id").select(
        "stop_id", F.explode("lines").alias("to_line"), F.col("line_id").alias("from_line"), "t").filter("from_line <> to_line")
    none = F.lit(None)
    both = asked.withColumn("next", none.cast("long")).unionByName(rows.select(
        "stop_id", F.col("line_id").alias("to_line"), none.cast("int").alias("from_line"), "t", F.col("t").alias("next")))
    both = both.withColumn("slice", F.floor(F.col("t") / micros))
    keys = ["stop_id", "to_line", "slice"]
    # Latest first, and pings before the questions of the same instant: the last ping seen is the next one.
    order = Window.partitionBy(*keys).orderBy(F.desc("t"), F.asc_nulls_last("next")).rowsBetween(Window.unboundedPreceding, 0)
    first = both.groupBy(*keys).agg(F.min("next").alias("later")).withColumn("slice", F.col("slice") - 1)
    near = both.withColumn("near", F.last("next", ignorenulls=True).over(order)).filter(F.col("from_line").isNotNull())
    wait = F.coalesce("near", "later") - F.col("t")
    return near.join(first, keys, "left").withColumn("wait", F.when(wait <= micros, wait / 1e6)).groupBy(
        "stop_id", "from_line", "to_line").agg(
        F.count("*").alias("n_from"), F.count("wait").alias("n_connected"), F.avg("wait").alias("avg_wait_s"))


def congestion_spells(pings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Longest runs of hours in which more than ``threshold`` percent of a line's pings are congested, with their share over the run.

    Hours are counted from 1970 in UTC, so runs go on over midnight and month ends; an hour without pings ends one.
    """
    hours = pings.groupBy("line_id", F.floor(F.unix_seconds("ts") / 3600).alias("hour")).agg(
        F.sum("congestion").alias("c"), F.count("*").alias("n")).filter(F.col("c") * 100 > F.col("n") * threshold)
    # Within a run, the hour less its rank stays the same.
    rank = F.row_number().over(Window.partitionBy("line_id").orderBy("hour"))
    return hours.withColumn("run", F.col("hour") - rank).groupBy("line_id", "run").agg(
        F.timestamp_seconds(F.min("hour") * 3600).alias("spell_start"), F.timestamp_seconds(F.max("hour") * 3600 + 3600).alias("spell_end"),
        F.count("*").cast("int").alias("n_hours"), F.sum("n").alias("n_pings"),
        (F.sum("c") * 100 / F.sum("n")).alias("percentage")).drop("run")
