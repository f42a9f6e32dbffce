"""Reports over vehicle pings: delays, busiest days, congestion, itineraries.

All functions take a ping DataFrame (see ``tessera.sources.pings``) and return
a DataFrame; the same functions serve batch tables and micro-batches.  Calendar
parts are UTC; means are rounded exactly, halves away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import round_ratio, utc_date, utc_day, utc_hour, weekday_utc
from tessera.operators.relational import top_with_ties

MORNING = ("07", "08", "09")


def _utc(t: dt.datetime) -> dt.datetime:
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def weekday_stop_pings(pings: DataFrame, line: int | None = None, stop: int | None = None,
                       hours: Sequence[str] | None = None) -> DataFrame:
    """At-stop pings with a delay on Monday to Friday (UTC), optionally of one line, stop and hour list.

    Adds ``hour``.  The equality filters are on stored columns so they reach the
    parquet scan.
    """
    cond = (F.col("at_stop") == 1) & F.col("delay_s").isNotNull()
    if line is not None:
        cond &= F.col("line_id") == line
    if stop is not None:
        cond &= F.col("stop_id") == stop
    out = pings.filter(cond).filter(weekday_utc("ts") < 5).withColumn("hour", utc_hour("ts"))
    if hours is not None:
        out = out.filter(F.col("hour").isin(list(hours)))
    return out


def hourly_delay(pings: DataFrame, line: int = 40, stop: int = 279, hours: Sequence[str] = MORNING,
                 sort: bool = True) -> DataFrame:
    """Mean delay per hour of one line standing at one stop on weekdays: ``(hour, avg_delay)``.

    Every ping counts (not every visit).  Ascending by delay, then hour.
    """
    rows = weekday_stop_pings(pings, line, stop, hours)
    out = rows.groupBy("hour").agg(round_ratio(F.sum("delay_s"), F.count("delay_s")).alias("avg_delay"))
    return out.orderBy("avg_delay", "hour") if sort else out


def line_stop_hourly_delay(pings: DataFrame) -> DataFrame:
    """Weekday at-stop ping count, mean and largest delay per line, stop and hour of day."""
    rows = weekday_stop_pings(pings).filter(F.col("stop_id") != -1)
    return rows.groupBy("line_id", "stop_id", "hour").agg(
        F.count("*").alias("n_pings"),
        round_ratio(F.sum("delay_s"), F.count("delay_s")).alias("avg_delay"),
        F.max("delay_s").alias("max_delay"),
    )


def day_lines(pings: DataFrame, vehicle: int, by: Sequence[str] = ()) -> DataFrame:
    """Distinct lines of one vehicle per day of month (and ``by`` keys): ``(*by, day, line_ids)``."""
    return (
        pings.filter(F.col("vehicle_id") == vehicle)
        .groupBy(*by, utc_day("ts").alias("day"))
        .agg(F.sort_array(F.collect_set("line_id")).alias("line_ids"))
    )


def busiest_days(pings: DataFrame, vehicle: int = 33145, by: Sequence[str] = (), sort: bool = True) -> DataFrame:
    """Days on which the vehicle served the most distinct lines, all ties: ``(*by, day, line_ids)``.

    ``by`` computes the maximum separately per group (for example per arrival file).
    """
    days = day_lines(pings, vehicle, by).withColumn("n_lines", F.size("line_ids"))
    out = top_with_ties(days, "n_lines", by).drop("n_lines")
    return out.orderBy(*by, "day") if sort else out


def congestion_by_hour(pings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Congested share per (``by``, day of month, hour) in percent, rounded: ``(*by, day, hour, percentage)``."""
    return pings.groupBy(*by, utc_day("ts").alias("day"), utc_hour("ts").alias("hour")).agg(
        round_ratio(F.sum("congestion"), F.count("*"), scale=100).alias("percentage")
    )


def congested_hours(pings: DataFrame, threshold: float = 10.0, sort: bool = True) -> DataFrame:
    """Day-and-hour slots whose rounded congested percentage is strictly above ``threshold``."""
    out = congestion_by_hour(pings).filter(F.col("percentage") > threshold)
    return out.orderBy(F.desc("percentage"), "day", "hour") if sort else out


def in_horizon(ts_col: str, start: dt.datetime, seconds: int, closed: bool = True):
    """``start <= ts <= start + seconds`` (closed) or the open interval."""
    lo = F.lit(_utc(start))
    hi = F.lit(_utc(start) + dt.timedelta(seconds=seconds))
    c = F.col(ts_col)
    return c.between(lo, hi) if closed else (c > lo) & (c < hi)


def next_vehicle_itinerary(pings: DataFrame, start: dt.datetime, stop: int = 1935, horizon_s: int = 1800,
                           closed: bool = True) -> DataFrame:
    """The first vehicle at ``stop`` in the horizon and all its at-stop pings there.

    The vehicle is the one with the earliest at-stop ping at the stop (ties by
    smaller id).  Its stations are every at-stop ping of it in the horizon, any
    stop, sorted by time then stop: ``(vehicle_id, stations array<struct<time, stop>>)``.
    """
    window = pings.filter((F.col("at_stop") == 1) & in_horizon("ts", start, horizon_s, closed))
    first = (
        window.filter(F.col("stop_id") == stop)
        .orderBy("ts", "vehicle_id")
        .limit(1)
        .select("vehicle_id")
    )
    return (
        window.join(F.broadcast(first), "vehicle_id")
        .groupBy("vehicle_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("ts").alias("time"), F.col("stop_id").alias("stop")))).alias("stations"))
    )


def vehicle_daily_lines(pings: DataFrame) -> DataFrame:
    """Pings and distinct lines per vehicle and UTC calendar day."""
    return (
        pings.groupBy("vehicle_id", utc_date("ts").alias("day"))
        .agg(F.count("*").alias("n_pings"), F.sort_array(F.collect_set("line_id")).alias("line_ids"))
        .select("vehicle_id", "day", "n_pings", F.size("line_ids").alias("n_lines"), "line_ids")
    )


PING_KEY = ["ts", "line_id", "pattern_id", "congestion", "lon", "lat", "delay_s", "vehicle_id", "stop_id", "at_stop"]


def dedup_pings(pings: DataFrame) -> DataFrame:
    """One row per distinct ping (nulls equal), with the earliest arrival, its file and the copy count."""
    first = F.min(F.struct("arrived_at", "source_file"))
    return pings.groupBy(*PING_KEY).agg(
        first.alias("_first"), F.count("*").alias("copies")
    ).select(*PING_KEY, F.col("_first.arrived_at").alias("first_arrived_at"),
             F.col("_first.source_file").alias("first_source_file"), "copies")


def line_delay_quartiles(pings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate delay quartiles per line from a mergeable quantile sketch, with the exact value count.

    ``percentile_approx`` keeps a bounded summary per line and partial summaries
    merge map-side, so a hot line never gathers its raw values in one task; the
    rank error is at most ``1 / accuracy`` of the line's count.
    """
    q = F.percentile_approx("delay_s", [0.25, 0.5, 0.75], accuracy)
    return (
        pings.filter(F.col("delay_s").isNotNull())
        .groupBy("line_id")
        .agg(F.count("delay_s").alias("n_values"), q.alias("_q"))
        .select("line_id", "n_values", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


def daily_distinct_vehicles(pings: DataFrame, sketch: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct vehicles per line and UTC day.

    Vehicles per line-day are few, so the distinct (line, day, vehicle) keys
    collapse map-side and an exact two-level count costs less shuffle than one
    HyperLogLog sketch per group; that exact plan is the default.  With
    ``sketch=True`` groups are estimated by HyperLogLog++ (relative error
    ``rsd``), for feeds where vehicles per group run into the millions.
    """
    keyed = pings.select("line_id", utc_date("ts").alias("day"), "vehicle_id")
    if not sketch:
        return keyed.groupBy("line_id", "day").agg(F.count_distinct("vehicle_id").alias("vehicles"))
    return keyed.groupBy("line_id", "day").agg(F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"))


def on_time_share(pings: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Weekday punctuality per line and hour: at-stop pings, and the percentage within ``tolerance_s`` of the timetable."""
    rows = weekday_stop_pings(pings)
    on_time = (F.abs(F.col("delay_s")) <= tolerance_s).cast("int")
    return rows.groupBy("line_id", "hour").agg(
        F.count("*").alias("n_pings"), round_ratio(F.sum(on_time), F.count("*"), scale=100).alias("on_time_pct"))


def feed_lateness(pings: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per arrival file: rows, rows that arrived more than ``late_after_s`` after they were taken, and the largest lag."""
    lag = F.unix_micros("arrived_at") - F.unix_micros("ts")
    return pings.groupBy("source_file").agg(
        F.count("*").alias("n_rows"), F.count_if(lag > late_after_s * 1_000_000).alias("n_late"),
        (F.max(lag) / 1_000_000).alias("max_lag_s"))
