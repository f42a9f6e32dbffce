"""The relational building blocks and scalar functions, each as a job over the ping, sample and corpus tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import utc_date, utc_day, utc_hour, utc_wall, weekday_utc
from tessera.operators import relational as rel
from tessera.operators import telemetry as tm
from tessera.session import read_table, table_path
from tessera.sources.pings import read_pings

START = dt.datetime(2024, 3, 14, 8, 59, 59, tzinfo=dt.timezone.utc)


def _pings(spark, data_dir):
    return read_pings(spark, table_path(data_dir, "pings"))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings reduced to time, line, vehicle and delay in minutes."""
    return rel.project(_pings(spark, data_dir), keep=["ts", "line_id", "vehicle_id", "delay_s"],
                       drop=["delay_s"], delay_min=F.col("delay_s") / 60.0)


def select_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-stop pings of line 40 at stop 279 in hours 07-09 (UTC)."""
    p = _pings(spark, data_dir)
    return p.filter((F.col("line_id") == 40) & (F.col("stop_id") == 279) & (F.col("at_stop") == 1)).filter(
        utc_hour("ts").isin("07", "08", "09"))


def weekdays_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings taken Monday to Friday (UTC)."""
    return _pings(spark, data_dir).filter(weekday_utc("ts") < 5)


def within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings in the closed half hour from 2024-03-14 08:59:59 UTC."""
    return _pings(spark, data_dir).filter(tm.in_horizon("ts", START, 1800, closed=True))


def keep_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings of every line that vehicle 33145 ever served."""
    p = _pings(spark, data_dir)
    lines = p.filter(F.col("vehicle_id") == 33145).select("line_id").distinct()
    return rel.keep_matching(p, lines, ["line_id"])


def filter_by_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings whose delay is above the mean delay of all pings."""
    p = _pings(spark, data_dir)
    return rel.filter_by_scalar(p, p.agg(F.avg("delay_s").alias("_mean")), F.col("delay_s") > F.col("_mean")).drop("_mean")


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each at-stop ping with its line's number of distinct stops (0 for a line without at-stop rows)."""
    p = _pings(spark, data_dir)
    per_line = p.filter(F.col("at_stop") == 1).groupBy("line_id").agg(F.count_distinct("stop_id").alias("n_stops"))
    return rel.lookup(p.select("ts", "vehicle_id", "line_id"), per_line, "line_id", "n_stops", default=0)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per line and UTC hour, for groups whose mean is above 60 seconds."""
    p = _pings(spark, data_dir).withColumn("hour", utc_hour("ts"))
    return rel.group_mean(p, ["line_id", "hour"], "delay_s", above=60.0)


def group_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings and distinct vehicles per UTC calendar day."""
    return rel.group_distinct_count(_pings(spark, data_dir).withColumn("day", utc_date("ts")), ["day"], "vehicle_id")


def group_sorted_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct lines of every vehicle."""
    return rel.group_sorted_set(_pings(spark, data_dir), ["vehicle_id"], "line_id")


def group_ordered_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and UTC day, its at-stop pings as (time, stop) records in time order."""
    p = _pings(spark, data_dir).filter(F.col("at_stop") == 1).select(
        "vehicle_id", utc_date("ts").alias("day"), F.col("ts").alias("time"), F.col("stop_id").alias("stop"))
    return rel.group_ordered_list(p, ["vehicle_id", "day"], ["time", "stop"], "stations")


def top_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the stop or stops with the most at-stop pings (all ties)."""
    counts = _pings(spark, data_dir).filter((F.col("at_stop") == 1) & (F.col("stop_id") != -1)).groupBy(
        "line_id", "stop_id").agg(F.count("*").alias("n_pings"))
    return rel.top_with_ties(counts, "n_pings", ["line_id"])


def sorted_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest-running pings (largest delay, then earliest time and smallest vehicle)."""
    p = _pings(spark, data_dir).filter(F.col("delay_s").isNotNull()).select("ts", "vehicle_id", "line_id", "delay_s")
    return rel.sorted_head(p, [F.desc("delay_s"), "ts", "vehicle_id", "line_id"], 10)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (vehicle, line) pair once, with the time and stop of its earliest ping."""
    p = _pings(spark, data_dir).select("vehicle_id", "line_id", "ts", "stop_id")
    return rel.dedup_keep_first(p, ["vehicle_id", "line_id"], "ts")


def date_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every ping time (UTC): date, day, hour, weekday and its name, time plus 30 s, text form."""
    w = utc_wall("ts")
    return _pings(spark, data_dir).select(
        "ts", utc_date("ts").alias("date"), utc_day("ts").alias("day"), utc_hour("ts").alias("hour"),
        weekday_utc("ts").alias("weekday"), F.date_format(w, "EEEE").alias("weekday_name"),
        F.timestamp_add("SECOND", F.lit(30), F.col("ts")).alias("plus_30s"),
        F.date_format(w, "yyyy-MM-dd HH:mm:ss").alias("text"))


def string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text operations on route patterns: line part, direction letter, lower case, trimmed, masked digits, flags."""
    p = _pings(spark, data_dir).filter(F.col("pattern_id").isNotNull()).select("pattern_id").distinct()
    return p.select(
        "pattern_id", F.substring("pattern_id", 1, 3).alias("line_part"), F.substring("pattern_id", 4, 1).alias("direction"),
        F.lower("pattern_id").alias("lower"), F.trim("pattern_id").alias("trimmed"),
        F.regexp_replace("pattern_id", "[0-9]", "#").alias("masked"), F.col("pattern_id").rlike("^[0-9]{3}[AB]").alias("well_formed"),
        F.translate("pattern_id", "AB", "ab").alias("translated"),
        F.concat_ws("-", F.substring("pattern_id", 1, 3), F.substring("pattern_id", 5, 4)).alias("joined"),
        F.get(F.split("pattern_id", "[AB]"), 0).alias("before_letter"))


def math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric operations on samples: cast, percentage of the first two features, rounding, vector length, reciprocal."""
    s = read_table(spark, data_dir, "samples")
    xs = [F.col(f"x{i}") for i in range(12)]
    norm = F.sqrt(sum((x * x for x in xs), F.lit(0.0)))
    return s.select(
        "sample_id", F.col("target").cast("int").alias("target_int"),
        (100 * F.try_divide(F.col("x0"), F.abs(F.col("x0")) + F.abs(F.col("x1")))).alias("x0_share_pct"),
        F.round("target", 2).alias("target_2dp"), norm.alias("norm"), F.try_divide(F.lit(1.0), F.col("x0")).alias("inv_x0"))


def array_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array operations on chat line words: size, sorted, distinct, reversed, padded to 25 or more, first two as a struct."""
    lines = read_table(spark, data_dir, "corpus_lines").filter(F.col("file") == "chat")
    w = F.split(F.lower("text"), " ", -1)
    n = F.size(w)
    return lines.select(
        "line_no", n.alias("n_words"), F.sort_array(w).alias("sorted"), F.array_distinct(w).alias("distinct"),
        F.reverse(w).alias("reversed"),
        F.concat(w, F.array_repeat(F.lit("<pad>"), F.greatest(F.lit(25) - n, F.lit(0)))).alias("padded"),
        F.struct(F.get(w, 0).alias("first"), F.get(w, 1).alias("second")).alias("head"))


# Expected results as DuckDB SQL.
_H = "strftime(ts AT TIME ZONE 'UTC', '%H')"
SELECT_PINGS_SQL = f"SELECT * FROM pings WHERE line_id = 40 AND stop_id = 279 AND at_stop = 1 AND {_H} IN ('07', '08', '09')"
PROJECT_SQL = "SELECT ts, line_id, vehicle_id, delay_s / 60.0 AS delay_min FROM pings"
WEEKDAYS_ONLY_SQL = "SELECT * FROM pings WHERE isodow(ts AT TIME ZONE 'UTC') <= 5"
WITHIN_HORIZON_SQL = ("SELECT * FROM pings WHERE ts BETWEEN TIMESTAMPTZ '2024-03-14 08:59:59+00' "
                      "AND TIMESTAMPTZ '2024-03-14 09:29:59+00'")
KEEP_MATCHING_SQL = "SELECT * FROM pings WHERE line_id IN (SELECT line_id FROM pings WHERE vehicle_id = 33145)"
FILTER_BY_SCALAR_SQL = "SELECT * FROM pings WHERE delay_s > (SELECT avg(delay_s) FROM pings)"
LOOKUP_SQL = """
SELECT p.line_id, ts, vehicle_id, coalesce(n_stops, 0) AS n_stops FROM pings p
LEFT JOIN (SELECT line_id, count(DISTINCT stop_id) AS n_stops FROM pings WHERE at_stop = 1 GROUP BY 1) s USING (line_id)
"""
GROUP_MEAN_SQL = f"""
SELECT line_id, {_H} AS hour, avg(delay_s) AS avg_delay_s, count(delay_s) AS n FROM pings GROUP BY 1, 2
HAVING avg(delay_s) > 60
"""
GROUP_DISTINCT_COUNT_SQL = ("SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows, "
                            "count(DISTINCT vehicle_id) AS n_vehicle_id FROM pings GROUP BY 1")
GROUP_SORTED_SET_SQL = "SELECT vehicle_id, list_sort(list_distinct(list(line_id))) AS line_ids FROM pings GROUP BY 1"
GROUP_ORDERED_LIST_SQL = """
SELECT vehicle_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, list({'time': ts, 'stop': stop_id} ORDER BY ts, stop_id) AS stations
FROM pings WHERE at_stop = 1 GROUP BY 1, 2
"""
TOP_WITH_TIES_SQL = """
WITH c AS (SELECT line_id, stop_id, count(*) AS n_pings FROM pings WHERE at_stop = 1 AND stop_id <> -1 GROUP BY 1, 2)
SELECT * FROM c QUALIFY n_pings = max(n_pings) OVER (PARTITION BY line_id)
"""
SORTED_HEAD_SQL = ("SELECT ts, vehicle_id, line_id, delay_s FROM pings WHERE delay_s IS NOT NULL "
                   "ORDER BY delay_s DESC, ts, vehicle_id, line_id LIMIT 10")
DEDUP_KEEP_FIRST_SQL = ("SELECT vehicle_id, line_id, min(ts) AS ts, arg_min(stop_id, (ts, stop_id)) AS stop_id "
                        "FROM pings GROUP BY 1, 2")
MATH_FUNCTIONS_SQL = """
SELECT sample_id, CAST(trunc(target) AS INTEGER) AS target_int,
       CASE WHEN abs(x0) + abs(x1) = 0 THEN NULL ELSE 100 * x0 / (abs(x0) + abs(x1)) END AS x0_share_pct,
       round(CAST(target AS DECIMAL(38, 12)), 2)::DOUBLE AS target_2dp,
       sqrt(x0*x0 + x1*x1 + x2*x2 + x3*x3 + x4*x4 + x5*x5 + x6*x6 + x7*x7 + x8*x8 + x9*x9 + x10*x10 + x11*x11) AS norm,
       CASE WHEN x0 = 0 THEN NULL ELSE 1 / x0 END AS inv_x0
FROM samples
"""

DATE_FUNCTIONS_SQL = """
SELECT ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, strftime(ts AT TIME ZONE 'UTC', '%d') AS day,
       strftime(ts AT TIME ZONE 'UTC', '%H') AS hour, (isodow(ts AT TIME ZONE 'UTC') - 1)::INTEGER AS weekday,
       dayname(ts AT TIME ZONE 'UTC') AS weekday_name, ts + INTERVAL 30 SECOND AS plus_30s,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS text
FROM pings
"""
STRING_FUNCTIONS_SQL = """
SELECT pattern_id, substr(pattern_id, 1, 3) AS line_part, substr(pattern_id, 4, 1) AS direction, lower(pattern_id) AS lower,
       trim(pattern_id) AS trimmed, regexp_replace(pattern_id, '[0-9]', '#', 'g') AS masked,
       regexp_matches(pattern_id, '^[0-9]{3}[AB]') AS well_formed, translate(pattern_id, 'AB', 'ab') AS translated,
       concat_ws('-', substr(pattern_id, 1, 3), substr(pattern_id, 5, 4)) AS joined,
       string_split_regex(pattern_id, '[AB]')[1] AS before_letter
FROM (SELECT DISTINCT pattern_id FROM pings WHERE pattern_id IS NOT NULL)
"""
ARRAY_FUNCTIONS_SQL = """
SELECT line_no, len(w)::INTEGER AS n_words, list_sort(w) AS sorted,
       list_filter(w, lambda x, i: list_position(w, x) = i) AS distinct, list_reverse(w) AS reversed,
       list_concat(w, list_transform(range(greatest(25 - len(w), 0)), lambda x: '<pad>')) AS padded,
       {'first': w[1], 'second': w[2]} AS head
FROM (SELECT line_no, string_split(lower(text), ' ') AS w FROM corpus_lines WHERE file = 'chat')
"""
