"""Telemetry jobs over the ping table and the raw ping line feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import service
from tessera.operators import telemetry as ops
from tessera.session import read_table, run_dir, table_path
from tessera.sources.pings import PING_COLUMNS, parse_ping_lines, read_pings

ITINERARY_START = dt.datetime(2024, 3, 14, 8, 59, 59, tzinfo=dt.timezone.utc)


def _pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pings(spark, table_path(data_dir, "pings"))


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between successive buses of every line at every stop."""
    return service.stop_headways(_pings(spark, data_dir))


def line_transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stop and pair of lines, how often and how soon one line follows the other within half an hour."""
    return service.transfer_waits(_pings(spark, data_dir), horizon_s=1800)


def line_congestion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken stretches of hours with more than 10 % congested pings, for every line."""
    return service.congestion_spells(_pings(spark, data_dir), threshold=10.0)


def hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday morning mean delay per hour of line 40 at stop 279."""
    return ops.hourly_delay(_pings(spark, data_dir), line=40, stop=279, hours=("07", "08", "09"))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which vehicle 33145 served the most distinct lines."""
    return ops.busiest_days(_pings(spark, data_dir), vehicle=33145)


def congested_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-and-hour slots above 10 % congested pings."""
    return ops.congested_hours(_pings(spark, data_dir), threshold=10.0)


def next_vehicle_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first vehicle at stop 1935 within 30 minutes of 2024-03-14 08:59:59 UTC and its stops."""
    return ops.next_vehicle_itinerary(_pings(spark, data_dir), ITINERARY_START, stop=1935, horizon_s=1800)


def line_stop_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday delay report for every line, stop and hour."""
    return ops.line_stop_hourly_delay(_pings(spark, data_dir))


def vehicle_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings and distinct lines per vehicle and day."""
    return ops.vehicle_daily_lines(_pings(spark, data_dir))


def ping_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated and re-sent pings; the result is written as a table and read back."""
    path = run_dir(spark, "ping_dedup")
    ops.dedup_pings(_pings(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def line_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay quartiles per line."""
    return ops.line_delay_quartiles(_pings(spark, data_dir))


def daily_distinct_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicles per line and day."""
    return ops.daily_distinct_vehicles(_pings(spark, data_dir))


def line_on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday share of at-stop pings within a minute of the timetable, per line and hour."""
    return ops.on_time_share(_pings(spark, data_dir), tolerance_s=60)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each arrival file delivered its pings: rows more than an hour behind and the largest lag."""
    return ops.feed_lateness(_pings(spark, data_dir), late_after_s=3600)


def ingest_ping_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw ping lines once and write them split by verdict under ``out_dir``.

    Returns ``(valid, quarantine)``: the typed pings and the rejected lines with
    their reason, both read back from the written table.  Their counts add up
    to the input's.
    """
    parsed = parse_ping_lines(lines).withColumn("verdict", F.when(F.col("reason").isNull(), "valid").otherwise("rejected"))
    parsed.write.partitionBy("verdict").parquet(out_dir)
    table = spark.read.parquet(out_dir)
    keys = [c for c in lines.columns if c != "line"]
    valid = table.filter(F.col("verdict") == "valid").select(*keys, *PING_COLUMNS)
    rejected = table.filter(F.col("verdict") == "rejected").select(*keys, "line", "reason")
    return valid, rejected


def ping_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pings of the raw line feed; rejected lines go to a quarantine table beside them."""
    valid, _ = ingest_ping_lines(spark, read_table(spark, data_dir, "ping_lines"), run_dir(spark, "ping_ingest"))
    return valid


# Expected results as DuckDB SQL, for the telemetry jobs; timestamps are UTC instants.
_ROUND2 = "sign({s})::BIGINT * ((2 * {q} * abs({s}) + {n}) // (2 * {n})) / 100.0"

HOURLY_DELAY_SQL = f"""
SELECT strftime(ts AT TIME ZONE 'UTC', '%H') AS hour,
       {_ROUND2.format(s='sum(delay_s)', n='count(delay_s)', q=100)} AS avg_delay
FROM pings
WHERE line_id = 40 AND stop_id = 279 AND at_stop = 1 AND delay_s IS NOT NULL
  AND isodow(ts AT TIME ZONE 'UTC') <= 5
  AND strftime(ts AT TIME ZONE 'UTC', '%H') IN ('07', '08', '09')
GROUP BY 1
"""

BUSIEST_DAYS_SQL = """
WITH d AS (
  SELECT strftime(ts AT TIME ZONE 'UTC', '%d') AS day, list_sort(list_distinct(list(line_id))) AS line_ids
  FROM pings WHERE vehicle_id = 33145 GROUP BY 1)
SELECT day, line_ids FROM d WHERE len(line_ids) = (SELECT max(len(line_ids)) FROM d)
"""

CONGESTED_HOURS_SQL = f"""
SELECT * FROM (
  SELECT strftime(ts AT TIME ZONE 'UTC', '%d') AS day, strftime(ts AT TIME ZONE 'UTC', '%H') AS hour,
         {_ROUND2.format(s='sum(congestion)', n='count(*)', q=10000)} AS percentage
  FROM pings GROUP BY 1, 2)
WHERE percentage > 10.0
"""

LINE_STOP_HOURLY_DELAY_SQL = f"""
SELECT line_id, stop_id, strftime(ts AT TIME ZONE 'UTC', '%H') AS hour, count(*) AS n_pings,
       {_ROUND2.format(s='sum(delay_s)', n='count(delay_s)', q=100)} AS avg_delay, max(delay_s) AS max_delay
FROM pings
WHERE at_stop = 1 AND stop_id <> -1 AND delay_s IS NOT NULL AND isodow(ts AT TIME ZONE 'UTC') <= 5
GROUP BY 1, 2, 3
"""

VEHICLE_DAILY_LINES_SQL = """
SELECT vehicle_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_pings,
       CAST(count(DISTINCT line_id) AS INTEGER) AS n_lines, list_sort(list_distinct(list(line_id))) AS line_ids
FROM pings GROUP BY 1, 2
"""

PING_DEDUP_SQL = """
SELECT ts, line_id, pattern_id, congestion, lon, lat, delay_s, vehicle_id, stop_id, at_stop,
       min(arrived_at) AS first_arrived_at, arg_min(source_file, (arrived_at, source_file)) AS first_source_file,
       count(*) AS copies
FROM pings GROUP BY ALL
"""

DAILY_DISTINCT_VEHICLES_SQL = """
SELECT line_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT vehicle_id) AS vehicles
FROM pings GROUP BY 1, 2
"""

NEXT_VEHICLE_ITINERARY_SQL = """
WITH w AS (
  SELECT * FROM pings WHERE at_stop = 1
    AND ts BETWEEN TIMESTAMPTZ '2024-03-14 08:59:59+00' AND TIMESTAMPTZ '2024-03-14 09:29:59+00'),
v AS (SELECT vehicle_id FROM w WHERE stop_id = 1935 ORDER BY ts, vehicle_id LIMIT 1)
SELECT vehicle_id, list({'time': ts, 'stop': stop_id} ORDER BY ts, stop_id) AS stations
FROM w WHERE vehicle_id IN (SELECT vehicle_id FROM v) GROUP BY 1
"""

PING_INGEST_SQL = r"""
WITH t AS (
  SELECT source_file, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM ping_lines),
f AS (SELECT source_file, line_no, string_split(l, ',') AS p FROM t),
c AS (
  SELECT *, try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS tsv FROM f
  WHERE len(p) = 10 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(p[2], '-?[0-9]+') AND regexp_full_match(p[4], '-?[0-9]+')
    AND regexp_full_match(p[7], '-?[0-9]+') AND regexp_full_match(p[8], '-?[0-9]+')
    AND regexp_full_match(p[9], '-?[0-9]+') AND regexp_full_match(p[10], '-?[0-9]+')
    AND regexp_full_match(p[5], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(p[6], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL
    AND TRY_CAST(p[7] AS INTEGER) IS NOT NULL AND TRY_CAST(p[8] AS BIGINT) IS NOT NULL
    AND TRY_CAST(p[9] AS INTEGER) IS NOT NULL AND TRY_CAST(p[10] AS INTEGER) IS NOT NULL)
SELECT source_file, line_no, timezone('UTC', tsv) AS ts, CAST(p[2] AS INTEGER) AS line_id,
       nullif(p[3], '') AS pattern_id, CAST(p[4] AS INTEGER) AS congestion, CAST(p[5] AS DOUBLE) AS lon,
       CAST(p[6] AS DOUBLE) AS lat, CAST(p[7] AS INTEGER) AS delay_s, CAST(p[8] AS BIGINT) AS vehicle_id,
       CAST(p[9] AS INTEGER) AS stop_id, CAST(p[10] AS INTEGER) AS at_stop
FROM c WHERE tsv IS NOT NULL
"""

LINE_ON_TIME_SHARE_SQL = f"""
SELECT line_id, strftime(ts AT TIME ZONE 'UTC', '%H') AS hour, count(*) AS n_pings,
       {_ROUND2.format(s='sum((abs(delay_s) <= 60)::INTEGER)', n='count(*)', q=10000)} AS on_time_pct
FROM pings WHERE at_stop = 1 AND delay_s IS NOT NULL AND isodow(ts AT TIME ZONE 'UTC') <= 5
GROUP BY 1, 2
"""

FEED_LATENESS_SQL = """
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(ts) > 3600000000) AS n_late,
       max(epoch_us(arrived_at) - epoch_us(ts)) / 1000000 AS max_lag_s
FROM pings GROUP BY 1
"""

STOP_HEADWAYS_SQL = """
WITH r AS (SELECT DISTINCT vehicle_id, (ts AT TIME ZONE 'UTC')::DATE AS day, ts, line_id, stop_id
  FROM pings WHERE at_stop = 1 AND stop_id <> -1),
p AS (SELECT *, lag((line_id, stop_id)) OVER (PARTITION BY vehicle_id, day ORDER BY ts, line_id, stop_id) AS before FROM r),
a AS (SELECT * FROM p WHERE before IS NULL OR before <> (line_id, stop_id)),
h AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY line_id, stop_id, day ORDER BY ts))) / 1e6 AS gap FROM a)
SELECT line_id, stop_id, count(*) AS n_arrivals, count(gap) AS n_headways, avg(gap) AS avg_headway_s, max(gap) AS max_headway_s
FROM h GROUP BY 1, 2
"""

LINE_TRANSFER_WAITS_SQL = """
WITH r AS (SELECT DISTINCT stop_id, line_id, epoch_us(ts) AS t FROM pings WHERE at_stop = 1 AND stop_id <> -1),
l AS (SELECT DISTINCT stop_id, line_id AS to_line FROM r),
q AS (SELECT r.stop_id, r.line_id AS from_line, l.to_line, r.t FROM r JOIN l ON l.stop_id = r.stop_id AND l.to_line <> r.line_id),
n AS (SELECT q.*, r.t - q.t AS wait FROM q ASOF LEFT JOIN r ON r.stop_id = q.stop_id AND r.line_id = q.to_line AND r.t >= q.t)
SELECT stop_id, from_line, to_line, count(*) AS n_from, count(*) FILTER (WHERE wait <= 1800000000) AS n_connected,
       avg(wait / 1e6) FILTER (WHERE wait <= 1800000000) AS avg_wait_s
FROM n GROUP BY 1, 2, 3
"""

LINE_CONGESTION_SPELLS_SQL = """
WITH h AS (SELECT line_id, epoch_us(ts) // 3600000000 AS hour, sum(congestion) AS c, count(*) AS n FROM pings GROUP BY 1, 2),
k AS (SELECT *, hour - row_number() OVER (PARTITION BY line_id ORDER BY hour) AS run FROM h WHERE 10 * c > n)
SELECT line_id, to_timestamp(min(hour) * 3600) AS spell_start, to_timestamp(max(hour) * 3600 + 3600) AS spell_end,
       count(*)::INTEGER AS n_hours, sum(n)::BIGINT AS n_pings, 100.0 * sum(c) / sum(n) AS percentage
FROM k GROUP BY line_id, run
"""
