"""Vehicle telemetry: the typed ping table and the raw CSV line feed.

A ping is one position report of a bus: when it was taken (``ts``), which line
and route pattern the bus served, whether it was in congestion, where it was,
its delay against the timetable in seconds, the closest stop (-1 for none) and
whether it stood at that stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten fields of a ping, in CSV order.
PING_FIELDS = [
    ("ts", T.TimestampType()),
    ("line_id", T.IntegerType()),
    ("pattern_id", T.StringType()),
    ("congestion", T.IntegerType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
    ("delay_s", T.IntegerType()),
    ("vehicle_id", T.LongType()),
    ("stop_id", T.IntegerType()),
    ("at_stop", T.IntegerType()),
]

# The stored ping table: the ten fields plus when and in which arrival file the ping reached the feed.
PING_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in PING_FIELDS]
    + [T.StructField("arrived_at", T.TimestampType()), T.StructField("source_file", T.StringType())]
)

PING_COLUMNS = [n for n, _ in PING_FIELDS]


def read_pings(spark: SparkSession, path: str) -> DataFrame:
    """The ping table at ``path`` (parquet), read with the fixed schema."""
    return spark.read.schema(PING_SCHEMA).parquet(path)


def read_ping_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A folder of arrival files as a stream; each trigger takes the next file(s) in arrival order."""
    return (
        spark.readStream.schema(PING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


_INT = r"^-?[0-9]+$"
_DEC = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_INT_FIELDS = {2: ("line_id", "int"), 4: ("congestion", "int"), 7: ("delay_s", "int"),
               8: ("vehicle_id", "bigint"), 9: ("stop_id", "int"), 10: ("at_stop", "int")}
_DEC_FIELDS = {5: "lon", 6: "lat"}


def parse_ping_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify raw CSV ping lines; one output row per input row.

    The line is trimmed of surrounding white space (a trailing carriage return
    included) and split on commas.  It is valid when it has exactly ten fields,
    the first is a real ``yyyy-MM-dd HH:mm:ss`` time (read as UTC), fields 2, 4,
    7, 8, 9 and 10 are integers and fields 5 and 6 decimals; an empty field 3
    becomes null.  Output: the input columns, the ten typed fields (null unless
    valid) and ``reason`` (null for valid lines, else the first failed check).
    """
    text = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    parts = F.split(text, ",", -1)

    def field(i):
        return F.get(parts, i - 1)

    ts = F.try_to_timestamp(F.concat(field(1), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    typed = {"ts": ts, "pattern_id": F.when(field(3) != "", field(3))}
    checks = [
        (text == "", "blank"),
        (F.size(parts) != 10, "field_count"),
        (~field(1).rlike(_TS) | ts.isNull(), "bad_timestamp"),
    ]
    for i, (name, kind) in _INT_FIELDS.items():
        value = field(i).try_cast(kind)
        typed[name] = value
        checks.append((~field(i).rlike(_INT) | value.isNull(), f"bad_{name}"))
    for i, name in _DEC_FIELDS.items():
        value = field(i).try_cast("double")
        typed[name] = value
        checks.append((~field(i).rlike(_DEC) | value.isNull(), f"bad_{name}"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    valid = reason.isNull()
    out = [F.col(c) for c in lines.columns]
    out += [F.when(valid, typed[n]).cast(t).alias(n) for n, t in PING_FIELDS]
    out.append(reason.alias("reason"))
    return lines.select(*out)
