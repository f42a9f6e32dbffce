"""Readers for the text formats the data arrives in: headerless CSV/TSV, numbered text lines, nested JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.relational import global_positions
from tessera.sources.pings import PING_FIELDS


def read_ping_csv(spark: SparkSession, path: str) -> DataFrame:
    """A folder of headerless, unquoted ping CSV files with the fixed ten-field schema (times in UTC).

    Fields that do not fit their type read as null; ``ping_ingest`` is the
    validating reader that quarantines such lines instead.
    """
    schema = T.StructType([T.StructField(n, t) for n, t in PING_FIELDS])
    return (spark.read.schema(schema).option("header", "false").option("quote", "\u0000")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("timeZone", "UTC").csv(path))


def read_feature_csv(spark: SparkSession, path: str, n_features: int = 12, label_index: int | None = 12) -> DataFrame:
    """Headerless numeric CSV split into ``features array<double>`` and, when ``label_index`` is set, ``target``."""
    width = n_features + (1 if label_index is not None else 0)
    schema = T.StructType([T.StructField(f"c{i}", T.DoubleType()) for i in range(width)])
    raw = spark.read.schema(schema).option("header", "false").csv(path)
    feats = [f"c{i}" for i in range(width) if i != label_index]
    cols = [F.array(*[F.col(c) for c in feats]).alias("features")]
    if label_index is not None:
        cols.append(F.col(f"c{label_index}").alias("target"))
    return raw.select(*cols)


def read_delimited(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless delimited text with the given column names and inferred types."""
    return spark.read.option("header", "false").option("sep", sep).option("inferSchema", "true").csv(path).toDF(*names)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their position in their file: ``(file, line_no, text)``, line_no from 0.

    Lines are numbered by file, split start and read position (rows of one
    split are read in file order), through distributed positions rather than
    one global window.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("text"))
    numbered = global_positions(raw, ["file", "_block", "_seq"], "_g")
    start = numbered.groupBy("file").agg(F.min("_g").alias("_s"))
    return numbered.join(F.broadcast(start), "file").select(
        "file", (F.col("_g") - F.col("_s")).alias("line_no"), "text")


def read_intents(spark: SparkSession, path: str) -> DataFrame:
    """A nested intent catalogue ``{"intents": [{"tag", "patterns", "responses"}, ...]}``:
    ``(intent_pos, tag, patterns array<string>, responses array<string>)`` in catalogue order."""
    schema = "intents array<struct<tag:string, patterns:array<string>, responses:array<string>>>"
    doc = spark.read.schema(schema).option("multiLine", "true").json(path)
    return doc.select(F.posexplode("intents").alias("intent_pos", "i")).select(
        F.col("intent_pos").cast("int"), "i.tag", "i.patterns", "i.responses")


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str] = (), text_column: str | None = None) -> None:
    """Persist a dataset: parquet partitioned by ``partition_by``, or plain text lines of ``text_column``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if text_column is not None:
        df.select(*partition_by, F.col(text_column).alias("value")).write.partitionBy(*partition_by).text(path)
    else:
        writer.parquet(path)
