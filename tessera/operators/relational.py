"""Relational building blocks: ties at the top, positions in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def top_with_ties(df: DataFrame, metric: str, by: Sequence[str] = ()) -> DataFrame:
    """Every row whose ``metric`` equals the maximum of its ``by`` group (all ties kept).

    With group keys this is a rank filter over a window partitioned by the keys.
    Without keys the maximum is a one-row aggregate broadcast back to the rows,
    so no single task ever has to see the whole table.
    """
    if by:
        w = Window.partitionBy(*by)
        return df.withColumn("_top", F.max(metric).over(w)).filter(F.col(metric) == F.col("_top")).drop("_top")
    top = df.agg(F.max(metric).alias("_top"))
    return df.join(F.broadcast(top), F.col(metric) == F.col("_top")).drop("_top")


def global_positions(df: DataFrame, order: Sequence[str], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, ... in the total order ``order`` (which must be unique per row).

    A window without partition keys would pull every row into one task, so rows
    are range-partitioned on the order and sorted inside each partition; a
    row's place in its partition comes from ``monotonically_increasing_id``
    (which counts up within a partition), and each partition is shifted by the
    sizes of the partitions before it (a table with one row per partition,
    broadcast).  The placed rows are written once and both the sizes and the
    result come from that table: range bounds are sampled anew by every plan
    that repartitions, so sizes taken from a second pass could belong to other
    partitions.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    part = F.spark_partition_id().cast("long")
    placed = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", part)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part, 33)),
        spark, "positions")
    sizes = placed.groupBy("_part").count()
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def project(df: DataFrame, keep: Sequence[str] = (), drop: Sequence[str] = (), **exprs) -> DataFrame:
    """Keep, derive (name=Column) and drop columns in one projection."""
    out = df.select(*(keep or df.columns))
    if exprs:
        out = out.withColumns(exprs)
    return out.drop(*drop) if drop else out


def keep_matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a semi join: no duplication, no key columns added)."""
    return df.join(keys.select(*on), list(on), "left_semi").select(*df.columns)


def filter_by_scalar(df: DataFrame, value: DataFrame, condition) -> DataFrame:
    """Filter ``df`` by a one-row aggregate of any table, broadcast to the rows; ``condition`` names its columns."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(value.withColumn("_one", F.lit(1))), "_one").drop(
        "_one").filter(condition)


def lookup(df: DataFrame, table: DataFrame, on: str, value: str, default=None, name: str | None = None) -> DataFrame:
    """Left join a key -> value table, with ``default`` where the key is missing."""
    t = table.select(on, F.col(value).alias(name or value))
    out = df.join(t, on, "left")
    if default is not None:
        out = out.withColumn(name or value, F.coalesce(F.col(name or value), F.lit(default)))
    return out


def group_mean(df: DataFrame, keys: Sequence[str], col: str, above: float | None = None) -> DataFrame:
    """Mean of ``col`` per key, optionally only groups whose mean is above a bound (a HAVING clause)."""
    out = df.groupBy(*keys).agg(F.avg(col).alias(f"avg_{col}"), F.count(col).alias("n"))
    return out.filter(F.col(f"avg_{col}") > above) if above is not None else out


def group_distinct_count(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows and distinct values of ``col`` per key."""
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), F.count_distinct(col).alias(f"n_{col}"))


def group_sorted_set(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Sorted distinct values of ``col`` per key (combined map-side)."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(col)).alias(f"{col}s"))


def group_ordered_list(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "items") -> DataFrame:
    """Records ``struct(cols)`` per key, sorted by the record fields in order."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))


def sorted_head(df: DataFrame, order, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n report; each task keeps only its n best)."""
    return df.orderBy(*order).limit(n)


def dedup_keep_first(df: DataFrame, cols: Sequence[str], order: str) -> DataFrame:
    """One row per distinct ``cols``, the one with the smallest ``order`` (a map-side grouped minimum)."""
    rest = [c for c in df.columns if c not in cols and c != order]
    first = df.groupBy(*cols).agg(F.min(F.struct(order, *rest)).alias("_f"))
    return first.select(*cols, "_f.*").select(*df.columns)
