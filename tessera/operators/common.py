"""Small shared helpers: size-checked broadcast, long form, exact quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import global_positions

# Largest side, in rows, that is ever shipped whole to every task.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` for a shuffle join.

    Call it on a side that is already materialised (or cheap to count): the
    count is the size check that makes the broadcast safe.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` over all cores when it arrives in fewer partitions.

    A small table stored as one file is read as one partition; before a
    CPU-heavy expansion (n-grams, distance blocks) its rows are spread so that
    every core works.  Large inputs already have enough partitions and pass
    through without a shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, *keys) if keys else df.repartition(want)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (an aggregate) to every row of ``df``, by broadcast."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def to_long(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "column_name",
            value: str = "value", cast: str | None = None) -> DataFrame:
    """Unpivot ``columns`` into ``(keys..., name, value)`` rows."""
    cols = [F.col(c).cast(cast) if cast else F.col(c) for c in columns]
    packed = F.array(*[F.struct(F.lit(c).alias(name), v.alias(value)) for c, v in zip(columns, cols)])
    return df.select(*keys, F.inline(packed))


def exact_quantiles(long_df: DataFrame, probs: Sequence[float], group: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Exact linear-interpolated quantiles per group: ``(group, p, q)``.

    Quantile p sits at position p(n - 1) of the ascending values and is
    interpolated between its two neighbours.  Rather than gather a group's
    values in one task, rows are range-partitioned on (group, value, row hash),
    numbered across partitions, and only the needed positions are picked out.
    The hash in the order lets one heavily repeated value spread over many
    partitions.
    """
    vals = long_df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.withColumn("_h", F.xxhash64(F.monotonically_increasing_id()))
    counts = vals.groupBy("_g").agg(F.count("*").alias("_n"))
    starts = counts.select(
        "_g", "_n",
        F.coalesce(F.sum("_n").over(Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    wanted = starts.select("_g", "_start", "_n", F.explode(ps).alias("p")).select(
        "_g", "p", "_n",
        (F.col("_start") + F.floor(F.col("p") * (F.col("_n") - 1))).alias("_lo"),
        (F.col("_start") + F.ceil(F.col("p") * (F.col("_n") - 1))).alias("_hi"),
        (F.col("p") * (F.col("_n") - 1) - F.floor(F.col("p") * (F.col("_n") - 1))).alias("_frac"),
    )
    positioned = global_positions(vals, ["_g", "_v", "_h"], "_pos").select("_pos", "_v")
    wanted_b = F.broadcast(wanted)
    lo = positioned.join(wanted_b, positioned["_pos"] == wanted_b["_lo"]).select("_g", "p", "_frac", F.col("_v").alias("_vlo"))
    hi = positioned.join(F.broadcast(wanted.select("_g", "p", "_hi")), positioned["_pos"] == F.col("_hi")).select(
        "_g", "p", F.col("_v").alias("_vhi"))
    return lo.join(hi, ["_g", "p"]).select(
        F.col("_g").alias(group), "p", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("q")
    )
