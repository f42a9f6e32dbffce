"""Column profiles: missing counts, summaries, skewness, frequencies, interquartile fences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import attach_scalars, exact_quantiles, to_long


def _stack_one_row(row_df: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<column>__<field>`` cells into one row per column."""
    packed = F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in fields]) for c in columns
    ])
    return row_df.select(F.inline(packed))


def null_counts(df: DataFrame, sentinel: str | None = None) -> DataFrame:
    """Missing values per column, in one pass: ``(column_name, n_missing)``.

    A string cell equal to ``sentinel`` counts as missing too.
    """
    types = dict(df.dtypes)
    aggs = []
    for c in df.columns:
        miss = F.col(c).isNull()
        if sentinel is not None and types[c] == "string":
            miss = miss | (F.col(c) == sentinel)
        aggs.append(F.count_if(miss).alias(f"{c}__n_missing"))
    return _stack_one_row(df.agg(*aggs), df.columns, ["n_missing"])


def numeric_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, max and bias-adjusted skewness per column, one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.skewness(x).alias(f"{c}__g1"),
            F.var_pop(x).alias(f"{c}__m2"),
        ]
    out = _stack_one_row(df.agg(*aggs), columns, ["n", "mean", "std", "min", "max", "g1", "m2"])
    n = F.col("n").cast("double")
    skew = (
        F.when(F.col("n") < 3, F.lit(None).cast("double"))
        .when(F.col("m2") == 0, F.lit(0.0))
        .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    )
    return out.withColumn("skewness", skew).withColumn("std", F.when(F.col("n") >= 2, F.col("std")))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min, exact interpolated quartiles and max per column."""
    moments = numeric_moments(df, columns)
    qs = exact_quantiles(to_long(df, [], columns, cast="double"), [0.25, 0.5, 0.75])
    wide = qs.groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    wide = wide.toDF("column_name", "q25", "q50", "q75")
    return moments.join(wide, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def column_skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-adjusted sample skewness per column: ``(column_name, skewness)``."""
    return numeric_moments(df, columns).select("column_name", "skewness")


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5, ignore_zero: Sequence[str] = ()) -> DataFrame:
    """Quartiles, IQR and ``q1 - k iqr``, ``q3 + k iqr`` fences per column; ``ignore_zero`` columns skip zeros."""
    long = to_long(df, [], columns, cast="double")
    skip = F.col("column_name").isin(list(ignore_zero)) & (F.col("value") == 0)
    qs = exact_quantiles(long.filter(~skip | F.col("value").isNull()), [0.25, 0.75])
    wide = qs.groupBy("column_name").pivot("p", [0.25, 0.75]).agg(F.first("q")).toDF("column_name", "q1", "q3")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    iqr = F.col("q3") - F.col("q1")
    return names.join(wide, "column_name", "left").select(
        "column_name", "q1", "q3", iqr.alias("iqr"), (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def outlier_counts(df: DataFrame, fences: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null values and values strictly outside each column's fences: ``(column_name, n_checked, n_outliers)``.

    ``fences`` has one row per column, so it is broadcast to the long form.
    """
    long = to_long(df, [], columns, cast="double").filter(F.col("value").isNotNull())
    joined = long.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name", "left")
    out = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    return joined.groupBy("column_name").agg(
        F.count("*").alias("n_checked"), F.count_if(F.coalesce(out, F.lit(False))).alias("n_outliers"))


def value_frequencies(df: DataFrame, columns: Sequence[str], missing: str | None = None,
                      weight: str | None = None) -> DataFrame:
    """Relative frequency of each value of each column: ``(variable, value, n, p)``.

    Null (and ``missing``) cells are left out; ``p`` sums to 1 per variable.
    With ``weight`` each row counts its weight instead of 1.
    """
    keys = [weight] if weight else []
    long = to_long(df, keys, columns, name="variable", cast="string").filter(F.col("value").isNotNull())
    if missing is not None:
        long = long.filter(F.col("value") != missing)
    w = F.col(weight) if weight else F.lit(1)
    counts = long.groupBy("variable", "value").agg(F.sum(w).alias("n"))
    totals = counts.groupBy("variable").agg(F.sum("n").alias("_total"))
    return counts.join(F.broadcast(totals), "variable").select(
        "variable", "value", "n", (F.col("n") / F.col("_total")).alias("p"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows and share per class, most frequent first: ``(label, n, share)``."""
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    total = df.agg(F.count("*").alias("_total"))
    return attach_scalars(counts, total).select(
        label, "n", (F.col("n") / F.col("_total")).alias("share")).orderBy(F.desc("n"), label)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, in order."""
    numeric = ("int", "bigint", "smallint", "tinyint", "double", "float")
    return [c for c, t in df.dtypes if (t in numeric or t.startswith("decimal")) and c not in exclude]


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of each column by its value in ``values``."""
    types = dict(df.dtypes)
    return df.select(*[
        F.coalesce(F.col(c), F.lit(values[c]).cast(types[c])).alias(c) if c in values else F.col(c) for c in df.columns
    ])
