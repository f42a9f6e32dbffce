"""Cleaning, encoding, scaling and feature selection as DataFrame transformations.

Fitted state (modes, dictionaries, means, ranges) is a small DataFrame or a
handful of numbers computed by one distributed aggregate; it is fitted on the
rows it is given and applied to any rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import attach_scalars, broadcast_if_small, to_long
from tessera.operators.relational import global_positions


def nullify(df: DataFrame, token: str = "?") -> DataFrame:
    """String cells exactly equal to ``token`` become null."""
    return df.select(*[
        F.when(F.col(c) != token, F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes
    ])


def recode(df: DataFrame, col: str, mapping: dict, name: str | None = None) -> DataFrame:
    """Many-to-one value map as a literal map expression; values without an entry become null."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(name or col, F.try_element_at(m, F.col(col)))


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column, ties by the smallest value.

    Value counts are one distributed aggregate over the unpivoted columns; only
    one winner per column comes back to the driver.
    """
    if not columns:
        return {}
    types = dict(df.dtypes)
    numeric = {c for c in columns if types[c] != "string"}
    packed = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"),
                 F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    stacked = df.select(F.inline(packed)).filter(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "num", "value").agg(F.count("*").alias("n"))
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg"), "num", "value")).alias("b"))
    return {r["column_name"]: r["value"] for r in best.select("column_name", "b.value").collect()}


def columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return [c for c in columns if row[c] > 0]


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill the nulls of each column with its most frequent value (ties by smallest)."""
    modes = column_modes(df, columns_with_nulls(df, columns))
    types = dict(df.dtypes)
    return df.select(*[
        F.coalesce(F.col(c), F.lit(modes[c]).cast(types[c])).alias(c) if c in modes else F.col(c) for c in df.columns
    ])


def level_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values per column with their 0-based index in code point order: ``(column_name, value, code)``.

    Distinct values come from a distributed aggregate and are numbered with
    distributed positions, so even a high-cardinality column is never sorted
    in one task.
    """
    levels = to_long(df, [], columns, cast="string").filter(F.col("value").isNotNull()).distinct()
    numbered = global_positions(levels, ["column_name", "value"], "_g")
    start = numbered.groupBy("column_name").agg(F.min("_g").alias("_s"))
    return numbered.join(F.broadcast(start), "column_name").select(
        "column_name", "value", (F.col("_g") - F.col("_s")).cast("int").alias("code"))


def label_encode(df: DataFrame, columns: Sequence[str], dictionary: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace each value of ``columns`` by its code in ``dictionary``; other columns listed in ``keep`` stay.

    One join per column against that column's slice of the dictionary, so the
    wide table is never unpivoted; adaptive execution broadcasts the small slices.
    """
    out = df
    for c in columns:
        d = dictionary.filter(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"_{c}_code"))
        out = out.join(d, c, "left")
    return out.select(*keep, *[F.col(f"_{c}_code").alias(c) for c in columns],
                      *[c for c in df.columns if c not in columns and c not in keep])


def one_hot_long(df: DataFrame, key: str, columns: Sequence[str], dictionary: DataFrame,
                 drop_first: bool = True) -> DataFrame:
    """Indicator rows ``(key, column_name, level, indicator)`` for every level of every column.

    With ``drop_first`` the first level in code point order is left out, so a
    row in that level has all indicators 0.  The level table is broadcast to
    the unpivoted rows after a row count shows it is small.
    """
    levels = dictionary.filter(F.col("code") > 0) if drop_first else dictionary
    long = to_long(df, [key], columns, cast="string")
    levels = broadcast_if_small(levels.select("column_name", F.col("value").alias("level")))
    return long.join(levels, "column_name").select(
        key, "column_name", "level", (F.col("value") == F.col("level")).cast("int").alias("indicator"))


# --- scaling of numeric feature columns -----------------------------------------------------------


def fit_standard(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of ``<c>__shift`` (mean) and ``<c>__scale`` (population deviation, 1 when 0)."""
    aggs = []
    for c in columns:
        sd = F.stddev_pop(c)
        aggs += [F.avg(c).alias(f"{c}__shift"), F.when(sd == 0, 1.0).otherwise(sd).alias(f"{c}__scale")]
    return train.agg(*aggs)


def fit_minmax(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of ``<c>__shift`` (min) and ``<c>__scale`` (range, 1 when 0)."""
    aggs = []
    for c in columns:
        rng = F.max(c) - F.min(c)
        aggs += [F.min(c).alias(f"{c}__shift"), F.when(rng == 0, 1.0).otherwise(rng).alias(f"{c}__scale")]
    return train.agg(*aggs)


def fit_maxabs(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row of ``<c>__shift`` (0) and ``<c>__scale`` (largest |x|, 1 when 0)."""
    aggs = []
    for c in columns:
        m = F.max(F.abs(F.col(c)))
        aggs += [F.lit(0.0).alias(f"{c}__shift"), F.when(m == 0, 1.0).otherwise(m).alias(f"{c}__scale")]
    return train.agg(*aggs)


def apply_scaler(df: DataFrame, params: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(x - shift) / scale`` per column with the one-row ``params`` broadcast to every row."""
    joined = attach_scalars(df, params)
    return joined.select(*[
        ((F.col(c) - F.col(f"{c}__shift")) / F.col(f"{c}__scale")).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def l2_normalize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide each row's vector by its Euclidean norm; zero rows stay as they are."""
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in columns), F.lit(0.0)))
    safe = F.when(norm == 0, 1.0).otherwise(norm)
    return df.select(*[(F.col(c) / safe).alias(c) if c in columns else F.col(c) for c in df.columns])


def f_scores(train: DataFrame, columns: Sequence[str], target: str, keep: int) -> DataFrame:
    """Univariate regression F statistic of each column against ``target``; the ``keep`` best are selected.

    ``(feature_index, f_score, selected)``; ties by smaller index; a constant
    column scores 0, a perfectly correlated one infinity.  One aggregate pass computes every correlation.
    """
    n = F.count("*")
    aggs = [n.alias("n")] + [
        F.try_divide(F.covar_pop(c, target), F.sqrt(F.var_pop(c) * F.var_pop(target))).alias(f"r{i}")
        for i, c in enumerate(columns)]
    row = train.agg(*aggs)
    packed = F.array(*[
        F.struct(F.lit(i).alias("feature_index"), F.col(f"r{i}").alias("r")) for i in range(len(columns))
    ])
    scores = row.select("n", F.inline(packed)).select(
        "feature_index",
        F.when(F.col("r").isNull() | F.isnan("r"), 0.0)
        .otherwise(F.coalesce(F.try_divide(F.col("r") ** 2, 1 - F.col("r") ** 2) * (F.col("n") - 2), F.lit(float("inf")))).alias("f_score"))
    rank = F.row_number().over(Window.orderBy(F.desc("f_score"), "feature_index"))
    return scores.withColumn("selected", rank <= keep)


def chi2_scores(df: DataFrame, columns: Sequence[str], label: str, keep: int) -> DataFrame:
    """Chi-squared score of per-class feature sums against class share times the feature total.

    ``(feature, chi2, selected)``; the ``keep`` highest are selected, ties by
    smaller name.  One grouped aggregate gives every class sum.
    """
    per_class = df.groupBy(label).agg(F.count("*").alias("_nc"), *[F.sum(F.col(c).cast("double")).alias(c) for c in columns])
    long = to_long(per_class, [label, "_nc"], columns, name="feature", value="o")
    totals = long.groupBy("feature").agg(F.sum("o").alias("t"), F.sum("_nc").alias("n"))
    joined = long.join(totals, "feature")
    e = F.col("t") * F.col("_nc") / F.col("n")
    scores = joined.groupBy("feature").agg(
        F.sum(F.when(e > 0, (F.col("o") - e) ** 2 / e).otherwise(0.0)).alias("chi2"))
    rank = F.row_number().over(Window.orderBy(F.desc("chi2"), "feature"))
    return scores.withColumn("selected", rank <= keep)
