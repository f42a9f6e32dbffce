"""Census jobs: profiling, cleaning, encoding, splitting and probability tables.

The raw table has one row per surveyed person; ``?`` marks a missing answer and
``income`` (``<=50K`` / ``>50K``, sometimes with a trailing full stop) is the label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import hash_draw
from tessera.operators import features as fx
from tessera.operators import profile as pf
from tessera.session import materialize, read_table, run_dir

CENSUS_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()), T.StructField("age", T.IntegerType()),
    T.StructField("workclass", T.StringType()), T.StructField("fnlwgt", T.LongType()),
    T.StructField("education", T.StringType()), T.StructField("education_num", T.IntegerType()),
    T.StructField("marital_status", T.StringType()), T.StructField("occupation", T.StringType()),
    T.StructField("relationship", T.StringType()), T.StructField("race", T.StringType()),
    T.StructField("sex", T.StringType()), T.StructField("capital_gain", T.LongType()),
    T.StructField("capital_loss", T.LongType()), T.StructField("hours_per_week", T.IntegerType()),
    T.StructField("native_country", T.StringType()), T.StructField("income", T.StringType()),
])
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]
# Model feature order: the census table's column order.
FEATURES = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
            "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country"]
FENCED = ["age", "fnlwgt", "capital_gain", "capital_loss", "hours_per_week"]
FENCED_NONZERO = ["capital_gain", "capital_loss"]
WEIGHT_CAP = 900000
MISSING = "?"


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census", CENSUS_SCHEMA)


def income_class(col="income"):
    """The income text with one trailing full stop removed."""
    return F.regexp_replace(F.col(col), r"\.$", "")


def clean(raw: DataFrame) -> DataFrame:
    """Sentinel to null, mode imputation over all rows, weight cap, numeric income label.

    Modes are computed before the cap.  Rows whose income is neither class are
    dropped.  Output: person_id, the 14 features, income_label.
    """
    filled = fx.impute_mode(fx.nullify(raw, MISSING), FEATURES)
    label = F.when(income_class() == ">50K", 1).when(income_class() == "<=50K", 0)
    return (
        filled.filter(F.col("fnlwgt").isNull() | (F.col("fnlwgt") <= WEIGHT_CAP))
        .withColumn("income_label", label)
        .filter(F.col("income_label").isNotNull())
        .select("person_id", *FEATURES, F.col("income_label").cast("int"))
    )


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned census table, written once under the checkpoint folder and read back."""
    return materialize(clean(read_census(spark, data_dir)), spark, "census_clean")


def hash_split(df: DataFrame, key: str = "person_id", seed: int = 0, test_fraction: float = 0.3) -> DataFrame:
    """Adds ``split``: ``test`` when the seeded md5 draw of the key is below the fraction."""
    return df.withColumn("split", F.when(hash_draw(seed, key) < test_fraction, "test").otherwise("train"))


def encoded(clean_df: DataFrame) -> DataFrame:
    """Cleaned rows with each categorical replaced by its code in its column's sorted values."""
    dictionary = materialize(fx.level_dictionary(clean_df, CATEGORICAL), clean_df.sparkSession, "census_levels")
    return fx.label_encode(clean_df, CATEGORICAL, dictionary, keep=["person_id"])


# --- jobs ---------------------------------------------------------------------------------------


def census_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per census column, ``?`` included."""
    return pf.null_counts(read_census(spark, data_dir), MISSING)


def census_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of the numeric columns."""
    return pf.describe_numeric(read_census(spark, data_dir), NUMERIC)


def census_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted skewness of the numeric columns."""
    return pf.column_skewness(read_census(spark, data_dir), NUMERIC)


def census_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per income class."""
    raw = read_census(spark, data_dir).select(income_class().alias("income"))
    return pf.class_balance(raw, "income")


def census_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences of the fenced columns; capital columns use non-zero values."""
    return pf.iqr_fences(read_census(spark, data_dir), FENCED, 1.5, FENCED_NONZERO)


def census_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows strictly outside each column's own fences."""
    raw = read_census(spark, data_dir)
    fences = pf.iqr_fences(raw, FENCED, 1.5, FENCED_NONZERO)
    return pf.outlier_counts(raw, fences, FENCED)


def census_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table, written as a table and read back."""
    return cleaned(spark, data_dir)


def census_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the eight categorical columns per cleaned person."""
    return encoded(cleaned(spark, data_dir)).select("person_id", *CATEGORICAL)


def census_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows per person, column and level, the first level of each column dropped."""
    c = cleaned(spark, data_dir)
    levels = materialize(fx.level_dictionary(c, CATEGORICAL), spark, "census_levels")
    return fx.one_hot_long(c, "person_id", CATEGORICAL, levels)


def census_value_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows under the weight cap with non-zero capital gain; nulls pass both tests."""
    raw = read_census(spark, data_dir)
    keep = (F.col("fnlwgt").isNull() | (F.col("fnlwgt") <= WEIGHT_CAP)) & (
        F.col("capital_gain").isNull() | (F.col("capital_gain") != 0))
    return raw.filter(keep).select("person_id", "fnlwgt", "capital_gain")


# Income texts grouped into two named classes; anything else is unmapped.
INCOME_GROUPS = {"<=50K": "low", "<=50K.": "low", ">50K": "high", ">50K.": "high"}


def recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income text recoded to a named class through a many-to-one map (unmapped values become null)."""
    raw = read_census(spark, data_dir).select("person_id", "income")
    return fx.recode(raw, "income", INCOME_GROUPS, "income_group")


def census_hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test per person by a seeded hash of the id."""
    return hash_split(read_census(spark, data_dir).select("person_id"))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative frequency of every value of the categorical columns and income."""
    return pf.value_frequencies(read_census(spark, data_dir), CATEGORICAL + ["income"], MISSING)


def chi2_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared scores of min-max scaled numeric columns and label codes; the top tenth selected."""
    enc = encoded(cleaned(spark, data_dir))
    scaled = fx.apply_scaler(enc, fx.fit_minmax(enc, NUMERIC), NUMERIC)
    cols = NUMERIC + CATEGORICAL
    return fx.chi2_scores(scaled, cols, "income_label", keep=int(0.1 * len(cols)))


# Expected results as DuckDB SQL.
_CENSUS_COLS = ["person_id", "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
                "native_country", "income"]

CENSUS_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR CAST({c} AS VARCHAR) = '?'" if c not in ("person_id",) else "") + ") AS n_missing FROM census"
    for c in _CENSUS_COLS
)

CENSUS_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM census"
    for c in NUMERIC
)

CENSUS_SKEWNESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}) = 0 THEN 0 "
    f"ELSE skewness({c}) END AS skewness FROM census"
    for c in NUMERIC
)

CENSUS_CLASS_BALANCE_SQL = """
SELECT regexp_replace(income, '\\.$', '') AS income, count(*) AS n, count(*) / (SELECT count(*) FROM census) AS share
FROM census GROUP BY 1
"""

CENSUS_IQR_FENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper "
    f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM census"
    + (f" WHERE {c} <> 0" if c in FENCED_NONZERO else "") + ")"
    for c in FENCED
)

CENSUS_OUTLIER_COUNTS_SQL = "WITH f AS (" + CENSUS_IQR_FENCES_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n_checked, "
    f"count(*) FILTER (WHERE {c} < lower OR {c} > upper) AS n_outliers "
    f"FROM census, (SELECT * FROM f WHERE column_name = '{c}') WHERE {c} IS NOT NULL"
    for c in FENCED
)

CENSUS_VALUE_FILTERS_SQL = """
SELECT person_id, fnlwgt, capital_gain FROM census
WHERE (fnlwgt <= 900000 OR fnlwgt IS NULL) AND (capital_gain <> 0 OR capital_gain IS NULL)
"""

RECODE_SQL = """
SELECT person_id, income, CASE WHEN income IN ('<=50K', '<=50K.') THEN 'low' WHEN income IN ('>50K', '>50K.') THEN 'high' END
       AS income_group
FROM census
"""

CENSUS_HASH_SPLIT_SQL = """
SELECT person_id, CASE WHEN ('0x' || substr(md5('0:' || person_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.3
       THEN 'test' ELSE 'train' END AS split
FROM census
"""

VALUE_DISTRIBUTION_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS variable, {c} AS value FROM census WHERE {c} IS NOT NULL AND {c} <> '?'"
    for c in CATEGORICAL + ["income"]
) + """) SELECT variable, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY variable) AS p
FROM l GROUP BY 1, 2"""

# Mode imputation (ties by smallest value) before the weight cap, then the label.
_MODE = ("(SELECT {c} FROM census WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) <> '?' "
         "GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)")
CENSUS_CLEAN_SQL = "SELECT person_id, " + ", ".join(
    (f"coalesce(nullif({c}, '?'), {_MODE.format(c=c)}) AS {c}" if c in CATEGORICAL
     else f"coalesce({c}, {_MODE.format(c=c)}) AS {c}")
    for c in FEATURES
) + """, CASE WHEN regexp_replace(income, '\\.$', '') = '>50K' THEN 1 ELSE 0 END AS income_label
FROM census
WHERE regexp_replace(income, '\\.$', '') IN ('>50K', '<=50K')
  AND (coalesce(fnlwgt, """ + _MODE.format(c="fnlwgt") + """) <= 900000)"""

CENSUS_LABEL_ENCODE_SQL = "WITH c AS (" + CENSUS_CLEAN_SQL + ") SELECT person_id, " + ", ".join(
    f"(dense_rank() OVER (ORDER BY {c}) - 1)::INTEGER AS {c}" for c in CATEGORICAL
) + " FROM c"

CENSUS_ONE_HOT_SQL = "WITH c AS (" + CENSUS_CLEAN_SQL + "), l AS (" + " UNION ALL ".join(
    f"SELECT person_id, '{c}' AS column_name, {c} AS value FROM c" for c in CATEGORICAL
) + """), lv AS (SELECT column_name, value AS level FROM (
    SELECT DISTINCT column_name, value, dense_rank() OVER (PARTITION BY column_name ORDER BY value) AS r FROM l) WHERE r > 1)
SELECT person_id, l.column_name, level, (value = level)::INTEGER AS indicator FROM l JOIN lv USING (column_name)"""

_CHI_FEATS = ", ".join(
    [f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN {c} - min({c}) OVER () "
     f"ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}" for c in NUMERIC]
    + [f"(dense_rank() OVER (ORDER BY {c}) - 1)::DOUBLE AS {c}" for c in CATEGORICAL])
CHI2_SELECT_SQL = "WITH c AS (" + CENSUS_CLEAN_SQL + f"), e AS (SELECT income_label, {_CHI_FEATS} FROM c), l AS (" + " UNION ALL ".join(
    f"SELECT '{x}' AS feature, income_label, {x}::DOUBLE AS v FROM e" for x in NUMERIC + CATEGORICAL
) + """), per AS (SELECT feature, income_label, sum(v) AS o, count(*) AS nc FROM l GROUP BY 1, 2),
tot AS (SELECT feature, sum(o) AS t, sum(nc) AS n FROM per GROUP BY 1),
sc AS (SELECT feature, sum(CASE WHEN t * nc / n > 0 THEN (o - t * nc / n) ^ 2 / (t * nc / n) ELSE 0 END) AS chi2
       FROM per JOIN tot USING (feature) GROUP BY 1)
SELECT feature, chi2, row_number() OVER (ORDER BY chi2 DESC, feature) <= 1 AS selected FROM sc"""
