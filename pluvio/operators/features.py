"""Feature preparation: category indexes, one-hot blocks, assembled and
standardised vectors, encoded tables and the repeatable train/test split.

Every stage is a ``pyspark.ml`` estimator or transformer; fitting one is a
distributed aggregate (label counts, column moments), never a collect of rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.weather import (
    dew_point,
    is_rainy_season,
    month_key,
    temp_humidity_interaction,
    wind_humidity_effect,
)
from pluvio.schema import CLEAN_KEY, PREDICTORS, SEASONS
from pluvio.sources.staging import staged

ENHANCED_NUMERIC = PREDICTORS + (
    "dew_point",
    "temp_humidity_interaction",
    "wind_humidity_effect",
    "is_rainy_season",
    "avg_pressure_by_location",
)
CALENDAR_NUMERIC = PREDICTORS + ("_day", "_month", "_year")


def index_category(col: str, handle_invalid: str = "keep", out: str | None = None) -> StringIndexer:
    """Index of a category: most frequent first, ties in alphabetical order."""
    return StringIndexer(
        inputCol=col, outputCol=out or f"{col}_idx", stringOrderType="frequencyDesc", handleInvalid=handle_invalid
    )


def index_season(df: DataFrame, handle_invalid: str = "keep") -> StringIndexerModel:
    """Index of the season, as ``index_category`` numbers it; seasons absent from ``df`` come last.

    So a one-hot block has the same width whatever part of the year ``df`` covers.
    """
    rows = dict(df.where(F.col("season").isin(*SEASONS)).groupBy("season").count().collect())
    labels = sorted(SEASONS, key=lambda s: (-rows.get(s, 0), s))
    return StringIndexerModel.from_labels(labels, inputCol="season", outputCol="season_idx", handleInvalid=handle_invalid)


def one_hot(col: str, handle_invalid: str = "error", out: str | None = None) -> OneHotEncoder:
    """Sparse one-hot block with the last slot dropped.

    After an indexer that keeps unseen values (its index k is an extra,
    last category), k known categories give k slots and an unseen value is
    all zeros; after an indexer that rejects them, k - 1 slots.
    """
    return OneHotEncoder(inputCols=[col], outputCols=[out or f"{col}_vec"], dropLast=True, handleInvalid=handle_invalid)


def assemble_features(cols, out: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """Concatenates numbers and vectors into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=handle_invalid)


def standard_scale(col: str, out: str, centred: bool = True) -> StandardScaler:
    """(x - mean) / sample standard deviation; a constant position gives 0. Without ``centred`` no mean is subtracted."""
    return StandardScaler(inputCol=col, outputCol=out, withMean=centred, withStd=True)


def sparse_scaled_stages(numbers, categories, out: str = "features") -> list:
    """[numbers, one-hot ``categories``], standardised to fit a linear model with an intercept.

    Only the numbers are centred, so that the one-hot blocks stay sparse. Coefficients and
    predictions are those of a fit on centred features, but its time follows the few positions
    set in a row and not the square of all.
    """
    return [
        assemble_features(numbers, "_numbers"),
        standard_scale("_numbers", "_numbers_scaled"),
        assemble_features(categories, "_categories"),
        standard_scale("_categories", "_categories_scaled", centred=False),
        assemble_features(["_numbers_scaled", "_categories_scaled"], out),
    ]


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Adds day of month, month and year of ``date`` as doubles ``_day``, ``_month``, ``_year``."""
    return df.withColumns(
        {
            "_day": F.dayofmonth("date").cast("double"),
            "_month": F.month("date").cast("double"),
            "_year": F.year("date").cast("double"),
        }
    )


def base_feature_stages(df: DataFrame, out: str = "features") -> list:
    """[four predictors, location one-hot (k - 1), season one-hot (3)], unscaled."""
    return [
        index_category("location", "error"),
        index_season(df, "error"),
        one_hot("location_idx", "error"),
        one_hot("season_idx", "error"),
        assemble_features([*PREDICTORS, "location_idx_vec", "season_idx_vec"], out),
    ]


def scaled_numeric_feature_stages(df: DataFrame, out: str = "features") -> list:
    """[location one-hot (k), season one-hot (4), standardised predictors (4)].

    One-hot slots keep every known category and are not scaled; an unseen
    category is all zeros.
    """
    return [
        index_category("location", "keep"),
        index_season(df),
        one_hot("location_idx"),
        one_hot("season_idx"),
        assemble_features(list(PREDICTORS), "_numeric"),
        standard_scale("_numeric", "_numeric_scaled"),
        assemble_features(["location_idx_vec", "season_idx_vec", "_numeric_scaled"], out),
    ]


def calendar_feature_stages(out: str = "features") -> list:
    """[predictors, day, month, year, location one-hot (k)], every position standardised.

    Needs the calendar columns of ``with_calendar_columns``.
    """
    return [
        index_category("location", "keep"),
        one_hot("location_idx"),
        assemble_features([*CALENDAR_NUMERIC, "location_idx_vec"], "_raw_features"),
        standard_scale("_raw_features", out),
    ]


def calendar_fit_stages() -> list:
    """The features of ``calendar_feature_stages``, scaled for fitting."""
    return [index_category("location", "keep"), one_hot("location_idx"), *sparse_scaled_stages(CALENDAR_NUMERIC, ["location_idx_vec"])]


def base_fit_stages() -> list:
    """The features of ``base_feature_stages``, scaled for fitting; needs the one-hot columns that those stages make."""
    return sparse_scaled_stages(PREDICTORS, ["location_idx_vec", "season_idx_vec"])


def enhanced_feature_stages(df: DataFrame, out: str = "features") -> list:
    """[predictors, dew point, interactions, rainy-season flag, location mean
    pressure, location one-hot (k - 1), season one-hot (3)], unscaled."""
    return [
        index_category("location", "error"),
        index_season(df, "error"),
        one_hot("location_idx", "error"),
        one_hot("season_idx", "error"),
        assemble_features([*ENHANCED_NUMERIC, "location_idx_vec", "season_idx_vec"], out),
    ]


def as_array(df: DataFrame, keep, vector: str = "features") -> DataFrame:
    """``keep`` columns and the vector as ``array<double>``."""
    return df.select(*keep, vector_to_array(F.col(vector)).alias(vector))


def category_counts(df: DataFrame, cols=("location", "season")) -> DataFrame:
    """Per column and value: rows and the index an indexer gives it (most frequent
    first, ties by code-point order). One aggregate per column, then a window
    over the small table of distinct values."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ]))
    long = df.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def location_codes(df: DataFrame, key: str = "location") -> DataFrame:
    """(location, code): the location's index, as an integer."""
    return (
        category_counts(df, (key,))
        .select(F.col("value").alias(key), F.col("idx").alias("_code"))
    )


def encode_observations(clean: DataFrame, passthrough=()) -> DataFrame:
    """The encoded table: date, running month index, integer location code and
    short measure names. The code table (one row per location) and the first
    month (one row) are small aggregates joined back."""
    codes = staged(location_codes(clean), "location-codes")
    first = clean.agg(F.min(month_key("date")).alias("_first"))
    joined = clean.join(codes, "location").crossJoin(F.broadcast(first))
    return joined.select(
        "date",
        (month_key("date") - F.col("_first")).cast("int").alias("month_index"),
        F.col("_code").cast("int").alias("location"),
        F.col("rainfall_mm").alias("rain"),
        F.col("temperature_c").alias("temp"),
        F.col("humidity_pct").alias("humidity"),
        F.col("wind_speed_kmh").alias("wind"),
        F.col("pressure_hpa").alias("pressure"),
        *passthrough,
    )


def enhanced_observations(clean: DataFrame) -> DataFrame:
    """Clean rows with dew point, interactions, rainy-season flag, the location's
    mean pressure and the deviation from it.

    The location mean is a grouped aggregate joined back (not a window over all
    of a location's rows), so a hot location is spread over many tasks.
    """
    means = staged(clean.groupBy("location").agg(F.avg("pressure_hpa").alias("avg_pressure_by_location")), "location-pressure")
    out = clean.withColumns(
        {
            "dew_point": dew_point(),
            "temp_humidity_interaction": temp_humidity_interaction(),
            "wind_humidity_effect": wind_humidity_effect(),
            "is_rainy_season": is_rainy_season().cast("int"),
        }
    ).join(means, "location")
    out = out.withColumn("pressure_deviation", F.col("pressure_hpa") - F.col("avg_pressure_by_location"))
    return out.select(
        *clean.columns,
        "dew_point", "temp_humidity_interaction", "wind_humidity_effect", "is_rainy_season",
        "avg_pressure_by_location", "pressure_deviation",
    )


def split_side(test_size: float = 0.2, seed: int = 42, cols=CLEAN_KEY) -> "F.Column":
    """'test' or 'train' from a hash of the row's values and the seed.

    The side depends only on the values, so reruns, other partitionings and
    other row orders give the same assignment.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    bucket = F.pmod(h, F.lit(1_000_000))
    return F.when(bucket < int(round(test_size * 1_000_000)), "test").otherwise("train")


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, cols=CLEAN_KEY) -> DataFrame:
    """Adds ``split``: about ``test_size`` of the rows are 'test', repeatably."""
    return df.withColumn("split", split_side(test_size, seed, cols))


def random_split(df: DataFrame, test_size: float = 0.2, seed: int = 42):
    """(train, test) from Spark's seeded ``randomSplit``; depends on partitioning."""
    train, test = df.randomSplit([1.0 - test_size, test_size], seed=seed)
    return train, test


def fit_features(stages: list, df: DataFrame):
    """Fits the feature stages as one pipeline."""
    return Pipeline(stages=stages).fit(df)
