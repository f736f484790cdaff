"""Files: CSV tables, JSON parameter and metric rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.schema import CLEAN_SCHEMA, MODEL_PARAMS_SCHEMA, RAW_SCHEMA
from pluvio.sources.staging import staged
from pluvio.sources.versions import newest_version

# Every value is quoted and quotes are doubled, so that separators, backslashes, line breaks and outer
# spaces survive. As values may span lines, a file is read by one task: keep deliveries in many files.
CSV_OPTIONS = {
    "header": True, "encoding": "UTF-8", "quoteAll": True, "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1,
}
CSV_WRITING = CSV_OPTIONS | {"maxRecordsPerFile": 500_000}  # so what one task reads doesn't grow with the table


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a new folder of UTF-8 CSV files with headers."""
    df.write.options(**CSV_WRITING).csv(path)


def _column_places(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """(header_file, one place per raw column) for every file of a delivery, and the number of columns of the widest."""
    lines = spark.read.text(path).where((F.col("_metadata.file_block_start") == 0) & (F.trim("value") != ""))
    numbered = lines.select(F.col("_metadata.file_path").alias("header_file"), "value", F.monotonically_increasing_id().alias("line"))
    headers = staged(numbered.groupBy("header_file").agg(F.min_by("value", "line").alias("header")), "csv-headers")
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    options = {k: str(CSV_OPTIONS[k]) for k in ("quote", "escape")}
    cells = F.from_csv("header", ", ".join(f"_{i} string" for i in range(width)), options)
    names = F.transform(F.array(*[cells[f"_{i}"] for i in range(width)]),
                        lambda name: F.lower(F.regexp_replace(name, r"^[\s\x{FEFF}]+|\s+$", "")))
    places = headers.select("header_file", names.alias("names")).select(
        "header_file", *[(F.array_position("names", f.name) - 1).cast("int").alias(f"{f.name}_place") for f in RAW_SCHEMA.fields])
    return places, width


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw observations from CSV files with headers, every value read as text.

    Each file is read by its own header: the order of its columns, other columns, and the
    case and outer spaces of names don't matter. Columns that a file lacks are null.
    """
    places, width = _column_places(spark, path)
    cells = [f"_{i}" for i in range(width)]
    rows = spark.read.schema(", ".join(f"{c} string" for c in cells)).options(**CSV_OPTIONS).csv(path)
    placed = rows.select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file")).join(
        places, F.col("file") == F.col("header_file"))
    return placed.select(*[F.get("cells", F.col(f"{f.name}_place")).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """The newest clean table that was written as CSV under ``path``."""
    newest = newest_version(spark, path)
    if newest is None:
        raise FileNotFoundError(f"no clean table under {path}")
    return spark.read.schema(CLEAN_SCHEMA).options(**CSV_OPTIONS).csv(newest)


def write_json_row(spark: SparkSession, values: dict, path: str) -> None:
    """Writes one row of values as a new folder of one JSON file."""
    spark.createDataFrame([values]).coalesce(1).write.json(path)


LINEAR_PARAMS_SCHEMA = T.StructType([f for f in MODEL_PARAMS_SCHEMA.fields if f.name not in ("model_version", "trained_at")])

# What a location adds to the forecast, and what any other place does.
LOCATED_PARAMS_SCHEMA = T.StructType(LINEAR_PARAMS_SCHEMA.fields + [
    T.StructField("location_offsets", T.MapType(T.StringType(), T.DoubleType()), True),
    T.StructField("other_offset", T.DoubleType(), True),
])

METRICS_SCHEMA = T.StructType([T.StructField(c, T.DoubleType(), True) for c in ("mse", "rmse", "mae", "r2")])


def read_linear_params(spark: SparkSession, path: str, located: bool = False) -> DataFrame:
    """Exported linear parameters (coefficients, intercept, feature_names, scaler_mean, scaler_std).

    ``located`` adds location_offsets and other_offset, null in exports without them.
    """
    return spark.read.schema(LOCATED_PARAMS_SCHEMA if located else LINEAR_PARAMS_SCHEMA).json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Stored metrics; a path that does not exist gives one row of nulls."""
    try:
        return spark.read.schema(METRICS_SCHEMA).json(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([(None, None, None, None)], METRICS_SCHEMA)
        raise
