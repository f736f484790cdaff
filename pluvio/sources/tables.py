"""Readers for the observation tables.

Every reader binds columns by name under a fixed schema, so no scan is spent on
inference and the file's column order does not matter; Parquet readers let
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pluvio.schema import MEASURES, MODEL_PARAMS_SCHEMA, RAW_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw observations: eight text columns and ``received_at``."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(folder, "observations"))


FIXED_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType(), True), T.StructField("location", T.StringType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in MEASURES]
    + [T.StructField("rain_category", T.StringType(), True)]
)


def read_fixed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, re-delivered extract of readings."""
    return spark.read.schema(FIXED_SCHEMA).parquet(table_path(folder, "fixed_observations"))


REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("model_version", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
    ]
    + [
        T.StructField(c, T.StringType(), True)
        for c in ("temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_hpa", "day", "month", "year")
    ]
)


def read_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast requests, every typed-in field still text."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(folder, "forecast_requests"))


def read_model_params(spark: SparkSession, folder: str) -> DataFrame:
    """Exported linear models, one row per version."""
    return spark.read.schema(MODEL_PARAMS_SCHEMA).parquet(table_path(folder, "model_params"))
