"""Checks of deliveries, forecasts and models over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import verification as V
from pluvio.plans.inputs import TABLE, clean_table, new_version
from pluvio.sources.tables import read_fixed_observations, read_forecast_requests, read_model_params, read_observations

CORRECTED_TABLES = "corrected_tables"


def location_name_map(spark: SparkSession, folder: str) -> DataFrame:
    """One name per place for every spelling in readings and requests."""
    return V.location_name_map(read_observations(spark, folder), read_fixed_observations(spark, folder),
                               read_forecast_requests(spark, folder))


def compare_fixed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered readings against the original ones, per location and year."""
    return V.compare_readings(clean_table(spark, folder), V.clean_typed_readings(read_fixed_observations(spark, folder)))


def apply_fixed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the clean table with re-delivered days in place of the original ones, which takes the place of the
    corrected table written before; returns it as written."""
    path = f"{new_version(spark, folder, CORRECTED_TABLES)}/{TABLE}"
    redelivered = V.clean_typed_readings(read_fixed_observations(spark, folder))
    V.replace_days(clean_table(spark, folder), redelivered).write.parquet(path)
    return spark.read.parquet(path)


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Every answered forecast beside the rain measured later."""
    return V.verify_forecasts(read_forecast_requests(spark, folder), read_model_params(spark, folder), clean_table(spark, folder))


def model_params_drift(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between consecutive exported models."""
    return V.params_drift(read_model_params(spark, folder))


def request_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far requests have moved from the data their model was trained on."""
    return V.request_drift(read_forecast_requests(spark, folder), read_model_params(spark, folder))
