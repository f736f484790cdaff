"""Scoring jobs with exported linear models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import scoring as S
from pluvio.plans.inputs import clean_table
from pluvio.session import work_dir
from pluvio.sources.tables import read_forecast_requests, read_model_params


def validate_model_params(spark: SparkSession, folder: str) -> DataFrame:
    return S.validate_model_params(read_model_params(spark, folder))


def score_observations_linear(spark: SparkSession, folder: str, version: str = "v3") -> DataFrame:
    return S.score_observations_linear(clean_table(spark, folder), read_model_params(spark, folder), version)


def params_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return S.params_backtest(clean_table(spark, folder), read_model_params(spark, folder))


def forecast_backtest_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Error of every valid exported model per location, to see where a version fails."""
    return S.params_backtest(clean_table(spark, folder), read_model_params(spark, folder), by=("location",))


def forecast_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answers to every forecast request (lazy)."""
    return S.batch_forecast(read_forecast_requests(spark, folder), read_model_params(spark, folder))


def batch_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Answers every forecast request, writes the answers table and returns it as written."""
    path = f"{work_dir(spark, 'batch_forecast')}/answers"
    forecast_answers(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def forecast_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.forecast_level_summary(forecast_answers(spark, folder))
