"""Profiles of the raw and clean observation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import profiling as P
from pluvio.plans.inputs import clean_table
from pluvio.sources.tables import read_observations, table_path


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return P.table_shape(spark.read.parquet(table_path(folder, "observations")))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.missing_report(read_observations(spark, folder))


def describe_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_column(clean_table(spark, folder), "rainfall_mm")


def distribution_stats(spark: SparkSession, folder: str) -> DataFrame:
    return P.distribution_stats(clean_table(spark, folder), "rainfall_mm")


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.numeric_profile(clean_table(spark, folder))


def approx_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_numeric_profile(clean_table(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return P.correlation_matrix(clean_table(spark, folder))


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    return P.boxplot_stats(clean_table(spark, folder))


def boxplot_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return P.boxplot_outliers(clean_table(spark, folder))


def location_rain_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.grouped_quantiles(clean_table(spark, folder), "location", "rainfall_mm", (0.5, 0.9, 0.99))
