"""Rainfall questions over the clean table: the notebook's SQL answers, chart
data and time-series reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import analytics as A
from pluvio.operators import timeseries as TS
from pluvio.plans.inputs import clean_table
from pluvio.schema import CLEAN_KEY


def location_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.location_stats(clean_table(spark, folder))


def location_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.location_totals(clean_table(spark, folder))


def yearly_location_rank(spark: SparkSession, folder: str) -> DataFrame:
    return A.yearly_location_rank(clean_table(spark, folder))


def monthly_location_rank(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_location_rank(clean_table(spark, folder))


def season_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.season_stats(clean_table(spark, folder))


def rain_level_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.rain_level_stats(clean_table(spark, folder))


def location_vs_global(spark: SparkSession, folder: str) -> DataFrame:
    return A.location_vs_global(clean_table(spark, folder))


def rainfall_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return A.rainfall_anomalies(clean_table(spark, folder))


def location_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.location_anomaly_rate(clean_table(spark, folder))


def moving_average_7(spark: SparkSession, folder: str) -> DataFrame:
    readings = clean_table(spark, folder).select(*CLEAN_KEY)
    out = TS.moving_average(readings, n=7)
    return out.orderBy("_position").drop("_position")


def heaviest_rainfall_rows(spark: SparkSession, folder: str) -> DataFrame:
    return A.heaviest_rows(clean_table(spark, folder), n=20)


def location_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.location_season_stats(clean_table(spark, folder))


def location_month_avg(spark: SparkSession, folder: str) -> DataFrame:
    return A.location_month_avg(clean_table(spark, folder))


def location_month_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return A.location_month_matrix(clean_table(spark, folder))


def monthly_rainfall_bars(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_avg_rainfall(clean_table(spark, folder))


def location_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.location_counts(clean_table(spark, folder))


def location_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.location_share(clean_table(spark, folder))


def wind_band_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.wind_band_share(clean_table(spark, folder))


def season_location_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return A.season_location_pivot(clean_table(spark, folder))


def monthly_climatology(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_climatology(clean_table(spark, folder))


def daily_location_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_location_summary(clean_table(spark, folder))


def rain_category_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return A.rain_category_agreement(clean_table(spark, folder))


def rainy_season_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return A.rainy_season_comparison(clean_table(spark, folder))


def heavy_rain_days(spark: SparkSession, folder: str) -> DataFrame:
    return A.heavy_rain_days(clean_table(spark, folder))


def year_over_year_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    return A.year_over_year_rainfall(clean_table(spark, folder))


def cumulative_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    return TS.cumulative_rainfall(clean_table(spark, folder))


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    return TS.dry_spells(clean_table(spark, folder))


def top_wet_days(spark: SparkSession, folder: str) -> DataFrame:
    return TS.top_wet_days(clean_table(spark, folder), n=3)


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return TS.location_coverage(clean_table(spark, folder))


def approx_distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    return TS.approx_distinct_days(clean_table(spark, folder))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    from pluvio.sources.tables import read_observations

    return TS.late_arrivals_report(read_observations(spark, folder))


def gauge_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Week-long or longer stretches without clean readings, per location."""
    return TS.reporting_gaps(clean_table(spark, folder), min_days=7)


def filled_daily_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rainfall per location without gaps."""
    return TS.filled_daily_rainfall(clean_table(spark, folder))


def max_rain_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """The heaviest rain over 1, 3, 7 and 30 days per location and year, for drainage and flood planning."""
    return TS.max_rain_by_duration(clean_table(spark, folder))
