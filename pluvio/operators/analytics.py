"""Rainfall questions answered over the clean table.

Every grouped answer is a hash aggregate with a map-side partial step, so a hot
location costs one partial row per task, not one task for all its rows. Per-row
answers that need a group's statistics (anomalies, comparisons with the global
mean) join the rows to the small aggregate; adaptive execution broadcasts it
once its measured size is known to be small and otherwise splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.weather import (
    EXACT,
    exact_mean,
    exact_ratio,
    exact_sum,
    month_key,
    rain_level,
    rainy_months_condition,
    round_half_up,
    wind_band,
    year_month,
)
from pluvio.schema import SEASONS, WIND_BANDS
from pluvio.sources.staging import staged


def location_stats(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """Per location: readings, mean, minimum, maximum and sample deviation of rainfall."""
    v = F.col(value)
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_obs"),
        exact_mean(v, 2).alias("avg_rain"),
        round_half_up(F.min(v), 2).alias("min_rain"),
        round_half_up(F.max(v), 2).alias("max_rain"),
        round_half_up(F.stddev_samp(v), 2).alias("std_rain"),
    )
    return stats.orderBy(F.desc("avg_rain"), F.asc(key))


def location_totals(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """Per location: mean and total rainfall, wettest total first."""
    v = F.col(value)
    totals = df.groupBy(key).agg(
        exact_mean(v, 2).alias("avg_rainfall"),
        exact_sum(v, 2).alias("total_rainfall"),
    )
    return totals.orderBy(F.desc("total_rainfall"), F.asc(key))


def yearly_location_rank(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """Locations ranked within each year by unrounded mean rainfall, ties sharing a rank."""
    # Ranked on the decimal mean, so equal means tie exactly.
    means = df.groupBy(F.year("date").alias("year"), key).agg(
        F.avg(F.col(value).cast(EXACT)).alias("_mean"), exact_mean(value, 2).alias("avg_rainfall")
    )
    w = Window.partitionBy("year").orderBy(F.desc("_mean"))
    ranked = means.select(
        "year",
        key,
        "avg_rainfall",
        F.rank().over(w).cast("int").alias("rainfall_rank"),
    )
    return ranked.orderBy("year", "rainfall_rank", key)


def monthly_location_rank(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """Locations ranked within each month of the span by mean rainfall, wettest first."""
    # Ranked on the decimal mean, so equal means tie exactly.
    means = df.groupBy(year_month("date").alias("year_month"), key).agg(
        F.avg(value).alias("avg_rainfall"), F.avg(F.col(value).cast(EXACT)).alias("_mean")
    )
    w = Window.partitionBy("year_month").orderBy(F.desc("_mean"))
    ranked = means.select("year_month", key, "avg_rainfall", F.rank().over(w).cast("int").alias("rainfall_rank"))
    return ranked.orderBy("year_month", "rainfall_rank", key)


def season_stats(df: DataFrame, value: str = "rainfall_mm") -> DataFrame:
    """Per season: readings and mean rainfall."""
    return df.groupBy("season").agg(
        F.count(F.lit(1)).alias("count"),
        exact_mean(value, 2).alias("avg_rain"),
    )


def rain_level_stats(df: DataFrame, value: str = "rainfall_mm") -> DataFrame:
    """Per observed rain level: readings (not distinct days) and mean rainfall."""
    stats = df.groupBy(rain_level(value).alias("rain_level")).agg(
        F.count(F.lit(1)).alias("total_days"),
        exact_mean(value, 2).alias("avg_rainfall"),
    )
    return stats.orderBy(F.desc("avg_rainfall"), "rain_level")


def location_vs_global(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """Each location's mean rainfall beside the mean over all readings.

    The global mean is a one-row aggregate, so the cross join broadcasts a
    single row.
    """
    per_location = df.groupBy(key).agg(F.avg(F.col(value).cast(EXACT)).alias("_loc"))
    overall = df.agg(F.avg(F.col(value).cast(EXACT)).alias("_all"))
    joined = per_location.crossJoin(F.broadcast(overall))
    out = joined.select(
        key,
        F.round("_loc", 2).cast("double").alias("location_avg"),
        F.round("_all", 2).cast("double").alias("global_avg"),
        F.round(F.col("_loc") - F.col("_all"), 2).cast("double").alias("deviation"),
    )
    return out.orderBy(F.desc("deviation"), key)


def location_moments(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """Per location: mean and sample deviation of ``value`` (one small row per
    location), and the mean rounded exactly for reports."""
    return df.groupBy(key).agg(
        F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_std"), exact_mean(value, 2).alias("_mean_2")
    )


def flag_anomalies(df: DataFrame, key: str = "location", value: str = "rainfall_mm", k: float = 2.0) -> DataFrame:
    """Rows with ``_mean``, ``_std`` of their location and ``is_anomaly``: value strictly
    above mean + k sample deviations (a one-row or constant location has none). The moments are
    written first, so Spark knows that they are few and leaves the rows in place."""
    stats = staged(location_moments(df, key, value), "location-moments")
    joined = df.join(stats, on=key, how="inner")
    flag = F.coalesce(F.col(value) > F.col("_mean") + F.lit(k) * F.col("_std"), F.lit(False))
    return joined.withColumn("is_anomaly", flag)


def rainfall_anomalies(df: DataFrame, key: str = "location", value: str = "rainfall_mm", k: float = 2.0) -> DataFrame:
    """Readings above their location's mean + k sample deviations, upper tail only."""
    flagged = flag_anomalies(df, key, value, k).where("is_anomaly")
    out = flagged.select(
        "date",
        key,
        value,
        F.col("_mean_2").alias("avg_rain"),
        round_half_up("_std", 2).alias("std_rain"),
    )
    return out.orderBy(F.desc(value), "date", key)


def location_anomaly_rate(df: DataFrame, key: str = "location", value: str = "rainfall_mm", k: float = 2.0) -> DataFrame:
    """Per location and year: readings, anomalies and their share."""
    flagged = flag_anomalies(df, key, value, k)
    counts = flagged.groupBy(key, F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("is_anomaly").alias("anomalies"),
    )
    return counts.withColumn("anomaly_rate", F.col("anomalies") / F.col("readings"))


def location_season_stats(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """Per location and season: readings, mean and total rainfall, share of rainy readings."""
    v = F.col(value)
    stats = df.groupBy(key, "season").agg(
        F.count(F.lit(1)).alias("n_obs"),
        exact_mean(v, 2).alias("avg_rain"),
        exact_sum(v, 2).alias("total_rain"),
        F.count_if(v > 0).alias("_rainy"),
    )
    stats = stats.withColumn("rainy_share", exact_ratio("_rainy", "n_obs", 4)).drop("_rainy")
    return stats.orderBy(key, "season")


def heaviest_rows(df: DataFrame, n: int = 20, value: str = "rainfall_mm") -> DataFrame:
    """The n heaviest readings, numbered 1..n; ties broken by the other columns.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its n best
    rows and only those reach the final step.
    """
    order = [F.desc(value), "date", "location", "temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_hpa", "rain_category"]
    cols = ["date", "location", value, "temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_hpa", "rain_category"]
    top = df.select(*cols).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def location_month_avg(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """Mean rainfall and readings per location and month of the span (yyyy-MM)."""
    clean = df.where(F.col(key).isNotNull())
    return clean.groupBy(key, year_month("date").alias("year_month")).agg(
        F.avg(value).alias("avg_rainfall"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def location_month_matrix(df: DataFrame) -> DataFrame:
    """Location by month matrix of mean rainfall (heatmap data): per location, the months of
    the whole table and the mean of each, null where the location has no reading.

    Built from the monthly means, which the calendar bounds.
    """
    means = location_month_avg(df)
    months = means.agg(F.sort_array(F.collect_set("year_month")).alias("months"))
    rows = means.groupBy("location").agg(
        F.map_from_entries(F.collect_list(F.struct("year_month", "avg_rainfall"))).alias("means"))
    return rows.crossJoin(F.broadcast(months)).select(
        "location", "months", F.transform("months", lambda m: F.try_element_at("means", m)).alias("avg_rainfall"))


def with_month_index(df: DataFrame) -> DataFrame:
    """Adds ``month_index``: months since the first month of the table (first is 0).

    The first month comes from a one-row aggregate joined by broadcast.
    """
    first = df.agg(F.min(month_key("date")).alias("_first_month"))
    out = df.crossJoin(F.broadcast(first))
    return out.withColumn("month_index", (month_key("date") - F.col("_first_month")).cast("int")).drop("_first_month")


def monthly_avg_rainfall(df: DataFrame, value: str = "rainfall_mm") -> DataFrame:
    """Mean rainfall per running month index, in index order."""
    indexed = with_month_index(df)
    return indexed.groupBy("month_index").agg(F.avg(value).alias("avg_rain")).orderBy("month_index")


def location_counts(df: DataFrame, key: str = "location") -> DataFrame:
    """Readings per location, most frequent first."""
    clean = df.where(F.col(key).isNotNull())
    return clean.groupBy(key).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), key)


def location_share(df: DataFrame, key: str = "location") -> DataFrame:
    """Readings and percentage share (1 place) per location, pie-chart data."""
    clean = df.where(F.col(key).isNotNull())
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))
    out = counts.crossJoin(F.broadcast(total))
    out = out.select(key, "count", exact_ratio("count", "_total", 1, scale=100).alias("pct"))
    return out.orderBy(F.desc("count"), key)


def wind_band_share(df: DataFrame, value: str = "wind_speed_kmh") -> DataFrame:
    """Readings and share per wind band; every band appears, empty ones with 0.

    Shares are of the readings that fall in some band.
    """
    spark = df.sparkSession
    bands = spark.createDataFrame([(label, i) for i, (label, _, _) in enumerate(WIND_BANDS)], "wind_band string, _order int")
    counts = df.select(wind_band(value).alias("wind_band")).where("wind_band IS NOT NULL").groupBy("wind_band").count()
    joined = F.broadcast(bands).join(counts, "wind_band", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    total = F.sum("count").over(Window.partitionBy())
    pct = F.when(total > 0, exact_ratio(F.col("count"), total, 1, scale=100)).otherwise(F.lit(0.0))
    out = joined.select("wind_band", "count", pct.alias("pct"), "_order")
    return out.orderBy(F.desc("count"), "_order").drop("_order")


def season_location_pivot(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """One row per location, one column per season: mean rainfall, null when none."""
    return df.groupBy(key).pivot("season", list(SEASONS)).agg(F.avg(value))


def monthly_climatology(df: DataFrame, key: str = "location") -> DataFrame:
    """Normals per location and month of the year across all years."""
    return df.groupBy(key, "month").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("rainfall_mm").alias("avg_rain"),
        F.avg("temperature_c").alias("avg_temp"),
        F.avg("humidity_pct").alias("avg_humidity"),
        F.avg("wind_speed_kmh").alias("avg_wind"),
        F.avg("pressure_hpa").alias("avg_pressure"),
    )


def daily_location_summary(df: DataFrame, key: str = "location") -> DataFrame:
    """One row per location and day: readings, rainfall mean and maximum,
    temperature range and mean humidity."""
    return df.groupBy(key, "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("rainfall_mm").alias("mean_rain"),
        F.max("rainfall_mm").alias("max_rain"),
        F.min("temperature_c").alias("min_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.avg("humidity_pct").alias("mean_humidity"),
    )


def rain_category_agreement(df: DataFrame, value: str = "rainfall_mm") -> DataFrame:
    """Observer's rain category against the level computed from measured rainfall."""
    return df.groupBy("rain_category", rain_level(value).alias("rain_level")).agg(F.count(F.lit(1)).alias("n"))


def rainy_season_comparison(df: DataFrame, key: str = "location", value: str = "rainfall_mm", calendar=None) -> DataFrame:
    """Mean rainfall inside versus outside each known location's rainy months."""
    known, inside = rainy_months_condition(key, "month", calendar)
    v = F.col(value)
    stats = df.where(known).groupBy(key).agg(
        F.avg(F.when(inside, v)).alias("in_season_avg"),
        F.avg(F.when(~inside, v)).alias("off_season_avg"),
    )
    return stats.withColumn("ratio", F.try_divide("in_season_avg", "off_season_avg"))


def heavy_rain_days(df: DataFrame, key: str = "location", value: str = "rainfall_mm", threshold: float = 30.0) -> DataFrame:
    """Per location and year: heavy readings and days with at least one.

    Counted in two aggregation steps (per day, then per year) instead of a
    distinct aggregate, so no step holds a set of dates.
    """
    daily = df.groupBy(key, F.year("date").alias("year"), "date").agg(
        F.count_if(F.col(value) >= threshold).alias("_heavy")
    )
    return daily.groupBy(key, "year").agg(
        F.sum("_heavy").cast("long").alias("heavy_readings"),
        F.count_if(F.col("_heavy") > 0).alias("heavy_days"),
    )


def year_over_year_rainfall(df: DataFrame, key: str = "location", value: str = "rainfall_mm") -> DataFrame:
    """Yearly total per location and the change from the previous calendar year."""
    totals = df.groupBy(key, F.year("date").alias("year")).agg(F.sum(value).alias("total_rain"))
    prev = totals.select(key, (F.col("year") + 1).alias("year"), F.col("total_rain").alias("prev_total"))
    joined = totals.join(prev, on=[key, "year"], how="left")
    change = F.col("total_rain") - F.col("prev_total")
    pct = F.when(F.col("prev_total") != 0, F.lit(100.0) * change / F.col("prev_total"))
    return joined.select(key, "year", "total_rain", "prev_total", change.alias("change"), pct.alias("pct_change"))
