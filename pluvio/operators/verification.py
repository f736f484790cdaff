"""Checks of what the library is fed and what it answers: spellings of places,
re-delivered readings, forecasts against later rain, and drift of models and requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.parsing import normalize_text, parse_digits, utc_date
from pluvio.functions.places import place_key
from pluvio.functions.weather import season, year_month
from pluvio.operators.cleaning import complete_condition, range_condition
from pluvio.operators.scoring import batch_forecast, parse_request_fields, valid_params
from pluvio.schema import CLEAN_KEY, LINEAR_FEATURES, MEASURES
from pluvio.sources.staging import staged


def location_name_map(*tables: DataFrame) -> DataFrame:
    """``location, n_rows, canonical``: every normalised name in the ``location`` of the tables.

    The canonical name of a place is the one with the most rows, the first in code-point
    order among equals. Rows are counted per name first, so places are told apart on
    distinct names only. Null locations are left out.
    """
    names = None
    for table in tables:
        named = table.select(normalize_text("location").alias("location"))
        names = named if names is None else names.unionByName(named)
    counted = names.where("location is not null").groupBy("location").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = counted.withColumn("place", place_key("location"))
    best = keyed.groupBy("place").agg(F.min_by("location", F.struct(-F.col("n_rows"), "location")).alias("canonical"))
    return keyed.join(best, "place").select("location", "n_rows", "canonical")


def clean_typed_readings(fixed: DataFrame) -> DataFrame:
    """Typed readings cleaned by the rules of the raw ones: NaN and infinite measures count as missing."""
    def finite(name: str) -> Column:
        return F.when(~F.isnan(name) & (F.abs(name) != float("inf")), F.col(name)).alias(name)

    typed = fixed.select("date", normalize_text("location").alias("location"), *[finite(c) for c in MEASURES],
                         normalize_text("rain_category").alias("rain_category"))
    return typed.where(complete_condition(CLEAN_KEY) & range_condition()).distinct()


def compare_readings(original: DataFrame, fixed: DataFrame) -> DataFrame:
    """Per location and year: clean rows of each side, rows that both have, mean rainfall and its change.

    Both tables are grouped once on all their values, so no side is joined to the other.
    """
    def side(rows, is_fixed):
        return rows.select(*CLEAN_KEY, F.lit(not is_fixed).alias("in_original"), F.lit(is_fixed).alias("in_fixed"))

    rows = side(original, False).unionByName(side(fixed, True)).groupBy(*CLEAN_KEY).agg(
        F.bool_or("in_original").alias("in_original"), F.bool_or("in_fixed").alias("in_fixed"))
    compared = rows.groupBy("location", F.year("date").alias("year")).agg(
        F.count_if("in_original").alias("n_original"), F.count_if("in_fixed").alias("n_fixed"),
        F.count_if(F.col("in_original") & F.col("in_fixed")).alias("n_matched"),
        F.avg(F.when(F.col("in_original"), F.col("rainfall_mm"))).alias("avg_rain_original"),
        F.avg(F.when(F.col("in_fixed"), F.col("rainfall_mm"))).alias("avg_rain_fixed"))
    return compared.withColumn("avg_change", F.col("avg_rain_fixed") - F.col("avg_rain_original"))


def replace_days(original: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Clean rows with the days that were delivered again in place of the original ones; ``source`` tells them apart.

    Whole days of a location are replaced: where any clean row was delivered again, no
    original one stays. The list of such days is bounded by the calendar.
    """
    def side(rows, source):
        return rows.select(*CLEAN_KEY, F.month("date").alias("month"), season(F.month("date")).alias("season"), F.lit(source).alias("source"))

    days = staged(redelivered.select("location", "date").distinct(), "redelivered-days")
    return side(original.join(days, ["location", "date"], "left_anti"), "original").unionByName(side(redelivered, "fixed"))


def calendar_date(day: Column, month: Column, year: Column) -> Column:
    """The date that three whole numbers form, null if there is none in the years 1 to 9999."""
    possible = day.between(1, 31) & month.between(1, 12) & year.between(1, 9999)
    parts = [F.lpad(part.cast("int").cast("string"), size, "0") for part, size in ((year, 4), (month, 2), (day, 2))]
    return F.when(possible, F.concat_ws("-", *parts).try_cast("date"))


def verify_forecasts(requests: DataFrame, params: DataFrame, clean: DataFrame) -> DataFrame:
    """Every answered forecast beside the mean rain measured at that place and day.

    Requests for days or places without readings stay, with null figures. Readings are
    summed per location and day before spellings are matched, so the join is on a table
    bounded by the calendar.
    """
    asked = requests.dropDuplicates(["request_id"])
    dated = asked.select("request_id", calendar_date(*[parse_digits(c) for c in ("day", "month", "year")]).alias("forecast_date"))
    answers = batch_forecast(asked, params, dedupe=False).where("error is null").join(dated, "request_id")
    placed = answers.withColumn("place", place_key(normalize_text("location")))
    days = clean.groupBy("location", "date").agg(F.count(F.lit(1)).alias("n"), F.sum("rainfall_mm").alias("rain"))
    measured = days.withColumn("measured_place", place_key("location")).groupBy("measured_place", "date").agg(
        F.sum("n").alias("n"), F.sum("rain").alias("rain"))
    here = (F.col("place") == F.col("measured_place")) & (F.col("forecast_date") == F.col("date"))
    observed = F.col("rain") / F.col("n")
    return placed.join(measured, here, "left").select(
        "request_id", "model_version", "location", "forecast_date", "forecast_mm",
        F.coalesce("n", F.lit(0)).cast("long").alias("readings"), observed.alias("observed_mm"),
        (F.col("forecast_mm") - observed).alias("error_mm"))


def params_drift(params: DataFrame) -> DataFrame:
    """Change of each coefficient, scaler value and intercept from one model version to the next.

    Versions follow each other by training time, then name. Features are matched by name;
    a repeated name counts at its first place. The window runs over one row per version.
    """
    order = Window.orderBy("trained_at", "model_version")
    versions = params.select("*", F.lag("model_version").over(order).alias("before"), F.lead("model_version").over(order).alias("after"))
    kinds = {"coefficient": "coefficients", "scaler_mean": "scaler_mean", "scaler_std": "scaler_std"}
    named = versions.select("*", F.posexplode("feature_names").alias("at", "feature")).where(
        F.col("feature").isNotNull() & (F.array_position("feature_names", F.col("feature")) == F.col("at") + 1))
    values = F.array(*[F.struct(F.lit(k).alias("parameter"), F.get(c, F.col("at")).alias("value")) for k, c in kinds.items()])
    entries = named.select("model_version", "before", "after", "feature", F.inline(values)).unionByName(versions.select(
        "model_version", "before", "after", F.lit("intercept").alias("feature"), F.lit("intercept").alias("parameter"),
        F.col("intercept").alias("value")))
    # A value is the current one of its own version and the previous one of the version after it.
    unknown = F.lit(None).cast("double")
    current = entries.where("before is not null").select(
        "model_version", F.col("before").alias("prev_version"), "parameter", "feature", unknown.alias("prev_value"), "value")
    previous = entries.where("after is not null").select(
        F.col("after").alias("model_version"), F.col("model_version").alias("prev_version"), "parameter", "feature",
        F.col("value").alias("prev_value"), unknown.alias("value"))
    matched = current.unionByName(previous).groupBy("model_version", "prev_version", "parameter", "feature").agg(
        F.max("prev_value").alias("prev_value"), F.max("value").alias("value"))
    return matched.withColumn("change", F.col("value") - F.col("prev_value"))


def request_drift(requests: DataFrame, params: DataFrame) -> DataFrame:
    """How far the inputs of requests lie from the training data, per valid version, month and feature.

    ``mean_shift`` counts training standard deviations, ``spread_ratio`` is the requests'
    deviation over the training one.
    """
    asked = requests.dropDuplicates(["request_id"])
    months = asked.select("request_id", year_month(utc_date("requested_at")).alias("year_month"))
    typed = parse_request_fields(asked).join(months, "request_id")
    inputs = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(f).alias("feature"), F.col(f"_x_{f}").cast("double").alias("value"))
                       for i, f in enumerate(LINEAR_FEATURES)])
    figures = typed.select("model_version", "year_month", F.inline(inputs)).groupBy(
        "model_version", "year_month", "at", "feature").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_unreadable"),
        F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("spread"))
    trained = valid_params(params).select("model_version", "scaler_mean", "scaler_std")
    mean, std = F.get("scaler_mean", F.col("at")), F.get("scaler_std", F.col("at"))
    return figures.join(trained, "model_version").select(
        "model_version", "year_month", "feature", "n", "n_unreadable", "mean_value",
        ((F.col("mean_value") - mean) / std).alias("mean_shift"), (F.col("spread") / std).alias("spread_ratio"))
