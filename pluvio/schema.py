"""Column names, schemas and the fixed rules shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The five measures of a reading, label first.
MEASURES = ("rainfall_mm", "temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_hpa")

# The four weather predictors, in model order.
PREDICTORS = ("temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_hpa")

# Free-text columns that are trimmed and title-cased.
TEXT_COLUMNS = ("location", "rain_category")

LABEL = "rainfall_mm"

# Raw observations as delivered: every reading value is text.
RAW_TEXT_COLUMNS = ("date", "location") + MEASURES + ("rain_category",)
RAW_COLUMNS = RAW_TEXT_COLUMNS + ("received_at",)

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

# A clean row is identified by all of its stored values.
CLEAN_KEY = ("date", "location") + MEASURES + ("rain_category",)
CLEAN_COLUMNS = CLEAN_KEY + ("month", "season")

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("location", T.StringType(), True),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in MEASURES]
    + [
        T.StructField("rain_category", T.StringType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("season", T.StringType(), True),
    ]
)

# Valid ranges of the cleaning rule: (column, lower, lower inclusive, upper, upper inclusive).
# Pressure strictly between 950 and 1050 hPa, wind strictly below 60 km/h,
# rainfall from 0 to 200 mm inclusive; temperature and humidity are not checked.
RANGES = (
    ("pressure_hpa", 950.0, False, 1050.0, False),
    ("wind_speed_kmh", None, False, 60.0, False),
    ("rainfall_mm", 0.0, True, 200.0, True),
)

# Seasons by month of the year.
SEASON_MONTHS = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
    "winter": (12, 1, 2),
}
SEASONS = ("spring", "summer", "autumn", "winter")

# Rainy-season months per location (inclusive month ranges), matched without regard to case.
RAINY_MONTHS = {
    "hue": (9, 12),
    "danang": (9, 12),
    "hcmc": (5, 10),
    "hanoi": (5, 9),
}

# Observed rain levels: exactly 0, below 10, below 30, else heavy.
RAIN_LEVELS = ("No Rain", "Light Rain", "Moderate Rain", "Heavy Rain")

# Wind bands, right-closed: [0, 10], (10, 20], (20, 30], (30, 100].
WIND_BANDS = (
    ("0–10 km/h", 0.0, 10.0),
    ("10–20 km/h", 10.0, 20.0),
    ("20–30 km/h", 20.0, 30.0),
    (">30 km/h", 30.0, 100.0),
)

# Forecast levels on the rounded forecast: >= 50, >= 20, >= 5, else little.
FORECAST_LEVELS = (("heavy", 50.0), ("moderate", 20.0), ("light", 5.0))
FORECAST_FALLBACK_LEVEL = "little"

# Features of an exported linear model, in coefficient order.
LINEAR_FEATURES = PREDICTORS + ("day", "month", "year")

MODEL_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType(), True),
        T.StructField("trained_at", T.TimestampType(), True),
        T.StructField("coefficients", T.ArrayType(T.DoubleType()), True),
        T.StructField("intercept", T.DoubleType(), True),
        T.StructField("feature_names", T.ArrayType(T.StringType()), True),
        T.StructField("scaler_mean", T.ArrayType(T.DoubleType()), True),
        T.StructField("scaler_std", T.ArrayType(T.DoubleType()), True),
    ]
)

REQUEST_TEXT_FIELDS = PREDICTORS + ("day", "month", "year")
