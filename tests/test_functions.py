"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pluvio.functions import (
    dew_point,
    forecast_level,
    is_rainy_season,
    normalize_text,
    parse_digits,
    parse_iso_date,
    parse_number,
    parse_plain_number,
    rain_level,
    season,
    temp_humidity_interaction,
    wind_band,
    wind_humidity_effect,
)


def _one_col(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_iso_date(spark):
    got = _one_col(spark, ["2020-02-29", "2020-02-30", "2020-1-5", "x", "2021-01-19 07:00:00", " 2020-01-01", None],
                   "string", parse_iso_date)
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, None]


def test_parse_number(spark):
    values = [" 5 ", "1e3", "n/a", "NaN", "-3.5", ".5", "+5.0", "5.", "12,5", "5d", "0x1p3", "1e999", "inf",
              "-999", "\t7\t", "1e-16", "", "-", "np.float64(22.1)", None]
    got = _one_col(spark, values, "string", parse_number)
    assert got == [5.0, 1000.0, None, None, -3.5, 0.5, 5.0, 5.0, None, None, None, None, None,
                   -999.0, 7.0, 1e-16, None, None, None, None]


def test_parse_number_of_any_length(spark):
    values = ["9" * 300, "9" * 309, "0" * 400 + "5", "5." + "0" * 400, "1e308", "-1e309"]
    assert _one_col(spark, values, "string", parse_number) == [1e300, None, 5.0, 5.0, 1e308, None]


def test_parse_plain_number(spark):
    values = ["12.50", "007", "-999", " 12.5", "12.5\n", "+5.0", ".5", "5.", "1e3", "12,5", "NaN", "9" * 400, "", None]
    assert _one_col(spark, values, "string", parse_plain_number) == [12.5, 7.0, -999.0] + [None] * 11


def test_parse_digits(spark):
    got = _one_col(spark, ["15", " 15 ", "+3", "-2", "15.0", "2O22", "20 21", "", None], "string", parse_digits)
    assert got == [15, 15, 3, -2, None, None, None, None, None]


def test_normalize_text(spark):
    # Made-up spellings for the test: padding, mixed case, Vietnamese letters, a tab.
    values = ["  hANOI ", "HCMC", "TP.HCM", "đà nẵng", "a  b", "   ", "", "Hanoi\t", "ßtraße", None]
    got = _one_col(spark, values, "string", normalize_text)
    assert got == ["Hanoi", "Hcmc", "Tp.hcm", "Đà Nẵng", "A  B", None, None, "Hanoi\t", "SStraße", None]


def test_season(spark):
    got = _one_col(spark, [2, 3, 6, 9, 12, None], "int", season)
    assert got == ["winter", "spring", "summer", "autumn", "winter", None]


def test_rain_level(spark):
    got = _one_col(spark, [0.0, 9.99, 10.0, 30.0, None], "double", rain_level)
    assert got == ["No Rain", "Light Rain", "Moderate Rain", "Heavy Rain", None]


def test_wind_band(spark):
    got = _one_col(spark, [-1.0, 0.0, 10.0, 10.1, 30.0, 100.0, 101.0], "double", wind_band)
    assert got == [None, "0–10 km/h", "0–10 km/h", "10–20 km/h", "20–30 km/h", ">30 km/h", None]


def test_forecast_level(spark):
    got = _one_col(spark, [4.99, 5.0, 20.0, 50.0, None], "double", forecast_level)
    assert got == ["little", "light", "moderate", "heavy", None]


def test_engineered_features(spark):
    df = spark.createDataFrame([(30.0, 80.0, 10.0)], "temperature_c double, humidity_pct double, wind_speed_kmh double")
    row = df.select(dew_point(), temp_humidity_interaction(), wind_humidity_effect()).first()
    assert list(row) == [26.0, 2400.0, 8.0]


def test_rainy_season(spark):
    df = spark.createDataFrame([("Hcmc", 10), ("Hanoi", 10), ("Hue", 12), ("Cantho", 9), ("HANOI", 5)],
                               "location string, month int")
    assert [r[0] for r in df.select(is_rainy_season()).collect()] == [1, 0, 1, 0, 1]
