"""Forecast verification and request drift on a few rows whose figures are plain to see."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from pluvio.functions.places import place_name_key
from pluvio.operators.verification import request_drift, verify_forecasts
from pluvio.schema import LINEAR_FEATURES, MODEL_PARAMS_SCHEMA
from pluvio.sources.tables import REQUEST_SCHEMA


@pytest.fixture
def params(spark):
    row = {"model_version": "m", "trained_at": datetime(2024, 1, 1), "coefficients": [1.0] + [0.0] * 6, "intercept": 0.0,
           "feature_names": list(LINEAR_FEATURES), "scaler_mean": [10.0] * 7, "scaler_std": [2.0] * 7}
    return spark.createDataFrame([tuple(row[f.name] for f in MODEL_PARAMS_SCHEMA.fields)], MODEL_PARAMS_SCHEMA)


def request(number, location, day, temperature="20"):
    return (number, datetime(2024, 5, 3), "m", location, temperature, "80", "5", "1000", day, "5", "2024")


def test_spellings_of_a_place():
    assert {place_name_key(n) for n in ("Hà Nội", "HANOI", "Hanoi\t", "Hà Nội")} == {"hanoi"}
    assert place_name_key("Đà Nẵng") == "danang"
    assert place_name_key("Tp.hcm") == place_name_key("HCMC")
    assert place_name_key(None) is None


def test_forecasts_meet_readings_of_the_same_place_and_day(spark, params):
    requests = spark.createDataFrame(
        [request(1, "Hà Nội", "4"), request(1, "Hà Nội", "4"), request(2, "Hue", "4"), request(3, None, "4"),
         request(4, "Hanoi", "32"), request(5, "Hanoi", "4", "abc")], REQUEST_SCHEMA)
    clean = spark.createDataFrame(
        [("Hanoi", date(2024, 5, 4), 2.0), ("Hanoi\t", date(2024, 5, 4), 6.0), ("Hanoi", date(2024, 5, 5), 9.0)],
        "location string, date date, rainfall_mm double")
    rows = {r["request_id"]: r for r in verify_forecasts(requests, params, clean).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert tuple(rows[1])[3:] == (date(2024, 5, 4), 5.0, 2, 4.0, 1.0)
    assert tuple(rows[2])[5:] == tuple(rows[3])[5:] == (0, None, None)
    assert rows[4]["forecast_date"] is None and rows[4]["readings"] == 0


def test_drift_of_request_inputs(spark, params):
    requests = spark.createDataFrame(
        [request(1, "Hue", "4", "14"), request(2, "Hue", "x", "18"), request(3, "Hue", "4", None), request(3, "Hue", "4", None)],
        REQUEST_SCHEMA)
    rows = {r["feature"]: r for r in request_drift(requests, params).collect()}
    assert set(rows) == set(LINEAR_FEATURES)
    assert tuple(rows["temperature_c"])[:2] == ("m", "2024-05")
    assert tuple(rows["temperature_c"])[3:] == pytest.approx((2, 1, 16.0, 3.0, 2**0.5))
    assert (rows["day"]["n"], rows["day"]["n_unreadable"]) == (2, 1)
