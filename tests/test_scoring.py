"""Scoring with exported parameters: validation, clamping and request answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from pluvio.operators import scoring as S
from pluvio.schema import MODEL_PARAMS_SCHEMA
from pluvio.sources.tables import REQUEST_SCHEMA, read_model_params

FEATURES = ["temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_hpa", "day", "month", "year"]
T0 = dt.datetime(2025, 1, 1)


def params(spark):
    # Made-up parameter rows for the test: one valid, one with a zero deviation,
    # one with six coefficients, one with other names.
    good = ("good", T0, [1.0, 2.0, -1.0, -3.0, 0.1, 0.2, -0.5], 20.0, FEATURES,
            [27.0, 70.0, 14.0, 1008.0, 15.0, 6.5, 2021.0], [4.0, 13.0, 7.0, 5.0, 8.8, 3.45, 1.7])
    zero = ("zero", T0, good[2], 20.0, FEATURES, good[5], good[6][:6] + [0.0])
    short = ("short", T0, good[2][:6], 20.0, FEATURES, good[5], good[6])
    names = ("names", T0, good[2], 20.0, list(reversed(FEATURES)), good[5], good[6])
    return spark.createDataFrame([good, zero, short, names], MODEL_PARAMS_SCHEMA)


def test_validation(spark):
    got = {r["model_version"]: (r["is_valid"], r["problem"]) for r in S.validate_model_params(params(spark)).collect()}
    assert got == {"good": (True, None), "zero": (False, "zero_std"), "short": (False, "length"),
                   "names": (False, "names")}


def test_validation_of_shipped_params(spark, small_dir):
    got = {r["model_version"]: r["problem"] for r in S.validate_model_params(read_model_params(spark, small_dir)).collect()}
    assert got == {"v1": None, "v2": None, "v3": None, "v4": "zero_std", "v5": "length"}


def _score(p, x):
    coef, mean, std = (np.array(p[k]) for k in ("coefficients", "scaler_mean", "scaler_std"))
    return max(0.0, p["intercept"] + float(np.sum(coef * (np.array(x) - mean) / std)))


def test_batch_forecast(spark):
    p = params(spark)
    good = p.where("model_version = 'good'").first().asDict()
    # Made-up requests for the test, with padded, garbled and missing fields.
    requests = [
        (1, T0, "good", "Hà Nội", "28", "85", "15", "1008", "15", "6", "2020"),
        (1, T0, "good", "Hà Nội", "28", "85", "15", "1008", "15", "6", "2020"),
        (2, T0, "good", "TP.HCM", " 28.5 ", "85", "15", "3000", " 15 ", "6", "2020"),
        (3, T0, "good", "Hue", "abc", "85", "15", "1008", "15", "6", "2020"),
        (4, T0, "good", "Hue", "28", "85", "15", "1008", "15.0", "6", "2020"),
        (5, T0, "v9", "Hue", "28", "85", "15", "1008", "15", "6", "2020"),
        (6, T0, None, "Hue", "28", "85", "15", "1008", "15", "6", "2020"),
        (7, T0, "zero", "Hue", "28", "85", "15", "1008", "15", "6", "2020"),
        (8, T0, "good", "Hue", "1e999", "85", "15", "1008", "15", "6", "2020"),
    ]
    answers = {r["request_id"]: r for r in S.batch_forecast(spark.createDataFrame(requests, REQUEST_SCHEMA), p).collect()}
    assert len(answers) == 8
    want = round(_score(good, [28, 85, 15, 1008, 15, 6, 2020]), 2)
    assert answers[1]["forecast_mm"] == pytest.approx(want) and answers[1]["error"] is None
    assert answers[2]["forecast_mm"] == 0.0 and answers[2]["level"] == "little"
    assert [answers[i]["error"] for i in (3, 4, 5, 6, 7, 8)] == [
        "bad_input", "bad_input", "unknown_model", "unknown_model", "invalid_model", "bad_input"]
    assert answers[3]["forecast_mm"] is None and answers[3]["level"] is None


def test_score_observations_clamps(spark, small_dir):
    from pluvio.plans.inputs import clean_table

    p = read_model_params(spark, small_dir)
    scored = S.score_observations_linear(clean_table(spark, small_dir), p, "v3")
    assert scored.where("prediction < 0").count() == 0
    row = scored.first()
    v3 = p.where("model_version = 'v3'").first().asDict()
    x = [row["temperature_c"], row["humidity_pct"], row["wind_speed_kmh"], row["pressure_hpa"],
         row["date"].day, row["date"].month, row["date"].year]
    assert row["prediction"] == pytest.approx(_score(v3, x))
    with pytest.raises(ValueError):
        S.score_observations_linear(clean_table(spark, small_dir), p, "v4")
