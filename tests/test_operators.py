"""Operators on small rows built here, against hand-worked answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.operators import analytics as A
from pluvio.operators import profiling as P


def obs(spark, rows):
    """Clean-like rows from (location, date, rainfall) tuples; other measures fixed."""
    data = [(d, loc, float(r), 25.0, 80.0, 10.0, 1010.0, "x", d.month, "winter") for loc, d, r in rows]
    return spark.createDataFrame(
        data,
        "date date, location string, rainfall_mm double, temperature_c double, humidity_pct double, "
        "wind_speed_kmh double, pressure_hpa double, rain_category string, month int, season string",
    )


D = dt.date(2021, 1, 1)


def day(n):
    return D + dt.timedelta(days=n)


def test_location_vs_global_uses_row_mean(spark):
    df = obs(spark, [("A", day(0), 0), ("A", day(1), 0), ("A", day(2), 0), ("B", day(0), 8)])
    rows = {r["location"]: r for r in A.location_vs_global(df).collect()}
    assert rows["A"]["global_avg"] == 2.0 and rows["A"]["deviation"] == -2.0 and rows["B"]["deviation"] == 6.0


def test_anomalies_need_spread(spark):
    df = obs(spark, [("A", day(0), 5)] + [("C", day(i), 3) for i in range(5)])
    assert A.rainfall_anomalies(df).count() == 0


def test_rank_ties_share_and_gap(spark):
    df = obs(spark, [("A", day(0), 5), ("B", day(0), 5), ("C", day(0), 3)])
    ranks = {r["location"]: r["rainfall_rank"] for r in A.yearly_location_rank(df).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 3}


def test_rank_uses_unrounded_mean(spark):
    df = obs(spark, [("A", day(0), 5.004), ("B", day(0), 5.001)])
    ranks = {r["location"]: (r["rainfall_rank"], r["avg_rainfall"]) for r in A.yearly_location_rank(df).collect()}
    assert ranks == {"A": (1, 5.0), "B": (2, 5.0)}


def test_wind_band_share_keeps_empty_bands(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (15.0,), (101.0,)], "wind_speed_kmh double")
    rows = [(r["wind_band"], r["count"], r["pct"]) for r in A.wind_band_share(df).collect()]
    assert rows == [("0–10 km/h", 2, 66.7), ("10–20 km/h", 1, 33.3), ("20–30 km/h", 0, 0.0), (">30 km/h", 0, 0.0)]


def test_quantile_definitions(spark):
    df = spark.createDataFrame([(float(v), 1) for v in (1, 2, 3, 4)], "rainfall_mm double, month int")
    exact = P.numeric_profile(df, ["rainfall_mm"]).first()
    assert (exact["q1"], exact["median"], exact["q3"], exact["mode"]) == (1.75, 2.5, 3.25, 1.0)
    approx = P.distribution_stats(df).first()
    assert (approx["q1"], approx["median"], approx["q3"]) == (1.0, 2.0, 3.0)


def test_boxplot(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "rainfall_mm double")
    row = P.boxplot_stats(df, ["rainfall_mm"]).first()
    assert (row["q1"], row["median"], row["q3"], row["lower_whisker"], row["upper_whisker"], row["n_outliers"]) == (
        2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert [r["value"] for r in P.boxplot_outliers(df, ["rainfall_mm"]).collect()] == [100.0]


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r["col_x"], r["col_y"]): r["corr"] for r in P.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "a")] == 1.0 and rows[("a", "b")] is None and rows[("b", "b")] is None


def test_approximate_quantiles_within_rank_rule(spark, small_dir):
    from pluvio.plans.inputs import clean_table

    clean = clean_table(spark, small_dir)
    values = sorted(r[0] for r in clean.select("rainfall_mm").collect())
    n = len(values)
    row = P.distribution_stats(clean).first()
    for p, got in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        target = -(-int(p * n * 1_000_000) // 1_000_000)
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.0001 * n)


def _rank_ok(values, got, p, tol):
    n = len(values)
    target = max(1, -(-int(round(p * n * 1_000_000)) // 1_000_000))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol


def test_grouped_and_profile_quantiles_rank_rule(spark, small_dir):
    from pluvio.plans.inputs import clean_table

    clean = clean_table(spark, small_dir)
    by_loc = {}
    for r in clean.select("location", "rainfall_mm").collect():
        by_loc.setdefault(r[0], []).append(r[1])
    for row in P.grouped_quantiles(clean).collect():
        values = sorted(by_loc[row["location"]])
        assert row["n_obs"] == len(values)
        tol = max(1, 0.001 * len(values))
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, row[name], p, tol), (row["location"], name)
    profile = {r["column_name"]: r for r in P.approx_numeric_profile(clean).collect()}
    for col in ("rainfall_mm", "pressure_hpa", "month"):
        values = sorted(float(r[0]) for r in clean.select(col).collect())
        row = profile[col]
        assert row["n"] == len(values)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(values, row[name], p, max(1, 0.001 * len(values))), (col, name)


def test_exact_quantiles_of_values_that_all_differ(spark):
    values = spark.range(20_001).select((F.sqrt("id") * 7).alias("a"), F.when(F.col("id") < 4, -F.col("id")).alias("b"))
    counts = P.value_counts(P.numeric_long(values, ["a", "b"]))
    got = dict(P.exact_quantiles(counts, (0.0, 0.25, 0.5, 0.9999, 1.0)).collect())
    assert np.allclose(got["a"], np.quantile(np.sqrt(np.arange(20_001)) * 7, (0.0, 0.25, 0.5, 0.9999, 1.0)), rtol=1e-12)
    assert np.allclose(got["b"], [-3.0, -2.25, -1.5, -0.0003, 0.0], atol=1e-12)
