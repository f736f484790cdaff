"""Feature widths, the repeatable split, and model fits against closed forms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from pluvio.operators import features as FT
from pluvio.plans import modeling
from pluvio.plans.inputs import clean_table
from pluvio.sources.files import LOCATED_PARAMS_SCHEMA
from pluvio.sources.tables import REQUEST_SCHEMA


def test_index_and_one_hot(spark):
    train = spark.createDataFrame([("b",), ("b",), ("a",), ("c",)], "location string")
    unseen = spark.createDataFrame([("z",)], "location string")
    keep = FT.fit_features([FT.index_category("location", "keep"), FT.one_hot("location_idx")], train)
    assert keep.stages[0].labels == ["b", "a", "c"]
    vec = keep.transform(unseen).select(vector_to_array("location_idx_vec").alias("v")).first()["v"]
    assert vec == [0.0, 0.0, 0.0]
    strict = FT.fit_features([FT.index_category("location", "error"), FT.one_hot("location_idx", "error")], train)
    assert len(strict.transform(train).select(vector_to_array("location_idx_vec").alias("v")).first()["v"]) == 2
    with pytest.raises(Exception):
        strict.transform(unseen).collect()


def test_feature_widths(spark, small_dir):
    k = clean_table(spark, small_dir).select("location").distinct().count()
    width = lambda df: len(df.first()["features"])
    assert width(modeling.base_features(spark, small_dir)) == 4 + (k - 1) + 3
    assert width(modeling.scaled_numeric_features(spark, small_dir)) == k + 8
    assert width(modeling.calendar_features(spark, small_dir)) == 7 + k


def test_calendar_features_standardised(spark, small_dir):
    feats = modeling.calendar_features(spark, small_dir).select(F.posexplode("features").alias("i", "x"))
    stats = feats.groupBy("i").agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("s")).collect()
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert r["s"] == pytest.approx(1.0, abs=1e-9) or r["s"] == pytest.approx(0.0, abs=1e-12)


def test_split_is_repeatable(spark):
    folder = __import__("os").path.join(__import__("os").environ["TEST_DATA_DIR"], "sf0.01")
    clean = clean_table(spark, folder)
    a = FT.train_test_split(clean).where("split = 'test'")
    b = FT.train_test_split(clean.repartition(7).orderBy(F.rand(3))).where("split = 'test'")
    n, t = clean.count(), a.count()
    assert n >= 10_000 and abs(t / n - 0.2) <= 0.01
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ridge_report_and_export(spark, small_dir):
    report = modeling.train_ridge_export(spark, small_dir).first()
    assert report["n_train"] + report["n_test"] == clean_table(spark, small_dir).count()
    assert report["r2"] > 0
    coefs = modeling.ridge_coefficients(spark, small_dir)
    names = [r["feature"] for r in coefs.orderBy("position").collect()]
    assert names[0] == "intercept" and names[1:8] == ["temperature_c", "humidity_pct", "wind_speed_kmh",
                                                       "pressure_hpa", "day", "month", "year"]
    assert all(n.startswith("location=") for n in names[8:])


def test_saved_pipeline_is_the_one_that_scores(spark, small_dir, monkeypatch):
    clean = clean_table(spark, small_dir)
    summary = modeling.train_elastic_net_save(spark, small_dir).first()
    locations = clean.select("location").distinct().count()
    assert summary["n_rows"] == clean.count() and summary["n_coefficients"] == locations + 8
    assert 0 <= summary["r2"] <= 1
    assert summary["rmse"] <= clean.agg(F.stddev_samp("rainfall_mm")).first()[0]
    monkeypatch.setattr(modeling, "fit_elastic_net", None)  # scoring must not train
    scored = modeling.score_saved_model(spark, small_dir)
    error = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rainfall_mm")) ** 2))).first()[0]
    assert scored.count() == clean.count() and error == pytest.approx(summary["rmse"])


def test_absent_seasons_keep_their_slots(spark, small_dir):
    summer = clean_table(spark, small_dir).where("season IN ('summer', 'winter')")
    locations = summer.select("location").distinct().count()
    for stages, width in ((FT.base_feature_stages, locations + 6), (FT.scaled_numeric_feature_stages, locations + 8)):
        rows = FT.fit_features(stages(summer), summer).transform(summer)
        assert {len(r["features"]) for r in rows.select("features").collect()} == {width}


def test_forecasts_come_from_the_exported_files(spark, small_dir):
    rows = modeling.train_export_forecast(spark, small_dir).toPandas()
    assert rows["request_id"].is_unique and rows["error"].dropna().eq("bad_input").all()
    assert (rows["forecast_mm"].isna() == rows["error"].notna()).all() and (rows["forecast_mm"].dropna() >= 0).all()
    assert len(rows[["mse", "rmse", "mae", "r2"]].drop_duplicates()) == 1
    path = modeling.latest_version(spark, small_dir, modeling.RIDGE_EXPORT, modeling.METRICS)
    p = modeling.read_linear_params(spark, f"{path}/{modeling.PARAMS}").first()
    assert p["feature_names"] == ["temperature_c", "humidity_pct", "wind_speed_kmh", "pressure_hpa", "day", "month", "year"]
    values = modeling.read_forecast_requests(spark, small_dir).toPandas().drop_duplicates("request_id").set_index("request_id")
    good = rows[rows["error"].isna()].set_index("request_id")["forecast_mm"]
    for request, forecast in good.head(50).items():
        x = [float(values.loc[request, name]) for name in p["feature_names"]]
        terms = [c * (v - m) / s for c, v, m, s in zip(p["coefficients"], x, p["scaler_mean"], p["scaler_std"]) if s]
        assert forecast == pytest.approx(max(0.0, p["intercept"] + sum(terms)), abs=0.0051)


def test_least_squares_seeds_beat_mean(spark, small_dir):
    rows = modeling.least_squares_seed_check(spark, small_dir).collect()
    assert [r["seed"] for r in rows] == [42, 142]
    assert all(r["r2"] > 0 for r in rows)


def test_coefficients_and_features_add_up_to_the_prediction(spark, small_dir):
    rows = modeling.linear_model_coefficients(spark, small_dir).toPandas()
    clean = clean_table(spark, small_dir)
    k = clean.select("location").distinct().count()
    sizes = {"least_squares": k + 6, "enhanced_least_squares": k + 11, "elastic_net": k + 8}
    assert {m: len(g) - 1 for m, g in rows.groupby("model")} == sizes
    net = rows[rows["model"] == "elastic_net"].set_index("feature")["coefficient"]
    moments = {c: clean.agg(F.avg(c), F.stddev_samp(c)).first() for c in FT.PREDICTORS}
    for row in modeling.fit_elastic_net(clean).transform(clean).limit(20).collect():
        numbers = sum(net[c] * (row[c] - mean) / std for c, (mean, std) in moments.items())
        places = net[f"location={row['location']}"] + net[f"season={row['season']}"]
        assert row["prediction"] == pytest.approx(net["intercept"] + numbers + places, abs=1e-9)
    base = rows[rows["model"] == "least_squares"].sort_values("position")["feature"].tolist()
    assert base[:5] == ["intercept", *FT.PREDICTORS] and all(n.startswith("season=") for n in base[-3:])


def test_forecasts_differ_by_the_offsets_of_their_places(spark, small_dir):
    clean = clean_table(spark, small_dir)
    model, train, _ = modeling.fit_ridge(clean)
    params = spark.createDataFrame([modeling.linear_params(model) | modeling.location_offsets(model)], LOCATED_PARAMS_SCHEMA)
    row = train.where("rainfall_mm > 5").where("location in ('Hanoi', 'Hue')").first()
    weather = {c: str(row[c]) for c in FT.PREDICTORS} | {"day": str(row["date"].day), "month": str(row["date"].month), "year": str(row["date"].year)}
    places = [row["location"], "hà nội", "HUE ", "Atlantis", None]
    asked = spark.createDataFrame([{"request_id": i, "location": p, "model_version": None, "requested_at": None} | weather
                                   for i, p in enumerate(places)], REQUEST_SCHEMA)
    got = {r["request_id"]: r for r in modeling.forecast_by_location(asked, params, clean).collect()}
    predicted = model.transform(spark.createDataFrame([row], train.schema)).first()["prediction"]
    assert got[0]["forecast_mm"] == pytest.approx(max(0.0, predicted), abs=0.0051)
    assert [got[i]["matched_location"] for i in range(1, 5)] == ["Hanoi", "Hue", None, None]
    assert got[1]["offset_mm"] != got[2]["offset_mm"] and got[3]["offset_mm"] == got[4]["offset_mm"]
    for r in got.values():
        want = predicted - got[0]["offset_mm"] + r["offset_mm"]
        assert r["forecast_mm"] == pytest.approx(max(0.0, want), abs=0.0051)


def test_requests_are_answered_for_their_own_place(spark, small_dir):
    rows = modeling.train_location_forecast(spark, small_dir).toPandas()
    assert rows["request_id"].is_unique and rows["error"].dropna().eq("bad_input").all()
    for column in ("offset_mm", "forecast_mm", "level"):
        assert (rows[column].isna() == rows["error"].notna()).all()
    assert rows["offset_mm"].nunique() > 5


def test_random_forest_and_enhanced_least_squares_beat_the_mean(spark, small_dir):
    n = clean_table(spark, small_dir).count()
    forest = modeling.random_forest_report(spark, small_dir).first()
    assert forest["n_train"] + forest["n_test"] == n
    assert forest["train_r2"] > 0 and forest["r2_floored"] == max(0.0, forest["test_r2"])
    enhanced = modeling.enhanced_least_squares(spark, small_dir).first()
    assert enhanced["n_train"] + enhanced["n_test"] == n and enhanced["r2"] > 0


def test_missing_metrics_are_null(spark, tmp_path):
    assert list(modeling.read_metrics(spark, str(tmp_path / "none")).first()) == [None] * 4


def test_later_years_do_not_influence_earlier_forecasts(spark, small_dir):
    clean = clean_table(spark, small_dir)
    found = {r["year"]: r for r in modeling.forward_validation(clean).collect()}
    counts = dict(clean.groupBy(F.year("date")).count().collect())
    years = sorted(counts)
    assert sorted(found) == years[1:]
    for year in years[1:]:
        assert found[year]["n_train"] == sum(counts[y] for y in years if y < year) and found[year]["n_test"] == counts[year]
    changed = clean.withColumn("rainfall_mm", F.when(F.year("date") > years[1], 150.0).otherwise(F.col("rainfall_mm")))
    again = modeling.forward_validation(changed).where(F.col("year") == years[1]).first()
    assert again["rmse"] == pytest.approx(found[years[1]]["rmse"], rel=1e-9)
    assert modeling.forward_validation(clean.where(F.year("date") == years[0])).count() == 0


def _ridge_predictions(clean):
    model, _, test = modeling.fit_ridge(clean)
    return model.transform(test)


def test_seed_check_with_no_test_rows(spark, small_dir):
    few = FT.train_test_split(clean_table(spark, small_dir)).where("split = 'train'").drop("split")
    rows = modeling.seed_check(few, seeds=(42,)).collect()
    assert (rows[0]["n_train"], rows[0]["n_test"], rows[0]["rmse"]) == (few.count(), 0, None)
