"""Feature tables and model jobs over the clean table."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.operators import features as FT
from pluvio.operators import models as M
from pluvio.operators.evaluation import regression_metrics, regression_metrics_by
from pluvio.plans.inputs import clean_table, latest_version, new_version
from pluvio.schema import CLEAN_COLUMNS, LABEL, LINEAR_FEATURES
from pluvio.operators.scoring import forecast_by_location, forecast_from_export
from pluvio.sources.files import read_linear_params, read_metrics, write_json_row
from pluvio.sources.tables import read_forecast_requests

# What the jobs keep for later ones, and the parts of each.
RIDGE_EXPORT, PARAMS, METRICS = "ridge_export", "model_params", "metrics"
LOCATED_EXPORT = "location_export"
ELASTIC_NET, PIPELINE, SUMMARY = "elastic_net", "pipeline", "summary"


def category_index_map(spark: SparkSession, folder: str) -> DataFrame:
    return FT.category_counts(clean_table(spark, folder), ("location", "season"))


def encode_observations(spark: SparkSession, folder: str) -> DataFrame:
    return FT.encode_observations(clean_table(spark, folder))


def enhanced_observations(spark: SparkSession, folder: str) -> DataFrame:
    return FT.enhanced_observations(clean_table(spark, folder))


def base_features(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    model = FT.fit_features(FT.base_feature_stages(clean), clean)
    return FT.as_array(model.transform(clean), CLEAN_COLUMNS)


def scaled_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_table(spark, folder)
    model = FT.fit_features(FT.scaled_numeric_feature_stages(clean), clean)
    return FT.as_array(model.transform(clean), CLEAN_COLUMNS)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    clean = FT.with_calendar_columns(clean_table(spark, folder))
    model = FT.fit_features(FT.calendar_feature_stages(), clean)
    return FT.as_array(model.transform(clean), CLEAN_COLUMNS)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return FT.train_test_split(clean_table(spark, folder), 0.2, 42)


def _split(df: DataFrame, test_size: float = 0.2, seed: int = 42):
    tagged = FT.train_test_split(df, test_size, seed)
    return tagged.where(F.col("split") == "train").drop("split"), tagged.where(F.col("split") == "test").drop("split")


def fit_ridge(clean: DataFrame, reg: float = 0.1, test_size: float = 0.2, seed: int = 42):
    """Ridge on calendar features, every stage fitted on the training split.

    Returns (pipeline model, train rows, test rows).
    """
    train, test = _split(FT.with_calendar_columns(clean), test_size, seed)
    model = M.fit_pipeline(FT.calendar_fit_stages() + [M.ridge(reg)], train)
    return model, train, test


def linear_params(model: PipelineModel) -> dict:
    """The portable parameters of the seven numeric features."""
    scaler, lr = model.stages[-5], model.stages[-1]
    n = len(LINEAR_FEATURES)
    return {
        "coefficients": [float(c) for c in lr.coefficients.toArray()[:n]],
        "intercept": M.centred_intercept(model),
        "feature_names": list(LINEAR_FEATURES),
        "scaler_mean": [float(v) for v in scaler.mean.toArray()[:n]],
        "scaler_std": [float(v) for v in scaler.std.toArray()[:n]],
    }


def location_offsets(model: PipelineModel) -> dict:
    """What the location adds to a forecast, in mm: for each location of the training rows, and for any other place.

    Location slots are standardised, so they add something even where none of them is set.
    """
    indexer, scaler, lr = model.stages[0], model.stages[-3], model.stages[-1]
    coef, mean, std = lr.coefficients.toArray()[len(LINEAR_FEATURES):], scaler.mean.toArray(), scaler.std.toArray()
    per_mm = np.divide(coef, std, out=np.zeros_like(coef), where=std > 0)
    other = -float(per_mm @ mean)
    return {"location_offsets": {place: other + float(c) for place, c in zip(indexer.labels, per_mm, strict=True)},
            "other_offset": other}


def train_ridge_export(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the ridge model, writes its portable parameters and metrics, returns the report."""
    clean = clean_table(spark, folder)
    model, _, test = fit_ridge(clean)
    metrics = regression_metrics(model.transform(test), LABEL).first()
    out_dir = new_version(spark, folder, RIDGE_EXPORT)
    write_json_row(spark, linear_params(model), f"{out_dir}/{PARAMS}")
    rounded = {k: round(float(metrics[k]), 4) for k in ("mse", "rmse", "mae", "r2")}
    write_json_row(spark, rounded, f"{out_dir}/{METRICS}")
    n_train = clean.count() - metrics["n"]  # the stored table knows its size; the split would be computed again
    row = (n_train, int(metrics["n"]), rounded["mse"], rounded["rmse"], rounded["mae"], rounded["r2"])
    return spark.createDataFrame([row], "n_train long, n_test long, mse double, rmse double, mae double, r2 double")


def train_export_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Trains and exports the ridge model, then answers every forecast request from the exported files alone."""
    train_ridge_export(spark, folder)
    exported = latest_version(spark, folder, RIDGE_EXPORT, METRICS)
    answers = forecast_from_export(read_forecast_requests(spark, folder), read_linear_params(spark, f"{exported}/{PARAMS}"))
    return answers.crossJoin(F.broadcast(read_metrics(spark, f"{exported}/{METRICS}")))


def train_location_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Trains and exports the ridge model with an offset for each location, then answers every request for its own place."""
    clean = clean_table(spark, folder)
    model, _, _ = fit_ridge(clean)
    write_json_row(spark, linear_params(model) | location_offsets(model), f"{new_version(spark, folder, LOCATED_EXPORT)}/{PARAMS}")
    exported = latest_version(spark, folder, LOCATED_EXPORT, PARAMS)
    return forecast_by_location(read_forecast_requests(spark, folder), read_linear_params(spark, f"{exported}/{PARAMS}", located=True), clean)


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    model, train, _ = fit_ridge(clean_table(spark, folder))
    lr = model.stages[-1]
    names = M.slot_names(model.stages, model.transform(train))
    return M.coefficient_table(spark, names, lr.coefficients.toArray(), M.centred_intercept(model))


def linear_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """What drives the rain according to the least-squares, enhanced and elastic-net models: every coefficient by name."""
    clean = clean_table(spark, folder)
    indexed, base = base_table(clean)
    featured, enhanced = enhanced_table(clean)
    models = {
        "least_squares": (base, fit_least_squares(_split(indexed)[0]), indexed),
        "enhanced_least_squares": (enhanced, M.fit_pipeline([M.least_squares()], _split(featured)[0]), featured),
        "elastic_net": ([], fit_elastic_net(clean), clean),
    }
    rows = []
    for name, (prepared, model, table) in models.items():
        slots = M.slot_names([*prepared, *model.stages], model.transform(table))
        lr = model.stages[-1]
        intercept = M.centred_intercept(model) if name == "least_squares" else lr.intercept
        rows += [(name, *row) for row in M.coefficient_rows(slots, lr.coefficients.toArray(), intercept)]
    return spark.createDataFrame(rows, "model string, feature string, position int, coefficient double")


def fit_elastic_net(clean: DataFrame) -> PipelineModel:
    """Elastic net on the scaled numeric features, fitted on all rows."""
    return M.fit_pipeline(FT.scaled_numeric_feature_stages(clean) + [M.elastic_net()], clean)


def train_elastic_net_save(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the elastic net on all clean rows and saves the pipeline, which takes the place of
    the one saved before; returns the training summary, which is kept beside it."""
    model = fit_elastic_net(clean_table(spark, folder))
    path = new_version(spark, folder, ELASTIC_NET)
    model.save(f"{path}/{PIPELINE}")
    s = M.training_summary(model.stages[-1])
    row = (s["n_rows"], s["n_coefficients"], s["intercept"], s["rmse"], s["r2"])
    summary = spark.createDataFrame([row], "n_rows long, n_coefficients int, intercept double, rmse double, r2 double")
    summary.write.parquet(f"{path}/{SUMMARY}")
    return summary


def score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every clean row with the saved elastic-net pipeline; trains one only if none was ever saved."""
    clean = clean_table(spark, folder)
    if latest_version(spark, folder, ELASTIC_NET, SUMMARY) is None:
        train_elastic_net_save(spark, folder)
    path = latest_version(spark, folder, ELASTIC_NET, SUMMARY)
    return PipelineModel.load(f"{path}/{PIPELINE}").transform(clean).select(*CLEAN_COLUMNS, "prediction")


FOREST_FEATURES = ("location", "temp", "humidity", "wind", "pressure", "_day", "_month", "_year")


def random_forest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forest on encoded features: test error, training R² and fit seconds."""
    clean = FT.train_test_split(clean_table(spark, folder), 0.2, 42)
    encoded = FT.encode_observations(clean, passthrough=("split",))
    encoded = FT.with_calendar_columns(encoded)
    assembler = FT.assemble_features(FOREST_FEATURES)
    train = encoded.where(F.col("split") == "train")
    test = encoded.where(F.col("split") == "test")
    with M.Timer() as t:
        model = M.fit_pipeline([assembler, M.random_forest(label="rain")], train)
    report = M.train_test_report(model.transform(test), model.transform(train), label="rain")
    return report.withColumn("fit_seconds", F.lit(float(t.seconds)))


def base_table(clean: DataFrame) -> tuple[DataFrame, list]:
    """Clean rows with the unscaled base features as ``_base``, and the stages that made them."""
    prepared = FT.fit_features(FT.base_feature_stages(clean, "_base"), clean)
    return prepared.transform(clean), prepared.stages


def enhanced_table(clean: DataFrame) -> tuple[DataFrame, list]:
    """Clean rows with the enhanced features, and the stages that made them."""
    enhanced = FT.enhanced_observations(clean)
    prepared = FT.fit_features(FT.enhanced_feature_stages(enhanced), enhanced)
    return prepared.transform(enhanced), prepared.stages


def fit_least_squares(train: DataFrame) -> PipelineModel:
    """Least squares on the standardised base features."""
    return M.fit_pipeline([*FT.base_fit_stages(), M.least_squares()], train)


def least_squares_seed_check(spark: SparkSession, folder: str, seeds=(42, 142)) -> DataFrame:
    """Least squares on the standardised base features under each split seed."""
    return seed_check(clean_table(spark, folder), seeds)


def seed_check(clean: DataFrame, seeds) -> DataFrame:
    """Test and training metrics of least squares under each split seed; both sides are measured in one reading."""
    indexed, _ = base_table(clean)
    rows = []
    for seed in seeds:
        model = fit_least_squares(_split(indexed, 0.2, seed)[0])
        sides = regression_metrics_by(model.transform(FT.train_test_split(indexed, 0.2, seed)), ["split"], LABEL)
        found = {row["split"]: row for row in sides.collect()}
        tr, te = (found.get(side, {"n": 0, "rmse": None, "mae": None, "r2": None}) for side in ("train", "test"))
        rows.append((seed, int(tr["n"]), int(te["n"]), te["rmse"], te["mae"], te["r2"], tr["r2"]))
    return clean.sparkSession.createDataFrame(
        rows, "seed int, n_train long, n_test long, rmse double, mae double, r2 double, train_r2 double"
    )


def enhanced_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares on the enhanced features: test metrics."""
    featured, _ = enhanced_table(clean_table(spark, folder))
    train, test = _split(featured, 0.2, 42)
    model = M.fit_pipeline([M.least_squares()], train)
    te = regression_metrics(model.transform(test), LABEL).first()
    n_train = train.count()
    row = (n_train, int(te["n"]), te["rmse"], te["mae"], te["r2"])
    return spark.createDataFrame([row], "n_train long, n_test long, rmse double, mae double, r2 double")


def forward_validation(clean: DataFrame, reg: float = 0.1) -> DataFrame:
    """Ridge tested on each year after training on all earlier years, beside always predicting their mean rainfall.

    Every stage is fitted on earlier years only. There is one fit per year, and no row for
    the first year; a table without a second year gives an empty result.
    """
    spark = clean.sparkSession
    rows = FT.with_calendar_columns(clean).withColumn("_of", F.year("date"))
    years = sorted(r["_of"] for r in rows.select("_of").distinct().collect())
    reports = []
    for year in years[1:]:
        train, test = rows.where(F.col("_of") < year), rows.where(F.col("_of") == year)
        known = train.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).first()
        predicted = M.fit_pipeline(FT.calendar_fit_stages() + [M.ridge(reg)], train).transform(test)
        found = regression_metrics(predicted, LABEL).first()
        baseline = regression_metrics(test.withColumn("prediction", F.lit(known["mean"])), LABEL).first()
        reports.append((year, known["n"], found["n"], found["rmse"], found["mae"], found["r2"], baseline["rmse"]))
    return spark.createDataFrame(
        reports, "year int, n_train long, n_test long, rmse double, mae double, r2 double, baseline_rmse double")


def forward_year_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How well the ridge model forecasts years that it has not seen."""
    return forward_validation(clean_table(spark, folder))


def compare_models(clean: DataFrame, test_size: float = 0.2, seed: int = 42, trees: int = 200) -> DataFrame:
    """The library's rainfall models and the mean, fitted on the same rows and ranked by their error on the same others."""
    train, test = _split(clean, test_size, seed)
    encoded = FT.with_calendar_columns(FT.encode_observations(FT.train_test_split(clean, test_size, seed), passthrough=("split",)))
    base, featured = base_table(clean)[0], enhanced_table(clean)[0]
    contenders = {
        "least_squares": (_split(base, test_size, seed), [*FT.base_fit_stages(), M.least_squares()], LABEL),
        "enhanced_least_squares": (_split(featured, test_size, seed), [M.least_squares()], LABEL),
        "ridge": (_split(FT.with_calendar_columns(clean), test_size, seed), FT.calendar_fit_stages() + [M.ridge()], LABEL),
        "elastic_net": ((train, test), FT.scaled_numeric_feature_stages(train) + [M.elastic_net()], LABEL),
        "random_forest": ((encoded.where("split = 'train'"), encoded.where("split = 'test'")),
                          [FT.assemble_features(FOREST_FEATURES), M.random_forest(trees, label="rain")], "rain"),
    }
    known = train.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).first()
    predictions = test.select(F.lit("mean").alias("model"), LABEL, F.lit(known["mean"]).alias("prediction"))
    for name, ((fitted_on, tested_on), stages, label) in contenders.items():
        predicted = M.fit_pipeline(stages, fitted_on).transform(tested_on)
        predictions = predictions.unionByName(predicted.select(F.lit(name).alias("model"), F.col(label).alias(LABEL), "prediction"))
    found = regression_metrics_by(predictions, ["model"], LABEL)
    return found.select(
        "model", F.lit(known["n"]).cast("long").alias("n_train"), F.col("n").alias("n_test"), "rmse", "mae", "r2",
        F.rank().over(Window.orderBy("rmse")).alias("model_rank"))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Which rainfall model to use."""
    return compare_models(clean_table(spark, folder))
