"""Scoring with exported linear models: validation of parameter rows, scoring
of observation tables, backtests and answers to forecast requests.

An exported model is a parameter row: coefficients per standard deviation,
intercept, feature names and the scaler's means and deviations. A score is
max(0, intercept + sum coef_i * (x_i - mean_i) / std_i), written as one
column expression, so scoring runs inside generated code without UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.parsing import normalize_text, parse_digits, parse_number
from pluvio.functions.places import place_key
from pluvio.functions.weather import forecast_level, round_half_up
from pluvio.operators.evaluation import regression_metrics_by
from pluvio.schema import LINEAR_FEATURES, PREDICTORS
from pluvio.sources.staging import staged

N_FEATURES = len(LINEAR_FEATURES)


def params_problem(
    coefficients="coefficients", scaler_mean="scaler_mean", scaler_std="scaler_std", feature_names="feature_names",
    features=LINEAR_FEATURES,
) -> Column:
    """First failing check of a parameter row: 'length', 'names', 'zero_std' or null.

    'length': coefficients, means or deviations do not hold exactly the feature
    count of non-null values (a null deviation is judged as 'zero_std').
    """
    n = len(features)
    coef, mean, std, names = (F.col(c) for c in (coefficients, scaler_mean, scaler_std, feature_names))

    def full(arr, allow_null=False):
        ok = arr.isNotNull() & (F.size(arr) == n)
        return ok if allow_null else ok & F.forall(arr, lambda x: x.isNotNull())

    length_ok = full(coef) & full(mean) & full(std, allow_null=True)
    names_ok = F.coalesce(names == F.array(*[F.lit(f) for f in features]), F.lit(False))
    std_ok = F.forall(std, lambda x: x.isNotNull() & (x > 0))
    return F.when(~length_ok, "length").when(~names_ok, "names").when(~std_ok, "zero_std")


def validate_model_params(params: DataFrame) -> DataFrame:
    """One row per parameter row: version, coefficient count, validity and first problem."""
    problem = params_problem()
    return params.select(
        "model_version",
        F.size("coefficients").cast("int").alias("n_coefficients"),
        problem.isNull().alias("is_valid"),
        problem.alias("problem"),
    )


def valid_params(params: DataFrame) -> DataFrame:
    """Only the parameter rows that pass every check."""
    return params.where(params_problem().isNull())


def linear_score(features: list[Column], coef: list, mean: list, std: list, intercept) -> Column:
    """intercept + sum coef_i * (x_i - mean_i) / std_i, clamped at 0 (null in, null out).

    A feature whose deviation is 0 never varied in training and adds nothing."""
    total = intercept if isinstance(intercept, Column) else F.lit(float(intercept))
    for x, c, m, s in zip(features, coef, mean, std):
        c = c if isinstance(c, Column) else F.lit(float(c))
        m = m if isinstance(m, Column) else F.lit(float(m))
        s = s if isinstance(s, Column) else F.lit(float(s))
        total = total + F.when(s != 0, c * (x - m) / s).when(s == 0, 0.0)
    return F.when(total.isNotNull(), F.greatest(F.lit(0.0), total))


def observation_features(date="date") -> list[Column]:
    """The seven scoring features of a clean row: four measures, day, month, year."""
    d = F.col(date)
    return [F.col(c) for c in PREDICTORS] + [
        F.dayofmonth(d).cast("double"), F.month(d).cast("double"), F.year(d).cast("double"),
    ]


def load_version(params: DataFrame, version: str) -> dict:
    """The parameter row of one version as plain values, read once.

    Raises ValueError when the version is missing or fails validation.
    """
    rows = params.where(F.col("model_version") == version).withColumn("_problem", params_problem()).limit(2).collect()
    if not rows:
        raise ValueError(f"model version {version!r} not found")
    if len(rows) > 1:
        raise ValueError(f"model version {version!r} appears more than once")
    row = rows[0]
    if row["_problem"] is not None:
        raise ValueError(f"model version {version!r} is invalid: {row['_problem']}")
    return row.asDict()


def score_linear(df: DataFrame, params: dict, out_col: str = "prediction") -> DataFrame:
    """Appends the clamped linear score of each row, with the parameters as literals."""
    score = linear_score(observation_features(), params["coefficients"], params["scaler_mean"],
                         params["scaler_std"], params["intercept"])
    return df.withColumn(out_col, score)


def score_observations_linear(clean: DataFrame, params: DataFrame, version: str = "v3") -> DataFrame:
    """Every clean row (without season) with its prediction from one exported version."""
    row = load_version(params, version)
    return score_linear(clean.drop("season"), row)


def params_backtest(clean: DataFrame, params: DataFrame, label: str = "rainfall_mm", by=()) -> DataFrame:
    """Error metrics of every valid version's clamped predictions.

    The parameter rows are joined to the observations as data, one row per version,
    so the plan is the same for any number of versions. ``by`` adds grouping columns
    (such as location) beside the version.
    """
    # Scaling is folded into the weights once per version, so a reading costs one multiplication per feature.
    terms = [(F.col("coefficients")[i] / F.col("scaler_std")[i], F.col("scaler_mean")[i]) for i in range(N_FEATURES)]
    versions = valid_params(params).select(
        "model_version", *[slope.alias(f"_slope{i}") for i, (slope, _) in enumerate(terms)],
        (F.col("intercept") - sum(slope * mean for slope, mean in terms)).alias("_base"))
    score = F.col("_base") + sum(F.col(f"_slope{i}") * x for i, x in enumerate(observation_features()))
    scored = clean.crossJoin(versions).select(
        "model_version", *by, F.col(label).alias("_y"), F.greatest(F.lit(0.0), score).alias("_p"))
    return regression_metrics_by(scored, ["model_version", *by], label="_y", prediction="_p")


def _score_by_columns(features: list[Column], intercept: Column | None = None) -> Column:
    """The clamped linear score with the parameters of the row itself."""
    coef, mean, std = ([F.col(c)[i] for i in range(N_FEATURES)] for c in ("coefficients", "scaler_mean", "scaler_std"))
    return linear_score(features, coef, mean, std, F.col("intercept") if intercept is None else intercept)


def parse_request_fields(requests: DataFrame) -> DataFrame:
    """Typed inputs of forecast requests: weather as finite numbers, day, month and
    year as integers (optional sign and digits); ``_bad`` when any fails."""
    typed = {c: parse_number(c) for c in PREDICTORS}
    typed.update({c: parse_digits(c) for c in ("day", "month", "year")})
    out = requests.select(
        "request_id", "model_version", "location",
        *[v.alias(f"_x_{k}") for k, v in typed.items()],
    )
    bad = F.lit(False)
    for k in typed:
        bad = bad | F.col(f"_x_{k}").isNull()
    return out.withColumn("_bad", bad)


def batch_forecast(requests: DataFrame, params: DataFrame, dedupe: bool = True) -> DataFrame:
    """One answer per distinct request: forecast in mm (2 places) and level, or the
    reason there is none: unknown_model, invalid_model or bad_input.

    Copies of a request are dropped by request id (a hash aggregate with a map-side
    step, so even a heavily repeated request costs one row per task). Spark
    broadcasts the parameter table while it is small.
    """
    distinct = requests.dropDuplicates(["request_id"]) if dedupe else requests
    parsed = parse_request_fields(distinct)
    checked = params.select(
        F.col("model_version").alias("_version"),
        "coefficients", "intercept", "scaler_mean", "scaler_std",
        params_problem().alias("_problem"),
    )
    joined = parsed.join(checked, parsed["model_version"] == checked["_version"], "left")
    x = [F.col(f"_x_{k}").cast("double") for k in LINEAR_FEATURES]
    error = (
        F.when(F.col("_version").isNull(), "unknown_model")
        .when(F.col("_problem").isNotNull(), "invalid_model")
        .when(F.col("_bad"), "bad_input")
    )
    forecast = F.when(error.isNull(), round_half_up(_score_by_columns(x), 2))
    out = joined.select(
        "request_id", "model_version", "location", forecast.alias("forecast_mm"), error.alias("error"),
    )
    return out.select(
        "request_id", "model_version", "location", "forecast_mm",
        forecast_level("forecast_mm").alias("level"), "error",
    )


def forecast_from_export(requests: DataFrame, params: DataFrame) -> DataFrame:
    """One answer per distinct request from one exported model (a one-row table), whatever version it asks for."""
    parsed = parse_request_fields(requests.dropDuplicates(["request_id"]))
    forecast = round_half_up(_score_by_columns([F.col(f"_x_{k}").cast("double") for k in LINEAR_FEATURES]), 2)
    answers = parsed.crossJoin(F.broadcast(params)).select(
        "request_id", "location", F.when(~F.col("_bad"), forecast).alias("forecast_mm"),
        F.when(F.col("_bad"), "bad_input").alias("error"))
    return answers.select("request_id", "location", "forecast_mm", forecast_level("forecast_mm").alias("level"), "error")


def matched_places(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """``asked, matched_location``: the clean location that each location text of the requests means.

    Of several spellings of a place, it is the one with most clean rows, the first in
    code-point order among equals. Spellings are compared on distinct names only.
    """
    counted = clean.groupBy("location").agg(F.count(F.lit(1)).alias("n")).withColumn("place", place_key("location"))
    known = counted.groupBy("place").agg(F.min_by("location", F.struct(-F.col("n"), "location")).alias("matched_location"))
    names = requests.select(F.col("location").alias("asked")).where("asked is not null").distinct()
    return names.withColumn("place", place_key(normalize_text("asked"))).join(known, "place").select("asked", "matched_location")


def forecast_by_location(requests: DataFrame, params: DataFrame, clean: DataFrame) -> DataFrame:
    """One answer per distinct request from one exported model with location offsets (a one-row table).

    A place without clean rows, or without training rows, gets the offset of other places.
    """
    parsed = parse_request_fields(requests.dropDuplicates(["request_id"]))
    offsets = params.select(F.explode("location_offsets").alias("trained_location", "trained_offset"))
    places = staged(matched_places(parsed, clean).join(
        offsets, F.col("matched_location") == F.col("trained_location"), "left").drop("trained_location"), "asked-places")
    placed = parsed.join(places, F.col("location") == F.col("asked"), "left").crossJoin(
        F.broadcast(params.drop("location_offsets"))).withColumn("offset", F.coalesce("trained_offset", "other_offset"))
    x = [F.col(f"_x_{k}").cast("double") for k in LINEAR_FEATURES]
    forecast = round_half_up(_score_by_columns(x, F.col("intercept") + F.col("offset")), 2)
    return placed.select(
        "request_id", "location", "matched_location", F.when(~F.col("_bad"), F.col("offset")).alias("offset_mm"),
        F.when(~F.col("_bad"), forecast).alias("forecast_mm"), F.when(F.col("_bad"), "bad_input").alias("error"),
    ).select("request_id", "location", "matched_location", "offset_mm", "forecast_mm",
             forecast_level("forecast_mm").alias("level"), "error")


def forecast_level_summary(answers: DataFrame) -> DataFrame:
    """Per model version (null kept) and outcome (level or error): requests."""
    outcome = F.coalesce(F.when(F.col("error").isNull(), F.col("level")), F.col("error"))
    return answers.groupBy("model_version", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("requests"))
