"""Streaming jobs and the batch merge on deliveries written by the test:
results equal the batch answers, across a stop, a restart and a repeated
delivery."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from pluvio.operators.analytics import daily_location_summary
from pluvio.operators.cleaning import clean_observations
from pluvio.operators.scoring import batch_forecast
from pluvio.schema import CLEAN_COLUMNS, RAW_SCHEMA
from pluvio.streaming import cleaning as clean_stream
from pluvio.streaming import conditions, daily, forecasts, merge

T0 = dt.datetime(2021, 3, 1, 8, 0, 0)


def deliver(df, folder, index):
    path = f"{folder}/arrival_{index:04d}"
    df.coalesce(1).write.mode("overwrite").parquet(path)
    stamp = time.time() + index
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def sample_raw(spark):
    # Made-up readings for the test: repeats, a case variant, a bad value, a late row.
    rows = [
        ("2021-03-01", "Hanoi", "5.0", "25", "80", "10", "1010", "light", T0),
        ("2021-03-01", "hanoi ", "5.0", "25", "80", "10", "1010", "LIGHT", T0 + dt.timedelta(hours=1)),
        ("2021-03-01", "Hue", "0", "22", "70", "5", "1012", "no rain", T0 + dt.timedelta(hours=2)),
        ("2021-03-02", "Hue", "n/a", "22", "70", "5", "1012", "no rain", T0 + dt.timedelta(days=1)),
        ("2021-03-02", "Hue", "12.5", "23", "75", "6", "1011", "moderate", T0 + dt.timedelta(days=1)),
        ("2021-03-01", "Hanoi", "5.0", "25", "80", "10", "1010", "light", T0 + dt.timedelta(days=3)),
        ("2021-03-01", "Hue", "7.0", "22", "70", "5", "1012", "light", T0 + dt.timedelta(days=9)),
        ("2021-03-05", "Hue", "1.0", "21", "60", "5", "1013", "light", T0 + dt.timedelta(days=10)),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_clean_stream_restart_and_redelivery(spark, tmp_path):
    raw = sample_raw(spark)
    src, out, bad, ckpt = (str(tmp_path / p) for p in ("src", "clean", "bad", "ckpt"))
    deliver(raw.where(F.col("received_at") < T0 + dt.timedelta(days=2)), src, 0)
    clean_stream.start_clean_stream(spark, f"{src}/arrival_*", out, bad, ckpt).awaitTermination()
    deliver(raw.where(F.col("received_at") >= T0 + dt.timedelta(days=2)), src, 1)
    deliver(raw.where(F.col("received_at") < T0 + dt.timedelta(days=2)), src, 2)
    clean_stream.start_clean_stream(spark, f"{src}/arrival_*", out, bad, ckpt).awaitTermination()
    got = clean_stream.read_stream_table(spark, out, CLEAN_COLUMNS)
    want = clean_observations(raw)
    assert got.count() == want.count() == 5
    assert got.exceptAll(want).count() == 0
    reasons = {r["reason"]: r["count"] for r in spark.read.parquet(bad).groupBy("reason").count().collect()}
    assert reasons == {"missing": 2, "duplicate": 6}


def test_daily_stream_puts_every_reading_into_one_output(spark, tmp_path):
    src, out, late, ckpt = (str(tmp_path / p) for p in ("src", "summary", "late", "ckpt"))
    # Made-up readings: one dated far ahead, and one that was on time but is delivered after its day was closed.
    ahead = ("2021-09-01", "Hue", "2", "21", "60", "5", "1013", "light", T0 + dt.timedelta(days=2))
    delayed = ("2021-03-01", "Vinh", "2", "21", "60", "5", "1013", "light", T0 + dt.timedelta(days=1))
    raw = sample_raw(spark).unionByName(spark.createDataFrame([ahead], RAW_SCHEMA))
    early = F.col("received_at") < T0 + dt.timedelta(days=2)

    def run():
        daily.start_daily_stream(spark, f"{src}/arrival_*", out, late, ckpt).awaitTermination()

    deliver(raw.where(early), src, 0)
    run()
    assert spark.read.parquet(out).count() == 0 if os.path.exists(out) else True
    deliver(raw.where(~early), src, 1)
    run()
    assert {str(r["date"]) for r in spark.read.parquet(out).collect()} == {"2021-03-01", "2021-03-02"}
    deliver(spark.createDataFrame([delayed], RAW_SCHEMA), src, 2)
    run()
    for _ in range(2):
        daily.close_open_days(spark, out, ckpt)
    got = spark.read.parquet(out).drop("batch_id")
    on_time = raw.where(F.to_date("received_at") <= F.date_add(F.to_date("date"), 7))
    want = daily_location_summary(clean_observations(on_time))
    assert got.count() == want.count() == 5
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert sorted(r["location"] for r in spark.read.parquet(late).collect()) == ["Hue", "Vinh"]


def test_late_readings_do_not_replace_newer_conditions(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "conditions", "ckpt"))
    raw = sample_raw(spark)

    def run():
        conditions.start_conditions_stream(spark, f"{src}/arrival_*", out, ckpt).awaitTermination()
        return {r["location"]: (str(r["date"]), r["rainfall_mm"]) for r in conditions.read_conditions(spark, out).collect()}

    assert conditions.read_conditions(spark, out).count() == 0
    deliver(raw.where(F.col("received_at") < T0 + dt.timedelta(days=2)), src, 0)
    assert run() == {"Hanoi": ("2021-03-01", 5.0), "Hue": ("2021-03-02", 12.5)}
    # After a restart: a late reading of an older day, and the first delivery again.
    deliver(raw.where(F.col("received_at") == T0 + dt.timedelta(days=9)), src, 1)
    deliver(raw.where(F.col("received_at") < T0 + dt.timedelta(days=2)), src, 2)
    assert run() == {"Hanoi": ("2021-03-01", 5.0), "Hue": ("2021-03-02", 12.5)}
    deliver(raw.where(F.col("received_at") > T0 + dt.timedelta(days=9)), src, 3)
    assert run()["Hue"] == ("2021-03-05", 1.0)


def test_forecast_stream_answers_each_request_once(spark, tmp_path, small_dir):
    from pluvio.sources.tables import read_forecast_requests, read_model_params

    requests = read_forecast_requests(spark, small_dir)
    params = read_model_params(spark, small_dir)
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "answers", "ckpt"))
    cut = requests.agg(F.expr("percentile_approx(requested_at, 0.5)")).first()[0]
    deliver(requests.where(F.col("requested_at") <= cut), src, 0)
    forecasts.start_forecast_stream(spark, f"{src}/arrival_*", params, out, ckpt).awaitTermination()
    deliver(requests.where(F.col("requested_at") > cut), src, 1)
    forecasts.start_forecast_stream(spark, f"{src}/arrival_*", params, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = batch_forecast(requests, params)
    assert got.count() == want.count() == requests.select("request_id").distinct().count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_merge_batches_idempotent(spark, tmp_path):
    raw = sample_raw(spark)
    table, log = str(tmp_path / "clean"), str(tmp_path / "log")
    merge.initial_load(spark, raw.where(F.col("received_at") < T0 + dt.timedelta(days=1)), table)
    later = raw.where(F.col("received_at") >= T0 + dt.timedelta(days=1))
    assert merge.merge_batch(spark, later, table, log, "b1")
    assert not merge.merge_batch(spark, later, table, log, "b1")
    assert merge.merge_batch(spark, later, table, log, "b1-again")
    got = merge.read_clean_table(spark, table)
    want = clean_observations(raw)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
