"""Continuous answers to forecast requests.

Requests are de-duplicated by request_id alone and for ever: a new request is
answered however late it is delivered, and a repeated one never again. The state
holds one id per request. Answers are computed exactly as the batch job does,
joining the static parameter table, and appended by the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pluvio.operators.scoring import batch_forecast
from pluvio.sources.tables import REQUEST_SCHEMA


def answer_stream(requests: DataFrame, params: DataFrame) -> DataFrame:
    """Answers to a stream of requests, each request id once."""
    once = requests.dropDuplicates(["request_id"])
    return batch_forecast(once, params, dedupe=False)


def start_forecast_stream(
    spark: SparkSession,
    source: str,
    params: DataFrame,
    answers_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts answering requests from Parquet files under ``source`` into ``answers_path``."""
    requests = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    answers = answer_stream(requests, params)
    writer = (
        answers.writeStream.format("parquet")
        .option("path", answers_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
