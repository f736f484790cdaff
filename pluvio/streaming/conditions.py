"""The newest clean reading of every location, kept up to date while observations arrive.

Spark's aggregation state holds one row per location, whatever the length of the stream.
A reading takes the place of the current one only if it comes later in the order below, so
late, repeated and reordered deliveries don't matter. Every batch writes the whole current
table, one row per location, as a new version; readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.operators.cleaning import judge_observations
from pluvio.schema import CLEAN_SCHEMA, MEASURES, RAW_SCHEMA
from pluvio.streaming.sinks import read_newest_batch, write_batch

# The last reading in the order of these columns is the current one.
ORDER = ("date", "received_at", *MEASURES, "rain_category")
TYPES = {f.name: f.dataType.simpleString() for f in (*CLEAN_SCHEMA.fields, *RAW_SCHEMA.fields[-1:])}
CONDITIONS = ", ".join(f"{c} {TYPES[c]}" for c in ("location", *ORDER))


def latest_conditions(raw: DataFrame) -> DataFrame:
    """``location``, ``date``, ``received_at`` and the clean values of its newest valid reading, for a table or a stream."""
    valid = judge_observations(raw).where(F.col("reason").isNull())
    reading = F.struct(*[F.col(c if c == "received_at" else f"clean_{c}").alias(c) for c in ORDER])
    return valid.groupBy(F.col("clean_location").alias("location")).agg(F.max(reading).alias("newest")).select(
        "location", "newest.*")


def start_conditions_stream(
    spark: SparkSession,
    source: str,
    conditions_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts keeping the table of current conditions from raw Parquet files under ``source``."""
    raw = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, conditions_path, batch_id)

    writer = latest_conditions(raw).writeStream.foreachBatch(sink).outputMode("complete").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_conditions(spark: SparkSession, path: str) -> DataFrame:
    """The current conditions: one row per location, none before the first batch."""
    return read_newest_batch(spark, path, CONDITIONS)
