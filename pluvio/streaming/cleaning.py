"""Continuous cleaning of arriving observations.

Rows are judged exactly as the batch job judges them. The clean values emitted so far are
kept beside the stream's checkpoint, sorted by date, so a row equal to one emitted before is
recognised however late it arrives and across restarts. A batch looks up its own clean
values there in one join, which reads only the dates that the batch touches. Each
micro-batch writes its clean rows to the clean table and its rejected rows, with their
reason, to the quarantine. A batch that is repeated after a failure starts from what the
batches before it emitted, and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from pluvio.functions.weather import season
from pluvio.operators.cleaning import DUPLICATE, judge_observations, number_rows
from pluvio.schema import CLEAN_COLUMNS, CLEAN_KEY, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from pluvio.streaming.sinks import read_batches, write_batch

EMITTED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields if f.name in CLEAN_KEY) + ", batch_id long"


def clean_batch(batch: DataFrame, batch_id: int, emitted_path: str, clean_path: str, quarantine_path: str) -> None:
    """Writes the clean rows of a batch that no earlier one emitted, and all its other rows with their reason."""
    spark = batch.sparkSession
    judged = judge_observations(number_rows(batch), extra=["_row_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    valid = judged.where(F.col("reason").isNull())
    keepers = valid.groupBy(*[F.col(f"clean_{c}").alias(c) for c in CLEAN_KEY]).agg(F.min("_row_id").alias("_keeper"))
    first, last = valid.agg(F.min("clean_date"), F.max("clean_date")).first()
    emitted = read_batches(spark, emitted_path, EMITTED).where(
        (F.col("batch_id") < batch_id) & F.col("date").between(F.lit(first), F.lit(last)))
    fresh = keepers.join(emitted, list(CLEAN_KEY), "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        repeats = valid.join(fresh.select("_keeper"), F.col("_row_id") == F.col("_keeper"), "left_anti")
        rejected = judged.where(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason").unionByName(
            repeats.select(*RAW_COLUMNS, F.lit(DUPLICATE).alias("reason")))
        clean = fresh.withColumns({"month": F.month("date"), "season": season(F.month("date"))})
        write_batch(clean.select(*CLEAN_COLUMNS), clean_path, batch_id)
        write_batch(rejected, quarantine_path, batch_id)
        write_batch(fresh.select(*CLEAN_KEY).repartitionByRange(*CLEAN_KEY).sortWithinPartitions("date"), emitted_path, batch_id)
    finally:
        fresh.unpersist()
        judged.unpersist()


def start_clean_stream(
    spark: SparkSession,
    source: str,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the continuous cleaning job reading raw Parquet files under ``source``.

    ``available_now`` processes what has arrived and stops; otherwise the job
    keeps running. Restarting with the same ``checkpoint`` resumes where it stopped.
    """
    raw = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        clean_batch(batch, batch_id, f"{checkpoint}/emitted", clean_path, quarantine_path)

    writer = raw.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_table(spark: SparkSession, path: str, columns) -> DataFrame:
    """Reads a table written batch by batch, without the batch folder column."""
    return spark.read.parquet(path).select(*columns)
