"""Daily per-location summaries maintained from the observation stream.

A reading is on time when it arrives before midnight (UTC) starting the eighth day after
its date. A day closes once the newest arrival has passed that deadline: its readings are
de-duplicated and summed up, and the summary is written once. Every reading with a date is
used in exactly one place: valid ones that are on time count in the summary of their day,
and what comes late, or after its day was closed because deliveries were out of order, goes
to the late output. Dates in the future close no day.

The readings of open days are kept beside the stream's checkpoint, sorted by date, so that
only the parts of files with days that close are read again. Each batch ends by
writing how far days are closed. A batch that is repeated after a failure starts from what
the batches before it wrote, and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from pluvio.functions.parsing import utc_date
from pluvio.operators.analytics import daily_location_summary
from pluvio.operators.cleaning import judge_observations
from pluvio.schema import CLEAN_KEY, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, RAW_TEXT_COLUMNS
from pluvio.streaming.sinks import read_batches, write_batch

LATENESS_DAYS = 7
READINGS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields if f.name in CLEAN_KEY) + ", batch_id long"
PROGRESS = "closed_to date, batch_id long"


def on_time_condition(lateness_days: int = LATENESS_DAYS):
    """received_at before midnight (UTC) starting day ``date + lateness_days + 1``."""
    return utc_date("received_at") <= F.date_add(F.col("clean_date"), lateness_days)


def _after(batch_id):
    """The number of the batch after which a row was written: what ends the stream after batch n is written as batch -1 - n."""
    return F.when(batch_id < 0, -1 - batch_id).otherwise(batch_id)


def _summarise(spark: SparkSession, state: str, summary_path: str, batch_id: int, closed, closing) -> None:
    """Writes the summaries of the days after ``closed`` up to ``closing``; both may be None, for no bound."""
    readings = read_batches(spark, f"{state}/readings", READINGS).where(F.col("batch_id") <= F.lit(_last(batch_id)))
    if closed is not None:
        readings = readings.where(F.col("date") > F.lit(closed))
    if closing is not None:
        readings = readings.where(F.col("date") <= F.lit(closing))
    write_batch(daily_location_summary(readings.select(*CLEAN_KEY).distinct()), summary_path, batch_id)


def _last(batch_id: int) -> int:
    return -1 - batch_id if batch_id < 0 else batch_id


def _write_progress(spark: SparkSession, state: str, batch_id: int, closed) -> None:
    write_batch(spark.createDataFrame([(closed,)], "closed_to date"), f"{state}/progress", batch_id)


def summarise_batch(batch: DataFrame, batch_id: int, state: str, summary_path: str, late_path: str,
                    lateness_days: int = LATENESS_DAYS) -> None:
    """Adds a batch of raw observations to the open days, and closes those whose deadline has passed."""
    spark = batch.sparkSession
    before = read_batches(spark, f"{state}/progress", PROGRESS).where(_after(F.col("batch_id")) < batch_id)
    closed = before.agg(F.max("closed_to")).first()[0]
    on_time = F.coalesce(on_time_condition(lateness_days), F.lit(False))
    if closed is not None:
        on_time &= F.col("clean_date") > F.lit(closed)
    # Only late readings are needed as they came, so others are kept without their texts.
    judged = judge_observations(batch).where(F.col("clean_date").isNotNull()).withColumn("on_time", on_time).select(
        "on_time", F.col("reason").isNull().alias("valid"), "received_at", *[F.col(f"clean_{c}") for c in CLEAN_KEY],
        *[F.when(~F.col("on_time"), F.col(c)).alias(c) for c in RAW_TEXT_COLUMNS]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(judged.where(~F.col("on_time")).select(*RAW_COLUMNS), late_path, batch_id)
        valid = judged.where("valid")
        clean = valid.where("on_time").select(*[F.col(f"clean_{c}").alias(c) for c in CLEAN_KEY]).distinct()
        write_batch(clean.sortWithinPartitions("date"), f"{state}/readings", batch_id)
        passed = valid.agg(F.date_sub(utc_date(F.max("received_at")), lateness_days + 1)).first()[0]
    finally:
        judged.unpersist()
    if passed is not None and (closed is None or passed > closed):
        _summarise(spark, state, summary_path, batch_id, closed, passed)
        closed = passed
    _write_progress(spark, state, batch_id, closed)


def start_daily_stream(
    spark: SparkSession,
    source: str,
    summary_path: str,
    late_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the summary job. Its two outputs hold a folder for each batch; the readings of open days are under ``checkpoint``."""
    raw = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        summarise_batch(batch, batch_id, f"{checkpoint}/days", summary_path, late_path)

    writer = raw.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/stream")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def close_open_days(spark: SparkSession, summary_path: str, checkpoint: str) -> None:
    """Writes the summaries of all days still open, for when no more deliveries will come.

    Call it after the stream has stopped. If the stream is started again after all, readings
    of these days count as late.
    """
    state = f"{checkpoint}/days"
    progress = read_batches(spark, f"{state}/progress", PROGRESS)
    last, closed = progress.agg(F.max(_after(F.col("batch_id"))), F.max("closed_to")).first()
    if last is None:
        return
    newest = read_batches(spark, f"{state}/readings", READINGS).agg(F.max("date")).first()[0]
    if newest is not None and (closed is None or newest > closed):
        _summarise(spark, state, summary_path, -1 - last, closed, None)
        _write_progress(spark, state, -1 - last, newest)
