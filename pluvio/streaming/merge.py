"""Folding later deliveries of raw observations into the clean table.

The clean table is stored partitioned by month of the span, so merging a
batch reads only the months the batch touches. A batch adds only clean rows that are not in the
table yet (an anti-join on all clean values), so a batch delivered twice, or
re-run after a crash between writing and logging, changes nothing. Finished
batches are logged beside the table so a restart neither skips nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators.cleaning import clean_observations
from pluvio.schema import CLEAN_COLUMNS, CLEAN_KEY

PARTITION = "obs_month"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _partitioned(clean: DataFrame) -> DataFrame:
    return clean.withColumn(PARTITION, F.date_format("date", "yyyy-MM"))


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned clean table in its usual column order."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def initial_load(spark: SparkSession, raw: DataFrame, table: str) -> None:
    """Writes the clean rows of ``raw`` as the table (replacing an earlier table
    there only with ``replace``)."""
    _partitioned(clean_observations(raw)).write.partitionBy(PARTITION).parquet(table)


def is_merged(spark: SparkSession, log: str, batch: str) -> bool:
    """Whether the log lists the batch."""
    return _exists(spark, log) and not spark.read.schema("batch string").json(log).where(F.col("batch") == batch).isEmpty()


def merge_batch(spark: SparkSession, raw_batch: DataFrame, table: str, log: str, batch: str) -> bool:
    """Cleans one delivered batch and appends its new clean rows to the table.

    Returns False when the batch was merged before (nothing is done).
    """
    if is_merged(spark, log, batch):
        return False
    clean = clean_observations(raw_batch).persist()
    try:
        if _exists(spark, table):
            first, last = _partitioned(clean).agg(F.min(PARTITION), F.max(PARTITION)).first()
            existing = spark.read.parquet(table).where(F.col(PARTITION).between(first, last))
            new = clean.join(existing.select(*CLEAN_KEY), on=list(CLEAN_KEY), how="left_anti")
        else:
            new = clean
        _partitioned(new.select(*CLEAN_COLUMNS)).write.mode("append").partitionBy(PARTITION).parquet(table)
    finally:
        clean.unpersist()
    spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").json(log)
    return True
