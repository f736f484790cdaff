"""Idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.sources.versions import hadoop_fs, path_exists


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``write_batch`` wrote to ``path`` so far, with the columns of ``schema``; empty if it wrote nothing yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch to its own folder ``<path>/batch_id=<n>``.

    A micro-batch replayed after a failure has the same rows: when its folder
    was already committed it is left as it is, and only a folder left
    uncommitted by the failed attempt of this same batch is written again. So
    the table under ``path`` holds every batch exactly once.
    """
    folder = f"{path}/batch_id={batch_id}"
    if path_exists(df.sparkSession, f"{folder}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(folder)


def read_newest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The last complete batch under ``path``, for tables that every batch writes anew; empty if there is none yet."""
    fs, hpath = hadoop_fs(spark, path)
    folders = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    batches = sorted((int(name.removeprefix("batch_id=")) for name in folders if name.startswith("batch_id=")), reverse=True)
    for batch in batches:
        if path_exists(spark, f"{path}/batch_id={batch}/_SUCCESS"):
            return spark.read.schema(schema).parquet(f"{path}/batch_id={batch}")
    return spark.createDataFrame([], schema)
