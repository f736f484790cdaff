"""Cleaning jobs: the clean table, its audit and the quarantine of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pyspark.storagelevel import StorageLevel

from pluvio.operators.cleaning import (
    MISSING,
    number_rows,
    OUT_OF_RANGE,
    clean_audit_counts,
    judge_observations,
    rejected_observations,
    rejection_summary,
    unusual_measure_texts,
)
from pluvio.functions.weather import season
from pluvio.schema import CLEAN_KEY
from pluvio.plans.inputs import AUDIT, CLEAN_TABLES, TABLE, new_version
from pluvio.session import work_dir
from pluvio.sources.files import CSV_WRITING, read_raw_csv, write_json_row
from pluvio.sources.tables import read_observations
from pluvio.sources.versions import fresh_version


def write_clean_table(raw: DataFrame, path: str, file_format: str = "parquet") -> dict:
    """Cleans ``raw`` and writes the clean table to ``path``, a new folder, in one job.

    Returns the audit counts, gathered while writing through observed metrics,
    so the audit costs no extra scan.
    """
    judged = judge_observations(raw)
    before = Observation("cleaning_steps")
    after = Observation("clean_rows")
    counted = judged.observe(
        before,
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("reason") == MISSING).alias("removed_missing"),
        F.count_if(F.col("reason") == OUT_OF_RANGE).alias("removed_out_of_range"),
    )
    clean = (
        counted.where(F.col("reason").isNull())
        .select(*[F.col(f"clean_{c}").alias(c) for c in CLEAN_KEY])
        .distinct()
        .observe(after, F.count(F.lit(1)).alias("rows_out"))
        .withColumns({"month": F.month("date"), "season": season(F.month("date"))})
    )
    options = CSV_WRITING if file_format == "csv" else {}
    clean.write.format(file_format).options(**options).save(path)
    steps, out = before.get, after.get
    kept = steps["rows_in"] - steps["removed_missing"] - steps["removed_out_of_range"]
    return {
        "rows_in": steps["rows_in"],
        "removed_missing": steps["removed_missing"],
        "removed_out_of_range": steps["removed_out_of_range"],
        "removed_duplicates": kept - out["rows_out"],
        "rows_out": out["rows_out"],
    }


def clean_observations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans the raw observations and writes the clean table as a new version
    for these raw files, with its step counts (rows in, removed per step, rows
    out) as JSON beside it; returns the table as written. Later analyses of the
    same raw files read the newest complete version."""
    path = new_version(spark, folder, CLEAN_TABLES)
    audit = write_clean_table(read_observations(spark, folder), f"{path}/{TABLE}")
    write_json_row(spark, audit, f"{path}/{AUDIT}")
    return spark.read.parquet(f"{path}/{TABLE}")


def clean_csv(spark: SparkSession, delivery: str, path: str) -> dict:
    """Cleans a CSV delivery of raw observations into a clean CSV table, which takes the place of any earlier one
    under ``path``; returns the step counts."""
    return write_clean_table(read_raw_csv(spark, delivery), fresh_version(path), "csv")


def cleaning_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, rows removed by each step and rows kept, as one row."""
    return clean_audit_counts(read_observations(spark, folder))


def write_quarantine(raw: DataFrame, path: str) -> None:
    """Writes every rejected raw row with its reason to ``path``, a new folder apart
    from the clean table.

    The judged rows feed three branches (incomplete and out-of-range rows, the
    keepers, the repeats), so they are kept (memory, spilling to disk) for the
    write instead of parsing the text three times.
    """
    judged = judge_observations(number_rows(raw), extra=["_row_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected_observations(raw, judged).write.parquet(path)
    finally:
        judged.unpersist()


def rejected_observations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine of rejected raw rows and returns it as written."""
    path = f"{work_dir(spark, 'rejected_observations')}/quarantine"
    write_quarantine(read_observations(spark, folder), path)
    return spark.read.parquet(path)


def rejection_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw rows per cleaned location and reason."""
    return rejection_summary(read_observations(spark, folder))


def unusual_measure_texts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Measure texts to mend at their source."""
    return unusual_measure_texts(read_observations(spark, folder))
