"""Shared inputs of the query plans.

Analyses read the clean table, as the cleaning job writes it: the first plan
that needs it cleans the raw observations once and writes the result under the
session's shared checkpoint folder, keyed by a fingerprint of the raw files
(path, sizes, modification times), as a new version folder beside any earlier
ones (nothing is overwritten); later plans read the newest complete version. A
changed raw table has a new fingerprint, so it is cleaned again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pluvio.session import checkpoint_dir
from pluvio.sources.tables import table_path
from pluvio.sources.versions import fresh_version, hadoop_fs, newest_version

# The number is that of the cleaning rules: raise it with any change to them, so that tables cleaned
# by earlier rules are no longer read.
CLEAN_TABLES = "clean_tables_2"
TABLE, AUDIT = "table", "audit"


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: names, sizes and modification times."""
    fs, hpath = hadoop_fs(spark, path)
    files = fs.listFiles(hpath, True)
    parts = [path]
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:32]


def versions_path(spark: SparkSession, folder: str, kind: str) -> str:
    """Folder holding the versions of what one job makes of the raw observations in ``folder``."""
    source = table_path(folder, "observations")
    return f"{checkpoint_dir(spark)}/pluvio/{kind}/{fingerprint(spark, source)}"


def new_version(spark: SparkSession, folder: str, kind: str) -> str:
    """A fresh path for a new version (never an existing one); once complete, it takes the place of earlier ones."""
    return fresh_version(versions_path(spark, folder, kind))


def latest_version(spark: SparkSession, folder: str, kind: str, last_part: str) -> str | None:
    """The newest complete version, if any. ``last_part`` is the table in it that its job writes last."""
    return newest_version(spark, versions_path(spark, folder, kind), last_part)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean observation table derived from the raw observations in ``folder``."""
    from pluvio.plans.cleaning import clean_observations_query

    path = latest_version(spark, folder, CLEAN_TABLES, AUDIT)
    return spark.read.parquet(f"{path}/{TABLE}") if path else clean_observations_query(spark, folder)
