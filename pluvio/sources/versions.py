"""Versions of an output: each run writes a new folder, and readers take the newest complete one.

So a run replaces what an earlier one wrote without deleting it, and a failed run changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system names it."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return fs.exists(hpath)


def fresh_version(base: str) -> str:
    """A path under ``base`` that no earlier run has used; later ones sort after it."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/v{stamp}-{uuid.uuid4().hex[:12]}"


def newest_version(spark: SparkSession, base: str, last_part: str = ".") -> str | None:
    """The newest complete version under ``base``, if any. ``last_part`` is the table in it that is written last."""
    fs, hpath = hadoop_fs(spark, base)
    if not fs.exists(hpath):
        return None
    for name in sorted((s.getPath().getName() for s in fs.listStatus(hpath)), reverse=True):
        if path_exists(spark, f"{base}/{name}/{last_part}/_SUCCESS"):
            return f"{base}/{name}"
    return None
