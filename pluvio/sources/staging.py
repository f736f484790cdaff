"""Writing an intermediate table once, so that later plans know its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import work_dir


BROADCAST_ROWS = 2_000_000


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder under the shared checkpoint folder, and read back.

    Spark plans joins by the size of the files: a table that turned out small is then
    broadcast, and the table it is joined to stays where it is.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(df: DataFrame) -> DataFrame:
    """A narrow staged table, to be broadcast if it has at most BROADCAST_ROWS rows.

    A larger one is returned as it is, and Spark joins it by a shuffle. The count comes
    from the files' footers.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
