"""Dense row positions in a total order, without one task per group.

A window partitioned by location puts every reading of a location in one task,
which breaks when one location holds a large share of the table. Here the table
is range-partitioned on the full sort key instead (so a hot location spreads
over many partitions), materialised once in the shared checkpoint folder, and
each row gets its global position from per-partition counts: a table with one
row per partition, whose size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import checkpoint_dir

POSITION = "_position"
PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_global_position(df: DataFrame, order_cols: list, num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Adds ``_position``: 0-based rank of each row in the total order ``order_cols``.

    Returns the positioned rows and their number. ``order_cols`` must order the
    rows totally, so that positions are repeatable. The sorted table is
    checkpointed to the shared folder, so every later read sees the same
    partitions and a lost executor does not change positions. The per-partition
    row counts (one row per partition, bounded by the partition count) are read
    once and their prefix sums joined back by broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sorted_df = df.repartitionByRange(num_partitions, *order_cols) if num_partitions else df.orderBy(*order_cols)
    if num_partitions:
        sorted_df = sorted_df.sortWithinPartitions(*order_cols)
    tagged = sorted_df.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = sorted((r["_pid"], r["_n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    bases, total = [], 0
    for pid, n in counts:
        bases.append((pid, total))
        total += n
    offsets = spark.createDataFrame(bases, "_pid int, _base long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), PARTITION_SHIFT)
    positioned = (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(POSITION, F.col("_base") + local)
        .drop("_pid", "_mid", "_base")
    )
    return positioned, total


def trailing_window_chunks(df: DataFrame, lookback: int, chunk_rows: int) -> DataFrame:
    """Splits positioned rows into chunks of ``chunk_rows`` consecutive positions and
    copies the last ``lookback`` rows of each chunk into the next one as context
    (``_context`` true), so a trailing frame of ``lookback`` rows can be computed
    inside each chunk. Adds ``_chunk``."""
    if chunk_rows < lookback:
        raise ValueError("a chunk must hold at least the look-back rows")
    chunk = F.floor(F.col(POSITION) / chunk_rows)
    own = df.withColumns({"_chunk": chunk, "_context": F.lit(False)})
    tail = (
        df.where((F.col(POSITION) % chunk_rows) >= chunk_rows - lookback)
        .withColumns({"_chunk": chunk + 1, "_context": F.lit(True)})
    )
    return own.unionByName(tail)
