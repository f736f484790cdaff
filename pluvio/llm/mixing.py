"""Mixing the sources of a corpus to target weights by systematic sampling.

Every document of a source expects the same number of copies. The expected copies
are summed along the source, one random offset is added, and a document is emitted
once for each whole number that the sum crosses at it. Documents are taken in order
of size, so the words taken come close to the target even if sizes differ widely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.sequence import POSITION, with_global_position

WORD = r"[^\x20\x09-\x0D]+"
OFFSET_STEPS = 1 << 20  # offsets are multiples of a power of two, so that sums with whole rates stay exact


def source_targets(sizes: DataFrame, weights: tuple, max_repeats: int) -> DataFrame:
    """``source, source_size, target`` from a table of ``source, size`` rows.

    Sources in order of code points (null last) take ``weights`` in turn. Targets
    share the total size by weight; none exceeds ``max_repeats`` times its source,
    and what is above goes to the others by weight. That is one water level: a source
    gets its weight times the level or its limit, whichever is less. The windows run
    over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                        (place - 1) % len(weights) + 1))
    limited = weighted.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    return (
        limited.withColumn("level", level).withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple = (5, 2, 1), max_repeats: int = 3, seed: int = 42) -> DataFrame:
    """``id_col, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` counts the words of the whole text (null: 0). ``copies`` says how often the
    mix takes the document, from 0 to ``max_repeats``. Null is a source of its own.
    Rows are placed by source, size and id, so reruns agree; equal rows may change
    places among themselves. The order is found by a range-partitioned sort, so a
    source with most of the rows spreads over many tasks.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed, _ = with_global_position(rows, [F.col("source").asc_nulls_last(), "size", "id"], parts)
    targets = source_targets(placed, weights, max_repeats)
    firsts = placed.groupBy("source").agg(F.min(POSITION).alias("first"))
    plan = targets.alias("t").join(firsts.alias("f"), F.col("t.source").eqNullSafe(F.col("f.source"))).select(
        F.col("t.source").alias("plan_source"), "source_size", "target", "first",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        (F.pmod(F.xxhash64(F.lit(seed), "t.source"), F.lit(OFFSET_STEPS)) / F.lit(float(OFFSET_STEPS))).alias("offset"))
    rank = F.col(POSITION) - F.col("first")
    crossed = F.floor(F.col("offset") + (rank + 1) * F.col("rate")) - F.floor(F.col("offset") + rank * F.col("rate"))
    # No more copies than the rate rounded up: far along a source, sums of doubles may be off by one crossing.
    copies = F.least(crossed, F.ceil("rate"))
    return placed.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies"))
