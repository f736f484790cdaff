"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits; texts that share most word shingles get fingerprints
close to each other. Pairs within a radius are found by ball hashing: two
fingerprints at most ``max_bits`` apart have a half word in which they differ by at
most half of that, so each fingerprint emits every variant of both its half words
within half the radius, and meets all its neighbours at their unchanged half words.
Colliding pairs are then checked on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.batches import map_texts
from pluvio.llm.graph import connected_components
from pluvio.sources.staging import staged

HASH_SEED = 42
HALF_BITS = 32
BLOCK = 1 << 16  # shingles hashed at a time, so that memory follows the words and not their hashes


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number.

    A-Z are lower-cased and words are runs of bytes other than ASCII white space. A
    bit is 1 if it is set in over half of the shingles' hashes. A text shorter than a
    shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        shingles = (b" ".join(words[i:i + shingle_words]) for i in range(at, min(count, at + BLOCK)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id_col, fingerprint`` (long) of every row."""
    def start():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return map_texts(docs, id_col, text_col, "fingerprint long", start, binary=True)


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """``low, high``: all pairs of different values of ``fingerprint`` at most ``max_bits`` apart.

    Give distinct fingerprints: copies need no pairs. Up to 5 bits; beyond, the
    variants would outnumber what a shuffle can bear.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must lie between 0 and 5")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(HALF_BITS), n)]
    own = F.array(
        F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1)),
        F.shiftrightunsigned("fingerprint", HALF_BITS).bitwiseOR(F.lit(1 << HALF_BITS)),
    )
    halves = prints.select("fingerprint", F.explode(own).alias("half"))
    variants = halves.select(
        F.col("fingerprint").alias("high"),
        F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"), "half",
    ).select("high", F.col("half").bitwiseXOR(F.col("flip")).alias("half"))
    apart = F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    return (
        halves.withColumnRenamed("fingerprint", "low").hint("merge").join(variants, "half")
        .where((F.col("low") < F.col("high")) & (apart <= max_bits))
        .select("low", "high").distinct()
    )


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    The component is the smallest id that can be reached over fingerprints at most
    ``max_bits`` apart, the row's own included. Copies share a fingerprint and are
    joined once, as one. Rows without words (null, empty or blank texts) all have
    fingerprint 0 and are linked like any others. Repeated rows are each returned. A
    null id is never the smallest; the component is null if its ids all are.

    All tables here grow with the documents, so they are joined by sorting: a broadcast
    would gather them on the driver.
    """
    rows = staged(fingerprints(docs, id_col, text_col, shingle_words).toDF("id", "fingerprint"), "fingerprints")
    groups = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = connected_components(close_pairs(groups, max_bits))
    rooted = groups.join(linked.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint")
    merged = rooted.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    smallest = rooted.join(merged.hint("merge"), "component").select("fingerprint", "linked_id")
    classes = groups.join(smallest.hint("merge"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id"))
    return rows.join(classes.hint("merge"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
