"""Passages that repeat across documents, word for word or nearly so.

Word for word: of the hashes of all short word windows, the smallest of each stretch is
an anchor. Every passage of the least length has one, the same wherever it stands and
whatever its punctuation. From an anchor that two documents share, the passage is
followed word by word to both sides.

Nearly so: by MinHash over paragraphs. Texts are cut into paragraphs where their content says so: after a sentence end, once
the sentence has a few words. So a passage is cut alike wherever it stands. Paragraphs
with the same shingles are one; others meet in the buckets of MinHash bands. Those that
meet are compared exactly, and linked paragraphs form classes, of which the first
occurrence is kept.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.batches import portions
from pluvio.llm.graph import connected_components
from pluvio.session import checkpoint_dir
from pluvio.sources.staging import bounded, staged

ANCHOR_WORDS = 8
BAND_ROWS = 2
RECALL = 0.99  # at the least similarity
CELL_ROWS = 500  # paragraphs of a bucket compared with as many others at a time
ODD = np.uint64(0x9E3779B97F4A7C15)
KINDS = np.zeros(256, np.uint8)
KINDS[[*b" \t\n\v\f\r"]] = 1
KINDS[[*b".!?"]] = 2


def bands_for(similarity: float) -> int:
    """Bands of BAND_ROWS minima that find a share RECALL of the pairs with just this similarity."""
    return math.ceil(math.log(1 - RECALL) / math.log(1 - similarity**BAND_ROWS))


def mixed(values: np.ndarray) -> np.ndarray:
    """A scrambled copy of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


BYTES = np.where(KINDS == 1, np.uint64(0), mixed(np.arange(1, 257, dtype=np.uint64) * ODD))


def read_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts`` in a row, how many words come before each text and in all, and the words,
    counted from 1, that hold a full stop, question or exclamation mark.

    A word's hash is a polynomial of its bytes, summed up for all words at once.
    """
    data = np.frombuffer(b" ".join(text or b"" for text in texts).lower(), np.uint8)
    kinds = KINDS[data]
    opens = kinds != 1
    opens[1:] &= kinds[:-1] == 1
    starts = np.flatnonzero(opens)
    ends = np.searchsorted(starts, np.cumsum([0, *[len(text or b"") + 1 for text in texts]]))
    if not len(starts):
        return np.zeros(0, np.uint64), ends, starts
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(), ODD))
    hashes = mixed(np.add.reduceat(BYTES[data[starts[0]:]] * powers[place], starts - starts[0]))
    return hashes, ends, np.unique(np.searchsorted(starts, np.flatnonzero(kinds == 2), "right"))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` words that follow each other."""
    rolled = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        rolled = mixed(rolled + hashes[i:len(hashes) - size + 1 + i])
    return rolled


def sliding(best: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The minimum or maximum of each ``span`` values that follow each other."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = best(values[:-step], values[step:])
        width += step
    return values


def anchors(windows: np.ndarray, span: int, whole: np.ndarray) -> np.ndarray:
    """Places of the values that are the smallest of some ``span`` neighbours, if these start at a place in ``whole``."""
    edge = np.zeros(span - 1, np.uint64)
    lowest = np.concatenate([edge, np.where(whole, sliding(np.minimum, windows, span), np.uint64(0)), edge])
    return np.flatnonzero(sliding(np.maximum, lowest, span) == windows)


def text_anchors(texts: list[bytes | None], size: int, min_words: int) -> tuple[np.ndarray, ...]:
    """``row, code, at`` of the anchors in all ``texts``, and the hashes and ends that ``read_words`` gives.

    Within a text, every ``min_words`` words hold an anchor, which is a window of ``size`` words.
    """
    hashes, ends, _ = read_words(texts)
    if len(hashes) < min_words:
        none = np.zeros(0, np.int64)
        return none, none, none, hashes, ends
    windows = window_hashes(hashes, size)
    first = np.arange(len(hashes) - min_words + 1)
    at = anchors(windows, min_words - size + 1, first + min_words <= ends[np.searchsorted(ends, first, "right")])
    return np.searchsorted(ends, at, "right") - 1, windows[at].view(np.int64), at, hashes, ends


def paragraphs(texts: list[bytes | None], shingle_words: int) -> tuple[np.ndarray, ...]:
    """``row, start, end`` (in words) of the paragraphs of all ``texts``, and ``shingles`` with the places where each
    paragraph's begin.

    Paragraphs shorter than a shingle are left out.
    """
    hashes, text_ends, stops = read_words(texts)
    if len(hashes) < shingle_words:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none
    before = np.maximum(np.concatenate([[0], stops[:-1]]), text_ends[np.searchsorted(text_ends, stops) - 1])[:len(stops)]
    ends = np.unique(np.concatenate([stops[stops - before >= shingle_words], text_ends[1:]]))
    starts = np.concatenate([[0], ends[:-1]])
    long = ends - starts >= shingle_words
    starts, ends = starts[long], ends[long]
    rolled = window_hashes(hashes, shingle_words)
    counts = ends - starts - shingle_words + 1
    begins = np.cumsum(counts) - counts
    at = np.repeat(starts - begins, counts) + np.arange(counts.sum())
    row = np.searchsorted(text_ends, starts, "right") - 1
    return row, starts - text_ends[row], ends - text_ends[row], rolled[at], begins


def similarity(a: frozenset, b: frozenset) -> float:
    """Jaccard similarity of two sets of shingles."""
    shared = len(a & b)
    return shared / (len(a) + len(b) - shared)


def links_in_cell(codes: list, shingles: list, threshold: float) -> list[tuple[int, int]]:
    """Links that connect all paragraphs which links of ``threshold`` connect, but no more than it takes.

    A paragraph is compared with the members of a group until one is similar.
    """
    groups, links = [], []
    for i in sorted(range(len(codes)), key=codes.__getitem__):
        joined, apart = [i], []
        for group in groups:
            near = next((j for j in group if codes[i] == codes[j] or similarity(shingles[i], shingles[j]) >= threshold), None)
            if near is None:
                apart.append(group)
            else:
                links.append((codes[near], codes[i]))
                joined += group
        groups = [*apart, joined]
    return links


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                      shingle_words: int = 5, min_words: int = 20) -> DataFrame:
    """``id_col, start_word, end_word, kept_in``: a row for each passage that another document holds, too.

    Words are what stands between white space, A-Z lower-cased. Any ``min_words`` words
    that two documents share are found, and paragraphs with a Jaccard similarity of
    ``threshold`` over word shingles. The occurrence with the smallest id is kept; the
    others are to be removed, joined to passages where they touch. Passages below
    ``min_words`` words are left alone: they are phrases, not copies. ``kept_in`` lists
    the documents that keep the parts. Repeats inside one document don't count, and
    rows with one id are one document. Rows with a null id or text have no passages.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")

    def cut(batches):
        for batch in portions(batches):
            row, starts, ends, shingles, begins = paragraphs(batch.column(1).to_pylist(), shingle_words)
            if not len(row):
                continue
            codes = np.add.reduceat(mixed(shingles), begins).view(np.int64)  # alike for the same shingles
            small = (shingles >> np.uint64(32)).astype(np.uint32)
            places = pa.array(np.append(begins, len(small)).astype(np.int32) * 4)
            data = pa.Array.from_buffers(pa.binary(), len(starts), [None, places.buffers()[1], pa.py_buffer(small)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                 pa.array(codes), data], names=["id", "start", "end", "code", "shingles"])

    id_type = rows.schema["id"].dataType.simpleString()
    cuts = staged(rows.mapInArrow(cut, f"id {id_type}, start int, end int, code long, shingles binary"), "paragraphs")
    classes = connected_components(_similar_paragraphs(cuts, threshold)).withColumnRenamed("node", "code")
    placed = cuts.select("id", "start", "end", "code").join(classes, "code", "left").select(
        "id", "start", "end", F.coalesce("component", "code").alias("class"))
    shared = placed.groupBy("class").agg(F.min("id").alias("kept"), F.max("id").alias("last")).where("kept < last")
    near = placed.join(shared, "class").where("id != kept").select("id", "start", "end", "kept")
    removed = near.unionByName(_copied_words(rows, min_words))
    order = Window.partitionBy("id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > before, F.lit(True))
    runs = removed.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(order))
    return (
        runs.groupBy("id", "run")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.sort_array(F.collect_set("kept")).alias("kept_in"))
        .where(F.col("end_word") - F.col("start_word") >= min_words)
        .select(F.col("id").alias(id_col), "start_word", "end_word", "kept_in")
    )


def _copied_words(rows: DataFrame, min_words: int) -> DataFrame:
    """``id, start, end, kept``: stretches of words that stand in document ``kept``, too, around each shared anchor.

    Within a passage of ``min_words`` words or more, the next anchor or the end of the
    passage is fewer than ``span`` words away, so each anchor carries as many words of
    either side.
    """
    size = min(ANCHOR_WORDS, min_words)
    span = min_words - size + 1
    sides = np.concatenate([-np.arange(1, span), size + np.arange(span - 1)])  # nearest first

    def mark(with_sides):
        def marked(batches):
            for batch in portions(batches):
                row, codes, at, hashes, ends = text_anchors(batch.column(1).to_pylist(), size, min_words)
                if not len(row):
                    continue
                found = {"id": batch.column(0).take(pa.array(row)), "anchor": codes}
                if with_sides:
                    around = at[:, None] + sides
                    inside = (around >= ends[row][:, None]) & (around < ends[row + 1][:, None])
                    words = hashes.astype(np.uint32) | np.uint32(1)  # 0 stands for no word
                    data = np.where(inside, words[np.clip(around, 0, len(words) - 1)], np.uint32(0))
                    begins = np.arange(len(data) + 1, dtype=np.int32) * (4 * len(sides))
                    found["at"] = pa.array(at - ends[row], pa.int32())
                    found["sides"] = pa.Array.from_buffers(
                        pa.binary(), len(data), [None, pa.py_buffer(begins), pa.py_buffer(np.ascontiguousarray(data))])
                yield pa.RecordBatch.from_pydict(found)
        return marked

    def follow(batches):
        for batch in batches:
            here, there = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(len(batch), 2, span - 1)
                           for c in (batch.column(2), batch.column(3)))
            alike = np.logical_and.accumulate((here == there) & (here != 0), axis=2).sum(axis=2)
            at = batch.column(1).to_numpy()
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "start": pa.array(at - alike[:, 0], pa.int32()),
                "end": pa.array(at + size + alike[:, 1], pa.int32()), "kept": batch.column(4)})

    id_type = rows.schema["id"].dataType.simpleString()
    shared = staged(rows.mapInArrow(mark(False), f"id {id_type}, anchor long").groupBy("anchor")
                    .agg(F.min("id").alias("kept"), F.max("id").alias("last")).where("kept < last").select("anchor", "kept"),
                    "shared-anchors")
    placed = staged(rows.mapInArrow(mark(True), f"id {id_type}, anchor long, at int, sides binary")
                    .join(bounded(shared), "anchor"), "anchor-places")
    first = placed.where("id = kept").groupBy("anchor").agg(F.min("sides").alias("kept_sides"))
    return placed.where("id != kept").join(first, "anchor").select("id", "at", "sides", "kept_sides", "kept").mapInArrow(
        follow, f"id {id_type}, start int, end int, kept {id_type}")


def _similar_paragraphs(cuts: DataFrame, threshold: float) -> DataFrame:
    """Links between the codes of paragraphs that differ, but not by much."""
    bands = bands_for(threshold)

    def band(batches):
        for batch in batches:
            codes = batch.column(0).to_numpy()
            texts = batch.column(1).to_pylist()
            shingles = np.frombuffer(b"".join(texts), np.uint32).astype(np.uint64)
            begins = np.cumsum([0, *[len(t) // 4 for t in texts[:-1]]])
            for b in range(bands if len(texts) else 0):
                key = np.full(len(codes), b, np.uint64)
                for r in range(BAND_ROWS):
                    seed = np.uint64(b * BAND_ROWS + r + 1) << np.uint64(32)
                    key = mixed(key + np.minimum.reduceat(mixed(shingles + seed), begins))
                yield pa.RecordBatch.from_pydict({"bucket": key.view(np.int64), "code": codes})

    banded = cuts.select("code", "shingles").mapInArrow(band, "bucket long, code long")
    met = staged(banded.groupBy("bucket").agg(F.min("code").alias("low"), F.max("code").alias("high"))
                 .where("low < high").select("bucket"), "paragraph-buckets")
    members = banded.join(bounded(met), "bucket").distinct().checkpoint()
    asked = staged(members.select("code").distinct(), "paragraph-codes")
    texts = cuts.select("code", "shingles").join(bounded(asked), "code").groupBy("code").agg(F.min("shingles").alias("shingles"))
    parts = F.ceil(F.col("rows") / CELL_ROWS)
    cell = ["bucket", "first", "second"]
    celled = (
        members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")), "bucket")
        .withColumn("part", F.pmod(F.xxhash64("code"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .select("bucket", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "code")
        .join(texts, "code").repartition(*cell).sortWithinPartitions(*cell)
    )

    def compare(batches):
        def links(codes, shingles):
            found = links_in_cell(codes, [frozenset(np.frombuffer(s, np.uint32).tolist()) for s in shingles], threshold)
            return pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]}, schema=pair)

        pair, now, codes, shingles = pa.schema([("a", pa.int64()), ("b", pa.int64())]), None, [], []
        for batch in batches:
            for *key, code, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != now:
                    yield links(codes, shingles)
                    now, codes, shingles = key, [], []
                codes.append(code)
                shingles.append(data)
        yield links(codes, shingles)

    return celled.select(*cell, "code", "shingles").mapInArrow(compare, "a long, b long")
