"""How far the vocabulary of each source of a corpus departs from the others of its language.

Only terms that occur in enough documents of a language count. They are found by prefix
refinement: a term can't be in more documents than its first bytes are, so prefixes are
extended level by level, and those in too few documents are dropped with all that they
lead to, until whole terms remain. Occurrences are shuffled for those alone, not for rare
terms, the bulk of any vocabulary. The texts are read once: each task sums what it sees on every level.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.sources.staging import staged

#: Lower-cases A-Z and blanks all other ASCII bytes but a-z; bytes beyond ASCII stay.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
PREFIX_BYTES = (3, 6)
# What a sum counts: for a number of bytes, the documents of a language with that prefix, and:
WHOLE = 0  # the documents of a language with a whole term
USES = -1  # the occurrences of a term in a source
GROUP = -2  # the documents of a source, which may have no terms
HELD = 1 << 20  # sums that a task holds before it writes them
THOUSANDS = 3  # shares are billionths
SHARD_TERMS = 2048
SUMS = {"lang": pa.string(), "source": pa.string(), "level": pa.int32(), "part": pa.binary(), "n": pa.int64()}


def _sum_levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each prefix and term by language, and occurrences of each term by source, summed over a task."""
    sums = defaultdict(Counter)

    def flush():
        for (lang, source, level), counts in sums.items():
            same = [pa.repeat(pa.scalar(v, t), len(counts)) for v, t in zip((lang, source, level), SUMS.values(), strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=list(SUMS))
        sums.clear()

    for batch in batches:
        for text, lang, source in zip(*[batch.column(i) for i in range(3)], strict=True):
            lang, source, found = lang.as_py(), source.as_py(), text.as_py().translate(TERM_BYTES).split()
            sums[lang, source, GROUP][b""] += 1
            sums[lang, source, USES].update(found)
            sums[lang, None, WHOLE].update(parts := set(found))
            for level in reversed(PREFIX_BYTES):
                sums[lang, None, level].update(parts := {t[:level] for t in parts})
            if sum(map(len, sums.values())) > HELD:
                yield from flush()
    yield from flush()


def frequent_terms(sums: DataFrame, min_documents: int) -> DataFrame:
    """``lang, source, part, n``: occurrences of the terms that at least ``min_documents`` documents of a language hold."""
    kept, before = None, 0
    for level in (*PREFIX_BYTES, WHOLE):
        rows = sums.where(F.col("level") == level)
        if before:
            known = F.substring("part", 1, before) == F.col("kept_part")
            rows = rows.join(kept.toDF("kept_lang", "kept_part"), (F.col("lang") == F.col("kept_lang")) & known, "left_semi")
        enough = rows.groupBy("lang", "part").agg(F.sum("n").alias("documents")).where(F.col("documents") >= min_documents)
        kept, before = staged(enough.select("lang", "part"), "frequent-prefixes"), level
    # Far more rows than terms that are kept: each task looks its rows up in a hash table of its share of the terms, and sorts none.
    uses = sums.where(F.col("level") == USES).join(kept.hint("shuffle_hash"), ["lang", "part"], "left_semi")
    return uses.groupBy("lang", "source", "part").agg(F.sum("n").alias("n"))


def share(count: str, total: str, terms: str) -> Column:
    """1 + floor(10⁹ * (count + 1) / (total + terms)), exactly, by long division in steps of a thousand.

    So whole numbers of 64 bits do for totals up to 9 * 10¹⁵; beyond that, an error is raised.
    """
    whole = F.expr(f"{total} + {terms}")
    rest, found = F.expr(f"{count} + 1"), F.lit(0).cast("long")
    for step in range(THOUSANDS + 1):
        rest = rest * 1000 if step else rest
        found, rest = found * 1000 + F.call_function("div", rest, whole), rest % whole
    return found + 1


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Divergences of every two sources, summed over the terms of a shard. Rows without a term give a source's
    share of terms that it lacks."""
    absent = rows[rows["part"].isna()].sort_values("source")
    present = rows[rows["part"].notna()]
    sources = absent["source"].to_numpy()
    terms, term = np.unique(present["part"].to_numpy(), return_inverse=True)
    shares = np.tile(absent["share"].to_numpy(np.int64), (len(terms), 1))
    shares[term, np.searchsorted(sources, present["source"].to_numpy())] = present["share"]
    values = [((shares[:, [i]] - shares) ** 2 // shares).sum(axis=0) for i in range(len(sources))]
    n = len(sources)
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": np.repeat(sources, n), "item": np.tile(sources, n),
                         "value": np.concatenate(values)})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Terms are runs of letters and characters beyond ASCII, with A-Z lower-cased; those in
    fewer than ``min_documents`` documents of the language are ignored. With p and q the
    smoothed shares of a term in billionths, its divergence is (p - q)² / q, rounded down.
    ``part`` is ``pair`` for the divergence from each other source, summed over all terms,
    and ``term`` for the terms that a source uses more than its language does, of which the
    first ``top_terms`` are returned. Ties are ranked by item. Null texts, languages and
    sources count as empty ones; repeated rows count as often as they occur; an empty table
    gives an empty result. There is a row for every two sources of a language, and each task
    compares all sources over SHARD_TERMS terms.
    """
    columns = [F.coalesce(F.col(c), F.lit("")) for c in (text_col, lang_col, source_col)]
    texts = docs.select(columns[0].cast("binary").alias("text"), columns[1].alias("lang"), columns[2].alias("source"))
    sums = staged(texts.mapInArrow(_sum_levels, "lang string, source string, level int, part binary, n long"), "term-sums")
    counts = staged(frequent_terms(sums, min_documents), "frequent-terms")
    overall = staged(counts.groupBy("lang", "part").agg(F.sum("n").alias("lang_n")), "language-terms")

    sizes = overall.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = staged(
        sums.where(F.col("level") == GROUP).select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["total", "terms"]),
        "term-groups")
    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    shared = counts.join(groups, ["lang", "source"]).withColumn("share", share("n", "total", "terms"))

    shard = F.pmod(F.xxhash64("part"), F.ceil(F.col("terms") / SHARD_TERMS)).alias("shard")
    absent = groups.where("terms > 0").select(
        "lang", "source", F.lit(None).cast("binary").alias("part"), share("0", "total", "terms").alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("terms") / SHARD_TERMS) - 1)).alias("shard"))
    compared = shared.select("lang", "source", "part", "share", shard).unionByName(absent).groupBy("lang", "shard").applyInPandas(
        _compare, "lang string, source string, item string, value long")
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    pairs = (
        others.withColumn("value", F.lit(0).cast("long")).unionByName(compared).where("source != item")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    usual = overall.join(languages, "lang").join(sizes, "lang").select(
        "lang", "part", share("lang_n", "lang_total", "terms").alias("usual"))
    terms = shared.join(usual, ["lang", "part"]).where("share > usual").select(
        "lang", "source", F.col("part").cast("string").alias("item"),
        F.expr("(share - usual) * (share - usual) div usual").alias("value"), F.lit("term").alias("part"))

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, terms)]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select(
        "lang", "source", "part", "item", "value", "rank")
