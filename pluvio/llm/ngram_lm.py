"""Scoring texts with a bigram language model learned from a corpus of any size.

Every token is scored once, in the shard of its word, where all its bigrams meet. The
logarithm of a smoothed bigram probability splits so that this is possible:

    P(w | v) = (c(vw) + m(v) P(w)) / (c(v) + m(v))

The shard of w knows c(vw) and P(w); the denominator depends on v alone and is added
where v is the word. m(v) is a multiple of c(v) for frequent words, which a table of
fixed size holds, and constant for the rest. P(w) discounts each count and gives the
sum to the one token that stands for all unknown words.

A shard holds its bigrams in a trie: words, pointers to the contexts that precede
them, and the contexts as places relative to those before, all as Elias-Fano
sequences in memory-mapped files, with the smoothed gain of each bigram in 16 bits.
Words are known by 63-bit hashes. Frequent words are split over shards by context, and
pairs of the commonest words, whose counts fit a small matrix, never leave the task
that reads them; so no word or pair, however common, fills a shard.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pluvio.llm.elias_fano import EliasFano

END = 0  # the token after the last word, and the context of the first
FREQUENT = 65_535  # words in the table of frequent ones
COMMON = 512  # of these, words whose pairs are counted in a matrix
CONTEXT_WEIGHT = 4.0  # m(v) / c(v)
SHARD_TOKENS = 1_000_000
BLOCK_TOKENS = 1_000_000
LEVELS = (1 << 16) - 1
# What a shard gets of each token, and how it is stored.
PARTS = {"text": np.int32, "word": np.uint16, "other_word": np.int64, "context": np.uint16, "other_context": np.int64,
         "learned": bool}


def tokens(text: bytes | None) -> np.ndarray:
    """Hashes of the words, A-Z lower-cased, and END."""
    words = (text or b"").lower().split()
    return np.append(np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words)) >> np.uint64(1),
                     np.uint64(END)).astype(np.int64)


def blocks(batches):
    """``ids, learned, words, lengths`` of a few million tokens at a time."""
    ids, learned, words, size = [], [], [], 0
    for batch in batches:
        for key, learn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                    batch.column(2).to_pylist(), strict=True):
            ids.append(key)
            learned.append(learn)
            words.append(tokens(text))
            size += len(words[-1])
            if size >= BLOCK_TOKENS:
                yield ids, np.array(learned), np.concatenate(words), np.array([len(w) for w in words])
                ids, learned, words, size = [], [], [], 0
    if ids:
        yield ids, np.array(learned), np.concatenate(words), np.array([len(w) for w in words])


def contexts(values: np.ndarray, end) -> np.ndarray:
    """The value of the token before each. Before a text stands the END of another, whose value is ``end``."""
    return np.concatenate([end, values[:-1]])


@dataclass
class Counts:
    """What every task knows of the training tokens. Its size is fixed."""

    tokens: int
    distinct: int
    discount: float
    words: np.ndarray  # frequent words, sorted
    counts: np.ndarray
    common: np.ndarray  # their place among the commonest, or -1
    floor: float  # m(v) of all other words
    pairs: np.ndarray

    def place(self, words: np.ndarray) -> np.ndarray:
        """Places in the table of frequent words; -1 for others."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def rank(self, place: np.ndarray) -> np.ndarray:
        """Ranks of words among the commonest, by their places; -1 for others."""
        return np.where(place >= 0, self.common[place], -1) if len(self.common) else place

    def pack(self, words: np.ndarray, place: np.ndarray) -> tuple[bytes, bytes]:
        """Words as two bytes each if they are frequent, and the hashes of the others."""
        return np.where(place >= 0, place, FREQUENT).astype(np.uint16).tobytes(), words[place < 0].tobytes()

    def unpack(self, codes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and their places, as given to :meth:`pack`."""
        place, words = np.where(codes < FREQUENT, codes.astype(np.int64), -1), np.empty(len(codes), np.int64)
        words[place >= 0], words[place < 0] = self.words[place[place >= 0]], others
        return words, place

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log-probability of a token by its count plus one."""
        return np.log10((counts + 1) / (self.tokens + self.distinct + 1))

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """P(w) by the count of w."""
        if not self.tokens:
            return np.ones(len(counts))
        return np.where(counts > 0, counts - self.discount, self.discount * self.distinct) / self.tokens

    def weight(self, place: np.ndarray) -> np.ndarray:
        """m(v) by the place of v."""
        if not len(self.words):
            return np.full(len(place), self.floor)
        return np.where(place >= 0, np.maximum(CONTEXT_WEIGHT * self.counts[place], self.floor), self.floor)


    def alone(self, text: np.ndarray, words: np.ndarray, counts: np.ndarray, place: np.ndarray, texts: int) -> np.ndarray:
        """Per text what its tokens add by themselves: known ones, base score, and their share of the score as contexts."""
        context = -np.log10(np.maximum(counts + self.weight(place), 1e-300))
        return np.stack([np.bincount(text, x, texts) for x in (counts > 0, self.base(counts), context)])


class BigramTrie:
    """Words, the contexts before them, and the gain of each bigram over its unigram."""

    def __init__(self, words: np.ndarray, before: np.ndarray, gains: np.ndarray, folder: str):
        """Takes distinct bigrams, sorted by word, then by context."""
        known, begins = np.unique(words, return_index=True)
        self.words = EliasFano.build(known, folder, "words")
        seen, ranks = np.unique(before, return_inverse=True)
        self.contexts = EliasFano.build(seen, folder, "contexts")
        self.pointers = EliasFano.build(np.append(begins, len(words)), folder, "pointers")
        # Within a word, contexts count from the last number of the word before, which keeps the sequence rising.
        lasts = np.cumsum(ranks[np.append(begins[1:], len(ranks)) - 1] + 1) if len(words) else begins
        offsets = np.concatenate([[0], lasts[:-1]])[:len(known)]
        self.children = EliasFano.build(ranks + np.repeat(offsets, np.diff(np.append(begins, len(words)))), folder, "children")
        self.step = max(float(gains.max(initial=0)), 1e-9) / LEVELS
        np.save(f"{folder}/gains.npy", np.round(gains / self.step).astype(np.uint16))
        self.gains = np.load(f"{folder}/gains.npy", mmap_mode="r")

    def gain(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The gain of each bigram; 0 where it was never seen."""
        out = np.zeros(len(words))
        each, which = np.unique(words, return_inverse=True)
        word = self.words.find(each)[which]
        each, which = np.unique(before, return_inverse=True)
        context = self.contexts.find(each)[which]
        asked = np.flatnonzero((word >= 0) & (context >= 0))
        if not asked.size:
            return out
        each, which = np.unique(word[asked], return_inverse=True)
        begin, end = self.pointers.access(each), self.pointers.access(each + 1)
        offset = np.where(begin > 0, self.children.access(np.maximum(begin - 1, 0)) + 1, 0)
        at = self.children.find(offset[which] + context[asked])
        held = (at >= begin[which]) & (at < end[which])
        out[asked[held]] = self.gains[at[held]] * self.step
        return out


def count_training_tokens(rows: DataFrame) -> tuple[Counts, int]:
    """Counts of the training tokens, and the number of all tokens. One pass counts the words, one the common pairs."""
    def count_words(batches):
        for _, learned, words, lengths in blocks(batches):
            word, count = np.unique(words[np.repeat(learned, lengths)], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": np.append(word, -1), "count": np.append(count, len(words))})

    counted = rows.mapInArrow(count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")).persist()
    words = counted.where("word >= 0")
    everything = counted.where("word < 0").agg(F.sum("count")).first()[0] or 0
    total, distinct, once, twice = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1)),
                                             F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    # Every task sends its own most frequent words, so words too rare to be chosen are left out first.
    power, least, found = F.floor(F.log2("count")), 0, 0
    for least, n in sorted(words.groupBy(power).count().collect(), reverse=True):
        found += n
        if found > FREQUENT:
            break
    top = words.where(power >= least).orderBy(F.desc("count"), "word").limit(FREQUENT + 1).toPandas()
    counted.unpersist()
    floor = float(top["count"].iloc[-1]) if len(top) > FREQUENT else 0.0
    top = top.iloc[:FREQUENT]
    order = np.argsort(top["word"].to_numpy())
    known = Counts(total, distinct, once / (once + 2 * twice) if once else 0.5, top["word"].to_numpy()[order],
                   top["count"].to_numpy()[order], np.where(order < COMMON, order, -1),
                   max(1.0, CONTEXT_WEIGHT * floor), np.zeros((COMMON, COMMON)))

    def count_pairs(batches):
        for _, learned, words, lengths in blocks(batches):
            common = known.rank(known.place(words))
            before = contexts(common, known.rank(known.place(np.array([END]))))
            both = (common >= 0) & (before >= 0)
            pair, count = np.unique(before[both] * COMMON + common[both], return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pair, "count": count})

    pairs = rows.where("learned").mapInArrow(count_pairs, "pair long, count long").groupBy("pair").agg(F.sum("count"))
    for pair, count in pairs.collect():
        known.pairs.flat[pair] = count
    return known, everything


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows where the condition ``learned`` is true and scores all.
    ``n_known`` counts the tokens that occur in training, of which there are
    ``train_tokens``. Scores are log10 probabilities of the whole text and its end:
    ``base_score`` by word counts plus one, ``score`` by the model. A null or empty text
    is its end alone. Repeated rows are scored each. Without training rows every token is
    unknown, and both scores are 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"),
                       F.col(text_col).cast("binary").alias("text"))
    known, everything = count_training_tokens(rows)
    shards = max(1, -(-everything // SHARD_TOKENS))
    shared = docs.sparkSession.sparkContext.broadcast(known)  # bounded: FREQUENT words and COMMON x COMMON pairs

    def deal(batches):
        """Scores what the shared counts can tell, and deals the other tokens out to the shards of their words."""
        known, first = shared.value, TaskContext.get().partitionId() << 33
        end = known.place(np.array([END]))
        for ids, learn, words, lengths in blocks(batches):
            text, before = np.repeat(np.arange(len(ids)), lengths), contexts(words, [END])
            place = known.place(words)
            place_before = contexts(place, end)
            frequent = place >= 0
            at = place[frequent]
            sums = known.alone(text[frequent], words[frequent], known.counts[at], at, len(ids))
            both = (known.rank(place) >= 0) & (known.rank(place_before) >= 0)
            a, b = place_before[both], place[both]
            chance = known.pairs[known.rank(a), known.rank(b)] + known.weight(a) * known.unigram(known.counts[b])
            sums[2] += np.bincount(text[both], np.log10(chance), len(ids))
            yield from _batch(shard=(first + len(ids)) % shards, first=first, ids=ids, lengths=lengths.tobytes(),
                              sums=sums.tobytes())
            rest = np.flatnonzero(~both)
            mixed = words[rest] + np.where(frequent[rest], before[rest] * 31, 0)
            shard = ((mixed * 0x2545F4914F6CDD1D) >> 33) % shards
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            for s in range(shards):
                if (at := rest[order[cuts[s]:cuts[s + 1]]]).size:
                    word, other_word = known.pack(words[at], place[at])
                    context, other_context = known.pack(before[at], place_before[at])
                    yield from _batch(shard=s, first=first, text=text[at].astype(np.int32).tobytes(), word=word,
                                      other_word=other_word, context=context, other_context=other_context,
                                      learned=learn[text[at]].tobytes())
            first += len(ids)

    def _batch(**values):
        yield pa.RecordBatch.from_pylist([values], schema=dealt_schema)

    def score_shard(table: pa.Table) -> pa.Table:
        """Sums per text over the tokens of one shard: a row for each block. Whole texts pass through."""
        known, through, parts = shared.value, [], []
        for row in table.to_pylist():
            if row["ids"] is None:
                parts.append([np.frombuffer(row[c], kind) for c, kind in PARTS.items()])
                parts[-1][0] = row["first"] + parts[-1][0].astype(np.int64)
            else:
                through.append({c: row[c] for c in summed_schema.names})
        if parts:
            text, word, other_word, context, other_context, learn = map(np.concatenate, zip(*parts, strict=True))
            del parts
            texts, sums = _score_tokens(known, text, *known.unpack(word, other_word), *known.unpack(context, other_context), learn)
            firsts = np.unique([r for r, ids in zip(table["first"].to_pylist(), table["ids"].to_pylist()) if ids is None])
            cuts = np.append(np.searchsorted(texts, firsts), len(texts))
            for first, i, j in zip(firsts, cuts, cuts[1:]):
                through.append({"first": int(first), "text": (texts[i:j] - first).astype(np.int32).tobytes(),
                                "sums": sums[:, i:j].astype(np.float32).tobytes()})
        return pa.Table.from_pylist(through, schema=summed_schema)

    def add_up(table: pa.Table) -> pa.Table:
        """The texts of one block with the sums of all their tokens."""
        rows = table.to_pylist()
        whole = next(r for r in rows if r["ids"] is not None)
        total = np.zeros((3, len(whole["ids"])))
        for row in rows:
            if row["ids"] is not None:
                total += np.frombuffer(row["sums"]).reshape(3, -1)
            else:
                total[:, np.frombuffer(row["text"], np.int32)] += np.frombuffer(row["sums"], np.float32).reshape(3, -1)
        columns = whole["ids"], np.frombuffer(whole["lengths"], np.int64), np.rint(total[0]).astype(np.int64), total[1], total[2]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, scored_schema, strict=True)], schema=scored_schema)

    id_type = rows.schema["id"].dataType.simpleString()
    binaries = ", ".join(f"{c} binary" for c in (*PARTS, "lengths", "sums"))
    dealt_type = T._parse_datatype_string(f"shard long, first long, ids array<{id_type}>, {binaries}")
    summed_type = T._parse_datatype_string(f"first long, ids array<{id_type}>, text binary, lengths binary, sums binary")
    scored_type = T._parse_datatype_string(f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
    dealt_schema, summed_schema, scored_schema = map(to_arrow_schema, (dealt_type, summed_type, scored_type))
    summed = rows.mapInArrow(deal, dealt_type).groupBy("shard").applyInArrow(score_shard, summed_type)
    scored = summed.groupBy("first").applyInArrow(add_up, scored_type)
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def _score_tokens(known: Counts, text, words, place, before, place_before, learn) -> tuple[np.ndarray, np.ndarray]:
    """Texts, and the sums of their tokens here, by a trie of the training bigrams among them."""
    rows, text = np.unique(text, return_inverse=True)
    which = np.unique(words, return_inverse=True)[1]
    rare = place < 0
    counts = np.bincount(which, learn)[which]
    counts[~rare] = known.counts[place[~rare]]
    sums = known.alone(text[rare], words[rare], counts[rare], place[rare], len(rows))
    contexts_seen, rank = np.unique(before, return_inverse=True)
    _, at, pair = np.unique(which * len(contexts_seen) + rank, return_index=True, return_inverse=True)
    del which, rank
    lower = known.weight(place_before[at]) * known.unigram(counts[at])
    counted = np.bincount(pair, learn, len(at))
    stored = counted > 0
    with tempfile.TemporaryDirectory() as folder:
        trie = BigramTrie(words[at][stored], before[at][stored], np.log10(1 + counted[stored] / lower[stored]), folder)
        chance = np.log10(lower) + trie.gain(words[at], before[at])
    sums[2] += np.bincount(text, chance[pair], len(rows))
    return rows, sums
