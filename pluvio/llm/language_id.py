"""Language identification from character n-grams.

A text becomes a sparse TF-IDF vector of hashed character n-grams. A multinomial
logistic regression predicts the language; it is trained by follow-the-regularised-
leader with elastic-net penalties, which keeps useless n-grams at weight zero. A
temperature fitted on rows left out of training turns its outputs into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.batches import change_batches, map_texts, portions
from pluvio.sources.staging import staged

BUCKETS = 1 << 16
GRAMS = (1, 2, 3)
BLOCK = 1 << 20  # characters hashed at a time
UNDETERMINED = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed n-grams occurs in the lower-cased text."""
    counts = np.zeros(BUCKETS, np.int64)
    text = f" {text.lower()} "
    for at in range(0, len(text), BLOCK):
        block = text[at:at + BLOCK + max(GRAMS) - 1]
        codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        hashed = np.zeros(len(codes), np.uint32)
        for n in GRAMS:
            hashed = (hashed[:len(codes) - n + 1] + codes[n - 1:]) * np.uint32(0x9E3779B1)
            counts += np.bincount(hashed[:BLOCK] >> np.uint32(16), minlength=BUCKETS)
    return counts


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and TF-IDF values of a text, of length one."""
    counts = gram_counts(text)
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / max(np.sqrt(values @ values), 1e-12)


@dataclass
class LanguageModel:
    """Weights of a fixed size: BUCKETS rows, a column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        at, values = vector(text, self.idf)
        shares = softmax(values @ self.weights[at] / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_regularised_leader(rows: list, classes: int, passes: int = 3, alpha: float = 0.5, beta: float = 1.0,
                                  l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Weights after ``passes`` over ``rows`` of (buckets, values, class)."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for at, values, label in rows:
            w = weights(at)
            error = softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    choices = np.geomspace(0.02, 5, 120)
    losses = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[int, np.ndarray]:
    """Texts, and texts that hold each bucket, over all rows: one sum per task, BUCKETS numbers each."""
    def count(batches):
        texts, holds = 0, np.zeros(BUCKETS, np.int64)
        for batch in portions(batches):
            for text in batch.column(0).to_pylist():
                texts += 1
                holds += gram_counts(text) > 0
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, BUCKETS), "texts": np.append(texts, holds)})

    parts = docs.where(F.col(text_col).isNotNull()).select(text_col).mapInArrow(count, "bucket long, texts long")
    sums = np.zeros(BUCKETS + 1, np.int64)
    for bucket, texts in parts.groupBy("bucket").agg(F.sum("texts")).collect():
        sums[bucket + 1] = texts
    return int(sums[0]), sums[1:]


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         rows_per_language: int = 1500) -> LanguageModel:
    """A model from rows with a text and a language; others are ignored.

    Document frequencies cover all rows. The classifier is fitted on at most
    ``rows_per_language`` different texts of each language, chosen by a hash; of these
    every fifth sets the temperature. Without any rows, everything is ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    texts, holds = document_frequencies(rows, "text")
    idf = (np.log((1 + texts) / (1 + holds)) + 1).astype(np.float32)
    # Hashes are ranked without the texts; only texts below the last rank of their language move.
    hashed = rows.withColumn("chance", F.xxhash64("text", F.lit(7)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("chance"))
    ranked = hashed.select("lang", "chance").distinct().withColumn("place", place).where(F.col("place") <= rows_per_language)
    limits = staged(ranked.groupBy("lang").agg(F.max("chance").alias("limit")), "language-samples")
    chosen = hashed.join(limits, "lang").where(F.col("chance") <= F.col("limit"))
    sample = chosen.groupBy("lang", "chance").agg(F.first("text").alias("text"))

    def start():
        def vectors(batch):
            pairs = [vector(t, idf) for t in batch]
            return [[a.astype(np.int32) for a, _ in pairs], [v.astype(np.float32) for _, v in pairs]]

        return vectors

    # Vectors have at most BUCKETS entries, however long the text is.
    made = map_texts(sample, "lang", "text", "at array<int>, vals array<float>", start, extra=("chance",))
    table = made.orderBy("chance", "lang").toArrow()
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    data = [(a.values.to_numpy(), v.values.to_numpy().astype(float), languages.index(name))
            for a, v, name in zip(table.column("at"), table.column("vals"), names, strict=True)]
    if not data:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0), np.float32), 1.0)
    held = data[::5]
    weights = follow_the_regularised_leader([d for i, d in enumerate(data) if i % 5] or data, len(languages))
    scores = np.array([values @ weights[at] for at, values, _ in held])
    return LanguageModel(languages, idf, weights, fit_temperature(scores, np.array([d[2] for d in held])))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the probability of the language. A null, empty or letterless text is
    ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: BUCKETS weights for each language

    def start():
        fitted = shared.value

        def predict(texts):
            return [list(column) for column in zip(*map(fitted.predict, texts), strict=True)] if texts else [[], []]

        return predict

    return map_texts(docs, id_col, text_col, "lang_pred string, score double", start)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose language can't be told: letterless texts, and those where no language
    has a probability of ``min_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        fitted = shared.value

        def keep(batch, _, texts):
            found = [fitted.predict(t) for t in texts]
            return batch.filter(pa.array([lang != UNDETERMINED and score >= min_score for lang, score in found], pa.bool_()))

        return keep

    return change_batches(docs, text_col, start)
