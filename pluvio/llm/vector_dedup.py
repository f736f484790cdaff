"""Near-duplicate embeddings, found with binary codes of randomly rotated vectors.

A vector is normalised and turned by a random rotation; the signs are its code, and
the inner product of code and vector is stored as its correction factor. Code and
factor give an unbiased estimate of the cosine with any other vector and a bound of
its error, so only pairs whose bound reaches the threshold are computed exactly.
Which vectors are compared at all is decided by their codes, too: they meet in the
buckets of several tables, each keyed by some bits of further rotations.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.graph import connected_components
from pluvio.session import checkpoint_dir

BUCKET_ROWS = 512  # unrelated vectors that a bucket holds on average
CELL_ROWS = 1024  # rows of a bucket compared with as many others at a time
MISSED = 1e-4  # share of pairs at the threshold that meet in no table
ERROR_WIDTH = 5.0  # standard deviations within which an estimate is trusted


def table_plan(rows: int, threshold: float) -> tuple[int, int]:
    """Bits of a key, and tables: buckets keep their size as the input grows, and so does the recall."""
    bits = max(1, math.ceil(math.log2(max(2, rows / BUCKET_ROWS))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - same))


def rotation(size: int, number: int) -> np.ndarray:
    """The random rotation ``number`` of vectors of ``size`` components; always the same one."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values would not fit
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def table_keys(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One key per vector and table, from the signs of as many rotations as it takes."""
    size, turned = vectors.shape[1], unit(vectors)
    signs = np.hstack([turned @ rotation(size, 1 + i).T > 0 for i in range(math.ceil(bits * tables / size))])
    weights = 1 << np.arange(bits, dtype=np.int64)
    return signs[:, :bits * tables].reshape(len(vectors), tables, bits) @ weights


def linked_pairs(vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs at least ``threshold`` apart in cosine, each once."""
    size, turned = vectors.shape[1], unit(vectors)
    coded = turned @ rotation(size, 0).T
    signs = np.where(coded > 0, 1.0, -1.0) / math.sqrt(size)
    factor = (signs * coded).sum(axis=1)
    bound = ERROR_WIDTH * np.sqrt(np.maximum(0, 1 - factor**2) / max(1, size - 1)) / factor
    estimate = coded @ signs.T / factor
    left, right = np.nonzero(np.triu(estimate + bound >= threshold - 1e-9, 1))
    exact = np.einsum("ij,ij->i", turned[left], turned[right])
    return left[exact >= threshold], right[exact >= threshold]


def smallest_reachable(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the smallest one it is connected with."""
    labels = np.arange(count)
    while True:
        low = np.minimum(labels[left], labels[right])
        lower = labels.copy()
        np.minimum.at(lower, left, low)
        np.minimum.at(lower, right, low)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def vector_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      threshold: float = 0.95) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row.

    Vectors link at a cosine of ``threshold`` or more, in double precision; of the pairs
    right at it, all but MISSED are found. ``n_links`` counts the other rows that a row
    links with directly, ``component_id`` is the smallest id reachable, and the row that
    has it is kept. Rows that are null, zero, or hold null or non-finite components link
    with nothing, as do vectors of different lengths. Equal vectors are compared once, as
    one. A bucket with many vectors is split into cells of bounded size in which each
    pair of them meets once.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    groups = (
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    bits, tables = table_plan(groups.count(), threshold)

    def keys(batches):
        for batch in batches:
            for _, part in batch.groupby(batch["vector"].map(len)):
                yield part.assign(keys=list(table_keys(np.stack(part["vector"]), bits, tables)))

    keyed = groups.select("node", "copies", "vector").mapInPandas(
        keys, "node long, copies long, vector array<double>, keys array<long>")
    placed = keyed.select("*", F.posexplode("keys").alias("table", "key")).withColumn("size", F.size("vector"))
    bucket = ["size", "table", "key"]
    sizes = placed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / CELL_ROWS)
    celled = (
        placed.join(sizes, bucket).withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        left, right = linked_pairs(np.stack(cell["vector"]), threshold)
        part, met, table = cell["part"].to_numpy(), np.stack(cell["keys"]), cell["table"].iloc[0]
        # A pair counts in its first table, and there in the cell of its two parts.
        new = ~(met[left, :table] == met[right, :table]).any(axis=1)
        if cell["low"].iloc[0] != cell["high"].iloc[0]:
            new &= part[left] != part[right]
        left, right = left[new], right[new]
        copies, links = cell["copies"].to_numpy(), np.zeros(len(cell), np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        node = cell["node"].to_numpy()
        found = links > 0
        return pd.DataFrame({"node": node[found], "links": links[found],
                             "to": node[smallest_reachable(len(cell), left, right)][found]})

    found = celled.select("node", "copies", "vector", "keys", "part", *bucket, "low", "high").groupBy(
        *bucket, "low", "high").applyInPandas(compare, "node long, links long, to long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("node", "to"))
    members = groups.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = members.join(smallest, "component").join(links, "node", "left").select(
        F.col("vector").alias("group"), "component_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    joined = rows.join(known, usable & (F.col("vector") == F.col("group")), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
