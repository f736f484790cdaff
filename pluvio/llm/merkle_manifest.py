"""A Merkle manifest of a corpus: one digest for all of it, and a proof for every document.

Each source is a tree over its documents in order of id; the roots of the sources form
a last tree in order of source. While several nodes remain, every ARITY consecutive ones
become the digest of their concatenation. Trees are cut into superblocks of SPAN nodes.
On the way up a superblock becomes one node. On the way down each superblock is cogrouped
with what its nodes need from outside, and finishes its proofs by itself, so no task
holds more than a superblock, however large a source is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.operators.sequence import POSITION, with_global_position
from pluvio.sources.staging import staged

ARITY = 3
LEVELS = 7
SPAN = ARITY**LEVELS
NODES = "tree long, at long, size long, digest string"
#: What stands left and right of a node on each level up to the root.
PATHS = "tree long, at long, before array<string>, after array<string>, subroot string, root string"
PROOFS = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def tree_levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock, level by level, in a tree of ``size`` nodes.

    A tree of one superblock ends at its root. In a larger one every superblock climbs
    LEVELS levels, the last one as well, even if it holds a single node.
    """
    levels = [digests]
    while len(levels) <= LEVELS and (size > SPAN or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([digest("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def path_up(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands left and right of node ``at`` in its run, level by level."""
    before, after = [], []
    for level in levels[:-1]:
        run = at - at % ARITY
        before.append("".join(level[run:at]))
        after.append("".join(level[at + 1:run + ARITY]))
        at //= ARITY
    return before, after


def _climb(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("at")
    first = nodes.iloc[0]
    top = tree_levels(nodes["digest"].tolist(), first["size"])[-1]
    return pd.DataFrame({"tree": first["tree"], "at": first["at"] // SPAN, "size": -(-first["size"] // SPAN), "digest": top})


def _descend(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes, above = nodes.sort_values("at"), outer.iloc[0]
    levels = tree_levels(nodes["digest"].tolist(), nodes["size"].iloc[0])
    paths = [path_up(levels, i) for i in range(len(nodes))]
    return pd.DataFrame({
        "tree": nodes["tree"], "at": nodes["at"],
        "before": [[*b, *above["before"]] for b, _ in paths], "after": [[*a, *above["after"]] for _, a in paths],
        "subroot": above["subroot"], "root": above["root"]})


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of a superblock of leaves, and the root that each delivered leaf leads to."""
    leaves, above = leaves.sort_values("at"), outer.iloc[0]
    levels = tree_levels(leaves["digest"].tolist(), leaves["size"].iloc[0])
    beyond = list(zip(above["before"], above["after"], strict=True))
    rest = "".join(b + a for b, a in beyond)
    proofs, folded = [], []
    for i, node in enumerate(leaves["delivered"]):
        inner = list(zip(*path_up(levels, i), strict=True))
        proofs.append(digest("".join(b + a for b, a in inner) + rest))
        for before, after in [*inner, *beyond]:
            node = digest(before + node + after)
        folded.append(node)
    return pd.DataFrame({"id": leaves["id"], "leaf": leaves["digest"], "subroot": above["subroot"], "root": above["root"],
                         "proof_sha256": proofs, "folded_root": folded})


def _tiers(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and the nodes above them, a superblock each, until every tree has one."""
    tiers = [nodes]
    while largest > 1:
        blocks = tiers[-1].select("tree", "at", "size", "digest").groupBy("tree", F.expr(f"at div {SPAN}"))
        tiers.append(staged(blocks.applyInPandas(_climb, NODES), "manifest-nodes"))
        largest = -(-largest // SPAN)
    return tiers


def _with_paths(nodes: DataFrame, above: DataFrame, function, schema: str) -> DataFrame:
    """``function`` of each superblock of ``nodes``, cogrouped with the path of the node above it."""
    blocks = nodes.groupBy("tree", F.expr(f"at div {SPAN}").alias("block"))
    return blocks.cogroup(above.groupBy("tree", "at")).applyInPandas(function, schema)


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """``id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``leaves``.

    ``leaves`` has ``id``, ``source``, ``leaf`` (the digest that the manifest records) and
    ``delivered`` (the digest of the row as it arrived). ``subroot`` is the root of the
    source, ``root`` that of the corpus. ``proof_sha256`` is the digest of the nodes needed
    to check the row, and ``folded_root`` what they give with the delivered digest;
    ``verified`` says whether that is the root. Null is a source of its own, before all
    others; rows with equal ids are ordered by their digests, null ids come first. An empty
    table gives an empty result.
    """
    spark = leaves.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = staged(leaves.select("id", "source", "leaf", "delivered"), "manifest-leaves")
    placed, _ = with_global_position(columns, [F.col("source").asc_nulls_first(), "id", "leaf", "delivered"], parts)
    counted = placed.groupBy("source").agg(F.min(POSITION).alias("first"), F.count(F.lit(1)).alias("size"))
    ordered, n_sources = with_global_position(counted, ["first"], parts)
    sources = staged(ordered.withColumnRenamed(POSITION, "tree"), "manifest-sources")
    largest = sources.agg(F.max("size")).first()[0] or 0

    known = sources.withColumnRenamed("source", "tree_source")
    numbered = placed.join(known, F.col("source").eqNullSafe(F.col("tree_source"))).select(
        "tree", (F.col(POSITION) - F.col("first")).alias("at"), "size", F.col("leaf").alias("digest"), "delivered",
        F.col("id").cast("string").alias("id"))  # pandas would turn whole numbers beside nulls into doubles
    tiers = _tiers(numbered, largest)
    subroots = tiers[-1].select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("at"),
                                F.lit(n_sources).cast("long").alias("size"), "digest")
    tops = _tiers(subroots, n_sources)

    nothing = F.array().cast("array<string>")
    paths = tops[-1].select("tree", "at", nothing.alias("before"), nothing.alias("after"),
                            F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(tops[:-1]):
        paths = _with_paths(nodes, paths, _descend, PATHS)
    own = subroots.select("at", "digest")
    paths = paths.join(own, "at").select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after",
                                         F.col("digest").alias("subroot"), "root")
    for nodes in reversed(tiers[1:-1]):
        paths = _with_paths(nodes, paths, _descend, PATHS)
    proven = _with_paths(numbered, paths, _prove, PROOFS)
    return proven.withColumns({
        "id": F.col("id").cast(leaves.schema["id"].dataType), "verified": F.col("folded_root") == F.col("root")})
