"""Connected components of a link table, kept distributed from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.sources.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of one orderable type).

    The component is the smallest node that can be reached. Each pass links every
    node's larger neighbours, then its smaller ones, to the smallest of them, so
    long chains shrink to stars in a number of passes that grows with the logarithm
    of their length. Passes use grouped minima and joins only: a node with very many
    links never meets in one row. Every pass is written to the shared folder and read
    again, so a lost executor costs one pass at most, and what Spark derives about one
    pass is not carried through the plans of all later ones. Joins are by sorting, never
    by broadcast: nodes and links grow with the data, and the driver holds none of them.
    Links with a null end are ignored; an empty table gives an empty result.
    """
    a, b = links.columns
    edges = staged(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = staged(_smaller_to_smallest(_larger_to_smallest(edges)), "links")
    roots = edges.select(F.col("to").alias("node")).distinct()
    return edges.toDF("node", "component").unionByName(roots.withColumn("component", F.col("node")))


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("smallest"))
    larger = both.where(F.col("to") > F.col("node")).join(smallest.hint("merge"), "node")
    return larger.select(F.col("to").alias("node"), F.col("smallest").alias("to")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("to").alias("smallest"))
    moved = edges.join(smallest.hint("merge"), "node").where(F.col("to") != F.col("smallest"))
    return (
        smallest.toDF("node", "to")
        .unionByName(moved.select(F.col("to").alias("node"), F.col("smallest").alias("to")))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "to").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())
