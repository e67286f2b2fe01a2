"""Connected components of a graph given as links, each node labelled by the
smallest node reachable from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node.

    With ``larger``, these are the neighbours above the node, else the node and
    the neighbours below it. Only the least neighbour is gathered per node, never
    a neighbour list, so a node may have any number of links.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    out = moved.select(F.col("least").alias("a"), "b")
    if not larger:
        out = out.unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links -> (node, component) for every linked node.

    Each round turns larger neighbours, then smaller ones, towards the least
    node around; the rounds end when every component is a star.
    """
    edges = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        new_state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            break
        state = new_state
        edges = stored(_stars(_stars(edges, larger=True), larger=False))
    return (edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()))
