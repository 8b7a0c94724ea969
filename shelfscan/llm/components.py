"""Connected components of a large graph, as a few rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.session import shared_dir


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links neighbours of each node to the smallest of them and the node itself.

    With `larger_only` the neighbours above the node are linked, otherwise those below it and the
    node. The smallest neighbour is found by an aggregation and joined back, so a node with very
    many neighbours is spread over tasks.
    """
    if larger_only:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    linked = edges.join(smallest, "a")
    if larger_only:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (linked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("a", F.col("m").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `node` and `component`, the smallest node reachable, for all linked nodes.

    `links` has two integer columns `a` and `b`; NULLs and links of a node to itself are ignored.
    Nodes that are their component's smallest are left out, as are nodes without links. Each
    round links neighbours to smaller ones until every node hangs on its smallest; rounds grow
    with the logarithm of the longest path. Every round's result is written to the shared
    checkpoint folder.
    """
    shared_dir(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        edges = _towards_smallest(_towards_smallest(edges, True), False).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
