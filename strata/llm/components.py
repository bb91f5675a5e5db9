"""Groups of rows that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node in ``links`` (columns a and b), where ``component`` is the
    smallest node that it reaches.

    Alternates two steps that hang nodes onto the smallest node near them: first every larger
    neighbour, then the node with its smaller neighbours. Each round writes its links to the shared
    checkpoint folder; few rounds are needed even for long chains. A node with very many links is
    one row of an aggregate and one side of a join, both of which Spark can split. The joins are merged, since stored links
    take many times their file size in memory, too much to broadcast. Links of a node
    to itself and repeated links change nothing; no links give no rows.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct(), "links")
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(smallest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = hung.where("u <> v")
        smallest = hung.groupBy("u").agg(F.min("v").alias("m"))
        others = hung.join(smallest.hint("merge"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(others.union(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Differs between two sets of links, but for chance."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.sum(F.col("v").cast("decimal(38,0)"))).first())
