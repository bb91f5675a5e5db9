"""Dealing documents into shards of near-equal size that hold similar documents.

A K-d tree over the documents' metadata: the rows of a node are ordered by the dimension in which they are spread widest
and split at the weighted median, so that both sides get their share of the bytes, until each
leaf is a shard. Only sizes and metadata are sorted, never the texts.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize
from strata.operators.ordering import PID, POS, globally_sorted


def _running(ordered: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a node's rows up to this one.

    A sorted partition holds the end of one node, whole nodes and the start of another, so the table of
    sums by partition and node has no more rows than partitions and nodes together, and may be broadcast.
    """
    ordered = ordered.withColumn("_value", value)
    sums = ordered.groupBy("_node", PID).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_node").orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_node", PID, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    here = F.sum("_value").over(Window.partitionBy(PID, "_node").orderBy(POS))
    return (ordered.withColumn("_here", here).join(F.broadcast(offsets), ["_node", PID])
            .withColumn(name, F.col("_here") + F.col("_offset")).drop("_value", "_here", "_offset"))


def kd_shards(rows: DataFrame, size: str, dimensions: dict[str, Column], ties: list[str], shards: int | None = None,
              target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0) to ``rows``.

    Give the number of ``shards``, or ``target_bytes`` that a shard should hold. ``dimensions`` are numeric columns
    or expressions; a null stands before all numbers. Rows that are equal in the dimension of a split are ordered by
    ``ties``, and rows equal in these too may go to either side. A shard's size differs from its share
    by about one row's at most. An empty table gives no rows.
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    nodes = materialize(rows.select("*", *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values(), strict=True)]), "shards")
    whole = nodes.agg(F.sum(size), *[F.struct(F.min(n), F.max(n) - F.min(n)) for n in names]).first()
    total, lowest, widths = whole[0] or 0, [d[0] or 0.0 for d in whole[1:]], [d[1] or 1.0 for d in whole[1:]]
    leaves = shards or max(1, ceil(total / target_bytes))
    below = [F.coalesce(n, F.lit(low - width)).alias(n) for n, low, width in zip(names, lowest, widths, strict=True)]  # where nulls stand
    nodes = nodes.select(*rows.columns, *below, F.lit(0).alias("_node"), F.lit(leaves).alias("_leaves"))
    for _ in range((leaves - 1).bit_length()):
        # One row for each node: no more than there are shards.
        spread = nodes.groupBy("_node").agg(F.sum(size).alias("_total"), *[((F.max(n) - F.min(n)) / w).alias(f"{n}w") for n, w in zip(names, widths, strict=True)])
        widest = F.greatest(*[F.col(f"{n}w") for n in names], F.lit(0.0))
        along = F.coalesce(*[F.when(F.col(f"{n}w") == F.col("_widest"), F.col(n)) for n in names])
        spread = F.broadcast(spread.withColumn("_widest", widest))
        placed = nodes.join(spread, "_node").withColumn("_along", along).drop("_widest", *[f"{n}w" for n in names])
        summed = _running(globally_sorted(placed, ["_node", "_along", *ties]), F.col(size), "_until")
        left = F.floor(F.col("_leaves") / 2).cast("int")
        # A row goes where its middle byte lies.
        goes_right = (F.col("_leaves") > 1) & ((F.col("_until") - F.col(size) / 2) * F.col("_leaves") > F.col("_total") * left)
        nodes = summed.select(*rows.columns, *names, F.when(goes_right, F.col("_node") + left).otherwise(F.col("_node")).alias("_node"),
                              F.when(goes_right, F.col("_leaves") - left).otherwise(F.greatest(left, F.lit(1))).alias("_leaves"))
    numbered = _running(globally_sorted(nodes, ["_node", *ties]), F.lit(1), "_place")
    return numbered.select(*rows.columns, F.col("_node").alias("shard"), (F.col("_place") - 1).alias("slot"))
