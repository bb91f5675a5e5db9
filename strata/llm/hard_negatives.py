"""Hard negatives: for an anchor and a similar vector of its label, the most similar vectors of other labels.

Vectors are searched by the threshold algorithm. Each dimension has a list of all vectors sorted by their component. An
anchor reads the lists side by side, from the end that its component's sign favours, and scores every vector when it first
meets it. The components last read bound the score of all vectors not yet met, so the search ends as soon
as none of them can be among the results.

Vectors are dealt into blocks. Each block is searched for each batch of anchors in a task of its own, and the best of all blocks remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.whole_numbers import matrix
from strata.operators.materialize import materialize

#: Vectors in a block and anchors in a batch, at most about. Smaller tables are dealt out to all cores, in blocks of ``LEAST`` or more.
BLOCK, LEAST = 32_768, 1024
#: Entries read from each list at first; each further step reads twice as many as the one before.
FIRST = 16


class SortedLists:
    """Vectors (the rows of a matrix) with a sorted list for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0).astype(np.int32)

    def scores(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Step by step: vectors that ``anchor`` newly meets, their inner products with it, and the bound for all that it hasn't met."""
        count, dimensions = self.vectors.shape
        falling, rising = np.flatnonzero((anchor > 0) | ~anchor.any()), np.flatnonzero(anchor < 0)
        met, depth, step = np.zeros(count, bool), 0, FIRST
        while depth < count:
            end = min(count, depth + step)
            read = np.concatenate([self.order[count - end:count - depth, falling].ravel(), self.order[depth:end, rising].ravel()])
            new = np.unique(read[~met[read]])
            met[new] = True
            bound = (sum(int(anchor[d]) * int(self.vectors[self.order[count - end, d], d]) for d in falling)
                     + sum(int(anchor[d]) * int(self.vectors[self.order[end - 1, d], d]) for d in rising))
            yield new, self.vectors[new] @ anchor, bound
            depth, step = end, step * 2


def best(lists: SortedLists, ids: np.ndarray, fits: np.ndarray, anchor: np.ndarray, ranges: list[tuple[int, int]], most: int) -> list[list[tuple[int, int]]]:
    """For each range of scores (both ends count), the first ``most`` vectors among those that ``fits`` marks, as (id, score): high scores
    first, then small ids."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ranges]
    for new, scores, bound in lists.scores(anchor):
        new, scores = new[fits[new]], scores[fits[new]]
        ends = []
        for at, (low, high) in enumerate(ranges):
            inside = (scores >= low) & (scores <= high)
            places, values = np.concatenate([found[at][0], new[inside]]), np.concatenate([found[at][1], scores[inside]])
            first = np.lexsort((ids[places], -values))[:most]
            found[at] = places[first], values[first]
            ends.append(int(values[first[-1]]) if len(first) == most else low if low <= high else float("inf"))
        if all(bound < end for end in ends):
            break
    return [list(zip(ids[places].tolist(), values.tolist(), strict=True)) for places, values in found]


def _search(vectors: DataFrame, anchors: DataFrame, same_label: bool, most: int, share: tuple[int, int], blocks: int, batches: int) -> DataFrame:
    """For each anchor and each of its limits, the best of every block among vectors of the same or of other labels: anchor, limit, id, score.

    With limits, scores count from ``share[0]`` to ``share[1]`` hundredths of the limit.
    """
    def compare(block: pa.Table, batch: pa.Table) -> pa.Table:
        rows = []
        if block.num_rows and batch.num_rows:
            size = len(block["vector"][0])
            lists, ids, labels = SortedLists(matrix(block["vector"], size)), block["id"].to_numpy(), block["label"].to_numpy()
            for key, label, anchor, limits in zip(batch["anchor"].to_pylist(), batch["own_label"].to_pylist(), matrix(batch["direction"], size), batch["limits"].to_pylist(), strict=True):
                fits = (labels == label) & (ids != key) if same_label else labels != label
                ranges = [(-(-share[0] * x // 100), share[1] * x // 100) if x is not None else (-(1 << 63), (1 << 63) - 1) for x in limits]
                for limit, found in zip(limits, best(lists, ids, fits, anchor, ranges, most), strict=True):
                    rows += [(key, limit, *pair) for pair in found]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor", "limit", "id", "score"])

    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = vectors.select("id", "label", "vector", F.size("vector").alias("size"), deal(blocks).alias("block"), every(batches).alias("batch"))
    right = anchors.select(F.col("id").alias("anchor"), F.col("label").alias("own_label"), F.col("vector").alias("direction"), "limits",
                           F.size("vector").alias("size"), deal(batches).alias("batch"), every(blocks).alias("block"))
    group = ["size", "block", "batch"]
    return left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(compare, "anchor long, limit long, id long, score long")


def hard_negatives(rows: DataFrame, key: str, label: str, vector: str, anchors: Column, positives: int = 5, negatives: int = 5,
                   share: tuple[int, int] = (80, 100)) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` marks: anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vector`` holds integers (see ``whole_numbers``); scores are inner products with the anchor. Higher scores come first, then smaller
    keys. An anchor's positives are its first other rows of the same label. For each, the first rows of other labels count whose score is
    ``share[0]`` to ``share[1]`` hundredths of the positive's. Rows with a null key, label or vector take no part, and vectors
    of different length never meet. Of rows with one key, that with the smallest label and vector counts. Anchors without a positive
    or negative have no rows, nor has an empty table.
    """
    spark = rows.sparkSession
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    one = named.dropna().groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    usable = materialize(one, "vectors")
    counts = usable.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    parts = lambda n: max(1, ceil(n / BLOCK), min(ceil(n / LEAST), spark.sparkContext.defaultParallelism))
    blocks, batches = parts(counts["rows"]), max(1, ceil(counts["anchors"] / BLOCK))

    chosen = usable.where("anchor").drop("anchor")
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")  # a few rows from each block
    similar = _search(usable, chosen.withColumn("limits", F.array(F.lit(None).cast("long"))), True, positives, share, blocks, batches)
    similar = similar.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    similar = materialize(similar.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    limits = similar.groupBy("anchor").agg(F.collect_set("positive_score").alias("limits"))
    asking = chosen.join(limits, F.col("id") == F.col("anchor")).drop("anchor")
    first = Window.partitionBy("anchor", "limit").orderBy(F.desc("score"), "id")
    others = _search(usable, asking, False, negatives, share, blocks, batches)
    others = others.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    found = others.join(similar.withColumnRenamed("positive_score", "limit"), ["anchor", "limit"])
    return found.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                        F.col("limit").alias("positive_score"), F.col("score").alias("negative_score"))
