"""Clusters of vectors around centroids, in exact whole numbers.

Every vector is stored with its inner products with all centroids. A round changes them only by the components in
which a centroid has moved. The nearest centroid follows from them, since |v - c|² = |v|² - 2vc + |c|².
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.chunks import bound_batches
from strata.llm.whole_numbers import lists, matrix
from strata.operators.materialize import RoundTable


def _assigned(state: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``state`` with each vector's products brought from the centroids ``before`` to ``centroids``, and its nearest centroid."""
    count, size = centroids.shape
    change = centroids - before
    moved = [np.flatnonzero(c) for c in change]
    squares = (centroids ** 2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, products = matrix(batch["vector"], size), matrix(batch["products"], count)
            for number, places in enumerate(moved):
                if len(places):
                    products[:, number] += vectors[:, places] @ change[number, places]
            gaps = squares - 2 * products
            nearest = gaps.argmin(axis=1)  # the first of equals
            distance = (vectors ** 2).sum(axis=1) + gaps[np.arange(len(gaps)), nearest]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], lists(products), pa.array(nearest, pa.int32()), pa.array(distance)],
                                             ["id", "vector", "products", "cluster", "distance"])

    kind = state.schema["id"].dataType.simpleString()
    return state.select("id", "vector", "products").mapInArrow(assign, f"id {kind}, vector array<int>, products array<bigint>, cluster int, distance bigint")


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; an empty cluster keeps its centroid."""
    means = centroids.copy()
    sums = assigned.select("cluster", F.posexplode("vector").alias("place", "value")).groupBy("cluster", "place").agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    for row in sums.collect():  # one row for each component of a centroid
        means[row.cluster, row.place] = row.total // row.n
    return means


def cluster(vectors: DataFrame, key: str, vector: str, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Deal ``vectors`` into clusters: for each its ``key``, cluster (a centroid's number) and distance (squared, to that centroid); and the centroids.

    ``vector`` holds integers (see ``whole_numbers``). ``start`` has a row for each centroid to start from. In each round vectors go
    to their nearest centroid, the smaller number in a tie, and centroids move to the means of their vectors. After
    the last round vectors are assigned once more. Vectors that are null or not as long as the centroids are left out. Repeated keys and
    vectors keep a row each. An empty table gives no rows. Without centroids nothing can be assigned, and there are no rows either.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    count, size = start.shape
    usable = vectors.where((F.size(vector) == size) & F.lit(count > 0))
    state = usable.select(F.col(key).alias("id"), F.col(vector).cast("array<int>").alias("vector"), F.array_repeat(F.lit(0).cast("long"), count).alias("products"))
    table, before, centroids = RoundTable(spark, "clusters"), np.zeros_like(start), start
    for _ in range(rounds):
        state = table.write(_assigned(state, before, centroids))
        before, centroids = centroids, _means(state, centroids)
    state = table.write(_assigned(state, before, centroids))
    return state.select(F.col("id").alias(key), "cluster", "distance"), centroids
