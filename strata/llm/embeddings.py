"""Near-duplicate vectors by cosine.

Vectors are turned by a random rotation and kept as the signs of their coordinates, with a correction factor: the
inner product of the signs and the vector itself. From one vector's signs and another's rotated coordinates follow an unbiased
estimate of their cosine and a bound on its error. Only pairs that the bound doesn't rule out are
computed exactly.

Pairs worth an estimate share all signs in some band, taken from further rotations. Bands get longer with the number of vectors,
so that cells stay small, and more numerous, so that a pair at the threshold is missed with a fixed small chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.llm.chunks import bound_batches
from strata.llm.components import connected_components
from strata.operators.materialize import materialize

#: Chance to miss a pair right at the threshold; closer pairs are missed far less.
MISS = 1e-4
#: Vectors that a cell should hold on average, and at most in one task.
CELL, BLOCK = 256, 4096
#: Vectors that are compared with a whole block at once, which bounds a task's memory.
STRIP = 128
#: Standard deviations that an estimate may be off.
SURE = 5.0


def _rotation(size: int, number: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng((size, number)).standard_normal((size, size)))[0]


def bands(vectors: int, cosine: float) -> tuple[int, int]:
    """Signs in a band, and bands."""
    signs = max(4, ceil(log2(max(vectors, 1) / CELL)))
    same = (1 - acos(cosine) / pi) ** signs
    return signs, ceil(log(MISS) / log(1 - same))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _entries(vectors: DataFrame, signs: int, tables: int) -> DataFrame:
    """Each vector's code and rotated coordinates, once for each band: cell, id, signs, factor, coordinates (in steps of step) and
    bands (the signs in each band before it, as a number)."""
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            rows = [np.array(v, float) for v in batch["vector"].to_pylist()]
            ids = np.array(batch["id"].to_pylist(), np.int64)
            for size in {len(v) for v in rows}:
                of_size = np.array([len(v) == size for v in rows])
                x = np.stack([v for v in rows if len(v) == size])
                x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares stay within range
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                turned = []
                for number in range(1 + ceil(signs * tables / size)):
                    if (size, number) not in rotations:
                        rotations[size, number] = _rotation(size, number)
                    turned.append(x @ rotations[size, number])
                code, rest = turned[0], np.concatenate(turned[1:], axis=1) > 0
                step = np.abs(code).max(axis=1) / 127
                found = np.stack([rest[:, t * signs:(t + 1) * signs] @ (1 << np.arange(signs, dtype=np.int64)) for t in range(tables)], axis=1)
                columns = [ids[of_size], pa.array([r.tobytes() for r in np.packbits(code > 0, axis=1)], pa.binary()),
                           np.abs(code).sum(axis=1) / size ** 0.5,
                           pa.array([r.tobytes() for r in np.rint(code / step[:, None]).astype(np.int8)], pa.binary()), step]
                for table in range(tables):
                    cell = (found[:, table] * tables + table) * 100_003 + size
                    before = pa.array([r.tobytes() for r in found[:, :table].astype(np.uint32)], pa.binary())
                    yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in (cell, *columns)], before], ["cell", "id", "signs", "factor", "coordinates", "step", "bands"])

    return vectors.select("id", "vector").mapInArrow(enter, "cell long, id long, signs binary, factor double, coordinates binary, step double, bands binary")


def likely_pairs(rows: list[dict], cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of pairs among ``rows`` whose cosine may reach ``cosine``, for some rows at a time. Pairs that share an earlier
    band are left to that band."""
    coordinates = np.stack([np.frombuffer(r["coordinates"], np.int8) for r in rows]) * np.array([[r["step"]] for r in rows], np.float32)
    size = coordinates.shape[1]
    signs = np.unpackbits(np.stack([np.frombuffer(r["signs"], np.uint8) for r in rows]), axis=1)[:, :size] * np.float32(2) - 1
    factor = np.array([[r["factor"]] for r in rows])
    spread = np.sqrt(np.maximum(0, 1 - factor ** 2) / max(1, size - 1)) / factor
    steps = np.array([r["step"] for r in rows]) * size ** 0.5 / 2
    earlier = np.stack([np.frombuffer(r["bands"], np.uint32) for r in rows])
    for start in range(0, len(rows), STRIP):
        strip = slice(start, start + STRIP)
        estimate = signs[strip] @ coordinates[start:].T / size ** 0.5 / factor[strip]
        a, b = np.nonzero(np.triu(estimate + SURE * spread[strip] + steps[start:] / factor[strip] >= cosine, 1))
        a, b = a + start, b + start
        for band in earlier.T:
            new = band[a] != band[b]
            a, b = a[new], b[new]
        yield a, b


def _candidates(entries: DataFrame, cosine: float) -> DataFrame:
    """Pairs (a, b) of ids, a below b, that share a cell and aren't ruled out, each once. A cell of more than ``BLOCK`` vectors is dealt into
    blocks, and each pair of blocks is a task's work of its own."""
    crowded = materialize(entries.groupBy("cell").count().where(F.col("count") > BLOCK), "crowded-cells")
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    dealt = (entries.join(crowded, "cell", "left").withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("count", "parts", "other"))
    group = ["cell", "low", "high"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), same in groupby(rows(batches), key=lambda r: tuple(r[c] for c in group)):
            found = list(same)
            if len(found) < 2:
                continue
            ids, part = (np.array([r[c] for r in found], np.int64) for c in ("id", "part"))
            for a, b in likely_pairs(found, cosine):
                if low != high:
                    apart = part[a] != part[b]
                    a, b = a[apart], b[apart]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], ["a", "b"])

    return dealt.repartition(*group).sortWithinPartitions(*group, "id").mapInArrow(compare, "a long, b long")


@F.arrow_udf(DoubleType())
def _cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        a, b = np.array(a, float), np.array(b, float)
        a, b = a / np.abs(a).max(), b / np.abs(b).max()
        found.append(a @ b / np.sqrt((a @ a) * (b @ b)))
    return pa.array(found, pa.float64())


def near_duplicates(rows: DataFrame, key: str, vector: str, cosine: float = 0.95) -> DataFrame:
    """For each vector its ``key``, n_links (other vectors with at least this ``cosine``) and component_id (the smallest key that links reach).

    Equal vectors are compared once and counted. Null and zero vectors and those with null or non-finite components link with
    nothing, nor do vectors of different length. Keys should be unique. An empty table gives no rows.
    """
    bound_batches(rows.sparkSession)
    usable = rows.select(F.col(key).alias("id"), F.when(_usable(F.col(vector)), F.col(vector)).alias("vector"))
    groups = materialize(usable.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    signs, tables = bands(groups.count(), cosine)
    pairs = _candidates(_entries(groups, signs, tables), cosine)
    left, right = (groups.select(*[F.col(c).alias(f"{side}_{c}") for c in groups.columns]) for side in "ab")
    exact = pairs.join(left, F.col("a") == F.col("a_id")).join(right, F.col("b") == F.col("b_id"))
    links = materialize(exact.where(_cosine("a_vector", "b_vector") >= cosine).select("a", "b", "a_copies", "b_copies"), "vector-links")
    counts = (links.select(F.col("a").alias("id"), F.col("b_copies").alias("n")).union(links.select("b", "a_copies"))
              .groupBy("id").agg(F.sum("n").alias("n")))
    found = (groups.join(counts, "id", "left").join(connected_components(links), F.col("id") == F.col("node"), "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return usable.join(found, "vector", "left").select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                                       F.coalesce("component_id", "id").alias("component_id"))
