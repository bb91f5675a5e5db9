"""Clusters and hard negatives against plain versions that compare everything, on rows that the tests make up."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import centroids, hard_negatives, queries
from strata.llm.whole_numbers import whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cluster int, distance long, size int, anchor string"


def _rows(count: int, size: int = 64) -> list[tuple]:
    """Vectors around a few directions, with copies, ties, and some that can't be used."""
    rng = np.random.default_rng(5)
    base = rng.standard_normal((9, size))
    vectors = [(base[i % 9] + rng.standard_normal(size) * 0.7) / size ** 0.5 for i in range(count)]
    vectors[100:130] = [vectors[100]] * 30
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0], [0.0] * size]
    rows = [(i, v.tolist(), int(i % 9 if i % 4 else i % 5)) for i, v in enumerate(vectors)]
    rows += [(count + i, v, 1) for i, v in enumerate(odd)] + [(count + 50, vectors[0].tolist(), None)]
    return [(*r, "x", 1, 2, 3, "y") for r in rows]


def _usable(rows: list[tuple], size: int = 64) -> dict[int, np.ndarray]:
    found = {}
    for r in rows:
        if r[1] is not None and len(r[1]) == size and None not in r[1] and np.isfinite(r[1]).all():
            found[r[0]] = np.floor(np.array(r[1], np.float32).astype(float) * 256).astype(np.int64)
    return found


@pytest.fixture()
def folder(spark, tmp_dir):
    rows = _rows(620)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/embeddings.parquet")
    return tmp_dir, rows


def test_clusters_against_full_distances(spark, folder):
    path, rows = folder
    vectors = _usable(rows)
    x = np.stack(list(vectors.values()))
    start = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]
    c = np.stack([vectors[i] for i in start])
    for _ in range(5):
        near = ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
        c = np.stack([x[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c[k] for k in range(40)])
    gaps = ((x[:, None] - c) ** 2).sum(axis=2)
    near, least = gaps.argmin(axis=1), gaps.min(axis=1)
    sha = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in c.tolist()]
    expected = {i: (k, d, least[near == k].sum(), least.sum(), sha[k]) for i, k, d in zip(vectors, near, least, strict=True)}
    assert {r.vec_id: tuple(r)[1:] for r in queries.vector_clusters(spark, path).collect()} == expected


def test_clusters_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (2, [3, 4]), (None, [9, 9]), (3, None), (4, [1])], "id long, vector array<int>")
    start = np.array([[0, 0], [50, 50], [5, 5]])  # nothing is near the second, which stays
    found, ends = centroids.cluster(df, "id", "vector", start, 2)
    assert sorted(((r.id or 0), r.cluster, r.distance) for r in found.collect()) == [(0, 2, 32), (1, 0, 0), (2, 2, 5), (2, 2, 5)]
    assert ends.tolist() == [[1, 2], [50, 50], [5, 5]]
    assert centroids.cluster(df.where("false"), "id", "vector", start, 2)[0].count() == 0
    assert centroids.cluster(df, "id", "vector", start[:0], 1)[0].count() == 0


def _negatives(vectors: dict[int, np.ndarray], labels: dict[int, int]) -> set[tuple]:
    found = set()
    for a in (i for i in vectors if i % 100 == 0):
        scores = {i: int(v @ vectors[a]) for i, v in vectors.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(fits[:5], 1)}
    return found


def test_negatives_against_all_scores(spark, folder, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST", 100)  # several blocks
    path, rows = folder
    labels = {r[0]: (r[2] + 1) % 10 if r[0] % 7 == 0 else r[2] for r in rows if r[2] is not None}
    vectors = {i: v for i, v in _usable(rows).items() if i in labels}
    expected = _negatives(vectors, labels)
    found = [tuple(r) for r in queries.mined_negatives(spark, path).collect()]
    assert len(expected) > 100 and len(found) == len(expected) and set(found) == expected


def test_search_ends_early_on_skewed_components():
    rng = np.random.default_rng(1)
    vectors = np.sort(rng.pareto(1, (5000, 4)) * 100, axis=0)[::-1].astype(np.int64)
    lists, read = hard_negatives.SortedLists(vectors), 0
    for new, scores, bound in lists.scores(np.array([3, 0, 1, 2])):
        read += len(new)
        if bound < np.sort(scores)[-5]:
            break
    assert read < 100


def test_negatives_of_odd_tables(spark):
    df = spark.createDataFrame([(100, 1, [1.0, 0.0]), (100, 1, [1.0, 0.0]), (1, 1, [0.5, 0.5]), (2, 2, [0.5, 0.1]), (3, 2, [0.25, 0.0]), (None, 2, [0.5, 0.5]),
                                (200, 3, [1.0]), (4, 1, [1.0]), (300, 4, [0.0, 0.0]), (5, 4, [-1.0, 0.0])], "k long, label int, v array<double>").withColumn("vector", whole_numbers(F.col("v")))
    found = hard_negatives.hard_negatives(df, "k", "label", "vector", F.col("k") % 100 == 0)
    assert {tuple(r)[:4] for r in found.collect()} == {(100, 1, 1, 2), (300, 5, 1, 1), (300, 5, 2, 2), (300, 5, 3, 3), (300, 5, 4, 100)}
    assert hard_negatives.hard_negatives(df.where("false"), "k", "label", "vector", F.lit(True)).count() == 0
