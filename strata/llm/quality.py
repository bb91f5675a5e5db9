"""A text quality classifier: logistic regression on hashed words and word pairs.

Its weights are learned by follow-the-regularised-leader updates, one document after another, from a
bounded sample of labelled documents in a single task. A text's score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.chunks import bound_batches

#: Weights are found by this many bits of a feature's hash.
BITS = 20
#: Labelled documents to learn from, at most. They are few enough for one task.
SAMPLE = 10_000
#: Words, and runs of signs between them.
_TOKENS = re.compile(rb"[0-9a-z_\x80-\xff]+|[^\s0-9a-z_\x80-\xff]+")
_MIX = np.uint32(0x9E3779B1)
#: Stands for every pair of a word and the same word again, so that repetition is learned once for all words.
_AGAIN = np.uint32(0x5BD1E995)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text's words and word pairs among the weights, and their shares, scaled to length one.
    Place 0 is the constant term, which is all that an empty text has."""
    words = np.fromiter(map(crc32, _TOKENS.findall((text or "").encode().lower())), np.uint32)
    pairs = np.where(words[:-1] == words[1:], _AGAIN, words[:-1] * _MIX ^ words[1:])
    hashed = np.concatenate([words, pairs]) * _MIX >> np.uint32(32 - BITS)
    places, counts = np.unique(hashed[hashed > 0], return_counts=True)
    shares = counts / max(1.0, np.sqrt(np.square(counts, dtype=float).sum()))
    return np.append(places, np.uint32(0)), np.append(shares, 1.0).astype(np.float32)


class Learner:
    """Follow-the-regularised-leader updates with a rate of its own for each weight."""

    def __init__(self, rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.05, l2: float = 0.05):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.lead, self.squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        lead = self.lead[places]
        shrunk = np.sign(lead) * np.maximum(np.abs(lead) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.squares[places])) / self.rate + self.l2)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weights, squares = self.weights(places), self.squares[places]
        slope = (1 / (1 + np.exp(-weights @ values)) - label) * values
        self.squares[places] = squares + slope ** 2
        self.lead[places] += slope - (np.sqrt(self.squares[places]) - np.sqrt(squares)) / self.rate * weights


def fit(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int = SAMPLE, passes: int = 3) -> np.ndarray:
    """Weights learned from up to ``sample`` labelled documents, chosen by a hash of their keys.

    ``labels`` has ``key`` and ``label`` (0 or 1; rows with null in either don't count). Without labelled
    documents all weights are zero, and every score is one half.
    """
    bound_batches(docs.sparkSession)
    chosen = (labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    labelled = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")  # at most ``sample`` rows

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(*features(t.as_py()), y) for b in batches for t, y in zip(b["text"], b["label"].to_pylist(), strict=True)]
        learner = Learner()
        for order in range(passes):
            for row in np.random.default_rng(order).permutation(len(rows)):
                learner.learn(*rows[row])
        weights = learner.weights()
        places = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(weights[places])], ["place", "weight"])

    one_task = labelled.repartition(1).sortWithinPartitions("id", "label").select("text", "label")
    learned = one_task.mapInArrow(learn, "place int, weight double").toPandas()
    weights = np.zeros(1 << BITS)
    weights[learned["place"]] = learned["weight"]
    return weights


def score(df: DataFrame, text: Column, weights: np.ndarray) -> Column:
    """How likely ``text`` has label 1, from 0 to 1. A null text counts as empty."""
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # 2**BITS numbers

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            sums = [float(known[places] @ values) for places, values in (features(t.as_py()) for t in texts)]
            yield pa.array(1 / (1 + np.exp(-np.array(sums, float))), pa.float64())

    return scores(text)
