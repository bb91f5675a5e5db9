"""Removing long passages that occur more than once, to the byte.

A window of ``length`` bytes that also starts anywhere else, in another document or the same one, is
repeated, and every byte that a repeated window covers is removed.

Windows are brought together by the 64-byte gram with the smallest hash in each, which equal windows
share. Windows in a row with the same gram form a segment. A segment whose gram occurs once is unique, one
whose whole content comes back is repeated throughout; both are settled by counting. What is left are the
segments at the edges of repeated passages. Their windows are dealt into classes by the place of the gram; those of a
class have a long core in common. Segments with the same core meet in one task, where a suffix array of
what stands around the core puts equal windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.chunks import bound_batches
from strata.llm.suffixes import suffix_order
from strata.operators.materialize import materialize

_GRAM = 64
#: Classes of windows in a segment.
_CLASSES = 4
#: Stands for the core in what surrounds it; no UTF-8 text has this byte, nor the one between two texts.
_CORE, _BETWEEN = b"\xff", b"\xfe"
#: Segments around one core that a task sorts; the windows of more are counted by Spark.
CROWD = 50_000
_STEP = 0x9E3779B97F4A7C15
#: A gram's place takes the lower bits of its rank, its hash the others.
_PLACE_BITS = np.uint64(31)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and powers of a factor and of its inverse, modulo 2**64."""
    values = np.random.default_rng(64).integers(1, 2**63, 256, dtype=np.uint64)
    up, down = (np.full(size, f, np.uint64) for f in (_STEP, pow(_STEP, -1, 2**64)))
    up[0] = down[0] = 1
    return values, up.cumprod(dtype=np.uint64), down.cumprod(dtype=np.uint64)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the segments (start << 32 | gram's place in it << 16 | bytes), hashes of their grams and of their contents."""
    size = len(text)
    values, up, down = _powers(1 << max(16, size.bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values[np.frombuffer(text, np.uint8)] * up[:size], dtype=np.uint64, out=sums[1:])

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (sums[end] - sums[start]) * down[start]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))

    starts = np.arange(size - _GRAM + 1)
    grams = hashed(starts, starts + _GRAM)
    first = _smallest(grams >> _PLACE_BITS << _PLACE_BITS | starts.astype(np.uint64), length - _GRAM + 1)
    start = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
    end = np.append(start[1:], len(first)) - 1 + length
    chosen = (first[start] & np.uint64((1 << 31) - 1)).astype(np.int64)
    return start << 32 | chosen - start << 16 | end - start, grams[chosen].view(np.int64), hashed(start, end).view(np.int64)


def _find_segments(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans, grams, contents = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for key, value in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                text = (value.as_py() or "").encode()
                if len(text) >= length:
                    for into, found in zip((spans, grams, contents), _segments(text, length), strict=True):
                        into.append(found)
                    ids.append(np.full(len(spans[-1]), key))
            if ids:
                columns = [np.concatenate(c) for c in (ids, spans, grams, contents)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "span", "gram", "content"])

    return docs.mapInArrow(find, "id long, span long, gram long, content long")


def _surroundings(text: bytes, span: int, length: int) -> Iterator[tuple[int, int, bytes]]:
    """For each class of a segment's windows: a hash of their core, the start of the first window, and the bytes around the core."""
    first, last = span >> 32, (span >> 32) + (span & 0xFFFF) - length
    gram, width = first + (span >> 16 & 0xFFFF), -(-(length - _GRAM + 1) // _CLASSES)
    for number in range(_CLASSES):
        core = gram - number * width  # the last start of the class, from where on all its windows are alike
        start, end = max(first, core - width + 1), min(last, core)
        if start <= end:
            behind = core - width + 1 + length
            key = xxh64_intdigest(text[core:behind], number)
            yield key - (1 << 63), start, text[start:core] + _CORE + text[behind:end + length]


def repeated_windows(texts: list[bytes], length: int) -> list[list[int]]:
    """For each text, the starts of its windows that occur more than once in all of them."""
    joined = _BETWEEN.join(texts)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    inside = bytearray(len(joined))
    for at, text in zip(starts, texts):
        inside[at:at + len(text) - length + 1] = b"\1" * (len(text) - length + 1)
    repeated, last, known = [], -1, b""
    for at in suffix_order(joined):
        if inside[at]:
            window = joined[at:at + length]
            if window == known:
                repeated += [last, at]
            last, known = at, window
    found: list[list[int]] = [[] for _ in texts]
    places = np.unique(np.array(repeated, np.int64))
    owners = np.searchsorted(starts, places, "right") - 1
    for owner, place in zip(owners.tolist(), (places - starts[owners]).tolist(), strict=True):
        found[owner].append(place)
    return found


def _compare_edges(edges: DataFrame, length: int) -> DataFrame:
    """Spans of the repeated windows in ``edges``, which have id, core, start, alone and text."""
    width = -(-(length - _GRAM + 1) // _CLASSES)  # a window's bytes around the core, which itself counts as one

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, spans = [], []
        for _, same in groupby(rows(batches), key=lambda row: row["core"]):
            group = list(same)
            if len(group) > 1:
                for row, windows in zip(group, repeated_windows([row["text"] for row in group], width), strict=True):
                    if row["alone"] and windows:
                        found = np.array(windows)
                        breaks = np.flatnonzero(np.diff(found) > 1)
                        first, last = found[np.append(0, breaks + 1)], found[np.append(breaks, len(found) - 1)]
                        spans += (first + row["start"] << 32 | last - first + length).tolist()
                        ids += [row["id"]] * len(first)
            if len(ids) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, pa.int64())], ["id", "span"])
                ids, spans = [], []
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, pa.int64())], ["id", "span"])

    crowded = materialize(edges.groupBy("core").count().where(F.col("count") > CROWD).select("core"), "crowded-cores")
    sorted_ = (edges.join(crowded, "core", "left_anti").repartition("core").sortWithinPartitions("core", "id", "start")
               .mapInArrow(compare, "id long, span long"))
    windows = (edges.join(crowded, "core", "left_semi")
               .select("*", F.posexplode(F.transform(F.sequence(F.lit(1), F.octet_length("text") - width + 1), lambda at: F.substring("text", at, width))).alias("at", "window")))
    often = windows.groupBy("core", "window").count().where("count > 1").select("core", "window")
    counted = (windows.where("alone").join(often, ["core", "window"], "left_semi")
               .select("id", F.shiftleft(F.col("start").cast("long") + F.col("at"), 32).bitwiseOR(F.lit(length)).alias("span")))
    return sorted_.union(counted)


def _cut(text: bytes, spans: list[int], characters: bool) -> tuple[bytes, int, int]:
    """What is left of ``text``, the bytes removed and the number of runs removed."""
    kept, removed, runs, at = [], 0, 0, 0
    merged: list[list[int]] = []
    for span in sorted(spans):
        start, end = span >> 32, (span >> 32) + (span & 0xFFFF)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    for start, end in merged:
        if characters:  # one that is removed in part stays whole
            while start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while end < len(text) and text[end] & 0xC0 == 0x80:
                end -= 1
        kept.append(text[at:start])
        removed, runs, at = removed + end - start, runs + 1, end
    return b"".join([*kept, text[at:]]), removed, runs


def without_repeats(docs: DataFrame, key: str, text: str, length: int = 200, characters: bool = False, into: str = "unique") -> DataFrame:
    """Add ``into``: kept (the bytes of ``text`` that no repeated window covers), n_removed (bytes) and n_spans (runs removed).

    All copies of a repeated passage go, judged on the texts as they are given. ``characters`` keeps
    characters whole that would be cut in two, so that ``kept`` is valid UTF-8. Null and empty texts have nothing to
    keep; texts shorter than ``length`` stay as they are. Rows may repeat and keys may be null.
    """
    bound_batches(docs.sparkSession)
    # Rows equal in key and text lose the same bytes, so they may share an id.
    known = docs.withColumn("_strata_id", F.xxhash64(F.col(key), F.col(text)))
    texts = known.select(F.col("_strata_id").alias("id"), F.col(text).alias("text"))
    segments = _find_segments(texts, length)
    # Written first, so that the join below has a plain shuffle on both sides and Spark can split a very common gram.
    grams = materialize(segments.groupBy("gram").agg(F.count("*").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
                        .where("times > 1").select("gram", F.expr("low = high").alias("alike")), "shared-grams")
    shared = materialize(segments.join(grams, "gram"), "shared-segments")
    contents = materialize(shared.where("not alike").groupBy("gram", "content")
                           .agg(F.count("*").alias("times"), F.min(F.struct("id", "span")).alias("one")), "segment-contents")
    whole = shared.where("alike").select("id", "span").union(
        shared.where("not alike").join(contents.where("times > 1"), ["gram", "content"], "left_semi").select("id", "span"))

    @F.arrow_udf("array<struct<core:long,start:int,alone:boolean,text:binary>>")
    def surroundings(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for value, segments in zip(texts, wanted.to_pylist(), strict=True):
            data = value.as_py().encode()
            found.append([{"core": core, "start": start, "alone": s["alone"], "text": around}
                          for s in segments for core, start, around in _surroundings(data, s["span"], length)])
        return pa.array(found, pa.list_(pa.struct([("core", pa.int64()), ("start", pa.int32()), ("alone", pa.bool_()), ("text", pa.binary())])))

    wanted = (contents.select("one.id", F.struct("one.span", F.expr("times = 1").alias("alone")).alias("edge"))
              .groupBy("id").agg(F.collect_list("edge").alias("edges")))  # no more than the document has
    edges = materialize(texts.join(wanted, "id").select("id", F.explode(surroundings("text", "edges")).alias("e")).select("id", "e.*"), "passage-edges")
    spans = whole.union(_compare_edges(edges, length)).groupBy("id").agg(F.collect_list("span").alias("_strata_spans"))

    @F.arrow_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def cut_out(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = [_cut((t.as_py() or "").encode(), spans or [], characters) for t, spans in zip(texts, removed.to_pylist(), strict=True)]
        kept, n_removed, n_spans = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())],
                                          ["kept", "n_removed", "n_spans"])

    return (known.join(spans.withColumnRenamed("id", "_strata_id"), "_strata_id", "left")
            .withColumn(into, cut_out(F.col(text), F.col("_strata_spans"))).drop("_strata_id", "_strata_spans"))
