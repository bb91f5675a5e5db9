"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their shingles differ in few of them.
To find close fingerprints without comparing all, each is mapped to the number of ones in
each of its 16 four-bit segments. The sum of the differences of these counts (their Manhattan
distance) is never more than the number of differing bits, so close fingerprints are close as count vectors
too. Every fingerprint is entered in a grid at its own counts and at those one step away; two
that are at most two steps apart meet in a cell, where their bits are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.chunks import bound_batches
from strata.llm.components import connected_components
from strata.operators.materialize import materialize

_SEED = 42


def _fingerprint(text: str, words_each: int) -> int:
    words = text.encode().lower().split()  # of bytes: only A-Z are lower-cased, only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each)), strict=False)) if len(words) > words_each else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(df: DataFrame, text: Column, words: int = 3) -> Column:
    """SimHash of ``text`` over shingles of ``words`` words, as a signed 64-bit integer.

    A text of fewer words is one shingle; one without words, or null, has fingerprint zero.
    """
    bound_batches(df.sparkSession)

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((_fingerprint(t.as_py() or "", words) for t in texts), pa.int64())

    return simhash(text)


def _segment_counts(bits: Column) -> Column:
    """The ones in each four-bit segment, in the same four bits."""
    pairs, fours = F.lit(0x5555555555555555), F.lit(0x3333333333333333)
    low, high = bits.bitwiseAND(pairs), F.shiftrightunsigned(bits, 1).bitwiseAND(pairs)
    two = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    return two.bitwiseAND(fours) + F.shiftrightunsigned(two, 2).bitwiseAND(fours)


def _cells(counts: Column) -> Column:
    """The count vector itself and all valid ones that differ from it by one in one segment."""
    cells = [counts]
    for unit in (1 << shift for shift in range(0, 64, 4)):
        segment = counts.bitwiseAND(F.lit(7 * unit))
        cells += [F.when(segment < 4 * unit, counts + unit), F.when(segment > 0, counts - unit)]
    return F.array_compact(F.array(*cells))


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``distance`` bits, for ``prints`` with
    columns id and bits, one row for each fingerprint.

    A pair may come twice. A fingerprint has at most 2,080 others within two bits, so the pairs
    grow with the rows even where very many fingerprints lie close together.
    """
    if not 0 <= distance <= 2:
        raise ValueError("the grid finds distances up to 2")
    counts = prints.select("id", "bits", _segment_counts(F.col("bits")).alias("counts"))
    entered = counts.select("id", "bits", "counts", F.explode(_cells(F.col("counts"))).alias("cell"))
    a, b = entered.alias("a"), entered.alias("b")
    near = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= distance
    # Equal count vectors share all their cells: only the first of them counts.
    once = (F.col("a.counts") != F.col("b.counts")) | (F.col("a.cell") == F.col("a.counts"))
    # Merged, never broadcast: the grid has up to 33 rows for each fingerprint, while the planner only sees the size of the stored fingerprints.
    return (a.join(b.hint("merge"), (F.col("a.cell") == F.col("b.cell")) & (F.col("a.bits") < F.col("b.bits")) & near & once)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))


def _components(prints: DataFrame, distance: int) -> DataFrame:
    """(bits, component_id) for each fingerprint in ``prints`` (columns id and bits), by the smallest id that links reach."""
    groups = materialize(prints.groupBy("bits").agg(F.min("id").alias("id")), "fingerprint-groups")
    components = connected_components(close_pairs(groups, distance))
    return groups.join(components.hint("merge"), groups["id"] == components["node"], "left").select("bits", F.coalesce("component", "id").alias("component_id"))


def near_duplicates(docs: DataFrame, key: str, text: str, words: int = 3, distance: int = 2) -> DataFrame:
    """For each document its ``key``, its fingerprint (16 hexadecimal digits) and component_id: the smallest
    key among the documents that links of at most ``distance`` differing bits reach.

    Equal fingerprints are one node of the search, so copies cost nothing more. Documents without words share
    fingerprint zero and are linked like any others. Rows with a repeated key each keep their own fingerprint;
    an empty table gives no rows.
    """
    prints = materialize(docs.select(F.col(key).alias("id"), fingerprint(docs, F.col(text), words).alias("bits")), "fingerprints")
    return (prints.join(_components(prints, distance).hint("merge"), "bits")
            .select(F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def first_of_each(docs: DataFrame, key: str, text: str, words: int = 3, distance: int = 2) -> DataFrame:
    """Exactly one row of each group of near-duplicates: that with the smallest key.

    A null key comes after all others. Of several rows with the smallest key, such as one delivered twice, any one stays.
    """
    # Written with the texts, since a row's id may differ the next time that the input is read.
    known = materialize(docs.withColumn("_strata_row", F.monotonically_increasing_id())
                        .withColumn("_strata_bits", fingerprint(docs, F.col(text), words)), "fingerprinted-documents")
    rows = known.select(F.col("_strata_row").alias("id"), F.col("_strata_bits").alias("bits"), F.col(key).alias("key"))
    order = F.struct(F.col("key").isNull().alias("last"), "key", "id")
    kept = (rows.groupBy("bits").agg(F.min(order).alias("first")).join(_components(rows, distance).hint("merge"), "bits")
            .groupBy("component_id").agg(F.min("first").alias("first")).select(F.col("first.id").alias("_strata_row")))
    return known.join(kept.hint("merge"), "_strata_row", "left_semi").drop("_strata_row", "_strata_bits")
