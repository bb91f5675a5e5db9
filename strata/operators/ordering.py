"""Order-dependent operators that never put a whole table in one task.

A window without ``partitionBy`` (for example ``row_number().over(
Window.orderBy(k))``) is planned as ``Exchange SinglePartition``: the whole
table in one task. A window partitioned by a business key puts a hot key
(or the null key) whole in one task. The operators here avoid both:

1. ``globally_sorted`` sorts with a range-partitioned ``orderBy`` (the
   sampled bounds cover the whole sort key, so a hot leading value is still
   split across tasks), tags each row with its partition and position in
   that partition, and writes the result to the shared checkpoint folder,
   so that every later pass sees the same order and the same tags.
2. Later passes work per partition (bounded by the range partitioner) and
   stitch partitions together with tables that have one row per partition,
   which are broadcast because their size is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.materialize import materialize

PID = "_part"
POS = "_pos"
_MID = "_mid"
_ID_BITS = 33  # monotonically_increasing_id = partition index << 33 | record index


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def globally_sorted(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` by ``order`` and add ``_part`` and ``_pos`` (0-based).

    The result is written to the session's shared checkpoint folder: the
    tags are fixed once, survive executor loss and cut the lineage, and
    later passes read only the columns they use.

    A row id is the last sort key, so that many identical rows (equal in
    every sort key) can still be split across tasks; identical rows are
    interchangeable, so their order among themselves changes no result.
    """
    tie = "_tie"
    tagged = (df.withColumn(tie, F.monotonically_increasing_id())
              .orderBy(*[_sort_key(c) for c in order], F.col(tie))
              .drop(tie)
              .withColumn(_MID, F.monotonically_increasing_id()))
    tagged = materialize(tagged, "sorted")
    return (tagged
            .withColumn(PID, F.shiftrightunsigned(F.col(_MID), _ID_BITS).cast("int"))
            .withColumn(POS, F.col(_MID).bitwiseAND(F.lit((1 << _ID_BITS) - 1)))
            .drop(_MID))


def _partition_offsets(tagged: DataFrame) -> DataFrame:
    """(partition, rows before it): one row per non-empty partition."""
    counts = tagged.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a single-task window over this table is bounded.
    return counts.select(PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "row_number") -> DataFrame:
    """Add ``name``: 1..N in ``order`` (a bigint), like a global ``row_number``.

    ``order`` should be total (list every column as a tie-breaker) so the
    numbering is reproducible.
    """
    tagged = globally_sorted(df, order)
    offsets = F.broadcast(_partition_offsets(tagged))
    return (tagged.join(offsets, PID)
            .withColumn(name, (F.col("_offset") + F.col(POS) + 1).cast("long"))
            .drop(PID, POS, "_offset"))


def row_count_groups(position: Column | str, total: Column | str, groups: int) -> Column:
    """Group number 1..``groups`` of the 1-based ``position`` among ``total``
    rows cut into consecutive groups whose sizes differ by at most one,
    larger groups first (the rule of SQL ``ntile``)."""
    pos = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    small = F.floor(n / groups)
    extra = n - small * groups
    head = extra * (small + 1)
    return (F.when(pos <= head, F.floor((pos - 1) / (small + 1)) + 1)
            .otherwise(extra + F.floor((pos - head - 1) / small) + 1)).cast("int")


def with_next_row(df: DataFrame, group: Column, order: Sequence[Column | str],
                  columns: Sequence[str]) -> DataFrame:
    """Add ``next_<c>`` for each of ``columns``: the value in the next row of
    the same group in ``order`` (null for a group's last row).

    Groups are values of the ``group`` expression, nulls forming one group.
    Equivalent to ``lead(c).over(Window.partitionBy(group).orderBy(order))``
    but a hot group is spread over many tasks.
    """
    g = "_group"
    tagged = globally_sorted(df.withColumn(g, group), [F.col(g).asc_nulls_first(), *order])
    in_part = Window.partitionBy(PID).orderBy(POS)
    heads = tagged.where(F.col(POS) == 0).select(
        PID, F.col(g).alias("_head_group"), *[F.col(c).alias(f"_head_{c}") for c in columns])
    # Next non-empty partition's first row, per partition (bounded table).
    by_part = Window.orderBy(PID)
    boundary = heads.select(
        PID, F.lead("_head_group").over(by_part).alias("_bgroup"),
        F.lead(PID).over(by_part).alias("_bpart"),
        *[F.lead(f"_head_{c}").over(by_part).alias(f"_b_{c}") for c in columns])
    out = tagged.select(
        "*", F.lead(POS).over(in_part).alias("_next_pos"),
        F.lead(g).over(in_part).alias("_next_group"),
        *[F.lead(c).over(in_part).alias(f"_lead_{c}") for c in columns])
    out = out.join(F.broadcast(boundary), PID, "left")
    last = F.col("_next_pos").isNull()
    next_group = F.when(last, F.col("_bgroup")).otherwise(F.col("_next_group"))
    has_next = (~last | F.col("_bpart").isNotNull()) & next_group.eqNullSafe(F.col(g))
    for c in columns:
        value = F.when(last, F.col(f"_b_{c}")).otherwise(F.col(f"_lead_{c}"))
        out = out.withColumn(f"next_{c}", F.when(has_next, value))
    return out.select(*df.columns, *[f"next_{c}" for c in columns])


def running_max_before(df: DataFrame, group: Column, order: Sequence[Column | str],
                       value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` among earlier rows of the
    same group in ``order`` (null for none), i.e. ``max(value)`` over
    ``partitionBy(group).orderBy(order)`` with frame ``(unbounded, -1)``.

    Rows are globally sorted; each partition computes its own running max,
    and the carry-in from earlier partitions is needed only for the group a
    partition starts with, so the carry table has one row per partition.
    """
    g = "_group"
    tagged = globally_sorted(df.withColumn(g, group), [F.col(g).asc_nulls_first(), *order])
    frame = Window.partitionBy(PID, g).orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local_max", F.max(value).over(frame))
    heads = F.broadcast(tagged.where(F.col(POS) == 0).select(PID, F.col(g).alias("_head_group")))
    # Rows of groups that start some partition. A group spans consecutive
    # partitions, so their per-partition maxima number at most two per partition.
    head_groups = F.broadcast(heads.select("_head_group").distinct())
    spans = tagged.join(head_groups, tagged[g].eqNullSafe(head_groups["_head_group"]), "left_semi")
    part_max = spans.groupBy(PID, g).agg(F.max(value).alias("_part_max"))
    earlier = Window.partitionBy(g).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = (part_max.withColumn("_carry", F.max("_part_max").over(earlier))
             .join(heads, [PID], "inner")
             .where(F.col(g).eqNullSafe(F.col("_head_group")))
             .select(PID, F.col(g).alias("_carry_group"), "_carry"))
    out = local.join(F.broadcast(carry),
                     (local[PID] == carry[PID]) & local[g].eqNullSafe(carry["_carry_group"]), "left")
    return out.select(*[local[c] for c in df.columns],
                      F.greatest(F.col("_local_max"), F.col("_carry")).alias(name))
