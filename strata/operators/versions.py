"""Version handling: newest row per key, and end dates of version histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import with_next_row


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep one row per non-null ``key``: the greatest by ``order``.

    ``order`` lists columns compared left to right, descending with nulls
    last (a null never beats a value). List every non-key column to make the
    choice total; identical rows then tie harmlessly.

    This is an aggregate (``max`` of a struct), not a window: partial
    aggregation keeps one candidate per key per task before the shuffle, so
    a key holding a large share of the rows never lands whole in one task,
    and the result does not depend on row arrival order.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]) \
        .select(*df.columns)


def derive_end_dates(df: DataFrame, group: Column, start: str, order: Sequence[str],
                     end: str = "end_date") -> DataFrame:
    """Add ``end``: the next version's start minus one day, null for the last.

    Versions are grouped by the ``group`` expression (nulls form one group)
    and ordered by ``start`` then ``order`` (ascending, nulls first). Tied
    starts therefore give an end before the start, as the feed intends.
    """
    nxt = with_next_row(df, group, [F.col(start), *[F.col(c) for c in order]], [start])
    return nxt.withColumn(end, F.date_sub(F.col(f"next_{start}"), 1)).drop(f"next_{start}")
