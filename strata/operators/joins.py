"""Lookup joins on text keys compared ignoring case and trailing spaces, and membership in a set of keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import norm


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "left", text: bool = True) -> DataFrame:
    """Join ``right`` onto ``left`` where the keys match.

    Text keys match on their normalised form (upper-cased, trailing spaces
    removed); null keys never match. Every matching right row is kept, so a
    repeated right key multiplies left rows, which is the warehouse's
    defined behaviour. The join algorithm is left to the planner: adaptive
    execution broadcasts ``right`` when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise runs a sort-merge
    join whose skewed left partitions it splits.
    """
    lk, rk = "_lk", "_rk"
    lhs = left.withColumn(lk, norm(left_key) if text else F.col(left_key))
    rhs = right.withColumn(rk, norm(right_key) if text else F.col(right_key))
    return lhs.join(rhs, lhs[lk] == rhs[rk], how).drop(lk, rk)


def rows_among(df: DataFrame, keys: DataFrame, how: str = "left_semi", values: Sequence[Column] | None = None) -> DataFrame:
    """Rows of ``df`` whose ``values`` form a row of ``keys`` (or, with ``left_anti``, don't); null equals null.

    ``values`` are the columns of the same names where not given. A small ``keys`` is broadcast by
    its measured size, so ``df`` needn't be moved.
    """
    values = [F.col(c) for c in keys.columns] if values is None else values
    held, wanted = [[f"_{side}_{i}" for i in range(len(values))] for side in ("held", "wanted")]
    left = df.select("*", *[v.alias(name) for v, name in zip(values, held, strict=True)])
    same = reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(held, wanted, strict=True)])
    return left.join(keys.toDF(*wanted), same, how).drop(*held)
