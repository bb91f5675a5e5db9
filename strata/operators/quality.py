"""Generic data-quality operators: each returns the offending rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.rules import leading_spaces, norm


def count_by_key(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Groups of ``keys`` with more than one row or a null key, with their size.

    Nulls form one group. Partial aggregation runs before the shuffle, so a
    hot key costs one row per task.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    return counted.where((F.col(count_col) > 1) | any_null)


def rows_where(df: DataFrame, condition: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows for which ``condition`` is true (unknown counts as false)."""
    out = df.where(F.coalesce(condition, F.lit(False)))
    return out.select(*columns) if columns else out


def leading_space_rows(df: DataFrame, columns: Sequence[str], output: Sequence[str] | None = None,
                       sides: str = "leading") -> DataFrame:
    """Rows where any of ``columns`` starts with a space.

    With ``sides="both"`` a trailing space counts too. Null values never do.
    """
    cond = None
    for c in columns:
        test = leading_spaces(c) if sides == "leading" else (F.col(c) != F.trim(F.col(c)))
        cond = test if cond is None else cond | test
    return rows_where(df, cond, output)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``, compared exactly."""
    return df.select(*columns).distinct()


def distinct_normalised(df: DataFrame, column: str, sort: bool = False) -> DataFrame:
    """One row per value group, values grouped ignoring case and trailing
    spaces (null its own group), showing the group's smallest original value
    by code point; optionally sorted by the grouping form, nulls first."""
    grouped = df.groupBy(norm(column).alias("_form")).agg(F.min(column).alias(column))
    if sort:
        grouped = grouped.orderBy(F.col("_form").asc_nulls_first())
    return grouped.select(column)
