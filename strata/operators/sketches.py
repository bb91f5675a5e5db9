"""Approximate aggregates with stated error bounds, all Spark built-ins.

Distinct counts use the DataSketches HyperLogLog sketch
(``hll_sketch_agg``): with ``lg_k`` 14 its relative standard error is about
1.04 / 2^7 = 0.8%, and small cardinalities are counted exactly. Its buffer
is one binary object per group, which keeps the aggregation compact (the
register array of ``approx_count_distinct`` at the same accuracy becomes
thousands of buffer fields). ``percentile_approx`` is a Greenwald-Khanna
style summary whose rank error is at most 1/``accuracy``. All are
mergeable partial aggregates, so they add no shuffle beyond the grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DateType, IntegerType, LongType, StringType,
                               TimestampType)

# log2 of the sketch's register count: about 0.8% relative standard error.
SKETCH_LG_K = 14
# Rank error of at most 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000


def _sketch_input(c: Column, dtype) -> Column:
    """The sketch takes int, bigint, string or binary values."""
    if isinstance(dtype, (IntegerType, LongType, StringType, BinaryType)):
        return c
    if isinstance(dtype, DateType):
        return F.unix_date(c)
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    return c.cast("string")


def approx_distinct(column: str, dtype=None, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``column``."""
    value = _sketch_input(F.col(column), dtype) if dtype is not None else F.col(column)
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_percentiles(column: str, quantiles: list[float],
                       accuracy: int = PERCENTILE_ACCURACY) -> F.Column:
    return F.percentile_approx(column, quantiles, accuracy)


def column_profile(df: DataFrame, table_name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One row per column: rows, nulls and estimated distinct non-null values,
    computed in a single aggregation over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = field.name
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
        aggs.append(approx_distinct(c, field.dataType, lg_k).alias(f"_d_{c}"))
    wide = df.agg(*aggs)
    entries = ", ".join(f"'{c}', `_n_{c}`, CAST(`_d_{c}` AS DOUBLE)" for c in df.columns)
    return wide.selectExpr(
        f"'{table_name}' AS table_name", "_rows AS row_count",
        f"stack({len(df.columns)}, {entries}) AS (column_name, null_count, approx_distinct)"
    ).select("table_name", "column_name", "row_count", "null_count", "approx_distinct")
