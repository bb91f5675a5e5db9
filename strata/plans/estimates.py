"""Approximate reports: distinct buyers, order-value quantiles, column
profiles and heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.functions.rules import norm
from strata.operators.sketches import approx_distinct, approx_percentiles, column_profile


def approx_distinct_customers_by_month(fact: DataFrame) -> DataFrame:
    """Lines and estimated distinct buying customers per month."""
    return (fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), approx_distinct("customer_key", LongType()).alias("approx_customers")))


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile order value per order year.

    ``orders`` is ``order_summary``.
    """
    q = approx_percentiles("total_sales", [0.5, 0.9, 0.99])
    return (orders.where(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
            .groupBy(F.year("order_date").alias("order_year"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("order_year", "orders", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"), F.col("_q")[2].cast("double").alias("p99")))


def approx_column_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and estimated distinct values of every raw column."""
    parts = [column_profile(df, name) for name, df in raw_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_heavy_hitter_products(raw_sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product numbers with at least ``min_share`` of all order lines.

    Line counts per normalised product number come from one grouped count
    (partial counts before the shuffle), so the shares are exact; the line
    total is a single global count.
    """
    total = raw_sales.count()
    counts = (raw_sales.select(norm("sls_prd_key").alias("product_number"))
              .where(F.col("product_number").isNotNull())
              .groupBy("product_number").agg(F.count(F.lit(1)).alias("_lines")))
    share = (F.col("_lines") / F.lit(max(total, 1))).cast("double")
    return counts.where(share >= min_share).select("product_number", share.alias("est_share"))
