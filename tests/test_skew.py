"""Exact results when one key holds a third of the rows.

The skewed copy is derived from the sf0.01 tables with Spark: a third of the
order lines are moved onto one customer, one product number and one order
number, and that product gets extra versions; the other tables are copied
unchanged. Queries whose plans group, join, number or order by those keys
must still equal their reference SQL.
"""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata import queries
from strata.plans import gold
from strata.schemas import RAW_TABLES
from strata.sources.tables import read_raw, read_table
from tests.oracle import assert_matches_reference

HOT_CUSTOMER = 100000


@pytest.fixture(scope="module")
def skewed_dir(spark, sf001):
    import tempfile
    out = tempfile.mkdtemp(prefix="strata-skewed-")
    sales = read_raw(spark, sf001, "crm_sales_details")
    hot_product = sales.groupBy("sls_prd_key").count().orderBy(F.col("count").desc(), "sls_prd_key") \
        .first()["sls_prd_key"]
    hot = (F.xxhash64("sls_ord_num", "sls_prd_key", "sls_sales") % 3) == 0
    skewed = sales.select(
        F.when(hot, F.lit("SO009999999999")).otherwise(F.col("sls_ord_num")).alias("sls_ord_num"),
        F.when(hot, F.lit(hot_product)).otherwise(F.col("sls_prd_key")).alias("sls_prd_key"),
        F.when(hot, F.lit(HOT_CUSTOMER).cast("long")).otherwise(F.col("sls_cust_id")).alias("sls_cust_id"),
        "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
    skewed.repartition(8).write.parquet(os.path.join(out, "crm_sales_details.parquet"))
    products = read_raw(spark, sf001, "crm_prd_info")
    template = products.where(F.col("prd_key").endswith(hot_product)).limit(1)
    versions = template.select(
        (F.col("prd_id") + 1000000).alias("prd_id"), "prd_key", "prd_nm", "prd_cost", "prd_line",
        F.date_add("prd_start_dt", 1).alias("prd_start_dt"), "prd_end_dt")
    products.unionByName(versions).write.parquet(os.path.join(out, "crm_prd_info.parquet"))
    for name in RAW_TABLES:
        if name not in ("crm_sales_details", "crm_prd_info"):
            read_raw(spark, sf001, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    read_table(spark, sf001, "feed_lines").write.parquet(os.path.join(out, "feed_lines.parquet"))
    return out


@pytest.mark.parametrize("name", [
    "fct_sales", "customer_behavior", "order_summary", "top_customers_per_country",
    "top_products_per_category", "late_entered_orders", "product_pair_affinity",
    "sales_fact_point_in_time", "rfm_scores", "customer_point_in_time_fact", "sales_reconciliation",
])
def test_skewed_matches_reference(spark, skewed_dir, name):
    assert_matches_reference(getattr(queries, name)(spark, skewed_dir), skewed_dir, name)


def test_version_ends_of_skewed_products(spark, skewed_dir):
    """Each version ends on the day before the next one of its key starts."""
    versions = defaultdict(list)
    for r in read_raw(spark, skewed_dir, "crm_prd_info").collect():
        versions[None if r.prd_key is None else r.prd_key.rstrip(" ").upper()].append(r)
    nulls_first = lambda r: [(v is not None, v if v is not None else 0) for v in (r.prd_start_dt, r.prd_id, r.prd_key, r.prd_nm, r.prd_cost, r.prd_line, r.prd_end_dt)]
    expected = Counter()
    for rows in versions.values():
        rows.sort(key=nulls_first)
        for r, following in zip(rows, [*rows[1:], None], strict=True):
            start = following and following.prd_start_dt
            expected[r.prd_id, r.prd_nm, r.prd_start_dt, start - dt.timedelta(days=1) if start else None] += 1
    found = queries.silver_crm_products(spark, skewed_dir).select("prd_id", "prd_nm", "prd_start_dt", "prd_end_dt")
    assert Counter(map(tuple, found.collect())) == expected


def test_sales_of_a_large_account_are_not_sorted(spark, capsys):
    """Customers are held in memory and the sales pass by them, so that a task's memory doesn't grow with the sales of one account."""
    sales = spark.createDataFrame([(f"SO{n}", "P1", 1 if n % 3 else None, 10) for n in range(9)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_sales int")
    for column in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"):
        sales = sales.withColumn(column, F.lit(dt.date(2024, 1, 1)))
    sales = sales.withColumn("sls_quantity", F.lit(1)).withColumn("sls_price", F.col("sls_sales"))
    customers = spark.createDataFrame([(1, "Norway"), (1, "Sweden"), (2, "Norway")], "customer_id bigint, country string")
    products = spark.createDataFrame([("P1 ", "Bikes")], "product_number string, category string")
    found = gold.sales_with(sales, customers, products, ["country"], ["category"])
    found.explain()
    join = [line for line in capsys.readouterr().out.splitlines() if "Join" in line][-1]  # the first to run, with the customers
    assert "ShuffledHashJoin" in join and "BuildRight" in join
    assert Counter(r.country for r in found.collect()) == {"Norway": 6, "Sweden": 6, None: 3}
