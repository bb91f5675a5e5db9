"""Version history: order lines matched to the customer and product versions valid on
their order date, the margins that follow from it, customer versions with
validity ranges, and product categories that map to nothing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import rules as R
from strata.functions.rules import norm
from strata.operators.ordering import running_max_before, with_next_row
from strata.plans.silver import CUSTOMER_VERSION_ORDER, decode_customers
from strata.session import DEFAULT_AS_OF


def sales_fact_point_in_time(sales: DataFrame, products: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleansed order lines joined to the product versions valid on the order date; with the columns ``keep`` of the lines.

    A version is valid from its start date to its end date (inclusive; a
    null end is open). The equi-join runs on the normalised product number
    and the date range is a condition on matching rows, so the work per
    product is proportional to its lines times its versions.
    """
    p = products.select(norm("prd_key").alias("_pk"), "prd_id", "cat_id", "prd_start_dt",
                        "prd_end_dt", "prd_cost")
    s = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity", *keep,
                     norm("sls_prd_key").alias("_sk"))
    cond = ((s["_sk"] == p["_pk"]) & (p["prd_start_dt"] <= s["sls_order_dt"]) &
            (p["prd_end_dt"].isNull() | (p["prd_end_dt"] >= s["sls_order_dt"])))
    joined = s.join(p, cond, "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("prd_id").alias("product_id"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_start_dt").alias("version_start"),
        F.col("prd_cost").alias("version_cost"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), *keep,
    )


def customer_point_in_time_fact(sales: DataFrame, products: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Order lines with the product version and the customer version valid on the order date.

    A customer version is valid from its create date until a later version of that customer begins. Of versions that begin on
    the same day, the one that the cleansed customer table would prefer is valid; versions without a date never are. Every line of
    ``sales_fact_point_in_time`` stays once. Its customer columns are null when no version is valid or when its customer or date is missing.

    Each day on which a customer ordered is matched once, however many lines it has. These days and the versions are sorted together by
    customer and date, and each day takes the greatest version before it. So a customer with very many lines or versions is spread over many tasks.
    """
    lines = sales_fact_point_in_time(sales, products, ["sls_cust_id"])
    versions = raw_customers.where("cst_id is not null and cst_create_date is not null").select(
        F.col("cst_id").alias("_id"), F.col("cst_create_date").alias("_day"), F.struct(*CUSTOMER_VERSION_ORDER).alias("_version"))
    # Moved before copies are dropped: a task that reads a large file could meet too many different days to hold.
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = (sales.where("sls_cust_id is not null and sls_order_dt is not null")
            .select(F.col("sls_cust_id").alias("_id"), F.col("sls_order_dt").alias("_day"), F.lit(True).alias("_ordered"))
            .repartition(tasks, "_id", "_day").distinct())
    together = versions.unionByName(days, allowMissingColumns=True)
    matched = running_max_before(together, F.col("_id"), ["_day", "_ordered"], "_version", "_valid").where("_ordered and _valid is not null")
    customers = decode_customers(matched.select("_id", "_day", F.col("_id").alias("cst_id"), "_valid.*"), keep=["_id", "_day"])
    return lines.join(customers, (lines["sls_cust_id"] == customers["_id"]) & (lines["order_date"] == customers["_day"]), "left").select(
        "order_number", "order_date", F.col("sls_cust_id").alias("customer_id"), F.col("cst_create_date").alias("customer_version_start"),
        F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"), F.col("cst_gndr").alias("gender"),
        "product_number", "product_id", "category_id", "version_start", "version_cost", "sales_amount", "quantity")


def gross_margin_by_category_year(point_in_time: DataFrame) -> DataFrame:
    """Revenue, cost at the valid version's cost, and margin by category and year."""
    line_cost = F.col("quantity").cast("long") * F.col("version_cost").cast("long")
    out = (point_in_time.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
           .groupBy("category_id", F.year("order_date").alias("order_year"))
           .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("revenue"),
                F.coalesce(F.sum(line_cost), F.lit(0)).cast("long").alias("cost")))
    return out.withColumn("margin", F.col("revenue") - F.col("cost"))


def customer_history(raw_customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every distinct customer version with its validity range.

    Versions of one id are ordered by create date (nulls first, as in the
    cleansed table's choice, where a dated version beats an undated one),
    then by the other columns. A version is valid from its create date to
    the day before the next version's create date; the last version is
    open-ended and is the one the cleansed customer table keeps. Names are
    trimmed and codes decoded as in the cleansed table.
    """
    versions = raw_customers.where(F.col("cst_id").isNotNull()).distinct()
    order = ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    nxt = with_next_row(versions, F.col("cst_id"), [F.col(c).asc_nulls_first() for c in order],
                        ["cst_create_date", "cst_id"])
    return nxt.select(
        "cst_id", "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        R.decode("cst_marital_status", R.MARITAL_STATUS_CODES).alias("cst_marital_status"),
        R.decode("cst_gndr", R.CRM_GENDER_CODES).alias("cst_gndr"),
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.col("next_cst_create_date"), 1).alias("valid_to"),
        F.col("next_cst_id").isNull().alias("is_current"),
        R.audit_stamp(as_of).alias("dwh_create_date"),
    )


def category_mapping_gaps(products: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Category ids of cleansed products that match no category, with their
    product versions, current products, and the lines and sales of those
    current products (matched by product number, ignoring case and trailing
    spaces). Such products get no category in the product dimension."""
    ids = categories.select(norm("id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    unmatched = products.join(ids, norm(products["cat_id"]) == ids["_k"], "left_anti")
    per_id = unmatched.groupBy("cat_id").agg(
        F.count(F.lit(1)).alias("product_versions"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("current_products"))
    current = unmatched.where(F.col("prd_end_dt").isNull()).select("cat_id", norm("prd_key").alias("_pk"))
    lines = sales.select(norm("sls_prd_key").alias("_sk"), "sls_sales")
    sold = (lines.join(current, lines["_sk"] == current["_pk"])
            .groupBy("cat_id").agg(F.count(F.lit(1)).alias("sales_lines"),
                                   F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("total_sales")))
    return (per_id.join(sold, per_id["cat_id"].eqNullSafe(sold["cat_id"]), "left")
            .select(per_id["cat_id"], "product_versions", "current_products",
                    F.coalesce("sales_lines", F.lit(0)).alias("sales_lines"),
                    F.coalesce("total_sales", F.lit(0)).cast("long").alias("total_sales")))
