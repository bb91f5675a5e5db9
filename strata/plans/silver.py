"""Cleansed layer: one builder per raw table.

Each builder is a pure DataFrame -> DataFrame function of the raw table and
the run date. Only customers (newest version per id) and products (end
dates of version histories) move rows between tasks; the other four are a
single projection that stays in the scan's stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import rules as R
from strata.operators.versions import derive_end_dates, latest_per_key
from strata.session import DEFAULT_AS_OF

AUDIT = "dwh_create_date"


# Order deciding the newest customer version: latest create date (nulls
# last), then the remaining columns in schema order, all descending.
CUSTOMER_VERSION_ORDER = ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname",
                          "cst_marital_status", "cst_gndr"]


def newest_customer_versions(raw: DataFrame) -> DataFrame:
    """One raw row per non-null ``cst_id``: its newest version."""
    return latest_per_key(raw, "cst_id", CUSTOMER_VERSION_ORDER)


def silver_crm_customers(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Drop null ids, keep the newest version per id, trim names, decode codes.

    The newest version has the latest ``cst_create_date`` (nulls last); ties
    go to the greatest remaining columns in schema order.
    """
    return decode_customers(newest_customer_versions(raw), as_of)


def decode_customers(latest: DataFrame, as_of: dt.date = DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """Trim names and decode codes of already de-duplicated raw customer rows; further columns to ``keep`` come first."""
    return latest.select(
        *keep,
        "cst_id", "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        R.decode("cst_marital_status", R.MARITAL_STATUS_CODES).alias("cst_marital_status"),
        R.decode("cst_gndr", R.CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        R.audit_stamp(as_of).alias(AUDIT),
    )


def silver_crm_products(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Split the product key, fill cost, decode line, derive version end dates.

    End dates are derived from the versions of each raw key (compared
    ignoring case and trailing spaces) before the key is shortened; the
    feed's own end date is ignored.
    """
    order = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    dated = derive_end_dates(raw, R.norm("prd_key"), "prd_start_dt", order, end="_derived_end")
    return dated.select(
        "prd_id",
        R.extract_category_id("prd_key").alias("cat_id"),
        R.extract_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        R.fill_default("prd_cost", 0).alias("prd_cost"),
        R.decode("prd_line", R.PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt",
        F.col("_derived_end").alias("prd_end_dt"),
        R.audit_stamp(as_of).alias(AUDIT),
    )


def silver_crm_sales(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Parse integer dates; repair amounts and prices from the raw values."""
    return raw.select(*cleansed_sales_columns(as_of))


def cleansed_sales_columns(as_of: dt.date) -> list[Column]:
    """The cleansed columns of raw order lines. Repairs read the raw columns, so all are computed in one select."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return [F.col(c) if isinstance(c, str) else c for c in (
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        R.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        R.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        R.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        R.repair_sales(s, q, p).alias("sls_sales"),
        F.col(q).alias("sls_quantity"),
        R.repair_price(s, q, p).alias("sls_price"),
        R.audit_stamp(as_of).alias(AUDIT),
    )]


def silver_erp_customers(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Strip the NAS prefix, null future birth dates, decode gender."""
    return raw.select(
        R.strip_prefix("cid", "NAS").alias("cid"),
        R.null_after("bdate", as_of).alias("bdate"),
        R.decode("gen", R.ERP_GENDER_CODES).alias("gen"),
        R.audit_stamp(as_of).alias(AUDIT),
    )


def silver_erp_locations(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Remove dashes from ids; standardise country codes and blanks."""
    return raw.select(
        R.remove_separator("cid", "-").alias("cid"),
        R.standardize_country("cntry").alias("cntry"),
        R.audit_stamp(as_of).alias(AUDIT),
    )


def silver_erp_categories(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Copy the category list unchanged, with the load stamp."""
    return raw.select("id", "cat", "subcat", "maintenance", R.audit_stamp(as_of).alias(AUDIT))


# Raw table -> its cleansing builder, in load order.
SILVER_BUILDERS = {
    "crm_cust_info": silver_crm_customers,
    "crm_prd_info": silver_crm_products,
    "crm_sales_details": silver_crm_sales,
    "erp_cust_az12": silver_erp_customers,
    "erp_loc_a101": silver_erp_locations,
    "erp_px_cat_g1v2": silver_erp_categories,
}


def build_silver(raw_tables: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All six cleansed tables, keyed by raw table name."""
    return {name: build(raw_tables[name], as_of) for name, build in SILVER_BUILDERS.items()}
