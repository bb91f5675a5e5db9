"""Declared schemas of the raw layer and the feed files that fill it.

Schemas are fixed and declared, never inferred. Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        ("cst_id", LongType()), ("cst_key", StringType()), ("cst_firstname", StringType()),
        ("cst_lastname", StringType()), ("cst_marital_status", StringType()),
        ("cst_gndr", StringType()), ("cst_create_date", DateType())),
    "crm_prd_info": _schema(
        ("prd_id", LongType()), ("prd_key", StringType()), ("prd_nm", StringType()),
        ("prd_cost", IntegerType()), ("prd_line", StringType()),
        ("prd_start_dt", DateType()), ("prd_end_dt", DateType())),
    "crm_sales_details": _schema(
        ("sls_ord_num", StringType()), ("sls_prd_key", StringType()), ("sls_cust_id", LongType()),
        ("sls_order_dt", IntegerType()), ("sls_ship_dt", IntegerType()), ("sls_due_dt", IntegerType()),
        ("sls_sales", IntegerType()), ("sls_quantity", IntegerType()), ("sls_price", IntegerType())),
    "erp_cust_az12": _schema(("cid", StringType()), ("bdate", DateType()), ("gen", StringType())),
    "erp_loc_a101": _schema(("cid", StringType()), ("cntry", StringType())),
    "erp_px_cat_g1v2": _schema(
        ("id", StringType()), ("cat", StringType()), ("subcat", StringType()),
        ("maintenance", StringType())),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Feed file name -> raw table it fills.
FEED_FILES: dict[str, str] = {
    "cust_info.csv": "crm_cust_info",
    "prd_info.csv": "crm_prd_info",
    "sales_details.csv": "crm_sales_details",
    "CUST_AZ12.csv": "erp_cust_az12",
    "LOC_A101.csv": "erp_loc_a101",
    "PX_CAT_G1V2.csv": "erp_px_cat_g1v2",
}

# Source system folder of each feed file.
FEED_FOLDERS: dict[str, str] = {
    "cust_info.csv": "source_crm",
    "prd_info.csv": "source_crm",
    "sales_details.csv": "source_crm",
    "CUST_AZ12.csv": "source_erp",
    "LOC_A101.csv": "source_erp",
    "PX_CAT_G1V2.csv": "source_erp",
}

TABLE_FEEDS: dict[str, str] = {table: name for name, table in FEED_FILES.items()}

# Longest text value the raw layer accepts.
MAX_TEXT_LENGTH = 50

AUDIT_COLUMN = StructField("dwh_create_date", TimestampType(), True)
