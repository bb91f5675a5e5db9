"""The sixteen data-quality checks of the cleansed layer, and a runner.

Eleven ``check_*`` queries return offending rows and pass when empty; five
``profile_*`` queries list a column's values for a person to read.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.materialize import materialize
from strata.operators.quality import (count_by_key, distinct_normalised, distinct_values,
                                      leading_space_rows, rows_where)
from strata.plans.silver import cleansed_sales_columns
from strata.session import DEFAULT_AS_OF

OLDEST_BIRTHDATE = dt.date(1924, 1, 1)
RAW_DATE_RANGE = (19000101, 20500101)


def check_customer_key(customers: DataFrame) -> DataFrame:
    """Customer ids that are null or appear more than once."""
    return count_by_key(customers, ["cst_id"])


def check_customer_spaces(customers: DataFrame) -> DataFrame:
    """Customer numbers that start with spaces."""
    return leading_space_rows(customers, ["cst_key"], ["cst_key"])


def profile_marital_status(customers: DataFrame) -> DataFrame:
    return distinct_values(customers, ["cst_marital_status"])


def check_product_key(products: DataFrame) -> DataFrame:
    """Product version ids that are null or repeated."""
    return count_by_key(products, ["prd_id"])


def check_product_spaces(products: DataFrame) -> DataFrame:
    """Product names that start with spaces."""
    return leading_space_rows(products, ["prd_nm"], ["prd_nm"])


def check_product_cost(products: DataFrame) -> DataFrame:
    """Negative or missing costs (0 passes)."""
    return rows_where(products, (F.col("prd_cost") < 0) | F.col("prd_cost").isNull(), ["prd_cost"])


def profile_product_line(products: DataFrame) -> DataFrame:
    return distinct_values(products, ["prd_line"])


def check_product_dates(products: DataFrame) -> DataFrame:
    """Versions whose end date falls before their start date."""
    return rows_where(products, F.col("prd_end_dt") < F.col("prd_start_dt"))


def _impossible(due: Column) -> Column:
    lo, hi = RAW_DATE_RANGE
    return due.isNotNull() & ((due <= 0) | (F.length(due.cast("string")) != 8) | (due > hi) | (due < lo))


def _out_of_order() -> Column:
    order = F.col("sls_order_dt")
    return (order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt"))


def _doubtful_amounts() -> Column:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    valid = s.isNotNull() & q.isNotNull() & p.isNotNull() & (s > 0) & (q > 0) & (p > 0) & (s == q * p)
    return ~F.coalesce(valid, F.lit(False))


def check_raw_due_date(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates that cannot be valid yyyyMMdd dates in the accepted range;
    0 is shown as null."""
    return rows_where(raw_sales, _impossible(F.col("sls_due_dt"))).select(F.nullif(F.col("sls_due_dt"), F.lit(0)).alias("sls_due_dt"))


def check_sales_dates(sales: DataFrame) -> DataFrame:
    """Order lines whose order date is after their ship or due date."""
    return rows_where(sales, _out_of_order())


def check_sales_amounts(sales: DataFrame) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are missing, not
    positive or inconsistent, sorted ascending with nulls first."""
    columns = ["sls_sales", "sls_quantity", "sls_price"]
    return distinct_values(sales.where(_doubtful_amounts()), columns).orderBy(*[F.col(c).asc_nulls_first() for c in columns])


def check_birthdates(erp_customers: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after the run date."""
    b = F.col("bdate")
    return distinct_values(rows_where(erp_customers, (b < F.lit(OLDEST_BIRTHDATE)) | (b > F.lit(as_of))),
                           ["bdate"])


def profile_gender(erp_customers: DataFrame) -> DataFrame:
    return distinct_values(erp_customers, ["gen"])


def profile_country(locations: DataFrame) -> DataFrame:
    """Distinct countries ignoring case and trailing spaces, sorted."""
    return distinct_normalised(locations, "cntry", sort=True)


def check_category_spaces(categories: DataFrame) -> DataFrame:
    """Category rows whose category, subcategory or maintenance starts with spaces."""
    return leading_space_rows(categories, ["cat", "subcat", "maintenance"])


def profile_maintenance(categories: DataFrame) -> DataFrame:
    """Distinct maintenance flags ignoring case and trailing spaces."""
    return distinct_normalised(categories, "maintenance")


# Check name -> (kind, input table, function). Inputs are cleansed tables,
# named by their raw table, except check_raw_due_date, which reads raw sales.
CHECKS = {
    "check_customer_key": ("check", "crm_cust_info", check_customer_key),
    "check_customer_spaces": ("check", "crm_cust_info", check_customer_spaces),
    "profile_marital_status": ("profile", "crm_cust_info", profile_marital_status),
    "check_product_key": ("check", "crm_prd_info", check_product_key),
    "check_product_spaces": ("check", "crm_prd_info", check_product_spaces),
    "check_product_cost": ("check", "crm_prd_info", check_product_cost),
    "profile_product_line": ("profile", "crm_prd_info", profile_product_line),
    "check_product_dates": ("check", "crm_prd_info", check_product_dates),
    "check_raw_due_date": ("check", "raw:crm_sales_details", check_raw_due_date),
    "check_sales_dates": ("check", "crm_sales_details", check_sales_dates),
    "check_sales_amounts": ("check", "crm_sales_details", check_sales_amounts),
    "check_birthdates": ("check", "erp_cust_az12", check_birthdates),
    "profile_gender": ("profile", "erp_cust_az12", profile_gender),
    "profile_country": ("profile", "erp_loc_a101", profile_country),
    "check_category_spaces": ("check", "erp_px_cat_g1v2", check_category_spaces),
    "profile_maintenance": ("profile", "erp_px_cat_g1v2", profile_maintenance),
}


def sales_to_review(raw_sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """The order lines that any check of the sales may list, as raw due dates and as cleansed lines.

    The sales are read once for all these checks; each then looks only at the lines written here."""
    lines = raw_sales.select(*cleansed_sales_columns(as_of), F.col("sls_due_dt").alias("_raw_due"))
    bad = [F.coalesce(c, F.lit(False)) for c in (_impossible(F.col("_raw_due")), _out_of_order(), _doubtful_amounts())]
    found = materialize(lines.where(bad[0] | bad[1] | bad[2]), "sales-to-review")
    return found.select(F.col("_raw_due").alias("sls_due_dt")), found.drop("_raw_due")


def check_results(silver_tables: dict[str, DataFrame], raw_sales: DataFrame,
                  as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every check's result DataFrame, by check name."""
    out = {}
    for name, (_, table, fn) in CHECKS.items():
        if table.startswith("raw:"):
            out[name] = fn(raw_sales)
        elif fn is check_birthdates:
            out[name] = fn(silver_tables[table], as_of)
        else:
            out[name] = fn(silver_tables[table])
    return out


def run_quality_checks(spark: SparkSession, silver_tables: dict[str, DataFrame], raw_sales: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF, review_dir: str | None = None) -> DataFrame:
    """Run all sixteen checks and report how many rows each returns.

    With ``review_dir``, each check's rows are written to
    ``review_dir/<check_name>`` for review (one Parquet table per check) and
    the counts are read back from what was written; otherwise the counts
    are one union of sixteen aggregates, computed in a single job.
    Where ``silver_tables`` has no cleansed sales, they are derived from ``raw_sales``
    in one pass for all checks of the sales.
    """
    if "crm_sales_details" not in silver_tables:
        raw_sales, lines = sales_to_review(raw_sales, as_of)
        silver_tables = {**silver_tables, "crm_sales_details": lines}
    results = check_results(silver_tables, raw_sales, as_of)
    if review_dir:
        def store(name: str) -> None:
            results[name].write.mode("errorifexists").parquet(f"{review_dir.rstrip('/')}/{name}")

        # Independent jobs, submitted together so small checks do not queue.
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(store, list(results)))
        results = {name: spark.read.parquet(f"{review_dir.rstrip('/')}/{name}") for name in results}
    parts = []
    for name, df in results.items():
        kind = CHECKS[name][0]
        counted = df.agg(F.count(F.lit(1)).alias("result_rows"))
        parts.append(counted.select(
            F.lit(name).alias("check_name"), F.lit(kind).alias("kind"), "result_rows",
            (F.when(F.lit(kind) == "check", F.col("result_rows") == 0)
             .otherwise(F.lit(None).cast("boolean"))).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
