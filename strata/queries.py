"""Every warehouse query as a function of ``(spark, source_dir)``.

``source_dir`` holds the six raw tables as Parquet (``<name>.parquet``)
and, for deliveries, ``feed_lines``. Each function reads what it needs,
builds the cleansed and star-schema layers as a plan over the raw tables,
and returns the result DataFrame. Steps that fix an order (version end
dates, surrogate keys, rankings) write their sorted rows to the shared
checkpoint folder when the plan is built; everything else stays lazy. The
run date is ``DEFAULT_AS_OF``. To run on stored layers instead, call the
builders in ``strata.plans`` with the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import checks, estimates, gold, history, jobs, reports, silver
from strata.session import DEFAULT_AS_OF, scratch_dir
from strata.sources.tables import read_raw

AS_OF = DEFAULT_AS_OF


# ---------------------------------------------------------------- cleansed

def silver_crm_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_crm_customers(read_raw(spark, source_dir, "crm_cust_info"), AS_OF)


def silver_crm_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_crm_products(read_raw(spark, source_dir, "crm_prd_info"), AS_OF)


def silver_crm_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_crm_sales(read_raw(spark, source_dir, "crm_sales_details"), AS_OF)


def silver_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_erp_customers(read_raw(spark, source_dir, "erp_cust_az12"), AS_OF)


def silver_erp_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_erp_locations(read_raw(spark, source_dir, "erp_loc_a101"), AS_OF)


def silver_erp_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.silver_erp_categories(read_raw(spark, source_dir, "erp_px_cat_g1v2"), AS_OF)


# ------------------------------------------------------------- star schema

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_customers(silver_crm_customers(spark, source_dir),
                              silver_erp_customers(spark, source_dir),
                              silver_erp_locations(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_products(silver_crm_products(spark, source_dir),
                             silver_erp_categories(spark, source_dir))


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.fct_sales(silver_crm_sales(spark, source_dir),
                          dim_customers(spark, source_dir), dim_products(spark, source_dir))


# ---------------------------------------------------------- quality checks

def _silver_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from strata.sources.tables import read_raw_tables
    return silver.build_silver(read_raw_tables(spark, source_dir), AS_OF)


def check_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_key(silver_crm_customers(spark, source_dir))


def check_customer_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_spaces(silver_crm_customers(spark, source_dir))


def profile_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_marital_status(silver_crm_customers(spark, source_dir))


def check_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_key(silver_crm_products(spark, source_dir))


def check_product_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_spaces(silver_crm_products(spark, source_dir))


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_cost(silver_crm_products(spark, source_dir))


def profile_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_product_line(silver_crm_products(spark, source_dir))


def check_product_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_dates(silver_crm_products(spark, source_dir))


def check_raw_due_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_raw_due_date(read_raw(spark, source_dir, "crm_sales_details"))


def check_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_dates(silver_crm_sales(spark, source_dir))


def check_sales_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_amounts(silver_crm_sales(spark, source_dir))


def check_birthdates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_birthdates(silver_erp_customers(spark, source_dir), AS_OF)


def profile_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_gender(silver_erp_customers(spark, source_dir))


def profile_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_country(silver_erp_locations(spark, source_dir))


def check_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_category_spaces(silver_erp_categories(spark, source_dir))


def profile_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_maintenance(silver_erp_categories(spark, source_dir))


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sixteen checks, with each check's rows stored under a new review
    folder in the session's shared checkpoint folder. The sales are read once for all
    checks; the smaller tables are cleansed again for each, which is cheaper than to cache them."""
    tables = _silver_tables(spark, source_dir)
    del tables["crm_sales_details"]
    review = scratch_dir(spark, "quality-review")
    return checks.run_quality_checks(spark, tables, read_raw(spark, source_dir, "crm_sales_details"),
                                     AS_OF, review_dir=review)


# ----------------------------------------------------------------- reports

def _fact(spark: SparkSession, source_dir: str, customer_attrs=(), product_attrs=()) -> DataFrame:
    """The sales fact carrying the named dimension attributes."""
    return gold.fct_sales_enriched(silver_crm_sales(spark, source_dir),
                                   dim_customers(spark, source_dir), dim_products(spark, source_dir),
                                   customer_attrs, product_attrs)


def _sales(spark: SparkSession, source_dir: str, customer_columns=(), product_columns=()) -> DataFrame:
    """The rows of the sales fact with the named columns in place of surrogate keys."""
    customers = gold.customer_rows(silver_crm_customers(spark, source_dir), silver_erp_customers(spark, source_dir),
                                   silver_erp_locations(spark, source_dir))
    products = gold.product_rows(silver_crm_products(spark, source_dir), silver_erp_categories(spark, source_dir))
    return gold.sales_with(silver_crm_sales(spark, source_dir), customers, products, customer_columns, product_columns)


def _behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_behavior(_fact(spark, source_dir), AS_OF)


def current_products_by_category_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.current_products_by_category_line(dim_products(spark, source_dir))


def sales_by_country_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_country_category_year(_sales(spark, source_dir, ["country"], ["category"]))


def customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    return _behavior(spark, source_dir)


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_sales_trend(_sales(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segments(_behavior(spark, source_dir))


def customer_segment_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_segment_moves(_fact(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rfm_scores(_behavior(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_per_category(
        _fact(spark, source_dir, (), ["category", "product_name"]))


def top_customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_per_country(
        _fact(spark, source_dir, ["country", "customer_number"], ()))


def category_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_share_by_year(_sales(spark, source_dir, (), ["category"]))


def customer_age_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_age_band_sales(_fact(spark, source_dir, ["birthdate"], ()), AS_OF)


def gender_marital_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.gender_marital_sales(_fact(spark, source_dir, ["gender", "marital_status"], ()))


def product_line_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_line_yoy_growth(_sales(spark, source_dir, (), ["product_line"]))


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_summary(_fact(spark, source_dir))


def fulfilment_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fulfilment_lead_times(silver_crm_sales(spark, source_dir))


def repeat_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_purchase_cohorts(_fact(spark, source_dir))


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_pair_affinity(_fact(spark, source_dir), min_orders=3)


def unmatched_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unmatched_fact_keys(_fact(spark, source_dir))


def dimension_key_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dimension_key_fanout(dim_customers(spark, source_dir), dim_products(spark, source_dir))


def unmatched_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unmatched_erp_customers(silver_crm_customers(spark, source_dir),
                                           silver_erp_customers(spark, source_dir),
                                           silver_erp_locations(spark, source_dir))


def late_entered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_entered_orders(silver_crm_sales(spark, source_dir))


def sales_by_branch_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_branch_month(silver_crm_sales(spark, source_dir))


def sales_fact_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.sales_fact_point_in_time(silver_crm_sales(spark, source_dir),
                                            silver_crm_products(spark, source_dir))


def customer_point_in_time_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_point_in_time_fact(silver_crm_sales(spark, source_dir), silver_crm_products(spark, source_dir),
                                               read_raw(spark, source_dir, "crm_cust_info"))


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    sales, customers, products = silver_crm_sales(spark, source_dir), dim_customers(spark, source_dir), dim_products(spark, source_dir)
    return reports.sales_reconciliation(read_raw(spark, source_dir, "crm_sales_details"), sales, customers, products, gold.fct_sales(sales, customers, products))


def gross_margin_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.gross_margin_by_category_year(sales_fact_point_in_time(spark, source_dir))


# -------------------------------------------------------------------- loads

def _feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    from strata.sources.tables import read_table
    return read_table(spark, source_dir, "feed_lines")


def _new_store(spark: SparkSession, purpose: str):
    from strata.sources.store import TableStore
    return TableStore(spark, scratch_dir(spark, purpose), new=True)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivery in ``feed_lines`` into a new table store (error cap 10)."""
    store = _new_store(spark, "warehouse")
    return jobs.load_bronze(spark, _feed_lines(spark, source_dir), store, jobs.run_id_for(AS_OF, "bronze"),
                            max_errors=10)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the raw tables of ``source_dir`` into a new table store."""
    from strata.sources.tables import read_raw_tables
    store = _new_store(spark, "warehouse")
    return jobs.load_silver(spark, store, jobs.run_id_for(AS_OF, "silver"), AS_OF,
                            raw_tables=read_raw_tables(spark, source_dir))


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the raw tables of ``source_dir`` and publish the star schema
    into a new table store."""
    from strata.sources.tables import read_raw_tables
    store = _new_store(spark, "warehouse")
    run_id = jobs.run_id_for(AS_OF, "gold")
    jobs.load_silver(spark, store, run_id, AS_OF, raw_tables=read_raw_tables(spark, source_dir))
    return jobs.publish_gold(spark, store, run_id)


def create_warehouse_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw tables of ``source_dir`` and their cleansed form, then set all layers up afresh."""
    from strata.sources.tables import read_raw_tables
    store, run_id = _new_store(spark, "warehouse"), jobs.run_id_for(AS_OF, "start")
    jobs.seed_raw(store, read_raw_tables(spark, source_dir), run_id)
    jobs.load_silver(spark, store, run_id, AS_OF)
    return jobs.create_layers_afresh(spark, store, "create", AS_OF)


def gold_data_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star schema of ``source_dir`` into a new table store and describe its columns."""
    from strata.sources.tables import read_raw_tables
    store, run_id = _new_store(spark, "warehouse"), jobs.run_id_for(AS_OF, "gold")
    jobs.load_silver(spark, store, run_id, AS_OF, raw_tables=read_raw_tables(spark, source_dir))
    jobs.publish_gold(spark, store, run_id)
    return gold.data_catalog({name: store.read(jobs.GOLD, name) for name in jobs.GOLD_TABLES})


# -------------------------------------------------------------- deliveries

def _stored_warehouse(spark: SparkSession, source_dir: str):
    """A new store holding the raw tables, their cleansed form and the star schema."""
    from strata.sources.tables import read_raw_tables
    store, run_id = _new_store(spark, "warehouse"), jobs.run_id_for(AS_OF, "start")
    jobs.seed_raw(store, read_raw_tables(spark, source_dir), run_id)
    jobs.load_silver(spark, store, run_id, AS_OF)
    jobs.publish_gold(spark, store, run_id)
    return store


# ------------------------------------------------------------------ merges


def _stored(spark: SparkSession, source_dir: str, table: str):
    """A new store holding one raw table and its cleansed form."""
    store = _new_store(spark, "merge")
    raw = store.write(read_raw(spark, source_dir, table), "raw", table, "seed")
    store.write(silver.SILVER_BUILDERS[table](spark.read.parquet(raw.path), AS_OF), "cleansed", table, "seed")
    return store


# --------------------------------------------------------------- estimates

def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_month(_fact(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_order_value_quantiles(reports.order_summary(_fact(spark, source_dir)))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from strata.sources.tables import read_raw_tables
    return estimates.approx_column_profile(read_raw_tables(spark, source_dir))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return estimates.approx_heavy_hitter_products(read_raw(spark, source_dir, "crm_sales_details"))


# ------------------------------------------------------------------ models


# ------------------------------------------------------------ added reports

def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_history(read_raw(spark, source_dir, "crm_cust_info"), AS_OF)


def category_mapping_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.category_mapping_gaps(silver_crm_products(spark, source_dir),
                                         silver_erp_categories(spark, source_dir),
                                         silver_crm_sales(spark, source_dir))
