"""Reference SQL (DuckDB dialect) that restates what each query returns.

Each ``<name>.sql`` file is the body of one query over the raw tables and
over other queries' results by name. ``reference_sql`` prepends the results
a body uses as common table expressions, so the returned text runs against
the six raw tables (registered as views under their names) and the results
named by ``inputs``, which have no SQL of their own. The run date is fixed at
2026-01-01. Tests compare each Spark query with it.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# Query -> results of other queries that its body reads.
USES: dict[str, tuple[str, ...]] = {
    "dim_customers": ("silver_crm_customers", "silver_erp_customers", "silver_erp_locations"),
    "dim_products": ("silver_crm_products", "silver_erp_categories"),
    "fct_sales": ("silver_crm_sales", "dim_customers", "dim_products"),
    "check_customer_key": ("silver_crm_customers",),
    "check_customer_spaces": ("silver_crm_customers",),
    "profile_marital_status": ("silver_crm_customers",),
    "check_product_key": ("silver_crm_products",),
    "check_product_spaces": ("silver_crm_products",),
    "check_product_cost": ("silver_crm_products",),
    "profile_product_line": ("silver_crm_products",),
    "check_product_dates": ("silver_crm_products",),
    "check_sales_dates": ("silver_crm_sales",),
    "check_sales_amounts": ("silver_crm_sales",),
    "check_birthdates": ("silver_erp_customers",),
    "profile_gender": ("silver_erp_customers",),
    "profile_country": ("silver_erp_locations",),
    "check_category_spaces": ("silver_erp_categories",),
    "profile_maintenance": ("silver_erp_categories",),
    "fct_enriched": ("fct_sales",),
    "current_products_by_category_line": ("dim_products",),
    "sales_by_country_category_year": ("fct_enriched",),
    "customer_behavior": ("fct_sales",),
    "monthly_sales_trend": ("fct_sales",),
    "customer_segments": ("customer_behavior",),
    "rfm_scores": ("customer_behavior",),
    "top_products_per_category": ("fct_enriched",),
    "top_customers_per_country": ("fct_enriched",),
    "category_share_by_year": ("fct_enriched",),
    "customer_age_band_sales": ("fct_enriched",),
    "gender_marital_sales": ("fct_enriched",),
    "product_line_yoy_growth": ("fct_enriched",),
    "order_summary": ("fct_sales",),
    "fulfilment_lead_times": ("silver_crm_sales",),
    "repeat_purchase_cohorts": ("fct_sales",),
    "product_pair_affinity": ("fct_sales",),
    "unmatched_fact_keys": ("fct_sales",),
    "dimension_key_fanout": ("dim_customers", "dim_products"),
    "unmatched_erp_customers": ("silver_crm_customers", "silver_erp_customers", "silver_erp_locations"),
    "late_entered_orders": ("silver_crm_sales",),
    "sales_by_branch_month": ("silver_crm_sales", "late_entered_orders"),
    "customer_segment_moves": ("fct_sales",),
    "sales_fact_point_in_time": ("silver_crm_sales", "silver_crm_products"),
    "customer_point_in_time_fact": ("silver_crm_sales", "silver_crm_products"),
    "sales_reconciliation": ("silver_crm_sales", "dim_customers", "dim_products", "fct_sales"),
    "gross_margin_by_category_year": ("sales_fact_point_in_time",),
    "load_bronze": ("feed_line_checks",),
    "load_silver": ("silver_crm_customers", "silver_crm_products", "silver_crm_sales",
                    "silver_erp_customers", "silver_erp_locations", "silver_erp_categories"),
    "publish_gold": ("fct_sales",),
    "delivered_customers": ("feed_line_checks",),
    "delivered_sales": ("feed_line_checks",),
    "run_quality_checks": ("check_customer_key", "check_customer_spaces", "profile_marital_status",
                           "check_product_key", "check_product_spaces", "check_product_cost",
                           "profile_product_line", "check_product_dates", "check_raw_due_date",
                           "check_sales_dates", "check_sales_amounts", "check_birthdates", "profile_gender",
                           "profile_country", "check_category_spaces", "profile_maintenance"),
    "category_mapping_gaps": ("silver_crm_products", "silver_erp_categories", "silver_crm_sales"),
}


@cache
def body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _closure(name: str, seen: list[str]) -> None:
    for dep in USES.get(name, ()):
        _closure(dep, seen)
        if dep not in seen:
            seen.append(dep)


def inputs(name: str) -> list[str]:
    """Results that query ``name`` reads, directly or not, and that have no SQL:
    register them as views beside the raw tables."""
    deps: list[str] = []
    _closure(name, deps)
    return [d for d in deps if d not in available()]


def reference_sql(name: str) -> str:
    """Self-contained reference SQL for query ``name``."""
    deps: list[str] = []
    _closure(name, deps)
    deps = [d for d in deps if d in available()]
    if not deps:
        return body(name)
    ctes = ",\n".join(f"{d} AS (\n{body(d)}\n)" for d in deps)
    main = "\n".join(line for line in body(name).splitlines() if not line.startswith("--")).lstrip()
    if main[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{main[5:]}"
    return f"WITH {ctes}\n{main}"
