"""Physical plans keep the properties the warehouse relies on at scale."""

import re

import pytest

from strata import queries


def _formatted(df) -> str:
    import io
    import contextlib
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", [
    "silver_crm_customers", "silver_crm_products", "silver_crm_sales", "dim_customers", "dim_products",
    "fct_sales", "sales_by_country_category_year", "rfm_scores", "late_entered_orders",
    "product_pair_affinity", "run_quality_checks", "load_bronze",
])
def test_no_python_in_plans(spark, sf0001, name):
    plan = _formatted(getattr(queries, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["silver_crm_sales", "silver_erp_customers", "silver_erp_locations",
                                  "silver_erp_categories"])
def test_single_projection_steps_do_not_shuffle(spark, sf0001, name):
    assert "Exchange" not in _formatted(getattr(queries, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["dim_customers", "dim_products", "fct_sales", "rfm_scores",
                                  "late_entered_orders", "silver_crm_products"])
def test_single_partition_exchanges_only_over_partition_tables(spark, sf0001, name):
    lines = _formatted(getattr(queries, name)(spark, sf0001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 4])
            # Either per-partition counts or the first row of each partition.
            per_partition = re.search(r"keys=\[_part", below) or re.search(r"& 8589934591\) = 0\)", below)
            assert per_partition, f"{name}: single partition over {below}"


def test_parquet_scans_prune_columns(spark, sf0001):
    plan = _formatted(queries.check_raw_due_date(spark, sf0001))
    assert "ReadSchema: struct<sls_due_dt:int>" in plan


def test_top_k_limits_before_shuffle(spark, sf0001):
    plan = _formatted(queries.top_products_per_category(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
