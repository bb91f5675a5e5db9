"""Approximate queries stay within their stated bounds of the exact answer,
computed by brute force in DuckDB over the same tables."""

import math

import pytest

from strata import queries
from strata.plans.sql import reference_sql
from strata.schemas import RAW_SCHEMAS
from tests.oracle import duckdb_rows, result_paths

DIRS = ["sf001", "odd_dir"]


def _exact(source_dir, sql, results=None):
    return duckdb_rows(source_dir, sql, results=results)[1]


@pytest.mark.parametrize("which", DIRS)
def test_distinct_customers_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["month"]: (r["lines"], r["approx_customers"])
           for r in queries.approx_distinct_customers_by_month(spark, d).collect()}
    exact = _exact(d, f"""WITH f AS ({reference_sql('fct_sales')})
        SELECT CAST(date_trunc('month', order_date) AS DATE), count(*), count(DISTINCT customer_key)
        FROM f WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1""", result_paths(spark, d, "fct_sales"))
    assert set(got) == {m for m, _, _ in exact}
    for month, lines, distinct in exact:
        assert got[month][0] == lines
        assert abs(got[month][1] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("which", DIRS)
def test_order_value_quantiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["order_year"]: r for r in queries.approx_order_value_quantiles(spark, d).collect()}
    values = _exact(d, f"""WITH o AS ({reference_sql('order_summary')})
        SELECT CAST(year(order_date) AS INTEGER), list(total_sales ORDER BY total_sales)
        FROM o WHERE order_date IS NOT NULL AND total_sales IS NOT NULL GROUP BY 1""", result_paths(spark, d, "order_summary"))
    assert set(got) == {y for y, _ in values}
    for year, sorted_values in values:
        n = len(sorted_values)
        row = got[year]
        assert row["orders"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(sorted_values) if x == v]
            assert ranks, f"{col} {v} is not a value of year {year}"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", DIRS)
def test_column_profile_counts(spark, request, which):
    d = request.getfixturevalue(which)
    got = {(r["table_name"], r["column_name"]): r for r in queries.approx_column_profile(spark, d).collect()}
    assert len(got) == sum(len(s.fields) for s in RAW_SCHEMAS.values())
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            c = field.name
            [(rows, nulls, distinct)] = _exact(
                d, f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {table}")
            row = got[(table, c)]
            assert (row["row_count"], row["null_count"]) == (rows, nulls)
            bound = 1 if distinct < 20 else 0.05 * distinct
            assert abs(row["approx_distinct"] - distinct) <= bound, (table, c, row, distinct)


@pytest.mark.parametrize("which", DIRS)
def test_heavy_hitters(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["product_number"]: r["est_share"] for r in queries.approx_heavy_hitter_products(spark, d).collect()}
    shares = _exact(d, """SELECT upper(rtrim(sls_prd_key, ' ')),
        count(*) / (SELECT count(*) FROM crm_sales_details)
        FROM crm_sales_details WHERE sls_prd_key IS NOT NULL GROUP BY 1""")
    for product, share in shares:
        if share >= 0.01:
            assert product in got
        if share < 0.008:
            assert product not in got
        if product in got:
            assert math.isclose(got[product], share, rel_tol=0.1)
