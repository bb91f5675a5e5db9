"""Order lines matched to versions valid on their order date, on rows made up for the test."""

import datetime as dt
from collections import Counter

from strata.plans import history
from strata.plans.silver import silver_crm_sales
from strata.schemas import RAW_SCHEMAS


def _lines(spark, *lines):
    """Cleansed sales of (order, customer, yyyyMMdd)."""
    return silver_crm_sales(spark.createDataFrame([(o, "P1", c, day, day, day, 10, 1, 10) for o, c, day in lines], RAW_SCHEMAS["crm_sales_details"]))


def test_days_of_a_customer_are_matched_once(spark, monkeypatch):
    sales = _lines(spark, *[("SO1", 1, 20240105)] * 50, ("SO2", 1, 20240105), ("SO3", 1, 20240110), ("SO4", 1, 20240101), ("SO5", 2, 20240105),
                   ("SO6", None, 20240105), ("SO6", None, 20240105), ("SO7", 1, None), ("SO8", None, None), (None, 3, 20240105))
    day = lambda d: dt.date(2024, 1, d)
    customers = spark.createDataFrame([
        (1, "A", " Ann ", "Old", "S", "F", day(2)), (1, "A", " Ann ", "Old", "S", "F", day(2)),  # a repeated version
        (1, "A", "Ann", "New", "M", "F", day(10)), (1, None, "Ann", "Lesser", "M", "F", day(10)),  # two of one day
        (1, "Z", "Ann", "Undated", "M", "F", None), (None, "N", "No", "Id", "S", "M", day(1)),
        (3, None, None, None, None, None, day(5)), (3, "C", "Cy", "Later", "S", "M", day(6))], RAW_SCHEMAS["crm_cust_info"])
    products = spark.createDataFrame([("P1", 7, "C1", day(1), None, 5)],
                                     "prd_key string, prd_id bigint, cat_id string, prd_start_dt date, prd_end_dt date, prd_cost int")
    sorted_rows, running_max_before = [], history.running_max_before

    def counted(df, *args):
        sorted_rows.append(df.count())
        return running_max_before(df, *args)

    monkeypatch.setattr(history, "running_max_before", counted)
    found = history.customer_point_in_time_fact(sales, products, customers).select(
        "order_number", "customer_version_start", "customer_number", "first_name", "last_name", "marital_status", "gender").collect()
    nothing = (None,) * 6
    old = (day(2), "A", "Ann", "Old", "Single", "Female")
    assert Counter(map(tuple, found)) == Counter({
        ("SO1", *old): 50, ("SO2", *old): 1, ("SO3", day(10), "A", "Ann", "New", "Married", "Female"): 1, ("SO4", *nothing): 1, ("SO5", *nothing): 1,
        ("SO6", *nothing): 2, ("SO7", *nothing): 1, ("SO8", *nothing): 1, (None, day(5), None, None, None, "N/A", "N/A"): 1})
    assert sorted_rows == [6 + 5]  # versions that can be valid, and the days of customers 1, 2 and 3


def test_no_lines_or_no_versions(spark):
    sales, customers = _lines(spark, ("SO1", 1, 20240105)), spark.createDataFrame([], RAW_SCHEMAS["crm_cust_info"])
    products = spark.createDataFrame([], "prd_key string, prd_id bigint, cat_id string, prd_start_dt date, prd_end_dt date, prd_cost int")
    assert [r.customer_number for r in history.customer_point_in_time_fact(sales, products, customers).collect()] == [None]
    assert history.customer_point_in_time_fact(sales.where("false"), products, customers).collect() == []
