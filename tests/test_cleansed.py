"""Cleansed tables on rows made up for the test, with expected rows worked out by hand."""

import datetime as dt

from strata.plans import checks
from strata.plans.silver import SILVER_BUILDERS
from strata.schemas import RAW_SCHEMAS

AS_OF = dt.date(2026, 1, 1)
DAY = dt.date(2024, 1, 1)


def _cleansed(spark, table, rows):
    found = SILVER_BUILDERS[table](spark.createDataFrame(rows, RAW_SCHEMAS[table]), AS_OF).drop("dwh_create_date")
    return [tuple(r) for r in found.collect()]


def test_customers(spark):
    """The newest version of each id stays; a dated one beats one without a date, and later columns break ties."""
    old, new = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    rows = [(1, "CU1", " Ann ", "Old", "S", "F", old), (1, " CU1", "Ann", " New ", " m ", "x", new), (1, "CU9", "Ann", "Undated", "S", "F", None),
            (2, "CU2", None, "A", None, "m", old), (2, "CU2", None, "B", "s", " f", old), (2, "CU2", None, "B", "s", " f", old),
            (None, "CU3", "No", "Id", "S", "F", new), (4, None, None, None, None, None, None)]
    assert sorted(_cleansed(spark, "crm_cust_info", rows)) == [
        (1, " CU1", "Ann", "New", "Married", "N/A", new), (2, "CU2", None, "B", "Single", "Female", old), (4, None, None, None, "N/A", "N/A", None)]


def test_products(spark):
    """A version ends on the day before the next one of its key, whatever end the feed gives."""
    day = lambda year, month=1, n=1: dt.date(year, month, n)
    rows = [(1, "AB-CD-X-1", "Pen", None, "r ", day(2020), day(2019)), (2, "ab-cd-x-1 ", "Pen", 5, "S", day(2021), None), (3, "AB-CD-X-1", "Pen", -1, "?", day(2021), day(2030)),
            (4, "AB-CE-X-1", "Pen", 2, None, day(2020), None), (5, "AB", None, 1, "M", None, None), (None, None, None, None, "t", day(2020), None)]
    found = {r[0]: r[1:] for r in _cleansed(spark, "crm_prd_info", rows)}
    assert found == {
        1: ("AB_CD", "X-1", "Pen", 0, "Road", day(2020), day(2020, 12, 31)), 2: ("ab_cd", "x-1 ", "Pen", 5, "Other Sales", day(2021), day(2020, 12, 31)),
        3: ("AB_CD", "X-1", "Pen", -1, "N/A", day(2021), None), 4: ("AB_CE", "X-1", "Pen", 2, "N/A", day(2020), None),
        5: ("AB", "", None, 1, "Mountain", None, None), None: (None, None, None, 0, "Touring", day(2020), None)}


def test_demographics(spark):
    rows = [("NASCU1", dt.date(1990, 5, 5), " F "), ("nasCU2", AS_OF, "MALE"), ("CU3", dt.date(2026, 1, 2), "U"), (None, None, None)]
    assert _cleansed(spark, "erp_cust_az12", rows) == [
        ("CU1", dt.date(1990, 5, 5), "Female"), ("CU2", AS_OF, "Male"), ("CU3", None, "N/A"), (None, None, "N/A")]


def test_countries(spark):
    rows = [("CU-1", "DE"), ("cu-2", " usa "), ("CU-3", "  "), ("CU-4", None), ("CU-5", " France ")]
    assert _cleansed(spark, "erp_loc_a101", rows) == [
        ("CU1", "Germany"), ("cu2", "United States"), ("CU3", "n/a"), ("CU4", "n/a"), ("CU5", "France")]


def test_order_lines(spark):
    def line(order_date, amount, quantity, price):
        return ("SO1", "P1", 1, order_date, 20240101, 20240101, amount, quantity, price)

    rows = [line(20240101, 10, 2, 5), line(0, None, 2, 5), line(20230231, 11, 2, -5), line(1234567, 10, 2, None), line(None, 10, 0, 0)]
    found = [(r[3], *r[6:9]) for r in _cleansed(spark, "crm_sales_details", rows)]
    assert found == [(DAY, 10, 2, 5), (None, 10, 2, 5), (None, 10, 2, 5), (None, 10, 2, 5), (None, 0, 0, None)]


def test_due_dates(spark):
    dates = [20240101, 0, 1234567, 20600101, 18991231, None]
    rows = [("SO1", "P1", 1, None, None, d, 1, 1, 1) for d in dates]
    found = checks.check_raw_due_date(spark.createDataFrame(rows, RAW_SCHEMAS["crm_sales_details"])).collect()
    assert sorted((r[0] or 0) for r in found) == [0, 1234567, 18991231, 20600101]
