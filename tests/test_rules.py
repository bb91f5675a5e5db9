"""Cleansing rules on small hand-made rows, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import rules as R
from strata.plans import silver
from strata.session import DEFAULT_AS_OF

# (sales, quantity, price) -> (sales out, price out)
REPAIRS = [
    ((50, 2, 25), (50, 25)), ((None, 2, 25), (50, 25)), ((0, 2, 25), (50, 25)),
    ((-50, 2, 25), (50, 25)), ((60, 2, 25), (50, 25)), ((50, 2, None), (50, 25)),
    ((50, 2, -25), (50, 25)), ((60, 2, -25), (50, 30)), ((50, 2, 0), (0, 25)),
    ((7, 2, None), (7, 3)), ((-7, 2, None), (None, -3)), ((None, 2, None), (None, None)),
    ((50, 0, None), (50, None)), ((50, 0, 25), (0, 25)), ((50, None, 25), (50, 25)),
    ((50, -2, 25), (-50, 25)),
]


def test_sales_and_price_repairs(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "s int, q int, p int")
    got = df.select(R.repair_sales("s", "q", "p").alias("s2"), R.repair_price("s", "q", "p").alias("p2")).collect()
    assert [tuple(r) for r in got] == [e for _, e in REPAIRS]


@pytest.mark.parametrize("value,expected", [
    (20240229, dt.date(2024, 2, 29)), (0, None), (2013015, None), (201301050, None), (None, None),
    (20130230, None), (-2013010, None), (18991231, dt.date(1899, 12, 31)),
])
def test_parse_int_date(spark, value, expected):
    df = spark.createDataFrame([(value,)], "d int")
    assert df.select(R.parse_int_date("d")).first()[0] == expected


@pytest.mark.parametrize("value,expected", [
    (" s", "Single"), ("m ", "Married"), ("Single", "N/A"), ("", "N/A"), (None, "N/A"), ("\ts", "N/A"),
])
def test_marital_status(spark, value, expected):
    df = spark.createDataFrame([(value,)], "c string")
    assert df.select(R.decode("c", R.MARITAL_STATUS_CODES)).first()[0] == expected


def test_gender_rules_differ(spark):
    df = spark.createDataFrame([("Female",), (" male ",), ("U",)], "g string")
    crm = [r[0] for r in df.select(R.decode("g", R.CRM_GENDER_CODES)).collect()]
    erp = [r[0] for r in df.select(R.decode("g", R.ERP_GENDER_CODES)).collect()]
    assert crm == ["N/A", "N/A", "N/A"]
    assert erp == ["Female", "Male", "N/A"]


@pytest.mark.parametrize("key,cat,num", [
    ("AB-CD-X-1", "AB_CD", "X-1"), ("AB-C", "AB_C", ""), (None, None, None),
])
def test_product_key_split(spark, key, cat, num):
    df = spark.createDataFrame([(key,)], "k string")
    assert tuple(df.select(R.extract_category_id("k"), R.extract_product_number("k")).first()) == (cat, num)


@pytest.mark.parametrize("value,expected", [
    ("NASAW1", "AW1"), ("nasAW1", "AW1"), ("NASNAS1", "NAS1"), ("NAS", ""), (" NAS1", " NAS1"), (None, None),
])
def test_strip_prefix(spark, value, expected):
    df = spark.createDataFrame([(value,)], "c string")
    assert df.select(R.strip_prefix("c", "NAS")).first()[0] == expected


@pytest.mark.parametrize("value,expected", [
    (" USA ", "United States"), ("de", "Germany"), ("  ", "n/a"), (None, "n/a"), (" France", "France"),
    ("Ünïted Kingdöm ", "Ünïted Kingdöm"),
])
def test_standardize_country(spark, value, expected):
    df = spark.createDataFrame([(value,)], "c string")
    assert df.select(R.standardize_country("c")).first()[0] == expected


def test_future_birthdates(spark):
    df = spark.createDataFrame([(DEFAULT_AS_OF,), (DEFAULT_AS_OF + dt.timedelta(days=1),), (dt.date(1900, 1, 1),)],
                               "b date")
    assert [r[0] for r in df.select(R.null_after("b", DEFAULT_AS_OF)).collect()] == [
        DEFAULT_AS_OF, None, dt.date(1900, 1, 1)]


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None)], "a string, b string")
    assert [r[0] for r in df.select(R.prefer_source("a", "b")).collect()] == ["Male", "Female", "N/A"]


def test_audit_stamp_is_utc_midnight(spark):
    got = spark.range(1).select(F.unix_seconds(R.audit_stamp(dt.date(2026, 1, 1)))).first()[0]
    assert got == 1767225600


def test_newest_customer_version(spark):
    rows = [(1, "K", "a", "x", "S", "F", dt.date(2024, 1, 1)),
            (1, "K", "b", "x", "S", "F", dt.date(2024, 1, 2)),
            (1, "K", "c", "x", "S", "F", None),
            (2, "K2", "only", "x", "M", "M", None),
            (None, "K3", "gone", "x", "M", "M", dt.date(2024, 1, 1)),
            (3, "K4", "same", "x", "M", "M", dt.date(2024, 1, 1)),
            (3, "K4", "same", "x", "M", "M", dt.date(2024, 1, 1))]
    raw = spark.createDataFrame(rows, "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
                                      "cst_marital_status string, cst_gndr string, cst_create_date date")
    out = {r["cst_id"]: r["cst_firstname"] for r in silver.silver_crm_customers(raw).collect()}
    assert out == {1: "b", 2: "only", 3: "same"}


def test_end_dates_from_next_version(spark):
    rows = [(1, "AA-BB-X", "n", 1, "M", dt.date(2023, 3, 1), None),
            (2, "aa-bb-x ", "n", 1, "M", dt.date(2024, 3, 1), dt.date(1990, 1, 1)),
            (3, "CC-DD-Y", "n", 1, "M", dt.date(2024, 1, 1), None),
            (4, "CC-DD-Y", "n", 2, "M", dt.date(2024, 1, 1), None),
            (5, None, "n", 1, "M", dt.date(2020, 1, 1), None),
            (6, None, "n", 1, "M", dt.date(2021, 1, 1), None)]
    raw = spark.createDataFrame(rows, "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                                      "prd_start_dt date, prd_end_dt date")
    out = {r["prd_id"]: r["prd_end_dt"] for r in silver.silver_crm_products(raw).collect()}
    assert out == {1: dt.date(2024, 2, 29), 2: None, 3: dt.date(2023, 12, 31), 4: None,
                   5: dt.date(2020, 12, 31), 6: None}


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), ("2023-13-01", None), ("2023-1-01", None),
    (" 2023-01-01", None), ("2023-01-01 ", None), ("", None), (None, None), ("0000-01-01", None),
    ("1899-12-31", dt.date(1899, 12, 31)),
])
def test_parse_iso_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(R.parse_iso_date("t")).first()[0] == expected


def test_int_date_matches_text_parser_over_a_century(spark):
    days = spark.range(19500101, 20500101).select(F.col("id").cast("int").alias("d"))
    diff = days.where(~R.parse_int_date("d").eqNullSafe(F.try_to_date(F.col("d").cast("string"), "yyyyMMdd")))
    assert diff.count() == 0


def test_shuffle_sizing_grows_with_input():
    from strata.session import conf_for_shuffle_size
    assert conf_for_shuffle_size(10 * 1024 ** 3)["spark.sql.shuffle.partitions"] == "200"
    assert conf_for_shuffle_size(100 * 1024 ** 4)["spark.sql.shuffle.partitions"] == str(100 * 1024 * 4)
