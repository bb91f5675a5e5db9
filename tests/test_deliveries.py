"""Deliveries applied to a stored warehouse, against one built anew from the merged raw tables."""

from collections import defaultdict

from strata import queries
from strata.functions.rules import norm
from strata.plans import jobs
from strata.session import scratch_dir
from strata.sources.store import TableStore


def _text(value):
    return value.rstrip(" ").upper() if isinstance(value, str) else value


def _keys(before: dict[int, tuple], rows: list[tuple], group, highest: int) -> dict[int, tuple]:
    """The rule for surrogate keys, one row after another: ``rows`` are in the dimension's order."""
    free, waiting, after = sorted(before), [], {}
    for row in rows:
        same = next((k for k in free if before[k] == row), None)
        if same is None:
            waiting.append(row)
        else:
            after[same] = row
            free.remove(same)
    by_group = defaultdict(list)
    for key in free:
        by_group[group(before[key])].append(key)
    for row in waiting:
        keys = by_group[group(row)]
        if not keys:
            highest += 1
        after[keys.pop(0) if keys else highest] = row
    return after


def _rows(df) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def _lines(spark, folder: str, **files: list[str]):
    """Feed lines of a delivery, made up for the test."""
    names = {"customers": "cust_info.csv", "products": "prd_info.csv", "sales": "sales_details.csv", "countries": "LOC_A101.csv"}
    rows = [(f"{folder}/{names[n]}", i, line) for n, found in files.items() for i, line in enumerate(["header", *found], 1)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_many_changes_are_written_together(spark):
    store = TableStore(spark, scratch_dir(spark, "changes-test"), new=True)
    store.write(spark.createDataFrame([(None, 0), (1, 0)], "k int, v int"), "x", "t", "0")
    for i in range(1, 12):
        rows = spark.createDataFrame([(None, i), (i, i)], "k int, v int")
        store.commit([store.stage_change(rows, "x", "t", str(i), gone=rows.select("k"))], str(i))
        table = TableStore(spark, store.root).current()[("x", "t")]
        assert table == store.current()[("x", "t")] and table.rows == i + 1 and len(table.changes) == i % 9
        assert sorted((r.k or 0, r.v) for r in store.read("x", "t").collect()) == [(0, i), *((k, k) for k in range(1, i + 1))]


def test_known_number_of_replaced_rows(spark):
    """A table isn't read to count the rows that a change replaces where the caller knows their number."""
    store = TableStore(spark, scratch_dir(spark, "changes-test"), new=True)
    jobs.seed_raw(store, {name: spark.createDataFrame([(1, 0), (1, 1), (2, 0)], "k int, v int") for name in ("a", "b")}, "0")
    assert store.commits().select("sequence").distinct().count() == 1
    rows = spark.createDataFrame([(1, 5)], "k int, v int")
    for name, removed in (("a", 2), ("b", None)):
        store.commit([store.stage_change(rows, "raw", name, "1", rows.select("k"), removed)], "1")
        assert store.current()[("raw", name)].rows == 2
        assert sorted(map(tuple, store.read("raw", name).collect())) == [(1, 5), (2, 0)]


def test_sales_by_country_and_category_of_keys(spark):
    """Null keys, null names and null amounts count; a key without a dimension row gives null."""
    from strata.plans import reports

    fact = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (2, 1, None), (None, 1, 3), (1, None, None), (9, 9, 1)], "customer_key long, product_key long, sales_amount int")
    customers = spark.createDataFrame([(1, "France"), (2, None)], "customer_key long, country string")
    products = spark.createDataFrame([(1, "Garden")], "product_key long, category string")
    found = {tuple(r) for r in reports.sales_by_country_category(fact, customers, products).collect()}
    assert found == {("France", "Garden", 2, 10), (None, "Garden", 2, 3), ("France", None, 1, None), (None, None, 1, 1)}
