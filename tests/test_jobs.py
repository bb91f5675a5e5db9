"""Load jobs against a table store in a new temporary folder."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.schemas import RAW_SCHEMAS
from strata.sources.store import TableStore
from strata.sources.tables import read_raw_tables
from strata import queries
from tests.oracle import normalise


def test_commit_makes_tables_visible_together(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    a = store.stage(spark.range(3), "gold", "a", "r1")
    b = store.stage(spark.range(5), "gold", "b", "r1")
    assert store.current() == {}
    store.commit([a, b], "r1")
    assert {k: v.rows for k, v in store.current().items()} == {("gold", "a"): 3, ("gold", "b"): 5}
    c = store.stage(spark.range(7), "gold", "a", "r2")
    assert store.read("gold", "a").count() == 3  # staged, not committed
    store.commit([c], "r2")
    assert store.read("gold", "a").count() == 7


def test_load_bronze_writes_ok_tables_and_keeps_failed_ones(spark, tmp_dir):
    # Made-up feed lines for the test: one good customer file, one sales file
    # with two bad lines and an error cap of one.
    lines = [
        ("d/source_crm/cust_info.csv", 1, "cst_id,cst_key,a,b,c,d,e\r"),
        ("d/source_crm/cust_info.csv", 2, "1,CU1, Ann ,Lee,S,F,2024-01-31\r"),
        ("d/source_crm/cust_info.csv", 3, "2,CU2,Bo,Li,\"M,F\",F,2024-02-01\r"),
        ("d/source_crm/sales_details.csv", 1, "h"),
        ("d/source_crm/sales_details.csv", 2, "SO1,P1,1,20240101,20240102,20240103,10,1,10"),
        ("d/source_crm/sales_details.csv", 3, "SO2,P1, 1,20240101,20240102,20240103,10,1,10"),
        ("d/source_crm/sales_details.csv", 4, "SO3,P1,1,20240101,20240102,20240103,1.5e3,1,10"),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    store = TableStore(spark, tmp_dir)
    store.write(spark.createDataFrame([], RAW_SCHEMAS["crm_sales_details"]),
                "raw", "crm_sales_details", "before")
    summary = {r["table_name"]: r for r in jobs.load_bronze(spark, df, store, "r1", max_errors=1).collect()}
    assert (summary["crm_cust_info"]["loaded_rows"], summary["crm_cust_info"]["rejected_rows"]) == (1, 1)
    assert summary["crm_cust_info"]["status"] == "ok"
    assert summary["crm_sales_details"]["status"] == "failed"
    cust = store.read("raw", "crm_cust_info").collect()
    assert [(r["cst_id"], r["cst_firstname"], r["cst_lastname"]) for r in cust] == [(1, " Ann ", "Lee")]
    assert store.read("raw", "crm_sales_details").count() == 0  # left unchanged
    reasons = {(r["line_no"], r["reason"], r["column_name"])
               for r in store.read("quarantine", "rejected_lines").collect()}
    assert reasons == {(3, "field_count", None), (3, "bad_integer", "sls_cust_id"),
                       (4, "bad_integer", "sls_sales")}


def test_load_silver_twice_gives_same_tables(spark, sf0001, tmp_dir):
    store = TableStore(spark, tmp_dir)
    raw = read_raw_tables(spark, sf0001)
    first = sorted(tuple(r) for r in jobs.load_silver(spark, store, "a", raw_tables=raw).collect())
    snap = {t: normalise(store.read("cleansed", t).collect()) for t in raw}
    second = sorted(tuple(r) for r in jobs.load_silver(spark, store, "b", raw_tables=raw).collect())
    assert first == second
    assert snap == {t: normalise(store.read("cleansed", t).collect()) for t in raw}


def test_failed_step_keeps_previous_contents_and_is_reported(spark, sf0001, tmp_dir):
    store = TableStore(spark, tmp_dir)
    raw = read_raw_tables(spark, sf0001)
    jobs.load_silver(spark, store, "good", raw_tables=raw)
    before = store.read("cleansed", "crm_cust_info").count()
    broken = dict(raw)
    # An id that overflows when multiplied makes the step fail under ANSI rules.
    broken["crm_sales_details"] = raw["crm_sales_details"].withColumn("sls_quantity", F.lit(2147483647)) \
        .withColumn("sls_price", F.lit(2147483647))
    with pytest.raises(Exception):
        jobs.load_silver(spark, store, "bad", raw_tables=broken)
    assert store.read("cleansed", "crm_cust_info").count() == before
    report = jobs.load_failure_report(store, "bad").first()
    assert report["table_name"] == "crm_sales_details"
    assert report["error_class"] and "OVERFLOW" in report["error_class"]


def test_empty_tables_have_declared_schemas(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    assert len(jobs.create_empty_tables(spark, store, "raw")) == 6
    jobs.create_empty_tables(spark, store, "cleansed")
    assert store.read("raw", "crm_sales_details").schema == RAW_SCHEMAS["crm_sales_details"]
    cleansed = store.read("cleansed", "crm_prd_info")
    assert cleansed.count() == 0
    assert cleansed.columns == ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                                "prd_start_dt", "prd_end_dt", "dwh_create_date"]


def test_command_line_query(spark, sf0001, tmp_dir):
    from strata.cli import main
    out = f"{tmp_dir}/report"
    assert main(["query", "current_products_by_category_line", "--source", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == queries.current_products_by_category_line(spark, sf0001).count()


def test_command_line_creates_empty_tables_once(spark, tmp_dir):
    from strata.cli import main
    assert main(["create", "--store", tmp_dir]) == 0
    current = TableStore(spark, tmp_dir).current()
    assert len(current) == 12 and {t.rows for t in current.values()} == {0}
    with pytest.raises(SystemExit):
        main(["create", "--store", tmp_dir])


def test_scratch_folders_follow_the_checkpoint_folder_set_on_the_context(spark):
    from strata.session import checkpoint_root
    if not spark.conf.get("spark.checkpoint.dir", None):
        assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()


def test_new_store_and_reopened_store_agree(spark, tmp_dir):
    fresh = TableStore(spark, tmp_dir, new=True)
    assert fresh.current() == {}
    fresh.write(spark.range(2), "gold", "t", "r1")
    assert TableStore(spark, tmp_dir).current()[("gold", "t")].rows == 2


def test_publish_gold_registers_catalog_names(spark, sf0001):
    counts = {r["table_name"]: r["row_count"] for r in queries.publish_gold(spark, sf0001).collect()}
    for name in ("dim_customers", "dim_products", "fct_sales"):
        assert spark.table(f"gold.{name}").count() == counts[name]
        assert all(c.description for c in spark.catalog.listColumns(f"gold.{name}"))
    assert spark.sql("SELECT count(*) FROM gold.fct_sales f JOIN gold.dim_products p "
                     "ON f.product_key = p.product_key").first()[0] <= counts["fct_sales"]


def _deliver(folder, **files):
    """Feed files made up for a test, with a header line each."""
    for name, lines in files.items():
        path = os.path.join(folder, "source", name + ".csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(["header", *lines]) + "\n")
    return folder


CUSTOMER = "{0},CU{0},Ann,Lee,S,F,2024-01-31"
EMPTY = {"prd_info": [], "CUST_AZ12": [], "LOC_A101": [], "PX_CAT_G1V2": []}


def test_two_deliveries_on_one_date_and_a_header_only_feed(spark, tmp_dir):
    store = TableStore(spark, os.path.join(tmp_dir, "store"))
    first = _deliver(os.path.join(tmp_dir, "a"), cust_info=[CUSTOMER.format(1), ""], notes=["x"],
                     sales_details=["SO1,P1,1,20240101,20240102,20240103,10,1,10"], **EMPTY)
    jobs.refresh_warehouse(spark, first, store)
    assert store.read("raw", "crm_cust_info").count() == store.read("raw", "crm_sales_details").count() == 1
    assert [r["reason"] for r in store.read("quarantine", "rejected_lines").collect()] == ["field_count"]  # the blank line
    log = store.run_log().where("action = 'unknown_file'").collect()
    assert [r["source"].rsplit("/", 1)[1] for r in log] == ["notes.csv"]
    second = _deliver(os.path.join(tmp_dir, "b"), cust_info=[CUSTOMER.format(i) for i in (2, 3)], sales_details=[], **EMPTY)
    jobs.refresh_warehouse(spark, second, store)
    assert sorted(r["cst_id"] for r in store.read("cleansed", "crm_cust_info").collect()) == [2, 3]
    assert store.read("raw", "crm_sales_details").count() == 0


def test_nothing_is_committed_after_a_failed_step(spark, sf0001, tmp_dir):
    store = TableStore(spark, tmp_dir)
    raw = read_raw_tables(spark, sf0001)
    raw["crm_cust_info"] = raw["crm_cust_info"].drop("cst_id")
    with pytest.raises(Exception):
        jobs.load_silver(spark, store, "r", raw_tables=raw)
    assert store.current() == {}


def test_layers_are_set_up_afresh(spark, sf0001):
    from strata import queries
    from strata.plans import jobs
    from strata.session import scratch_dir
    from strata.sources.store import TableStore
    from strata.sources.tables import read_raw_tables

    store = TableStore(spark, scratch_dir(spark, "layers-test"))
    first = jobs.create_layers_afresh(spark, store).collect()  # a new warehouse without any layer
    assert len(first) == 12 and {r.removed_rows for r in first} == {0}
    assert {r.table_name: r.table_columns for r in first if r.layer == "cleansed"}["erp_loc_a101"] == "cid string, cntry string, dwh_create_date timestamp"
    raw = read_raw_tables(spark, sf0001)
    jobs.seed_raw(store, raw, "load")
    jobs.load_silver(spark, store, "load", queries.AS_OF)
    jobs.publish_gold(spark, store, "load")
    old = store.current()
    removed = {(r.layer, r.table_name): r.removed_rows for r in jobs.create_layers_afresh(spark, store, "again").collect()}
    assert removed == {k: t.rows for k, t in old.items() if k[0] != "gold"}
    assert removed["raw", "crm_sales_details"] == raw["crm_sales_details"].count()
    assert set(TableStore(spark, store.root).current()) == set(store.current()) == set(removed)
    assert all(store.read(*k).count() == 0 for k in removed) and spark.catalog.listTables("gold") == []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old["gold", "fct_sales"].path)
    assert not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    jobs.load_silver(spark, store, "next", queries.AS_OF, raw_tables=raw)  # the loads can fill the new tables
    assert store.read("cleansed", "crm_cust_info").count() > 0


def test_published_columns_are_described(spark, sf0001):
    from strata import queries

    rows = queries.gold_data_catalog(spark, sf0001).collect()
    assert len(rows) == 30 and all(r.description.strip() for r in rows)
    customers = queries.dim_customers(spark, sf0001)
    expected = {c: customers.where(f"{c} is not null").count() for c in customers.columns}
    assert {r.column_name: r.filled_rows for r in rows if r.table_name == "dim_customers"} == expected
    assert [r.column_name for r in sorted(rows, key=lambda r: r.position) if r.table_name == "dim_customers"] == customers.columns
    queries.publish_gold(spark, sf0001)  # again, on names that exist
    shown = {r.col_name: r.comment for r in spark.sql("DESCRIBE gold.dim_customers").collect()}
    assert {r.column_name: r.description for r in rows if r.table_name == "dim_customers"} == shown
