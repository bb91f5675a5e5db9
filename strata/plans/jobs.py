"""Load jobs: feeds to raw tables, raw to cleansed, cleansed to star schema.

Every table is written through a ``TableStore``: staged as a new version,
then committed, so readers never see an empty or partial table and a
failed step keeps the previous contents. Each step appends to the run log
(rows written, seconds, and on failure the error message, class and SQL
state) and then re-raises, which stops the run.

``refresh_warehouse`` runs all three layers under one run id. Started again
with the same run id after a stop, it skips the tables that run already
committed and redoes the rest, so the end state equals one clean run.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.plans import gold
from strata.plans.silver import SILVER_BUILDERS
from strata.schemas import RAW_TABLES
from strata.session import DEFAULT_AS_OF
from strata.sources.catalog import create_layers, register_tables
from strata.sources.feeds import feed_path, feed_table, list_files, parse_lines, read_feed_files, typed_rows
from strata.sources.store import StagedTable, TableStore

RAW, CLEANSED, GOLD, QUARANTINE, WORK = "raw", "cleansed", "gold", "quarantine", "work"
GOLD_TABLES = ("dim_customers", "dim_products", "fct_sales")

# Called with (event, layer, table_name) after a table is staged ("staged")
# and after it is committed ("committed"); an exception raised here stops
# the run at that point.
Hook = Callable[[str, str, str], None]


def _noop(event: str, layer: str, table: str) -> None:
    return None


def run_id_for(as_of: dt.date, label: str = "refresh") -> str:
    """Deterministic run id: a restart with the same date and label resumes it."""
    return f"{label}-{as_of.isoformat()}"


def _step(store: TableStore, run_id: str, step: str, layer: str | None, table: str | None, fn):
    """Run ``fn`` timing it; log a failure with its error details, then re-raise."""
    start = time.perf_counter()
    try:
        return fn(), time.perf_counter() - start
    except Exception as err:
        store.log(run_id, step, layer, table, "failed", None, time.perf_counter() - start, "failed", err)
        store.flush_log()
        raise


def _in_parallel(items: list, fn) -> list:
    """Run ``fn`` on every item from concurrent threads, so that independent
    Spark jobs share the cluster instead of queueing behind each other.
    Results keep the order of ``items``; the first error (in that order) is
    raised after all have finished."""
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(len(items), 8)) as pool:
        futures = [pool.submit(fn, i) for i in items]
        wait(futures)
    for f in futures:
        if f.exception() is not None:
            raise f.exception()
    return [f.result() for f in futures]


def _commit_each(store: TableStore, run_id: str, step: str, staged: list[tuple[StagedTable, float]], hook: Hook) -> None:
    """Make tables current, one after another, once all of them are staged."""
    for table, secs in staged:
        store.commit([table], run_id)
        store.log(run_id, step, table.layer, table.table_name, "written", table.rows, secs)
        hook("committed", table.layer, table.table_name)


# ------------------------------------------------------------------- raw

SUMMARY_SCHEMA = StructType([
    StructField("file_path", StringType()), StructField("table_name", StringType()),
    StructField("loaded_rows", LongType()), StructField("rejected_rows", LongType()),
    StructField("status", StringType()),
])


def load_bronze(spark: SparkSession, lines: DataFrame, store: TableStore, run_id: str,
                max_errors: int | None = 10, has_line_numbers: bool = True,
                skip: set[tuple[str, str]] | None = None, hook: Hook = _noop,
                files: DataFrame | None = None) -> DataFrame:
    """Parse a delivery of feed lines into the raw tables.

    ``lines`` has ``file_path``, ``line`` (and ``line_no``). The parsed
    lines are staged once, which fixes the parse for the later passes and
    cuts the lineage. A file fails when it has more than ``max_errors``
    rejected lines (no cap when None); a raw table is replaced from its
    files only when none of them failed, otherwise it is left unchanged.
    Rejected lines go to the quarantine table. ``files`` (``file_path``) lists the
    delivered files where lines don't name them all; a file with no more than a
    header empties its table. Part files in a folder named as a feed count as one
    file. Files of unknown name are logged and otherwise ignored. Returns one row
    per file: ``file_path, table_name, loaded_rows, rejected_rows, status``.
    """
    skip = skip or set()
    parsed_stage, _ = _step(store, run_id, "parse_feeds", WORK, "parsed_lines",
                            lambda: store.stage(parse_lines(lines, has_line_numbers), WORK, "parsed_lines", run_id))
    parsed = spark.read.parquet(parsed_stage.path)
    over = F.col("rejected_rows") > F.lit(max_errors) if max_errors is not None else F.lit(False)
    # The feed of a path is worked out once for each file, not for each of its lines. Paths are compared null-safely, since
    # the planner would move another join's null check, and the feed's pattern with it, down to the lines.
    delivered_files = ((lines if files is None else files).select("file_path").distinct()
                       .select(feed_path(F.col("file_path")).alias("file_path")).distinct())
    counts = (parsed.groupBy("file_path")
              .agg(F.count_if(F.col("reason").isNull()).alias("loaded"),
                   F.count_if(F.col("reason").isNotNull()).alias("rejected"))
              .groupBy(feed_path(F.col("file_path")).alias("counted_path"))
              .agg(F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")))
    summary = (delivered_files.join(counts, F.col("file_path").eqNullSafe(F.col("counted_path")), "left")
               .select("file_path", feed_table(F.col("file_path")).alias("table_name"),
                       F.coalesce("loaded", F.lit(0)).alias("loaded_rows"),
                       F.coalesce("rejected", F.lit(0)).alias("rejected_rows"))
               .withColumn("status", F.when(over, F.lit("failed")).otherwise(F.lit("ok"))))
    found = summary.collect()  # one row per feed file
    for r in found:
        if r["table_name"] is None:
            store.log(run_id, "load_feed_file", RAW, None, "unknown_file", 0, 0.0, source=r["file_path"])
    files = [r for r in found if r["table_name"] is not None]
    for r in files:
        store.log(run_id, "load_feed_file", RAW, r["table_name"], r["status"], r["loaded_rows"], 0.0,
                  "failed" if r["status"] == "failed" else "ok", source=r["file_path"])
    failed = {r["table_name"] for r in files if r["status"] == "failed"}
    delivered = {r["table_name"] for r in files}

    if (QUARANTINE, "rejected_lines") not in skip:
        quarantined = parsed.where(F.col("reason").isNotNull()) \
            .select("file_path", "line_no", "reason", "column_name", "line")
        staged, secs = _step(store, run_id, "quarantine", QUARANTINE, "rejected_lines",
                             lambda: store.stage(quarantined, QUARANTINE, "rejected_lines", run_id))
        store.commit([staged], run_id)
        store.log(run_id, "quarantine", QUARANTINE, "rejected_lines", "written", staged.rows, secs)

    to_write = []
    for table in RAW_TABLES:
        if table not in delivered:
            continue
        if table in failed:
            store.log(run_id, "load_bronze", RAW, table, "left_unchanged", 0, 0.0, "failed")
        elif (RAW, table) in skip:
            store.log(run_id, "load_bronze", RAW, table, "skipped", store.current()[(RAW, table)].rows, 0.0)
        else:
            to_write.append(table)

    def stage(table: str) -> tuple[StagedTable, float]:
        staged = _step(store, run_id, "load_bronze", RAW, table,
                       lambda: store.stage(typed_rows(parsed, table), RAW, table, run_id))
        hook("staged", RAW, table)
        return staged

    try:
        _commit_each(store, run_id, "load_bronze", _in_parallel(to_write, stage), hook)
    finally:
        store.flush_log()
    return spark.createDataFrame([tuple(r) for r in files], SUMMARY_SCHEMA)


def load_bronze_files(spark: SparkSession, paths: list[str] | str, store: TableStore, run_id: str,
                      max_errors: int | None = 10, **kwargs) -> DataFrame:
    """``load_bronze`` for CSV feed files (or folders of part files)."""
    return load_bronze(spark, read_feed_files(spark, paths), store, run_id, max_errors,
                       has_line_numbers=False, files=list_files(spark, paths), **kwargs)


def seed_raw(store: TableStore, raw_tables: dict[str, DataFrame], run_id: str) -> None:
    """Store already typed raw tables (for example, an existing raw layer), in one commit."""
    store.commit(_in_parallel(list(raw_tables), lambda name: store.stage(raw_tables[name], RAW, name, run_id)), run_id)


def _stage_empty_tables(spark: SparkSession, store: TableStore, layer: str, run_id: str, as_of: dt.date) -> list[StagedTable]:
    from strata.schemas import RAW_SCHEMAS
    staged = []
    for table, schema in RAW_SCHEMAS.items():
        empty = spark.createDataFrame([], schema)
        df = empty if layer == RAW else SILVER_BUILDERS[table](empty, as_of)
        staged.append(store.stage(df, layer, table, run_id))
    return staged


def create_empty_tables(spark: SparkSession, store: TableStore, layer: str, run_id: str = "create",
                        as_of: dt.date = DEFAULT_AS_OF) -> list[str]:
    """Commit an empty table with the declared schema for every raw table
    (``layer`` raw) or every cleansed table (``layer`` cleansed), replacing
    what is current. Cleansed schemas are those the builders produce."""
    staged = _stage_empty_tables(spark, store, layer, run_id, as_of)
    store.commit(staged, run_id)
    return [s.table_name for s in staged]


def create_layers_afresh(spark: SparkSession, store: TableStore, run_id: str = "create", as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Drop the raw, cleansed and gold layers with all their tables, and create them again.

    The raw and the cleansed layer get their six empty tables each; gold has none until it is published. A new store, without any layer,
    is set up in the same way. Returns ``layer, table_name, table_columns, removed_rows`` for each new table, with the number of
    rows of the dropped table of that name.
    """
    before = store.current()
    staged = [t for layer in (RAW, CLEANSED) for t in _stage_empty_tables(spark, store, layer, run_id, as_of)]
    create_layers(spark, (RAW, CLEANSED, GOLD), reset=True)
    store.reset([RAW, CLEANSED, GOLD], staged, run_id)
    register_tables(spark, store, [RAW, CLEANSED])
    columns = lambda t: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in store.open(t).schema)
    rows = [(t.layer, t.table_name, columns(t), before[t.layer, t.table_name].rows if (t.layer, t.table_name) in before else 0) for t in staged]
    return spark.createDataFrame(rows, "layer string, table_name string, table_columns string, removed_rows bigint")


# -------------------------------------------------------------- cleansed

def load_silver(spark: SparkSession, store: TableStore, run_id: str, as_of: dt.date = DEFAULT_AS_OF,
                skip: set[tuple[str, str]] | None = None, hook: Hook = _noop,
                raw_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Refresh the six cleansed tables from the raw tables.

    Raw tables are read from the store unless given as ``raw_tables``.
    Every row is stamped with ``as_of``. Tables are committed only once all are
    staged: a failure is logged and stops the run, and every table keeps its
    previous contents. Returns ``table_name, rows_written`` per table.
    """
    skip = skip or set()
    batch_start = time.perf_counter()
    out = []

    def _raw(table: str) -> DataFrame:
        return raw_tables[table] if raw_tables is not None else store.read(RAW, table)

    def stage(table: str) -> tuple[StagedTable, float]:
        build = SILVER_BUILDERS[table]
        staged = _step(store, run_id, "load_silver", CLEANSED, table,
                       lambda: store.stage(build(_raw(table), as_of), CLEANSED, table, run_id))
        hook("staged", CLEANSED, table)
        return staged

    for table in SILVER_BUILDERS:
        if (CLEANSED, table) in skip:
            store.log(run_id, "load_silver", CLEANSED, table, "skipped", store.current()[(CLEANSED, table)].rows, 0.0)
    try:
        staged = _in_parallel([t for t in SILVER_BUILDERS if (CLEANSED, t) not in skip], stage)
        _commit_each(store, run_id, "load_silver", staged, hook)
        out = [(t, store.current()[(CLEANSED, t)].rows) for t in SILVER_BUILDERS]
    finally:
        store.flush_log()
    store.log(run_id, "load_silver", CLEANSED, None, "batch", sum(r for _, r in out),
              time.perf_counter() - batch_start)
    store.flush_log()
    return spark.createDataFrame(out, "table_name string, rows_written bigint")


# ------------------------------------------------------------------ gold

def publish_gold(spark: SparkSession, store: TableStore, run_id: str,
                 skip: set[tuple[str, str]] | None = None, hook: Hook = _noop,
                 register: bool = True) -> DataFrame:
    """Build and store the two dimensions and the fact, committed together.

    The fact is built from the staged dimensions, so its keys match them;
    all three become current in one commit, only when all three are built.
    With ``register`` the current tables are then published in the catalog
    as ``gold.<table>``. Returns ``table_name, row_count``.
    """
    skip = skip or set()
    if all((GOLD, t) in skip for t in GOLD_TABLES):
        current = store.current()
        for t in GOLD_TABLES:
            store.log(run_id, "publish_gold", GOLD, t, "skipped", current[(GOLD, t)].rows, 0.0)
        store.flush_log()
        rows = [(t, current[(GOLD, t)].rows) for t in GOLD_TABLES]
    else:
        c = {t: store.read(CLEANSED, t) for t in RAW_TABLES}
        start = time.perf_counter()

        def dimension(name: str) -> StagedTable:
            df = (gold.dim_customers(c["crm_cust_info"], c["erp_cust_az12"], c["erp_loc_a101"])
                  if name == "dim_customers" else gold.dim_products(c["crm_prd_info"], c["erp_px_cat_g1v2"]))
            staged = store.stage(df, GOLD, name, run_id)
            hook("staged", GOLD, name)
            return staged

        def build() -> list[StagedTable]:
            dc, dp = _in_parallel(["dim_customers", "dim_products"], dimension)
            fact = gold.fct_sales(c["crm_sales_details"], spark.read.parquet(dc.path), spark.read.parquet(dp.path))
            fc = store.stage(fact, GOLD, "fct_sales", run_id)
            hook("staged", GOLD, "fct_sales")
            return [dc, dp, fc]

        staged, secs = _step(store, run_id, "publish_gold", GOLD, None, build)
        store.commit(staged, run_id)
        for s in staged:
            store.log(run_id, "publish_gold", GOLD, s.table_name, "written", s.rows, secs)
            hook("committed", GOLD, s.table_name)
        store.log(run_id, "publish_gold", GOLD, None, "batch", sum(s.rows for s in staged),
                  time.perf_counter() - start)
        store.flush_log()
        rows = [(s.table_name, s.rows) for s in staged]
    if register:
        register_tables(spark, store, [GOLD], gold.COLUMN_COMMENTS, gold.TABLE_COMMENTS)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------- refresh

def refresh_warehouse(spark: SparkSession, feeds: list[str] | str, store: TableStore,
                      as_of: dt.date = DEFAULT_AS_OF, run_id: str | None = None,
                      max_errors: int | None = None, hook: Hook = _noop) -> DataFrame:
    """Feeds to raw, cleansed and star-schema tables in one run.

    ``feeds`` are CSV feed files or folders. A run that stopped is resumed when it is
    started again with the same run id and the same files (path, size and time):
    tables it has committed are skipped, the others redone. After a finished run, or
    with other files, everything is loaded anew. Returns ``layer, table_name,
    row_count`` for the 15 tables of the run.
    """
    run_id = run_id or run_id_for(as_of)
    delivery = str(list_files(spark, feeds).agg(F.count("*"), F.sum(
        F.xxhash64("file_path", "length", "modificationTime").cast("decimal(38,0)"))).first())
    starts = (store.run_log(run_id).where((F.col("step") == "refresh") & F.col("action").isin("started", "finished"))
              .orderBy(F.desc("sequence")).limit(1).collect())
    resumes = bool(starts) and starts[0]["action"] == "started" and starts[0]["source"] == delivery
    done = set(store.committed_in_run(run_id, starts[0]["sequence"])) if resumes else set()
    store.log(run_id, "refresh", None, None, "resumed" if resumes else "started", None, 0.0, source=delivery)
    store.flush_log()

    start = time.perf_counter()
    raw_done = all((RAW, t) in done for t in RAW_TABLES)
    if not raw_done:
        load_bronze_files(spark, feeds, store, run_id, max_errors, skip=done, hook=hook)
    else:
        for t in RAW_TABLES:
            store.log(run_id, "load_bronze", RAW, t, "skipped", store.current()[(RAW, t)].rows, 0.0)
    raw_rows = sum(store.current()[(RAW, t)].rows for t in RAW_TABLES if (RAW, t) in store.current())
    store.log(run_id, "load_bronze", RAW, None, "batch", raw_rows, time.perf_counter() - start)

    load_silver(spark, store, run_id, as_of, skip=done, hook=hook)
    publish_gold(spark, store, run_id, skip=done, hook=hook)
    store.log(run_id, "refresh", None, None, "finished", None, time.perf_counter() - start)
    store.flush_log()
    return refresh_result(spark, store)


def refresh_result(spark: SparkSession, store: TableStore) -> DataFrame:
    """(layer, table_name, row_count) of the current raw, cleansed and gold tables."""
    rows = [(layer, name, t.rows) for (layer, name), t in sorted(store.current().items())
            if layer in (RAW, CLEANSED, GOLD)]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def load_run_log(store: TableStore, run_id: str) -> DataFrame:
    """Rows written and seconds per raw and cleansed table, plus one batch
    row per layer (``table_name`` null), from the newest entries of a run."""
    log = store.run_log(run_id).where(F.col("layer").isin(RAW, CLEANSED) &
                                      F.col("action").isin("written", "skipped", "batch"))
    latest = log.groupBy("layer", "table_name").agg(
        F.max(F.struct("sequence", "rows_written", "seconds")).alias("e"))
    return latest.select("layer", "table_name", F.col("e.rows_written").alias("rows_written"),
                         F.col("e.seconds").alias("seconds"))


def load_failure_report(store: TableStore, run_id: str) -> DataFrame:
    """The first failing step of a run: step, table, error message, class and state."""
    failures = store.run_log(run_id).where(F.col("status") == "failed") \
        .where(F.col("error_message").isNotNull())
    first = failures.agg(F.min_by(F.struct("step", "layer", "table_name", "error_message",
                                           "error_class", "sql_state", "logged_at"),
                                  F.col("sequence")).alias("f"))
    return first.where(F.col("f").isNotNull()).select("f.*")


def rewritten_tables(store: TableStore, run_id: str) -> DataFrame:
    """Tables a run wrote since it was last started or resumed, with how many times."""
    log = store.run_log(run_id)
    since = log.where((F.col("step") == "refresh") & F.col("action").isin("started", "resumed")).agg(F.max("sequence")).first()[0]
    return (log.where((F.col("action") == "written") & (F.col("sequence") > F.lit(since or 0)))
            .groupBy("layer", "table_name").agg(F.count(F.lit(1)).alias("writes")))
