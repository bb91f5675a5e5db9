"""A folder of versioned Parquet tables with a commit log.

Each write goes to a new version folder that no reader looks at. A version
becomes current only when a commit row naming it is appended to the commit
log, and several tables can be committed by one append. So a reader always
sees a table's previous complete contents or its new complete contents,
never an empty or partial table, and a failed or interrupted write leaves
nothing visible. Version folders are never overwritten: a retry writes a
new one. Readers resolve a table through the log, newest commit first.

A version can also be the one before it with some rows replaced. Then only the
new rows are written, with the keys of the rows that they replace, and a reader puts
both together. So a small delivery costs little, however large the table is.

Layout under ``root``::

    <layer>/<table>/v-<run>-<attempt>/   Parquet files of one version, or
    <layer>/<table>/v-<run>-<attempt>/rows, gone   rows of a change, and keys whose earlier rows it removes
    _commits/                           commit log (Parquet, append only)
    _runs/                              run log (Parquet, append only)
"""

from __future__ import annotations

import datetime as dt
import re
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from strata.operators.joins import rows_among
from strata.operators.materialize import remove_folder

#: A table with this many changes is written as a whole the next time, so that reading it stays quick.
MOST_CHANGES = 8

COMMIT_SCHEMA = StructType([
    StructField("layer", StringType()), StructField("table_name", StringType()),
    StructField("path", StringType()), StructField("rows", LongType()),
    StructField("run_id", StringType()), StructField("committed_at", TimestampType()),
    StructField("sequence", LongType()),
    StructField("changes", ArrayType(StructType([StructField("rows", StringType()), StructField("gone", StringType())]))),
])

RUN_LOG_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("step", StringType()),
    StructField("layer", StringType()), StructField("table_name", StringType()),
    StructField("action", StringType()), StructField("rows_written", LongType()),
    StructField("seconds", DoubleType()), StructField("status", StringType()),
    StructField("error_message", StringType()), StructField("error_class", StringType()),
    StructField("sql_state", StringType()), StructField("logged_at", TimestampType()),
    StructField("sequence", LongType()), StructField("source", StringType()),
])


_CONDITION = re.compile(r"\[([A-Z0-9_]+(?:\.[A-Z0-9_]+)*)\]")
_SQL_STATE = re.compile(r"SQLSTATE: ([0-9A-Z]{5})")


def error_details(error: BaseException) -> tuple[str, str | None, str | None]:
    """(message, error class, SQL state) of a failure.

    Spark errors carry an error class (condition) and SQL state; errors
    raised in the JVM and not converted on the Python side are read through
    their Java exception; other errors give their Python type name.
    """
    condition = getattr(error, "getCondition", None)
    if callable(condition):
        message = getattr(error, "getMessage", lambda: str(error))()
        return message, condition(), error.getSqlState()
    java = getattr(error, "java_exception", None)
    if java is not None:
        message = str(java.getMessage())
        try:
            return message, java.getCondition(), java.getSqlState()
        except Exception:  # not a Spark error class; fall back to the text
            found, state = _CONDITION.search(message), _SQL_STATE.search(message)
            return message, found.group(1) if found else java.getClass().getName(), \
                state.group(1) if state else None
    return str(error), type(error).__name__, None


@dataclass(frozen=True)
class StagedTable:
    """A version of a table: the rows in ``path`` with ``changes`` applied in turn.

    A change is a folder of new rows and, if it removes any, one of keys whose earlier rows no longer count.
    """

    layer: str
    table_name: str
    path: str
    rows: int
    changes: tuple[tuple[str, str | None], ...] = ()


class TableStore:
    """Versioned tables under ``root`` (any Hadoop-compatible path).

    One process writes a store at a time. Its view of the commit log is
    read once and kept up to date by its own commits; ``reload`` re-reads
    it. Staging is safe from several threads (each version has its own
    folder); commits and log writes are serialised.
    """

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """``new`` declares ``root`` a new, empty folder, so the commit log is
        not read until something is committed."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.RLock()
        self._state: dict[tuple[str, str], tuple[StagedTable, str, int]] | None = {} if new else None
        self._pending_log: list[tuple] = []
        self._made: list[tuple[str, str]] = []  # (layer, folder) of every version that this store has written

    # -------------------------------------------------------------- writing
    def _new_folder(self, layer: str, table_name: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table_name}/v-{run_id}-{uuid.uuid4().hex[:8]}"

    def stage(self, df: DataFrame, layer: str, table_name: str, run_id: str,
              partition_by: list[str] | None = None, path: str | None = None) -> StagedTable:
        """Write ``df`` as a new, not yet visible version; count rows while writing."""
        path = path or self._new_folder(layer, table_name, run_id)
        self._made.append((layer, path))
        obs = Observation(f"rows_{layer}_{table_name}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return StagedTable(layer, table_name, path, int(obs.get["rows"]))

    def stage_change(self, rows: DataFrame, layer: str, table_name: str, run_id: str,
                     gone: DataFrame | None = None, removed: int | None = None) -> StagedTable:
        """A new version of a stored table, not yet visible: without the rows that ``gone`` names, and with ``rows``.

        ``gone`` holds values of some of the table's columns; rows that agree with one in all of them go (null equals
        null). Only ``rows`` and ``gone`` are written, except after ``MOST_CHANGES`` changes. A caller that knows how many
        rows go says so with ``removed``; otherwise the table is read to count them.
        """
        before = self.current()[(layer, table_name)]
        folder = self._new_folder(layer, table_name, run_id)
        columns = self.open(before).columns
        if len(before.changes) >= MOST_CHANGES:
            kept = rows_among(self.open(before), gone, "left_anti") if gone is not None else self.open(before)
            return self.stage(kept.unionByName(rows.select(*columns)), layer, table_name, run_id)
        if gone is None:
            removed = 0
        else:
            gone.distinct().write.mode("errorifexists").parquet(f"{folder}/gone")
        if removed is None:
            removed = rows_among(self.open(before), self.spark.read.parquet(f"{folder}/gone")).count()
        added = self.stage(rows.select(*columns), layer, table_name, run_id, path=f"{folder}/rows")
        change = (added.path, f"{folder}/gone" if removed else None)
        return replace(before, rows=before.rows - removed + added.rows, changes=(*before.changes, change))

    def commit(self, staged: list[StagedTable], run_id: str) -> None:
        """Make the staged versions current, all in one append to the log."""
        with self._lock:
            state = self._load()
            now = dt.datetime.now(dt.timezone.utc)
            seq = time.time_ns()
            rows = [(s.layer, s.table_name, s.path, s.rows, run_id, now, seq, list(s.changes)) for s in staged]
            (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_commits"))
            for s in staged:
                state[(s.layer, s.table_name)] = (s, run_id, seq)

    def write(self, df: DataFrame, layer: str, table_name: str, run_id: str) -> StagedTable:
        """Stage and commit one table."""
        staged = self.stage(df, layer, table_name, run_id)
        self.commit([staged], run_id)
        return staged

    def reset(self, layers: list[str], tables: list[StagedTable], run_id: str) -> None:
        """Drop all tables of ``layers`` and make ``tables`` current, in one commit.

        Files of dropped versions are removed if this store has written them. Those of earlier runs stay where they are, but no reader finds them.
        """
        made, new = self._made, {(t.layer, t.table_name) for t in tables}
        dropped = [StagedTable(layer, name, "", 0) for layer, name in self.current() if layer in layers and (layer, name) not in new]
        self.commit([*tables, *dropped], run_id)
        used = {t.path for t in tables}
        for layer, path in made:
            if layer in layers and path not in used:
                remove_folder(self.spark, path)
        self._made = [(layer, path) for layer, path in made if layer not in layers or path in used]

    # -------------------------------------------------------------- reading
    def _read_log(self, folder: str, schema: StructType) -> DataFrame:
        """An append-only log folder; empty when nothing was written yet."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in (err.getCondition() or ""):
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        return self._read_log("_commits", COMMIT_SCHEMA)

    def _load(self) -> dict[tuple[str, str], tuple[StagedTable, str, int]]:
        with self._lock:
            if self._state is None:
                latest = self.commits().groupBy("layer", "table_name").agg(
                    F.max(F.struct("sequence", "path", "rows", "run_id", "changes")).alias("c"))
                self._state = {
                    (r["layer"], r["table_name"]): (
                        StagedTable(r["layer"], r["table_name"], r["c"]["path"], r["c"]["rows"],
                                    tuple(tuple(change) for change in r["c"]["changes"] or ())),
                        r["c"]["run_id"], r["c"]["sequence"])
                    for r in latest.collect()}  # one row per table
            return self._state

    def reload(self) -> None:
        """Forget the cached commit state; the next read re-reads the log."""
        with self._lock:
            self._state = None

    def current(self) -> dict[tuple[str, str], StagedTable]:
        """Current version of every committed table."""
        return {k: v[0] for k, v in self._load().items() if v[0].path}  # dropped tables have none

    def committed_in_run(self, run_id: str, since: int = 0) -> dict[tuple[str, str], StagedTable]:
        """Tables whose current version was committed by ``run_id``, after the log's sequence number ``since``."""
        return {k: v[0] for k, v in self._load().items() if v[1] == run_id and v[2] > since}

    def was_committed(self, run_id: str) -> bool:
        """Whether ``run_id`` ever committed a table, current or not."""
        return bool(self.commits().where(F.col("run_id") == run_id).limit(1).count())

    def open(self, table: StagedTable) -> DataFrame:
        """The rows of one version, committed or not."""
        df = self.spark.read.parquet(table.path)
        for rows, gone in table.changes:
            if gone:
                df = rows_among(df, self.spark.read.parquet(gone), "left_anti")
            df = df.unionByName(self.spark.read.parquet(rows))
        return df

    def read(self, layer: str, table_name: str) -> DataFrame:
        table = self.current().get((layer, table_name))
        if table is None:
            raise KeyError(f"no committed table {layer}.{table_name} under {self.root}")
        return self.open(table)

    def snapshot(self) -> Callable[[str, str], DataFrame]:
        """A function like ``read`` that always gives the tables as they are now, all from one state of the log, whatever is committed later."""
        tables = self.current()
        return lambda layer, table_name: self.open(tables[layer, table_name])

    def publish_views(self, layer: str, prefix: str = "") -> list[str]:
        """Register every current table of ``layer`` as a temporary view
        named ``<prefix><table>``, for SQL users of this session."""
        names = []
        for (lay, name), table in sorted(self.current().items()):
            if lay == layer:
                self.open(table).createOrReplaceTempView(f"{prefix}{name}")
                names.append(f"{prefix}{name}")
        return names

    # -------------------------------------------------------------- run log
    def log(self, run_id: str, step: str, layer: str | None, table_name: str | None,
            action: str, rows: int | None, seconds: float, status: str = "ok",
            error: BaseException | None = None, source: str | None = None) -> None:
        """Add one row to the run log; rows are written by ``flush_log``.

        ``source`` names the input the row is about, such as a feed file."""
        message = cls = state = None
        if error is not None:
            message, cls, state = error_details(error)
        row = (run_id, step, layer, table_name, action, rows, float(seconds), status, message, cls,
               state, dt.datetime.now(dt.timezone.utc), time.time_ns(), source)
        with self._lock:
            self._pending_log.append(row)

    def flush_log(self) -> None:
        """Append the pending run-log rows in one write."""
        with self._lock:
            if not self._pending_log:
                return
            rows, self._pending_log = self._pending_log, []
            (self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.root}/_runs"))

    def run_log(self, run_id: str | None = None) -> DataFrame:
        self.flush_log()
        log = self._read_log("_runs", RUN_LOG_SCHEMA)
        return log if run_id is None else log.where(F.col("run_id") == run_id)


class Changes:
    """Changes of several stored tables that become visible together.

    Each table can be read as it will be, before ``commit``; other readers see the old tables until then.
    """

    def __init__(self, store: TableStore, run_id: str, name: str | None = None):
        self.store, self.run_id, self.name = store, run_id, name or run_id
        self._staged: dict[tuple[str, str], StagedTable] = {}

    def now(self, layer: str, table_name: str) -> DataFrame:
        """The table with its change, if it has one already."""
        staged = self._staged.get((layer, table_name))
        return self.store.open(staged) if staged else self.store.read(layer, table_name)

    def change(self, layer: str, table_name: str, rows: DataFrame, gone: DataFrame | None = None, removed: int | None = None) -> None:
        """Add ``rows`` and remove earlier ones (see ``TableStore.stage_change``); once for each table. A table that isn't stored yet begins with ``rows``."""
        stored = (layer, table_name) in self.store.current()
        self._staged[layer, table_name] = (self.store.stage_change(rows, layer, table_name, self.run_id, gone, removed) if stored
                                           else self.store.stage(rows, layer, table_name, self.run_id))

    def replace(self, layer: str, table_name: str, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._staged[layer, table_name] = self.store.stage(rows, layer, table_name, self.run_id)

    def commit(self) -> None:
        for (layer, name), table in self._staged.items():
            self.store.log(self.run_id, "change", layer, name, "changed", table.rows, 0.0)
        self.store.commit(list(self._staged.values()), self.run_id)
        self.store.flush_log()
