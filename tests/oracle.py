"""Compare a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from strata.schemas import RAW_TABLES
from strata import queries
from strata.plans.sql import inputs, reference_sql
from strata.session import local_path, scratch_dir

_written: dict[tuple[str, str], str] = {}


def _result_path(spark, source_dir: str, name: str) -> str:
    """Parquet files of a query's result, written once for each folder of tables."""
    if (source_dir, name) not in _written:
        _written[source_dir, name] = path = scratch_dir(spark, "reference-input")
        getattr(queries, name)(spark, source_dir).write.parquet(path)
    return os.path.join(local_path(_written[source_dir, name]), "*.parquet")


def result_paths(spark, source_dir: str, name: str) -> dict[str, str]:
    """Files of the results that the reference SQL of ``name`` reads beside the raw tables."""
    return {n: _result_path(spark, source_dir, n) for n in inputs(name)}


def duckdb_rows(source_dir: str, sql: str, tables=(*RAW_TABLES, "feed_lines"), results=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (results or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def normalise(rows):
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=_key)


def assert_matches_reference(df, source_dir: str, name: str, ordered: bool = False):
    """The Spark DataFrame ``df`` equals the reference SQL of ``name``."""
    cols, expected = duckdb_rows(source_dir, reference_sql(name), results=result_paths(df.sparkSession, source_dir, name))
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    if ordered:
        got_n = [tuple(_norm_value(v) for v in r) for r in got]
        exp_n = [tuple(_norm_value(v) for v in r) for r in expected]
    else:
        got_n, exp_n = normalise(got), normalise(expected)
    assert len(got_n) == len(exp_n), f"{name}: {len(got_n)} rows, reference has {len(exp_n)}"
    if got_n != exp_n:
        diffs = [(a, b) for a, b in zip(got_n, exp_n) if a != b][:5]
        raise AssertionError(f"{name}: rows differ, first differences {diffs}")
