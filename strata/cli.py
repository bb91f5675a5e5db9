"""Command line: run a named query, a warehouse refresh or the quality checks, or create empty tables.

    python -m strata query NAME --source DIR --out DIR
    python -m strata refresh --feeds DIR --store DIR [--as-of YYYY-MM-DD]
    python -m strata checks --source DIR --review DIR [--as-of YYYY-MM-DD]
    python -m strata create --store DIR

With ``spark-submit``, pass this file as the application. The session is
the one spark-submit configures, or a local one with the recommended
settings; set ``--shuffle-bytes`` to size shuffle partitions for the data.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession


def _session(shuffle_bytes: int | None) -> SparkSession:
    from strata.session import build_session
    active = SparkSession.getActiveSession()
    return active or build_session("strata", shuffle_bytes=shuffle_bytes)


def _run_date(given: str | None) -> dt.date:
    return dt.date.fromisoformat(given) if given else dt.date.today()


def _query_names() -> list[str]:
    from strata import queries
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("--shuffle-bytes", type=int, default=None, help="approximate size of the largest shuffle")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query over raw tables and write Parquet")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--source", required=True, help="folder of <table>.parquet raw tables")
    q.add_argument("--out", required=True, help="output folder (must not exist)")
    r = sub.add_parser("refresh", help="load CSV feeds through raw, cleansed and gold")
    r.add_argument("--feeds", required=True, help="folder of feed files")
    r.add_argument("--store", required=True, help="table store folder")
    r.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default: today)")
    c = sub.add_parser("checks", help="run the quality checks over raw tables")
    c.add_argument("--source", required=True)
    c.add_argument("--review", required=True, help="folder for each check's rows")
    c.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default: today)")
    n = sub.add_parser("create", help="create the empty raw and cleansed tables of a new store")
    n.add_argument("--store", required=True, help="table store folder")
    args = parser.parse_args(argv)

    spark = _session(args.shuffle_bytes)
    if args.command == "query":
        from strata import queries
        getattr(queries, args.name)(spark, args.source).write.mode("errorifexists").parquet(args.out)
    elif args.command == "refresh":
        from strata.plans import jobs
        from strata.sources.store import TableStore
        jobs.refresh_warehouse(spark, args.feeds, TableStore(spark, args.store), _run_date(args.as_of)).show(truncate=False)
    elif args.command == "create":
        from strata.plans import jobs
        from strata.sources.store import TableStore
        store = TableStore(spark, args.store)
        if store.current():
            parser.error("the store has tables already")
        for layer in (jobs.RAW, jobs.CLEANSED):
            jobs.create_empty_tables(spark, store, layer)
    else:
        from strata.plans import checks, silver
        from strata.sources.tables import read_raw, read_raw_tables
        tables = silver.build_silver(read_raw_tables(spark, args.source), _run_date(args.as_of))
        del tables["crm_sales_details"]  # read once for all checks
        checks.run_quality_checks(spark, tables, read_raw(spark, args.source, "crm_sales_details"),
                                  review_dir=args.review).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
