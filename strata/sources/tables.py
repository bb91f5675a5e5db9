"""Reading the raw layer from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` with its declared schema.

    Column pruning and filters reach the Parquet scan, so callers should
    select and filter on the returned frame rather than on collected rows.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six raw tables by name."""
    return {name: read_raw(spark, source_dir, name) for name in RAW_SCHEMAS}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read any table of ``source_dir`` (its schema as stored)."""
    return spark.read.parquet(table_path(source_dir, name))
