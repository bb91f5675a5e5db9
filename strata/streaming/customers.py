"""The customer-version stream: keep the newest cleansed version per id.

The newest version is a streaming ``max`` over a struct ordered by create
date and then the other columns, held in state per customer id, so the
choice does not depend on arrival order. Each batch's changed customers
are decoded and upserted by id into a stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.plans.silver import decode_customers, newest_customer_versions
from strata.schemas import RAW_SCHEMAS
from strata.session import DEFAULT_AS_OF
from strata.sources.store import TableStore
from strata.streaming.sales import STREAM_LAYER, _with_trigger


def raw_customer_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS["crm_cust_info"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def upsert_by_id(store: TableStore, table_name: str, changed: DataFrame, run_id: str, key: str = "cst_id") -> None:
    """Replace the stored rows of the changed ids and add new ids.

    This rewrites the stored table as a new version; a replayed batch
    produces the same version contents.
    """
    try:
        current = store.read(STREAM_LAYER, table_name)
    except KeyError:
        current = None
    merged = changed if current is None else current.join(changed.select(key), key, "left_anti").unionByName(changed)
    store.write(merged, STREAM_LAYER, table_name, run_id)


def start_customer_latest(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF, trigger: str | None = "availableNow",
                          max_files_per_trigger: int | None = None,
                          table_name: str = "customers_latest") -> StreamingQuery:
    latest = newest_customer_versions(raw_customer_stream(spark, landing_dir, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert_by_id(store, table_name, decode_customers(batch, as_of), f"{table_name}-batch-{batch_id}")

    writer = (latest.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    return _with_trigger(writer, trigger).start()
