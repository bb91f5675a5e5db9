"""The order-line stream: continuous cleansing and daily totals.

New Parquet files of raw order lines land in a folder; each micro-batch is
cleansed with the same projection as the batch job. The cleansed lines go
to Spark's file sink, whose commit log makes every batch exactly-once: a
batch replayed after a stop or failure adds nothing. Daily totals are a
streaming aggregation with no watermark, so a line counts however late it
arrives; the state holds one row per order date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.silver import silver_crm_sales
from strata.schemas import RAW_SCHEMAS
from strata.session import DEFAULT_AS_OF
from strata.sources.store import TableStore

STREAM_LAYER = "streaming"


def raw_sales_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines arriving as Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _with_trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_sales_to_silver(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF, trigger: str | None = "availableNow",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cleanse arriving order lines and append them to ``sink_dir``.

    Progress is kept in ``checkpoint_dir``; starting again with the same
    checkpoint resumes after the last committed batch.
    """
    cleansed = silver_crm_sales(raw_sales_stream(spark, landing_dir, max_files_per_trigger), as_of)
    writer = (cleansed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    return _with_trigger(writer, trigger).start(sink_dir)


def daily_sales_totals(cleansed: DataFrame) -> DataFrame:
    """Lines, sales and quantity per cleansed order date (null dates left out)."""
    return (cleansed.where(F.col("sls_order_dt").isNotNull())
            .groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("total_sales"),
                 F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("long").alias("total_quantity")))


def start_daily_sales_totals(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF, trigger: str | None = "availableNow",
                             max_files_per_trigger: int | None = None,
                             table_name: str = "daily_sales_totals") -> StreamingQuery:
    """Maintain the stored table of daily totals as batches arrive.

    The aggregation state lives in the checkpoint. Each batch emits the
    complete result (one row per order date, a bounded table) and commits it
    as a new version of the stored table, so a replayed batch rewrites the
    same contents.
    """
    cleansed = silver_crm_sales(raw_sales_stream(spark, landing_dir, max_files_per_trigger), as_of)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, STREAM_LAYER, table_name, f"{table_name}-batch-{batch_id}")

    writer = (daily_sales_totals(cleansed).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    return _with_trigger(writer, trigger).start()
