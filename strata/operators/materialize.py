"""Cutting lineage by writing an intermediate result as a table.

The table goes under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor can read it and a lost
executor costs a re-read, not a recomputation of the whole lineage. As
Parquet it also carries file-size statistics, which let the planner
broadcast a small result, and it is read column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import scratch_dir


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself; a missing one is fine."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class RoundTable:
    """A table that every round of an iteration writes anew from the one before.

    Each version gets a folder of its own; once it is complete, the version before it is removed,
    so the disk holds two versions at most. Read only the newest version.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose, self._path = spark, purpose, None

    def write(self, df: DataFrame) -> DataFrame:
        before, self._path = self._path, scratch_dir(self.spark, self.purpose)
        df.write.mode("errorifexists").parquet(self._path)
        if before:
            remove_folder(self.spark, before)
        return self.spark.read.parquet(self._path)
