"""Session settings and shared folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The run date the shipped tables are described against.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Settings the warehouse relies on: UTC stamps, ANSI arithmetic (overflow
# and bad casts raise), adaptive execution with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


# Target size of one shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def conf_for_shuffle_size(shuffle_bytes: int, advisory_bytes: int = ADVISORY_PARTITION_BYTES) -> dict[str, str]:
    """Shuffle settings for a job whose largest shuffle moves about ``shuffle_bytes``.

    That is far less than the job reads where filters, column pruning and partial aggregation come first.

    The initial shuffle partition count is sized so that each partition of
    that shuffle holds about ``advisory_bytes`` (never fewer than
    200); adaptive execution then merges small partitions toward that size
    and splits skewed ones, so partitions fit in executor memory without
    spilling at any scale.
    """
    partitions = max(200, -(-shuffle_bytes // advisory_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(advisory_bytes),
    }


def build_session(app_name: str = "strata", master: str | None = None,
                  conf: dict[str, str] | None = None, shuffle_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse's recommended settings,
    with shuffle settings sized for ``shuffle_bytes`` when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = conf_for_shuffle_size(shuffle_bytes) if shuffle_bytes else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; without it, the folder given to
    ``SparkContext.setCheckpointDir`` counts. Only a local-mode session with neither gets a fresh folder of its own; a cluster session must name
    a shared folder, since executors cannot see a machine-local one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="strata-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/strata-{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
