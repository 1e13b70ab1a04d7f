"""SparkSession setup and shared storage for checkpoints and intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping
from urllib.parse import urlparse
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A merge runs dozens of small plans; keep their generated code cached across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Tables have hundreds of small partitions: write them in parallel, but list with few tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoints: WeakSet[DataFrame] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library does not depend on the defaults set here."""
    builder = SparkSession.builder.appName("serieslake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="serieslake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss.

    Idempotent: a DataFrame produced by this function is returned as is, so callers need not check.
    """
    if rows in _checkpoints:
        return rows
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    checkpoint_dir = sc.getCheckpointDir()
    if (
        checkpoint_dir is None
        or f"{urlparse(shared_dir).path}/" not in f"{checkpoint_dir}/"
    ):
        sc.setCheckpointDir(shared_dir)
    checkpointed_df = rows.checkpoint()
    _checkpoints.add(checkpointed_df)
    return checkpointed_df


def release_unused(spark: SparkSession) -> None:
    """Trigger JVM garbage collection to clean up unreferenced shuffle files and broadcasts.

    Spark only detects them after a GC, which otherwise may not run for 30 minutes.
    """
    spark.sparkContext._jvm.System.gc()
