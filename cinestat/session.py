"""Spark session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from the
# sizes it measures at run time (a broadcast only happens below the measured
# threshold), coalesces small shuffle partitions and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen rows, per-key totals) can outgrow executor
    # memory; RocksDB keeps it on local disk with checkpointed changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

WORK_DIR_CONF = "cinestat.work.dir"


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = 256 << 20,
                           cores: int = 1) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a job that shuffles
    about ``shuffle_bytes``: partitions of ``target_bytes`` that fit in an
    executor task's memory, and at least three per core. Adaptive
    execution then coalesces partitions that turn out small."""
    return max(3 * cores, -(-shuffle_bytes // target_bytes))


def build_session(app_name: str = "cinestat", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied.

    Values in ``conf`` override the defaults. On a cluster, leave ``master``
    unset so that ``spark-submit`` decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write intermediate and report tables to.

    Order of precedence: the ``cinestat.work.dir`` setting, then the
    cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    either gets a fresh private folder, which also becomes its checkpoint
    folder. A cluster session without a shared folder is an error, because a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir (or cinestat.work.dir) to a folder that "
            "every executor can reach")
    folder = tempfile.mkdtemp(prefix="cinestat-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the work folder for one job run."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder and return it.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``,
    else a ``checkpoints`` folder under the work folder (see ``work_dir``).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{work_dir(spark).rstrip('/')}/checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()
