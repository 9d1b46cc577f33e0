"""Session settings the jobs rely on, and the shared work folder.

Jobs that persist intermediate results (landed files, silver datasets,
staging tables, streaming progress) write under the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster is a shared, durable
file system that every executor can reach.  Without the
setting, a local run gets a fresh private folder and any other run an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only if none is set.

    ``spark.checkpoint.dir`` cannot be changed on a running session, so when
    it is unset the folder is registered with ``SparkContext.setCheckpointDir``
    (allowed at runtime) and remembered for the application.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root
    sc = spark.sparkContext
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        existing = sc.getCheckpointDir()
        if not existing and not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share; master is {sc.master}")
        if existing:
            _LOCAL_ROOTS[app] = existing
        else:
            local = tempfile.mkdtemp(prefix="portflow-")
            sc.setCheckpointDir(local)
            _LOCAL_ROOTS[app] = local
    return _LOCAL_ROOTS[app]


ARROW_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Within the block, jobs run with another value of a runtime setting; it is restored after."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def arrow_batch_rows(spark: SparkSession, rows: int):
    """Within the block, Arrow batches sent to Python hold at most ``rows`` rows.

    Archive and member rows carry whole files, so the default of 10,000 rows
    per batch could put many large files into one Python worker at once.
    """
    return session_setting(spark, ARROW_BATCH_KEY, str(rows))


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


LANDING_DIR_KEY = "spark.portflow.landing.dir"


def landing_folder(spark: SparkSession, root: str) -> str:
    """The lasting folder for landed years if the session names one, else a folder under ``root``."""
    return spark.conf.get(LANDING_DIR_KEY, None) or os.path.join(root, "landed")


def tune_for_scale(
    spark: SparkSession,
    shuffle_partitions: int | None = None,
    advisory_partition_bytes: str = "128m",
    scan_partition_bytes: str = "256m",
) -> None:
    """Runtime settings the plans are designed around (all public Spark options).

    AQE re-plans joins from measured sizes, coalesces small shuffle partitions
    and splits skewed ones, which is how hot installations or call ids are
    spread over several tasks without hand-written salting.  For large inputs
    pass a generous ``shuffle_partitions`` (for example total input bytes /
    128 MB); AQE coalesces it down to ``advisory_partition_bytes`` per task,
    so shuffle partitions fit executor memory without spilling at any scale.
    ``scan_partition_bytes`` sizes file splits for the scans.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_partition_bytes,
        "spark.sql.files.maxPartitionBytes": scan_partition_bytes,
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in settings.items():
        spark.conf.set(k, v)
