"""Session-level helpers: where jobs write their tables, and settings for large runs."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit the jobs at cluster scale.  Adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions and turns joins into
# broadcasts only after measuring the real size of a side.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Use other Spark SQL settings for the queries that start in this block, and put the old ones back."""
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    This is ``spark.checkpoint.dir`` from the session (or the folder already
    set on the SparkContext).  When neither is set, a folder under the SQL
    warehouse is used and registered as the checkpoint folder, so later
    ``checkpoint()`` calls share it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no local SparkContext; the server's setting applies.
        sc = None
    if not configured and sc is not None:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    folder = warehouse.rstrip("/") + "/_boxlog"
    if sc is not None:
        sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh output folder for one run of ``job`` under ``base`` (default: :func:`shared_dir`)."""
    root = (base or shared_dir(spark)).rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The stable folder of a job that keeps its table between runs over the tables in ``tables_dir``."""
    return f"{shared_dir(spark)}/{job}/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None when it lives elsewhere."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("//", "/", 1) if path.startswith("file://") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
