"""Spark session helpers and the shared working folder.

Jobs that write stages, checkpoints or result tables put them under one
*workspace* folder.  On a cluster this must be shared storage, so it is read
from the session: ``spark.paysift.workspace`` if set, otherwise a ``paysift``
folder under ``spark.checkpoint.dir``.  Only a local-mode session with neither
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.paysift.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "paysift",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Zone-less timestamps are read as wall-clock values, so the session zone is
    pinned to UTC; adaptive execution and its skew-join split are enabled.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A local session without one gets a fresh private folder; a cluster session
    without one is a configuration error, since a machine-local folder would
    not survive the loss of an executor.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running paysift jobs")
    d = tempfile.mkdtemp(prefix="paysift-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has its folder set on the context."""
    d = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def workspace(spark: SparkSession) -> str:
    """Root folder for stages and result tables written by the jobs."""
    w = spark.conf.get(WORKSPACE_CONF, None)
    if w:
        return w
    w = os.path.join(checkpoint_dir(spark), "paysift")
    spark.conf.set(WORKSPACE_CONF, w)
    return w


def scratch(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the workspace for one run of a job."""
    return os.path.join(workspace(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED_CONF = "spark.paysift.shippedPackage"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per session).

    Operators that run Python on executors (``mapInPandas``) call this first.
    If the package is already installed on the executors it is harmless.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="paysift-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "paysift"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
