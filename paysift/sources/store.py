"""Versioned Parquet tables and JSON result records.

A versioned table is a folder of ``v<number>`` sub-folders.  A new version is
written beside the old ones and only counts once Spark's commit has written
its ``_SUCCESS`` marker, so readers keep reading the previous complete version
until the new one is whole.  This is how a table can be replaced by a job that
reads it (an in-place overwrite would delete the input mid-job).
"""

from __future__ import annotations

import json
import re
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paysift.session import scratch

_VERSION = re.compile(r"^v(\d+)$")
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCK = threading.Lock()
#: Writes under way in each session, and what the session's setting was before the first of them.
_WRITES: Counter[SparkSession] = Counter()
_BEFORE: dict[SparkSession, str] = {}


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, a finished write gives its shuffle files back at once; blocks may overlap in threads."""
    with _LOCK:
        if not _WRITES[spark]:
            _BEFORE[spark] = spark.conf.get(_CLEANUP, "false")
            spark.conf.set(_CLEANUP, "true")
        _WRITES[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _WRITES[spark] -= 1
            if not _WRITES[spark]:
                del _WRITES[spark]
                spark.conf.set(_CLEANUP, _BEFORE.pop(spark))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def complete_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers under `base` whose write has completed, ascending."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    v = complete_versions(spark, base)
    return f"{base}/v{v[-1]:06d}" if v else None


def next_version_path(spark: SparkSession, base: str) -> str:
    fs, p, _ = _fs(spark, base)
    taken = [int(_VERSION.match(s.getPath().getName()).group(1)) for s in fs.listStatus(p)
             if _VERSION.match(s.getPath().getName())] if fs.exists(p) else []
    return f"{base}/v{(max(taken) + 1 if taken else 1):06d}"


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as the next version of the table at `base`; returns its folder."""
    path = next_version_path(df.sparkSession, base)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with shuffle_files_removed(df.sparkSession):
        w.parquet(path)
    return path


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write the rows as Parquet under the shared workspace and read them back.

    This cuts the lineage like ``checkpoint()``, and later readers get column
    pruning and pushed-down filters, which an RDD checkpoint cannot offer.
    """
    path = scratch(df.sparkSession, name)
    with shuffle_files_removed(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class Stages:
    """Parquet tables that one run writes under the shared workspace.

    A written stage cuts the lineage, so a lost executor costs tasks of the
    current step only.  `drop` removes a stage that later steps no longer read.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.base, self.written = spark, scratch(spark, name), {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.base}/{name}"
        with shuffle_files_removed(self.spark):
            df.write.parquet(path)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            fs, path, _ = _fs(self.spark, self.written.pop(name))
            fs.delete(path, True)


def files_signature(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every file under `paths` (name, size, modification time).

    It changes whenever an input is rewritten, so a stage keyed by it is never
    served for a different version of its inputs.
    """
    import hashlib
    h = hashlib.md5()
    for path in paths:
        fs, p, _ = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        h.update("\n".join(sorted(entries)).encode())
    return h.hexdigest()


def complete_child(spark: SparkSession, base: str) -> str | None:
    """Any sub-folder of `base` that carries a completion marker."""
    fs, p, jvm = _fs(spark, base)
    if not fs.exists(p):
        return None
    for st in fs.listStatus(p):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            return st.getPath().toString()
    return None


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Publish a version folder written piecewise (several tables) by adding its marker last."""
    fs, p, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"), True).close()


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    """The latest complete version, or None if there is none."""
    p = latest_version_path(spark, base)
    return spark.read.parquet(p) if p else None


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a (one-row) result as JSON lines."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_json_record(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a JSON result back with its declared schema (``multiLine`` handles indented files)."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def to_json_text(row: dict) -> str:
    return json.dumps(row, default=str)


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a stage or result table, as Parquet (default) or as CSV with a header."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path)
    else:
        w.parquet(path)
