"""Stage builders shared by the jobs: raw, cleaned, processed and flagged rows.

Each stage is a Parquet table in the shared workspace, written once per
version of its inputs and read by every later job that needs it, the way the
stages of a batch pipeline hand over to each other.  A stage folder is keyed by
a digest of the input files (paths, sizes, modification times) and by the
stage's code (a digest of this package's source), and counts only once its
completion marker exists, so a rewritten input, changed code or an interrupted
write is never served.  Writing the stage
also cuts the lineage behind it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.cleaning import finish_cleaning, kept_transactions, mode_value
from paysift.operators.features import add_features
from paysift.session import workspace
from paysift.sources import store
from paysift.sources.store import materialize
from paysift.sources.tables import read_payments, table_path

# Bump when a stage's definition changes, so stored stages of older code are not reused.
STAGE_VERSION = "1"
_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """A digest of this package's source, so a stage written by other code is never reused."""
    if not _FINGERPRINT:
        import hashlib
        import pathlib
        root = pathlib.Path(__file__).resolve().parent.parent
        h = hashlib.md5()
        for f in sorted(root.rglob("*.py")):
            h.update(str(f.relative_to(root)).encode())
            h.update(f.read_bytes())
        _FINGERPRINT.append(h.hexdigest()[:12])
    return _FINGERPRINT[0]


def _clean(raw_rows: DataFrame) -> DataFrame:
    """Cleaned rows, as a plan over the raw ones: few rows are repeated, so reading them again costs less than a copy."""
    kept = kept_transactions(raw_rows)
    return finish_cleaning(kept, mode_value(kept, "device_os"))


def shared_stage(spark: SparkSession, name: str, tables_dir: str, build) -> DataFrame:
    """The stage `name` for the payments in `tables_dir`: read if already written for
    this input version, otherwise built with `build()` and written."""
    key = store.files_signature(spark, [table_path(tables_dir, "payments")])
    base = f"{workspace(spark)}/stages/{name}-v{STAGE_VERSION}-{code_fingerprint()}/{key}"
    done = store.complete_child(spark, base)
    if done:
        return spark.read.parquet(done)
    folder = f"{base}/{uuid.uuid4().hex[:12]}"
    rows = build()
    with store.shuffle_files_removed(spark):
        rows.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_payments(spark, tables_dir)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows (the cleaned stage)."""
    return shared_stage(spark, "cleaned", tables_dir, lambda: _clean(raw(spark, tables_dir)))


def processed_plan(raw_rows: DataFrame) -> DataFrame:
    """Cleaned rows with the fifteen features, to be written."""
    return add_features(_clean(raw_rows))


def processed_from_raw(raw_rows: DataFrame) -> DataFrame:
    """Clean, add the fifteen features and materialize (for rows that are not a stored table)."""
    return materialize(processed_plan(raw_rows), "processed")


def processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with the fifteen features (the processed stage)."""
    return shared_stage(spark, "processed", tables_dir, lambda: processed_plan(raw(spark, tables_dir)))


def flagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows with every detector's flags (the flagged stage)."""
    from paysift.plans.jobs import flag_transactions
    steps = store.Stages(spark, "flags")
    rows = shared_stage(spark, "flagged", tables_dir, lambda: flag_transactions(processed(spark, tables_dir), steps))
    steps.drop(*steps.written)
    return rows


def latest_stage(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame] | None:
    """The most advanced stage already stored for these input files: flagged, else
    processed, else cleaned; None when nothing has been prepared yet."""
    key = store.files_signature(spark, [table_path(tables_dir, "payments")])
    for name in ("flagged", "processed", "cleaned"):
        done = store.complete_child(
            spark, f"{workspace(spark)}/stages/{name}-v{STAGE_VERSION}-{code_fingerprint()}/{key}")
        if done:
            return name, spark.read.parquet(done)
    return None
