"""Job-level laws: idempotent merge, the month-partitioned catalog table, the whole flow."""

from __future__ import annotations

from pyspark.sql import functions as F
from paysift.plans import jobs
from tests.builders import payments


def test_registered_table_is_partitioned_by_month(spark, tiny):
    counts = jobs.register_payments(spark, tiny)
    parts = {r.name for r in spark.catalog.listColumns("transactions") if r.isPartition}
    assert parts == {"month"}
    total = spark.read.parquet(f"{tiny}/payments.parquet").count()
    assert counts.agg(F.sum("row_count")).first()[0] == total
    again = jobs.register_payments(spark, tiny)  # replaces rather than appends
    assert again.agg(F.sum("row_count")).first()[0] == total
    runs = {r.query_name: (r.status, r.row_count) for r in jobs.run_named_queries(spark, tiny).collect()}
    assert len(runs) == 12 and all(s == "ok" for s, _ in runs.values())


def test_whole_flow_writes_every_step(spark, tiny):
    steps = jobs.end_to_end_run(spark, tiny).collect()
    assert all(r.status == "ok" for r in steps), [tuple(r) for r in steps if r.status != "ok"]
    assert {r.step for r in steps} == {"register", "query", "generate", "prepare", "detect", "report", "index",
                                       "estimate"}
    processed = next(r.row_count for r in steps if r.table_name == "processed")
    assert processed == next(r.row_count for r in steps if r.table_name == "flagged_with_similarity")
