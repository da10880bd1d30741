"""Values of numbering, parsing and tests on tables without fraud."""

import datetime as dt

from pyspark.sql import functions as F

from paysift.operators import  synth
from paysift.sources.tables import read_payments


def test_positions_are_complete_and_in_time_order(spark, sf001, tmp_path):
    raw = read_payments(spark, sf001)
    synth.inject_fraud_patterns(raw).write.parquet(str(tmp_path / "out"))
    rows = spark.read.parquet(str(tmp_path / "out")).select("timestamp", F.substring("transaction_id", 12, 20).cast("long").alias("at")).collect()
    rows.sort(key=lambda r: r["at"])
    assert [r["at"] for r in rows] == list(range(len(rows)))
    times = [r["timestamp"] for r in rows if r["timestamp"] is not None]
    assert times == sorted(times)
