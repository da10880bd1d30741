"""History features and alerts against direct computations over all rows."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from paysift.functions.quantiles import group_percentile
from paysift.operators import cleaning, detect, features, history
from paysift.plans import jobs
from paysift.sources.tables import read_table
from tests.builders import payments, ts
from tests.helpers import frames_equal


def test_history_is_strictly_before_and_keeps_small_deviations(spark):
    paid = payments(spark, [{"timestamp": ts(10), "amount": 5e7}, {"timestamp": ts(11, 59, 59), "amount": 5e7 + 0.01},
                            {"timestamp": ts(12), "amount": 5e7 + 0.02}, {"timestamp": ts(12, 0, 1), "amount": 1.0},
                            {"timestamp": ts(9), "sender_upi_id": "bob@bank", "amount": 0.1}, {"timestamp": ts(9, 1), "sender_upi_id": "bob@bank", "amount": 0.1}])
    asked = spark.createDataFrame([(1, "alice@bank", ts(12)), (2, "alice@bank", ts(12, 0, 1)), (3, "alice@bank", ts(10)), (4, "bob@bank", ts(12)),
                                   (5, "nobody", ts(12)), (6, "alice@bank", ts(12))], "id int, sender_upi_id string, event_time timestamp_ntz")
    got = {r.id: r for r in history.history_before(asked, paid, "id").collect()}
    assert [got[i].payments_before for i in range(1, 7)] == [2, 3, 0, 2, 0, 2]
    assert [got[i].in_same_hour for i in range(1, 7)] == [0, 1, 0, 0, 0, 0]
    assert got[1].deviation == pytest.approx(0.01 / 2 ** 0.5, rel=1e-4) and got[4].deviation == 0 and got[3].last_at is None
    assert got[2].deviation == pytest.approx(0.01, rel=1e-4) and got[2].last_at == ts(12)


def test_group_percentiles_equal_the_exact_function(spark):
    rows = spark.range(3000).selectExpr("cast(id % 7 as string) as g", "round(exp(id % 97 / 8.0), 2) * if(id % 7 = 3, -1, 1) as v").union(
        spark.createDataFrame([("one", 4.0), ("none", None), ("0", float("nan"))], "g string, v double"))
    counts = rows.groupBy("g", "v").agg(F.count("*").alias("n"))
    want = {r.g: r.p for r in rows.where("v is not null and not isnan(v)").groupBy("g").agg(F.percentile("v", 0.9).alias("p")).collect()}
    assert {r.g: r.percentile for r in group_percentile(counts, "g", "v", "n", 0.9).collect()} == pytest.approx(want, rel=1e-12)


def test_feed_alerts_equal_a_full_recomputation(spark, sf001):
    got = jobs.feed_alerts(spark, sf001).toPandas()
    good = jobs.ingest_feed_files(spark, sf001)
    raw = read_table(spark, sf001, "payments")
    merged = features.add_features(cleaning.clean_transactions(jobs.merge_feed_into_payments(spark, sf001)))
    new = good.select("transaction_id").distinct().join(raw.select("transaction_id"), "transaction_id", "left_anti")
    want = (merged.transform(detect.zscore_flags).transform(detect.rule_flags).join(detect.risk_scorecard(merged).drop("reasons"), "transaction_id")
            .join(new, "transaction_id", "left_semi").where("zscore_flag = 1 or rule_flag = 1").select(*got.columns).toPandas())
    assert len(want) > 50 and not frames_equal(got, want, rel=1e-7)
