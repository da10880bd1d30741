"""Deduplication and sender features without sorting or shuffling more than is needed."""

from __future__ import annotations

import glob
import os
import tempfile
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from paysift.operators import cleaning, features
from paysift.sources import store
from tests.builders import payments, ts

SENDER_FEATURES = ["transaction_id", "time_since_last", "txn_velocity", "user_avg_amount", "user_std_amount", "amount_zscore"]


def test_rows_with_an_id_of_their_own_are_not_shuffled_to_find_repeats(spark):
    raw = payments(spark, [{"transaction_id": f"T{i // 2 if i < 4 else i}", "timestamp": ts(12 - i)} for i in range(8)])
    kept = cleaning.dedup_transactions(raw)
    assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {r.transaction_id: r.timestamp.hour for r in kept.collect()} == {"T0": 11, "T1": 9, "T4": 8, "T5": 7, "T6": 6, "T7": 5}


def test_many_repeated_ids_are_grouped_with_the_same_result(spark, monkeypatch):
    raw = payments(spark, [{"transaction_id": f"T{i % 5}", "timestamp": ts(i)} for i in range(13)])
    few = cleaning.dedup_transactions(raw).orderBy("transaction_id").collect()
    monkeypatch.setattr(cleaning, "BROADCAST_IDS", 1)
    assert cleaning.dedup_transactions(raw).orderBy("transaction_id").collect() == few


def test_many_repeated_ids_are_grouped_only_once(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "BROADCAST_IDS", 1)
    kept = cleaning.kept_transactions(payments(spark, [{"transaction_id": f"T{i % 5}", "timestamp": ts(i)} for i in range(13)]))
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 5


def test_busy_senders_get_the_same_features_as_others(spark, monkeypatch):
    # a sender with payments in the same hour, the same second and on other days, beside a quiet one
    times = [ts(9), ts(9), ts(9, 30), ts(10), ts(10, 5, day=6), ts(23, 59, 59, day=6), ts(0, day=7)]
    rows = payments(spark, [{"timestamp": t, "amount": 10.0 * i + 1} for i, t in enumerate(times)] + [{"sender_upi_id": "quiet@bank"}])
    whole = features.sender_features(rows).select(SENDER_FEATURES).orderBy("transaction_id").collect()
    monkeypatch.setattr(features, "BUSY_ROWS", 3)
    split = features.sender_features(rows).select(SENDER_FEATURES).orderBy("transaction_id").collect()
    assert [tuple(r) for r in split] == [(r[0], *map(pytest.approx, r[1:])) for r in whole]
    assert [r.txn_velocity for r in whole] == [3, 3, 3, 1, 1, 1, 1, 1]
    assert [r.time_since_last for r in whole][:4] == [-1.0, 0.0, 1800.0, 1800.0]


def test_sender_features_sort_rows_once(spark):
    rows = payments(spark, [{"amount": 1.0}, {"amount": 2.0}])
    plan = features.sender_features(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_stored_tables_leave_no_shuffle_files(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    files = lambda: set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))
    setting, before = spark.conf.get(name), files()
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    with ThreadPoolExecutor(3) as pool:
        stored = list(pool.map(lambda i: store.materialize(rows, f"counts{i}"), range(3)))
    deadline = time.time() + 20
    while files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not files() - before
    assert spark.conf.get(name) == setting
    assert [t.count() for t in stored] == [7, 7, 7]
