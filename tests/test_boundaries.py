"""Boundary cases with hand-derived answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paysift.operators import cleaning, detect, features, synth
from paysift.plans import stages
from tests.builders import payments, ts


def processed(df):
    return stages.processed_from_raw(df)


def test_repeated_id_keeps_earliest_then_amount_filter_drops_it(spark):
    raw = payments(spark, [
        {"transaction_id": "DUP", "timestamp": ts(10), "amount": -5.0},
        {"transaction_id": "DUP", "timestamp": ts(11), "amount": 10.0},
        {"transaction_id": "OK", "timestamp": ts(12), "amount": 10.0},
    ])
    ids = [r.transaction_id for r in cleaning.clean_transactions(raw).collect()]
    assert ids == ["OK"]


def test_dedup_tie_breaks_by_columns_with_nulls_first(spark):
    raw = payments(spark, [
        {"transaction_id": "X", "timestamp": ts(10), "sender_upi_id": "b@x"},
        {"transaction_id": "X", "timestamp": ts(10), "sender_upi_id": "a@x"},
        {"transaction_id": "X", "timestamp": ts(10), "sender_upi_id": "a@x", "amount": None},
    ])
    (row,) = cleaning.dedup_transactions(raw).collect()
    assert row.sender_upi_id == "a@x" and row.amount is None


def test_cleaning_fills_normalises_and_imputes(spark):
    # made-up addresses padded with a tab and a no-break space
    raw = payments(spark, [
        {"sender_upi_id": "\tAlice@Bank ", "receiver_upi_id": " SHOP@bank", "city": " Pune ",
         "merchant_category": None, "transaction_type": None, "device_os": None, "is_fraud": None},
        {"merchant_category": None, "transaction_type": "P2P", "city": None, "device_os": "iOS"},
        {"device_os": "iOS"}, {"device_os": "Android"}, {"device_os": "Android"},
    ])
    rows = {r.transaction_id: r for r in cleaning.clean_transactions(raw).collect()}
    a, b = rows["T00000"], rows["T00001"]
    assert (a.sender_upi_id, a.receiver_upi_id, a.city) == ("alice@bank", "shop@bank", "Pune")
    assert a.merchant_category == "Unknown" and a.is_fraud == 0
    assert a.device_os == "Android"  # tie 2-2 resolved to the smaller string
    assert b.merchant_category is None and b.city == "Unknown"


def test_night_window_edges(spark):
    raw = payments(spark, [{"timestamp": ts(0, 59, 59)}, {"timestamp": ts(1)}, {"timestamp": ts(5, 59, 59)},
                           {"timestamp": ts(6)}])
    got = [r.is_night for r in features.calendar_features(raw).orderBy("timestamp").collect()]
    assert got == [0, 1, 1, 0]


def test_gap_and_velocity_across_an_hour_boundary(spark):
    raw = payments(spark, [{"timestamp": ts(10, 59, 59)}, {"timestamp": ts(11, 0, 1)}])
    p = processed(raw).orderBy("timestamp").collect()
    assert [r.time_since_last for r in p] == [-1.0, 2.0]
    assert [r.txn_velocity for r in p] == [1, 1]


def test_gap_is_zero_for_equal_times_and_spans_days(spark):
    raw = payments(spark, [{"timestamp": ts(10), "transaction_id": "A"}, {"timestamp": ts(10), "transaction_id": "B"},
                           {"timestamp": ts(9, day=5), "transaction_id": "C"}])
    p = {r.transaction_id: r.time_since_last for r in processed(raw).collect()}
    assert p == {"A": -1.0, "B": 0.0, "C": 23 * 3600.0}


def test_zscore_of_one_large_payment_among_ten(spark):
    raw = payments(spark, [{"amount": 100.0, "timestamp": ts(h)} for h in range(10)]
                   + [{"amount": 5000.0, "timestamp": ts(20)}])
    p = detect.zscore_flags(processed(raw)).orderBy("timestamp").collect()
    assert math.isclose(p[-1].amount_zscore, 10 / math.sqrt(11), rel_tol=1e-12)
    assert p[-1].zscore_flag == 1 and sum(r.zscore_flag for r in p) == 1


def test_equal_amounts_give_zero_z_and_single_row_sender_has_deviation_one(spark):
    raw = payments(spark, [{"amount": 0.1, "timestamp": ts(h)} for h in range(3)]
                   + [{"sender_upi_id": "solo@x", "amount": 7.0}])
    p = {r.sender_upi_id: r for r in processed(raw).collect()}
    assert p["alice@bank"].amount_zscore == 0.0 and p["alice@bank"].user_std_amount == 0.0
    assert p["solo@x"].user_std_amount == 1.0 and p["solo@x"].amount_zscore == 0.0


@pytest.mark.parametrize("amount,hit", [(8999.99, False), (9000.0, True), (9999.0, True), (9999.01, False)])
def test_structuring_bounds(spark, amount, hit):
    df = payments(spark, [{"amount": amount}])
    (r,) = detect.rule_flags(df).collect()
    assert ("structuring," in r.rules_triggered) == hit


def test_velocity_rule_uses_the_gap_and_reasons_end_with_a_comma(spark):
    df = spark.createDataFrame([(g,) for g in [-1.0, 0.0, 29.0, 30.0]], "time_since_last double")
    got = [r.rules_triggered for r in detect.rule_flags(df).collect()]
    assert got == ["", "", "velocity,", ""]


def test_missing_rule_columns_count_as_false(spark):
    df = spark.createDataFrame([(9500.0,)], "amount double")
    (r,) = detect.rule_flags(df).collect()
    assert r.rule_flag == 1 and r.rules_triggered == "structuring,"


def test_risk_scorecard_levels(spark):
    # background rows with mean 1,000 and deviation about 5,000, then three candidates
    back = [{"amount": a, "timestamp": ts(14)} for a in [-4000.0, 6000.0] * 2000]
    rows = back + [{"amount": 500.0, "timestamp": ts(14), "transaction_id": "LOW"},
                   {"amount": 9900.0, "timestamp": ts(3), "transaction_id": "HIGH"},
                   {"amount": 75000.0, "timestamp": ts(23), "transaction_id": "MED"}]
    df = features.calendar_features(payments(spark, rows)).withColumn(
        "txn_velocity", F.when(F.col("transaction_id") == "HIGH", 8)
        .when(F.col("transaction_id") == "MED", 3).otherwise(1))
    got = {r.transaction_id: r for r in detect.risk_scorecard(df).where(
        F.col("transaction_id").isin("LOW", "HIGH", "MED")).collect()}
    assert (got["LOW"].risk_score, got["LOW"].risk_level) == (0, "LOW")
    assert (got["HIGH"].risk_score, got["HIGH"].risk_level) == (80, "HIGH")
    assert [x.reason for x in got["HIGH"].reasons] == ["night", "structuring", "velocity_5", "night_velocity"]
    assert (got["MED"].risk_score, got["MED"].risk_level) == (35, "MEDIUM")


def test_detector_evaluation_matches_published_figures(spark):
    tp, fp, fn, tn = 15858, 5614, 13281, 1000
    df = spark.range(tp + fp + fn + tn).select(
        F.when(F.col("id") < tp + fp, 1).otherwise(0).alias("rule_flag"),
        F.when((F.col("id") < tp) | (F.col("id") >= tp + fp) & (F.col("id") < tp + fp + fn), 1)
        .otherwise(0).alias("is_fraud"))
    (r,) = detect.compare_detectors(df).collect()
    assert (r.method, r.precision, r.recall, r.f1_score) == ("Rule-Based", 0.7385, 0.5442, 0.6267)
    assert (r.true_positives, r.false_positives, r.false_negatives, r.true_negatives) == (tp, fp, fn, tn)


def test_one_class_still_reports_true_counts(spark):
    df = spark.createDataFrame([(0, 0)] * 5, "zscore_flag int, is_fraud int")
    (r,) = detect.compare_detectors(df).collect()
    assert r.true_negatives == 5 and r.precision == 0.0


def test_ensemble_vote_laws(spark):
    df = spark.createDataFrame([(1, 1, 0), (0, 0, 1), (1, 0, 1), (None, 1, 1)],
                               "zscore_flag int, rule_flag int, isolation_flag int")
    got = [(r.detection_count, r.ensemble_flag) for r in detect.ensemble_vote(df).collect()]
    assert got == [(2, 1), (1, 0), (2, 1), (2, 1)]
    assert detect.ensemble_vote(spark.range(1)).first().ensemble_flag == 0


def test_fraud_pattern_counts_are_exact(spark):
    base = spark.range(5000).select(
        F.format_string("B%05d", "id").alias("transaction_id"),
        (F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") + F.make_interval(mins=F.col("id").cast("int")))
        .alias("timestamp"),
        F.concat(F.lit("user"), (F.col("id") % 97).cast("string"), F.lit("@x")).alias("sender_upi_id"),
        F.lit("y@x").alias("receiver_upi_id"), F.lit("PhonePe").alias("sender_bank"),
        F.lit("SBI").alias("receiver_bank"), (F.col("id") % 500 + 1).cast("double").alias("amount"),
        F.lit("P2M").alias("transaction_type"), F.lit("Food").alias("merchant_category"),
        F.lit("SUCCESS").alias("status"), F.lit("iOS").alias("device_os"), F.lit("Pune").alias("city"),
        F.lit(0).alias("is_fraud"), F.lit(None).cast("string").alias("fraud_type"))
    copies = synth.fraud_pattern_copies(base, num_fraud=25000)
    got = {r.fraud_type: r["count"] for r in copies.groupBy("fraud_type").count().collect()}
    assert got == {"rapid_fire": 4160, "late_night_large": 4166, "structuring": 4165,
                   "new_account_burst": 4150, "geo_impossible": 8332, "behavior_change": 4166}
    assert sum(got.values()) == 29139
    ranges = copies.groupBy("fraud_type").agg(F.min("amount").alias("lo"), F.max("amount").alias("hi"))
    r = {x.fraud_type: (x.lo, x.hi) for x in ranges.collect()}
    assert 9000 <= r["structuring"][0] and r["structuring"][1] <= 9999
    assert 40000 <= r["behavior_change"][0] and r["behavior_change"][1] <= 95000
    night = copies.where("fraud_type = 'late_night_large'").agg(F.min(F.hour("timestamp")),
                                                                  F.max(F.hour("timestamp"))).first()
    assert (night[0], night[1]) == (1, 4)
    keyed = synth.rekey_by_time(base.unionByName(copies))
    assert keyed.select("transaction_id").distinct().count() == 5000 + 29139
    first = keyed.orderBy("timestamp", "transaction_id").first()
    assert first.transaction_id == "UPI20240101000000"
    pos = [int(r.transaction_id[11:]) for r in keyed.select("timestamp", "transaction_id").collect()]
    ts_order = [int(r.transaction_id[11:]) for r in keyed.orderBy("timestamp").select("transaction_id").collect()]
    assert sorted(pos) == list(range(5000 + 29139))
    stamps = {r.transaction_id: r.timestamp for r in keyed.select("transaction_id", "timestamp").collect()}
    by_pos = [t for _, t in sorted((int(k[11:]), v) for k, v in stamps.items())]
    assert by_pos == sorted(by_pos) and len(ts_order) == len(pos)
