"""Rings, control replay, evidence behind scores and generated accounts, against answers worked out by hand."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from paysift.operators import investigate, synth
from paysift.plans import jobs, stages
from tests.builders import payments, ts


def test_rings_follow_chains_and_ignore_payments_to_oneself(spark):
    pairs = [(f"c{i:02d}@x", f"c{i + 1:02d}@x") for i in range(12)] + [("p@x", "q@x"), ("q@x", "p@x"), ("s@x", "s@x")]
    rows = payments(spark, [{"sender_upi_id": a, "receiver_upi_id": b, "transaction_type": "P2P", "is_fraud": 1, "amount": 2.0}
                            for a, b in pairs] + [{"sender_upi_id": "p@x", "receiver_upi_id": "c00@x", "transaction_type": "P2P"}])
    got = {r.account: tuple(r)[1:] for r in investigate.fraud_rings(rows, stages.materialize).collect()}
    assert len(got) == 15
    assert got["c05@x"] == ("c00@x", 13, 12, 24.0, 1, 1) and got["c12@x"][4:] == (0, 1)
    assert got["p@x"] == got["q@x"] == ("p@x", 2, 2, 4.0, 1, 1)


def test_controls_hit_what_they_describe(spark):
    made = [
        {"sender_upi_id": "t@x", "timestamp": ts(9, 59), "city": "Pune"},
        {"sender_upi_id": "t@x", "timestamp": ts(10, 9), "city": "Delhi", "is_fraud": 1},  # ten minutes later, elsewhere
        {"sender_upi_id": "t@x", "timestamp": ts(10, 19, 1), "city": "Pune"},  # a second too late
        {"sender_upi_id": "t@x", "timestamp": ts(10, 20), "city": "Unknown"},
        {"sender_upi_id": "n@x", "amount": 9500.0, "is_night": 1},
    ] + [{"sender_upi_id": "new@x", "timestamp": ts(8, i)} for i in range(11)]
    extra = payments(spark, [{k: v for k, v in r.items() if k != "is_night"} for r in made]).withColumn(
        "is_night", (F.col("sender_upi_id") == "n@x").cast("int")).withColumn("txn_velocity", F.lit(1))
    got = {r.control: tuple(r)[1:] for r in investigate.control_backtest(extra).collect()}
    assert got == {"velocity": (0, 0, 0, 0.0, 0.0), "threshold": (1, 1, 0, 0.0, 9500.0), "night_limit": (1, 1, 0, 0.0, 9500.0),
                   "new_account": (11, 1, 0, 0.0, 1100.0), "travel": (1, 1, 1, 100.0, 0.0), "any": (13, 3, 1, 100.0, 10600.0)}


def test_evidence_explains_the_score_before_and_after_a_refresh(spark, tiny):
    scores = {r.request_id: r.fraud_similarity_score for r in jobs.score_batch(spark, tiny).where("status = 'success'").collect()}
    before = jobs.request_similar_frauds(spark, tiny).collect()
    assert jobs.refresh_fraud_index(spark, tiny).first()[0] > 0
    assert sorted(jobs.request_similar_frauds(spark, tiny).collect()) == sorted(before)
    for request, rows in itertools.groupby(sorted(before), lambda r: r.request_id):
        rows = list(rows)
        assert [r.rank for r in rows] == [1, 2, 3]
        assert scores[request] == pytest.approx(1 / (1 + sum(r.distance for r in rows) / 3), abs=2e-4)
    assert {r.request_id for r in before} == set(scores)


def test_accounts_have_the_shares_of_real_senders(spark):
    real = payments(spark, [{"sender_upi_id": f"u{i}@x", "sender_bank": "SBI" if i % 4 else "CRED", "city": "Pune" if i % 2 else "Delhi"}
                            for i in range(40)])
    got = synth.accounts_like(real, 4000, 300).toPandas()
    users, shops = got[got.kind == "user"], got[got.kind == "merchant"]
    assert (len(users), len(shops), got.duplicated(["kind", "account_no"]).sum()) == (4000, 300, 0)
    assert abs((users.bank == "SBI").mean() - 0.75) < 0.03 and abs((users.home_city == "Pune").mean() - 0.5) < 0.03
    assert shops.home_city.isna().all() and got.upi_id.str.fullmatch(r"[a-z]+\d{1,4}@[a-z]+").all()
