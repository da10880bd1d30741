"""The fraud model on later payments, and figures of date ranges against the payments themselves."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from paysift.operators import date_ranges, fraud_model, hotspots
from paysift.plans import jobs, stages
from tests.builders import payments, ts


def test_later_frauds_outrank_normal_payments(spark, sf001):
    got = jobs.train_fraud_model(spark, sf001).toPandas()
    rank, fraud = got.fraud_score.rank(), got.is_fraud == 1
    n = fraud.sum()
    assert n > 100 and got.fraud_score.between(0, 1).all() and got.transaction_id.is_unique
    assert (rank[fraud].sum() - n * (n + 1) / 2) / (n * (~fraud).sum()) > 0.9


def test_same_payments_give_the_same_scores(spark, tiny):
    rows = stages.processed(spark, tiny)
    scores = lambda d: {r[0]: r[2] for r in fraud_model.fraud_scores(fraud_model.train_fraud_model(d, trees=5), rows).collect()}
    assert scores(rows) == scores(rows.repartition(7, "amount"))


def test_nothing_to_learn_scores_zero(spark, tiny):
    rows = stages.processed(spark, tiny)
    for part in (rows.where("is_fraud = 0"), rows.where("is_fraud = 1"), rows.limit(0)):
        assert fraud_model.train_fraud_model(part) is None
    assert {r.fraud_score for r in fraud_model.fraud_scores(None, rows).collect()} == {0.0}


def test_date_ranges_equal_the_payments(spark, sf001):
    rows = stages.cleaned(spark, sf001).select(F.to_date("timestamp").alias("date"), "sender_upi_id", "amount").toPandas()
    got = jobs.date_range_figures(spark, sf001).collect()
    assert len(got) == 4 * ((rows.date.max() - rows.date.min()).days + 1)
    for r in got:
        part = rows[(rows.date >= r.from_date) & (rows.date <= r.to_date)]
        assert r.payments == len(part) and np.isclose(r.total_amount, part.amount.sum())
        assert abs(r.active_senders - part.sender_upi_id.nunique()) <= 0.05 * part.sender_upi_id.nunique()
        for q, x in ((0.5, r.median_amount), (0.95, r.p95_amount)):
            if len(part):
                assert (part.amount < x).mean() <= q + 0.01 and (part.amount <= x).mean() >= q - 0.01
                assert part.amount.min() <= x <= part.amount.max()
            else:
                assert x is None


def test_ranges_without_payments(spark):
    days = date_ranges.daily_summaries(payments(spark, [{"timestamp": ts(9, day=4), "amount": 10.0}, {"timestamp": ts(9, day=8), "amount": 30.0}]))
    at = lambda d: dt.date(2024, 3, d)
    ranges = spark.createDataFrame([(at(1), at(8)), (at(5), at(7)), (at(8), at(4))], "from_date date, to_date date")
    got = {r[:2]: r[2:] for r in date_ranges.range_figures(days, ranges).collect()}
    assert got[at(1), at(8)][:4] == (2, 40.0, 1, 20.0) and got[at(5), at(7)] == got[at(8), at(4)] == (0, 0.0, 0, None, None)
    assert date_ranges.trailing_ranges(days.limit(0)).count() == 0


def test_hotspots_need_the_attribute_that_tells(spark):
    rows = [{"city": city, "device_os": os, "is_fraud": int(city.lower() == "pune" and i < 30)}
            for city in ("Pune", "PUNE", "Delhi", "Agra") for os in ("iOS", None) for i in range(100)]
    df = payments(spark, rows).withColumn("hour", F.lit(9))
    assert [(r.attributes, r.city, r.payments, r.frauds) for r in hotspots.fraud_hotspots(df).collect()] == [("city", "pune", 400, 120)]
    assert hotspots.fraud_hotspots(df.limit(0)).collect() == []
