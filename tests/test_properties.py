"""Properties checked against brute force, NumPy or planted truth on small built inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
import pandas as pd
from pyspark.sql import functions as F

from paysift.functions.quantiles import exact_percentile, values_at_ranks
from paysift.functions.sampling import exact_hash_sample
from paysift.operators import forest


def test_order_statistics_match_numpy_with_ties_and_refinement(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.lognormal(6, 1.2, 3000).round(2), np.full(500, 99.0), [np.nan] * 5])
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    clean = np.sort(vals[~np.isnan(vals)])
    ranks = [0, 1, 777, 1500, len(clean) - 2, len(clean) - 1]
    got = values_at_ranks(df, "v", ranks, bins=16, max_collect=50)
    assert got == {r: clean[r] for r in ranks}
    for q in [0.03, 0.5, 0.95]:
        assert math.isclose(exact_percentile(df, "v", q, bins=16, max_collect=50),
                            float(np.percentile(clean, q * 100)), rel_tol=1e-12)


def test_exact_sample_size_and_partition_invariance(spark):
    df = spark.range(5000).select(F.format_string("K%05d", "id").alias("k"))
    a = {r.k for r in exact_hash_sample(df, "k", 1234, seed=3).collect()}
    b = {r.k for r in exact_hash_sample(df.repartition(7), "k", 1234, seed=3).collect()}
    assert len(a) == 1234 and a == b
    assert exact_hash_sample(df, "k", 9999).count() == 5000


def test_forest_finds_planted_outliers_and_obeys_its_laws(spark):
    rng = np.random.default_rng(11)
    n = 3000
    pdf = pd.DataFrame({
        "transaction_id": [f"T{i:05d}" for i in range(n)],
        "amount": rng.normal(500, 50, n), "hour": rng.integers(8, 20, n).astype(float),
        "txn_velocity": rng.integers(1, 3, n).astype(float), "amount_zscore": rng.normal(0, 1, n),
        "is_night": np.zeros(n), "is_weekend": rng.integers(0, 2, n).astype(float)})
    planted = [5, 50, 500]
    pdf.loc[planted, ["amount", "hour", "txn_velocity", "amount_zscore", "is_night"]] = [90000, 3, 40, 9, 1]
    pdf.loc[7] = pdf.loc[8].values  # an exact repeat of features, made up for the equal-score law
    pdf.loc[7, "transaction_id"] = "T00007"
    df = spark.createDataFrame(pdf)
    out = forest.isolation_forest_flags(df).toPandas().set_index("transaction_id")
    worst = out.sort_values("isolation_score").index[:3]
    assert set(worst) == {f"T{i:05d}" for i in planted}
    assert out.isolation_flag.sum() <= math.ceil(0.03 * n)
    assert out.loc["T00007", "isolation_score"] == out.loc["T00008", "isolation_score"]
    assert ((out.isolation_score > -1) & (out.isolation_score < 0)).all()
    again = forest.isolation_forest_flags(df.repartition(5)).toPandas().set_index("transaction_id")
    assert (again.loc[out.index, "isolation_score"] == out.isolation_score).all()


def test_forest_needs_three_features(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0)], "transaction_id string, amount double, hour double")
    (r,) = forest.isolation_forest_flags(df).collect()
    assert r.isolation_flag == 0 and r.isolation_score is None


def _trend_panel(spark, diverge: bool):
    rng = np.random.default_rng(1)
    rows = []
    for m in range(1, 7):
        for g in (0, 1):
            p = 0.05 + (0.02 * m * g if diverge else 0.0)
            for i in range(400):
                rows.append((f"2024-{m:02d}-10 12:00:00", g, int(rng.random() < p)))
    return spark.createDataFrame(rows, "t string, has_2fa int, is_fraud int").withColumn(
        "timestamp", F.col("t").cast("timestamp_ntz"))


def test_percentile_rank_of_a_candidate_table_matches_counts(spark):
    from paysift.operators import reports
    rng = np.random.default_rng(9)
    amounts = np.concatenate([rng.integers(1, 200, 2000).astype(float), [50.0] * 30])
    df = spark.createDataFrame(pd.DataFrame({"amount": amounts, "is_fraud": (amounts > 150).astype(int)}))
    cands = [0.5, 1.0, 50.0, 50.5, 199.0, 500.0]
    table = reports.amount_percentile_rank(df, spark.createDataFrame([(c,) for c in cands], "candidate double"))
    listed = reports.amount_percentile_rank(df, cands)
    got = {r.candidate: r.pct_below for r in table.collect()}
    want = {c: 100.0 * (amounts < c).sum() / len(amounts) for c in cands}
    assert got == pytest.approx(want) and {r.candidate: r.pct_below for r in listed.collect()} == pytest.approx(want)


def test_processed_stage_ignores_input_partitioning(spark, sf001):
    from paysift.plans import stages
    from paysift.sources.tables import read_payments
    raw = read_payments(spark, sf001)
    a = stages.processed_from_raw(raw)
    b = stages.processed_from_raw(raw.repartition(13, "amount"))
    cols = [c for c in a.columns if c not in ("user_avg_amount", "user_std_amount", "amount_zscore")]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert a.count() == b.count()
    close = (a.select("transaction_id", F.col("amount_zscore").alias("za"))
             .join(b.select("transaction_id", F.col("amount_zscore").alias("zb")), "transaction_id")
             .where(F.abs(F.col("za") - F.col("zb")) > 1e-9))
    assert close.count() == 0
