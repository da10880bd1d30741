"""Payments near known frauds against all distances; market tables that are absent."""

import os

import numpy as np
from pyspark.sql import functions as F
from paysift.plans import jobs


def test_absent_market_tables_are_empty(spark, tiny, tmp_path):
    os.symlink(os.path.join(tiny, "payments.parquet"), tmp_path / "payments.parquet")
    assert jobs.market_monthly_series(spark, str(tmp_path)).count() == 0
    assert jobs.annual_fraud_series(spark, str(tmp_path)).count() == 0
    assert jobs.market_kpis(spark, str(tmp_path)).select(F.count("*")).first()[0] <= 1


def test_causal_jobs_share_one_panel(spark, tiny):
    assert jobs.did_estimate(spark, tiny).count() > 0 and jobs.sensitivity_analysis(spark, tiny).count() == 4
    assert jobs.causal_summary(spark, tiny).count() == 1 and jobs.placebo_test(spark, tiny).count() > 0
    assert jobs.parallel_trends_test(spark, tiny).count() == 1
