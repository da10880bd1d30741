"""Property-based checks of the numeric helpers against independent Python implementations."""

from __future__ import annotations

import decimal
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysift.functions.columns import round_half_away
from paysift.functions.quantiles import exact_percentile, values_at_ranks

amounts = st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
                   .map(lambda x: round(x, 2)), min_size=1, max_size=80)


def test_ranks_split_between_two_distant_clusters(spark):
    # two tight clusters far apart: adjacent ranks land in the extreme buckets
    values = [0.0] * 30 + [0.01] * 30 + [1e6] * 30 + [1e6 + 0.01] * 30
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert values_at_ranks(df, "v", [59, 60], bins=4, max_collect=10) == {59: 0.01, 60: 1e6}
    assert exact_percentile(df, "v", 0.5, bins=4, max_collect=10) == (0.01 + 1e6) / 2


@settings(max_examples=8, deadline=None)
@given(values=amounts, data=st.data())
def test_order_statistics_match_numpy(spark, values, data):
    values = values + values[: len(values) // 3]  # repeated values on purpose
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = np.sort(np.array(values))
    ranks = data.draw(st.lists(st.integers(0, len(values) - 1), min_size=1, max_size=3))
    got = values_at_ranks(df, "v", ranks, bins=4, max_collect=20)
    assert got == {r: ordered[r] for r in ranks}
    q = data.draw(st.floats(0, 1))
    assert math.isclose(exact_percentile(df, "v", q, bins=4, max_collect=20),
                        float(np.percentile(ordered, q * 100)), rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False, allow_infinity=False),
                min_size=1, max_size=200), st.integers(0, 4))
def test_round_half_away_matches_decimal_arithmetic(spark, xs, places):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.r for r in df.select(round_half_away("x", places).alias("r")).collect()]
    for x, g in zip(xs, got):
        scaled = decimal.Decimal(abs(x) * 10 ** places) + decimal.Decimal("0.5")
        want = math.copysign(float(scaled.to_integral_value(rounding=decimal.ROUND_FLOOR)) / 10 ** places, x)
        assert g == want or (g == 0.0 and want == 0.0)
    assert df.select(round_half_away(F.lit(None).cast("double"), 2)).first()[0] is None
