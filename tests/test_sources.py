"""Feed-line parsing and request validation on made-up lines and bodies."""

from __future__ import annotations

import datetime as dt
from paysift.sources import store

# All lines below are made up for the tests.
GOOD = "T1,2024-12-01 10:00:00,a@x,b@x,PhonePe,SBI,100.50,P2M,Food,SUCCESS,iOS,Pune,0,"


def _lines(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def _requests(spark, bodies):
    t0 = dt.datetime(2024, 12, 1)
    return spark.createDataFrame([(i, t0 + dt.timedelta(seconds=i), "sync", None, b) for i, b in enumerate(bodies)],
                                 "request_id long, received_at timestamp_ntz, channel string, batch_ref string, "
                                 "body string")


def test_versioned_store_reads_latest_complete(spark, tmp_path):
    base = str(tmp_path / "t")
    assert store.read_current(spark, base) is None
    store.write_version(spark.createDataFrame([(1,)], "x int"), base)
    store.write_version(spark.createDataFrame([(2,)], "x int"), base)
    assert store.read_current(spark, base).first().x == 2
    (tmp_path / "t" / "v000003").mkdir()  # an unfinished version has no marker and is skipped
    assert store.read_current(spark, base).first().x == 2


def test_csv_stage_round_trip(spark, tmp_path):
    from paysift.sources.tables import read_transactions_csv
    from tests.builders import payments, ts
    df = payments(spark, [{"timestamp": ts(10, 5, 7), "amount": 12.5, "city": None},
                          {"merchant_category": None, "is_fraud": 1, "fraud_type": "structuring"}])
    path = str(tmp_path / "stage_csv")
    store.write_stage(df, path, fmt="csv")
    back = read_transactions_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
