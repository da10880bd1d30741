"""Small input tables built by the tests themselves.

Every address, ID and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from paysift import schemas

DEFAULTS = {
    "transaction_id": None, "timestamp": dt.datetime(2024, 3, 4, 12, 0, 0), "sender_upi_id": "alice@bank",
    "receiver_upi_id": "shop@bank", "sender_bank": "PhonePe", "receiver_bank": "SBI", "amount": 100.0,
    "transaction_type": "P2M", "merchant_category": "Grocery", "status": "SUCCESS", "device_os": "Android",
    "city": "Mumbai", "is_fraud": 0, "fraud_type": None,
}


def payments(spark, rows: list[dict]):
    """A raw payments DataFrame; each row overrides the defaults, IDs default to T0, T1, ..."""
    out = []
    for i, r in enumerate(rows):
        d = dict(DEFAULTS)
        d["transaction_id"] = f"T{i:05d}"
        d.update(r)
        out.append(tuple(d[c] for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(out, schemas.PAYMENTS)


def ts(h: int, m: int = 0, s: int = 0, day: int = 4, month: int = 3) -> dt.datetime:
    return dt.datetime(2024, month, day, h, m, s)
