"""Declared schemas of the raw and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_COLUMNS = [
    "transaction_id", "timestamp", "sender_upi_id", "receiver_upi_id", "sender_bank",
    "receiver_bank", "amount", "transaction_type", "merchant_category", "status",
    "device_os", "city", "is_fraud", "fraud_type",
]

PAYMENTS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("sender_upi_id", T.StringType()),
    T.StructField("receiver_upi_id", T.StringType()),
    T.StructField("sender_bank", T.StringType()),
    T.StructField("receiver_bank", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("device_os", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("fraud_type", T.StringType()),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("batch_ref", T.StringType()),
    T.StructField("body", T.StringType()),
])

PROBE_VECTORS = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

MARKET_MONTHLY = T.StructType([
    T.StructField("month", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("volume_millions", T.DoubleType()),
    T.StructField("value_crores", T.LongType()),
    T.StructField("avg_ticket_size_rs", T.LongType()),
    T.StructField("month_num", T.IntegerType()),
])

ANNUAL_FRAUD = T.StructType([
    T.StructField("fiscal_year", T.StringType()),
    T.StructField("total_fraud_cases", T.LongType()),
    T.StructField("total_fraud_amount_crores", T.DoubleType()),
    T.StructField("digital_payment_frauds_pct", T.DoubleType()),
    T.StructField("card_internet_frauds", T.LongType()),
    T.StructField("card_internet_amount_crores", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

# Columns added by the feature step, in order.
FEATURE_COLUMNS = [
    "hour", "day_of_week", "day_name", "month", "date", "is_weekend", "is_night",
    "amount_log", "time_since_last", "txn_velocity", "user_avg_amount",
    "user_std_amount", "amount_zscore", "is_high_value", "first_digit",
]
PROCESSED_COLUMNS = RAW_COLUMNS + FEATURE_COLUMNS

NEIGHBOUR = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("fraud_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])
