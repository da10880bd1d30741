"""Per-row features of cleaned payments.

Rows are shuffled once, by sender, and all features that look at a sender's other
payments are windows over that one order.

One payout account can send a large share of all rows, so senders with more than
BUSY_ROWS payments are not windowed whole.  Their rows are grouped into (sender, date,
hour) buckets, which bounds every window partition by what one account can do in one hour:

* ``txn_velocity`` is the bucket's row count (an aggregate, combined map-side);
* ``time_since_last`` is a ``lag`` inside the bucket, and for a bucket's first
  row the last timestamp of the sender's previous bucket, found by a ``lag``
  over the small per-bucket table;
* the sender profile (count, mean, sample deviation) is a ``groupBy(sender)``
  aggregate, which also combines map-side, joined to the bucket table rather
  than to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.quantiles import exact_percentile

SENDER = "sender_upi_id"
_BUCKET = [SENDER, "_date", "_hour"]
#: A sender with more payments is split by time.
BUSY_ROWS = 100_000
# English day names, Monday first, indexed by weekday().
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def calendar_features(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """hour, day_of_week (Monday 0), day_name, month, date, is_weekend, is_night (01-05 h)."""
    t = F.col(ts)
    return df.withColumns({
        "hour": F.hour(t),
        "day_of_week": F.weekday(t),
        "day_name": F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.weekday(t) + 1),
        "month": F.month(t),
        "date": F.to_date(t),
    }).withColumns({
        "is_weekend": F.col("day_of_week").isin(5, 6).cast("int"),
        "is_night": F.col("hour").between(1, 5).cast("int"),
    })


def log_amount(df: DataFrame) -> DataFrame:
    """amount_log = ln(1 + amount)."""
    return df.withColumn("amount_log", F.log1p("amount"))


def first_digit(df: DataFrame) -> DataFrame:
    """Leading digit of the integer part of the amount; 0 below 1."""
    lead = F.substring(F.floor("amount").cast("decimal(38,0)").cast("string"), 1, 1).cast("int")
    return df.withColumn("first_digit", F.when(F.col("amount") >= 1, lead).otherwise(F.lit(0)))


def amount_features(df: DataFrame) -> DataFrame:
    return df.transform(log_amount).transform(first_digit)


def sender_amount_profile(df: DataFrame) -> DataFrame:
    """Per sender: txn_count, mean and sample deviation (1 for a single row)."""
    return (df.groupBy(SENDER)
            .agg(F.count("*").alias("txn_count"),
                 F.avg("amount").alias("user_avg_amount"),
                 F.stddev_samp("amount").alias("_sd"))
            .withColumn("user_std_amount",
                        F.when(F.col("txn_count") == 1, F.lit(1.0)).otherwise(F.col("_sd")))
            .drop("_sd"))


def zscore_expr(amount: str = "amount", mean: str = "user_avg_amount",
                std: str = "user_std_amount") -> F.Column:
    """(amount - mean) / std, and 0 whenever std is 0 or null."""
    sd = F.col(std)
    return (F.when(sd.isNull() | (sd == 0), F.lit(0.0))
            .otherwise((F.col(amount) - F.col(mean)) / sd))


def _bucketed(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumns({"_date": F.to_date(ts), "_hour": F.hour(ts)})


def _gap(prev: F.Column, ts: str) -> F.Column:
    """Seconds since the previous payment, -1 if there is none."""
    gap = F.timestamp_diff("MICROSECOND", prev, F.col(ts)).cast("double") / F.lit(1e6)
    return F.when(prev.isNull(), F.lit(-1.0)).otherwise(gap)


def sender_features(df: DataFrame, id_col: str = "transaction_id", ts: str = "timestamp") -> DataFrame:
    """Add time_since_last, txn_velocity, user_avg_amount, user_std_amount, amount_zscore."""
    # at most one in BUSY_ROWS rows comes to the driver
    busy = [r[0] for r in df.groupBy(SENDER).agg(F.count("*").alias("_n")).where(F.col("_n") > BUSY_ROWS).collect()]
    if not busy:
        return _windowed_features(df, id_col, ts)
    split = F.coalesce(F.col(SENDER).isin(busy), F.lit(False))
    return _windowed_features(df.where(~split), id_col, ts).unionByName(_bucketed_features(df.where(split), id_col, ts))


def _windowed_features(df: DataFrame, id_col: str, ts: str) -> DataFrame:
    """The sender features by windows over whole senders, all served by one sort."""
    sender = Window.partitionBy(SENDER)
    same_hour = sender.orderBy("_slot").rangeBetween(Window.currentRow, Window.currentRow)
    std = F.when(F.count("*").over(sender) == 1, F.lit(1.0)).otherwise(F.stddev_samp("amount").over(sender))
    return (df.withColumn("_slot", F.unix_date(F.to_date(ts)) * 24 + F.hour(ts))
            .withColumn("time_since_last", _gap(F.lag(ts).over(sender.orderBy("_slot", ts, id_col)), ts))
            .withColumn("txn_velocity", F.count("*").over(same_hour))
            .withColumns({"user_avg_amount": F.avg("amount").over(sender), "user_std_amount": std})
            .withColumn("amount_zscore", zscore_expr())
            .drop("_slot"))


def _bucketed_features(df: DataFrame, id_col: str, ts: str) -> DataFrame:
    """The sender features without a window over a whole sender."""
    rows = _bucketed(df, ts)
    buckets = (rows.groupBy(*_BUCKET)
               .agg(F.count("*").alias("txn_velocity"), F.max(ts).alias("_last_ts")))
    w_prev = Window.partitionBy(SENDER).orderBy("_date", "_hour")
    buckets = (buckets.withColumn("_prev_ts", F.lag("_last_ts").over(w_prev))
               .drop("_last_ts")
               .join(sender_amount_profile(rows).drop("txn_count"), SENDER, "left"))
    joined = rows.join(buckets, _BUCKET, "left")
    w_in = Window.partitionBy(*_BUCKET).orderBy(ts, id_col)
    prev = F.coalesce(F.lag(ts).over(w_in), F.col("_prev_ts"))
    return (joined.withColumn("time_since_last", _gap(prev, ts))
            .withColumn("amount_zscore", zscore_expr())
            .drop("_date", "_hour", "_prev_ts"))


def time_since_last(df: DataFrame) -> DataFrame:
    return sender_features(df).select("transaction_id", "time_since_last")


def hourly_velocity(df: DataFrame) -> DataFrame:
    """Rows by the same sender in the same clock hour of the same date, counting every one."""
    rows = _bucketed(df)
    counts = rows.groupBy(*_BUCKET).agg(F.count("*").alias("txn_velocity"))
    return rows.join(counts, _BUCKET, "left").select("transaction_id", "txn_velocity")


def amount_zscore(df: DataFrame) -> DataFrame:
    prof = sender_amount_profile(df).drop("txn_count")
    return (df.join(prof, SENDER, "left")
            .select("transaction_id", zscore_expr().alias("amount_zscore")))


def high_value_threshold(df: DataFrame, q: float = 0.95) -> float | None:
    """The exact, linearly interpolated q-th percentile of amounts."""
    return exact_percentile(df, "amount", q)


def high_value_flag(df: DataFrame, threshold: float | None = None) -> DataFrame:
    """is_high_value = amount strictly above the global 95th percentile."""
    p = high_value_threshold(df) if threshold is None else threshold
    flag = (F.col("amount") > F.lit(p)).cast("int") if p is not None else F.lit(0)
    return df.withColumn("is_high_value", F.coalesce(flag, F.lit(0)))


def add_features(cleaned: DataFrame, high_value_cutoff: float | None = None) -> DataFrame:
    """The fifteen processed-stage features, in processed-stage column order."""
    from paysift.schemas import PROCESSED_COLUMNS
    # features of the row alone come last, so that they are not shuffled
    out = (cleaned.transform(sender_features)
           .transform(calendar_features)
           .transform(log_amount)
           .transform(lambda d: high_value_flag(d, high_value_cutoff if high_value_cutoff is not None
                                                else high_value_threshold(cleaned)))
           .transform(first_digit))
    return out.select(*PROCESSED_COLUMNS)


# ---------------------------------------------------------------- cross-check SQL (DuckDB, view `payments`)

def _processed_cte() -> str:
    from paysift.operators.cleaning import CLEANED_CTE_SQL
    return CLEANED_CTE_SQL + """,
feat AS (
  SELECT *, hour(timestamp) AS hour, isodow(timestamp) - 1 AS day_of_week, dayname(timestamp) AS day_name,
    month(timestamp) AS month, CAST(timestamp AS DATE) AS date,
    CASE WHEN isodow(timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour(timestamp) BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_night,
    ln(1 + amount) AS amount_log,
    coalesce((epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (
        PARTITION BY sender_upi_id ORDER BY timestamp, transaction_id))) / 1e6, -1.0) AS time_since_last,
    count(*) OVER (PARTITION BY sender_upi_id, CAST(timestamp AS DATE), hour(timestamp)) AS txn_velocity,
    avg(amount) OVER (PARTITION BY sender_upi_id) AS user_avg_amount,
    CASE WHEN count(*) OVER (PARTITION BY sender_upi_id) = 1 THEN 1.0
         ELSE stddev_samp(amount) OVER (PARTITION BY sender_upi_id) END AS user_std_amount,
    CASE WHEN amount > (SELECT quantile_cont(amount, 0.95) FROM cleaned) THEN 1 ELSE 0 END AS is_high_value,
    CASE WHEN amount >= 1 THEN CAST(substr(CAST(CAST(floor(amount) AS BIGINT) AS VARCHAR), 1, 1) AS INTEGER)
         ELSE 0 END AS first_digit
  FROM cleaned),
processed AS (
  SELECT transaction_id, timestamp, sender_upi_id, receiver_upi_id, sender_bank, receiver_bank, amount,
    transaction_type, merchant_category, status, device_os, city, is_fraud, fraud_type, hour, day_of_week,
    day_name, month, date, is_weekend, is_night, amount_log, time_since_last, txn_velocity, user_avg_amount,
    user_std_amount,
    CASE WHEN user_std_amount = 0 OR user_std_amount IS NULL THEN 0.0
         ELSE (amount - user_avg_amount) / user_std_amount END AS amount_zscore,
    is_high_value, first_digit
  FROM feat)"""


# The processed stage as CTEs ending in `processed`; reports build on it.
PROCESSED_CTE_SQL = _processed_cte()

PREPARE_TRANSACTIONS_SQL = f"WITH {PROCESSED_CTE_SQL}\nSELECT * FROM processed"

CALENDAR_FEATURES_SQL = f"""WITH {PROCESSED_CTE_SQL}
SELECT transaction_id, hour, day_of_week, day_name, month, date, is_weekend, is_night FROM processed"""

AMOUNT_FEATURES_SQL = f"WITH {PROCESSED_CTE_SQL}\nSELECT transaction_id, amount_log, first_digit FROM processed"

TIME_SINCE_LAST_SQL = f"WITH {PROCESSED_CTE_SQL}\nSELECT transaction_id, time_since_last FROM processed"

HOURLY_VELOCITY_SQL = f"WITH {PROCESSED_CTE_SQL}\nSELECT transaction_id, txn_velocity FROM processed"

AMOUNT_ZSCORE_SQL = f"WITH {PROCESSED_CTE_SQL}\nSELECT transaction_id, amount_zscore FROM processed"

HIGH_VALUE_FLAG_SQL = f"WITH {PROCESSED_CTE_SQL}\nSELECT transaction_id, is_high_value FROM processed"

SENDER_AMOUNT_PROFILE_SQL = f"""WITH {PROCESSED_CTE_SQL}
SELECT sender_upi_id, count(*) AS txn_count, avg(amount) AS user_avg_amount,
       CASE WHEN count(*) = 1 THEN 1.0 ELSE stddev_samp(amount) END AS user_std_amount
FROM processed GROUP BY 1"""
