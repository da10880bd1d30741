"""What a sender had done before a given moment.

An as-of join that sorts all payments of a sender would put the busiest account in one
task.  Instead payments are summed up by sender and minute.  Running sums over those
minutes give everything before the moment's own minute, and only the payments of that
minute are read one by one.  Sums of squares are taken around the sender's first minute,
so that large, nearly equal amounts keep their deviation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.columns import ustrip
from paysift.operators.scoring import first_delivery, validate_requests

SENDER = "sender_upi_id"
_START = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def _since(unit: str, ts: str) -> Column:
    return F.timestamp_diff(unit, F.expr(_START), F.col(ts))


def _spread(amount: str, window=None) -> dict[str, Column]:
    """Mean, summed squared deviation, least and greatest amount, over a group or a window."""
    parts = {"mean": F.avg(amount), "m2": F.var_pop(amount) * F.count(amount), "low": F.min(amount), "high": F.max(amount)}
    if window is None:
        return parts
    parts["m2"] = F.var_pop(amount).over(window) * F.count(amount).over(window)
    return {name: c if name == "m2" else c.over(window) for name, c in parts.items()}


def history_before(moments: DataFrame, payments: DataFrame, key: str) -> DataFrame:
    """(key, payments_before, in_same_hour, mean, deviation, last_at) from the sender's payments strictly before.

    moments: key, sender_upi_id, event_time.  payments: sender_upi_id, timestamp, amount.
    The deviation is that of a sample; it is 0 with fewer than two payments or with equal amounts.
    """
    asked = moments.select(key, SENDER, "event_time", _since("MINUTE", "event_time").alias("minute"))
    paid = payments.select(SENDER, "timestamp", F.col("amount").cast("double").alias("amount"), _since("MINUTE", "timestamp").alias("minute"))
    marks = asked.select(SENDER, "minute").distinct()

    minutes = (paid.groupBy(SENDER, "minute").agg(F.count("*").alias("n"), *[c.alias(name) for name, c in _spread("amount").items()],
                                                  F.max("timestamp").alias("last_at"))
               .join(marks.select(SENDER).distinct(), SENDER, "left_semi"))
    line = (minutes.withColumn("asked", F.lit(False)).unionByName(marks.withColumn("asked", F.lit(True)), allowMissingColumns=True)
            .withColumn("hour", F.floor(F.col("minute") / 60)))
    earlier = Window.partitionBy(SENDER).orderBy("minute").rangeBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(SENDER).orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    this_hour = Window.partitionBy(SENDER, "hour").orderBy("minute").rangeBetween(Window.unboundedPreceding, -1)
    line = line.withColumn("base", F.first("mean", ignorenulls=True).over(upto)).withColumn("off", F.col("mean") - F.col("base"))
    before = line.select(
        SENDER, "minute", "asked", F.first("base", ignorenulls=True).over(earlier).alias("base"), F.sum("n").over(earlier).alias("n"),
        F.sum(F.col("n") * F.col("off")).over(earlier).alias("s1"), F.sum(F.col("m2") + F.col("n") * F.col("off") * F.col("off")).over(earlier).alias("s2"),
        F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"), F.max("last_at").over(earlier).alias("last_at"),
        F.sum("n").over(this_hour).alias("in_hour")).filter("asked").drop("asked")

    close = paid.join(marks, [SENDER, "minute"], "left_semi").withColumn("at", F.col("timestamp"))
    both = (close.unionByName(asked.withColumn("at", F.col("event_time")), allowMissingColumns=True)
            .withColumn("micros", _since("MICROSECOND", "at")))
    same = Window.partitionBy(SENDER, "minute").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    within = both.select(key, SENDER, "minute", "event_time", F.count("timestamp").over(same).alias("own_n"), F.max("timestamp").over(same).alias("own_last"),
                         *[c.alias(f"own_{name}") for name, c in _spread("amount", same).items()]).filter("event_time is not null")

    zero = lambda c: F.coalesce(c, F.lit(0.0))
    n = F.coalesce("n", F.lit(0)) + F.col("own_n")
    found = within.join(before, [SENDER, "minute"], "left").withColumn("base", F.coalesce("base", "own_mean")).withColumns({
        "payments_before": n, "off": F.col("own_mean") - F.col("base"), "in_same_hour": F.coalesce("in_hour", F.lit(0)) + F.col("own_n"),
        "low": F.least("low", "own_low"), "high": F.greatest("high", "own_high"), "last_at": F.greatest("last_at", "own_last")})
    found = found.withColumns({
        "s1": zero(F.col("s1")) + zero(F.col("own_n") * F.col("off")),
        "s2": zero(F.col("s2")) + zero(F.col("own_m2") + F.col("own_n") * F.col("off") * F.col("off"))})
    total = F.col("payments_before")
    square = F.try_divide(F.col("s2") - F.try_divide(F.col("s1") * F.col("s1"), total), total - 1)
    deviation = F.when((total < 2) | (F.col("low") == F.col("high")), F.lit(0.0)).otherwise(F.sqrt(F.greatest(square, F.lit(0.0))))
    return found.select(key, "payments_before", "in_same_hour", (F.col("base") + F.try_divide("s1", total)).alias("mean"),
                        deviation.alias("deviation"), "last_at")


def enrich_requests(requests: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The history features of every valid scoring request, keeping those that its caller gave.

    Velocity counts the request itself; time_since_last is in seconds, -1 without history.
    """
    first = first_delivery(requests)
    field = lambda name: F.try_variant_get(F.try_parse_json("body"), f"$.{name}", "string").isNotNull().alias(f"has_{name}")
    given = first.select("request_id", field("txn_velocity"), field("amount_zscore"))
    valid = validate_requests(first, dedup=False).where("is_valid").withColumn(SENDER, F.lower(ustrip(SENDER)))
    rows = valid.select("request_id", "event_time", "amount", "txn_velocity", "amount_zscore").join(given, "request_id")
    known = history_before(valid.select("request_id", SENDER, "event_time"), cleaned, "request_id")
    score = F.coalesce(F.try_divide(F.col("amount") - F.col("mean"), F.col("deviation")), F.lit(0.0))
    gap = F.timestamp_diff("MICROSECOND", F.col("last_at"), F.col("event_time")) / F.lit(1e6)
    return rows.join(known, "request_id").select(
        "request_id", F.col("payments_before").alias("history_count"),
        F.when(F.col("has_txn_velocity"), F.col("txn_velocity")).otherwise(F.col("in_same_hour") + 1).alias("txn_velocity"),
        F.when(F.col("has_amount_zscore"), F.col("amount_zscore")).otherwise(score).alias("amount_zscore"),
        F.coalesce(gap, F.lit(-1.0)).alias("time_since_last"))


# ---------------------------------------------------------------- cross-check SQL (DuckDB, views `payments` and `valid_requests`)

def history_sql() -> str:
    """The same by one join of all payments with all requests of a sender.

    `valid_requests` holds request_id, sender, event_time, amount and the caller's
    txn_velocity and amount_zscore, null where the body lacks them.
    """
    from paysift.operators.cleaning import CLEANED_CTE_SQL
    return f"""WITH {CLEANED_CTE_SQL}
SELECT r.request_id, count(c.transaction_id) AS history_count,
  coalesce(any_value(r.txn_velocity), 1 + count(c.transaction_id) FILTER (
    date_trunc('hour', c.timestamp) = date_trunc('hour', r.event_time))) AS txn_velocity,
  coalesce(any_value(r.amount_zscore), CASE WHEN count(c.amount) < 2 OR min(c.amount) = max(c.amount) THEN 0.0
    ELSE (any_value(r.amount) - avg(c.amount)) / stddev_samp(c.amount) END) AS amount_zscore,
  coalesce((epoch_us(any_value(r.event_time)) - epoch_us(max(c.timestamp))) / 1e6, -1.0) AS time_since_last
FROM valid_requests r LEFT JOIN cleaned c ON c.sender_upi_id = r.sender AND c.timestamp < r.event_time
GROUP BY r.request_id"""
