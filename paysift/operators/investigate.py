"""Tools for investigators: rings of linked accounts, look-alike payees, activity in two cities at once,
alerts for new payments and a replay of fraud controls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.graph import components
from paysift.operators import detect, features
from paysift.operators.cleaning import CLEANED_CTE_SQL

CONTROLS = ["velocity", "threshold", "night_limit", "new_account", "travel"]


def fraud_rings(processed: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Accounts joined, directly or through others, by fraudulent person-to-person payments.

    One row per account: its ring (named after the smallest address in it), the
    ring's accounts, payments and amount, and how many of the payments the
    account sent and received.  Payments to oneself link nothing.  `write(df,
    name)` stores an intermediate table and returns it read back.
    """
    paid = write(processed.where("is_fraud = 1 and transaction_type = 'P2P' and sender_upi_id != receiver_upi_id")
                 .select(F.col("sender_upi_id").alias("a"), F.col("receiver_upi_id").alias("b"), "amount"), "ring_payments")
    root = components(paid.select("a", "b").distinct(), write, "rings")
    accounts = (paid.select(F.col("a").alias("node"), F.lit(1).alias("s"), F.lit(0).alias("r"), "amount")
                .union(paid.select("b", F.lit(0), F.lit(1), F.lit(0.0)))
                .groupBy("node").agg(F.sum("s").alias("sent"), F.sum("r").alias("received"), F.sum("amount").alias("paid"))
                .join(root, "node"))
    rings = accounts.groupBy("root").agg(F.min("node").alias("ring_id"), F.count("*").alias("ring_accounts"),
                                         F.sum("sent").alias("ring_payments"), F.sum("paid").alias("ring_amount"))
    return accounts.join(rings, "root").select(F.col("node").alias("account"), "ring_id", "ring_accounts", "ring_payments",
                                               "ring_amount", "sent", "received")


def _travelling(rows: DataFrame) -> DataFrame:
    """IDs of payments whose sender paid from another known city up to ten minutes before.

    Each row stands in its own ten minutes and, as context, in the next ones, so
    a busy sender is split by time.
    """
    def slot(t: F.Column) -> F.Column:
        return F.struct(F.to_date(t).alias("day"), (F.hour(t) * 6 + F.floor(F.minute(t) / 10)).alias("part"))

    t = F.col("timestamp")
    place = F.lower("city")
    known = rows.select("transaction_id", "sender_upi_id", "timestamp", F.when(place != "unknown", place).alias("place")).where("place is not null")
    seen = known.select("*", F.explode(F.array(
        F.struct(slot(t).alias("slot"), F.lit(True).alias("own")),
        F.struct(slot(t + F.expr("interval 10 minutes")).alias("slot"), F.lit(False).alias("own")))).alias("at"))
    recent = "over (partition by sender_upi_id, at.slot order by timestamp range between interval 10 minutes preceding and current row)"
    return (seen.select("transaction_id", "place", "at.own", F.expr(f"min(place) {recent}").alias("low"),
                        F.expr(f"max(place) {recent}").alias("high"))
            .where("own and (low != place or high != place)").select("transaction_id"))


def control_backtest(processed: DataFrame) -> DataFrame:
    """What each of five fraud controls would have stopped, and 'any' for all of them together.

    velocity: more than 10 payments in the hour; threshold: 9,000 to 9,999 rupees;
    night_limit: over 5,000 rupees at night; new_account: more than 10 payments on
    a day within a week of the sender's first payment; travel: another city within
    ten minutes.  A control without hits has zeros.
    """
    day = F.to_date("timestamp")
    days = processed.groupBy("sender_upi_id", day.alias("_day")).agg(F.count("*").alias("_n"), F.min("timestamp").alias("_first"))
    first = days.groupBy("sender_upi_id").agg(F.min("_first").alias("_first"))
    busy = days.where("_n > 10").drop("_first").join(first, "sender_upi_id").where("_day <= _first + interval 168 hours")
    rows = (processed.select("transaction_id", "sender_upi_id", "timestamp", "amount", "is_fraud", "txn_velocity", "is_night", day.alias("_day"))
            .join(busy, ["sender_upi_id", "_day"], "left")
            .join(_travelling(processed).withColumn("_moved", F.lit(True)), "transaction_id", "left"))
    hits = {"velocity": "txn_velocity > 10", "threshold": "amount between 9000 and 9999", "night_limit": "is_night = 1 and amount > 5000",
            "new_account": "timestamp < _first + interval 168 hours", "travel": "_moved"}
    fired = F.array_compact(F.array(*[F.when(F.expr(hits[c]), F.lit(c)) for c in CONTROLS]))
    hit = rows.withColumn("_fired", fired).where(F.size("_fired") > 0).select(
        "sender_upi_id", "amount", "is_fraud", F.explode(F.concat("_fired", F.array(F.lit("any")))).alias("control"))
    fraud = F.coalesce(F.col("is_fraud") == 1, F.lit(False))
    by_sender = hit.groupBy("control", "sender_upi_id").agg(
        F.count("*").alias("n"), F.count_if(fraud).alias("f"), F.sum(F.when(fraud, F.col("amount")).otherwise(0.0)).alias("fa"),
        F.sum(F.when(fraud, 0.0).otherwise(F.col("amount"))).alias("oa"))
    found = by_sender.groupBy("control").agg(
        F.sum("n").alias("payments_hit"), F.count("*").alias("senders_hit"), F.sum("f").alias("fraud_hit"),
        F.sum("fa").alias("fraud_amount"), F.sum("oa").alias("other_amount"))
    names = processed.sparkSession.createDataFrame([(c,) for c in [*CONTROLS, "any"]], "control string")
    return names.join(found, "control", "left").na.fill(0)


def new_payment_alerts(merged: DataFrame, new_ids: DataFrame) -> DataFrame:
    """The new payments that the z-score or a rule flags, with their risk score.

    merged: all cleaned payments, old and new.  new_ids: transaction_id of the new ones.
    Features depend on a sender's own payments only, so just the senders of new payments
    are processed again; the risk score's mean and deviation cover the whole history.
    """
    senders = merged.join(new_ids, "transaction_id", "left_semi").select("sender_upi_id").distinct()
    touched = merged.join(senders, "sender_upi_id", "left_semi")
    rows = touched.transform(features.calendar_features).transform(features.sender_features).join(new_ids, "transaction_id", "left_semi")
    flagged = rows.transform(detect.zscore_flags).transform(detect.rule_flags).where("zscore_flag = 1 or rule_flag = 1")
    scores = detect.risk_scorecard(rows, history=merged).select("transaction_id", "risk_score", "risk_level")
    return flagged.join(scores, "transaction_id").select(
        "transaction_id", "timestamp", "sender_upi_id", "receiver_upi_id", "amount", "amount_zscore", "txn_velocity", "time_since_last",
        "zscore_flag", "rule_flag", "rules_triggered", "risk_score", "risk_level")


def one_edit_apart(names: DataFrame, col: str) -> DataFrame:
    """(a, b), a before b: the pairs of distinct texts that one inserted, deleted or replaced character tells apart.

    Every text is listed under a hash of what is left without each of its characters and
    that character's place, and under its own.  Texts that differ in one replaced
    character meet at its place; a text that lacks one meets the longer one under its own
    hash.  Candidates are then compared, so equal hashes of different texts do no harm.
    """
    text, size = F.col(col), F.length(col)
    rest = lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)))
    parts = names.select(text.alias("name"), F.posexplode(F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), rest)).alias("place", "hash"))
    left, right = parts.select(F.col("name").alias("a"), "place", "hash"), parts.select(F.col("name").alias("b"), "place", "hash")
    replaced = left.join(right, ["place", "hash"]).where("a < b and length(a) = length(b)").select("a", "b")
    whole = names.select(text.alias("short"), F.xxhash64(text).alias("hash"))
    lacking = (parts.join(whole, "hash").where("length(short) + 1 = length(name)")
               .select(F.least("name", "short").alias("a"), F.greatest("name", "short").alias("b")))
    return replaced.union(lacking).where(F.levenshtein("a", "b", 1) == 1).distinct()


def lookalike_payees(cleaned: DataFrame) -> DataFrame:
    """Pairs of payees whose addresses are one character apart, the busier one first.

    doubtful payments went to the look-alike from senders who also paid the other address.
    """
    paid = cleaned.groupBy("sender_upi_id", "receiver_upi_id").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    payees = paid.groupBy("receiver_upi_id").agg(F.sum("n").alias("n"))
    count = lambda name: payees.select(F.col("receiver_upi_id").alias(name), F.col("n").alias(f"n_{name}"))
    pairs = one_edit_apart(payees, "receiver_upi_id").join(count("a"), "a").join(count("b"), "b")
    first = F.col("n_a") >= F.col("n_b")  # a is the smaller address
    pick = lambda yes, no: F.when(first, F.col(yes)).otherwise(F.col(no))
    pairs = pairs.select(pick("a", "b").alias("payee"), pick("b", "a").alias("lookalike"), pick("n_a", "n_b").alias("payee_payments"),
                         pick("n_b", "n_a").alias("lookalike_payments"))
    to_lookalike = paid.select("sender_upi_id", F.col("receiver_upi_id").alias("lookalike"), "n", "amount")
    to_payee = paid.select("sender_upi_id", F.col("receiver_upi_id").alias("payee"))
    doubtful = (pairs.select("payee", "lookalike").join(to_lookalike, "lookalike").join(to_payee, ["payee", "sender_upi_id"], "left_semi")
                .groupBy("payee", "lookalike").agg(F.sum("n").alias("doubtful_payments"), F.sum("amount").alias("doubtful_amount")))
    return pairs.join(doubtful, ["payee", "lookalike"], "left").na.fill({"doubtful_payments": 0, "doubtful_amount": 0.0})


def city_stays(cleaned: DataFrame, minutes: int = 60) -> DataFrame:
    """(sender_upi_id, city, start, end, payments): unbroken activity of a sender in a city.

    A payment makes its sender active for that many minutes.  Payments are first summed
    up by minute, so a busy account brings at most one row a minute to its window.
    """
    until = lambda c: F.timestamp_add("MINUTE", F.lit(minutes), F.col(c))
    known = cleaned.withColumn("city", F.lower("city")).where("city <> 'unknown'")
    active = (known.groupBy("sender_upi_id", "city", F.date_trunc("minute", "timestamp").alias("minute"))
              .agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("last"), F.count("*").alias("n")))
    line = Window.partitionBy("sender_upi_id", "city").orderBy("minute")
    opens = F.coalesce(F.col("start") > until("before"), F.lit(True)).cast("long")
    stay = active.withColumn("before", F.lag("last").over(line)).withColumn("stay", F.sum(opens).over(line))
    return (stay.groupBy("sender_upi_id", "city", "stay").agg(F.min("start").alias("start"), F.max("last").alias("last"), F.sum("n").alias("payments"))
            .select("sender_upi_id", "city", "start", until("last").alias("end"), "payments"))


def concurrent_city_activity(cleaned: DataFrame, minutes: int = 60) -> DataFrame:
    """Pairs of a sender's stays in different cities that share a span of time.

    Stays are cut into days and meet only within a day; a pair is taken on the day on
    which its shared span begins.
    """
    days = city_stays(cleaned, minutes).withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    side = lambda s: days.select("sender_upi_id", "day", *[F.col(c).alias(f"{c}_{s}") for c in ("city", "start", "end", "payments")])
    start, end = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    return (side("a").join(side("b"), ["sender_upi_id", "day"]).where((F.col("city_a") < F.col("city_b")) & (start < end) & (F.to_date(start) == F.col("day")))
            .select("sender_upi_id", "city_a", "city_b", start.alias("overlap_start"), end.alias("overlap_end"), "payments_a", "payments_b"))


# ---------------------------------------------------------------- cross-check SQL (DuckDB, view `payments`)

LOOKALIKE_PAYEES_SQL = f"""WITH {CLEANED_CTE_SQL},
payees AS (SELECT receiver_upi_id AS p, count(*) AS n FROM cleaned GROUP BY 1),
pairs AS (SELECT a.p AS payee, b.p AS lookalike, a.n AS payee_payments, b.n AS lookalike_payments FROM payees a, payees b
          WHERE abs(length(a.p) - length(b.p)) <= 1 AND (a.n > b.n OR (a.n = b.n AND a.p < b.p)) AND levenshtein(a.p, b.p) = 1)
SELECT payee, lookalike, payee_payments, lookalike_payments, count(c.amount) AS doubtful_payments, coalesce(sum(c.amount), 0.0) AS doubtful_amount
FROM pairs LEFT JOIN cleaned c ON c.receiver_upi_id = lookalike AND (c.sender_upi_id, payee) IN (SELECT (sender_upi_id, receiver_upi_id) FROM cleaned)
GROUP BY ALL"""

CONCURRENT_CITY_ACTIVITY_SQL = f"""WITH {CLEANED_CTE_SQL},
known AS (SELECT sender_upi_id, lower(city) AS city, timestamp AS t FROM cleaned WHERE lower(city) <> 'unknown'),
marked AS (SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY sender_upi_id, city ORDER BY t) + INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS opens FROM known),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY sender_upi_id, city ORDER BY t RANGE UNBOUNDED PRECEDING) AS stay FROM marked),
stays AS (SELECT sender_upi_id, city, min(t) AS s, max(t) + INTERVAL 60 MINUTE AS e, count(*) AS n FROM numbered GROUP BY sender_upi_id, city, stay)
SELECT a.sender_upi_id, a.city AS city_a, b.city AS city_b, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end,
  a.n AS payments_a, b.n AS payments_b
FROM stays a JOIN stays b ON a.sender_upi_id = b.sender_upi_id AND a.city < b.city AND greatest(a.s, b.s) < least(a.e, b.e)"""
