"""Row-level fraud detectors, their vote, their evaluation and a risk scorecard.

All of these are map-side column expressions (no shuffle) except the scorecard,
which needs two global statistics (one broadcast row), and the evaluation,
which is one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import round_half_away
from paysift.operators.features import sender_amount_profile, zscore_expr

# Rule names, in the order they are reported.
RULE_NAMES = ["rapid_fire", "structuring", "odd_hours", "high_zscore", "velocity"]

# Display names of the detector flags, in report order.
METHODS = [("Z-Score", "zscore_flag"), ("Isolation Forest", "isolation_flag"),
           ("Rule-Based", "rule_flag"), ("Ensemble (2/3)", "ensemble_flag")]


def with_zscore(df: DataFrame, sender: str = "sender_upi_id") -> DataFrame:
    """Add amount_zscore from a per-sender profile if the column is absent."""
    if "amount_zscore" in df.columns:
        return df
    if {"user_avg_amount", "user_std_amount"} <= set(df.columns):
        return df.withColumn("amount_zscore", zscore_expr())
    prof = sender_amount_profile(df).drop("txn_count")
    return (df.join(prof, sender, "left").withColumn("amount_zscore", zscore_expr())
            .drop("user_avg_amount", "user_std_amount"))


def zscore_flags(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """zscore_flag = 1 when abs(amount_zscore) > threshold, never null."""
    d = with_zscore(df)
    return d.withColumn("zscore_flag",
                        F.coalesce(F.abs(F.col("amount_zscore")) > F.lit(threshold), F.lit(False)).cast("int"))


def _rules(df: DataFrame) -> list[tuple[str, F.Column]]:
    cols = set(df.columns)
    false = F.lit(False)
    a = F.col("amount")
    return [
        ("rapid_fire", F.col("txn_velocity") > 10 if "txn_velocity" in cols else false),
        ("structuring", a.between(9000, 9999) if "amount" in cols else false),
        ("odd_hours", ((F.col("is_night") == 1) & (a > 5000))
         if {"is_night", "amount"} <= cols else false),
        ("high_zscore", F.abs(F.col("amount_zscore")) > 4 if "amount_zscore" in cols else false),
        ("velocity", ((F.col("time_since_last") > 0) & (F.col("time_since_last") < 30))
         if "time_since_last" in cols else false),
    ]


def rule_flags(df: DataFrame) -> DataFrame:
    """rule_flag and rules_triggered ('name,' per fired rule, in rule order)."""
    fired = [(name, F.coalesce(cond, F.lit(False))) for name, cond in _rules(df)]
    text = F.concat(*[F.when(c, F.lit(name + ",")).otherwise(F.lit("")) for name, c in fired])
    anyf = fired[0][1]
    for _, c in fired[1:]:
        anyf = anyf | c
    return df.withColumns({"rule_flag": anyf.cast("int"), "rules_triggered": text})


def ensemble_vote(df: DataFrame, voters: tuple[str, ...] = ("zscore_flag", "isolation_flag", "rule_flag"),
                  quorum: int = 2) -> DataFrame:
    """detection_count = sum of the voter flags present; ensemble_flag at quorum or more."""
    present = [v for v in voters if v in df.columns]
    if not present:
        return df.withColumns({"detection_count": F.lit(0), "ensemble_flag": F.lit(0)})
    total = sum((F.coalesce(F.col(v), F.lit(0)) for v in present[1:]),
                F.coalesce(F.col(present[0]), F.lit(0)))
    return df.withColumn("detection_count", total.cast("int")) \
        .withColumn("ensemble_flag", (F.col("detection_count") >= quorum).cast("int"))


def compare_detectors(flagged: DataFrame, actual: str = "is_fraud") -> DataFrame:
    """Confusion counts, precision, recall and F1 per flag present, in one aggregate."""
    present = [(name, c) for name, c in METHODS if c in flagged.columns]
    y = F.col(actual) == 1
    aggs = []
    for i, (_, c) in enumerate(present):
        p = F.col(c) == 1
        aggs += [F.count_if(p & y).alias(f"tp{i}"), F.count_if(p & ~y).alias(f"fp{i}"),
                 F.count_if(~p & ~y).alias(f"tn{i}"), F.count_if(~p & y).alias(f"fn{i}")]
    s = flagged.select(F.coalesce(F.col(actual), F.lit(0)).alias(actual),
                       *[F.coalesce(F.col(c), F.lit(0)).alias(c) for _, c in present]).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(name).alias("method"),
                              F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                              F.col(f"tn{i}").alias("tn"), F.col(f"fn{i}").alias("fn"))
                     for i, (name, _) in enumerate(present)])
    r = s.select(F.explode(rows).alias("r")).select("r.*")
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    r = r.withColumns({"_p": prec.cast("double"), "_r": rec.cast("double")})
    f1 = F.coalesce(F.try_divide(2 * F.col("_p") * F.col("_r"), F.col("_p") + F.col("_r")), F.lit(0.0))
    return (r.select("ord", "method",
                     round_half_away("_p", 4).alias("precision"),
                     round_half_away("_r", 4).alias("recall"),
                     round_half_away(f1, 4).alias("f1_score"),
                     F.col("tp").alias("true_positives"), F.col("fp").alias("false_positives"),
                     F.col("tn").alias("true_negatives"), F.col("fn").alias("false_negatives"))
            .orderBy("ord").drop("ord"))


# Risk scorecard points: (reason code, points).
SCORECARD_POINTS = [("night", 25), ("structuring", 20), ("velocity_5", 20), ("velocity_10", 15),
                    ("zscore", 20), ("large_amount", 15), ("night_large", 15), ("night_velocity", 15)]


def risk_scorecard(processed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """0-100 risk score, HIGH/MEDIUM/LOW level and reasons, with z from the statistics of `history` (default: all rows)."""
    stats = (processed if history is None else history).agg(F.avg("amount").alias("_mu"), F.stddev_samp("amount").alias("_sd"))
    d = processed.crossJoin(F.broadcast(stats))
    sd = F.col("_sd")
    gz = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col("amount") - F.col("_mu")) / sd)
    night = F.col("is_night") == 1
    a, v = F.col("amount"), F.col("txn_velocity")
    conds = {
        "night": night,
        "structuring": a.between(9000, 10000),
        "velocity_5": v >= 5,
        "velocity_10": v >= 10,
        "zscore": F.abs(gz) > 3,
        "large_amount": a > 50000,
        "night_large": night & (a > 10000),
        "night_velocity": night & (v >= 5),
    }
    fired = {k: F.coalesce(c, F.lit(False)) for k, c in conds.items()}
    total = sum((F.when(fired[k], F.lit(p)).otherwise(F.lit(0)) for k, p in SCORECARD_POINTS[1:]),
                F.when(fired["night"], F.lit(25)).otherwise(F.lit(0)))
    score = F.least(total, F.lit(100)).cast("int")
    reasons = F.array_compact(F.array(*[
        F.when(fired[k], F.struct(F.lit(k).alias("reason"), F.lit(p).cast("int").alias("points")))
        for k, p in SCORECARD_POINTS]))
    return d.select("transaction_id", score.alias("risk_score"),
                    F.when(score >= 60, "HIGH").when(score >= 30, "MEDIUM").otherwise("LOW").alias("risk_level"),
                    reasons.alias("reasons"))


# ---------------------------------------------------------------- cross-check SQL (DuckDB, view `payments`)

def _with_processed(body: str) -> str:
    from paysift.operators.features import PROCESSED_CTE_SQL
    return f"WITH {PROCESSED_CTE_SQL}\n{body}"


ZSCORE_FLAGS_SQL = _with_processed("""
SELECT transaction_id, CASE WHEN abs(amount_zscore) > 3 THEN 1 ELSE 0 END AS zscore_flag FROM processed""")

_RULES_SQL = [
    ("rapid_fire", "txn_velocity > 10"),
    ("structuring", "amount BETWEEN 9000 AND 9999"),
    ("odd_hours", "is_night = 1 AND amount > 5000"),
    ("high_zscore", "abs(amount_zscore) > 4"),
    ("velocity", "time_since_last > 0 AND time_since_last < 30"),
]

RULE_FLAGS_SQL = _with_processed(
    "SELECT transaction_id, CASE WHEN " + " OR ".join(f"({c})" for _, c in _RULES_SQL)
    + " THEN 1 ELSE 0 END AS rule_flag, "
    + " || ".join(f"CASE WHEN {c} THEN '{n},' ELSE '' END" for n, c in _RULES_SQL)
    + " AS rules_triggered FROM processed")

RISK_SCORECARD_SCORE_SQL = _with_processed("""
SELECT transaction_id, CAST(least(100,
    CASE WHEN is_night = 1 THEN 25 ELSE 0 END + CASE WHEN amount BETWEEN 9000 AND 10000 THEN 20 ELSE 0 END
  + CASE WHEN txn_velocity >= 5 THEN 20 ELSE 0 END + CASE WHEN txn_velocity >= 10 THEN 15 ELSE 0 END
  + CASE WHEN abs(gz) > 3 THEN 20 ELSE 0 END + CASE WHEN amount > 50000 THEN 15 ELSE 0 END
  + CASE WHEN is_night = 1 AND amount > 10000 THEN 15 ELSE 0 END
  + CASE WHEN is_night = 1 AND txn_velocity >= 5 THEN 15 ELSE 0 END) AS INTEGER) AS risk_score
FROM (SELECT *, CASE WHEN s.sd = 0 OR s.sd IS NULL THEN 0 ELSE (amount - s.mu) / s.sd END AS gz
      FROM processed, (SELECT avg(amount) AS mu, stddev_samp(amount) AS sd FROM processed) s)""")
