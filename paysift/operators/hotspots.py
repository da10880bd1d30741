"""Combinations of attributes in which fraud is far more common than around them.

Rows are counted once for each combination of all attributes; segments of one to
three attributes are sums of these counts.  A segment is compared with every wider
one that it lies in, so an attribute that adds nothing never makes a hotspot.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.features import PROCESSED_CTE_SQL

ATTRIBUTES = ["sender_bank", "transaction_type", "merchant_category", "device_os", "city", "hour"]


def _mask(chosen: tuple[int, ...]) -> int:
    return sum(1 << i for i in chosen)


def _within(mask: Column) -> list[Column]:
    """The attributes of the segment named by `mask`, null where it leaves them open."""
    return [F.when(mask.bitwiseAND(F.lit(1 << i)) != 0, F.col(a)).alias(a) for i, a in enumerate(ATTRIBUTES)]


def fraud_hotspots(processed: DataFrame, least_rows: int = 100, times: int = 2, depth: int = 3) -> DataFrame:
    """Segments with `least_rows` rows or more whose fraud rate is `times` that of all rows and of every wider segment.

    A null value counts as a value of its own; the case of cities doesn't matter.
    """
    cells = (processed.withColumn("city", F.lower("city")).groupBy(*ATTRIBUTES)
             .agg(F.count("*").alias("payments"), F.count_if(F.col("is_fraud") == 1).alias("frauds")))
    chosen = [c for n in range(depth + 1) for c in combinations(range(len(ATTRIBUTES)), n)]
    segments = (cells.select("*", F.explode(F.array(*[F.lit(_mask(c)) for c in chosen])).alias("mask"))
                .select("mask", *_within(F.col("mask")), "payments", "frauds")
                .groupBy("mask", *ATTRIBUTES).agg(F.sum("payments").alias("payments"), F.sum("frauds").alias("frauds")))
    candidates = segments.where((F.col("mask") != 0) & (F.col("payments") >= least_rows) & (F.col("frauds") > 0))
    # each candidate beside all segments that leave out one or more of its attributes, all rows among them
    parts = F.create_map(*[x for c in chosen if c for x in (
        F.lit(_mask(c)), F.array(*[F.lit(_mask(p)) for n in range(len(c)) for p in combinations(c, n)]))])
    wider = candidates.select(F.struct("mask", *ATTRIBUTES, "payments", "frauds").alias("s"), *ATTRIBUTES,
                              F.explode(parts[F.col("mask")]).alias("wide")).select("s", "wide", *_within(F.col("wide")))
    around = segments.select(F.col("mask").alias("wide"), *[F.col(a).alias(f"_{a}") for a in ATTRIBUTES],
                             F.col("payments").alias("_payments"), F.col("frauds").alias("_frauds"))
    same = wider["wide"] == around["wide"]
    for a in ATTRIBUTES:
        same = same & wider[a].eqNullSafe(around[f"_{a}"])
    whole = lambda c: F.col(c).cast("decimal(18,0)")  # products of counts, compared without rounding
    far_above = whole("s.frauds") * whole("_payments") >= F.lit(times) * (whole("_frauds") * whole("s.payments"))
    found = wider.join(around, same).groupBy("s").agg(F.every(far_above).alias("hot")).where("hot").select("s.*")
    names = [F.when(F.col("mask").bitwiseAND(F.lit(1 << i)) != 0, F.lit(a)) for i, a in enumerate(ATTRIBUTES)]
    return found.select(F.concat_ws(",", *names).alias("attributes"), *ATTRIBUTES, "payments", "frauds",
                        (F.col("frauds") / F.col("payments")).alias("fraud_rate"))


_A = ", ".join(ATTRIBUTES)
_SAME_OR_OPEN = " AND ".join(f"(w.g_{a} = 1 OR (s.g_{a} = 0 AND w.{a} IS NOT DISTINCT FROM s.{a}))" for a in ATTRIBUTES)
# Cross-check SQL (DuckDB, view `payments`): every segment against every wider one.
FRAUD_HOTSPOTS_SQL = f"""WITH {PROCESSED_CTE_SQL},
rows AS (SELECT * REPLACE (lower(city) AS city) FROM processed),
segments AS (SELECT {_A}, {", ".join(f"grouping({a}) AS g_{a}" for a in ATTRIBUTES)},
  {" + ".join(f"1 - grouping({a})" for a in ATTRIBUTES)} AS depth, count(*) AS payments, count(*) FILTER (is_fraud = 1) AS frauds
  FROM rows GROUP BY CUBE ({_A}) HAVING {" + ".join(f"1 - grouping({a})" for a in ATTRIBUTES)} <= 3)
SELECT concat_ws(',', {", ".join(f"CASE WHEN g_{a} = 0 THEN '{a}' END" for a in ATTRIBUTES)}) AS attributes, {_A}, payments, frauds,
  frauds / payments AS fraud_rate
FROM segments s WHERE depth > 0 AND payments >= 100 AND frauds > 0 AND NOT EXISTS (
  SELECT 1 FROM segments w WHERE w.depth < s.depth AND s.frauds * w.payments < 2 * w.frauds * s.payments AND {_SAME_OR_OPEN})"""
