"""Figures for any range of dates, answered from one stored summary per day.

A day is summed up in its number of payments, their value, a HyperLogLog sketch
of its senders and the amounts at 200 equal steps of rank.  Sketches of several
days merge into one, so a sender active on many days counts once.  An amount of a
range is read from the steps of its days, each day weighted by its payments: the
rank is off by at most one step, 0.5 % of the payments, however long the range is.
The sender count has a standard error of 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of rank for which a day keeps an amount.
STEPS = 200
#: A sketch has 2 ** 14 registers (16 kB).
_SKETCH_BITS = 14


def daily_summaries(cleaned: DataFrame) -> DataFrame:
    """(date, payments, total_amount, senders, amounts) of each date that has payments."""
    ranks = [i / STEPS for i in range(1, STEPS + 1)]
    return cleaned.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("payments"), F.sum("amount").alias("total_amount"),
        F.hll_sketch_agg("sender_upi_id", _SKETCH_BITS).alias("senders"),
        F.percentile_approx("amount", ranks, 10_000).alias("amounts"))


def trailing_ranges(summaries: DataFrame, days: tuple[int, ...] = (1, 7, 30, 90)) -> DataFrame:
    """(from_date, to_date): the given numbers of days up to each date from the first payment to the last."""
    dates = summaries.agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("to_date"))
    back = F.explode(F.array(*[F.lit(d - 1) for d in days])).alias("back")
    return dates.select("to_date", back).select(F.date_sub("to_date", F.col("back")).alias("from_date"), "to_date")


def range_figures(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Payments, value, active senders, median and 95th percentile amount of each range, both ends included.

    A range without payments has zeros and no amounts; one that ends before it begins is such a range.
    """
    key = ["from_date", "to_date"]
    ranges = ranges.select(*key).distinct()
    dates = F.when(F.col("from_date") <= F.col("to_date"), F.sequence("from_date", "to_date"))
    days = ranges.select("*", F.explode(dates).alias("date")).join(summaries, "date")
    totals = days.groupBy(*key).agg(F.sum("payments").alias("payments"), F.sum("total_amount").alias("total_amount"),
                                    F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("active_senders"))
    amounts = (days.select(*key, "payments", F.explode("amounts").alias("amount")).groupBy(*key)
               .agg(F.percentile("amount", [0.5, 0.95], F.col("payments")).alias("at")))
    return ranges.join(totals, key, "left").join(amounts, key, "left").select(
        *key, F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        F.coalesce("active_senders", F.lit(0)).cast("long").alias("active_senders"),
        F.col("at")[0].alias("median_amount"), F.col("at")[1].alias("p95_amount"))
