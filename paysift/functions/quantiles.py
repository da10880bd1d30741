"""Exact order statistics without a global sort or an all-values aggregate.

Spark's exact ``percentile`` merges a map of every distinct value in one task,
and an unpartitioned window sorts everything in one task.  Neither survives a
table of a trillion rows.  Here the value at a given rank is found by
histogram refinement: each pass is one distributed ``groupBy(bucket).count``
whose result (at most ``bins`` rows) comes to the driver; the bucket holding the
wanted rank becomes the next range.  Once a range holds at most
``max_collect`` values they are fetched sorted and the rank is read off.
Buckets are a monotone function of the value, so a bucket's min..max range
contains no value of any other bucket, and each pass strictly narrows the range.
Two or three passes are typical; the caller should cache or checkpoint the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def values_at_ranks(df: DataFrame, column: str, ranks: list[int], *, bins: int = 4096,
                    max_collect: int = 50_000) -> dict[int, float]:
    """Exact values at 0-based ascending ranks of a numeric column (nulls and NaN skipped).

    Ranks outside [0, n) are left out of the result.
    """
    return values_at_ranks_with_count(df, column, ranks, bins=bins, max_collect=max_collect)[0]


def values_at_ranks_with_count(df: DataFrame, column: str, ranks, *, bins: int = 4096,
                               max_collect: int = 50_000) -> tuple[dict[int, float], int]:
    """As :func:`values_at_ranks`, also returning the number of non-null values.

    `ranks` may be a function of that number, so one pass gives both.
    """
    v = df.select(F.col(column).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    n, lo, hi = v.agg(F.count("*"), F.min("v"), F.max("v")).first()
    if callable(ranks):
        ranks = ranks(n)
    out: dict[int, float] = {}
    wanted = sorted({r for r in ranks if 0 <= r < n})
    for r in wanted:
        if r in out:
            continue
        # group ranks that the same search can settle: everything up to r + 1
        group = [x for x in wanted if r <= x <= r + 1 and x not in out]
        out.update(_search(v, group, lo, hi, 0, n, bins, max_collect))
    return out, n


def _search(v: DataFrame, ranks: list[int], lo: float, hi: float, below: int, inside: int,
            bins: int, max_collect: int) -> dict[int, float]:
    """Invariant: the wanted ranks lie among the `inside` values in [lo, hi], and
    `below` values are smaller than lo.  Each pass either collects the range or
    moves every wanted rank into a single bucket, which is strictly narrower
    than [lo, hi] because lo and hi fall in different buckets."""
    while True:
        if lo == hi:
            return {r: lo for r in ranks}
        rng = v.where((F.col("v") >= lo) & (F.col("v") <= hi))
        if inside <= max_collect:
            vals = [row[0] for row in rng.orderBy("v").collect()]
            return {r: vals[r - below] for r in ranks}
        width = (hi - lo) / bins
        if math.isfinite(width) and width > 0:
            bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
        else:
            bucket = F.when(F.col("v") <= F.lit(lo / 2 + hi / 2), 0).otherwise(1)
        hist = (rng.groupBy(bucket.alias("b"))
                .agg(F.count("*").alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
                .orderBy("b").collect())
        # the bucket holding each wanted rank, with the count of values before it
        placed: dict[int, tuple] = {}
        acc = 0
        for row in hist:
            for r in ranks:
                if r not in placed and r - below < acc + row.c:
                    placed[r] = (row, acc)
            acc += row.c
        groups: dict[int, list[int]] = {}
        for r, (row, _) in placed.items():
            groups.setdefault(row.b, []).append(r)
        if len(groups) > 1:
            out: dict[int, float] = {}
            for members in groups.values():
                row, before = placed[members[0]]
                out.update(_search(v, members, row.mn, row.mx, below + before, row.c, bins, max_collect))
            return out
        row, before = placed[ranks[0]]
        lo, hi, below, inside = row.mn, row.mx, below + before, row.c


def exact_percentile(df: DataFrame, column: str, q: float, **kw) -> float | None:
    """Linearly interpolated percentile, as numpy's default and Spark's ``percentile``.

    With n values sorted ascending, pos = q (n - 1), i = floor(pos), f = pos - i:
    result = a[i] + f (a[i + 1] - a[i]).
    """
    def wanted(n: int) -> list[int]:
        i = int(math.floor(q * (n - 1))) if n else 0
        return [i, min(i + 1, n - 1)]

    vals, n = values_at_ranks_with_count(df, column, wanted, **kw)
    if n == 0:
        return None
    pos = q * (n - 1)
    i = int(math.floor(pos))
    f = pos - i
    a, b = vals[i], vals[min(i + 1, n - 1)]
    return a + f * (b - a) if f > 0 else a


def counts_below(values: DataFrame, value_col: str, queries: DataFrame, query_col: str,
                 target_buckets: int = 100_000) -> DataFrame:
    """For every query value x, the number of `values` rows strictly below x.

    Values are reduced to counts per distinct value and merged with the query
    values into one ordered sequence (queries first among equals, so equal
    values are not counted).  The running count is a two-level prefix sum:
    totals per value bucket (at most `target_buckets` rows, summed in order in
    one small window), then running sums inside each bucket.  No window spans
    the rows themselves.  Returns the query rows with a `below` column.
    """
    from pyspark.sql import Window
    vc = (values.where(F.col(value_col).isNotNull())
          .groupBy(F.col(value_col).cast("double").alias("_v")).agg(F.count("*").alias("_c"))
          .withColumn("_kind", F.lit(1)))
    qv = (queries.select(F.col(query_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
          .distinct().withColumn("_c", F.lit(0).cast("long")).withColumn("_kind", F.lit(0)))
    both = vc.unionByName(qv)
    rng = both.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    width = F.greatest((F.col("_hi") - F.col("_lo")) / F.lit(float(target_buckets)), F.lit(1e-300))
    b = both.crossJoin(F.broadcast(rng)).withColumn("_b", F.floor((F.col("_v") - F.col("_lo")) / width))
    totals = b.groupBy("_b").agg(F.sum("_c").alias("_t"))
    totals = totals.withColumn("_off", F.coalesce(F.sum("_t").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inner = F.coalesce(F.sum("_c").over(Window.partitionBy("_b").orderBy("_v", "_kind")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = (b.withColumn("_in", inner).where(F.col("_kind") == 0)
              .join(totals.select("_b", "_off"), "_b")
              .select(F.col("_v").alias("_q"), (F.col("_off") + F.col("_in")).cast("long").alias("below")))
    return queries.join(ranked, F.col(query_col).cast("double") == F.col("_q"), "left").drop("_q")


def group_percentile(values: DataFrame, group: str, value_col: str, count_col: str, q: float) -> DataFrame:
    """(group, percentile): the linearly interpolated percentile of each group, for all groups at once.

    `values` holds each value with how often it occurs in its group.  Values fall into
    buckets of about 1.6 percent width.  Running totals of a group's buckets tell in which
    ones its two ranks lie, and only the values of those are ordered.  No task holds the
    values of a whole group.  Null and NaN values are skipped; groups without others have no row.
    """
    from pyspark.sql import Window
    v = F.col("_v")
    counted = (values.select(F.col(group).alias("_g"), F.col(value_col).cast("double").alias("_v"), F.col(count_col).alias("_c"))
               .where(v.isNotNull() & ~F.isnan(v)).withColumn("_b", (F.signum(v) * F.floor(F.log1p(F.abs(v)) * 64)).cast("long")))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.groupBy("_g", "_b").agg(F.sum("_c").alias("_t")).select(
        "_g", "_b", "_t", F.coalesce(F.sum("_t").over(earlier("_g").orderBy("_b")), F.lit(0)).alias("_before"),
        F.sum("_t").over(Window.partitionBy("_g")).alias("_n"))
    at = F.lit(q) * (F.col("_n") - 1)
    totals = totals.withColumns({"_part": at - F.floor(at), "_low": F.floor(at)}).withColumn("_high", F.least(F.col("_low") + 1, F.col("_n") - 1))
    holds = lambda rank, size, before="_before": (F.col(before) <= F.col(rank)) & (F.col(rank) < F.col(before) + F.col(size))
    ordered = (counted.join(totals.where(holds("_low", "_t") | holds("_high", "_t")).drop("_t", "_n"), ["_g", "_b"])
               .withColumn("_at", F.col("_before") + F.coalesce(F.sum("_c").over(earlier("_g", "_b").orderBy("_v")), F.lit(0))))
    ends = ordered.groupBy("_g").agg(F.max(F.when(holds("_low", "_c", "_at"), v)).alias("_a"), F.max(F.when(holds("_high", "_c", "_at"), v)).alias("_z"),
                                     F.any_value("_part").alias("_part"))
    return ends.select(F.col("_g").alias(group), (F.col("_a") + F.col("_part") * (F.col("_z") - F.col("_a"))).alias("percentile"))
