"""Exact-size uniform samples that do not depend on partitioning.

Each row gets u = hash(seed, purpose, key).  The sample is the `size` rows with
the smallest (u, key).  Because u is uniform by construction, the size-th
smallest u lies within a few binomial standard deviations of size / n, so one
aggregate counts the rows below a narrow bracket around it and collects the
bracket itself (about 16 sqrt(size) values); the cut-off is read from that.
Should the bracket miss (a 1e-15 event), the general order-statistic search
takes over.  ``sampleBy`` or ``rand`` would give neither an exact size nor the
same rows after a retry on other partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.columns import hash_uniform
from paysift.functions.quantiles import values_at_ranks_with_count


def _bracket_cutoff(d: DataFrame, key: str, size: int, n: int):
    """(cut_u, cut_key) of the size-th smallest (u, key), from one aggregate, or None."""
    p = size / n
    half = 8.0 * math.sqrt(max(size * (1 - p), 1.0)) / n + 2.0 / n
    lo, hi = max(0.0, p - half), min(1.0, p + half)
    inside = (F.col("_u") >= lo) & (F.col("_u") <= hi)
    r = d.agg(F.count_if(F.col("_u") < lo).alias("below"),
              F.collect_list(F.when(inside, F.struct(F.col("_u").alias("u"), F.col(key).alias("k"))))
              .alias("bracket")).first()
    below, bracket = r.below, sorted((x.u, x.k) for x in r.bracket)
    pos = size - below - 1
    if 0 <= pos < len(bracket):
        return bracket[pos]
    return None


def _cutoff(d: DataFrame, key: str, size: int, n: int | None = None):
    """(cut_u, cut_key, n): rows with (u, key) <= (cut_u, cut_key) are the `size` smallest."""
    if n is None:
        n = d.where(F.col("_u").isNotNull()).count()
    if size <= 0 or n == 0 or size >= n:
        return None, None, n
    found = _bracket_cutoff(d, key, size, n)
    if found is not None:
        return found[0], found[1], n
    cut, keys, n = _search_cutoff(d, key, size)
    return cut, (keys[-1] if keys else None), n


def _search_cutoff(d: DataFrame, key: str, size: int):
    """(hash cut-off, keys tied at it to keep, eligible count) for the `size` smallest hashes."""
    vals, n = values_at_ranks_with_count(d, "_u", lambda n: [min(size, n) - 1])
    if size <= 0 or n == 0 or size >= n:
        return None, [], n
    cut = vals[size - 1]
    below, tied = d.agg(F.count_if(F.col("_u") < cut), F.count_if(F.col("_u") == cut)).first()
    need = size - below
    keys = [r[0] for r in d.where(F.col("_u") == cut).select(key).orderBy(key).limit(need).collect()]
    return cut, keys, n


def _keep(cut, cut_key, key: str) -> F.Column:
    """Rows whose (u, key) is at most (cut, cut_key)."""
    if cut_key is None:
        return F.col("_u") < cut
    return (F.col("_u") < cut) | ((F.col("_u") == cut) & (F.col(key) <= F.lit(cut_key)))


def exact_hash_sample(df: DataFrame, key: str, size: int, *, seed: int = 42,
                      purpose: str = "sample", n: int | None = None) -> DataFrame:
    """`size` rows drawn uniformly without replacement (all rows if there are fewer)."""
    if size <= 0:
        return df.limit(0)
    d = df.withColumn("_u", hash_uniform(key, purpose, seed))
    cut, cut_key, total = _cutoff(d, key, size, n)
    if cut is None:
        return df
    return d.where(_keep(cut, cut_key, key)).drop("_u")


def hash_rank_flags(df: DataFrame, key: str, size: int, *, seed: int, purpose: str,
                    eligible: F.Column | None = None, out: str = "_picked") -> DataFrame:
    """Add a boolean column that is true on exactly min(size, eligible rows) rows,
    those with the smallest hash among the eligible ones."""
    elig = F.lit(True) if eligible is None else eligible
    d = df.withColumn("_u", F.when(elig, hash_uniform(key, purpose, seed)))
    if size <= 0:
        return d.withColumn(out, F.lit(False)).drop("_u")
    cut, cut_key, total = _cutoff(d, key, size)
    if cut is None:
        return d.withColumn(out, F.col("_u").isNotNull()).drop("_u")
    return d.withColumn(out, F.coalesce(_keep(cut, cut_key, key), F.lit(False))).drop("_u")
