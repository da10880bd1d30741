"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

Fitting.  Each tree needs psi = min(256, n) distinct rows.  A pool of at most
``n_trees * psi`` rows is drawn with the exact hash sampler (the same rows for
the same seed, whatever the partitioning), which bounds everything the fit
touches.  The pool is broadcast and ``spark.range(n_trees)`` is mapped with
``mapInPandas``: each task fits its trees, tree t drawing its psi rows from the
pool with a generator seeded by (seed, t).  The result is a node table.

Scoring.  The node table (n_trees x 511 nodes at most) is broadcast as dense
arrays, and rows are scored in Arrow batches by walking all trees level by
level with NumPy.  The flag cut-off is the exact, linearly interpolated 3rd
percentile of all scores, found by the distributed order-statistic search.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.quantiles import exact_percentile
from paysift.functions.sampling import exact_hash_sample
from paysift.session import ship_package

FOREST_FEATURES = ["amount", "hour", "txn_velocity", "amount_zscore", "is_night", "is_weekend"]
EULER_GAMMA = 0.5772156649
#: Rows that walk all trees together; their places fit in a core's cache.
ROWS_AT_ONCE = 512

NODE_SCHEMA = ("tree_id long, node_id long, feature int, threshold double, "
               "leaf_size long, depth int, sample_size long")


def average_path_length(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n nodes."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _fit_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one tree; nodes use heap numbering (children of k are 2k+1, 2k+2)."""
    nodes = []
    stack = [(0, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes.append((node, -1, 0.0, len(idx), depth))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            nodes.append((node, -1, 0.0, len(idx), depth))
            continue
        f = int(candidates[rng.integers(len(candidates))])
        thr = float(rng.uniform(lo[f], hi[f]))
        if thr >= hi[f]:
            thr = float(lo[f])
        go_left = sub[:, f] <= thr
        nodes.append((node, f, thr, len(idx), depth))
        stack.append((2 * node + 2, idx[~go_left], depth + 1))
        stack.append((2 * node + 1, idx[go_left], depth + 1))
    return nodes


def isolation_forest_fit(df: DataFrame, *, n_trees: int = 200, max_samples: int = 256, seed: int = 42,
                         id_col: str = "transaction_id",
                         features: list[str] | None = None) -> DataFrame | None:
    """Fit the forest on the features present (nulls as 0); None with fewer than 3 of them.

    Returns the node table: tree_id, node_id, feature (-1 for a leaf), threshold,
    leaf_size (rows that reached the node), depth, and the per-tree sample size.
    """
    feats = [f for f in (features or FOREST_FEATURES) if f in df.columns]
    if len(feats) < 3:
        return None
    spark = df.sparkSession
    ship_package(spark)
    base = df.select(F.col(id_col).alias("_id"),
                     *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in feats])
    n = base.count()
    if n == 0:
        return None
    psi = min(max_samples, n)
    pool = exact_hash_sample(base, "_id", min(n, n_trees * psi), seed=seed, purpose="forest_pool", n=n)
    pool_pdf = pool.orderBy("_id").toPandas()  # bounded: at most n_trees * psi rows
    bc = spark.sparkContext.broadcast(pool_pdf[feats].to_numpy(dtype=np.float64))
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def fit(batches):
        x_all = bc.value
        for b in batches:
            rows = []
            for t in b["id"].tolist():
                rng = np.random.default_rng([seed, int(t)])
                take = rng.choice(len(x_all), size=psi, replace=False)
                for node, f, thr, size, depth in _fit_tree(x_all[np.sort(take)], rng, max_depth):
                    rows.append((int(t), node, f, thr, size, depth, psi))
            yield pd.DataFrame(rows, columns=["tree_id", "node_id", "feature", "threshold", "leaf_size",
                                              "depth", "sample_size"])

    nparts = max(1, min(n_trees, spark.sparkContext.defaultParallelism))
    forest = spark.range(0, n_trees, 1, nparts).mapInPandas(fit, NODE_SCHEMA)
    return forest.withColumn("features", F.lit(",".join(feats)))


def _dense_forest(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int, float]:
    """(roots, feature, threshold, left child, path length, depth, c(psi)) with the nodes of all trees in one row.

    The right child follows the left one.  A leaf is its own left child and no value exceeds
    its threshold, so rows that reach it stay there.
    """
    n_trees = int(nodes.tree_id.max()) + 1
    width = int(nodes.node_id.max()) + 1
    feat, left = np.zeros(n_trees * width, dtype=np.int64), np.arange(n_trees * width)
    thr, leafval = np.full(n_trees * width, np.inf), np.zeros(n_trees * width)
    root, k, f = nodes.tree_id.to_numpy() * width, nodes.node_id.to_numpy(), nodes.feature.to_numpy()
    inner = f >= 0
    feat[(root + k)[inner]] = f[inner]
    thr[(root + k)[inner]] = nodes.threshold.to_numpy()[inner]
    left[(root + k)[inner]] = (root + 2 * k + 1)[inner]
    leafval[root + k] = nodes.depth.to_numpy() + np.array([average_path_length(s) for s in nodes.leaf_size])
    return np.arange(n_trees) * width, feat, thr, left, leafval, int(nodes.depth.max()), average_path_length(float(nodes.sample_size.iloc[0]))


def isolation_scores(df: DataFrame, forest: DataFrame | None, *, id_col: str = "transaction_id") -> DataFrame:
    """Add isolation_score = -2^(-mean path length / c(psi)) in (-1, 0); null without a forest.

    A scalar pandas UDF over the feature columns only: rows stay in the JVM and
    just the features cross to Python in Arrow batches.
    """
    if forest is None:
        return df.withColumn("isolation_score", F.lit(None).cast("double"))
    nodes = forest.toPandas()  # bounded: n_trees * (2^(depth+1) - 1) rows
    feats = nodes.features.iloc[0].split(",")
    spark = df.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(_dense_forest(nodes))

    def score(*cols: pd.Series) -> pd.Series:
        roots, feat, thr, left, leafval, depth, c_psi = bc.value
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols])
        mean_path = np.empty(len(x))
        for start in range(0, len(x), ROWS_AT_ONCE):
            part = x[start:start + ROWS_AT_ONCE]
            values, rows = part.ravel(), np.arange(len(part)) * len(cols)
            at = np.repeat(roots[:, None], len(part), axis=1)
            for _ in range(depth):
                at = left.take(at) + (values.take(feat.take(at) + rows) > thr.take(at))
            mean_path[start:start + len(part)] = leafval.take(at).mean(axis=0)
        return pd.Series(-np.power(2.0, -mean_path / c_psi))

    udf = F.pandas_udf(score, "double")
    return df.withColumn("isolation_score",
                         udf(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in feats]))


def isolation_forest_flags(df: DataFrame, *, contamination: float = 0.03, n_trees: int = 200,
                           max_samples: int = 256, seed: int = 42, id_col: str = "transaction_id",
                           scored_sink=None) -> DataFrame:
    """Score every row and flag those strictly below the `contamination` percentile of scores.

    `scored_sink` (a function DataFrame -> DataFrame) materializes the scored rows
    before the percentile search reads them several times.
    """
    forest = isolation_forest_fit(df, n_trees=n_trees, max_samples=max_samples, seed=seed, id_col=id_col)
    if forest is None:
        return df.withColumns({"isolation_score": F.lit(None).cast("double"), "isolation_flag": F.lit(0)})
    scored = isolation_scores(df, forest, id_col=id_col)
    if scored_sink is not None:
        scored = scored_sink(scored)
    cut = exact_percentile(scored, "isolation_score", contamination)
    flag = (F.col("isolation_score") < F.lit(cut)) if cut is not None else F.lit(False)
    return scored.withColumn("isolation_flag", F.coalesce(flag, F.lit(False)).cast("int"))
