"""Hard negatives for contrastive training, found by a secondary sort of scores.

An anchor's positives are the vectors of its own label that score highest with it.
A hard negative has another label and scores in a window below a positive: near
enough to be confused with it, not so near that its label is in doubt.

Vectors are packed into blocks, and every block of anchors meets every block of
vectors in one matrix product.  The first pass keeps each anchor's best positives,
which fix the windows; the second keeps the first candidates of each window.  Both
are dealt out by anchor and sorted by descending score.  One pass over the sorted
rows opens a window at each positive and gives out negatives until it is full, so
no task ever holds more of an anchor than its open windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.common import Stages
from paysift.session import ship_package

#: Components are counted in steps of 1 / SCALE, so that scores are exact whole numbers.
SCALE = 256
#: Vectors in a block: a block of scores takes 32 MB.
BLOCK = 2048
_BLOCK_TYPE = "ids array<long>, labels array<string>, tops array<array<long>>, width int, bytes int, numbers binary"
_NONE = np.iinfo(np.int64).min


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(id, label, x) of the rows that take part, with x in whole numbers; one row for each id."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("x"))
    finite = F.forall("x", lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    return (rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("v"))
            .select("id", "v.label", F.transform("v.x", lambda e: F.floor(e * SCALE).cast("double")).alias("x")))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors in ascending order of their ids; short vectors are filled up with zeros."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by("id")
        for part in (table.slice(at, BLOCK) for at in range(0, len(table), BLOCK)):
            x = part["x"].combine_chunks()
            sizes = np.diff(x.offsets.to_numpy())
            numbers = np.zeros((len(part), sizes.max(initial=0)))
            numbers[np.arange(numbers.shape[1]) < sizes[:, None]] = x.flatten().to_numpy(zero_copy_only=False)
            most = math.isqrt((1 << 62) // max(1, numbers.shape[1]))  # no sum of products leaves 64 bits
            numbers = np.clip(numbers, -most, most).astype(np.int64)
            small = np.abs(numbers).max(initial=0) < 1 << 15
            tops = part["tops"].to_pylist() if "tops" in part.column_names else [[]] * len(part)
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([part["id"].to_pylist()], pa.list_(pa.int64())),
                "labels": pa.array([part["label"].to_pylist()], pa.list_(pa.string())),
                "tops": pa.array([tops], pa.list_(pa.list_(pa.int64()))),
                "width": pa.array([numbers.shape[1]], pa.int32()), "bytes": pa.array([2 if small else 8], pa.int32()),
                "numbers": pa.array([numbers.astype(np.int16 if small else np.int64).tobytes()], pa.binary())})


def _scores(a: dict, b: dict) -> np.ndarray:
    """Inner products of the vectors of two blocks, exact: in the shortest numbers that hold them."""
    x, y = (np.frombuffer(v["numbers"], f"i{v['bytes']}").reshape(len(v["ids"]), v["width"]) for v in (a, b))
    width = min(a["width"], b["width"])
    x, y = x[:, :width], y[:, :width]
    bound = int(np.abs(x.astype(np.int64)).max(initial=0)) * int(np.abs(y.astype(np.int64)).max(initial=0)) * width
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (x.astype(kind) @ y.astype(kind).T).astype(np.int64)


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Up to `count` times: the (rows, columns) of each row's next allowed column by descending score, then place."""
    left, rows = np.where(allowed, scores, _NONE), np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        best = left.argmax(axis=1)
        found = left[rows, best] != _NONE
        if not found.any():
            return
        yield rows[found], best[found]
        left[rows, best] = _NONE


def _pairs(positives: int, negatives: int, low: int, high: int):
    """Candidates of each pair of blocks: positives if `negatives` is 0, else negatives in the windows below `tops`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                pair = {n: c[row].as_py() for n, c in zip(batch.schema.names, batch.columns)}
                a, b = ({n: pair[f"{side}_{n}"] for n in ("ids", "labels", "tops", "width", "bytes", "numbers")} for side in "ab")
                scores, ids = _scores(a, b), (np.array(a["ids"]), np.array(b["ids"]))
                _, label = np.unique(np.array(a["labels"] + b["labels"], object).astype(str), return_inverse=True)
                same = label[:len(ids[0]), None] == label[None, len(ids[0]):]
                chosen = np.zeros(scores.shape, bool)
                if not negatives:
                    for found in _first(scores, same & (ids[0][:, None] != ids[1][None, :]), positives):
                        chosen[found] = True
                for n in range(positives if negatives else 0):
                    tops = [t[n] if n < len(t) else -1 for t in a["tops"]]
                    least, most = (np.array(v)[:, None] for v in ([-(-low * t // 100) for t in tops], [high * t // 100 for t in tops]))
                    for found in _first(scores, ~same & (scores >= least) & (scores <= most), negatives):
                        chosen[found] = True
                x, y = np.nonzero(chosen)
                yield pa.RecordBatch.from_pydict({"anchor_id": ids[0][x], "score": scores[x, y], "other_id": ids[1][y]})
    return run


def _open_windows(negatives: int, low: int, high: int):
    """Reads rows sorted by anchor, descending score and positives first; gives out each window's negatives."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for a, score, negative, other in zip(*(batch[c].tolist() for c in ("anchor_id", "score", "negative", "other_id"))):
                if a != anchor:
                    anchor, windows = a, []
                if not negative:
                    windows.append([other, score, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and 100 * score >= low * w[1]]
                for window in windows:
                    if 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((a, window[0], window[2], other, window[1], score))
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])
    return run


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ranks from 1.

    anchors: one column with the ids of the anchors.  The score of two vectors is the
    inner product of their components in steps of 1/256, rounded down.  Higher scores
    come first, then smaller ids.  A negative scores from `low` to `high` percent of its
    positive.  An anchor with fewer positives or negatives gets those there are, down to
    no row at all.

    Rows with a null id, label, vector or component, or with a component that is not
    finite, take no part.  Of rows with one id the one with the smallest label, then
    vector, counts.  Shorter vectors end in zeros.  Components so large that a score
    would leave 64 bits are held at that limit.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    stages = Stages(spark, "hard_negatives")
    rows = stages.write(_usable(vectors, id_col, vector_col, label_col), "rows")
    own = rows.join(anchors.select(F.col(anchors.columns[0]).cast("long").alias("id")), "id", "left_semi")
    named = lambda blocks, side: blocks.select(*[F.col(c).alias(f"{side}_{c}") for c in blocks.columns])
    blocks = named(stages.write(rows.mapInArrow(_pack, _BLOCK_TYPE), "blocks"), "b")
    pair_type = "anchor_id long, score long, other_id long"

    def candidates(found: DataFrame, name: str, wanted: int) -> DataFrame:
        asked = stages.write(found.mapInArrow(_pack, _BLOCK_TYPE), name)
        return named(asked, "a").crossJoin(blocks).mapInArrow(_pairs(positives, wanted, low, high), pair_type)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    best = stages.write(candidates(own, "anchors", 0).withColumn("place", F.row_number().over(order))
                        .filter(F.col("place") <= positives).drop("place"), "positives")
    tops = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("tops"))
    found = candidates(own.join(tops, "id"), "windows", negatives)
    both = best.withColumn("negative", F.lit(False)).unionByName(found.withColumn("negative", F.lit(True)))
    dealt = both.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "other_id")
    return dealt.mapInPandas(_open_windows(negatives, low, high),
                             "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
