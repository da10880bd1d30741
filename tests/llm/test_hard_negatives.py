"""Hard negatives against a direct ranking of all vectors.  The vectors are made up for the tests."""

import math
import random

from paysift.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score double"


def _direct(rows: list[tuple], anchors: set[int], positives: int = 5, negatives: int = 3) -> list[tuple]:
    usable = {i: (str(label), [math.floor(256 * x) for x in v]) for i, v, label, _ in sorted(rows, key=str)
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in anchors & set(usable):
        label, v = usable[a]
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [r for r in ranked if r[2] != label and -50 * s <= -100 * r[0] <= -95 * s][:negatives]
            out += [(a, p, n, i, -s, -t) for n, (t, i, _) in enumerate(window, 1)]
    return sorted(out)


def _mined(spark, rows: list[tuple], anchors: set[int]) -> list[tuple]:
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, hard_negatives(df, spark.createDataFrame([(a,) for a in anchors], "a long")).collect()))


def test_mined_rows_equal_a_direct_ranking(spark):
    rng = random.Random(7)
    rows = [(i, [rng.uniform(-0.2, 1) for _ in range(8)], rng.randrange(3), None) for i in range(300)]
    rows += [(1000 + i, [0.5] * 8, i % 2, 1.0) for i in range(60)]  # many equal vectors
    rows += [(2000, None, 1, None), (2001, [0.1] * 7 + [None], 1, None), (2002, [math.nan] * 8, 1, None), (2003, [0.3] * 8, None, None),
             (2004, [math.inf] * 8, 0, None), (None, [0.5] * 8, 1, None), (2005, [0.9], 1, None), (2006, [], 1, None), (2007, [5e4] * 8, 2, None)]
    anchors = {*range(0, 300, 10), 1000, 1001, 2000, 2002, 2005, 2006, 2007, 9999}
    want = _direct(rows, anchors)
    assert len(want) > 300 and _mined(spark, rows, anchors) == want
    assert _mined(spark, rows + rows[::3], anchors) == want  # repeated rows change nothing


def test_nothing_to_mine(spark):
    rows = [(i, [1.0, 0.0], 1, None) for i in range(5)]
    assert _mined(spark, rows, {0, 1}) == []  # one label only
    assert _mined(spark, rows, set()) == []
    assert _mined(spark, [], {1}) == []
    assert _mined(spark, [(i, [1e300, -1e300], i % 2, None) for i in range(4)], {1}) == []  # all held at the same limit
