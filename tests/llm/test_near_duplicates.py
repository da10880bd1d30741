"""Near-duplicate groups against comparison of all pairs on small invented texts."""

import math
import random

import numpy as np

from paysift.llm.near_duplicates import least_agreement, near_duplicates, sketch


def shingle_set(text, words=5):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def expected(rows, percent):
    sets = {d: shingle_set(t) for d, t in rows}
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                x, y = sets[a], sets[b]
                if x and y and 100 * len(x & y) >= percent * len(x | y) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {d: (len(sets[d]), root[d], root[d] == d) for d in sets}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    rows = []
    for group in range(12):
        base = [word() for _ in range(rng.choice([3, 30, 120, 400]))]
        chained = list(base)
        for _ in range(8):
            copy = chained if group % 2 else list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) * 37 % 997, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "One two"), (2004, "one  TWO"), (2005, "É one"), (2006, "é one")]
    for percent in (80, 85):
        got = {r[0]: tuple(r[1:]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent).collect()}
        assert got == expected(rows, percent)


def test_nulls_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string, component string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    text = "a b c d e f g"
    got = near_duplicates(spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, text, None), (3, None, "y")], schema)).collect()
    assert sorted((r[0] or 9, r[2], r[3]) for r in got) == [(1, 1, True), (1, 1, True), (3, 3, True), (9, 1, False)]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    for size in (3, 40, 5000):
        a = rng.integers(0, 1 << 62, size).astype(np.uint64)
        b = np.concatenate([a[size // 5:], rng.integers(0, 1 << 62, size // 5).astype(np.uint64)])
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((sketch(a) == sketch(b)).mean() - true) < 0.2


def test_sketches_rule_out_no_similar_pair():
    for percent in (80, 85):
        p = percent / 100
        missed = sum(math.comb(125, k) * p ** k * (1 - p) ** (125 - k) for k in range(least_agreement(percent)))
        assert missed < 1e-7
