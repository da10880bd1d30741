"""Spelling variants against a comparison of all pairs.  The words are made up for the tests."""

import random
from collections import Counter

from paysift.llm.spelling import spelling_variants


def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _direct(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    counts = Counter()
    for _ in range(250):
        counts["".join(rng.choice("aab") for _ in range(rng.randint(3, 6)))] = rng.choice([1, 1, 2, 2, 5, 11, 60])
    counts |= {"éclair": 40, "eclair": 7, "ecla÷r": 1, "zzzzzz": 3, "zzzzzzz": 15}
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ,1".join(words[i:i + 90]).replace("z", "Z") for i in range(0, len(words), 90)]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None, "", "12 - !"]], "text string, word string")
    got = [tuple(r) for r in spelling_variants(docs, least_length=3, least_count=1, ratio=2).collect()]
    assert len(got) == len(counts) and set(got) == _direct(counts, 2)


def test_limits_long_texts_and_no_rows(spark):
    docs = spark.createDataFrame([("garden " * 200_000,), ("gardn garden short " * 5,), ("gardén " * 4,)], "text string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert got == {"garden": (None, "garden", 200_005, 0, None)}
    repeated = spelling_variants(docs.union(docs)).collect()
    assert {r.word: (r.form, r.n) for r in repeated} == {"garden": (None, 400_010), "gardén": ("garden", 8)}
    assert spelling_variants(docs.limit(0)).collect() == []
