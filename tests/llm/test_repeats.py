"""Removal of shared bytes and repeated phrases, against direct definitions on small texts."""

import random

from paysift.llm.repeated_phrases import drop_repeated_phrases
from paysift.llm.shared_bytes import drop_shared_bytes

SCHEMA = "doc_id long, text string, block int"


def invented_texts(seed: int) -> list[tuple]:
    """Texts made up for the test: copies, edited copies, periodic, empty, null and non-ASCII ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    rows: list[tuple] = []
    for i in range(40):
        words = [word() for _ in range(rng.randint(0, 80))]
        if i % 3 == 0:
            cut = rng.randint(0, 30)
            words[5:5] = passage[cut:cut + rng.randint(10, 40)]
        if i % 5 == 0:
            words += words[:30]
        rows.append((i * 7 % 41, rng.choice(["  ", " ", "\n"]).join(words), i))
    rows += [(100, rows[3][1], 0), (101, rows[3][1] + " end", 0), (102, None, 0), (103, "", 0), (104, "a" * 400, 0),
             (105, "a" * 300 + "b", 0), (106, "x y " * 60, None), (107, "\t \n", 0), (108, "é" * 60, 0), (109, "é" * 55, 0)]
    return rows


def bytes_expected(rows, length=50):
    first = {}
    for doc, text, _ in sorted(rows):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i:i + length], doc)
    out = {}
    for doc, text, _ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def phrases_expected(rows, window=20):
    seen, out = set(), {}
    for doc, text, _ in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            phrase = tuple(words[i:i + window])
            if phrase in seen:
                gone[i:i + window] = [True] * window
            seen.add(phrase)
        out[doc] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def test_shared_bytes(spark):
    for seed in range(3):
        rows = invented_texts(seed)
        got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in drop_shared_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == bytes_expected(rows)


def test_shared_bytes_barely_long_enough(spark):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("ab") for _ in range(n))
    passage = letters(90)
    rows = []
    for doc in range(300):
        cut = rng.randint(0, 35)
        rows.append((doc, letters(rng.randint(0, 30)) + passage[cut:cut + rng.randint(48, 56)] + letters(rng.randint(0, 30)), 0))
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in drop_shared_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == bytes_expected(rows)


def test_repeated_phrases(spark):
    for seed in range(3):
        rows = invented_texts(seed)
        got = {r[0]: tuple(r[1:]) for r in drop_repeated_phrases(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == phrases_expected(rows)


def test_periodic_text_that_stands_nowhere_else(spark):
    rows = [(1, "one " * 25 + "two " * 45 + "end", 0), (2, " ".join(f"w{i}" for i in range(50)), 0), (3, "a b c " * 9, 0)]
    got = {r[0]: tuple(r[1:]) for r in drop_repeated_phrases(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == phrases_expected(rows) and got[1][1] > 0 and got[3][1] > 0


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_shared_bytes(empty).count() == 0 and drop_repeated_phrases(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text, 0), (1, text, 0), (None, text, 0), (2, "other", 0)], SCHEMA)
    assert sorted((r[0] or 9, r[2]) for r in drop_shared_bytes(rows).collect()) == [(1, 0), (1, 0), (2, 0), (9, len(text))]
    assert sorted((r[0] or 9, r[2]) for r in drop_repeated_phrases(rows).collect()) == [(1, 0), (1, 0), (2, 0), (9, 40)]
