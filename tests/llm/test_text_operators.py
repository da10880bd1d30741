"""Language identification, BPE, lines, secrets, licences, fingerprints and decontamination on small texts.

All texts and credentials are made up for the tests.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysift.llm import bpe, language_id
from paysift.llm.boilerplate_lines import drop_boilerplate_lines
from paysift.llm.decontamination import mark_contaminated
from paysift.llm.fingerprints import fingerprints, likeness, with_next
from paysift.llm.licenses import NOTICES, find_licenses
from paysift.llm.secrets import RULES, Scanner, trigram_query


def test_languages_on_held_out_texts(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = language_id.train(docs.filter(~held_out))
    found = language_id.identify_language(docs.filter(held_out & F.col("lang").isNotNull()), model)
    right = found.agg(F.avg((F.col("language_id.language") == F.col("lang")).cast("int")), F.avg(F.col("language_id.rejected").cast("int"))).first()
    assert right[0] > 0.97 and right[1] < 0.05
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("xqzj kkwv pqpq zzxx vvjq wqkj",)], "text string")
    rows = [r.language_id for r in language_id.identify_language(odd, model).collect()]
    assert [r.language for r in rows[:3]] == ["und"] * 3 and all(r.rejected for r in rows)
    assert language_id.train(docs.limit(0)) is None
    assert language_id.identify_language(odd, None).filter("language_id.rejected").count() == 4


def test_rare_languages_are_learnt(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    rows = [(f"l{n}", " ".join(word() for _ in range(60))) for n in range(40) for _ in range(1 + n % 2 * 4)]
    model = language_id.train(spark.createDataFrame(rows, "lang string, text string"), sample_chars=500)
    assert model.languages == sorted({lang for lang, _ in rows})


def test_bpe_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = tokenizers.Tokenizer.from_file(path), random.Random(2)
    texts = ["", "  a\n\n b's", "x<|endoftext|> y", "naïve 漢字 🙂", "ab" * 3000, None]
    texts += ["".join(rng.choice("etaoin shrdlu'12!\n\té") for _ in range(rng.randint(1, 200))) for _ in range(300)]
    shared = bpe.read_tokenizer(spark, path)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").select("id", bpe.encode(shared, F.col("text")).alias("ids"))
    for r in df.select("id", "ids", bpe.decode(shared, F.col("ids")).alias("back")).collect():
        text = texts[r.id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert r.back == text


def test_site_lines(spark):
    rows = [(i, "big", f"menu\nown {i}\n\nrare" if i < 2 else f" menu\nown {i}") for i in range(20)]
    rows += [(30, "small", "menu\nx"), (31, None, "menu\nx"), (32, "big", None), (33, "big", "")]
    got = {r.doc_id: r for r in drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()}
    assert got[0].text == "own 0\n\nrare" and got[5].text == "own 5" and got[5].n_lines_removed == 1
    assert got[30].text == got[31].text == "menu\nx" and got[32].text is None and got[33].text == ""


def test_copies_of_a_page_keep_their_text(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    page = lambda: "\n".join(" ".join(word() for _ in range(8)) for _ in range(4))
    copied = page()
    rows = [(i, copied if i % 3 == 0 else page(), "xx", "site") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    texts = [r.text for r in docs.collect()]
    assert texts.count(copied) == 1 and "" not in texts


def test_lines_of_small_sites(spark):
    rows = [(i, "small", f"menu\nown {i}") for i in range(8)]
    got = drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id int, source string, text string")).collect()
    assert {r.text for r in got} == {f"own {i}" for i in range(8)}


def test_secrets_behind_the_index():
    texts = ["PassWord : 'hunter22' token=abc", "AKIA" + "Z" * 16 + " é " + "0a" * 12, "nothing", ""]
    assert Scanner(RULES)(texts) == [[("assign", 0, 20)], [("access", 0, 20), ("hex", 23, 47)], [], []]
    assert trigram_query(next(r for r in RULES if r.kind == "hex")) == []
    assert trigram_query(next(r for r in RULES if r.kind == "access")) == [[frozenset({b"aki", b"kia"})]]


def test_licences(spark):
    rows = [(0, "x Under the MIT-license, cc BY nc"), (1, None), (2, "mit license"), (3, "under the GNU General Public License, version 3.")]
    got = {r.id: r for r in find_licenses(spark.createDataFrame(rows, "id int, text string")).collect()}
    assert {(m.label, m.start) for m in got[0].licenses} == {("mit", 1), ("cc-by-nc", 5)} and got[0].n_words == 8
    assert got[1].licenses == got[2].licenses == [] and [m.label for m in got[3].licenses] == ["gpl-3"]


def test_licence_headers_of_source_files(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    mpl = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
           "distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */")
    rows = [("gpl-3", gpl.format(3)), ("gpl-2", gpl.format(2)), ("mpl-2", mpl)]
    for r in find_licenses(spark.createDataFrame(rows, "id string, text string")).collect():
        assert [m.label for m in r.licenses] == [r.id]


def test_licences_that_only_mention_others(spark):
    gpl = ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 ... a work licensed under version 3 of the GNU Affero General Public License into "
           "a single combined work ... use the GNU Lesser General Public License instead of this License.")
    lgpl = "This library is free software under the terms of the GNU Lesser General Public License; it refers to version 3 of the GNU General Public License."
    for r in find_licenses(spark.createDataFrame([("gpl-3", gpl), ("lgpl", lgpl)], "id string, text string")).collect():
        assert {m.label for m in r.licenses} == {r.id}


def test_many_notices_in_one_text(spark):
    text = "Under the MIT license, cc by nc; mit cc. " * 50_000
    notices = F.filter("licenses", lambda m: m["notice"])
    found = find_licenses(spark.createDataFrame([(1, text), (1, text)], "id int, text string")).select(F.size(notices).alias("n")).collect()
    assert [r.n for r in found] == [100_000, 100_000]


def test_notices_equal_direct_search(spark):
    rng = random.Random(12)
    words = "under the mit license apache version 2 cc by nc x".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 300))) for _ in range(60)] + ["cc by nc " * 4, "", None]
    phrases = [(t.label, t.text.split()) for t in NOTICES]
    for r in find_licenses(spark.createDataFrame(enumerate(texts), "id int, text string")).collect():
        w = (r.text or "").split()
        assert {(m.label, m.start) for m in r.licenses if m.notice} == {(label, i) for label, p in phrases for i in range(len(w)) if w[i:i + len(p)] == p}
        assert r.n_words == len(w)


def test_fingerprints_follow_weighted_similarity(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    a = [rng.choice(words) for _ in range(600)]
    b = a[:400] + [rng.choice(words) for _ in range(200)]
    count = lambda ws, w: ws.count(w)
    true = sum(min(count(a, w), count(b, w)) for w in words) / sum(max(count(a, w), count(b, w)) for w in words)
    df = spark.createDataFrame([(0, " ".join(a)), (1, " ".join(b)), (2, " ".join(a)), (3, " ")], "id int, text string")
    got = fingerprints(df, ["id"], coordinates=64)
    near = {r.i: r.x for r in got.alias("p").join(got.filter("id = 0").select(F.col("fingerprint").alias("own")))
            .select(F.col("p.id").alias("i"), likeness(F.col("own"), F.col("fingerprint")).alias("x")).collect()}
    assert near[0] == near[2] == 1.0 and abs(near[1] - true) < 0.2 and 3 not in near


def test_usual_fingerprints_are_accurate(spark):
    rng = random.Random(8)
    # of 120 different words, a pair shares 60: a similarity of one half
    pairs = [(n, [f"w{rng.random()}" for _ in range(120)]) for n in range(80)]
    df = spark.createDataFrame([(n, " ".join(ws[:90]), " ".join(ws[30:])) for n, ws in pairs], "id int, a string, b string")
    a, b = (fingerprints(df, ["id"], c).withColumnRenamed("fingerprint", c) for c in "ab")
    error = F.pow(likeness(F.col("a"), F.col("b")) - 0.5, 2)
    assert a.join(b, "id").agg(F.sqrt(F.avg(error))).first()[0] < 0.09


def test_next_document(spark):
    ids = [5, 900, 17, 40_000, 3, None]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r.text: r.next_text for r in with_next(df).collect()}
    assert got == {"t3": "t5", "t5": "t17", "t17": "t900", "t900": "t40000", "t40000": "tNone", "tNone": "t3"}
    assert with_next(df.limit(0)).count() == 0


@pytest.mark.parametrize("ids", ["hashed", "outlying", "repeated"])
def test_next_document_of_uneven_ids(spark, ids):
    rng = random.Random(3)
    made = {"hashed": [rng.randrange(-(1 << 63), 1 << 63) for _ in range(2000)], "outlying": [*range(1999), (1 << 63) - 5],
            "repeated": [i // 2 for i in range(2000)]}[ids]
    rng.shuffle(made)
    df = spark.createDataFrame([(i, f"t{i}") for i in made], "doc_id long, text string")
    got = with_next(df)
    ordered = sorted(made)
    assert sorted((r.id, r.next_text) for r in got.select("id", "next_text").collect()) == sorted(
        (i, f"t{j}") for i, j in zip(ordered, ordered[1:] + ordered[:1]))
    assert max(r["count"] for r in got.groupBy("bucket").count().collect()) < 200


def test_contamination_equals_direct_search(spark):
    rng = random.Random(9)
    word = lambda: rng.choice("abcdefghijkl") + rng.choice("xyz")
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([4, 12, 30, 9, 0])] + [(9, None)]
    docs = []
    for d in range(60):
        w = [word() for _ in range(rng.randint(0, 60))]
        if d % 3 == 0:
            source = items[d % 5][1].split()
            w[3:3] = source[rng.randint(0, 3):][:rng.randint(5, 20)]
        docs.append((d, ", ".join(w).upper()))
    docs += [(100, None), (101, "")]
    windows = {(i, tuple(w[k:k + min(10, len(w))])) for i, t in items if (w := (t or "").split()) for k in range(len(w) - min(10, len(w)) + 1)}
    got = {r.doc_id: (r.n_hit, r.hit_items) for r in mark_contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for d, text in docs:
        w = (text or "").lower().replace(",", "").split()
        at = {(k, len(p), i) for i, p in windows for k in range(len(w)) if tuple(w[k:k + len(p)]) == p}
        assert got[d] == (len({k + j for k, n, _ in at for j in range(n)}), sorted({str(i) for *_, i in at}))


def test_short_items_drop_only_documents_made_of_them(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "The answer"), (2, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = [(1, "here is the answer to a long question"), (2, "So: the answer!"), (3, f"x {item[4:]} y"), (4, "nothing"), (5, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]


def test_near_copies_of_an_article_keep_their_text(spark):
    article = [f"sentence {n} of the article that was copied" for n in range(20)]
    rows = [(i, "site", "\n".join(["menu", *article[:i], f"this copy has number {i}", *article[i + 1:]])) for i in range(15)]
    rows += [(i, "site", f"menu\nown text of page {i} {i * i}\nmore of {i}") for i in range(15, 100)]
    rows += [(200 + i, "small", f"imprint\nanother page {i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(docs.union(docs.limit(5))).collect()}
    assert all(got[i] == t.removeprefix("menu\n").removeprefix("imprint\n") for i, _, t in rows)
    assert drop_boilerplate_lines(docs.limit(0)).collect() == []


def test_pipeline_passes_columns_of_any_name(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, f"text number {i} of a small site {i * i}\nmenu", "xx", "site", i, -i, f"h{i}", i, i) for i in range(12)]
    rows += [(20, item, "xx", "site", 20, -20, "h", 0, 0), (21, None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _doc long, leaked long, n_hit string, n_lines long, n_tokens long")
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, str(tmp_path))
    got = {r.doc_id: r for r in docs.collect()}
    assert set(got) == {*range(12), 21} and got[21].leaked is None and got[21].n_tokens == 0
    assert all((got[i]._doc, got[i].leaked, got[i].n_hit, got[i].n_lines) == (i, -i, f"h{i}", i) and got[i].exact and got[i].n_tokens > 3 for i in range(12))
