"""Piece encoding against the library that made the model.  All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from paysift.llm import pieces


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark, path):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    texts = [None, "", " ", "▁a", "\n\n", "<s> <0x41>\0", "naïve 漢字 🙂", "ab" * 30_000, " " * 70, "=" * 999, "same", "same"]
    texts += ["".join(rng.choice("etaoin shrdlu  '12!\n\té漢▁🙂_-ABC") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    texts += ["".join(rng.choice("ab e") for _ in range(400)) for _ in range(50)]
    model = pieces.read_model(spark, path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, ids string")
    found = docs.select("id", pieces.encode(model, F.col("text")).alias("ids"))
    rows = found.select("id", "ids", pieces.decode(model, F.col("ids")).alias("back")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(texts[r.id] or "")
        assert r.back == library.decode(r.ids)
    assert found.filter("id < 0").collect() == []


def test_decoding_any_ids(path):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        vocabulary = pieces.PieceVocabulary(file.read())
    rng = random.Random(6)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(259), rng.randrange(len(vocabulary.pieces))]) for _ in range(rng.randint(0, 6))]
        assert vocabulary.decode(ids) == library.decode(ids)
