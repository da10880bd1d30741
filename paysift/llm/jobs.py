"""The text operators applied to the tables of a folder, with production settings.

Each function takes the session and the folder and returns one row per document.
Texts are summed up as SHA-256 digests, so results stay small and comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import bpe, language_id, pieces
from paysift.llm.boilerplate_lines import drop_boilerplate_lines
from paysift.llm.decontamination import mark_contaminated
from paysift.llm.common import Stages, plain_words
from paysift.llm.fingerprints import fingerprints, likeness, with_next
from paysift.llm.licenses import find_licenses
from paysift.llm.near_duplicates import near_duplicates
from paysift.llm.repeated_phrases import drop_repeated_phrases
from paysift.llm.secrets import find_secrets
from paysift.llm.shared_bytes import drop_shared_bytes

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text, by models fitted on four fifths of the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = language_id.train(docs.filter(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("language_id.language").alias("lang_pred"),
                        "language_id.score", "language_id.bits_per_char", "language_id.rejected")


def encode_and_decode(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text as BPE tokens, and those tokens as text again."""
    tokenizer = bpe.read_tokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER))
    ids = _table(spark, tables_dir, "documents").select("doc_id", bpe.encode(tokenizer, F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha(F.array_join("ids", ",")).alias("ids_sha256"),
                      _sha(bpe.decode(tokenizer, F.col("ids"))).alias("decoded_sha256"))


def encode_and_decode_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text as SentencePiece ids, and those ids as text again."""
    model = pieces.read_model(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES))
    ids = _table(spark, tables_dir, "documents").select("doc_id", pieces.encode(model, F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha(F.array_join("ids", ",")).alias("ids_sha256"),
                      _sha(pieces.decode(model, F.col("ids"))).alias("decoded_sha256"))


def remove_shared_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that documents with smaller ids hold."""
    out = drop_shared_bytes(_table(spark, tables_dir, "documents"), length=50)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the 20-word phrases that stood earlier in the corpus."""
    out = drop_repeated_phrases(_table(spark, tables_dir, "documents"), window=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose five-word shingle sets have a similarity of 0.85 or more."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=5, percent=85)


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that more than a tenth of their source's documents repeat."""
    out = drop_boilerplate_lines(_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_lines_removed", _sha(F.col("text")).alias("kept_sha256"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every text, as spans of characters."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", find_secrets(spark, F.col("text")).alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        _sha(listed(of("assign", "access", "hex"))).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and passages in every text, with the places of the notices."""
    found = find_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    notices = F.filter("licenses", lambda m: m["notice"])
    labels = lambda ms: F.array_join(F.array_sort(F.array_distinct(F.transform(ms, lambda m: m["label"]))), ",")
    starts = F.transform(notices, lambda m: m["start"])
    return found.select("doc_id", "n_words", F.size(notices).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(notices).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["share"])), F.lit(0.0)).alias("score"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text, of an edited copy, and their likeness.

    The edited copy ends in the beginning of the next document: its last half is
    replaced.  Likeness to the copy and to the next document shows what the
    fingerprints tell apart.
    """
    half = "cast(floor(length(text) / 2) as int)"
    edited = F.expr(f"concat(substring(text, 1, length(text) - {half}), substring(next_text, 1, {half}))")
    pairs = with_next(_table(spark, tables_dir, "documents")).withColumn("edited", edited)
    both = F.posexplode(F.array("text", "edited")).alias("which", "text")
    marks = fingerprints(pairs.select("bucket", "place", both), ["bucket", "place", "which"])
    of = lambda which, name: F.any_value(F.when(F.col("which") == which, F.col("fingerprint")), True).alias(name)
    marks = marks.groupBy("bucket", "place").agg(of(0, "own"), of(1, "edited"))
    none = F.array().cast("array<double>")
    facts = pairs.select("bucket", "place", "next_bucket", "next_place", F.col("id").alias("doc_id"),
                         F.length("text").cast("long").alias("n_chars"), _sha(F.col("edited")).alias("edited_sha256"))
    stored = Stages(spark, "fingerprints").write(
        facts.join(marks, ["bucket", "place"], "left").withColumns({c: F.coalesce(c, none) for c in ("own", "edited")}), "fingerprints")
    after = stored.select(F.col("bucket").alias("next_bucket"), F.col("place").alias("next_place"), F.col("own").alias("next"))
    shown = lambda c: F.array_join(F.transform(c, lambda x: F.lpad(F.hex(F.xxhash64(x)), 16, "0")), "")
    return stored.join(after, ["next_bucket", "next_place"]).select(
        "doc_id", "n_chars", "edited_sha256", shown("own").alias("fingerprint"), shown("edited").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of which items."""
    found = mark_contaminated(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"), "n_hit",
                        F.size("hit_items").cast("long").alias("n_items"), _sha(F.array_join("hit_items", ",")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
