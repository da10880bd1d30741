"""Prepare a table of documents for training a language model.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps, with the columns of the input; the last one adds their tokens.  `run`
stores every stage's result as Parquet before the next one reads it.

Further columns of the input pass through unchanged, whatever they are called; only
the tokens' own columns (ids, n_tokens, exact) replace one of the same name.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import bpe, language_id
from paysift.llm.boilerplate_lines import drop_boilerplate_lines
from paysift.llm.common import Stages
from paysift.llm.decontamination import mark_contaminated
from paysift.llm.near_duplicates import drop_near_duplicates


#: The columns that stages read or change.
OWN_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def passing_other_columns(stage: Stage) -> Stage:
    """The stage with all other columns packed into one, so that their names can't clash with those it works with."""
    @wraps(stage)
    def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in OWN_COLUMNS]
        if not others:
            return stage(spark, docs, tables_dir)
        own = [c for c in docs.columns if c in OWN_COLUMNS]
        out = stage(spark, docs.select(*own, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others")), tables_dir)
        new = [c for c in out.columns if c not in own and c != "_others"]
        return out.select(*[F.col(c) if c in own else F.col("_others").getField(c).alias(c) for c in docs.columns if c not in new], *new)
    return packed


@passing_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter and those in none of the labelled languages."""
    found = language_id.identify_language(docs, language_id.train(docs), out_col="_language")
    return found.filter("not _language.rejected").select(*docs.columns)


@passing_other_columns
def drop_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on more than a tenth of its documents."""
    found = drop_boilerplate_lines(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


@passing_other_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, keep the one with the smallest id."""
    return drop_near_duplicates(docs)


@passing_other_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or little else than a shorter item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return mark_contaminated(docs, items).filter("not leaked").select(*docs.columns)


@passing_other_columns
def add_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the BPE tokens (ids, n_tokens) and whether they decode to the same text (exact)."""
    tokenizer = bpe.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = docs.withColumn("ids", bpe.encode(tokenizer, F.col("text")))
    return found.select("*", F.size("ids").cast("long").alias("n_tokens"),
                        (bpe.decode(tokenizer, F.col("ids")) == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("boilerplate lines", drop_site_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    stages = Stages(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stages.write(stage(spark, docs, tables_dir), f"stage_{number}")
        if number:
            stages.drop(f"stage_{number - 1}")
    return docs
