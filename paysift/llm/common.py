"""Small column helpers shared by the text operators, and the tables that they store on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.sources.store import Stages

__all__ = ["BLOCK_BYTES", "LAST_ID", "Stages", "block_count", "id_order", "lower_ascii", "plain_words"]

#: Bytes of text that one block of documents holds on average.
BLOCK_BYTES = 32 << 20
#: Where rows without an id stand.
LAST_ID = (1 << 63) - 1


def block_count(docs: DataFrame, text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about `block_bytes` of text the documents make."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-total // block_bytes))


def id_order(id_col: str = "doc_id") -> Column:
    """The integer that orders documents; rows without an id come last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    spaced = F.trim(F.regexp_replace(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(F.length(spaced) > 0, F.split(spaced, " ")).otherwise(F.array().cast("array<string>"))
