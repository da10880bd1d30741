"""Fingerprint documents by consistent weighted sampling.

A document is a bag of words weighted by their counts.  For every coordinate of
the fingerprint each word draws, from hashes of the word alone, two gamma
variables and a uniform one; they turn the word's weight into a sample value,
and the smallest value of all words is the coordinate.  Two documents agree in a
coordinate with a probability equal to their generalised Jaccard similarity
(sum of smaller weights over sum of larger weights).

Documents lie in buckets of neighbouring ids, so that each meets its successor
and its words are counted where the text already is.  A text without words has
an empty fingerprint, which is like another empty one (1) and unlike all others (0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.common import id_order

#: A likeness of 0.5 then has a standard error of 0.0625.
COORDINATES = 64
#: Documents that share a bucket, on average.
BUCKET_DOCS = 1000
#: Most sections of the ids that are cut by rank.
SECTIONS = 1024
_UNIT = float(1 << 21)


def sample_value(word: Column, log_weight: Column, coordinate: int) -> Column:
    """Logarithm of the sample value of a word's hash; equal exactly if word and quantised weight are.

    r and c are Gamma(2, 1) draws, b is uniform.  The weight is quantised to
    exp(r * (t - b)) with t = floor(ln(weight) / r + b); the value is
    c / (quantised weight * exp(r)).
    """
    one, two = (F.xxhash64(word, F.lit(2 * coordinate + i)) for i in (0, 1))
    part = lambda h, shift: (F.shiftrightunsigned(h, shift).bitwiseAND(F.lit((1 << 21) - 1)) + 0.5) / _UNIT
    r = -F.log(part(one, 0) * part(one, 21))
    c = -F.log(part(two, 0) * part(two, 21))
    b = part(one, 42)
    t = F.floor(log_weight / r + b)
    return F.log(c) - r * (t - b + 1)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal coordinates of two fingerprints."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda s, x: s + x)
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(same / F.size(a)))


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", coordinates: int = COORDINATES) -> DataFrame:
    """(keys, fingerprint as array<double>) of each text that has words.

    If the rows are already partitioned by one of the keys, nothing is shuffled.
    """
    words = texts.select(*keys, F.explode(F.split(text_col, r"[\x09-\x0D ]+")).alias("word")).filter("word != ''")
    counts = words.groupBy(*keys, F.xxhash64("word").alias("word")).agg(F.log(F.count("*")).alias("log_weight"))
    values = counts.groupBy(*keys).agg(*[F.min(sample_value(F.col("word"), F.col("log_weight"), i)).alias(f"_{i}") for i in range(coordinates)])
    return values.select(*keys, F.array(*[f"_{i}" for i in range(coordinates)]).alias("fingerprint"))


def id_ranges(docs: DataFrame, id_col: str = "doc_id") -> tuple[Column, int]:
    """(range of a document's id, ranges to a section): ranges in the order of ids that hold about `BUCKET_DOCS` each.

    Cut points at equal steps of rank make up to `SECTIONS` sections, whatever the ids are like;
    each section is cut into ranges of equal width.  Rows without an id make the last range.
    """
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(4 * least, docs.count() // BUCKET_DOCS)
    sections = min(SECTIONS, count)
    width = -(-count // sections)
    cuts = docs.agg(F.percentile_approx(id_col, [i / sections for i in range(sections)], 10 * SECTIONS)).first()[0] or [0]
    points, value = F.array(*[F.lit(c).cast("long") for c in cuts]), F.col(id_col).cast("long")
    halves = [1 << i for i in reversed(range(SECTIONS.bit_length()))]
    # binary search: the last cut point that is not above the id
    section = F.aggregate(F.array(*map(F.lit, halves)), F.lit(0), lambda at, step: F.when(F.get(points, at + step) <= value, at + step).otherwise(at))
    place = F.struct(section.alias("section"), value.cast("double").alias("value"))

    def numbered(p):
        low, high = F.get(points, p["section"]).cast("double"), F.get(points, p["section"] + 1).cast("double")
        share = F.coalesce(F.try_divide(p["value"] - low, high - low), F.lit(0.0))
        return p["section"] * width + F.greatest(F.lit(0), F.least(F.lit(width - 1), F.floor(share * width)))

    return F.when(value.isNull(), sections * width).otherwise(F.transform(F.array(place), numbered)[0]).cast("long"), width


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(bucket, place, id, text, next_bucket, next_place, next_text): each text beside that of the next id.

    The last document is followed by the first.  Buckets are ranges of ids, and
    only the first document of each is carried over to the one before.  Rows
    without an id stand after all others; those with the same id are ordered by text.
    """
    bucket, width = id_ranges(docs, id_col)
    order = Window.partitionBy("bucket").orderBy(id_order("id"), F.hash("text"))
    rows = (docs.select(bucket.alias("bucket"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .withColumn("place", F.row_number().over(order)).withColumn("after", F.lead("text").over(order)))
    # where the documents go on after the last one of a bucket: first within its section, then from section to section
    filled = docs.select(bucket.alias("bucket")).distinct().withColumn("section", F.floor(F.col("bucket") / width))
    sections = filled.groupBy("section").agg(F.min("bucket").alias("first"))
    following = sections.select("section", F.coalesce(F.lead("first").over(Window.orderBy("section")), F.min("first").over(Window.partitionBy())).alias("following"))
    inside = F.lead("bucket").over(Window.partitionBy("section").orderBy("bucket"))
    onward = filled.withColumn("inside", inside).join(F.broadcast(following), "section").select("bucket", F.coalesce("inside", "following").alias("onward"))
    heads = rows.filter("place = 1").select(F.col("bucket").alias("onward"), F.col("text").alias("head"))
    last = F.col("after").isNull()
    return (rows.join(onward.join(heads, "onward"), "bucket")
            .select("bucket", "place", "id", "text", F.when(last, F.col("onward")).otherwise(F.col("bucket")).alias("next_bucket"),
                    F.when(last, 1).otherwise(F.col("place") + 1).alias("next_place"), F.coalesce("after", "head").alias("next_text")))
