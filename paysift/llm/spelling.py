"""Groups spelling variants of a corpus's words by permuterm rotations.

A rotation of a word is its end, a terminator and its beginning, for each place where
it can be cut.  Two words that differ in one replaced character have rotations that
differ only in the last one; if a word lacks one character of another, one of its
whole rotations is the beginning of a rotation of the other.  So sorting all rotations
by what stands before the last character brings near words together, and no two words
need to be compared.

Within a group, a word's best neighbour is one of the group's two most frequent words,
and the number of its neighbours follows from the group's size.  Groups are never
multiplied out.  A group holds at most one word for each character of the alphabet,
and one more.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.common import Stages, lower_ascii

#: What stands between words: anything but Latin letters and the two signs among them.
BETWEEN = r"[^A-Za-zÀ-ÿ]+"
END = "\0"


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of the runs of Latin letters with at least that length and count, A-Z in lower case."""
    words = docs.select(F.explode(F.split(lower_ascii(F.col(text_col)), BETWEEN)).alias("word"))
    return (words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= least_count))


def _rotations(words: DataFrame) -> DataFrame:
    """(key, long, first_of_run, word, n): every rotation whole, and every one but its last character.

    In a run of equal characters it doesn't matter which one is missing, so only
    the first of a run stands for a missing character.
    """
    word, size = F.col("word"), F.length("word")
    cut = lambda before, after: F.concat(F.substring(word, after + 1, size), F.lit(END), F.substring(word, F.lit(1), before))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        cut(i, i).alias("key"), F.lit(False).alias("long"), F.lit(False).alias("first_of_run")))
    skipped = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        cut(i, i + 1).alias("key"), F.lit(True).alias("long"),
        ((i == 0) | (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1)))).alias("first_of_run")))
    return words.select("word", "n", F.inline(F.concat(whole, skipped)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): for words that have one, how many others are one edit away, and the most frequent.

    best has the fields word and n; of equally frequent ones it is the first in code-point order.
    """
    group = Window.partitionBy("key").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = lambda k: F.nth_value(F.struct("word", "n"), k).over(group)
    replaced = F.count_if("long").over(group) - 1
    seen = _rotations(words).select(
        "word", F.when(place(1)["word"] == F.col("word"), place(2)).otherwise(place(1)).alias("other"),
        F.when(~F.col("long"), F.count_if("first_of_run").over(group))
        .when(F.col("first_of_run"), replaced + F.count_if(~F.col("long")).over(group)).otherwise(replaced).alias("near"))
    return (seen.filter("other is not null").groupBy("word")
            .agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("other.n")).alias("order"), "other.word")).alias("best"))
            .select("word", "n_near", F.struct("best.word", (-F.col("best.order")).alias("n")).alias("best")))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts with that length and count.

    Words are runs of Latin letters with A-Z in lower case; lengths are in characters.
    Two words are near if one inserted, deleted or replaced character turns one into the
    other.  form is the near word that occurs most often, if at least `ratio` times as
    often as the word, else null; form_n is its count.  root is where following the forms
    ends, the word itself if it has none.  n_near counts the near words.

    Null and empty texts have no words, repeated rows count each time, and other columns
    are ignored.  Without words the result is empty.
    """
    stages = Stages(docs.sparkSession, "spelling")
    words = stages.write(word_counts(docs, text_col, least_length, least_count), "words")
    common = F.col("best.n") >= F.col("n") * ratio
    found = stages.write(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"), F.when(common, F.col("best.n")).alias("form_n")), "found")
    # each form is `ratio` times as frequent as the last, so this many steps lead to the root
    steps = int(math.log(max(found.agg(F.max("n")).first()[0] or 1, 1), max(ratio, 2))) + 1
    ways = found.filter("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(steps.bit_length()):
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stages.write(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"ways_{turn}")
    return found.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
