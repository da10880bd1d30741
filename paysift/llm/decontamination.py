"""Find benchmark items in documents by winnowing.

Texts are words; their k-grams are hashed, and of every `gap` consecutive k-grams
the smallest hash is kept.  Any span of `window` words that a document and an item
share therefore yields a common hash.  Documents with one are extended: all their
windows are compared with the items' windows, word for word.  An item shorter than
a window is one window of its own length, and for each such length all spans of
the documents are fingerprinted.

Such a short item may be a common phrase, so it shows a leak only where it makes
up most of a document; a full window always does.

Null and empty texts have no words and are never hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import Stages, plain_words

GRAM = 4


def winnowed(words: str, window: int, gram: int = GRAM) -> str:
    """SQL for the kept hashes of the array column `words`; none if it is shorter than `window`."""
    gram = min(gram, window)
    grams = f"transform(sequence(1, size({words}) - {gram - 1}), i -> xxhash64(slice({words}, i, {gram})))"
    gap = window - gram + 1
    kept = f"transform(sequence(1, size(g) - {gap - 1}), i -> array_min(slice(g, i, {gap})))" if gap > 1 else "g"
    return f"case when size({words}) >= {window} then array_distinct(flatten(transform(array({grams}), g -> {kept}))) end"


def item_windows(items: DataFrame, window: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, length, phrase) of the items' distinct windows; shorter items are one window."""
    words = items.select(F.col(item_col).alias("item"), plain_words(F.col(text_col)).alias("w")).filter("size(w) > 0")
    return (words.withColumn("length", F.least(F.size("w"), F.lit(window)))
            .select("item", "length", F.explode(F.expr("transform(sequence(1, size(w) - length + 1), i -> array_join(slice(w, i, length), ' '))")).alias("phrase"))
            .distinct())


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc, tag, n_hit, items, leaked) for each document that holds a window of an item.

    doc and tag (a hash of the text) name a row; n_hit counts the words inside
    any occurrence of a window; items are the ids found, sorted as strings.
    leaked: a full window was found, or one shorter item covers more than half
    of the document's words.
    """
    stages = Stages(docs.sparkSession, "decontamination")
    phrases = stages.write(item_windows(items, window, item_col, item_text_col), "item_windows")
    lengths = sorted(r[0] for r in phrases.select("length").distinct().collect())  # at most `window` values
    rows = docs.select(F.col(id_col).alias("doc"), F.hash(text_col).alias("tag"), F.col(text_col).alias("text"))
    words = rows.select("doc", "tag", plain_words(F.col("text")).alias("w"))
    if not lengths:
        return words.select("doc", "tag", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"),
                            F.lit(False).alias("leaked")).limit(0)
    kept = lambda w: F.array(*[F.struct(F.lit(n).alias("length"), F.expr(winnowed(w, n)).alias("hashes")) for n in lengths])
    own = (phrases.select("length", F.split("phrase", " ").alias("w")).select("length", F.explode(kept("w")).alias("k"))
           .filter("length = k.length").select("length", F.explode("k.hashes").alias("hash")).distinct())
    marks = stages.write(own, "item_hashes")
    seen = (words.select("doc", "tag", F.explode(kept("w")).alias("k")).select("doc", "tag", F.col("k.length").alias("length"), F.explode("k.hashes").alias("hash")))
    suspects = stages.write(seen.join(marks, ["length", "hash"], "left_semi").select("doc", "tag").distinct(), "suspects")

    same = rows["doc"].eqNullSafe(suspects["doc"]) & (rows["tag"] == suspects["tag"])
    found = rows.join(suspects, same, "left_semi").dropDuplicates(["doc", "tag"]).select("doc", "tag", plain_words(F.col("text")).alias("w"))
    spans = F.expr("flatten(transform(array({}), n -> case when size(w) >= n then transform(sequence(1, size(w) - n + 1), "
                   "i -> struct(n as length, i as start, array_join(slice(w, i, n), ' ') as phrase)) else array() end))"
                   .format(", ".join(map(str, lengths))))
    hits = stages.write(found.select("doc", "tag", F.size("w").alias("n_words"), F.explode(spans).alias("s")).select("doc", "tag", "n_words", "s.*")
                        .join(phrases, ["length", "phrase"]).select("doc", "tag", "n_words", "length", "start", F.col("item").cast("string").alias("item")), "hits")
    covered = (hits.select("doc", "tag", "length", "start").distinct()
               .select("doc", "tag", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word")).distinct()
               .groupBy("doc", "tag").agg(F.count("*").alias("n_hit")))
    named = hits.groupBy("doc", "tag").agg(F.array_sort(F.collect_set("item")).alias("items"), F.max(F.col("length") == window).alias("full"))
    mostly = (hits.filter(F.col("length") < window)
              .select("doc", "tag", "n_words", "item", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word")).distinct()
              .groupBy("doc", "tag", "n_words", "item").agg(F.count("*").alias("n")).filter("2 * n > n_words")
              .select(F.col("doc").alias("md"), F.col("tag").alias("mt")).distinct())
    both = covered.withColumnsRenamed({"doc": "d", "tag": "t"}).join(named, F.col("d").eqNullSafe(F.col("doc")) & (F.col("t") == F.col("tag")))
    if lengths[0] == window:
        return both.select("doc", "tag", "n_hit", "items", F.col("full").alias("leaked"))
    return (both.join(mostly, F.col("md").eqNullSafe(F.col("doc")) & (F.col("mt") == F.col("tag")), "left")
            .select("doc", "tag", "n_hit", "items", (F.col("full") | F.col("mt").isNotNull()).alias("leaked")))


def mark_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      **names) -> DataFrame:
    """`docs` with the columns n_hit (words inside benchmark windows), hit_items (their ids) and leaked.

    leaked: the document holds a full window, or consists mostly of one shorter item.
    """
    found = find_contamination(docs, items, window, id_col, text_col, **names).withColumnsRenamed({"doc": "_doc", "tag": "_tag", "n_hit": "_n", "items": "_items", "leaked": "_leaked"})
    same = docs[id_col].eqNullSafe(F.col("_doc")) & (F.hash(docs[text_col]) == F.col("_tag"))
    return docs.join(found, same, "left").select(docs["*"], F.coalesce("_n", F.lit(0)).cast("long").alias("n_hit"),
                                                 F.coalesce("_items", F.array().cast("array<string>")).alias("hit_items"),
                                                 F.coalesce("_leaked", F.lit(False)).alias("leaked"))
