"""Group near-duplicate documents by similarity sketches, banding and exact verification.

A document is the set of its word shingles.  Fast similarity sketching fills the
coordinates of its sketch in rounds: in the first rounds every shingle falls into
a hashed bin, in the later ones it is offered to every bin in turn, so each
coordinate is filled whatever the set's size, and the share of equal coordinates
of two sketches concentrates around their Jaccard similarity.

Documents with equal sets become one node.  Nodes whose sketches agree in a band
share a bucket.  Each member is compared with its bucket's most central node (the
one that shares the most buckets), so a bucket of n documents costs n comparisons;
linked nodes become components.  Only members that ended in different components
of one bucket are then compared with each other, unless a link is ruled out:
because too many of their shingles stand in no other document that is still open,
or because their sketches agree in too few coordinates (six standard deviations).
Every link is confirmed on the full shingle sets of the texts.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A text with fewer words than a shingle is one shingle; texts that are null
or have no word have no shingles and are linked with nothing.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.graph import components
from paysift.llm.common import LAST_ID, Stages, id_order
from paysift.llm.recurring import table, texts
from paysift.llm.sequences import kgram_hashes, mixed, word_bounds, word_hashes
from paysift.session import ship_package

#: A pair at similarity 0.85 shares no band with probability under 1e-6, at 0.8 under 1e-4.
BANDS, ROWS = 25, 5
_SIZE = BANDS * ROWS
_U = np.uint64
_SKETCH = "doc long, tag int, n_shingles long, digest binary, bands array<long>, marks array<tinyint>"


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    data = np.frombuffer(text.lower(), np.uint8)
    symbols = word_hashes(data, *word_bounds(data))
    return np.unique(kgram_hashes(symbols, min(words, len(symbols)))) if len(symbols) else symbols


def sketch(items: np.ndarray, size: int = _SIZE) -> np.ndarray:
    """The smallest (round, hash) that fell into each bin; all bins are filled."""
    out = np.full(size, ~_U(0))
    done, step = 0, max(1, -(-6 * size // len(items)))
    while done < 2 * size:
        rounds = np.arange(done, min(done + step, 2 * size), dtype=_U)
        h = mixed(items[None, :] ^ (rounds[:, None] + _U(1)) * _U(0xC2B2AE3D27D4EB4F))
        value = (h >> _U(9)) | (rounds[:, None] << _U(55))
        hashed = rounds < size
        bins = np.where(hashed[:, None], (h & _U(0xFFFFFFFF)) % _U(size), (rounds % _U(size))[:, None])
        np.minimum.at(out, bins.ravel().astype(np.int64), value.ravel())
        done += len(rounds)
        if (out != ~_U(0)).all():
            break
    return out


def _sketches(words: int):
    def run(batches):
        for batch in batches:
            sizes, digests, bands, marks = [], [], [], []
            for text in texts(batch.column("text")):
                items = shingles(text, words)
                sizes.append(len(items))
                digests.append(blake2b(items.tobytes(), digest_size=16).digest())
                own = sketch(items) if len(items) else None
                bands.append(None if own is None else band_keys(own))
                marks.append(None if own is None else own.astype(np.uint8).view(np.int8))
            made = {"doc": batch.column("doc"), "tag": batch.column("tag"), "n_shingles": sizes, "digest": digests}
            t = table(made, "doc long, tag int, n_shingles long, digest binary")
            yield from (t.append_column("bands", pa.array(bands, pa.list_(pa.int64())))
                        .append_column("marks", pa.array(marks, pa.list_(pa.int8()))).to_batches())
    return run


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band of a sketch."""
    h = np.arange(1, BANDS + 1, dtype=_U)
    for column in values.reshape(BANDS, ROWS).T:
        h = mixed(h ^ column)
    return h.view(np.int64)


def _confirmed(words: int, percent: int):
    def run(batches):
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            keep = []
            for a, b in zip(texts(batch.column("text_a")), texts(batch.column("text_b"))):
                if len(known) > 200:
                    known.clear()
                if a not in known:
                    known[a] = shingles(a, words)
                x, y = known[a], shingles(b, words)
                small, large = sorted((len(x), len(y)))
                shared = 0 if 100 * small < percent * large else len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (small + large - shared))
            yield from pa.table([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_())).to_batches()
    return run


def _confirm(pairs: DataFrame, held: DataFrame, words: int, percent: int, stages: Stages, name: str) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough; held: (node, text)."""
    of = lambda side: held.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}"))
    both = pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "text_a", "text_b")
    kind = "struct<doc:long,tag:int>"
    return stages.write(both.mapInArrow(_confirmed(words, percent), f"a {kind}, b {kind}"), name)


def _items(words: int):
    def run(batches):
        for batch in batches:
            for doc, tag, text in zip(batch.column("doc").to_pylist(), batch.column("tag").to_pylist(), texts(batch.column("text"))):
                items = shingles(text, words).view(np.int64)
                made = {"doc": np.full(len(items), doc), "tag": np.full(len(items), tag, np.int32), "shingle": items}
                yield from table(made, "doc long, tag int, shingle long").to_batches(1 << 16)
    return run


def _own_shingles(held: DataFrame, words: int) -> DataFrame:
    """(node, own): how many shingles of each of the held nodes stand in no other one of them."""
    single = (held.select("node.doc", "node.tag", "text").mapInArrow(_items(words), "doc long, tag int, shingle long")
              .groupBy("shingle").agg(F.count("*").alias("n"), F.max("doc").alias("doc"), F.max("tag").alias("tag")).filter("n = 1"))
    return single.groupBy("doc", "tag").agg(F.count("*").alias("own")).select(F.struct("doc", "tag").alias("node"), "own")


def least_agreement(percent: int) -> int:
    """Equal coordinates below which a pair at `percent` similarity lies by six standard deviations."""
    p = percent / 100
    return int(_SIZE * p - 6 * (_SIZE * p * (1 - p)) ** 0.5)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Returns the id, n_shingles, component_id (the smallest id reachable over
    links) and kept (whether the row has that id).  Rows that share an id and a
    text get the same answer; a null id stands after all others.
    """
    found = _grouped(docs, words, percent, id_col, text_col)
    keys = docs.select(F.col(id_col).alias("id"), id_order(id_col).alias("doc"), F.hash(F.coalesce(text_col, F.lit(""))).alias("tag"))
    return (keys.join(found, ["doc", "tag"])
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("component") == LAST_ID, None).otherwise(F.col("component")).alias("component_id"),
                    (F.col("doc") == F.col("component")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """`docs` with one document of each group of near duplicates, and one of each repeated row."""
    kept = _grouped(docs, words, percent, id_col, text_col).filter("doc = component").select(
        F.col("doc").alias("_doc"), F.col("tag").alias("_tag"))
    rows = docs.select("*", id_order(id_col).alias("_doc"), F.hash(F.coalesce(text_col, F.lit(""))).alias("_tag")).join(kept, ["_doc", "_tag"])
    first = F.row_number().over(Window.partitionBy("_doc", "_tag").orderBy("_doc"))
    return rows.withColumn("_place", first).filter("_place = 1").select(*docs.columns)


def _grouped(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """(doc, tag, n_shingles, component) for each distinct id and text; tag is a hash of the text."""
    spark = docs.sparkSession
    ship_package(spark)
    stages = Stages(spark, "near_duplicates")
    rows = (docs.select(id_order(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("tag", F.hash("text")))
    sketches = stages.write(rows.select("doc", "tag", "text").mapInArrow(_sketches(words), _SKETCH), "sketches")
    node = F.struct("doc", "tag")
    sets = stages.write(sketches.filter("n_shingles > 0").groupBy("digest").agg(F.min(node).alias("node")), "sets")
    leads = sketches.select("digest", node.alias("node"), "bands").join(sets, ["digest", "node"]).dropDuplicates(["digest"])
    buckets = stages.write(leads.select("node", F.explode("bands").alias("band")), "all_buckets")
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stages.write(buckets.join(sizes, "band"), "buckets")
    stages.drop("all_buckets")
    # the texts of all nodes that any later step compares, looked up once
    held = stages.write(rows.select(node.alias("node"), "text").join(shared.select("node").distinct(), "node", "left_semi")
                        .dropDuplicates(["node"]), "texts")
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    centres = shared.join(weight, "node").groupBy("band").agg(F.min(F.struct(-F.col("weight"), "node")).getField("node").alias("a"))
    tried = stages.write(shared.join(centres, "band").filter("a != node").select("a", F.col("node").alias("b")).distinct(), "tried")
    links = _confirm(tried, held, words, percent, stages, "links")
    found = components(links, stages.write, "first")

    # buckets whose members fell into several components: test what the first comparison left open
    placed = shared.join(found, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    split = placed.groupBy("band").agg(F.min("root").alias("r"), F.max("root").alias("s")).filter("r != s").select("band")
    undecided = stages.write(placed.join(split, "band"), "open")
    open_texts = stages.write(held.join(undecided.select("node").distinct(), "node", "left_semi"), "open_texts")
    stages.drop("texts")
    own = stages.write(_own_shingles(open_texts, words), "own_shingles")
    marks = sketches.select(F.struct("doc", "tag").alias("node"), "n_shingles", "marks", "bands").dropDuplicates(["node"])
    left = (undecided.join(marks.join(own, "node", "left"), "node")
            .withColumn("common", F.col("n_shingles") - F.coalesce("own", F.lit(0))).drop("own"))
    right = left.select(*[F.col(c).alias(f"{c}_b") for c in left.columns])
    agreeing = F.size(F.filter(F.zip_with("marks", "marks_b", lambda x, y: x == y), lambda x: x))
    most = F.least("common", "common_b")
    # a pair that shares several buckets is taken in the first of them
    possible = ((F.col("root") != F.col("root_b")) & (F.col("node") < F.col("node_b"))
                & (100 * most >= percent * (F.col("n_shingles") + F.col("n_shingles_b") - most))
                & (agreeing >= least_agreement(percent))
                & (F.array_intersect("bands", "bands_b")[0] == F.col("band")))
    more = left.join(right, (F.col("band") == F.col("band_b")) & possible).select(F.col("node").alias("a"), F.col("node_b").alias("b"))
    done = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    late = _confirm(stages.write(more.join(done, ["a", "b"], "left_anti"), "untried"), open_texts, words, percent, stages, "late_links")
    stages.drop("open_texts")
    if not late.isEmpty():
        found = components(links.union(late), stages.write, "all")

    rooted = sets.join(found, "node", "left").select("digest", F.col("node.doc").alias("first"), F.coalesce("root", "node").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component"))
    answer = rooted.join(least, "root").select("digest", "component")
    digests = sketches.select("doc", "tag", "n_shingles", "digest").dropDuplicates(["doc", "tag"])
    component = F.coalesce("component", "doc")
    return digests.join(answer, "digest", "left").select("doc", "tag", "n_shingles", component.alias("component"))
