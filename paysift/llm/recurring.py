"""Find and remove windows of text that documents share, without comparing documents in pairs.

Documents are dealt to blocks of bounded size by their id.  Every run of windows
(see `sequences`) has a key made from its content:

1. each block lists its distinct keys, and keys seen twice anywhere are recurring,
   as are those of periodic runs, in which a window repeats itself;
2. each block cuts the passages with recurring keys out of its texts; of equal
   passages only the earliest stays in question, the others are settled at once,
   so a passage that a third of all documents hold leaves a block once;
3. passages meet by key, where an exact matcher decides which windows recur;
4. the spans found return to the blocks, which cut them out of the texts.

Keys only propose; passages are compared by their bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.common import Stages, block_count, id_order
from paysift.llm.sequences import merged_spans, self_repeating, window_runs
from paysift.session import ship_package

_KEYS = "key long, block int, many boolean"
_FOUND = "block int, key long"
_RUNS = "doc long, tag int, start long, stop long, key long, passage binary"
_SPANS = "doc long, tag int, start long, stop long"


@dataclass(frozen=True)
class Rule:
    """What counts as a repeated window.

    cut: turns a text's bytes into its symbols (64-bit hashes) and a function
    that returns the bytes of the symbols [start, stop).  within_document: whether
    an earlier start in the same document counts, or only a smaller id does.
    match: gets one partition's open passages and returns the spans they repeat.
    """

    window: int
    gram: int
    within_document: bool
    cut: Callable
    match: Callable


def table(rows: dict, schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.strip().split(" ") for f in schema.split(",")]
    return pa.table([rows[n] if isinstance(rows[n], pa.Array | pa.ChunkedArray) else pa.array(rows[n], kinds[t])
                     for n, t in fields], names=[n for n, _ in fields])


def gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All batches of one partition as a table, or None if it is empty."""
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found) if found else None


def texts(column: pa.ChunkedArray | pa.Array) -> Iterator[bytes]:
    return (x.as_buffer().to_pybytes() for x in column.cast(pa.binary()))


def covered_by_earlier(codes: np.ndarray, doc: np.ndarray, start: np.ndarray, within_document: bool) -> np.ndarray:
    """Rows for which an equal passage (same code) stands earlier."""
    order = np.lexsort((start, doc, codes))
    first = np.concatenate(([True], codes[order][1:] != codes[order][:-1]))
    lead = np.empty(len(codes), np.int64)
    lead[order] = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
    later = doc > doc[lead]
    return later | ((doc == doc[lead]) & (start > start[lead])) if within_document else later


def key_shards(key: np.ndarray, weight: np.ndarray, most: int) -> list[np.ndarray]:
    """The rows in shards of about `most` weight; rows with one key stay together."""
    order = np.argsort(key, kind="stable")
    last = np.flatnonzero(np.append(key[order][1:] != key[order][:-1], True))
    shard = np.cumsum(weight[order])[last] // most
    return np.split(order, last[np.append(shard[1:] != shard[:-1], True)] + 1)[:-1]


def _block_keys(rule: Rule):
    def run(batches):
        keys: dict[int, list[np.ndarray]] = defaultdict(list)
        for batch in batches:
            for block, text in zip(batch.column("block").to_pylist(), texts(batch.column("text"))):
                symbols = rule.cut(text)[0]
                found, _, length = window_runs(symbols, rule.window, rule.gram)
                keys[block].append(found)
                if rule.within_document and len(found):
                    # a run that repeats itself counts twice
                    keys[block].append(found[self_repeating(symbols, rule.window, length)])
        for block, found in keys.items():
            distinct, counts = np.unique(np.concatenate(found), return_counts=True)
            yield from table({"key": distinct.view(np.int64), "block": np.full(len(distinct), block, np.int32),
                              "many": counts > 1}, _KEYS).to_batches(1 << 16)
    return run


def _recurring(batches):
    t = gathered(batches)
    if t is not None:
        key = t["key"].to_numpy()
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        again |= t["many"].to_numpy()
        yield from t.select(["block", "key"]).filter(pa.array(again)).to_batches(1 << 16)


def _passages(rule: Rule):
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        known = np.sort(found["key"].to_numpy().view(np.uint64))
        out = {n: [] for n in ("row", "start", "stop", "key")}
        passages: list[bytes] = []
        if len(known):
            for row, text in enumerate(texts(docs["text"])):
                symbols, part = rule.cut(text)
                keys, start, length = window_runs(symbols, rule.window, rule.gram)
                hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys)
                if len(hit):
                    stop = start[hit] + length[hit] - 1 + rule.window
                    for n, x in (("row", np.full(len(hit), row)), ("start", start[hit]), ("stop", stop), ("key", keys[hit])):
                        out[n].append(x)
                    passages += [part(a, b) for a, b in zip(start[hit].tolist(), stop.tolist())]
        if not passages:
            return table({n: [] for n in ("doc", "tag", "start", "stop", "key", "passage")}, _RUNS)
        row, start, stop, key = (np.concatenate(out[n]) for n in ("row", "start", "stop", "key"))
        doc, tag = docs["doc"].to_numpy()[row], docs["tag"].to_numpy()[row]
        held = pa.array(passages, pa.binary())
        settled = covered_by_earlier(held.dictionary_encode().indices.to_numpy(), doc, start, rule.within_document)
        rest = ~settled
        spans = _merged_by_row(row[settled], start[settled], stop[settled])
        nothing = np.zeros(len(spans[0]), np.int64)
        return pa.concat_tables([
            table({"doc": docs["doc"].to_numpy()[spans[0]], "tag": docs["tag"].to_numpy()[spans[0]], "start": spans[1],
                   "stop": spans[2], "key": nothing, "passage": pa.nulls(len(nothing), pa.binary())}, _RUNS),
            table({"doc": doc[rest], "tag": tag[rest], "start": start[rest], "stop": stop[rest],
                   "key": key[rest].view(np.int64), "passage": held.filter(pa.array(rest))}, _RUNS)])
    return run


def _merged_by_row(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """The union of the spans of each row; rows are kept apart by shifting them."""
    width = int(stop.max()) + 2 if len(stop) else 1
    a, b = merged_spans(row * width + start, row * width + stop)
    return a // width, a % width, b - a // width * width


def _matched(rule: Rule):
    def run(batches):
        t = gathered(batches)
        if t is None:
            return
        codes = t["passage"].combine_chunks().dictionary_encode()
        codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
        code, doc, start, stop, key = (codes.indices.to_numpy(), *(t[n].to_numpy() for n in ("doc", "start", "stop", "key")))
        settled = covered_by_earlier(code, doc, start, rule.within_document)
        yield from t.select(["doc", "tag", "start", "stop"]).filter(pa.array(settled)).to_batches(1 << 16)
        # one row for each passage still in question; repeats within its first document share its fate
        open_rows = np.flatnonzero(~settled)
        _, first = np.unique(code[open_rows], return_index=True)
        lead = open_rows[first]
        hit, a, b = _merged_by_row(*rule.match(codes.dictionary, key[lead], doc[lead], start[lead]))
        by_code = np.argsort(code[open_rows], kind="stable")
        begins = np.searchsorted(code[open_rows][by_code], np.arange(len(lead) + 1))
        reps = (begins[1:] - begins[:-1])[hit]
        within = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps)
        rows = open_rows[by_code[np.repeat(begins[:-1][hit], reps) + within]]
        found = {"doc": doc[rows], "tag": t["tag"].to_numpy()[rows], "start": start[rows] + np.repeat(a, reps),
                 "stop": start[rows] + np.repeat(b, reps)}
        yield from table(found, _SPANS).to_batches(1 << 16)
    return run


def with_repeats_cut(docs: DataFrame, rule: Rule, finish: Callable, schema: str, stages: Stages,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply `finish(text bytes, span starts, span stops) -> values` to each document's repeated spans.

    Returns the id and the columns of `schema`, one row for each input row.
    """
    ship_package(docs.sparkSession)
    blocks = block_count(docs, text_col)
    rows = (docs.select(F.col(id_col).alias("id"), id_order(id_col).alias("doc"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .select("*", F.hash("text").alias("tag"), F.expr(f"pmod(hash(doc), {blocks})").alias("block")))
    keys = rows.select("block", "text").repartition(blocks, "block").mapInArrow(_block_keys(rule), _KEYS)
    found = stages.write(keys.repartition(blocks, "key").mapInArrow(_recurring, _FOUND), "recurring_keys")
    runs = stages.write(rows.select("block", "doc", "tag", "text").groupBy("block").cogroup(found.groupBy("block"))
                        .applyInArrow(_passages(rule), _RUNS), "passages")
    stages.drop("recurring_keys")
    matched = (runs.filter("passage is not null").repartition(blocks, "key").mapInArrow(_matched(rule), _SPANS))
    spans = stages.write(matched.unionByName(runs.filter("passage is null").select("doc", "tag", "start", "stop")), "spans")
    stages.drop("passages")

    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def cut(documents: pa.Table, repeats: pa.Table) -> pa.Table:
        at = defaultdict(list)
        ids, tags = repeats["doc"].to_numpy(), repeats["tag"].to_numpy()
        order = np.lexsort((tags, ids))
        edges = np.flatnonzero(np.concatenate(([True], (np.diff(ids[order]) != 0) | (np.diff(tags[order]) != 0)))) if len(ids) else []
        for a, b in zip(edges, np.append(edges[1:], len(ids)).astype(int) if len(ids) else []):
            at[(int(ids[order[a]]), int(tags[order[a]]))] = order[a:b]
        first, last = repeats["start"].to_numpy(), repeats["stop"].to_numpy()
        out = []
        for doc, tag, text in zip(documents["doc"].to_pylist(), documents["tag"].to_pylist(), texts(documents["text"])):
            mine = at.get((doc, tag), [])
            out.append(finish(text, *merged_spans(first[mine], last[mine]) if len(mine) else (first[:0], last[:0])))
        columns = dict(zip(names, zip(*out))) if out else {n: [] for n in names}
        made = table(columns, schema)
        return pa.table([documents["id"], *made.columns], names=["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    placed = spans.withColumn("block", F.expr(f"pmod(hash(doc), {blocks})"))
    return (rows.groupBy("block").cogroup(placed.groupBy("block"))
            .applyInArrow(cut, f"id {kind}, {schema}").withColumnRenamed("id", id_col))
