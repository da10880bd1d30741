"""Remove byte strings that a document shares with an earlier one, by suffix arrays.

Passages whose keys recur meet in one partition (see `recurring`).  There an
enhanced suffix array (sorted suffixes with their common-prefix lengths) is
scanned with a stack.  Each interval of the common-prefix tree that is deep
enough and whose occurrences differ in the byte before them is a maximal repeat:
it is reported with all its occurrences, and every occurrence in a document
after the first is removed.

Empty and null texts give zero counts and an empty remainder.  Rows that repeat
an id are treated as one document and never remove each other's bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paysift.llm.common import Stages
from paysift.llm.recurring import Rule, key_shards, with_repeats_cut
from paysift.llm.sequences import byte_symbols

_GRAM = 20
_DIVERSE = -1
#: Bytes of passages in one suffix array, unless a single key has more.
SHARD_BYTES = 1 << 20


def suffix_array(symbols: np.ndarray, starts: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes `starts` (of `room` bytes each) and the common prefix of each with the one before.

    symbols: positive, with a 0 after each passage, so a suffix that ends stands
    before all that go on and never between two of them.
    Ranks of prefixes of 1, 2, 4, ... bytes are built by doubling; the same ranks
    then give the common-prefix lengths.
    """
    longest = int(room.max())
    where = np.repeat(starts, 1)
    width = int(where.max()) + 2 * longest + 2
    rank = np.zeros(width, np.int64)
    rank[:len(symbols)] = symbols
    levels, size = [rank], 1
    while size < longest:
        ahead = np.zeros_like(rank)
        ahead[:-size] = levels[-1][size:]
        _, code = np.unique(levels[-1] * (int(levels[-1].max()) + 1) + ahead, return_inverse=True)
        levels.append(code.astype(np.int64))
        size *= 2
    order = np.argsort(levels[-1][starts], kind="stable")
    a, b = starts[order][:-1].copy(), starts[order][1:].copy()
    common = np.zeros(len(a), np.int64)
    for level, ranks in reversed(list(enumerate(levels))):
        same = ranks[a] == ranks[b]
        step = same * (1 << level)
        common, a, b = common + step, np.minimum(a + step, width - 1), np.minimum(b + step, width - 1)
    return order, np.concatenate(([0], np.minimum(common, np.minimum(room[order][:-1], room[order][1:]))))


def maximal_repeats(order: np.ndarray, common: np.ndarray, before: np.ndarray, owner: np.ndarray,
                    least: int) -> list[tuple[int, int, int, int]]:
    """(first, last, length, smallest owner) of each maximal repeat of `least` bytes or more.

    first and last are places in the suffix order; all occurrences lie between
    them.  before: the byte before each suffix, negative where none is known.
    """
    found: list[tuple[int, int, int, int]] = []
    edges = np.flatnonzero(common < least)
    for lo, hi in zip(edges.tolist(), np.append(edges[1:], len(order)).tolist()):
        if hi - lo < 2:
            continue
        left, own, deep = before[order[lo:hi]].tolist(), owner[order[lo:hi]].tolist(), common[lo:hi].tolist()
        stack: list[list[int]] = []  # [depth, first place, byte before or _DIVERSE, smallest owner]
        for i in range(1, hi - lo + 1):
            depth = deep[i] if i < hi - lo else 0
            item = [0, i - 1, left[i - 1], own[i - 1]]
            while stack and stack[-1][0] > depth:
                top = stack.pop()
                top[2] = top[2] if top[2] == item[2] else _DIVERSE
                top[3] = min(top[3], item[3])
                if top[2] < 0:
                    found.append((lo + top[1], lo + i - 1, top[0], top[3]))
                item = top
            if stack and stack[-1][0] == depth:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == item[2] else _DIVERSE
                stack[-1][3] = min(stack[-1][3], item[3])
            elif depth:
                stack.append([depth, item[1], item[2], item[3]])
    return found


def shared_strings(parts: pa.Array, doc: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(passage, start, stop) of every repeat of `length` bytes or more that a smaller document holds too."""
    ends = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1, parts.offset * 4).astype(np.int64)
    data = np.frombuffer(parts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    sizes = np.diff(ends)
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(parts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    symbols = np.insert(data.astype(np.int64) + 1, ends[1:], 0)
    starts = ends[piece] + piece + offset
    order, common = suffix_array(symbols, starts, sizes[piece] - offset)
    before = np.where(offset > 0, symbols[np.maximum(starts - 1, 0)], -1 - np.arange(len(starts)))
    groups = np.array(maximal_repeats(order, common, before, doc[piece], length), np.int64).reshape(-1, 4)
    reps = groups[:, 1] - groups[:, 0] + 1
    within = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps)
    suffix = order[np.repeat(groups[:, 0], reps) + within]
    later = doc[piece[suffix]] > np.repeat(groups[:, 3], reps)
    suffix, deep = suffix[later], np.repeat(groups[:, 2], reps)[later]
    return piece[suffix], offset[suffix], offset[suffix] + deep


def _match(length: int):
    def run(passages: pa.Array, key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        # a passage alone with its key has nothing to be compared with
        by_key, counts = np.unique(key, return_inverse=True, return_counts=True)[1:]
        rows = np.flatnonzero(counts[by_key] > 1)
        found = [(np.zeros(0, np.int64),) * 3]
        if len(rows):
            sizes = pc.binary_length(passages).to_numpy().astype(np.int64)[rows]
            for part in key_shards(key[rows], sizes, SHARD_BYTES):
                shard = rows[part]
                n, a, b = shared_strings(passages.take(pa.array(shard)), doc[shard], length)
                found.append((shard[n], a, b))
        return tuple(np.concatenate(x) for x in zip(*found))
    return run


def _cut(text: bytes):
    return byte_symbols(np.frombuffer(text, np.uint8)), lambda a, b: text[a:b]


def _finish(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple:
    kept, at = [], 0
    for a, b in zip(starts.tolist(), stops.tolist()):
        kept.append(text[at:a])
        at = b
    kept.append(text[at:])
    return len(text), int((stops - starts).sum()), len(starts), b"".join(kept)


def drop_shared_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte inside a string of `length` bytes that also starts in a document with a smaller id.

    Returns the id, n_bytes, n_removed, n_spans (maximal removed runs) and kept
    (the remaining bytes, which may split a character).
    """
    rule = Rule(length, min(_GRAM, length), False, _cut, _match(length))
    stages = Stages(docs.sparkSession, "shared_bytes")
    return with_repeats_cut(docs, rule, _finish, "n_bytes long, n_removed long, n_spans long, kept binary", stages,
                            id_col, text_col)
