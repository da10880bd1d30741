"""Remove phrases that already stood earlier in the corpus, located by Aho-Corasick automata.

Passages whose keys recur meet in one partition (see `recurring`).  There the
windows that occur twice are confirmed as phrases and compiled into automata,
each over a bounded number of passages; every passage is streamed through the
automaton of its shard, which reports all occurrences of all phrases.  An
occurrence that is not a phrase's first is removed.

Words are runs of characters other than ASCII white space.  Each distinct word
of a shard becomes one symbol of the automaton's alphabet, so a phrase of 20
words costs 20 nodes whatever its length in characters.

Empty and null texts have no words.  Rows that repeat an id and a text are one
document.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysift.llm.common import Stages
from paysift.llm.recurring import Rule, key_shards, with_repeats_cut
from paysift.llm.sequences import word_bounds, word_hashes

_GRAM = 8
#: Passages compiled into one automaton, unless a single key has more.
SHARD_PASSAGES = 20_000


class _Alphabet(dict):
    """Gives each new word the next character outside the surrogate range."""

    def __missing__(self, word: bytes) -> str:
        n = len(self) + 1
        symbol = self[word] = chr(n if n < 0xD800 else n + 0x800)
        return symbol


def repeated_windows(passages: list[bytes], places: list[tuple[int, int]], window: int) -> list[tuple[int, int]]:
    """(passage, first word) of every window whose words also start at an earlier place.

    places: the document and the word at which each passage starts.
    """
    alphabet = _Alphabet()
    lines = ["".join(map(alphabet.__getitem__, p.split(b" "))) for p in passages]
    first: dict[str, tuple[int, int]] = {}
    phrases = ahocorasick.Automaton()
    for line, (doc, start) in zip(lines, places):
        for i in range(len(line) - window + 1):
            phrase, place = line[i:i + window], (doc, start + i)
            known = first.setdefault(phrase, place)
            if known is not place:
                first[phrase] = min(known, place)
                phrases.add_word(phrase, phrase)
    if not len(phrases):
        return []
    phrases.make_automaton()
    found = []
    for n, (line, (doc, start)) in enumerate(zip(lines, places)):
        for end, phrase in phrases.iter(line):
            at = end - window + 1
            if (doc, start + at) > first[phrase]:
                found.append((n, at))
    return found


def _match(window: int):
    def run(passages: pa.Array, key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        # alone with its key, a passage can only repeat itself, and then it has fewer different words than window starts
        by_key, counts = np.unique(key, return_inverse=True, return_counts=True)[1:]
        words = passages.to_pylist()
        open_ = np.array([n > 1 or len(set(ws := p.split(b" "))) <= len(ws) - window for n, p in zip(counts[by_key].tolist(), words)], bool)
        rows, found = np.flatnonzero(open_), []
        if len(rows):
            for part in key_shards(key[rows], np.ones(len(rows), np.int64), SHARD_PASSAGES):
                shard = rows[part]
                places = list(zip(doc[shard].tolist(), start[shard].tolist()))
                hits = repeated_windows([words[i] for i in shard.tolist()], places, window)
                if hits:
                    n, at = np.array(hits, np.int64).T
                    found.append((shard[n], at))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        hit, at = (np.concatenate(x) for x in zip(*found))
        return hit, at, at + window
    return run


def _cut(text: bytes):
    data = np.frombuffer(text, np.uint8)
    words: list[bytes] = []

    def part(a: int, b: int) -> bytes:
        if not words:
            words.extend(text.split())
        return b" ".join(words[a:b])
    return word_hashes(data, *word_bounds(data)), part


def _finish(text: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple:
    words = text.split()
    kept, at = [], 0
    for a, b in zip(starts.tolist(), stops.tolist()):
        kept += words[at:a]
        at = b
    kept += words[at:]
    return len(words), int((stops - starts).sum()), b" ".join(kept).decode()


def drop_repeated_phrases(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word inside a window of `window` words that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same one.
    Returns the id, n_words, n_removed and kept (the other words, joined by a space).
    """
    rule = Rule(window, min(_GRAM, window), True, _cut, _match(window))
    stages = Stages(docs.sparkSession, "repeated_phrases")
    return with_repeats_cut(docs, rule, _finish, "n_words long, n_removed long, kept string", stages, id_col, text_col)
