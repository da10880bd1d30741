"""Byte-level BPE encoding by speculation and verification, and decoding.

New words are first cut greedily into the longest tokens.  Such a proposal is the
BPE encoding exactly when every adjacent pair of tokens is one that BPE would
leave apart, which NumPy tests for all pairs of a batch at once.  Only words with
a failing pair go through the merges one by one.  Words seen before are copied
from a bounded cache.

The tokenizer file is read on the driver and broadcast; its size is that of the
vocabulary.  Null texts are encoded like empty ones.
"""

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paysift.session import ship_package

#: The split pattern of byte-level tokenizers: contractions, then runs of letters, digits, other signs and white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CACHE_WORDS = 300_000
_NONE = np.int64(1 << 40)


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens numbered by the order of their merges: first the 256 bytes, then one token for each merge."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        signs, model = byte_signs(), spec["model"]
        raw = lambda token: bytes(map(signs.__getitem__, token))
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.tokens = [bytes([b]) for b in range(256)] + [raw(a) + raw(b) for a, b in merges]
        self.number = {t: i for i, t in enumerate(self.tokens)}
        if len(self.number) != len(self.tokens):
            raise ValueError("two merges make the same token; this vocabulary needs plain merging")
        ids = {raw(t): i for t, i in model["vocab"].items() if all(c in signs for c in t)}
        self.ids = np.array([ids[t] for t in self.tokens], np.int32)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.left = np.array([*range(256), *(self.number[raw(a)] for a, _ in merges)], np.int64)
        self.right = np.array([*range(256), *(self.number[raw(b)] for _, b in merges)], np.int64)
        pairs = self.left[256:] << 32 | self.right[256:]
        self.pair_order = np.argsort(pairs)
        self.pairs = pairs[self.pair_order]
        self.merged = dict(zip(pairs.tolist(), range(256, len(self.tokens))))
        self.longest: dict[bytes, int] = {}  # by the first four bytes
        for t in self.tokens:
            if len(t) > 3:
                self.longest[t[:4]] = max(len(t), self.longest.get(t[:4], 4))

    def propose(self, word: bytes) -> list[int]:
        """The longest token at each place, from left to right."""
        number, longest = self.number, self.longest
        if word in number:
            return [number[word]]
        out, at = [], 0
        while at < len(word):
            size = longest.get(word[at:at + 4], 3)
            token = number.get(word[at:at + size])
            while token is None:
                size -= 1
                token = number.get(word[at:at + size])
            out.append(token)
            at += min(size, len(word) - at)
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether BPE leaves each pair of adjacent tokens apart.

        The merges that made both tokens are undone from the last to the first.
        If the parts that face each other at some moment could merge earlier than
        the merge that was undone, BPE would have joined them.
        """
        a, b = a.copy(), b.copy()
        good, todo = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), _NONE)
        while len(todo):
            x, y = a[todo], b[todo]
            key = x << 32 | y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined = np.where(self.pairs[at] == key, self.pair_order[at] + 256, _NONE)
            bad = joined < limit[todo]
            good[todo[bad]] = False
            undo_left = x > y  # at equal tokens the left one was made first
            over = np.maximum(x, y) < 256
            limit[todo] = np.where(undo_left, x, y + 1)
            a[todo] = np.where(undo_left, self.right[x], x)
            b[todo] = np.where(undo_left, y, self.left[y])
            todo = todo[~(bad | over)]
        return good

    def merge(self, word: bytes) -> list[int]:
        """Merge the lowest-numbered pair, leftmost first, until none is left."""
        token: list[int] = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        merged = self.merged
        heap = [(m, i) for i in range(len(word) - 1) if (m := merged.get(token[i] << 32 | token[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            made, i = heapq.heappop(heap)
            j = after[i]
            if token[i] < 0 or j >= len(word) or merged.get(token[i] << 32 | token[j]) != made:
                continue
            token[i], token[j] = made, -1
            after[i] = after[j]
            if after[i] < len(word):
                before[after[i]] = i
                if (m := merged.get(made << 32 | token[after[i]])) is not None:
                    heapq.heappush(heap, (m, i))
            if before[i] >= 0 and (m := merged.get(token[before[i]] << 32 | made)) is not None:
                heapq.heappush(heap, (m, before[i]))
        return [t for t in token if t >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token numbers of words that the split pattern has cut."""
        raw = [w.encode() for w in words]
        found = list(map(self.propose, raw))
        flat = np.array([t for f in found for t in f], np.int64)
        word = np.repeat(np.arange(len(found)), [len(f) for f in found])
        inner = np.flatnonzero(word[1:] == word[:-1])
        failed = inner[~self.compatible(flat[inner], flat[inner + 1])]
        for w in np.unique(word[failed]).tolist():
            found[w] = self.merge(raw[w])
        return found


class Encoder:
    """Encodes batches of texts; the ids of known words lie one after another in `pool`."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._reset()

    def _reset(self) -> None:
        special = self.vocabulary.special
        self.known = {t: n for n, t in enumerate(special)}
        self.pool = np.array(list(special.values()), np.int32)
        self.first, self.size = np.arange(len(special)), np.ones(len(special), np.int64)

    def _split(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return SPLIT.findall(text)
        return [w for part in self.special.split(text)
                for w in ([part] if part in self.vocabulary.special else SPLIT.findall(part))]

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, where each text's ids begin, with the end last)."""
        words = [self._split(t) if t else [] for t in texts]
        if len(self.known) > _CACHE_WORDS:
            self._reset()
        known = self.known
        fresh = list({w for ws in words for w in ws if w not in known})
        if fresh:
            found = self.vocabulary.encode_words(fresh)
            size = np.fromiter(map(len, found), np.int64, len(found))
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(size) - size])
            self.size = np.concatenate([self.size, size])
            self.pool = np.concatenate([self.pool, self.vocabulary.ids[[t for f in found for t in f]]])
        counts = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.fromiter((known[w] for ws in words for w in ws), np.int64, int(counts.sum()))
        size = self.size[rows]
        ends = np.cumsum(size)
        at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.first[rows] - (ends - size), size)
        return self.pool[at], np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts)))]


def _slices(texts: pa.Array, chars: int = 4 << 20) -> Iterator[list[str | None]]:
    """The texts in groups of bounded length."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1] or "")
        if size > chars:
            yield group
            group, size = [], 0
    yield group


def read_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file's text, shared with all executors."""
    ship_package(spark)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(tokenizer, text: Column) -> Column:
    """The text's token ids as array<int>.  tokenizer: from `read_tokenizer`."""
    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(tokenizer.value))
        for batch in batches:
            ids, ends = [], [np.zeros(1, np.int64)]
            for group in _slices(batch):
                found, begins = encoder(group)
                ids.append(found)
                ends.append(begins[1:] + ends[-1][-1])
            yield pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(ids)))
    return run(F.coalesce(text, F.lit("")))


def decode(tokenizer, ids: Column) -> Column:
    """The text of token ids; bytes that are not UTF-8 become the replacement character."""
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v = Vocabulary(tokenizer.value)
        tokens = dict(zip(v.ids.tolist(), v.tokens)) | {i: t.encode() for t, i in v.special.items()}
        pieces = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        for batch in batches:
            flat, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            yield pa.array([b"".join(map(pieces.__getitem__, flat[a:b].tolist())).decode("utf-8", "replace")
                            for a, b in zip(ends[:-1], ends[1:])], pa.string())
    return run(ids)
