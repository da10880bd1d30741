"""SentencePiece BPE encoding by backtracking, and decoding.

Merges never join characters across a white-space sign that follows another
character, nor across a character that no piece holds, so a text is cut there
and every distinct part is encoded once.  Within a part, an Aho-Corasick
automaton gives the longest piece at each place.  A piece is taken if merging it
anew together with its left neighbour leaves both as they are.  Otherwise a
shorter piece is tried, and without one the left neighbour is taken back and its
end is marked as failed.  Pieces that all stand next to a compatible neighbour are
the ones that merging the whole text by score would give.

The model file is read on the driver and broadcast; its size is that of the
vocabulary.  Null texts are encoded like empty ones.
"""

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from paysift.llm.bpe import Encoder, _slices
from paysift.session import ship_package

SPACE = "▁"
_KNOWN_PAIRS = 300_000
#: Characters that are cut into parts at once.
_SLICE_CHARS = 1 << 19
codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class _Pairs(dict):
    """Whether merging two neighbouring pieces anew leaves them as they are; no left one stands for -1."""

    def __init__(self, vocabulary: "PieceVocabulary"):
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > _KNOWN_PAIRS:
            self.clear()
        both = [i for i in pair if i >= 0]
        known = self[pair] = self.vocabulary.merge("".join(self.vocabulary.pieces[i] for i in both)) == both
        return known


class PieceVocabulary:
    """The pieces of a model, with exact encoding of text that its normalizer has treated."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        count = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(count)]
        byte = {i: int(p[3:5], 16) for i, p in enumerate(self.pieces) if self.library.is_byte(i)}
        self.byte_ids = {b: i for i, b in byte.items()}
        self.plain = {p: i for i, p in enumerate(self.pieces) if i not in byte
                      and not (self.library.is_control(i) or self.library.is_unknown(i))}
        self.order = {i: -self.library.get_score(i) for i in self.plain.values()}
        self.ids, self.special = np.arange(count, dtype=np.int32), {}
        self.raw = [bytes([byte[i]]) if i in byte else b"" if self.library.is_control(i) else " ⁇ ".encode()
                    if self.library.is_unknown(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self.size = list(map(len, self.pieces))
        #: The longest piece that begins each piece, or -1.
        self.shorter = [next((self.plain[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.plain), -1) for p in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.plain.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.pairs, self.parts = _Pairs(self), self._cuts()

    def _cuts(self) -> re.Pattern:
        """Finds the parts of a text: white space, other signs, then letters, as far as no piece spans two parts."""
        signs = [p for p in self.plain if len(p) == 1 and p != SPACE]
        listed = lambda chosen: "[" + "".join(map(re.escape, sorted(chosen))) + "]"
        letters, others = listed(c for c in signs if c.isalpha()), listed(c for c in signs if not c.isalpha())
        spans = lambda pattern: any(re.search(pattern, p) for p in self.plain)
        if spans(f"[^{SPACE}]{SPACE}"):
            return re.compile("(?s).+")
        if spans(letters + others):
            return re.compile(f"{SPACE}*(?:{letters}|{others})+|{SPACE}+|(?s:.)")
        return re.compile(f"{SPACE}*{others}*{letters}+|{SPACE}*{others}+|{SPACE}+|(?s:.)")

    def merge(self, text: str) -> list[int]:
        """Join the neighbours that form the piece of highest score, leftmost first, until none do."""
        parts: list[str] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(text) and (made := self.plain.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (self.order[made], i, parts[i] + parts[j]))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while heap:
            _, i, made = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= len(text) or parts[i] + parts[j] != made:
                continue
            parts[i], parts[j], after[i] = made, "", after[j]
            if after[i] < len(text):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [self.plain.get(p, -1) for p in parts if p]

    def encode(self, part: str) -> list[int]:
        """The ids of one part of a text."""
        if len(part) == 1 and part not in self.plain:
            return [self.byte_ids.get(b, self.library.unk_id()) for b in part.encode()] if self.byte_ids else [self.library.unk_id()]
        pairs, size, shorter = self.pairs, self.size, self.shorter
        found = [piece for _, piece in self.automaton.iter_long(part)]
        if all(map(pairs.__getitem__, zip([-1, *found], found))):
            return found
        longest = [0] * (len(part) + 1)
        for end, piece in self.automaton.iter(part):  # of those with one start, the longest comes last
            longest[end + 1 - size[piece]] = piece
        failed, found, at, piece = bytearray(len(part) + 1), [-1], 0, longest[0]
        while at < len(part):
            while piece >= 0 and (failed[at + size[piece]] or not pairs[found[-1], piece]):
                piece = shorter[piece]
            if piece < 0:
                failed[at] = 1
                piece = found.pop()
                at -= size[piece]
            else:
                found.append(piece)
                at += size[piece]
                piece = longest[at]
        return found[1:]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return list(map(self.encode, words))

    def decode(self, ids: list[int]) -> str:
        """The text of these ids, without the space that encoding puts in front."""
        first = next((i for i in ids if not self.library.is_control(i)), None)
        text = b"".join(map(self.raw.__getitem__, ids))
        if first is not None and self.pieces[first].startswith(SPACE):
            text = text[1:]
        return text.decode("utf-8", "each_byte")


class PieceEncoder(Encoder):
    """Encodes batches of texts, each distinct part once."""

    def _split(self, text: str) -> list[str]:
        return self.vocabulary.parts.findall(self.vocabulary.library.normalize(text))


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(PieceVocabulary(model))


def read_model(spark: SparkSession, path: str):
    """The model file's bytes, shared with all executors."""
    ship_package(spark)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(model, text: Column) -> Column:
    """The text's piece ids as array<int>.  model: from `read_model`."""
    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model.value)
        for batch in batches:
            ids, ends = [], [np.zeros(1, np.int64)]
            for group in _slices(batch, _SLICE_CHARS):
                found, begins = encoder(group)
                ids.append(found)
                ends.append(begins[1:] + ends[-1][-1])
            yield pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(ids)))
    return run(F.coalesce(text, F.lit("")))


def decode(model, ids: Column) -> Column:
    """The text of piece ids; bytes that are not UTF-8 become replacement characters."""
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _encoder(model.value).vocabulary
        for batch in batches:
            flat, ends = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            yield pa.array([vocabulary.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())
    return run(ids)
