"""NumPy kernels on texts as sequences: word hashes, k-gram hashes, content-defined runs.

A *window* is a fixed number of consecutive symbols.  Its key is the smallest
hash among its k-grams, so the key depends on the window's content alone and
equal windows of any two documents get equal keys.  Neighbouring windows mostly
share their key; such a *run* of window starts is handled as one row.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_MULT = _U(0x9E3779B97F4A7C15)
_MIX = _U(0xBF58476D1CE4E5B9)
_ODD = [_U(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                        0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165)]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = (np.arange(1, 257, dtype=_U) * _MULT) ^ ((np.arange(1, 257, dtype=_U) * _MIX) >> _U(29))
#: Longest run of window starts kept as one row; longer ones (periodic text) are cut.
MAX_RUN = 64


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    h = (h ^ (h >> _U(32))) * _MIX
    h ^= h >> _U(29)
    h *= _MULT
    return h ^ (h >> _U(32))


_POWERS = [np.ones(1, _U), np.ones(1, _U)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, 1 << 16, 2 * len(_POWERS[0]))
        base, inverse = int(_ODD[0]), pow(int(_ODD[0]), -1, 1 << 64)
        for i, b in enumerate((base, inverse)):
            steps = np.full(size, b, _U)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the words between ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from prefix sums of a polynomial hash."""
    if not len(starts):
        return np.zeros(0, _U)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def kgram_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Hash of each k consecutive symbols, by joining halves."""
    if len(symbols) < k:
        return np.zeros(0, _U)
    level, size, done, out = symbols, 1, 0, None
    step = 0
    while True:
        if k & size:
            part = level[done:done + len(symbols) - k + 1]
            out = part.copy() if out is None else out * _ODD[step % 7] + part
            done += size
        if done == k:
            return mixed(out)
        level = level[:-size] * _ODD[(step + 3) % 7] + level[size:]
        level ^= level >> _U(31)
        size *= 2
        step += 1


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(symbols: np.ndarray, window: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first start, number of starts) of the runs of windows in one document."""
    if len(symbols) < window:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = sliding_min(kgram_hashes(symbols, k), window - k + 1)
    change = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    lengths = np.diff(np.append(change, len(keys)))
    if lengths.max() > MAX_RUN:
        pieces = -(-lengths // MAX_RUN)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        change = np.repeat(change, pieces) + within * MAX_RUN
        lengths = np.diff(np.append(change, len(keys)))
    return keys[change], change, lengths


def self_repeating(symbols: np.ndarray, window: int, lengths: np.ndarray) -> np.ndarray:
    """The runs (given by their numbers of starts) in which some window occurs twice."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    hashes = kgram_hashes(symbols, window)
    order = np.argsort(hashes, kind="stable")
    before, after = order[:-1], order[1:]
    return np.unique(run[after[(hashes[before] == hashes[after]) & (run[before] == run[after])]])


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals as maximal, disjoint ones."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate(([True], starts[1:] > ends[:-1]))
    return starts[first], ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)]
