"""Word shingles of whole Arrow batches of text as 64-bit hashes, computed with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
_rng = np.random.default_rng(20240607)
#: Every byte's code, with A-Z as a-z, and which bytes are white space between words.
_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PLACES = _rng.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_BASE = int(_rng.integers(1, 1 << 62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(texts: pa.StringArray, size: int = 2 << 20) -> Iterator[tuple[int, pa.StringArray]]:
    """(first row, rows) in runs of about ``size`` bytes, so that memory doesn't follow the batch size."""
    at = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(at)) + 1), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield a, texts.slice(a, b - a)


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            x = np.full(n, base, dtype=np.uint64)
            x[0] = 1
            _powers[k] = np.multiply.accumulate(x)
    return _powers


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in a row, A-Z lower-cased; where each text's words begin, and the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (edge[:-1] | np.concatenate([[True], space[:-1]])))
    ends = np.flatnonzero(~space & (edge[1:] | np.concatenate([space[1:], [True]]))) + 1
    power, inverse = _power(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * power[:len(data)], dtype=np.uint64)])
    words = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.StringArray) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A shingle is five words in a row, with A-Z lower-cased; a text of fewer
    words has its whole sequence as the only one, a text without words none.
    """
    words, first = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    runs = sum(padded[k:k + len(words)] * _PLACES[k] for k in range(SHINGLE)) if len(words) else words
    runs = mixed(runs)
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(runs[a:b - SHINGLE + 1]))
        else:
            short = (words[a:b] * _PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)
            out.append(mixed(short) if b > a else np.zeros(0, np.uint64))
    return out
