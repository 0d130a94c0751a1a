"""Hashes of the words and word shingles of Arrow string columns, in NumPy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Texts are hashed whole and in small slices, so memory stays bounded however
long a text or a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
CHUNK_BYTES = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n-1 modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        row = np.full(max(n, CHUNK_BYTES), base % 2**64, np.uint64)
        row[0] = 1
        _powers[base] = np.cumprod(row, dtype=np.uint64)
    return _powers[base][:n]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row slices of about ``most`` bytes of a text column, or entries of a list column (one row at least)."""
    size = np.cumsum(_offsets(batch.column(text))[1:] - _offsets(batch.column(text))[:-1])
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts) or texts.buffers()[1] is None:
        return np.zeros(len(texts) + 1, np.int64)
    found = np.frombuffer(texts.buffers()[1], kind)[texts.offset: texts.offset + len(texts) + 1]
    return found.astype(np.int64)


def word_hashes(texts: pa.Array, first_bytes: int = 0, last_bytes: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i are ``hashes[bounds[i]:bounds[i + 1]]``.

    A null or blank text has no words. ``first_bytes`` or ``last_bytes`` hashes only the
    start or the end of every word.
    """
    offsets = _offsets(texts)
    empty = np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    if offsets[-1] == offsets[0]:
        return empty
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # places where a text begins, or the data ends
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1
    if not len(starts):
        return empty
    bounds = np.searchsorted(starts, offsets)
    if first_bytes:
        ends = np.minimum(ends, starts + first_bytes)
    if last_bytes:
        starts = np.maximum(starts, ends - last_bytes)
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + CHUNK_BYTES, CHUNK_BYTES))
    inverse = pow(_BASE, -1, 2**64)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            lo, hi = starts[a], ends[b - 1]
            total = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum(_BYTE[data[lo:hi]] * _power(_BASE, hi - lo), out=total[1:])
            s, e = starts[a:b] - lo, ends[a:b] - lo
            hashes[a:b] = (total[e] - total[s]) * _power(inverse, hi - lo)[s] + (e - s).astype(np.uint64)
    return mix(hashes), bounds


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of words i to i + k - 1, for every i (k - 1 fewer than there are words)."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + words[j: j + n]
    return mix(total)


def shingle_set(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct k-word shingles of one text; a shorter text is one shingle as a whole."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return np.unique(gram_hashes(words, min(k, len(words))))
