"""Hashes of the words of many texts at once, with NumPy over Arrow buffers."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240601)
_BYTE_CODE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def release_memory() -> None:
    """Give memory that this process has freed back to the system, so that idle workers leave room for busy ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that sums and products of them act as random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``[lo, hi)`` of about ``most`` bytes; a longer text is a range of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most, "right")) - 1)
        yield lo, hi
        lo = hi


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds; a run ends with its text."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    start = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    after = np.concatenate((inside, [False]))
    end = np.flatnonzero(inside & (~after[1:] | edge[1:])) + 1
    return start, end


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, all from one running sum."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray = LOWER_ASCII,
                word_byte: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one more entry than texts)."""
    data = fold[data]
    start, end = spans(data, offsets, word_byte[data])
    return span_hashes(data, start, end), np.searchsorted(start, offsets)


def sequence_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """At each word, a hash of it and the ``k - 1`` words after it (meaningless over the end of a text)."""
    out = np.zeros(len(words), np.uint64)
    for j in range(k):
        out[:len(words) - j] += words[j:] * _PLACE[j]
    return mix(out)


def shingle_sets(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``k``-word shingles of each text, and where each text's set starts.

    A text of fewer than ``k`` words, but not none, has its whole sequence as its one shingle.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(sizes)))
    values = sequence_hashes(words, k)[np.arange(at[-1]) + np.repeat(bounds[:-1] - at[:-1], sizes)]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        own = words[bounds[i]:bounds[i + 1]]
        values[at[i]] = mix((own * _PLACE[:len(own)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own)))[0]
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[at[:-1][sizes > 0]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[at]
