"""Vectorised hashing of the words and word shingles of many texts at once.

Everything works on the UTF-8 bytes of an Arrow string column, so no Python object is
made per word. Hashes are the same on every machine and in every run.
"""
from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLACES = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit integers over all output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]  # A-Z count as a-z
    return codes


_CODES = _byte_codes()


_POWERS: list[np.ndarray] = []  # of the base and of its inverse, as long as was needed so far


def _powers(size: int) -> list[np.ndarray]:
    if not _POWERS or len(_POWERS[0]) < size:
        _POWERS.clear()
        for base in (_BASE, _INVERSE):
            factors = np.full(max(size, 1 << 21), base, np.uint64)
            factors[0] = 1
            _POWERS.append(np.multiply.accumulate(factors))
    return _POWERS


def span_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``codes[start:stop]``, the same wherever the span lies.

    The hash is a polynomial in the codes, read off one running sum over all of them.
    """
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each text (one more at the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin and end; no word reaches from one text into the next."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    solid = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    begins[first] = solid[first]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | begins[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word of all texts, and where the words of each text begin.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    """
    data, offsets = text_bytes(texts)
    starts, stops = word_spans(data, offsets)
    return span_hashes(_CODES[data], starts, stops), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, bounds = word_hashes(texts)
    rows = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rows += words[k:k + len(rows)] * _PLACES[k]
    rows = mix(rows)
    out = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= width:
            out.append(np.unique(rows[begin:end - width + 1]))
        elif end > begin:
            whole = (words[begin:end] * _PLACES[:end - begin]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(whole + np.array([end - begin], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out
