"""Word shingles of many texts at once, as 64-bit hashes.

Words are runs of characters other than the six ASCII white-space characters,
with A-Z lower-cased.  A batch of texts is one UTF-8 buffer; word and shingle
hashes are computed for the whole buffer with array arithmetic, so the cost per
text does not depend on how the batch is cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Words hashed at once, and texts made into sets at once: bounds of the memory beside the texts.
WORDS_AT_ONCE = 200_000
TEXTS_AT_ONCE = 64

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        x ^= x >> np.uint64(32)
        x *= _MULTIPLIER
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    if n:
        out[0] = 1
        with np.errstate(over="ignore"):
            np.multiply.accumulate(out, out=out)
    return out


def _hash_spans(raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each begin and end, from running sums of a polynomial."""
    total = np.zeros(len(raw) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(_BYTE_VALUES[_LOWER[raw]] * _powers(_BASE, len(raw)), out=total[1:])
        value = (total[end] - total[begin]) * _powers(_BASE_INVERSE, len(raw))[begin]
        return mix(value + (end - begin).astype(np.uint64) * _MULTIPLIER)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the position of its first word (plus the total)."""
    joined = pa.array(texts, pa.large_string()).fill_null("")
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    bounds = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset: joined.offset + len(joined) + 1]
    data = joined.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0]: bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(joined) + 1, np.int64)
    inside = ~_IS_SPACE[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]  # a word never runs on into the next text
    starts[first] = inside[first]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = [np.zeros(0, np.uint64)]
    for at in range(0, len(begin), WORDS_AT_ONCE):
        first, last = begin[at: at + WORDS_AT_ONCE], end[at: at + WORDS_AT_ONCE]
        hashes.append(_hash_spans(raw[first[0]: last[-1]], first - first[0], last - first[0]))
    value = np.concatenate(hashes)
    return value, np.searchsorted(begin, bounds)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as a sorted array of hashes.

    A text with fewer words has one shingle, its whole word sequence; a null
    text or one without words has none.
    """
    return [s for at in range(0, len(texts), TEXTS_AT_ONCE) for s in _sets(texts[at: at + TEXTS_AT_ONCE], width)]


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, first = word_hashes(texts)
    with np.errstate(over="ignore"):
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled = mix(rolled + words[k: k + len(rolled)])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            own = np.sort(rolled[a: b - width + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            with np.errstate(over="ignore"):
                value = np.zeros(1, np.uint64)
                for w in words[a:b]:
                    value = mix(value + w)
                out.append(mix(value + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
