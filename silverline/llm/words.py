"""Word arrays of whole slices of documents: bytes in, numpy arrays out."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

#: Bytes whose words are hashed at once, so that the work stays in the processor's cache.
HASHED = 1 << 17
#: The odd base of the polynomial that hashes a word.
BASE = 0x9E3779B97F4A7C15 | 2
#: True for white space.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def split_all(texts: list[bytes | None], table: bytes | None = None) -> tuple[list[bytes], np.ndarray]:
    """The words between white space of all texts, and the number of words of each.

    ``table`` translates the bytes first.
    """
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text:
            own = (text.translate(table) if table else text).split()
            counts[i] = len(own)
            words += own
    return words, counts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


#: A 64-bit number for each byte, the same for A-Z and a-z.
BYTE_CODES = mix(np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64) + np.uint64(1))


@functools.lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse modulo 2^64, from the first."""
    bases = (BASE, pow(BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word between white space, ignoring the case of A-Z, and the number of words of each text.

    Works on the bytes of all texts together: a word's hash is a polynomial
    over its bytes, taken from running sums.  A null text has no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    filled = ~SPACE[data]
    cut = np.zeros(len(data) + 1, bool)  # a text's end also ends its last word
    cut[bounds] = True
    starts = np.flatnonzero(filled & (cut[:-1] | ~np.concatenate(([False], filled[:-1]))))
    ends = np.flatnonzero(filled & (cut[1:] | ~np.concatenate((filled[1:], [False])))) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, origin + HASHED, side="right")))
        length = int(ends[stop - 1] - origin)
        powers, inverses = _powers(max(HASHED, 1 << length.bit_length()))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[origin : origin + length]] * powers[:length], out=sums[1:])
        first = starts[done:stop] - origin
        hashes[done:stop] = (sums[ends[done:stop] - origin] - sums[first]) * inverses[first]
        done = stop
    return mix(hashes), np.diff(np.searchsorted(starts, bounds))
