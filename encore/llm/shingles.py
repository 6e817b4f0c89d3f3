"""Five-word shingles of many texts at once, as numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
HASH_BITS = 48
MAX_TEXTS = 1 << 16
WINDOW = 1 << 20

_random = np.random.default_rng(20_240_607)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype="u8")
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers 0 to ``n`` of a number, in 64 bits."""
    factors = np.full(n + 1, base, "u8")
    factors[0] = 1
    return np.cumprod(factors, dtype="u8")


def word_hashes(texts: pa.Array, is_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, letter case aside, and the number of words of each text.

    Words are runs of the bytes marked in ``is_word``, by default all but ASCII white
    space.  A word's hash is the
    difference of two running sums over the bytes, shifted to the word's start.
    """
    lowered = pc.utf8_lower(texts.cast(pa.large_string()))
    _, offsets, data = lowered.buffers()
    offsets = np.frombuffer(offsets, "i8")[lowered.offset:lowered.offset + len(lowered) + 1]
    data = np.frombuffer(data, "u1")[offsets[0]:offsets[-1]] if data else np.empty(0, "u1")
    offsets = offsets - offsets[0]
    inside = is_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begins), "u8")
    at = 0
    while at < len(begins):  # windows bound the memory that long texts take
        to = max(at + 1, int(np.searchsorted(ends, begins[at] + WINDOW, side="right")))
        low, high = begins[at], ends[to - 1]
        powers = _powers(BASE, high - low)
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(BYTE_VALUES[data[low:high]] * powers[:-1], dtype="u8")])
        start = begins[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[start]) * _powers(INVERSE, high - low)[start]
        at = to
    return mixed(hashes), np.diff(np.searchsorted(begins, offsets))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and how often they occur in it, sorted by text and hash.

    The number of the text stands in the high 16 bits and the shingle's hash in the
    others.  A text of fewer than five words has one shingle; one without words has none.
    """
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"at most {MAX_TEXTS} texts at a time")
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(counts), dtype="u8"), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the text's end
    begins = (left >= WORDS) | (np.repeat(counts, counts) == left)
    padded = np.concatenate([words, np.zeros(WORDS, "u8")])
    h = np.zeros(len(words), "u8")
    for i in range(WORDS):
        h = h * BASE + np.where(left > i, padded[i:i + len(words)], np.uint64(0))
    h = (text[begins] << np.uint64(HASH_BITS)) | (mixed(h[begins]) >> np.uint64(64 - HASH_BITS))
    return np.unique(h, return_counts=True)


def text_of(packed: np.ndarray) -> np.ndarray:
    """The number of the text of each shingle."""
    return (packed >> np.uint64(HASH_BITS)).astype("i8")
