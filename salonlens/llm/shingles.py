"""Word shingles of texts as hashed sets, and one-permutation MinHash sketches of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from salonlens.llm.words import words_of

#: Bins of a sketch, and how many of them make a band.
BINS = 128
BAND_ROWS = 4

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: For each bin, the order in which it looks for a filled bin when it is empty itself.
_SEARCH_RANK = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1).astype(np.uint8)
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(57)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Of every text, the sorted 64-bit hashes of its distinct runs of ``width`` words.

    A text with fewer words has one run, all of them; a text without words has none.
    A to Z count as lower case.
    """
    words = words_of(texts)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()), np.uint64, len(words.distinct))
    flat = hashes[words.codes]
    runs = np.zeros(max(0, len(flat) - width + 1), np.uint64)
    for i in range(width if len(runs) else 0):
        runs = runs * _MULTIPLIER + flat[i : len(flat) - width + 1 + i]
    runs = mixed(runs)
    start = 0
    for end in words.ends.tolist():
        if end - start >= width:
            yield np.unique(runs[start : end - width + 1])
        elif end > start:
            short = np.uint64(end - start)
            for h in flat[start:end]:
                short = np.uint64((int(short) * int(_MULTIPLIER) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            yield mixed(np.array([short]))
        else:
            yield np.zeros(0, np.uint64)
        start = end


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of a non-empty sorted set; empty bins borrow.

    The leading bits of a hash are its bin, so one permutation serves all bins.  An empty
    bin takes the value of the first filled bin in its own random order, which makes two
    sketches agree in each bin with the probability of the sets' similarity.
    """
    first = np.searchsorted(hashes, _BIN_STARTS)
    value = hashes[np.minimum(first, len(hashes) - 1)]
    filled = (first < len(hashes)) & (value >> np.uint64(57) == np.arange(BINS, dtype=np.uint64))
    if not filled.all():
        full = np.flatnonzero(filled)
        empty = np.flatnonzero(~filled)
        value[empty] = value[full[np.argmin(_SEARCH_RANK[np.ix_(empty, full)], axis=1)]]
    return value


def band_keys(values: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One key for each band of ``rows`` bins, as signed 64-bit numbers; bands never share keys by design."""
    keys = np.arange(len(values) // rows, dtype=np.uint64)
    for i in range(rows):
        keys = mixed(keys * _MULTIPLIER + values[i::rows][: len(keys)])
    return keys.view(np.int64)


def similarity(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both, len(left) + len(right) - both
