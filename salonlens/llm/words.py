"""Words of whole texts as arrays, for operators that work on Arrow batches.

A word is a run of characters other than ASCII white space.  The distinct words of a
slice are listed once and the running text is kept as numbers into that list, so costly
work per word is done once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, in bytes; a longer single text is a slice of its own.
SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """``codes[ends[i - 1]:ends[i]]`` are the words of text i, as places in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    ends: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most so many bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    before = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        done = before[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(before, done + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """The words of every text, A to Z in lower case if asked; a null text has none."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(full, dtype=np.int64)
    last = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = np.where(last > 0, ends[np.maximum(last, 1) - 1], 0) if len(ends) else np.zeros(len(texts), np.int64)
    coded = flat.filter(pa.array(full)).dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), ends)


def listed(words: pa.Array) -> list[str]:
    """Strings without nulls as a list, by way of numpy, many times faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
