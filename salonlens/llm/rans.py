"""A range asymmetric numeral system coder with a fixed frequency table.

Ids are coded in independent parts of ``LANES * STEPS`` ids.  In each part ``LANES`` coders
take turns, so neighbouring ids lie in different lanes, and all parts of a block are coded
side by side as rows of one matrix.  Every part keeps its lanes' states and the place of its
first word: a reader can begin at any of these checkpoints, and checks the part it reads.

States are 64 bits wide and move out 32 bits at a time, at most once per id.  Frequencies
add up to ``2 ** PRECISION``.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES, STEPS, PRECISION = 32, 512, 20
_LOW, _BITS, _MASK = np.uint64(1 << 31), np.uint64(PRECISION), np.uint64((1 << PRECISION) - 1)
_WORD = np.uint64(32)


class Table:
    """Frequencies per id and where each id's range begins."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.begins = np.cumsum(self.frequencies) - self.frequencies
        self.commonest = int(frequencies.argmax()) if len(frequencies) else 0
        self._ids: np.ndarray | None = None

    @property
    def ids(self) -> np.ndarray:
        """The id at every place of the whole range."""
        if self._ids is None:
            self._ids = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies.astype(np.int64))
        return self._ids


def scaled(counts: np.ndarray) -> np.ndarray:
    """Counts turned into frequencies that add up to ``2 ** PRECISION``, at least 1 for every id that occurs."""
    whole, present = 1 << PRECISION, counts > 0
    if not present.any():
        return np.zeros(len(counts), np.int64)
    if present.sum() > whole:
        raise ValueError(f"more than {whole} different ids")
    spare = whole - int(present.sum())
    shares = present + (counts * (spare / counts.sum())).astype(np.int64)
    # Rounding down leaves a few places over, or takes a few too many; the commonest ids bear the difference.
    left = whole - int(shares.sum())
    for i in np.argsort(-shares, kind="stable"):
        change = max(left, 1 - int(shares[i]))
        shares[i] += change
        left -= change
        if not left:
            break
    return shares


class Coded(NamedTuple):
    """One block: the words of all parts, and per part its states, first word and checksum."""

    words: bytes
    states: bytes
    places: list[int]
    checksums: list[int]


def _checksum(states: np.ndarray, words: np.ndarray) -> int:
    return zlib.crc32(words.tobytes(), zlib.crc32(states.tobytes()))


def encode(ids: np.ndarray, table: Table) -> Coded:
    parts = -(-len(ids) // (LANES * STEPS))
    steps = min(STEPS, -(-len(ids) // LANES))
    # The last part is filled up with the commonest id, which takes the least room.
    padded = np.full(parts * steps * LANES, table.commonest, np.int64)
    padded[: len(ids)] = ids
    padded = padded.reshape(parts, steps, LANES)
    last = -(-(len(ids) - (parts - 1) * steps * LANES) // LANES)
    state = np.full((parts, LANES), _LOW, np.uint64)
    moved = np.zeros(padded.shape, bool)
    words = np.zeros(padded.shape, np.uint32)
    for step in range(steps - 1, -1, -1):
        live = slice(None if step < last else -1)
        now, symbols = state[live], padded[live, step]
        frequency = table.frequencies[symbols]
        full = now >= frequency << (_WORD + np.uint64(31) - _BITS)
        moved[live, step], words[live, step] = full, now.astype(np.uint32)
        now = np.where(full, now >> _WORD, now)
        quotient = now // frequency
        state[live] = (quotient << _BITS) + (now - quotient * frequency) + table.begins[symbols]
    places = np.append(0, np.cumsum(moved.sum((1, 2))))
    stream = words[moved].astype("<u4")
    checksums = [_checksum(state[p].astype("<u8"), stream[places[p] : places[p + 1]]) for p in range(parts)]
    return Coded(stream.tobytes(), state.astype("<u8").tobytes(), places[:-1].tolist(), checksums)


def decode(coded: Coded, count: int, table: Table, first: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``stop`` of a block of ``count`` ids; only the parts that hold them are read."""
    stop = count if stop is None else min(stop, count)
    size = LANES * STEPS
    if first >= stop:
        return np.zeros(0, np.uint32)
    begin, end = first // size, -(-stop // size)
    stream = np.frombuffer(coded.words, "<u4")
    state = np.frombuffer(coded.states, "<u8").reshape(-1, LANES)[begin:end].copy()
    bounds = [*coded.places, len(stream)]
    for p in range(begin, end):
        if _checksum(state[p - begin], stream[bounds[p] : bounds[p + 1]]) != coded.checksums[p]:
            raise ValueError(f"part {p} of a block is damaged")
    cursor = np.array(coded.places[begin:end], np.int64)
    steps = min(STEPS, -(-(count - begin * size) // LANES))
    last = min(STEPS, -(-(count - (end - 1) * size) // LANES))
    out = np.zeros((end - begin, steps, LANES), np.uint32)
    for step in range(steps):
        live = slice(None if step < last else -1)
        now = state[live]
        place = now & _MASK
        symbols = table.ids[place.astype(np.int64)]
        out[live, step] = symbols
        now = table.frequencies[symbols] * (now >> _BITS) + place - table.begins[symbols]
        low = now < _LOW
        taken = np.cumsum(low, axis=1)
        at = (cursor[live, None] + taken - 1)[low]
        now[low] = (now[low] << _WORD) | stream[at]
        cursor[live] += taken[:, -1]
        state[live] = now
    return out.reshape(-1)[first - begin * size : stop - begin * size]
