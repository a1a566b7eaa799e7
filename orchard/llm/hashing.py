"""Words and hashes of whole columns of text at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are taken at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 21

# The constants of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))

#: ASCII white space becomes a space, every other byte stays.
SPACES = np.arange(256, dtype=np.uint8)
SPACES[9:14] = 32

#: The same with A-Z in lower case.
LOWER = SPACES.copy()
LOWER[65:91] += 32


@dataclass
class Words:
    """The words of several texts; those of text i are ``first[i]`` to ``first[i + 1]``.

    ``text`` holds the words of a text with one space between them.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def runs(self, size: int) -> np.ndarray:
        """The first words of all runs of ``size`` words that lie within one text."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return at[owner[:len(at)] == owner[size - 1:]] if len(at) else at


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part have about ``limit`` bytes at most."""
    offsets = text_buffer(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, and where each value begins (and the last one ends).

    Nulls have no bytes.
    """
    if column.null_count:
        column = column.fill_null(b"")
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, table: np.ndarray = SPACES) -> Words:
    """The words of a binary column: runs of bytes that ``table`` doesn't turn into spaces."""
    data, offsets = text_buffer(column)
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(data, empty, empty, np.zeros(len(offsets), np.int64))
    text = table[data]
    space = text == 32
    fresh, closing = np.ones((2, len(text)), bool)  # a word can begin, or end, at this byte
    fresh[1:], closing[:-1] = space[:-1], space[1:]
    fresh[offsets[:-1][offsets[:-1] < len(text)]] = True
    closing[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & fresh)
    ends = np.flatnonzero(~space & closing) + 1
    first = np.searchsorted(starts, offsets)
    surplus = space & fresh
    if surplus.any():
        moved = np.cumsum(surplus)
        lengths = ends - starts
        starts = starts - moved[starts]
        ends = starts + lengths
        text = text[~surplus]
    return Words(text, starts, ends, first)


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(lane: np.ndarray, state: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    return _rotated(state + lane * _P2, 31) * _P1


def xxh64(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of every span of ``text``, as the function of that name gives it."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    lanes = np.lib.stride_tricks.as_strided(padded.view(np.uint8)[:8].view("<u8"), (len(text) + 1,), (1,))
    lengths = ends - starts
    at = starts.copy()
    with np.errstate(over="ignore"):
        start = np.uint64(seed)
        state = np.full(len(starts), start + _P5)
        long = np.flatnonzero(lengths >= 32)
        if len(long):
            state[long] = _striped(lanes, at, ends, long, start)
        state += lengths.astype(np.uint64)
        active = np.flatnonzero(ends - at >= 8)
        while len(active):
            where = at[active]
            state[active] = _rotated(state[active] ^ _round(lanes[where]), 27) * _P1 + _P4
            at[active] = where + 8
            active = active[ends[active] - where >= 16]
        active = np.flatnonzero(ends - at >= 4)
        half = lanes[at[active]] & np.uint64(0xFFFFFFFF)
        state[active] = _rotated(state[active] ^ half * _P1, 23) * _P2 + _P3
        at[active] += 4
        active = np.flatnonzero(ends > at)
        while len(active):
            where = at[active]
            state[active] = _rotated(state[active] ^ padded[where] * _P5, 11) * _P1
            at[active] = where + 1
            active = active[ends[active] > where + 1]
        return mixed(state)


def _striped(lanes: np.ndarray, at: np.ndarray, ends: np.ndarray, long: np.ndarray,
             seed: np.uint64) -> np.ndarray:
    """The state after all whole stripes of 32 bytes; moves ``at`` behind them."""
    states = np.stack([np.full(len(long), s) for s in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)])
    active = np.arange(len(long))
    while len(active):
        where = at[long[active]]
        for i in range(4):
            states[i, active] = _round(lanes[where + 8 * i], states[i, active])
        at[long[active]] = where + 32
        active = active[ends[long[active]] - where >= 64]
    out = sum((_rotated(s, r) for s, r in zip(states, (1, 7, 12, 18))), np.uint64(0))
    for s in states:
        out = (out ^ _round(s)) * _P1 + _P4
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of the result can serve as a hash."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(33))) * _P2
        x = (x ^ (x >> np.uint64(29))) * _P3
        return x ^ (x >> np.uint64(32))


def run_hashes(hashes: np.ndarray, runs: np.ndarray, size: int) -> np.ndarray:
    """One hash per run: that of ``size`` consecutive hashes from each position in ``runs``."""
    with np.errstate(over="ignore"):
        out = np.zeros(len(runs), np.uint64)
        for i in range(size):
            out = out * _P1 + hashes[runs + i]
        return mixed(out)
