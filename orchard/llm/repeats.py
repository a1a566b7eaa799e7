"""Removal of passages that documents share: runs of words, and byte strings.

Both work in two steps. Runs of words are found by fixed blocks, byte strings by merged
Burrows-Wheeler transforms. These anchors lead to the places that can belong to a passage
at all; only there are the full windows hashed and compared. A removed passage is always a
union of whole windows, so it is extended as far as the repeat goes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.exchange import (
    MARKS, Hasher, Judge, anchored, answered, bucket_count, in_earlier, marked_hashes, send, several)
from orchard.llm.hashing import mixed, run_hashes, slices, split_words, text_buffer, xxh64
from orchard.llm.transforms import repeated_runs
from orchard.session import run_dir
from orchard.sources.sinks import write_table


@dataclass(frozen=True)
class Passages:
    """What a kind of passage consists of: how to find anchors and windows, judge them, and cut.

    ``shared`` gets the texts, a folder and the number of buckets, and marks anchors in
    ``anchor_buckets`` buckets (None: as many as given). ``stretches``, if any, are longer than
    windows; they settle the windows within them before any window is sent. ``windows`` and
    ``cut`` get the answers about a text's anchors and stretches; ``cut`` also gets which of
    the windows are to go, and returns the number of units, the covered ones, and the rest.
    """

    anchors: Hasher
    shared: Callable[[DataFrame, str, int], DataFrame]
    anchor_buckets: int | None
    stretches: Hasher | None
    windows: Callable[[pa.Array, list[np.ndarray], list[np.ndarray]], tuple[np.ndarray, np.ndarray]]
    window_judge: Judge
    cut: Callable[[bytes, np.ndarray, np.ndarray, np.ndarray], tuple[int, np.ndarray, bytes]]


def covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` units lie in a window of ``length`` units from one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _each(texts: pa.Array, hasher: Hasher) -> Iterator[np.ndarray]:
    """The hashes of each text by itself."""
    owners, hashes = hasher(texts, [])
    yield from np.split(hashes, np.searchsorted(owners, np.arange(1, len(texts))))


def _word_anchors(texts: pa.Array, _: list, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``size`` words; the lowest bit is set for every ``size``-th, the blocks."""
    words = split_words(texts)
    runs = words.runs(size)
    hashes = run_hashes(xxh64(words.text, words.starts, words.ends), runs, size)
    owners = np.searchsorted(words.first, runs, "right") - 1
    block = (runs - words.first[owners]) % size == 0
    return owners, hashes & ~np.uint64(1) | block.astype(np.uint64)


def _blocks_met(texts: DataFrame, folder: str, buckets: int, size: int) -> DataFrame:
    """The runs of words that are a block in one text and stand anywhere in another."""
    sent = send(texts.withColumn("marks", F.lit(None).cast(MARKS)), partial(_word_anchors, size=size), 4, buckets)
    return answered(sent, anchored, 4, buckets)


def _word_windows(texts: pa.Array, shared: list[np.ndarray], _: list, size: int, window: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """The windows of each text that hold a shared run."""
    words = split_words(texts)
    hashes = xxh64(words.text, words.starts, words.ends)
    starts = [first + near_anchor(marks, window - size + 1) for first, marks in zip(words.first, shared)]
    return np.repeat(np.arange(len(starts)), [len(s) for s in starts]), run_hashes(
        hashes, np.concatenate(starts), window)


def near_anchor(marks: np.ndarray, reach: int) -> np.ndarray:
    """The places from which one of ``reach`` consecutive marks is set."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return np.flatnonzero(sums[reach:] > sums[:-reach]) if len(sums) > reach else np.zeros(0, np.int64)


def _cut_words(text: bytes, shared: np.ndarray, _: np.ndarray, gone: np.ndarray, size: int, window: int
               ) -> tuple[int, np.ndarray, bytes]:
    words = text.split()
    hit = np.zeros(len(words), bool)
    if gone.any():
        hit = covered(len(words), near_anchor(shared, window - size + 1)[gone], window)
        words = [word for word, out in zip(words, hit.tolist()) if not out]
    return len(hit), hit, b" ".join(words)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, np.uint64(factor))
        steps[0] = 1
        out.append(np.cumprod(steps))
    return tuple(out)


_BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each string of ``data`` between ``starts`` and ``ends``."""
    size = 1 << max(16, int(len(data)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def phrase_cuts(data: np.ndarray, offsets: np.ndarray, reach: int, seen: int = 8) -> np.ndarray:
    """Places at which to cut texts, that depend on nothing farther than ``reach`` bytes away.

    Every ``seen`` bytes are hashed, and of every ``reach`` consecutive hashes of a text the
    lowest, the last among equals, gives a cut. ``offsets`` says where the texts begin.
    """
    count = len(data) - seen + 1
    if count < reach:
        return np.zeros(0, np.int64)
    lanes = np.lib.stride_tricks.as_strided(np.ascontiguousarray(data)[:8].view("<u8"), (count,), (1,))
    last = np.uint64(0xFFFFFFFF)
    lowest = mixed(lanes) & ~last | (last - np.arange(count, dtype=np.uint64))
    width = 1
    while width < reach:
        step = min(width, reach - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    within = np.ones(len(lowest), bool)
    across = (offsets[1:-1, None] - np.arange(1, reach + seen - 1)).ravel()
    within[across[(across >= 0) & (across < len(within))]] = False
    places = (last - (lowest[within] & last)).astype(np.int64)
    return places[np.flatnonzero(np.diff(places, prepend=-1))]


#: Phrases in a run that leads to repeated strings.
_RUN = 3


def _phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and end of the phrases that lie within one text.

    The cuts are so close that any ``length`` bytes hold a run of ``_RUN`` whole phrases
    that depends on these bytes alone.
    """
    cuts = phrase_cuts(data, offsets, (length - 8) // (_RUN + 1))
    owners = np.searchsorted(offsets, cuts, "right") - 1
    inside = np.flatnonzero(owners[1:] == owners[:-1])
    return owners[inside], cuts[inside], cuts[inside + 1]


def _byte_anchors(texts: pa.Array, _: list, length: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffer(texts)
    owners, starts, ends = _phrases(data, offsets, length)
    return owners, xxh64(data, starts, ends)


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and end of strings that overlap so far that they hold all windows between them.

    Each begins at a cut, and ends at the first cut that is ``length`` bytes behind the next one.
    """
    cuts = phrase_cuts(data, offsets, (length - 8) // (_RUN + 1))
    owners = np.searchsorted(offsets, cuts, "right") - 1
    last = np.searchsorted(cuts, cuts[1:] + length)
    inside = np.flatnonzero(last < len(cuts))
    inside = inside[owners[last[inside]] == owners[inside]]
    return owners[inside], cuts[inside], cuts[last[inside]]


def _byte_stretches(texts: pa.Array, _: list, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each stretch twice: the lowest bit tells the two questions of ``_known_stretches`` apart."""
    data, offsets = text_buffer(texts)
    owners, starts, ends = _stretches(data, offsets, length)
    hashes = np.repeat(string_hashes(data, starts, ends) & ~np.uint64(1), 2)
    hashes[1::2] |= np.uint64(1)
    return np.repeat(owners, 2), hashes


def _known_stretches(values: np.ndarray, heads: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Does a stretch occur more than once? With the lowest bit: is it in an earlier document?"""
    times = np.diff(np.append(heads, len(values)))
    return np.where(values & 1 == 1, in_earlier(values, heads, ids), np.repeat(times > 2, times))


def _begin_in(size: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie between one of ``low`` and its ``high``, both included."""
    change = np.zeros(size + 1, np.int64)
    real = low <= high
    np.add.at(change, low[real], 1)
    np.add.at(change, high[real] + 1, -1)
    return np.cumsum(change[:-1]) > 0


def _open_windows(data: np.ndarray, marks: np.ndarray, known: np.ndarray, length: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of one text that are to be compared, which of them repeat for certain, and the settled ones.

    Windows can only repeat around a shared run of phrases. Those in a stretch that an earlier
    document has are settled: they repeat, and the earliest document sends them for all.
    """
    ends_of_text = np.array([0, len(data)])
    _, starts, ends = _phrases(data, ends_of_text, length)
    runs = np.flatnonzero(marks)
    possible = _begin_in(len(data), np.maximum(ends[runs + _RUN - 1] - length, 0),
                         np.minimum(starts[runs], len(data) - length))
    _, starts, ends = _stretches(data, ends_of_text, length)
    certain, settled = (_begin_in(len(data), starts[k], ends[k] - length) for k in (known[::2], known[1::2]))
    places = np.flatnonzero((possible | certain) & ~settled)
    return places, certain[places], np.flatnonzero(settled)


def _byte_windows(texts: pa.Array, shared: list[np.ndarray], known: list[np.ndarray], length: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows to compare; the lowest bit is set for those that repeat for certain."""
    data, offsets = text_buffer(texts)
    found = [_open_windows(data[a:b], marks, own, length) for a, b, marks, own in zip(offsets, offsets[1:], shared, known)]
    starts = np.concatenate([a + places for a, (places, _, _) in zip(offsets, found)])
    certain = np.concatenate([sure for _, sure, _ in found]).astype(np.uint64)
    return np.repeat(np.arange(len(found)), [len(places) for places, _, _ in found]), string_hashes(
        data, starts, starts + length) & ~np.uint64(1) | certain


def _cut_bytes(text: bytes, shared: np.ndarray, known: np.ndarray, gone: np.ndarray, length: int
               ) -> tuple[int, np.ndarray, bytes]:
    data = np.frombuffer(text, np.uint8)
    if not gone.any() and not known.any():
        return len(data), np.zeros(len(data), bool), text
    places, _, settled = _open_windows(data, shared, known, length)
    hit = covered(len(data), np.concatenate([places[gone], settled]), length)
    return len(data), hit, data[~hit].tobytes()


_RESULT = "doc_id: long, units: long, removed: array<struct<start: long, length: long>>, kept: binary"


def _without(docs: DataFrame, kind: Passages, digest: bool) -> DataFrame:
    """Cut the passages of one kind out of all documents.

    Texts are shuffled once, by document: the windows are sent from there, and their
    answers come back to there.
    """
    folder = run_dir(docs.sparkSession, "repeats")
    buckets = bucket_count(docs)
    key = ["doc_id", "version"]
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"),
                        F.col("text").cast("binary").alias("text"))
    named = texts.where("doc_id is not null").withColumn("marks", F.lit(None).cast(MARKS))
    joined = texts.join(write_table(kind.shared(named.drop("marks"), folder, buckets), f"{folder}/anchors"), key, "left")
    if kind.stretches:
        known = answered(send(named, kind.stretches, 8, buckets), _known_stretches, 8, buckets)
        joined = joined.join(write_table(known.withColumnRenamed("marks", "known"), f"{folder}/stretches"), key, "left")
    else:
        joined = joined.withColumn("known", F.lit(None).cast(MARKS))
    none = np.zeros(0, bool)

    def result(row_id: pa.Scalar, text: bytes | None, shared: np.ndarray, known: np.ndarray, gone: np.ndarray) -> dict:
        units, hit, kept = kind.cut(text or b"", shared, known, gone)
        edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
        return {"doc_id": row_id.as_py(), "units": units,
                "removed": [{"start": a, "length": b - a} for a, b in edges.tolist()],
                "kept": sha256(kept).digest() if digest else kept}

    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("units", pa.int64()), ("removed", spans), ("kept", pa.binary())])

    def answers(texts: pa.Array, marks: list, known: list) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """What is known of the anchors and of the stretches of each text."""
        shared = [marked_hashes(h, m, kind.anchor_buckets or buckets) for h, m in zip(_each(texts, kind.anchors), marks)]
        if not kind.stretches:
            return shared, [none] * len(shared)
        return shared, [marked_hashes(h, m, buckets) for h, m in zip(_each(texts, kind.stretches), known)]

    def windows(texts: pa.Array, marks: list) -> tuple[np.ndarray, np.ndarray]:
        """Those of the texts with a shared anchor."""
        own = [i for i, m in enumerate(marks) if m["marks"]]
        if not own:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        texts = texts.take(pa.array(own))
        owners, hashes = kind.windows(texts, *answers(texts, *([marks[i][name] for i in own] for name in ("marks", "known"))))
        return np.array(own)[owners], hashes

    sent = send(joined.withColumn("marks", F.struct("marks", "known")), windows, 8, buckets)
    found = answered(sent, kind.window_judge, 8, buckets)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                free = part.column(2).is_null()
                whole, rest = part.filter(free), part.filter(pa.compute.invert(free))
                rows = [result(i, text.as_py(), none, none, none) for i, text in zip(whole.column(0), whole.column(1))]
                if rest.num_rows:
                    row_ids, texts, *marks = rest.columns
                    shared, known = answers(texts, marks[0].to_pylist(), marks[1].to_pylist())
                    owners, hashes = kind.windows(texts, shared, known)
                    own = np.split(hashes, np.searchsorted(owners, np.arange(1, rest.num_rows)))
                    gone = [marked_hashes(h, m, buckets) for h, m in zip(own, marks[2].to_pylist())]
                    rows += [result(i, text.as_py(), *of_text)
                             for i, text, *of_text in zip(row_ids, texts, shared, known, gone)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    judged = joined.join(found.withColumnRenamed("marks", "gone"), key, "left")
    return judged.select("doc_id", "text", "marks", "known", "gone").mapInArrow(finish, _RESULT)


def without_repeated_words(docs: DataFrame, window: int = 13, digest: bool = False) -> DataFrame:
    """Documents without the words of passages that an earlier document has.

    Words end at ASCII white space and are compared as they are. A word goes if it lies in
    a run of ``window`` words that also stands in a document with a smaller doc_id. Each
    text is cut into blocks of about half a window, without overlap; every run of that
    length in other texts is looked up among them, and around the hits whole windows are
    compared.

    Reads ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``units`` (words),
    ``removed`` (runs of removed words) and ``kept``: the other words joined by spaces, or
    with ``digest`` the SHA-256 of that, which spares storing the texts. A null text counts
    as empty. Repeated rows of a document don't remove each other's words. A row without a
    doc_id takes no part and comes back whole.
    """
    size = (window + 1) // 2
    return _without(docs, Passages(
        partial(_word_anchors, size=size), partial(_blocks_met, size=size), None, None,
        partial(_word_windows, size=size, window=window), in_earlier, partial(_cut_words, size=size, window=window)), digest)


def without_repeated_bytes(docs: DataFrame, length: int = 400, digest: bool = False) -> DataFrame:
    """Documents without the bytes of strings that occur more than once.

    A byte goes if it lies in a string of ``length`` bytes (UTF-8, 40 at least) that also begins
    anywhere else, in the same document or another; overlaps count. Returns columns as
    ``without_repeated_words`` does, with bytes as units. Repeated rows of a document count
    as occurrences. Texts are parsed into phrases, and the Burrows-Wheeler transforms of all
    shards are merged to find runs of phrases that repeat; there the bytes are compared.
    Longer stretches that an earlier document has are found by their hashes alone.
    """
    if length < 40:
        raise ValueError("strings of fewer than 40 bytes have no anchor")
    phrases = partial(_byte_anchors, length=length)
    return _without(docs, Passages(
        phrases, lambda texts, folder, _: repeated_runs(texts, phrases, _RUN, folder), 1,
        partial(_byte_stretches, length=length), partial(_byte_windows, length=length), several,
        partial(_cut_bytes, length=length)), digest)
