"""Benchmark passages in documents, found by spaced seeds.

A seed is the hash of some of the words in a short window; a mask says which. Since every
mask ignores other positions, a passage is found although some of its words were
replaced. Around a hit, document and benchmark are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.hashing import mixed, slices, split_words, xxh64

#: Words that a mask spans, and the positions that each mask reads. However the replaced words
#: of a passage lie, one of the masks misses them all somewhere, if 13 words and 80% are equal.
SPAN = 9
MASKS = ((0, 1, 3, 6, 7, 8), (1, 2, 4, 5, 6, 8), (0, 1, 2, 3, 4, 6), (3, 4, 5, 6, 7, 8))

#: Letters in lower case, digits and all non-ASCII bytes form words; the rest separates them.
WORD_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
                       for c in range(256)], np.uint8)

#: Bits of the table that tells most seeds of a document apart from those of the benchmark.
_TABLE_BITS = 22

#: Pairs of words that are looked at together.
_HITS = 1 << 21


@dataclass
class Seeds:
    """Benchmark items as word hashes, one after another, and their seeds in ascending order."""

    items: np.ndarray
    first: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    table: np.ndarray


def seed_hashes(words: np.ndarray, starts: np.ndarray, mask: int) -> np.ndarray:
    """The seed of one mask for the windows that begin at ``starts``."""
    with np.errstate(over="ignore"):
        value = np.full(len(starts), mask + 1, np.uint64)
        for i in MASKS[mask]:
            value = value * np.uint64(0x9E3779B97F4A7C15) + words[starts + i]
    return mixed(value)


def benchmark_seeds(items: np.ndarray, texts: pa.Array) -> Seeds:
    """Index benchmark items by their seeds."""
    found = split_words(texts, WORD_BYTES)
    words = xxh64(found.text, found.starts, found.ends)
    starts = found.runs(SPAN)
    seeds = np.concatenate([seed_hashes(words, starts, m) for m in range(len(MASKS))])
    order = np.argsort(seeds, kind="stable")
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[seeds >> np.uint64(64 - _TABLE_BITS)] = True
    return Seeds(items, found.first, words, seeds[order], np.tile(starts, len(MASKS))[order], table)


def overlap(document: np.ndarray, item: np.ndarray, allowed: float) -> tuple[int, int, int]:
    """The longest passage of two aligned word lists: its start, length and number of equal words.

    Its share of unequal words is ``allowed`` at most, and it begins and ends with an equal
    word. No other such stretch has more equal words.
    """
    equal = document == item
    sums = np.concatenate([[0.0], np.cumsum(np.where(equal, allowed, allowed - 1))])
    highest = np.maximum.accumulate(sums[::-1])  # from each place to the end, the last place first
    ends = len(equal) - np.searchsorted(highest, sums - 1e-9 * len(sums))
    start = int(np.argmax(ends - np.arange(len(sums))))
    same = start + np.flatnonzero(equal[start:ends[start]])
    return (int(same[0]), int(same[-1] - same[0] + 1), len(same)) if len(same) else (0, 0, 0)


def alignments(words: np.ndarray, starts: np.ndarray, first: np.ndarray, index: Seeds) -> np.ndarray:
    """How texts may lie on benchmark items, by equal seeds: rows of text, item and the item's first word.

    ``first`` holds the number of each text's first word. The last column is relative to it, and
    negative if the item begins before the text.
    """
    span = len(words) + len(index.words)
    keys = np.zeros(0, np.int64)
    for mask in range(len(MASKS)):
        seeds = seed_hashes(words, starts, mask)
        maybe = np.flatnonzero(index.table[seeds >> np.uint64(64 - _TABLE_BITS)])
        low, high = (np.searchsorted(index.seeds, seeds[maybe], side) for side in ("left", "right"))
        ends = np.cumsum(high - low)
        cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, _HITS))
        for part in np.split(np.arange(len(maybe)), cuts[1:]):  # repetitive texts have very many hits
            times = high[part] - low[part]
            which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - low[part], times)
            here, there = np.repeat(starts[maybe[part]], times), index.places[which]
            text = np.searchsorted(first, here, "right") - 1
            item = np.searchsorted(index.first, there, "right") - 1
            place = here - first[text] - there + index.first[item] + len(index.words)
            keys = np.union1d(keys, (text * len(index.first) + item) * span + place)
    pair, place = np.divmod(keys, span)
    return np.stack([*np.divmod(pair, len(index.first)), place - len(index.words)], axis=1)


def passages(texts: pa.Array, index: Seeds, least_words: int, allowed: float) -> list[tuple[int, ...]]:
    """Benchmark passages: text number, item, first word, number of words, equal words."""
    found = split_words(texts, WORD_BYTES)
    words = xxh64(found.text, found.starts, found.ends)
    aligned = alignments(words, found.runs(SPAN), found.first, index)
    out = []
    for rows in np.split(aligned, np.flatnonzero(np.diff(aligned[:, :2], axis=0).any(axis=1)) + 1):
        if len(rows):
            t, i = rows[0, :2].tolist()
            document = words[found.first[t]:found.first[t + 1]]
            benchmark = index.words[index.first[i]:index.first[i + 1]]
            out += [(t, i, *passage)
                    for passage in separate_passages(document, benchmark, rows[:, 2], least_words, allowed)]
    return out


def equal_words(document: np.ndarray, item: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many words of an item are equal in the document, for each place where it may begin."""
    counts = [np.zeros(0, np.int64)]
    for part in np.split(places, range(_HITS // len(item) + 1, len(places), _HITS // len(item) + 1)):
        at = part[:, None] + np.arange(len(item))
        inside = (at >= 0) & (at < len(document))
        counts.append((inside & (document[np.where(inside, at, 0)] == item)).sum(axis=1))
    return np.concatenate(counts)


def separate_passages(document: np.ndarray, item: np.ndarray, places: np.ndarray, least_words: int,
                      allowed: float) -> list[tuple[int, int, int]]:
    """Passages of an item that share no word of the document: first word, words, equal words.

    ``places`` says where in the document the item may begin. The passage with the most equal
    words comes first, then the best one among the remaining words, and so on. A range is
    searched only when no other may give more equal words, and only once all of its words remain,
    so that a text of few different words takes little time.
    """
    most = equal_words(document, item, places)
    # Equal words at most, whether still to be searched, first word, words, place, and the range that it is in.
    waiting: list[tuple[int, ...]] = []
    for count, place in zip(most.tolist(), places.tolist()):
        low, high = max(0, place), min(len(document), place + len(item))
        if count >= least_words:
            waiting.append((-count, True, low, high - low, place, low, high))
    heapify(waiting)
    taken = np.zeros(len(document) if waiting else 0, bool)
    out = []
    while waiting:
        equal, unsearched, at, length, place, low, high = heappop(waiting)
        free = not taken[at:at + length].any()
        if free and unsearched:
            first, words, same = overlap(document[low:high], item[low - place:high - place], allowed)
            if same >= least_words:
                heappush(waiting, (-same, False, low + first, words, place, low, high))
            continue
        if free:
            taken[at:at + length] = True
            out.append((at, length, -equal))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken[low:high], [True]])))
        for start, end in (low + edges.reshape(-1, 2)).tolist():
            if end - start >= least_words:
                heappush(waiting, (max(equal, start - end), True, start, end - start, place, start, end))
    return out


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, similarity: float = 0.8,
                       block_items: int = 20_000) -> DataFrame:
    """Where documents repeat passages of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Case and punctuation don't count. A passage is reported if it has
    ``least_words`` words in common with the item, in place, and if these are at least
    the share ``similarity`` of its words. With lower values than the defaults, passages whose
    replaced words lie close together everywhere can be missed. Returns ``doc_id``, ``item_id``,
    ``first_word``, ``words`` and ``equal_words``, one row for each passage; those of one item share
    no word of a document. Null and short texts on either side give no row, and neither does an
    empty table.

    The benchmark is sent to the tasks in blocks of about ``block_items`` items, whatever its
    size; each block reads the documents once and shuffles nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    items = items.where("item_id is not null and text is not null")
    blocks = -(-items.count() // block_items) or 1
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = benchmark_seeds(rows.column(0).to_numpy(), pa.array(rows.column(1).to_pylist(), pa.binary()))
        found.append(_search(docs, index, least_words, 1 - similarity))
    return reduce(DataFrame.unionByName, found)


def _search(docs: DataFrame, index: Seeds, least_words: int, allowed: float) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in batches:
            for part in slices(batch, 1):
                rows = np.array(passages(part.column(1), index, least_words, allowed), np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows[:, 0])), pa.array(index.items[rows[:, 1]]),
                     *(pa.array(rows[:, i]) for i in (2, 3, 4))],
                    ["doc_id", "item_id", "first_word", "words", "equal_words"])

    return docs.mapInArrow(search, "doc_id long, item_id long, first_word long, words long, equal_words long")
