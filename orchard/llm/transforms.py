"""Burrows-Wheeler transforms of shards, merged to find what repeats among all of them.

The symbols are phrases of text, as hashes, so a transform is far smaller than the texts.
Every shard sorts its own suffixes once. The merged order is then refined by one symbol in
each round: suffixes that begin with the same phrases form a block, with an interval in
every shard, and a shard extends its intervals to the left by its transform alone. A
block with a single suffix repeats nothing, so it is left out of further rounds; the round
in which that happens gives the length of the prefix that the suffix shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from secrets import randbits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.exchange import (
    MARKS, SENT, Hasher, answered, bucket_count, marked_hashes, ranges, sent_lists, several)
from orchard.llm.hashing import mixed, slices
from orchard.sources.sinks import write_table

#: Bytes of text in a shard; a longer text is a shard of its own.
SHARD_BYTES = 1 << 24

#: Bytes that tell blocks apart within a bucket. Mistaken ones only give more places to look at.
_WIDTH = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def transform(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The transform of several strings of symbols.

    ``counts`` has the length of each string. Every string ends with a sign of its own, which
    sorts before all symbols and is written as 0. Suffixes are sorted by doubling the
    length that is compared.
    """
    signs = np.cumsum(counts + 1) - 1
    size = len(symbols) + len(counts)
    inner = np.ones(size, bool)
    inner[signs] = False
    text = np.zeros(size, symbols.dtype)
    text[inner] = symbols
    rank = np.empty(size, np.int64)
    rank[signs] = np.arange(len(signs))
    rank[inner] = len(signs) + np.unique(symbols, return_inverse=True)[1]
    step = 1
    while True:
        behind = np.zeros(size, np.int64)
        behind[:-step] = rank[step:] + 1
        keys = rank * (size + 1) + behind
        order = np.argsort(keys)
        fresh = np.diff(keys[order], prepend=-1) > 0
        rank[order] = np.cumsum(fresh) - 1
        if fresh.all() or step >= size:
            return text[order - 1]
        step *= 2


def extended(bwt: np.ndarray) -> np.ndarray:
    """For each suffix, where the one stands that is longer by the symbol before it."""
    out = np.empty(len(bwt), np.int64)
    out[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return out


def in_text_order(bwt: np.ndarray, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Values of suffixes, put in the order of the strings, which are read back from their ends."""
    before = extended(bwt)
    rows, at = np.arange(len(counts)), np.cumsum(counts)
    out = np.empty(counts.sum(), values.dtype)
    while len(rows):
        inner = bwt[rows] != 0
        rows, at = before[rows[inner]], at[inner] - 1
        out[at] = values[rows]
    return out


def blocks(bwt: np.ndarray, answers: list[dict], buckets: int) -> tuple[np.ndarray, ...]:
    """Key, start and size of a shard's part of each block, after as many rounds as ``answers`` has.

    Keys are equal in all shards. An answer says which blocks of a round had several suffixes.
    """
    before = extended(bwt)
    first = np.sort(bwt).astype(np.uint64)
    starts = np.flatnonzero(np.diff(first, prepend=np.uint64(0)))
    sizes = np.diff(np.append(starts, len(bwt)))
    keys = mixed(first[starts])
    for answer in answers:
        kept = marked_hashes(_flagged(keys, sizes), answer, buckets)
        keys, starts, sizes = keys[kept], starts[kept], sizes[kept]
        rows, owners = ranges(starts, sizes), np.repeat(np.arange(len(sizes)), sizes)
        inner = bwt[rows] != 0
        rows, owners = rows[inner], owners[inner]
        places = before[rows]
        order = np.argsort(places)
        places, owners, symbols = places[order], owners[order], bwt[rows][order].astype(np.uint64)
        heads = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(symbols, prepend=np.uint64(0)) != 0))
        starts, sizes = places[heads], np.diff(np.append(heads, len(places)))
        with np.errstate(over="ignore"):
            keys = mixed(keys[owners[heads]] * _STEP + symbols[heads])
    return keys, starts, sizes


def _flagged(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keys whose lowest bit says whether the shard itself has several suffixes in the block."""
    return keys & ~np.uint64(1) | (sizes > 1).astype(np.uint64)


def _shards(batches: Iterator[pa.RecordBatch], phrases: Hasher) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 2, SHARD_BYTES):
            owners, hashes = phrases(part.column(2), [])
            if len(hashes):
                counts = np.bincount(owners, minlength=part.num_rows)
                bwt = transform(np.maximum(hashes >> np.uint64(32), np.uint64(1)).astype("<u4"), counts)
                one = lambda values: pa.array([values], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([randbits(63)]), pa.array([bwt.tobytes()]),
                     *map(one, (part.column(0).to_numpy(), part.column(1).to_numpy(), counts))],
                    ["shard", "bwt", "ids", "versions", "counts"])


def repeated_runs(texts: DataFrame, phrases: Hasher, length: int, folder: str) -> DataFrame:
    """Runs of ``length`` phrases that occur more than once in all texts together.

    ``texts`` has ``doc_id``, ``version`` and ``text`` (binary), without null ids. Returns
    ``doc_id``, ``version`` and ``marks``, in which a bit for each phrase of the text says
    whether such a run begins there. Texts without a run get no row. A shard sends each block
    once in a round, however many of its suffixes are in it.
    """
    buckets = bucket_count(texts)
    shards = write_table(texts.mapInArrow(
        partial(_shards, phrases=phrases), "shard long, bwt binary, ids array<long>, versions array<long>, "
        "counts array<long>"), f"{folder}/shards")
    known = shards.select("*", F.array().cast(f"array<{MARKS}>").alias("answers"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, _, sizes = _row_blocks(row, buckets)
                if len(keys):
                    yield sent_lists(np.array([row["shard"]]), np.zeros(1, np.int64), np.zeros(len(keys), np.int64),
                                     _flagged(keys, sizes), buckets, _WIDTH)

    for turn in range(length):
        sent = known.select("shard", "bwt", "answers").mapInArrow(send, SENT)
        found = write_table(answered(sent, several, _WIDTH, buckets), f"{folder}/round-{turn}")
        known = (known.join(found.select(F.col("doc_id").alias("shard"), "marks"), "shard")
                 .withColumn("answers", F.concat("answers", F.array("marks"))).drop("marks"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, starts, sizes = _row_blocks(row | {"answers": row["answers"][:-1]}, buckets)
                kept = marked_hashes(_flagged(keys, sizes), row["answers"][-1], buckets)
                bwt, counts = np.frombuffer(row["bwt"], "<u4"), np.array(row["counts"])
                hit = np.zeros(len(bwt), bool)
                hit[ranges(starts[kept], sizes[kept])] = True
                bits = np.split(in_text_order(bwt, hit, counts), np.cumsum(counts)[:-1])
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": i, "version": v, "marks": {"buckets": [0], "bits": np.packbits(b).tobytes()}}
                     for i, v, b in zip(row["ids"], row["versions"], bits) if b.any()], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("marks", pa.struct(
        [("buckets", pa.list_(pa.int32())), ("bits", pa.binary())]))])
    return known.mapInArrow(mark, f"doc_id long, version long, marks {MARKS}").dropDuplicates(["doc_id", "version"])


def _row_blocks(row: dict, buckets: int) -> tuple[np.ndarray, ...]:
    return blocks(np.frombuffer(row["bwt"], "<u4"), row["answers"], buckets)
