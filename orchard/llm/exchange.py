"""Find hashes that several documents share, without a row for every hash.

Documents send their hashes in lists, dealt to buckets by value. A bucket sorts what it
got, judges each value, and answers every document with one bit per hash. As a document
can compute its hashes again in the same order, the answer needs no positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from orchard.llm.hashing import mixed, slices

#: Judges the values of a bucket: gets the values, in ascending order, where each new one
#: begins, and the doc_id of each entry; returns a boolean for each entry.
Judge = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

SENT = "bucket int, ids array<long>, versions array<long>, counts array<int>, hashes binary"
ANSWERS = "receiver int, bucket int, ids array<long>, versions array<long>, counts array<int>, bits binary"

#: A document's answer: the buckets that have marks for it, and a bit for each of its hashes there.
MARKS = "struct<buckets: array<int>, bits: binary>"


def bucket_count(docs: DataFrame) -> int:
    """As many buckets as the session has shuffle partitions, which is to be set by data size."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, by its upper half; the lower half tells values apart within it."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def sent_lists(ids: np.ndarray, versions: np.ndarray, owners: np.ndarray, hashes: np.ndarray,
               buckets: int, width: int) -> pa.RecordBatch:
    """Hashes of several documents as one row per bucket, of each hash the lowest ``width`` bytes.

    ``owners`` are ascending row numbers of ``ids`` and ``versions``, one per hash.
    """
    bucket = dealt(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    bucket, owners = bucket[order], owners[order]
    data = hashes[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    heads = np.flatnonzero(np.diff(bucket * (len(ids) + 1) + owners, prepend=-1))
    rows = np.flatnonzero(np.diff(bucket, prepend=-1))
    cuts = pa.array(np.append(np.searchsorted(heads, rows), len(heads)).astype(np.int32))
    who = owners[heads]
    lists = [pa.ListArray.from_arrays(cuts, pa.array(v)) for v in (
        ids[who], versions[who], np.diff(np.append(heads, len(owners))).astype(np.int32))]
    ends = np.append(rows, len(owners)) * width
    binary = pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([pa.array(bucket[rows].astype(np.int32)), *lists, binary],
                                      ["bucket", "ids", "versions", "counts", "hashes"])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def answered(sent: DataFrame, judge: Judge, width: int, receivers: int) -> DataFrame:
    """One row per document with its ``marks``. Documents for which no bit is set get no row.

    A bucket sends its answers in one row for each of ``receivers`` groups of documents.
    """
    column = lambda table, name: np.concatenate([c.flatten().to_numpy() for c in table[name].chunks])

    def answer(table: pa.Table) -> pa.Table:
        ids, versions, counts = (column(table, name) for name in ("ids", "versions", "counts"))
        data = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint8).reshape(-1, width)
        values = np.zeros((len(data), 8 if width > 4 else 4), np.uint8)
        values[:, :width] = data
        values = values.view("<u8" if width > 4 else "<u4").ravel()
        order = np.argsort(values)
        values = values[order]
        heads = np.flatnonzero(np.concatenate([[True], values[1:] >> 1 != values[:-1] >> 1]))
        marked = np.empty(len(values), bool)
        marked[order] = judge(values, heads, np.repeat(ids, counts)[order])
        starts = np.cumsum(counts) - counts
        found = np.flatnonzero(np.logical_or.reduceat(marked, starts))
        receiver = (mixed(ids[found].view(np.uint64)) % np.uint64(receivers)).astype(np.int32)
        order = np.argsort(receiver, kind="stable")
        found, receiver = found[order], receiver[order]
        heads = np.flatnonzero(np.diff(receiver, prepend=-1))
        cut = lambda values: [part.tolist() for part in np.split(values[found], heads[1:])]
        bits = np.split(marked[ranges(starts[found], counts[found])], np.cumsum(counts[found])[heads[1:] - 1])
        return pa.table({
            "receiver": receiver[heads], "bucket": np.full(len(heads), table["bucket"][0].as_py(), np.int32),
            "ids": pa.array(cut(ids) if len(heads) else [], pa.list_(pa.int64())),
            "versions": pa.array(cut(versions) if len(heads) else [], pa.list_(pa.int64())),
            "counts": pa.array(cut(counts) if len(heads) else [], pa.list_(pa.int32())),
            "bits": pa.array([np.packbits(b).tobytes() for b in bits] if len(heads) else [], pa.binary())})

    def receive(table: pa.Table) -> pa.Table:
        ids, versions, counts = (column(table, name) for name in ("ids", "versions", "counts"))
        lengths = [pa.compute.list_value_length(table["ids"]).to_numpy(), [sum(c) for c in table["counts"].to_pylist()]]
        bucket = np.repeat(table["bucket"].to_numpy(), lengths[0])
        marked = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n)
                                 for b, n in zip(table["bits"].to_pylist(), lengths[1])])
        starts = np.cumsum(counts) - counts
        order = np.lexsort((bucket, versions, ids))
        new = lambda *keys: np.any([np.diff(k[order], prepend=k[order[0]] - 1) != 0 for k in keys], axis=0)
        order = order[new(ids, versions, bucket)]  # repeated rows of a document got equal answers
        heads = np.flatnonzero(new(ids, versions))
        marked = marked[ranges(starts[order], counts[order])]
        cuts = np.cumsum(counts[order])[heads[1:] - 1]
        marks = [{"buckets": own, "bits": np.packbits(b).tobytes()}
                 for own, b in zip(np.split(bucket[order], heads[1:]), np.split(marked, cuts))]
        return pa.table({"doc_id": ids[order][heads], "version": versions[order][heads], "marks": pa.array(
            marks, pa.struct([("buckets", pa.list_(pa.int32())), ("bits", pa.binary())]))})

    answers = sent.groupBy("bucket").applyInArrow(answer, ANSWERS)
    return answers.groupBy("receiver").applyInArrow(receive, f"doc_id long, version long, marks {MARKS}")


def marked_hashes(hashes: np.ndarray, marks: dict | None, buckets: int) -> np.ndarray:
    """A document's answer, in the order of its hashes."""
    out = np.zeros(len(hashes), bool)
    if marks:
        bucket = dealt(hashes, buckets)
        known = np.zeros(buckets, bool)
        known[marks["buckets"]] = True
        own = np.flatnonzero(known[bucket])
        own = own[np.argsort(bucket[own], kind="stable")]
        out[own] = np.unpackbits(np.frombuffer(marks["bits"], np.uint8), count=len(own))
    return out


def several(values: np.ndarray, heads: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Values that occur more than once, or of which a sender knows that (their lowest bit is set)."""
    times = np.diff(np.append(heads, len(values)))
    return np.repeat((times > 1) | (np.bitwise_or.reduceat(values, heads) & 1 == 1), times)


def in_earlier(values: np.ndarray, heads: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Entries whose value also occurs in a document with a smaller doc_id."""
    times = np.diff(np.append(heads, len(values)))
    return ids > np.repeat(np.minimum.reduceat(ids, heads), times)


def anchored(values: np.ndarray, heads: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Values of several documents, of which one has it as an anchor (its lowest bit is set)."""
    times = np.diff(np.append(heads, len(values)))
    several = np.minimum.reduceat(ids, heads) != np.maximum.reduceat(ids, heads)
    return np.repeat(several & (np.bitwise_or.reduceat(values, heads) & 1 == 1), times)


#: The hashes of some texts: for each hash its text's number (ascending), and the hash.
Hasher = Callable[[pa.Array, list], tuple[np.ndarray, np.ndarray]]


def send(docs: DataFrame, hasher: Hasher, width: int, buckets: int) -> DataFrame:
    """The hashes of ``docs`` (``doc_id``, ``version``, ``text``, ``marks``), as lists by bucket."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2):
                owners, hashes = hasher(part.column(2), part.column(3).to_pylist())
                if len(hashes):
                    yield sent_lists(part.column(0).to_numpy(), part.column(1).to_numpy(), owners, hashes,
                                     buckets, width)

    return docs.select("doc_id", "version", "text", "marks").mapInArrow(lists, SENT)
