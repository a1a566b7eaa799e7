"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Its blocks are cut so that two fingerprints within the bit
limit always agree in a fixed number of whole blocks; candidates therefore meet under the
value of those blocks, and the Hamming distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.llm.hashing import LOWER, slices, split_words, xxh64
from orchard.session import run_dir
from orchard.sources.sinks import write_table

#: Shingles whose bits are counted at once, so that a long text needs little memory.
_STEP = 1 << 16


def simhashes(texts: pa.Array, shingle_words: int = 4, seed: int = 42) -> np.ndarray:
    """The fingerprints of a binary column of UTF-8 texts, as unsigned integers.

    A-Z are lower-cased and words end at ASCII white space. Every run of
    ``shingle_words`` words, repeats included, is hashed with XXH64; a text with fewer
    words is one shingle. A bit is set if it is set in over half of the hashes. A null
    text and a text without words have fingerprint 0.
    """
    words = split_words(texts, LOWER)
    sizes = np.diff(words.first)
    counts = np.where(sizes > 0, np.maximum(1, sizes - shingle_words + 1), 0)
    owners = np.repeat(np.arange(len(sizes)), counts)
    begins = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts) + words.first[owners]
    lasts = np.minimum(begins + shingle_words, words.first[owners + 1]) - 1
    set_bits = np.zeros((len(sizes), 64), np.int64)
    for at in range(0, len(owners), _STEP):
        cut = slice(at, at + _STEP)
        hashes = xxh64(words.text, words.starts[begins[cut]], words.ends[lasts[cut]], seed)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = owners[cut]
        heads = np.flatnonzero(np.diff(own, prepend=-1))
        set_bits[own[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    majority = np.packbits(2 * set_bits > counts[:, None], axis=1, bitorder="little")
    return majority.view("<u8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                values = simhashes(part.column(1), shingle_words, seed).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values)],
                                                 ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def block_masks(max_bits: int, shared: int = 3) -> list[int]:
    """Masks of which at least one hides every difference of up to ``max_bits`` bits.

    64 bits are cut into ``max_bits + shared`` blocks. The differing bits touch at most
    ``max_bits`` blocks, so ``shared`` whole blocks are equal.
    """
    cuts = [64 * i // (max_bits + shared) for i in range(max_bits + shared + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, shared)]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join whatever chains of close values join, at most one per value.

    Each value is compared with those not reached yet, so a dense group costs little
    more than one pass and never lists all of its pairs.
    """
    links, rest = [], values
    while len(rest) > 1:
        open_values, rest = [rest[0]], rest[1:]
        while open_values and len(rest):
            value = open_values.pop()
            near = np.bitwise_count(rest ^ value) <= max_bits
            if near.any():
                found = rest[near]
                links.extend((value, other) for other in found)
                open_values.extend(found)
                rest = rest[~near]
    return links


def close_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits.

    ``distinct`` holds each ``fingerprint`` once. Fingerprints that share the blocks of
    a mask are sorted next to each other and compared there; the links returned are a
    spanning set with the same connected components as all close pairs.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_bits)]
    keyed = distinct.select(
        F.explode(F.array(*[F.struct(F.lit(i).cast("int").alias("mask"),
                                     F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                            for i, m in enumerate(masks)])).alias("key"), "fingerprint")
    keyed = keyed.select("key.mask", "key.shared", "fingerprint")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the group that the next batch may go on with
        key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, shared, value = (c.to_numpy() for c in batch.columns)
            value = value.view(np.uint64)
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])) + 1
            bounds = np.concatenate([[0], cuts, [len(value)]])
            links = []
            if key is not None and key != (mask[0], shared[0]):
                links += spanning_links(np.concatenate(held), max_bits)
                held = []
            if len(bounds) > 2:
                links += spanning_links(np.concatenate([*held, value[:bounds[1]]]), max_bits)
                held = []
                for i in np.flatnonzero(np.diff(bounds[1:-1]) > 1) + 1:
                    links += spanning_links(value[bounds[i]:bounds[i + 1]], max_bits)
            held.append(value[bounds[-2]:])
            key = (mask[-1], shared[-1])
            yield _link_batch(links)
        if held:
            yield _link_batch(spanning_links(np.concatenate(held), max_bits))

    return (keyed.repartition("mask", "shared").sortWithinPartitions("mask", "shared")
            .mapInArrow(linked, "a long, b long").distinct())


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by chains of close pairs.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per input
    row: ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the
    smallest doc_id in the group, the row's own included. Null and wordless texts have
    fingerprint zero and are linked like any other. An empty table gives an empty result.
    Equal fingerprints are compared once, however many documents share them.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    marked = write_table(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = write_table(close_fingerprints(first.select("fingerprint"), max_bits), f"{folder}/links")
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    labelled = first.join(roots, "fingerprint")
    lowest = labelled.groupBy("root").agg(F.min("first_id").alias("lowest"))
    linked = labelled.join(lowest, "root").select("fingerprint", "lowest")
    groups = (first.join(linked, "fingerprint", "left")
              .select("fingerprint", F.coalesce("lowest", "first_id").alias("component_id")))
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
