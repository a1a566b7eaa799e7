"""Documents packed into training sequences of a fixed length, by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (a piece of n tokens
costs n * n, as its tokens only attend to each other). Pieces are placed from the longest
to the shortest, each in the sequence that it fits most tightly under all three.

Tasks pack their own documents, so that texts aren't shuffled. Only sequences that are
still open at a task's end are handed on, and packed anew with those of other tasks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.hashing import slices
from orchard.session import run_dir
from orchard.sources.sinks import write_table

#: Pieces that are packed together.
POOL = 8192
#: A sequence counts as open while more than this share of its tokens is free.
OPEN_SHARE = 1 / 64

#: How byte-level BPE splits a text before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Limits(NamedTuple):
    """What a sequence can hold."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048


@lru_cache(maxsize=2)
def encoder(content: bytes) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE tokenizer file.

    The file writes every byte as a printable character. Names of special tokens are ordinary
    text in a document.
    """
    file = json.loads(content)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    signs = dict(zip(map(chr, printable), printable)) | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in file["added_tokens"]}
    ranks = {bytes(map(signs.__getitem__, token)): i
             for token, i in file["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("documents", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})


def tokenizer_bytes(path: str | None = None) -> bytes:
    """A tokenizer file's content; by default of the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def best_fit(lengths: np.ndarray, limits: Limits, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, counted from 0, and its place there.

    Capacities are weighted by how much of them all pieces need together. By the rule
    ``norm`` a piece goes where the weighted norm of what stays free is smallest, and by
    ``dot`` where the free space has the smallest weighted dot product with what the piece needs.
    Equal sequences are taken in the order in which they were opened.
    """
    full = np.array(limits, float)
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2], 1).astype(float)
    if len(needs) and (needs.max(0) > full).any():
        raise ValueError("a piece exceeds what a sequence can hold")
    shares = needs / full
    weights = shares.sum(0) / max(shares.sum(), 1e-300)
    free = np.empty((len(lengths), 3))
    owner, place = np.empty((2, len(lengths)), np.int64)
    least = needs.min(0, initial=np.inf)
    used, usable = 0, np.zeros(0, np.int64)
    for turn, i in enumerate(np.argsort(-lengths, kind="stable").tolist()):
        if turn % 64 == 0:
            usable = usable[(free[usable] >= least).all(1)]
        fitting = usable[(free[usable] >= needs[i]).all(1)]
        if len(fitting):
            if rule == "norm":
                score = ((free[fitting] - needs[i]) / full) ** 2 @ weights
            else:
                score = free[fitting] / full @ (weights * shares[i])
            to = fitting[score.argmin()]
        else:
            to = used
            free[to] = full
            usable = np.append(usable, to)
            used += 1
        owner[i], place[i] = to, full[0] - free[to, 0]
        free[to] -= needs[i]
    return owner, place


#: A piece: its document, number there, first token, ids, sequence, and place in it.
_PIECE = "doc_id long, piece int, start long, ids array<int>, sequence_id long, offset long"


def _rows(pieces: list[tuple], sequences: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    ends = np.cumsum([0] + [len(p[3]) // 4 for p in pieces]).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(p[3] for p in pieces), "<i4")))
    return pa.RecordBatch.from_arrays(
        [pa.array([p[0] for p in pieces], pa.int64()), pa.array([p[1] for p in pieces], pa.int32()),
         pa.array([p[2] for p in pieces], pa.int64()), ids, pa.array(sequences), pa.array(places)],
        ["doc_id", "piece", "start", "ids", "sequence_id", "offset"])


def _cut(doc_id: int | None, ids: bytes, length: int) -> Iterator[tuple]:
    """Pieces of ``length`` tokens; the first one takes what is left over."""
    size = len(ids) // 4
    ends = range((size - 1) % length + 1, size + 1, length)
    for i, end in enumerate(ends):
        start = max(0, end - length)
        yield doc_id, i, start, ids[4 * start:4 * end]


def packed(docs: DataFrame, tokenizer: bytes, limits: Limits = Limits(), end_id: int = 0,
           rule: str = "norm", pool: int = POOL) -> DataFrame:
    """All documents in as few sequences as vector best-fit finds, one row per piece.

    Reads ``doc_id`` and ``text``. A document is the ids that the tokenizer gives for its whole
    text, and then ``end_id``; a null text counts as empty. Documents that no sequence can hold
    are cut into the longest pieces that fit, of which the first may be shorter.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``ids``,
    ``sequence_id`` (any numbers) and ``offset`` (the piece's place in the sequence; there are no
    gaps). Repeated rows and rows without an id are packed like all others, and an empty
    table gives no rows. ``pool`` pieces are packed together, which bounds a task's memory.
    """
    longest = min(limits.tokens, isqrt(limits.attention))
    lengths = lambda pieces: np.array([len(p[3]) // 4 for p in pieces], np.int64)

    def is_open(owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.bincount(owner, sizes)[owner] < limits.tokens * (1 - OPEN_SHARE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_ordinary
        waiting: list[tuple] = []
        number = TaskContext.get().partitionId() << 36

        def settled(last: bool) -> Iterator[pa.RecordBatch]:
            """Hand out full sequences; the pieces of others wait, or go with the last ones."""
            nonlocal waiting, number
            sizes = lengths(waiting)
            owner, place = best_fit(sizes, limits, rule)
            unfilled = is_open(owner, sizes)
            if not last and unfilled.mean() > 0.5:
                unfilled[:] = False  # hardly anything fits together
            for flag in (False, True) if last else (False,):
                rows = np.flatnonzero(unfilled == flag)
                if len(rows):
                    batch = _rows([waiting[i] for i in rows], number + owner[rows], place[rows])
                    yield batch.append_column("open", pa.array(np.full(len(rows), flag)))
            number += len(waiting)
            waiting = [waiting[i] for i in np.flatnonzero(unfilled)]

        for batch in batches:
            for part in slices(batch, 1):
                texts = part.column(1).cast(pa.string()).to_pylist()
                for doc_id, text in zip(part.column(0).to_pylist(), texts):
                    ids = np.array([*encode(text or ""), end_id], "<u4").tobytes()
                    for piece in _cut(doc_id, ids, longest):
                        waiting.append(piece)
                        if len(waiting) >= pool:
                            yield from settled(last=False)
        if waiting:
            yield from settled(last=True)

    def repack(table: pa.Table) -> pa.Table:
        """Pack a group of open sequences anew, and leave them if that saves none."""
        sizes = pa.compute.list_value_length(table["ids"]).to_numpy().astype(np.int64)
        owner, place = best_fit(sizes, limits, rule)
        old = np.unique(table["sequence_id"].to_numpy())
        if owner.max() + 1 < len(old):
            table = table.set_column(4, "sequence_id", pa.array(old[owner])).set_column(5, "offset", pa.array(place))
        return table

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    first = write_table(texts.mapInArrow(pack, f"{_PIECE}, open boolean"), f"{run_dir(docs.sparkSession, 'packing')}/tasks")
    left = first.where("open").drop("open")
    groups = -(-left.count() // pool)
    if groups:
        left = left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).applyInArrow(repack, _PIECE)
    return first.where("not open").drop("open").unionByName(left)
