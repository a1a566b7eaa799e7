"""SentencePiece encoding and decoding of whole documents, giant ones in parallel.

The model merges pairs of pieces. Its result is the one path through all pieces of a
text on which it would leave every two neighbours apart, so a path's steps weigh 0 or minus
infinity. A giant text is cut into chunks. Each chunk says which pieces over its end follow
from which pieces over its start: a transfer matrix. Matrices of neighbouring chunks
combine by the max-plus product, which for these weights is the logical one; from the
products follows the piece over every cut, and then each chunk finds its own path.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

#: Stands for a space in pieces.
SPACE = "▁"
#: Characters in a chunk of a giant text.
CHUNK = 1 << 16
_CACHE_WORDS = 300_000

#: A piece over a cut: where it starts and ends, and its text. No text: the text begins here.
State = tuple[int, int, str]


class Pieces(dict):
    """A model's vocabulary. As a dict it maps words to their ids, as packed 32-bit integers."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        proto.normalizer_spec.add_dummy_prefix = False  # the callers put it
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        ids = range(self.processor.get_piece_size())
        special = lambda i: (self.processor.is_control(i) or self.processor.is_unknown(i)
                             or self.processor.is_byte(i))
        self.ids = {self.processor.id_to_piece(i): i for i in ids if not special(i)}
        self.longest = max(map(len, self.ids))
        self.bytes = [self._content(i) for i in ids]
        self.apart: dict[tuple[str, str], bool] = {}

    def _content(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        if self.processor.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.processor.is_control(i) else piece.replace(SPACE, " ").encode()

    def learn(self, words: list[str]) -> None:
        """Encode those words that aren't known yet; forget all others when there are too many."""
        new = [word for word in set(words) if word not in self]
        if len(self) + len(new) > _CACHE_WORDS:
            self.clear()
            new = list(set(words))
        for word, ids in zip(new, self.processor.encode([SPACE + word for word in new], num_threads=1)):
            self[word] = pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a text that begins a document. No piece goes on after a word's end."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if text[0] == " " or "  " in text:
            words = [unit[1:] for unit in re.findall(" +[^ ]*", " " + text)]
        self.learn(words)
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text of a document's ids. As the model does, it gives the space sign as a space."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]

    def single(self, piece: str) -> list[int]:
        """The ids of one piece; of a character outside the vocabulary, its bytes."""
        return [self.ids[piece]] if piece in self.ids else self.processor.encode(piece)

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the model leaves two neighbouring pieces as they are."""
        if (left, right) not in self.apart:
            if len(self.apart) >= _CACHE_WORDS:
                self.apart.clear()
            whole = self.single(left) + self.single(right) if left else self.single(right)
            self.apart[left, right] = self.processor.encode(left + right) == whole
        return self.apart[left, right]

    def starting(self, text: str, at: int) -> Iterator[str]:
        """The pieces that a text has at one place."""
        if text[at] not in self.ids:
            yield text[at]
        for end in range(at + 1, min(at + self.longest, len(text)) + 1):
            if text[at:end] in self.ids:
                yield text[at:end]

    def states(self, text: str, cut: int) -> list[State]:
        """The pieces over a cut: those that start before it and end at or after it."""
        if cut == 0:
            return [(0, 0, "")]
        return [(at, at + len(p), p) for at in range(max(0, cut - self.longest), cut)
                for p in self.starting(text, at) if at + len(p) >= cut]

    def reached(self, text: str, entries: list[State], cut: int) -> dict[State, tuple[int, State | None]]:
        """All pieces that follow from ``entries`` up to those over ``cut``.

        Each comes with a bit set of the entries that lead to it, and with a piece before it.
        """
        found: dict[State, tuple[int, State | None]] = {}
        ending: dict[int, list[State]] = {}
        for i, state in enumerate(entries):
            found[state] = 1 << i, None
            ending.setdefault(state[1], []).append(state)
        for at in range(min(ending), cut):
            for piece in self.starting(text, at) if at in ending else ():
                before = [s for s in ending[at] if self.stay_apart(s[2], piece)]
                if before:
                    state = at, at + len(piece), piece
                    mask = 0
                    for s in before:
                        mask |= found[s][0]
                    found[state] = mask, before[0]
                    ending.setdefault(state[1], []).append(state)
        return found

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """Which pieces over ``end`` follow from which pieces over ``start``."""
        entries, exits = self.states(text, start), self.states(text, end)
        safe = word_starts(text, start, end)
        leading = (1 << len(entries)) - 1
        if safe:  # every path has a cut at the start of a word
            leading = 0
            for state, (mask, _) in self.reached(text, entries, safe[0]).items():
                leading |= mask * (state[1] == safe[0])
            found = self.reached(text, [(safe[1], safe[1], "")], end)
            masks = [leading if s in found else 0 for s in exits]
        else:
            found = self.reached(text, entries, end)
            masks = [found[s][0] if s in found else 0 for s in exits]
        return np.array([[mask >> i & 1 for mask in masks] for i in range(len(entries))], bool)

    def path(self, text: str, entry: State, end: int, last: State | None) -> list[int]:
        """The ids from behind ``entry`` to the piece ``last``, or to a word's start at ``end``."""
        found = self.reached(text, [entry], end)
        state = last or next(s for s in found if s[1] == end)
        pieces = []
        while state != entry:
            pieces.append(state[2])
            state = found[state][1]
        return [i for piece in reversed(pieces) for i in self.single(piece)]

    def chunk_ids(self, text: str, entry: State, last: State) -> bytes:
        """The ids of a chunk, given the pieces over its start and its end."""
        safe = word_starts(text, entry[1], last[0] + 1)
        if not safe:
            return np.array(self.path(text, entry, last[0] + 1, last), "<i4").tobytes()
        head = self.path(text, entry, safe[0], None) if safe[0] > entry[1] else []
        middle = text[safe[0] + 1:safe[1]]
        tail = self.path(text, (safe[1], safe[1], ""), last[0] + 1, last)
        return b"".join([np.array(head, "<i4").tobytes(), self.encode(middle) if safe[1] > safe[0] else b"",
                         np.array(tail, "<i4").tobytes()])


def word_starts(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The first and the last place from ``start`` to before ``end`` where a word starts."""
    first = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, start, end)
    if not first:
        return None
    last = text.rfind(SPACE, start, end)
    while text[last - 1] == SPACE:
        last -= 1
        if last <= first.start():
            return first.start(), first.start()
    return first.start(), last


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def states_over_cuts(transfers: list[np.ndarray]) -> list[int]:
    """The number of the piece over every cut, from the first to the last.

    Prefix products of the matrices tell which pieces can be reached; from the end of the
    text back, one of them leads on.
    """
    reached = list(accumulate(transfers, lambda a, b: a @ b))
    at = [int(np.flatnonzero(reached[-1][0])[0])]
    for before, matrix in zip(reached[-2::-1], transfers[:0:-1]):
        at.append(int(np.flatnonzero(before[0] & matrix[:, at[-1]])[0]))
    return [0, *reversed(at)]


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content; by default of the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and ``ids``, the ids that the model gives for each whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text has null
    ids and an empty one has none. Repeated rows give repeated results. Texts of more than ``chunk`` characters are encoded by
    many tasks, with the same result. The model is a merging (BPE) one without text
    normalisation, whose pieces have spaces at their start only.
    """
    if chunk < 64:
        raise ValueError("a chunk must have at least 64 characters")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    giant = F.coalesce((F.char_length("text") > chunk) & F.col("doc_id").isNotNull(), F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [None if t is None else pieces.encode(t) for t in part.column(1).to_pylist()]
                yield _id_batch(part.column(0), ids)

    return rows.where(~giant).mapInArrow(encode, "doc_id long, ids array<int>").unionByName(
        _encoded_giants(rows.where(giant), model, chunk))


def _id_batch(doc_ids: pa.Array, ids: list[bytes | None]) -> pa.RecordBatch:
    """Packed ids as a list column."""
    ends = np.cumsum([0] + [len(i or b"") // 4 for i in ids]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(i or b"" for i in ids), "<i4")),
                                     mask=pa.array([i is None for i in ids]))
    return pa.RecordBatch.from_arrays([doc_ids, lists], ["doc_id", "ids"])


def _encoded_giants(rows: DataFrame, model: bytes, chunk: int) -> DataFrame:
    """Encode texts of several chunks: matrices, their products, and the paths of all chunks."""
    rows = rows.withColumn("version", F.xxhash64("text"))
    key = ["doc_id", "version"]
    margin = 64  # characters that a chunk sees beyond its cuts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = SPACE + batch.column(2)[row].as_py().replace(" ", SPACE)
                for number, start in enumerate(range(0, len(text), chunk)):
                    low, end = max(0, start - margin), min(start + chunk, len(text))
                    yield pa.RecordBatch.from_arrays(
                        [*(c.slice(row, 1) for c in batch.columns[:2]), pa.array([number], pa.int32()),
                         pa.array([start - low], pa.int32()), pa.array([end - low], pa.int32()),
                         pa.array([text[low:end + margin]])], [*key, "number", "start", "end", "part"])

    # A fixed number of partitions, as chunks are few bytes but much work.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (rows.dropDuplicates(key).select(*key, "text")
              .mapInArrow(cut, "doc_id long, version long, number int, start int, end int, part string")
              .repartition(tasks, *key, "number"))

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            found = [pieces.transfer(r["part"], r["start"], r["end"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(m) for m in found], pa.int32()),
                 pa.array([np.packbits(m).tobytes() for m in found], pa.binary()),
                 pa.array([m.shape[1] for m in found], pa.int32())],
                [*key, "number", "rows", "bits", "columns"])

    def combine(table: pa.Table) -> pa.Table:
        """A text has at most 2**31 characters, so its matrices are few and small."""
        table = table.sort_by("number")
        matrices = [np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["rows"] * r["columns"])
                    .reshape(r["rows"], r["columns"]).astype(bool) for r in table.to_pylist()]
        over = states_over_cuts(matrices)
        return table.select([*key, "number"]).append_column("entry", pa.array(over[:-1], pa.int32())) \
            .append_column("last", pa.array(over[1:], pa.int32()))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            ids = []
            for r in batch.to_pylist():
                entry = pieces.states(r["part"], r["start"])[r["entry"]]
                last = pieces.states(r["part"], r["end"])[r["last"]]
                ids.append(pieces.chunk_ids(r["part"], entry, last))
            found = _id_batch(batch.column(0), ids)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found.column(1)], [*key, "number", "ids"])

    matrices = chunks.mapInArrow(transfer, "doc_id long, version long, number int, rows int, bits binary, columns int")
    over = matrices.groupBy(*key).applyInArrow(
        combine, "doc_id long, version long, number int, entry int, last int")
    traced = chunks.join(over, [*key, "number"]).select(*key, "number", "start", "end", "part", "entry", "last") \
        .mapInArrow(trace, "doc_id long, version long, number int, ids array<int>")
    whole = traced.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("chunks"))
    return rows.select(*key).join(whole, key).select("doc_id", F.flatten("chunks.ids").alias("ids"))


def decoded(rows: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the text that the ids stand for.

    It equals the encoded text, but that the character U+2581, which the model uses for
    spaces, comes back as a space. Null ids give a null text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if ids is None else pieces.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
