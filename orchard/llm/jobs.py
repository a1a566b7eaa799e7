"""Corpus jobs: each reads a table of a data folder and returns an operator's result."""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (
    decontamination, language, lines, packing, pieces, pseudonyms, repeats, simhash, topk, warc, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group it is linked to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by integer inner product, for every twentieth vector id."""
    vectors = topk.quantised(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=64)
    return topk.top_k(vectors, vectors.where("id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back, repeated payloads stored once."""
    return warc.archived(_table(spark, data_dir, "pages"))


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Documents with personal data replaced by pseudonyms.

    Without a ``key``, a fresh one is drawn: documents of one run stay linked with each
    other, but not with those of another run.
    """
    return pseudonyms.pseudonymised(_table(spark, data_dir, "documents"), key or secrets.token_bytes(32))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of benchmark items in documents, some replaced words allowed."""
    return decontamination.benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of lines that stand in other documents already."""
    return lines.without_repeated_chunks(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a network trained on three quarters of them.

    ``held_out`` marks the documents that the network can't have learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, data_dir, "documents")
    found = language.identified(docs, language.fit(docs.where(~held_out)), keep=["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _digests(found: DataFrame, units: str, *more: Column) -> DataFrame:
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return found.select("doc_id", F.col("units").alias(units), removed.alias("n_removed"), *more,
                        F.lower(F.hex("kept")).alias("kept_sha256"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 13 words that an earlier one has."""
    docs = _table(spark, data_dir, "documents")
    return _digests(repeats.without_repeated_words(docs, window=13, digest=True), "n_words")


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice."""
    docs = _table(spark, data_dir, "documents")
    return _digests(repeats.without_repeated_bytes(docs, length=400, digest=True), "n_bytes",
                    F.size("removed").cast("long").alias("n_spans"))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they decode to.

    ``model`` is the path of a model file; see ``pieces.model_bytes`` for the default.
    """
    content = pieces.model_bytes(model)
    return pieces.decoded(pieces.encoded(_table(spark, data_dir, "documents"), content), content)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens.

    ``tokenizer`` is the path of a tokenizer file; see ``packing.tokenizer_bytes`` for the
    default. ``ids_crc32`` is the checksum of a piece's ids as little-endian 32-bit integers.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [piece.values.to_numpy().astype("<u4") for piece in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(list(map(len, ids)), pa.int64()),
                 pa.array([crc32(piece.tobytes()) for piece in ids], pa.int64()), *batch.columns[4:]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    found = packing.packed(_table(spark, data_dir, "documents"), packing.tokenizer_bytes(tokenizer))
    return found.mapInArrow(checked, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's whitened coordinates along the four leading principal components.

    Vectors are compared in steps of 1/256. ``deviation`` is null where it exceeds a long.
    """
    vectors = topk.quantised(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256)
    return whitening.whitened(vectors, components=4).select(
        F.col("id").alias("vec_id"), "component", "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        "whitened", "explained", "identity_error")
