"""A text corpus made ready for training, stage by stage.

Every stage gets the documents that its predecessor kept and returns those that it keeps,
with the same columns; the last one returns the encoded documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import decontamination, language, lines, pieces, simhash
from orchard.session import run_dir
from orchard.sources.sinks import write_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and longer ones that the network finds in no language.

    The labelled documents train the network. Without any, all texts with letters stay, and
    so do documents labelled with a language that it didn't learn.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    fitted = language.fit_with_noise(docs)
    if fitted is None:
        return lettered
    net, sure = fitted
    found = language.identified(lettered, net, keep=docs.columns)
    judged = F.col("row.lang").isNull() | F.col("row.lang").isin(net.languages)
    long = F.octet_length("row.text") >= language.LEAST_BYTES
    return found.where(~((F.col("lang_pred") == "und") & (F.col("score") > sure) & long & judged)).select("row.*")


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of lines that stand in an earlier document."""
    rest = lines.without_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return rest
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep exactly one row, that with the smallest id, of each group of near-duplicates.

    Rows with equal ids are told apart, and a row without an id stays only if its whole group
    has none.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    rows = write_table(numbered, f"{run_dir(spark, 'distinct')}/rows")  # so that the numbers stay the same
    texts = rows.select(F.col("number").alias("doc_id"), "row.text")
    groups = simhash.near_duplicates(texts, shingle_words=4, max_bits=4)
    groups = groups.select(F.col("doc_id").alias("number"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    first = (rows.select("number", "row.doc_id").join(groups, "number")
             .groupBy("component_id").agg(F.min(order).alias("first")).select("first.number"))
    return rows.join(first, "number", "left_semi").select("row.*")


def unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item.

    They are told apart by a hash of their text, so rows without an id are judged as well, and
    of rows with equal ids only those that repeat a passage go.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontamination.benchmark_passages(texts, benchmark).select(F.col("doc_id").alias("hash")).distinct()
    rows = docs.select(F.xxhash64("text").alias("hash"), F.struct("*").alias("row"))
    return rows.join(leaks, "hash", "left_anti").select("row.*")


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents, and decode them to show what a model will read."""
    model = pieces.model_bytes()
    return pieces.decoded(pieces.encoded(docs, model), model)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("lines", fresh_lines),
    ("near duplicates", distinct_documents),
    ("benchmark passages", unleaked),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each one's result written and read again."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{i}")
    return docs
