"""Removal of repeated passages of lines, with DataFrame functions only.

Each text is cut into chunks of lines. Where a chunk begins depends only on the hashes of
the four lines around the cut, so a passage that was copied into another document is cut
at the same places there, whatever stands before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import run_dir
from orchard.sources.sinks import write_table

#: Stands before a line that begins a chunk; where the text itself has it, it is doubled.
_MARK = "\x01"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Let ``use`` refer to a value many times that is computed once."""
    return F.transform(F.array(value), use)[0]


def line_chunks(text: Column) -> Column:
    """The chunks of a text, which joined by line breaks give the text again.

    A hash rolls over every two neighbouring line hashes, and a chunk begins where it is
    lower than at both neighbours. So chunks have two lines or more, three on average, but
    for a text of one line.
    """
    def marked(lines: Column, rolled: Column) -> Column:
        begins = lambda i: ((i >= 2) & (i <= F.size(rolled) - 2) & (F.get(rolled, i) < F.get(rolled, i - 1))
                            & (F.get(rolled, i) <= F.get(rolled, i + 1)))
        return F.transform(lines, lambda line, i: F.when(begins(i), F.concat(F.lit(f"{_MARK}\n"), line))
                           .otherwise(line))

    def cut(lines: Column) -> Column:
        return _once(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: _once(
            F.transform(hashes, lambda own, i: F.xxhash64(F.get(hashes, i - 1), own)), lambda rolled: marked(lines, rolled)))

    lines = F.split(F.replace(text, F.lit(_MARK), F.lit(_MARK * 2)), "\n", -1)
    chunks = F.split(F.array_join(_once(lines, cut), "\n"), f"\n{_MARK}\n", -1)
    return F.transform(chunks, lambda c: F.replace(c, F.lit(_MARK * 2), F.lit(_MARK)))


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Documents without the multi-line chunks that stand elsewhere already.

    Of chunks with the same bytes, the one with the smallest doc_id (within a document the
    first) stays and all others go. Chunks of one line, and those without any visible
    character, always stay. ``docs`` has ``doc_id`` and ``text``; all columns are
    returned, only the text changes. A null text stays null, a document of which nothing
    is left gets an empty one, and repeated rows of a document count as one document. A row
    without a doc_id takes no part and stays whole.
    Candidates are found by hash first, so only texts of chunks that seem to be repeated
    are compared.
    """
    kept = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64("text").alias("version"), F.col("text").alias("body"))
    places = (kept.where("id is not null").select("id", "version", F.posexplode(line_chunks(F.col("body"))).alias("number", "chunk"))
              .where(F.col("chunk").contains("\n") & F.col("chunk").rlike(r"\S"))
              .withColumn("hash", F.xxhash64("chunk")))
    seen_twice = places.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    places = write_table(places.join(seen_twice, "hash"), f"{run_dir(docs.sparkSession, 'lines')}/repeated")
    first = places.groupBy("hash", "chunk").agg(F.min(F.struct("id", "version", "number")).alias("first"))
    removed = (places.join(first, ["hash", "chunk"])
               .where(~((F.col("id") == F.col("first.id")) & (F.col("version") == F.col("first.version"))
                        & (F.col("number") == F.col("first.number"))))
               .groupBy("id", "version").agg(F.collect_set("number").alias("removed")))
    joined = kept.join(removed, ["id", "version"], "left")
    rest = F.filter(line_chunks(F.col("body")),
                    lambda _, i: ~F.array_contains(F.col("removed"), i))
    text = F.when(F.col("removed").isNull(), F.col("body")).otherwise(F.array_join(rest, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                           for c in docs.columns])
