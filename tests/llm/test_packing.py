"""Packed documents against the tokenizer, the capacities and the fewest possible sequences."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orchard.llm import jobs, packing

#: Texts made up to have every kind of white space and sign next to each other.
ODD = ["", None, " ", "  ", "a ", " \n \n b", "don't  's 12  34\t\t <|endoftext|> y", "é \xa0 \x1c  x", "a" * 30_000, "é東🙂" * 900]


@cache
def tokenizer() -> Tokenizer:
    out = Tokenizer.from_buffer(packing.tokenizer_bytes())
    out.encode_special_tokens = True
    return out


def expected(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


def sequences(rows) -> dict[int, list]:
    out = defaultdict(list)
    for row in rows:
        out[row["sequence_id"]].append(row)
    return {k: sorted(v, key=lambda r: r["offset"]) for k, v in out.items()}


@pytest.mark.parametrize("limits", [packing.Limits(64), packing.Limits(64, 3, 32 * 32)])
@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_pieces_give_back_all_documents_within_all_capacities(spark, limits, rule):
    draw = random.Random(4)
    texts = ODD + [" ".join(draw.choices("The tall reeds bend, over 12 ponds".split(), k=draw.randint(0, 90))) for _ in range(300)]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(5)
    found = packing.packed(docs, packing.tokenizer_bytes(), limits, rule=rule, pool=64).collect()
    whole = defaultdict(list)
    for row in sorted(found, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(whole[row["doc_id"]])
        whole[row["doc_id"]] += row["ids"]
        assert len(row["ids"]) == min(64, limits.attention**0.5) or row["piece"] == 0
    assert whole == {i: expected(t) for i, t in enumerate(texts)}
    for pieces in sequences(found).values():
        sizes = [len(p["ids"]) for p in pieces]
        assert [p["offset"] for p in pieces] == [sum(sizes[:i]) for i in range(len(sizes))]
        assert sum(sizes) <= limits.tokens and len(sizes) <= limits.documents
        assert sum(n * n for n in sizes) <= limits.attention


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_fills_sequences(rule):
    draw = np.random.default_rng(3)
    cuts = [np.sort(draw.choice(np.arange(1, 2048), 3, replace=False)) for _ in range(500)]
    lengths = np.concatenate([np.diff(np.concatenate([[0], c, [2048]])) for c in cuts])  # 500 sequences hold them exactly
    owner, _ = packing.best_fit(draw.permutation(lengths), packing.Limits(), rule)
    assert owner.max() + 1 <= 505
    with pytest.raises(ValueError):
        packing.best_fit(np.array([4000]), packing.Limits())


def test_open_sequences_of_many_tasks_are_joined(spark):
    rows = [(i, "reed " * (i % 90)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(50)
    found = packing.packed(docs, packing.tokenizer_bytes())
    used, tokens = found.agg(F.countDistinct("sequence_id"), F.sum(F.size("ids"))).first()
    assert used <= tokens / 2048 + 2


def test_rows_without_ids_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert packing.packed(spark.createDataFrame([], schema), packing.tokenizer_bytes()).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], schema)
    found = packing.packed(rows, packing.tokenizer_bytes()).collect()
    assert len(found) == 3 and len({r["sequence_id"] for r in found}) == 1


def test_job_lists_every_document(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = jobs.packed_documents(spark, sf0001).collect()
    for row in found:
        ids = expected(texts[row["doc_id"]])[row["start"]:][:row["length"]]
        assert row["ids_crc32"] == crc32(np.array(ids, "<u4").tobytes())
    assert {r["doc_id"] for r in found} == set(texts)
    assert len({r["sequence_id"] for r in found}) <= sum(r["length"] for r in found) / 2048 + 2
