"""Removal of repeated words, strings and lines against direct computations."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from orchard.llm import lines, repeats
from orchard.llm.transforms import in_text_order, transform

SCHEMA = "doc_id long, text string, ids string, marks int, version string"


def made_up_texts() -> list[tuple]:
    """Texts with copied passages and odd ones, all invented, with columns of clashing names."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdéz", k=draw.randint(1, 7)))
    sentence = lambda n: [word() for _ in range(n)]
    shared = [sentence(n) for n in (13, 14, 30, 70, 200)]
    texts = []
    for _ in range(60):
        parts = sentence(draw.randint(0, 120))
        for passage in draw.sample(shared, draw.randint(0, 2)):
            parts += passage + sentence(draw.randint(0, 20))
        texts.append(draw.choice([" ", "\n", " \t"]).join(parts))
    texts += [texts[3], texts[3], None, "", " ", "\n\n", "a " * 500, "x" * 3000, "ab" * 900, "ß é " * 300]
    rows = [(i * 3 - 20, t, "x", i, None) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    return rows


def kept_words(rows: list[tuple], window: int) -> dict[int, tuple]:
    words = {i: (t or "").encode().split() for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - window + 1) if first[tuple(own[at:at + window])] < i
                for k in range(window)}
        out[i] = len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone)
    return out


def kept_bytes(rows: list[tuple], length: int) -> dict[int, tuple]:
    texts = {i: (t or "").encode() for i, t in rows}
    times = Counter(t[at:at + length] for t in texts.values() for at in range(len(t) - length + 1))
    out = {}
    for i, own in texts.items():
        gone = {at + k for at in range(len(own) - length + 1) if times[own[at:at + length]] > 1
                for k in range(length)}
        out[i] = len(own), len(gone), bytes(b for k, b in enumerate(own) if k not in gone)
    return out


def as_found(found) -> dict[int, tuple]:
    return {r["doc_id"]: (r["units"], sum(s["length"] for s in r["removed"]), bytes(r["kept"])) for r in found.collect()}


def test_repeated_words_match_a_direct_search(spark):
    rows = made_up_texts()
    found = as_found(repeats.without_repeated_words(spark.createDataFrame(rows, SCHEMA)))
    assert found == kept_words([r[:2] for r in rows], 13)
    assert sum(x[1] for x in found.values()) > 500


@pytest.mark.parametrize("length", [40, 100, 400])
def test_repeated_bytes_match_a_direct_search(spark, length):
    rows = made_up_texts()
    found = as_found(repeats.without_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length=length))
    assert found == kept_bytes([r[:2] for r in rows], length)
    assert sum(x[1] for x in found.values()) > 500


def test_digest_and_repeated_rows(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text + " end")], "doc_id long, text string")
    words = [(r["doc_id"], bytes(r["kept"])) for r in repeats.without_repeated_words(docs, digest=True).collect()]
    whole = sha256(text.encode()).digest()
    assert sorted(words, key=str) == sorted(
        [(1, whole), (1, whole), (None, whole), (2, sha256(b"end").digest())], key=str)
    found = repeats.without_repeated_bytes(docs, length=100).collect()
    assert sorted(((r["doc_id"], bytes(r["kept"])) for r in found), key=str) == sorted(
        [(1, b""), (1, b""), (None, text.encode()), (2, b" end")], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeats.without_repeated_words(docs).count() == 0
    assert repeats.without_repeated_bytes(docs).count() == 0
    assert lines.without_repeated_chunks(docs).count() == 0


def test_transform_sorts_suffixes():
    draw = np.random.default_rng(3)
    strings = [draw.integers(1, 4, n).tolist() for n in (0, 5, 40, 1, 40)] + [[2] * 30]
    symbols = np.array(sum(strings, []), np.uint64)
    counts = np.array([len(s) for s in strings])
    bwt = transform(symbols, counts)
    text = [x for i, s in enumerate(strings) for x in [(1, c) for c in s] + [(0, i)]]
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert bwt.tolist() == [text[i - 1][1] if text[i - 1][0] else 0 for i in expected]
    heads = np.array([text[i][1] for i in expected])
    assert in_text_order(bwt, heads, counts).tolist() == symbols.tolist()


def test_line_chunks_join_to_the_text(spark):
    texts = ["a\nb\nc\nd\ne\nf", "", "\n", "\n\n\n", "\x01\n\x01\x01\nb\n\x01", "one"] + [
        "\n".join(random.Random(i).choices(["x", "yy", "", "\x01", "z z"], k=60)) for i in range(20)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, chunks in docs.select("text", lines.line_chunks(docs["text"])).collect():
        assert "\n".join(chunks) == text


def test_copied_lines_go_once(spark):
    passage = "\n".join(f"shared line number {i}" for i in range(40))
    own = lambda name: "\n".join(f"{name} says {i}" for i in range(10))
    docs = [(i, f"{own(i)}\n{passage}\n{own(-i)}", "row", i) for i in range(1, 5)] + [
        (9, None, "a", 0), (10, "", "b", 0), (None, passage, "c", 0), (3, None, "d", 1)]
    found = lines.without_repeated_chunks(spark.createDataFrame(docs, "doc_id long, text string, row string, id int"))
    assert found.columns == ["doc_id", "text", "row", "id"]
    kept = {(r["doc_id"], r["id"]): r["text"] for r in found.collect()}
    assert len(kept) == len(docs)
    assert kept[1, 1] == docs[0][1] and kept[None, 0] == passage
    assert kept[9, 0] is None and kept[10, 0] == "" and kept[3, 1] is None
    for i in (2, 3, 4):
        assert own(i)[:-10] in kept[i, i]
        assert kept[i, i].count("shared line") < 12
        assert set(kept[i, i].split("\n")) <= set(docs[i - 1][1].split("\n"))


def test_lines_use_dataframe_functions_only(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    plan = lines.without_repeated_chunks(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
