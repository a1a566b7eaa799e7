"""Pseudonyms, pieces, archives and languages: round trips, laws and held-out accuracy."""

from __future__ import annotations

import gzip
import os
import random
from hashlib import sha256

import corpus_pipeline
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from orchard.llm import jobs, language, pieces, pseudonyms, warc

KEY = b"a key made up for tests"


def test_permutation_is_one_to_one():
    for size in (1, 2, 7, 100, 1000):
        assert sorted(pseudonyms.permuted(i, size, KEY, "x") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is invented for the test.
    values = {"card": "4111 1111 1111 1111", "iban": "DE89 3704 0044 0532 0130 00", "ssn": "123-45-6789",
              "ip": "10.1.2.3", "date": "1980-02-29", "email": "jo.doe@example.org"}
    rows = [(i, f"Note {i}: {v}, again {v}.", "x") for i, v in enumerate(values.values())]
    rows += [(9, f"other text {values['card']}", "x"), (10, "4111111111111112 and 1980-02-30", "x"), (11, None, "x"),
             (12, "", "x"), (None, "plain", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, replaced string")
    found = {r["doc_id"]: r for r in pseudonyms.pseudonymised(docs, KEY).collect()}
    for i, (kind, value) in enumerate(values.items()):
        text, marks = found[i]["text"], found[i]["replaced"]
        new = [text[m["start"]:m["start"] + m["length"]] for m in marks]
        assert [m["kind"] for m in marks] == [kind] * 2 and new[0] == new[1] and value not in text
        assert pseudonyms.pseudonym(kind, new[0], KEY)  # it is a valid value itself
        if kind != "ip":
            assert [c.isdigit() for c in new[0]] == [c.isdigit() for c in value[:len(new[0])]]
    assert found[9]["text"].endswith(pseudonyms.pseudonym("card", values["card"], KEY))
    assert found[10]["text"] == rows[7][1] and found[11]["text"] is None and found[12]["text"] == ""


def test_long_phone_groups_and_words_after_values():
    # All numbers here are invented for the test.
    phones = ["+49 170 1234567", "030 12345678", "(555)123-4567", "+1 (555) 123-4567", "+491701234567",
              "555-123-4567", "+49 (0)170 1234567", "0049 170 1234567", "(030) 12345678", "06 12 34 56 78"]
    iban = "AT61 1904 3002 3457 3201"
    for kind, value in [("phone", p) for p in phones] + [("iban", iban), ("iban", iban.replace(" ", ""))]:
        new = pseudonyms.pseudonym(kind, value, KEY)
        for after in ("", ".", " BIC", " CODE BIC", " and more", ", 7"):
            text, marks = pseudonyms.pseudonymise(f"Call or pay {value}{after}", KEY)
            assert (text, [m["kind"] for m in marks]) == (f"Call or pay {new}{after}", [kind])
    assert pseudonyms.pseudonymise("030 12345678 2024 1999", KEY)[1][0]["kind"] == "phone"
    for text in ("0.12345678901", "in 2019 1234567 people", "12345678901", "2019 2020 2021", "100 200 300 400",
                 "1.234.567.890", "10.12.14.2020", "sizes 256 512 1024", "recall 2019 2020 2021"):
        assert pseudonyms.pseudonymise(text, KEY) == (text, [])
    for before in ("call me at ", "Tel.: ", "Phone number: ", "Fax "):
        for value in ("612 345 678", "555 234 5678", "20 7946 0958"):
            text, marks = pseudonyms.pseudonymise(f"{before}{value} 2019", KEY)
            assert marks[0]["kind"] == "phone" and value not in text


def test_long_passwords_are_replaced_to_their_end():
    # The password is invented for the test.
    password = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    text, marks = pseudonyms.pseudonymise(f"password={password} end", KEY)
    new = text[9:-4]
    assert marks == [{"kind": "password", "start": 9, "length": len(password)}] and text.endswith(" end")
    for at in range(0, len(password), 20):
        assert new[at:at + 20] != password[at:at + 20]
    other = pseudonyms.pseudonymise(f"password=b{password[1:]}", KEY)[0][9:]
    assert sum(a == b for a, b in zip(new, other)) < len(password) / 10


def test_giant_texts_get_the_ids_of_the_whole_model(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    draw = random.Random(1)
    texts = ["".join(draw.choices(["the ", "a", "  ", "ing", "é", "漢", "\n", "un", "tion ", "🙂", "."], k=n))
             for n in (0, 1, 30, 400, 3000)] + [" ", "a" * 3000, " " * 700, "one  two ", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "b" * 500, "x")],
                                 "doc_id long, text string, ids string")
    whole = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = pieces.decoded(pieces.encoded(docs, model, chunk=100), model).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        text = "b" * 500 if r["doc_id"] is None else texts[r["doc_id"]]
        assert r["text"] == text
        assert r["ids"] == (None if text is None else whole.encode(text))


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 50
    rows = [(3, "http://a.example/ü", long, 1), (1, None, long, 2), (2, "u", "short", 3), (4, "u", "short", 4),
            (5, "u", None, 5), (6, "u", "WARC/1.1\r\n\r\n" * 20, 6), (None, "u", long, 7), (8, "u", "x" * 3_000_000, 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    archives = warc.write_archives(pages, f"file://{tmp_path}/whole")
    again = warc.normalise_archives(archives, f"file://{tmp_path}/records")
    found = {r["page_id"]: r for r in warc.read_archives(again).collect()}
    assert len(found) == len(rows)
    for page, _, html, _ in rows:
        body = (html or "").encode()
        r = found[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), sha256(body).hexdigest())
        revisit = html == long and page not in (1, None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else body)
    for r in again.collect():
        path = r["path"].removeprefix("file://")
        assert gzip.open(path).read().count(b"WARC-Record-ID") == r["records"]
    assert warc.archived(pages.limit(0)).count() == 0


def test_gradients_match_differences():
    net = language.new_network(["a", "b", "c"], 3)
    for name in ("inputs", "states", "outputs", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    draw = np.random.default_rng(0)
    text, labels = draw.integers(97, 100, (6, 4)), np.array([0, 1, 2, 1])
    _, found = language.gradients(net, text, labels)
    for weight, gradient in zip(net.weights(), found):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, losses = weight[place], []
        for step in (1e-2, -1e-2):
            weight[place] = kept + step
            losses.append(language.gradients(net, text, labels)[0])
        weight[place] = kept
        assert gradient[place] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.02)


def test_held_out_languages(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang_pred != 'und'")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "123 !", None), (4, "abc", None)],
                                 "doc_id long, text string, lang string")
    assert {tuple(r) for r in language.identified(docs, None, ["doc_id"]).select("row.doc_id", "lang_pred", "score")
            .collect()} == {(i, "und", 0.0) for i in range(1, 5)}
    assert language.fit(docs.limit(0)) is None


def test_language_stage_drops_noise_and_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    draw = random.Random(3)
    alphabets = ["0123456789abcdef", "{}[]()<>=;+*&%$x1", "абвгдежзиклмноп "]
    made_up = [(-1 - i, "".join(draw.choices(a, k=500)), None, "made up for the test", 500)
               for i, a in enumerate(alphabets * 5)]
    mixed = docs.unionByName(spark.createDataFrame(made_up, docs.schema))
    kept = {r[0] for r in corpus_pipeline.known_language(spark, mixed, sf001).select("doc_id").collect()}
    assert kept == {r[0] for r in docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}


def test_language_stage_without_labels_keeps_texts_with_letters(spark):
    rows = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r[0] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_one_row_of_each_group_stays(spark):
    texts = {c: " ".join(random.Random(c).choices("red green blue dark low high".split(), k=60)) for c in "abcd"}
    rows = [(5, "a"), (5, "a"), (None, "a"), (5, "b"), (None, "c"), (None, "c"), (9, "d"), (7, "d"), (7, "d")]
    docs = spark.createDataFrame([(i, texts[c]) for i, c in rows], "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert len(kept) == 4
    assert set(kept) == {(5, texts["a"]), (5, texts["b"]), (None, texts["c"]), (7, texts["d"])}


def test_stages_take_odd_rows_other_columns_and_empty_tables(spark, sf0001):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").where("length(text) > 100").first()["text"]
    rows = [(1, f"before {item}", 1), (None, f"{item} after", 2), (3, "a clean text", 3), (3, item, 4), (None, None, 5),
            (6, "", 6)]
    for clash in ("row_number", "number", "row", "hash", "component_id", "id", "item_id"):
        docs = spark.createDataFrame(rows, f"doc_id long, text string, {clash} int")
        kept = corpus_pipeline.unleaked(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert sorted(r[2] for r in kept.collect()) == [3, 5, 6]
    for clash in ("row_number", "number"):
        docs = spark.createDataFrame(rows[:4], f"doc_id long, text string, {clash} int")
        assert {r[2] for r in corpus_pipeline.distinct_documents(spark, docs, sf0001).collect()} <= {1, 2, 3, 4}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0).withColumn("lang", F.lit("en")), sf0001).count() == 0
    passage = "\n".join(f"line {i} of a passage" for i in range(40))
    copied = spark.createDataFrame([(1, passage), (2, f"own line\n{passage}"), (3, None)], "doc_id long, text string")
    left = dict(map(tuple, corpus_pipeline.fresh_lines(spark, copied, sf0001).collect()))
    assert left[1] == passage and left[3] is None and left[2].startswith("own line") and len(left[2]) < len(passage) / 2


def test_corpus_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "ids", "text"]
    assert 0.7 * docs.count() < found.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).schema.names == docs.columns
