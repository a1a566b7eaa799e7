"""Loading of text files and of a feed of JSON lines, with lines written by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from orchard.plans import load
from orchard.sources.feed import parsed_posts

#: Made-up lines in every layout.
LINES = {"adjacency": "1\t2,3\n\n2\t\n3\n", "profiles": "1,Ann,,5 Elm St,Reno,NV,01234,1/2/1990\n",
         "businesses": "b1:: 1 Main St ::List(Food, Bars)\nb1::::\n", "reviews": "r1::u1::b1::4.5\nr2::u1::b1::\n",
         "ratings": "1::10::3.5::900000000000\n", "movies": "10::Up: Again::Drama|War\n", "item_vectors": "7 0.5 -1e-3\n8\n"}


def _written(folder, **changed):
    for table, text in {**LINES, **changed}.items():
        (folder / table).mkdir(parents=True)
        (folder / table / "part.txt").write_text(text)
    return str(folder)


def test_text_tables(spark, tmp_path):
    report = load.load_text_tables(spark, _written(tmp_path / "in"), str(tmp_path / "out")).collect()
    nulls = {(r.table_name, r.column_name): (r.n_rows, r.n_null) for r in report}
    assert len(nulls) == 26
    assert nulls["adjacency", "friends"] == (3, 2) and nulls["profiles", "last_name"] == (1, 1)
    assert nulls["businesses", "address"] == (2, 1) and nulls["reviews", "stars"] == (2, 1)

    def rows(table):
        return sorted((tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/{table}.parquet").collect()), key=str)

    assert rows("adjacency") == [(1, [2, 3]), (2, None), (3, None)]
    assert ("b1", " 1 Main St ", "List(Food, Bars)") in rows("businesses")
    assert rows("ratings") == [(1, 10, 3.5, 900000000000)] and rows("movies") == [(10, "Up: Again", "Drama|War")]
    assert rows("item_vectors") == [(7, [0.5, -0.001]), (8, None)]


@pytest.mark.parametrize("table,line", [("reviews", "r1::u1::b1"), ("ratings", "1::x::3.5::9"), ("reviews", "r::u::b::4d"),
                                        ("adjacency", "1\t2,three"), ("ratings", "1::99999999999::3.5::9")])
def test_malformed_lines_fail_and_are_named(spark, tmp_path, table, line):
    with pytest.raises(Exception, match=line):
        load.load_text_tables(spark, _written(tmp_path / "in", **{table: line}), str(tmp_path / "out"))


def test_labelled_text(spark, tmp_path):
    for folder, text in {"set_id=1/sample=train": "@data\n1,2.5,yes\n1,2.5,yes\n\n", "set_id=2/sample=test": "3,no way\n"}.items():
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "rows.txt").write_text(text)
    rows = load.load_labelled_text(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert len({r.row_id for r in rows}) == 3
    assert sorted(tuple(r)[1:] for r in rows) == [(1, "train", [1.0, 2.5], "yes"), (1, "train", [1.0, 2.5], "yes"),
                                                  (2, "test", [3.0], "no way")]
    (tmp_path / "in/set_id=2/sample=test/more.txt").write_text("4,five,no\n")
    with pytest.raises(Exception, match="4,five,no"):
        load.load_labelled_text(spark, str(tmp_path / "in"), str(tmp_path / "again"))


#: Lines made up for these tests, and the id of the post that each one holds.
FEED = {
    '{"id": 5}': 5, ' {"id": 9007199254740993123, "extra": [1]} ': 9007199254740993123, '{"id": 6, "user": 7}': 6,
    '{"id": 7, "text": "a } b"': None, '{"id": 8}}': None, '{"id": 8}{"id": 9}': None, '{"id": 8}, {"id": 9}': None,
    '[{"id": 8}]': None, '{"id": null}': None, '{"text": "no id"}': None, "": None, "null": None}


def test_only_whole_objects_with_an_id_are_posts(spark):
    found = parsed_posts(spark.createDataFrame([(line,) for line in FEED], "line string")).collect()
    assert {r["line"]: r["post"] and r["post"]["post_id"] for r in found} == FEED


def test_json_fields_keep_their_content(spark):
    text = 'Two\nlines, "quotes", \U0001f426 and  spaces '
    line = json.dumps({"id": 1, "created_at": "2026-03-02T10:00:00.123456Z", "user": {"id": 4}, "lang": "en", "text": text})
    post, = [r["post"] for r in parsed_posts(spark.createDataFrame([(line,)], "line string")).collect()]
    assert tuple(post) == (1, dt.datetime(2026, 3, 2, 10, 0, 0, 123456), None, 4, "en", text)
