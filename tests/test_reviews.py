"""Review jobs against their reference SQL, plus small hand-computed cases."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from conftest import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from orchard.operators import reviews as ops
from orchard.plans import reviews as jobs
from orchard.sources.tables import SCHEMAS

CASES = [
    ("most_reviewed_businesses", jobs.MOST_REVIEWED_BUSINESSES_SQL),
    ("top_rated_businesses", jobs.TOP_RATED_BUSINESSES_SQL),
    ("ratings_in_city", jobs.RATINGS_IN_CITY_SQL),
    ("city_reviewer_profiles", jobs.CITY_REVIEWER_PROFILES_SQL),
    ("businesses_in_city", jobs.BUSINESSES_IN_CITY_SQL),
    ("unique_businesses", jobs.UNIQUE_BUSINESSES_SQL),
    ("business_review_stats", jobs.BUSINESS_REVIEW_STATS_SQL),
    ("orphan_reviews", jobs.ORPHAN_REVIEWS_SQL),
    ("city_top_rated_businesses", jobs.CITY_TOP_RATED_BUSINESSES_SQL),
    ("category_review_counts", jobs.CATEGORY_REVIEW_COUNTS_SQL),
    ("most_active_reviewers", jobs.MOST_ACTIVE_REVIEWERS_SQL),
    ("businesses_reviewed_together", jobs.BUSINESSES_REVIEWED_TOGETHER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck_rows(sf001, sql))


@pytest.fixture
def small(spark):
    businesses = spark.createDataFrame([
        ("b1", "1 Main StPalo Alto, CA 94301", "List(Cafes, Food)"),
        ("b1", "1 Main StPalo Alto, CA 94301", "List(Cafes, Food)"),
        ("b2", "2 Palo Alto RdAustin, TX 78712", "List(Business Services)"),
        ("b3", "3 Oak AveClaremont, CA 91711", "List()"),
    ], SCHEMAS["businesses"])
    reviews = spark.createDataFrame([
        ("r1", "u1", "b1", 5.0), ("r2", "u1", "b1", 5.0), ("r3", "u2", "b1", 2.0),
        ("r4", "u2", "b2", 5.0), ("r5", "u3", "b3", 1.0), ("r6", "u3", "b9", 5.0),
        ("r7", "u4", "b8", None),
    ], SCHEMAS["reviews"])
    return reviews, businesses


def test_top_rated_keeps_ids_without_record(small):
    rows = [tuple(r) for r in ops.top_rated_businesses(*small, k=10).collect()]
    assert rows == [("b2", "2 Palo Alto RdAustin, TX 78712", "List(Business Services)", 5.0),
                    ("b9", None, None, 5.0),
                    ("b1", "1 Main StPalo Alto, CA 94301", "List(Cafes, Food)", 4.0),
                    ("b3", "3 Oak AveClaremont, CA 91711", "List()", 1.0)]


def test_most_reviewed_counts_rows_not_records(small):
    rows = {r.business_id: r.review_count for r in ops.most_reviewed_businesses(*small).collect()}
    assert rows == {"b1": 3, "b2": 1, "b3": 1}


def test_city_text_is_a_plain_substring(small):
    long_form = sorted(tuple(r) for r in ops.ratings_in_city(*small).collect())
    short_form = sorted(tuple(r) for r in ops.ratings_in_city(*small, city="Palo Alto").collect())
    assert long_form == [("u1", 5.0), ("u1", 5.0), ("u2", 2.0)]
    assert short_form == [("u1", 5.0), ("u1", 5.0), ("u2", 2.0), ("u2", 5.0)]


def test_categories_parse(spark):
    df = spark.createDataFrame([("List(A & B, C, , D )",), ("List()",)], "c string")
    got = [r[0] for r in df.select(ops.parse_categories(F.col("c"))).collect()]
    assert got == [["A & B", "C", "D"], []]


def test_text_export_round_trip(spark, small, scratch):
    reviews, businesses = small
    out = f"{scratch}/top"
    from orchard.sources.sinks import write_delimited
    top = ops.most_reviewed_businesses(reviews, businesses)
    write_delimited(top, out, single_file=True,
                    order_by=[F.desc("review_count"), "business_id"])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines[0] == "b1\t1 Main StPalo Alto, CA 94301\tList(Cafes, Food)\t3"
    assert len(lines) == 3
    with pytest.raises(Exception):
        write_delimited(top, out)


def test_city_reviewers_count_rows_once_per_record(small):
    rows = sorted(tuple(r) for r in ops.city_reviewer_profiles(*small).collect())
    assert rows == [("u1", 2, 5.0), ("u2", 1, 2.0)]


@pytest.mark.parametrize("busy", [None, 0, 3, 20])
def test_reviewed_together_equals_all_pairs(spark, busy):
    draw = random.Random(3)
    reviewers = {b: {f"u{draw.randint(0, 60)}" for _ in range(draw.randint(1, 6))} for b in (f"b{i:02}" for i in range(50))}
    for i, users in enumerate(reviewers.values()):  # reviewers of nearly everything, and a business that all review
        users |= {name for name, skipped in (("hub1", 9), ("hub2", 2)) if i % skipped}
    reviewers["b07"] |= {f"u{i}" for i in range(61)}
    rows = [(f"r{i}", u, b, None) for b, users in reviewers.items() for u in users for i in range(2)] + [("r", "u999", "alone", 1.0)]
    found = ops.reviewed_together(spark.createDataFrame(rows, SCHEMAS["reviews"]), n=4, busy=busy)
    shared = {b: sorted((-len(users & others), o) for o, others in reviewers.items() if o != b and users & others)[:4]
              for b, users in reviewers.items()}
    assert {tuple(r) for r in found.collect()} == {
        (b, i + 1, o, -count) for b, best in shared.items() for i, (count, o) in enumerate(best)}


def test_businesses_of_all_parts_are_compared(spark, tmp_path):
    draw = random.Random(5)
    rows = sorted({(f"b{draw.randint(0, 40):02}", f"u{draw.randint(0, 30)}") for _ in range(400)})
    df = spark.createDataFrame([(str(i), u, b, None) for i, (b, u) in enumerate(rows)], SCHEMAS["reviews"])
    whole, *cut = ([tuple(r) for r in ops.reviewed_together(df, n=3, parts=parts).orderBy("business_id", "rank").collect()]
                   for parts in (1, 2, 5))
    assert len(whole) == 41 * 3 and all(found == whole for found in cut)


def test_businesses_are_compared_without_listing_their_pairs(spark, tmp_path):
    # 30 reviewers of the same 400 businesses: 159,600 pairs of businesses, of which 1,200 rows are wanted.
    rows = [("r", f"u{u}", f"b{b:03}", None) for u in range(30) for b in range(400)]
    ops.reviewed_together(spark.createDataFrame(rows, SCHEMAS["reviews"]), n=3, work_dir=str(tmp_path))
    stored = {path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()}
    assert stored == {"pairs": 12000, "businesses": 400, "users": 30, "reviewers": 400}
    left = pd.DataFrame({"business": range(400), "users": [list(range(30))] * 400})
    assert len(ops._most_shared(3, at_once=1000)(left, left)) == 1200
