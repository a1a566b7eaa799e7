"""Rating jobs against reference SQL; recommender and k-means by their laws."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same_rows, duck_rows
from pyspark.sql import functions as F

from orchard.operators import clustering, ratings as ops, recommend
from orchard.plans import ratings as jobs
from orchard.sources.tables import SCHEMAS, read_table

CASES = [
    ("latest_ratings", jobs.LATEST_RATINGS_SQL),
    ("validate_ratings", jobs.VALIDATE_RATINGS_SQL),
    ("item_rating_stats", jobs.ITEM_RATING_STATS_SQL),
    ("top_rated_movies", jobs.TOP_RATED_MOVIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck_rows(sf001, sql))


def test_validation_priorities(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 4.0, 10), (2, 1, 4.2, 5), (2, 1, 4.2, 5),
         (3, 9, 3.0, 1), (3, 9, 3.0, 1)], SCHEMAS["ratings"])
    movies = spark.createDataFrame([(1, "A (2000)", "Drama")], SCHEMAS["movies"])
    accepted, rejected = ops.validate_ratings(ratings, movies)
    assert sorted(tuple(r) for r in accepted.collect()) == [(1, 1, 4.0, 10)]
    reasons = sorted((r.user_id, r.reason) for r in rejected.collect())
    assert reasons == [(1, "repeat"), (1, "repeat"), (2, "bad_rating"), (2, "bad_rating"),
                       (3, "unknown_item"), (3, "unknown_item")]


def test_split_is_reproducible_and_sized(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    a = ops.split_ratings(ratings).groupBy("side").count().collect()
    b = ops.split_ratings(ratings.repartition(7)).groupBy("side").count().collect()
    assert sorted(a) == sorted(b)
    counts = {r.side: r["count"] for r in a}
    assert sum(counts.values()) == ratings.count()
    assert abs(counts["train"] / sum(counts.values()) - 0.6) < 0.01


def test_recommender_laws(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    row = recommend.evaluate_recommender(ratings).collect()[0]
    assert row.n_train + row.n_test == ratings.count()
    assert 0 <= row.rmse < 5 and row.n_scored <= row.n_test
    mean = ratings.agg(F.avg("rating")).collect()[0][0]
    split, model = recommend.split_and_fit(ratings)
    preds = recommend.predict_ratings(model, split.where("side = 'test'").drop("side"))
    assert preds.count() == row.n_scored
    assert preds.where(F.isnan("prediction")).count() == 0
    baseline = preds.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).collect()[0][0]
    assert row.rmse < baseline * 2
    recs = recommend.recommend_items(model, 10)
    n_items = model.itemFactors.count()
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"),
                                           F.count_distinct("item_id").alias("d")).collect()
    assert all(r.n == min(10, n_items) == r.d for r in per_user)
    assert len(per_user) == model.userFactors.count()


def test_kmeans_grouping_is_a_fixed_point(spark, sf001):
    vectors = read_table(spark, sf001, "item_vectors")
    assigned = clustering.cluster_assignments(vectors)
    rows = assigned.join(vectors, "item_id").collect()
    x = np.array([r.features for r in rows])
    labels = np.array([r.cluster for r in rows])
    centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    assert len(centres) <= 10
    for xi, ci in zip(x, labels):
        own = ((xi - centres[ci]) ** 2).sum()
        best = min(((xi - c) ** 2).sum() for c in centres.values())
        assert own <= best * (1 + 1e-9) + 1e-12
    cost = clustering.cluster_cost(vectors).collect()
    assert sum(r.n_items for r in cost) == len(rows)
    want = sum(((x[labels == c] - m) ** 2).sum() for c, m in centres.items())
    assert abs(sum(r.cost for r in cost) - want) <= 1e-6 * max(want, 1.0)


def test_cluster_items_lists_smallest_ids(spark, sf001):
    vectors = read_table(spark, sf001, "item_vectors")
    movies = read_table(spark, sf001, "movies")
    listing = clustering.cluster_items(vectors, movies).collect()
    by_cluster = {}
    for r in listing:
        by_cluster.setdefault(r.cluster, []).append(r.item_id)
    assigned = clustering.cluster_assignments(vectors).join(movies, "item_id").collect()
    for c, ids in by_cluster.items():
        members = sorted(r.item_id for r in assigned if r.cluster == c)
        assert ids == members[:5]


def test_tied_recommendations_go_to_the_smaller_id(spark):
    rows = [(user, item, 4.0) for user in range(40, 70) for item in range(10, 40)]
    train = spark.createDataFrame(rows, "user_id int, item_id int, rating float")
    model = recommend.fit_recommender(train)
    items = recommend.recommend_items(model, 10).where("user_id = 41").orderBy("rank").collect()
    assert [r["item_id"] for r in items] == list(range(10, 20))
    users = recommend.recommend_users(model, 10).where("item_id = 12").orderBy("rank").collect()
    assert [r["user_id"] for r in users] == list(range(40, 50))


def test_catalogue_ids_beyond_the_int_range(spark):
    ratings = spark.createDataFrame([(1, 5, 4.0, 9), (1, 6, 4.0, 9)], "user_id int, item_id int, rating float, ts long")
    movies = spark.createDataFrame([(5, "a", "x"), (2**40, "b", "y")], "item_id long, title string, genres string")
    accepted, rejected = ops.validate_ratings(ratings, movies)
    assert [r["item_id"] for r in accepted.collect()] == [5]
    assert [(r["item_id"], r["reason"]) for r in rejected.collect()] == [(6, "unknown_item")]


def test_genre_mix_hand_case(spark):
    assigned = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1), (9, 1)], "item_id long, cluster int")
    movies = spark.createDataFrame(
        [(1, "A", "Drama|War|Drama"), (2, "B", "Drama"), (3, "C", "War||"), (4, "D", ""), (5, "E", "Drama")],
        SCHEMAS["movies"])
    got = sorted(tuple(r) for r in clustering.genre_mix(assigned, movies).collect())
    assert got == [(0, "Drama", 2, 2, 1.0, 0.5), (0, "War", 2, 1, 0.5, 0.5), (1, "War", 2, 1, 0.5, 0.5)]


def test_genre_totals_do_not_depend_on_the_grouping(spark, sf001):
    found = jobs.cluster_genre_mix(spark, sf001).groupBy("genre").agg(F.sum("n_with_genre"))
    assert_same_rows(found, duck_rows(sf001, """
        SELECT genre, count(*) FROM (
          SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre
          FROM movies WHERE item_id IN (SELECT item_id FROM item_vectors)) WHERE genre <> '' GROUP BY genre"""))


def test_silhouettes_equal_those_of_all_pairs(spark, scratch):
    draw = np.random.default_rng(6)
    points = np.concatenate([draw.normal(c, 1, (12, 3)) for c in (0, 6, 12)] + [[[90.0, 0, 0]]])
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "item_id long, features array<double>")
    found = clustering.compare_cluster_counts(vectors, (2, 4, 99), work_dir=scratch).collect()
    assert [r["k"] for r in found] == [2, 4]
    for row in found:
        group = np.array([r["cluster"] for r in spark.read.parquet(f"{scratch}/{row['k']}").orderBy("item_id").collect()])
        apart = ((points[:, None] - points[None])**2).sum(2)
        values = []
        for i, own in enumerate(group):
            others = [apart[i, group == c].mean() for c in set(group) - {own}]
            a = apart[i, group == own].sum() / max(1, (group == own).sum() - 1)
            values.append((min(others) - a) / max(a, min(others)) if (group == own).sum() > 1 else 0)
        assert abs(row["silhouette"] - np.mean(values)) < 1e-9
        cost = sum(((points[group == c] - points[group == c].mean(0))**2).sum() for c in set(group))
        assert abs(row["cost"] - cost) < 1e-6 and row["n_clusters"] == len(set(group))


def test_equal_items_form_one_cluster(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "item_id long, features array<double>")
    assert [tuple(r) for r in clustering.compare_cluster_counts(vectors).collect()] == [(2, 1, 0.0, None)]


def test_test_rows_never_affect_the_chosen_model(spark, sf0001):
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    grid = {"ranks": (2, 4), "regs": (0.05, 0.2)}
    rows = recommend.tune_recommender(ratings, **grid).collect()
    assert len(rows) == 4 and len({(r["n_scored"], r["baseline_rmse"]) for r in rows}) == 1
    best, = [r for r in rows if r["chosen"]]
    assert best["validation_rmse"] == min(r["validation_rmse"] for r in rows) and best["test_rmse"] > 0
    assert all(r["chosen"] or r["test_rmse"] is None for r in rows)
    kept = ratings.where(ops.uniform_draw(ops.RATING_COLUMNS, 42) < 0.8)
    again = recommend.tune_recommender(kept, **grid).collect()
    error = lambda rows: [(r["rank"], r["reg"], round(r["validation_rmse"], 6), r["chosen"]) for r in rows]
    assert error(again) == error(rows)
    assert {r["test_rmse"] for r in again} == {None}
