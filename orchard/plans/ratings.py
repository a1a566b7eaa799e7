"""Runnable rating, recommender and clustering jobs over ``ratings``, ``movies`` and
``item_vectors``.

``*_SQL`` constants state the deterministic results in plain SQL (DuckDB dialect);
the model-based jobs have no SQL form and are tested by their laws instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import clustering, ratings as ops, recommend
from orchard.plans.common import output_dir, store
from orchard.sources.tables import read_table


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_ratings(read_table(spark, data_dir, "ratings"))


def validate_ratings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes accepted rows to a clean table and rejected rows with their reason to a
    quarantine table; returns the rejected rows."""
    out = output_dir(spark, "validate_ratings", output)
    accepted, rejected = ops.validate_ratings(read_table(spark, data_dir, "ratings"),
                                              read_table(spark, data_dir, "movies"))
    store(accepted, f"{out}/clean")
    return store(rejected, f"{out}/quarantine")


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_rating_stats(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_rated_movies(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"), k)


def split_ratings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return ops.split_ratings(read_table(spark, data_dir, "ratings"), seed=seed)


def evaluate_recommender(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out RMSE of ALS (rank 10, 5 iterations, regularisation 0.01) on a 60/40 split."""
    return recommend.evaluate_recommender(read_table(spark, data_dir, "ratings"), seed=seed)


def predict_ratings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    split, model = recommend.split_and_fit(read_table(spark, data_dir, "ratings"), seed=seed)
    test = split.where(F.col("side") == "test").drop("side")
    return recommend.predict_ratings(model, test)


def recommend_items(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    _, model = recommend.split_and_fit(read_table(spark, data_dir, "ratings"), seed=seed)
    return recommend.recommend_items(model, n)


def recommend_users(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    _, model = recommend.split_and_fit(read_table(spark, data_dir, "ratings"), seed=seed)
    return recommend.recommend_users(model, n)


def cluster_assignments(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    return clustering.cluster_assignments(read_table(spark, data_dir, "item_vectors"), k=k, seed=seed)


def cluster_items(spark: SparkSession, data_dir: str, k: int = 10, per_cluster: int = 5,
                  seed: int = 42) -> DataFrame:
    """The listing grouped by cluster (ordered by cluster, then item id)."""
    return clustering.cluster_items(read_table(spark, data_dir, "item_vectors"),
                                    read_table(spark, data_dir, "movies"), k=k,
                                    per_cluster=per_cluster, seed=seed)


def cluster_genre_mix(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Share of each genre among the movies of every k-means cluster."""
    return clustering.genre_mix(cluster_assignments(spark, data_dir, k, seed), read_table(spark, data_dir, "movies"))


def cluster_cost(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    return clustering.cluster_cost(read_table(spark, data_dir, "item_vectors"), k=k, seed=seed)


def choose_cluster_count(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Cost and silhouette of item groupings with 2 to 40 clusters, to choose how many to use."""
    return clustering.compare_cluster_counts(read_table(spark, data_dir, "item_vectors"), seed=seed)


def tune_recommender(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The recommender's errors for several ranks and regularisations, and the best of them."""
    return recommend.tune_recommender(read_table(spark, data_dir, "ratings"), seed=seed)


# Reference SQL ---------------------------------------------------------------

_LATEST = """
latest AS (
  SELECT user_id, item_id, max_by(rating, (ts, rating)) AS rating, max(ts) AS ts
  FROM ratings GROUP BY user_id, item_id)
"""

LATEST_RATINGS_SQL = f"WITH {_LATEST} SELECT user_id, item_id, rating, ts FROM latest"

VALIDATE_RATINGS_SQL = """
SELECT user_id, item_id, rating, ts,
       CASE WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
            WHEN item_id NOT IN (SELECT item_id FROM movies) THEN 'unknown_item'
            ELSE 'repeat' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rating, ts) AS copy FROM ratings)
WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
   OR item_id NOT IN (SELECT item_id FROM movies) OR copy > 1
"""

ITEM_RATING_STATS_SQL = f"""WITH {_LATEST}
SELECT m.item_id, m.title, m.genres, count(l.item_id) AS n_ratings, avg(l.rating) AS avg_rating
FROM movies m LEFT JOIN latest l ON l.item_id = m.item_id
GROUP BY m.item_id, m.title, m.genres
"""

TOP_RATED_MOVIES_SQL = f"""WITH {_LATEST}
SELECT m.item_id, m.title, m.genres, avg(l.rating) AS avg_rating, count(*) AS n_ratings
FROM latest l JOIN movies m ON l.item_id = m.item_id
GROUP BY m.item_id, m.title, m.genres
ORDER BY avg_rating DESC, m.item_id LIMIT 10
"""
