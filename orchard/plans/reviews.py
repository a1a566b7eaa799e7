"""Runnable review jobs: read ``reviews`` and ``businesses`` from a data folder, run
the operator, write the result, and return it.

Each ``*_SQL`` constant states the same result in plain SQL over tables registered
under their names; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import reviews as ops
from orchard.plans.common import output_dir, store
from orchard.sources.sinks import write_delimited
from orchard.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "businesses")


def most_reviewed_businesses(spark: SparkSession, data_dir: str, k: int = 10,
                             output: str | None = None) -> DataFrame:
    """Top k business records by review rows; also written as one headerless TSV file."""
    out = output_dir(spark, "most_reviewed_businesses", output)
    result = store(ops.most_reviewed_businesses(*_inputs(spark, data_dir), k=k), f"{out}/table")
    write_delimited(result, f"{out}/text", mode="overwrite", single_file=True,
                    order_by=[F.desc("review_count"), "business_id", "address", "categories"])
    return result


def top_rated_businesses(spark: SparkSession, data_dir: str, k: int = 10,
                         output: str | None = None) -> DataFrame:
    """Top k ids by mean stars with one record attached; written as TSV (overwrite)."""
    out = output_dir(spark, "top_rated_businesses", output)
    result = store(ops.top_rated_businesses(*_inputs(spark, data_dir), k=k), f"{out}/table")
    write_delimited(result, f"{out}/text", mode="overwrite")
    return result


def ratings_in_city(spark: SparkSession, data_dir: str, city: str = ops.DEFAULT_CITY,
                    output: str | None = None) -> DataFrame:
    """User and stars of every review of a business in ``city``; written as TSV (overwrite)."""
    out = output_dir(spark, "ratings_in_city", output)
    result = store(ops.ratings_in_city(*_inputs(spark, data_dir), city=city), f"{out}/table")
    write_delimited(result, f"{out}/text", mode="overwrite")
    return result


def city_reviewer_profiles(spark: SparkSession, data_dir: str, city: str = ops.DEFAULT_CITY) -> DataFrame:
    """Everyone who reviewed businesses in ``city``, with their review count and mean stars there."""
    return ops.city_reviewer_profiles(*_inputs(spark, data_dir), city=city)


def businesses_in_city(spark: SparkSession, data_dir: str, city: str = ops.DEFAULT_CITY) -> DataFrame:
    return ops.businesses_in_city(read_table(spark, data_dir, "businesses"), city)


def unique_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unique_businesses(read_table(spark, data_dir, "businesses"))


def business_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.business_review_stats(*_inputs(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Review rows naming an unknown business, written to a quarantine table."""
    out = output_dir(spark, "orphan_reviews", output)
    return store(ops.orphan_reviews(*_inputs(spark, data_dir)), f"{out}/quarantine")


def city_top_rated_businesses(spark: SparkSession, data_dir: str, city: str = ops.DEFAULT_CITY,
                              k: int = 10) -> DataFrame:
    return ops.city_top_rated_businesses(*_inputs(spark, data_dir), city=city, k=k)


def category_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_review_counts(*_inputs(spark, data_dir))


def most_active_reviewers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.most_active_reviewers(read_table(spark, data_dir, "reviews"), k=k)


def businesses_reviewed_together(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each business, the ``n`` others with the most reviewers in common."""
    return ops.reviewed_together(read_table(spark, data_dir, "reviews"), n)


# Reference SQL for the jobs above (DuckDB dialect, default parameters).

_RECORD = "concat_ws('::', business_id, address, categories)"

MOST_REVIEWED_BUSINESSES_SQL = """
WITH counts AS (SELECT business_id, count(*) AS review_count FROM reviews GROUP BY business_id),
     records AS (SELECT DISTINCT business_id, address, categories FROM businesses)
SELECT r.business_id, r.address, r.categories, c.review_count
FROM counts c JOIN records r ON c.business_id = r.business_id
ORDER BY c.review_count DESC, r.business_id, r.address, r.categories
LIMIT 10
"""

TOP_RATED_BUSINESSES_SQL = """
WITH means AS (
  SELECT business_id, avg(stars) AS avg_stars FROM reviews GROUP BY business_id
  HAVING avg(stars) IS NOT NULL ORDER BY avg_stars DESC, business_id LIMIT 10),
 records AS (
  SELECT business_id, min(struct_pack(a := address, c := categories)) AS r
  FROM businesses GROUP BY business_id)
SELECT m.business_id, r.r.a AS address, r.r.c AS categories, m.avg_stars
FROM means m LEFT JOIN records r ON m.business_id = r.business_id
"""

RATINGS_IN_CITY_SQL = f"""
SELECT user_id, stars FROM reviews
WHERE business_id IN (SELECT business_id FROM businesses
                      WHERE contains({_RECORD}, 'Palo Alto, CA'))
"""

BUSINESSES_IN_CITY_SQL = f"""
SELECT DISTINCT business_id FROM businesses WHERE contains({_RECORD}, 'Palo Alto, CA')
"""

UNIQUE_BUSINESSES_SQL = """
SELECT business_id, r.a AS address, r.c AS categories, CAST(n AS INTEGER) AS n_records
FROM (SELECT business_id, min(struct_pack(a := address, c := categories)) AS r, count(*) AS n
      FROM businesses GROUP BY business_id)
"""

BUSINESS_REVIEW_STATS_SQL = """
SELECT r.business_id, count(*) AS review_count, count(stars) AS rated_count,
       avg(stars) AS avg_stars,
       bool_or(r.business_id IN (SELECT business_id FROM businesses)) AS has_record
FROM reviews r GROUP BY r.business_id
"""

ORPHAN_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM businesses)
"""

CITY_TOP_RATED_BUSINESSES_SQL = f"""
WITH city AS (SELECT DISTINCT business_id FROM businesses WHERE contains({_RECORD}, 'Palo Alto, CA')),
 stats AS (
  SELECT business_id, avg(stars) AS avg_stars, count(*) AS review_count FROM reviews
  WHERE business_id IN (SELECT business_id FROM city) GROUP BY business_id
  HAVING avg(stars) IS NOT NULL ORDER BY avg_stars DESC, business_id LIMIT 10),
 records AS (
  SELECT business_id, min(struct_pack(a := address, c := categories)) AS r
  FROM businesses GROUP BY business_id)
SELECT s.business_id, r.r.a AS address, r.r.c AS categories, s.avg_stars, s.review_count
FROM stats s LEFT JOIN records r ON s.business_id = r.business_id
"""

CATEGORY_REVIEW_COUNTS_SQL = """
WITH records AS (
  SELECT business_id, min(struct_pack(a := address, c := categories)).c AS categories
  FROM businesses GROUP BY business_id),
 body AS (
  SELECT business_id,
         regexp_replace(regexp_replace(categories, '^List\\(', ''), '\\)$', '') AS b
  FROM records),
 cats AS (
  SELECT DISTINCT business_id, trim(name) AS category
  FROM (SELECT business_id, unnest(string_split(b, ', ')) AS name FROM body)
  WHERE trim(name) <> ''),
 per_business AS (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id)
SELECT category, count(*) AS business_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS review_count
FROM cats LEFT JOIN per_business USING (business_id)
GROUP BY category
"""

MOST_ACTIVE_REVIEWERS_SQL = """
SELECT user_id, count(*) AS review_count, avg(stars) AS avg_stars
FROM reviews GROUP BY user_id ORDER BY review_count DESC, user_id LIMIT 10
"""

CITY_REVIEWER_PROFILES_SQL = f"""
SELECT user_id, count(*) AS review_count, avg(stars) AS avg_stars FROM ({RATINGS_IN_CITY_SQL}) GROUP BY user_id
"""

BUSINESSES_REVIEWED_TOGETHER_SQL = """
WITH pairs AS (SELECT DISTINCT business_id, user_id FROM reviews)
SELECT a.business_id,
       CAST(row_number() OVER (PARTITION BY a.business_id ORDER BY count(*) DESC, b.business_id) AS INTEGER) AS rank,
       b.business_id AS other_id, count(*) AS shared_reviewers
FROM pairs a JOIN pairs b ON a.user_id = b.user_id AND a.business_id <> b.business_id
GROUP BY a.business_id, b.business_id
QUALIFY rank <= 10
"""
