"""Business and review operators.

Every ranking aggregates reviews per business first (partial aggregation runs
map-side, so only one row per business and partition is shuffled), cuts to the
top k with ``orderBy().limit()`` (a per-partition top-k, never a global sort),
and only then touches business records. Top-k results have exactly k rows, so
they are broadcast by hint; every other join is left to adaptive execution,
which broadcasts by measured size or splits skewed partitions (one business
holds a large share of all reviews).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import run_dir
from orchard.sources.sinks import write_table

DEFAULT_CITY = "Palo Alto, CA"


def record_text() -> Column:
    """A business record as one string, ``id::address::categories``."""
    return F.concat_ws("::", "business_id", "address", "categories")


def businesses_in_city(businesses: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Distinct ids having any record that contains ``city`` (case-sensitive substring)."""
    return (businesses.where(record_text().contains(city))
            .select("business_id").distinct())


def unique_businesses(businesses: DataFrame) -> DataFrame:
    """One record per id: the smallest (address, categories) in binary order, with the
    number of input rows for the id."""
    best = F.min(F.struct("address", "categories"))
    return (businesses.groupBy("business_id")
            .agg(best.alias("_r"), F.count(F.lit(1)).cast("int").alias("n_records"))
            .select("business_id", "_r.address", "_r.categories", "n_records"))


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewed business: review rows, rows with stars, and mean of non-null stars."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("stars").alias("rated_count"),
        F.avg("stars").alias("avg_stars"),
    )


def business_review_stats(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review statistics for every reviewed id, flagged by whether a record exists."""
    known = businesses.select("business_id").distinct().withColumn("has_record", F.lit(True))
    return (review_stats(reviews).join(known, "business_id", "left")
            .select("business_id", "review_count", "rated_count", "avg_stars",
                    F.coalesce("has_record", F.lit(False)).alias("has_record")))


def _attach_record(top: DataFrame, businesses: DataFrame) -> DataFrame:
    """Left-join a bounded top list to one record per id (smallest address, categories)."""
    ids = F.broadcast(top.select("business_id"))
    records = (businesses.join(ids, "business_id", "left_semi")
               .groupBy("business_id").agg(F.min(F.struct("address", "categories")).alias("_r"))
               .select("business_id", "_r.address", "_r.categories"))
    return F.broadcast(top).join(records, "business_id", "left")


def top_rated_businesses(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the highest mean stars (no minimum count), ranked before the
    record is attached; an id with no record keeps null details."""
    means = (reviews.groupBy("business_id").agg(F.avg("stars").alias("avg_stars"))
             .where(F.col("avg_stars").isNotNull()))
    top = means.orderBy(F.desc("avg_stars"), F.asc("business_id")).limit(k)
    return (_attach_record(top, businesses)
            .select("business_id", "address", "categories", "avg_stars")
            .orderBy(F.desc("avg_stars"), F.asc("business_id")))


def most_reviewed_businesses(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct business records with the most review rows; the limit applies
    after the join, so an id with two records can fill two places."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_count"))
    order = [F.desc("review_count"), F.asc("business_id"), F.asc("address"), F.asc("categories")]
    return (counts.join(businesses.distinct(), "business_id")
            .select("business_id", "address", "categories", "review_count")
            .orderBy(*order).limit(k))


def ratings_in_city(reviews: DataFrame, businesses: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """User and stars of every review row of a business in ``city``; a bag, nothing deduplicated."""
    ids = businesses_in_city(businesses, city)
    return reviews.join(ids, "business_id", "left_semi").select("user_id", "stars")


def city_reviewer_profiles(reviews: DataFrame, businesses: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Per reviewer of businesses in ``city``: review rows there and the mean of their non-null stars."""
    return (ratings_in_city(reviews, businesses, city).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_stars")))


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review rows whose business id has no record (repeats kept)."""
    return (reviews.join(businesses.select("business_id"), "business_id", "left_anti")
            .select("review_id", "user_id", "business_id", "stars"))


def city_top_rated_businesses(reviews: DataFrame, businesses: DataFrame,
                              city: str = DEFAULT_CITY, k: int = 10) -> DataFrame:
    """The k best-rated ids among those in ``city``, with one record and the review count."""
    ids = businesses_in_city(businesses, city)
    stats = (reviews.join(ids, "business_id", "left_semi")
             .groupBy("business_id")
             .agg(F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("review_count"))
             .where(F.col("avg_stars").isNotNull()))
    top = stats.orderBy(F.desc("avg_stars"), F.asc("business_id")).limit(k)
    return (_attach_record(top, businesses)
            .select("business_id", "address", "categories", "avg_stars", "review_count")
            .orderBy(F.desc("avg_stars"), F.asc("business_id")))


def parse_categories(categories: Column) -> Column:
    """``List(a, b)`` text to an array of trimmed, non-empty names."""
    body = F.regexp_replace(F.regexp_replace(categories, r"^List\(", ""), r"\)$", "")
    names = F.transform(F.split(body, ", "), lambda s: F.trim(s))
    return F.filter(names, lambda s: s != "")


def category_review_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category: distinct businesses having it and review rows of those businesses."""
    records = unique_businesses(businesses)
    cats = (records.select("business_id", F.explode(F.array_distinct(parse_categories(F.col("categories"))))
                           .alias("category")))
    per_business = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    return (cats.join(per_business, "business_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("business_count"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("review_count")))


def most_active_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k reviewers with the most review rows, with their mean non-null stars."""
    return (reviews.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_stars"))
            .orderBy(F.desc("review_count"), F.asc("user_id")).limit(k))


#: Reviewer and business pairs in one part of the businesses. There are up to ``MOST_PARTS`` parts of
#: at least the first size, and more only where parts would exceed the second.
SMALL_PART, LARGE_PART, MOST_PARTS = 200_000, 5_000_000, 16


def _most_shared(n: int, at_once: int = 4_000_000):
    """Per business of ``left``, the ``n`` of ``right`` with the most reviewers in common.

    Both hold ``business`` and its ``users``, as numbers. About ``at_once`` common reviewers are
    counted together, so that memory stays bounded.
    """
    def best(row: np.ndarray, other: np.ndarray, shared: np.ndarray) -> np.ndarray:
        # Most pairs share one reviewer; of these, only a business's first n can be among its best.
        singles = np.concatenate([[0], np.cumsum(shared == 1)])
        kept = np.flatnonzero((shared > 1) | (singles[1:] - singles[np.searchsorted(row, row)] <= n))
        kept = kept[np.lexsort((other[kept], -shared[kept], row[kept]))]
        return kept[np.arange(len(kept)) - np.searchsorted(row[kept], row[kept]) < n]

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"business": [], "other": [], "shared": []}, dtype="int64")]
        if left.empty or right.empty:
            return found[0]
        right = right.sort_values("business")
        ids, others = left["business"].to_numpy(), right["business"].to_numpy()
        reviewers = np.concatenate(right["users"].to_numpy())
        by_user = np.argsort(reviewers, kind="stable")
        reviewers = reviewers[by_user]
        reviewed = np.repeat(np.arange(len(others)), right["users"].map(len))[by_user]
        users = np.concatenate(left["users"].to_numpy())
        rows = np.repeat(np.arange(len(ids)), left["users"].map(len))
        first = np.searchsorted(reviewers, users)
        common = np.searchsorted(reviewers, users, "right") - first
        batch = np.cumsum(np.bincount(rows, common, len(ids))) // at_once
        ends = np.searchsorted(rows, np.flatnonzero(np.diff(batch, append=-1)), "right")
        for a, b in zip([0, *ends], ends):
            times = common[a:b]
            places = np.arange(times.sum()) + np.repeat(first[a:b] - np.cumsum(times) + times, times)
            pairs, shared = np.unique(np.repeat(rows[a:b], times) * len(others) + reviewed[places], return_counts=True)
            row, other = np.divmod(pairs, len(others))
            real = ids[row] != others[other]
            row, other, shared = row[real], other[real], shared[real]
            top = best(row, other, shared)
            found.append(pd.DataFrame({"business": ids[row[top]], "other": others[other[top]], "shared": shared[top]}))
        return pd.concat(found)
    return count


def reviewed_together(reviews: DataFrame, n: int = 10, busy: int | None = None, work_dir: str | None = None,
                      parts: int | None = None) -> DataFrame:
    """Per business, the ``n`` others that share the most reviewers with it: ``business_id, rank,
    other_id, shared_reviewers`` (ties to the smaller other id).

    Businesses are dealt into ``parts``, and each task compares two parts. It counts common reviewers
    in memory and returns only each business's best, so the pairs of businesses, whose number
    grows with the square of a reviewer's businesses, are never shuffled or stored. ``busy`` once set
    apart the reviewers of many businesses; it is still accepted, but all are now counted alike.
    """
    work = work_dir.rstrip("/") if work_dir else run_dir(reviews.sparkSession, "reviewed_together")
    pairs = write_table(reviews.select("business_id", "user_id").dropna().distinct(), f"{work}/pairs")
    if parts is None:
        size = pairs.count()
        parts = max(1, min(MOST_PARTS, size // SMALL_PART), math.ceil(size / LARGE_PART))
    # Numbers take less room than ids; those of businesses have the order of their ids.
    number = F.monotonically_increasing_id()
    names = write_table(pairs.select("business_id").distinct().orderBy("business_id")
                        .withColumn("business", number), f"{work}/businesses")
    users = write_table(pairs.select("user_id").distinct().withColumn("user", number), f"{work}/users")
    reviewers = write_table(pairs.join(users, "user_id").join(names, "business_id").groupBy("business")
                            .agg(F.collect_list("user").alias("users")), f"{work}/reviewers")
    part, every = F.pmod(F.xxhash64("business"), F.lit(parts)), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = reviewers.select(part.cast("int").alias("a"), every.alias("b"), "business", "users")
    right = reviewers.select(every.alias("a"), part.cast("int").alias("b"), "business", "users")
    best = (left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
            .applyInPandas(_most_shared(n), "business long, other long, shared long"))
    order = Window.partitionBy("business").orderBy(F.desc("shared"), "other")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .join(names, "business").join(names.toDF("other_id", "other"), "other")
            .select("business_id", "rank", "other_id", F.col("shared").alias("shared_reviewers")))
