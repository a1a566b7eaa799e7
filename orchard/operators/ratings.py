"""Rating-table operators: deduplication, validation, per-item statistics and the
reproducible train/test split.

All reductions are keyed aggregations with map-side partial aggregation (``max``
of a ``(ts, rating)`` struct picks the latest rating), so a hot item - one item
holds a tenth of all rows - is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]
#: Accepted rating values: 0.5 to 5.0 in half steps.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user, item): greatest ``ts``, ties to the greatest rating."""
    best = F.max(F.struct("ts", "rating"))
    return (ratings.groupBy("user_id", "item_id").agg(best.alias("b"))
            .select("user_id", "item_id", "b.rating", "b.ts"))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rating rows into ``(accepted, rejected)``; rejected rows carry ``reason``.

    Reasons by priority: ``bad_rating`` (not a half step in 0.5..5), ``unknown_item``
    (no catalogue row), ``repeat`` (each extra copy of an identical row). Identical rows
    are counted once per distinct row and re-expanded, so the checks run per distinct
    row and no group of copies is gathered in one place.
    """
    copies = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    known = movies.select(F.col("item_id").cast("long").alias("_item"), F.lit(True).alias("_known"))
    checked = copies.join(known, F.col("item_id").cast("long") == F.col("_item"), "left")
    expanded = checked.select(*RATING_COLUMNS, "_known",
                              F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    reason = (F.when(~F.col("rating").isin(VALID_RATINGS), F.lit("bad_rating"))
              .when(F.col("_known").isNull(), F.lit("unknown_item"))
              .when(F.col("_copy") > 1, F.lit("repeat")))
    judged = expanded.select(*RATING_COLUMNS, reason.alias("reason"))
    accepted = judged.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
    rejected = judged.where(F.col("reason").isNotNull())
    return accepted, rejected


def item_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every catalogue movie with its number of (latest) ratings and their mean."""
    stats = (latest_ratings(ratings).groupBy(F.col("item_id").cast("long").alias("item_id"))
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    return (movies.join(stats, "item_id", "left")
            .select("item_id", "title", "genres",
                    F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"), "avg_rating"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k catalogue movies with the highest mean latest rating (no minimum count)."""
    stats = (latest_ratings(ratings).groupBy(F.col("item_id").cast("long").alias("item_id"))
             .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings")))
    return (stats.join(movies, "item_id")
            .select("item_id", "title", "genres", "avg_rating", "n_ratings")
            .orderBy(F.desc("avg_rating"), F.asc("item_id")).limit(k))


def uniform_draw(cols: list[str], seed: int) -> Column:
    """A pseudo-random number in [0, 1) determined only by the row's values and ``seed``."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return (h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))


def split_ratings(ratings: DataFrame, fractions: tuple[float, float] = (0.6, 0.4),
                  seed: int = 42) -> DataFrame:
    """Every row with ``side`` = ``train`` or ``test``, drawn from a hash of its values.

    Unlike ``randomSplit``, the draw does not depend on partitioning or row order.
    """
    cut = fractions[0] / (fractions[0] + fractions[1])
    side = F.when(uniform_draw(RATING_COLUMNS, seed) < cut, F.lit("train")).otherwise(F.lit("test"))
    return ratings.select(*RATING_COLUMNS, side.alias("side"))
