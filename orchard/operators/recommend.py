"""Explicit-feedback matrix factorisation (MLlib ALS): fit, evaluate, recommend.

ALS partitions users and items into blocks and exchanges factor blocks between
iterations, so no user's or item's ratings are gathered in one place; top-n lists
come from ``recommendForAllUsers/Items``, which scores factor blocks against each
other and keeps a bounded top-n per block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.ratings import RATING_COLUMNS, split_ratings, uniform_draw
from orchard.session import run_dir
from orchard.sources.sinks import write_table


def _mirrored(rows: DataFrame) -> DataFrame:
    """Rows with both ids bit-inverted.

    The model cuts equal scores towards the larger id; on inverted ids that is the smaller one.
    """
    return rows.withColumns({c: F.bitwise_not(c) for c in ("user_id", "item_id") if c in rows.columns})


def fit_recommender(train: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01,
                    seed: int = 42) -> ALSModel:
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user_id",
              itemCol="item_id", ratingCol="rating", coldStartStrategy="drop",
              implicitPrefs=False, nonnegative=False)
    return als.fit(_mirrored(train))


def split_and_fit(ratings: DataFrame, seed: int = 42, **params) -> tuple[DataFrame, ALSModel]:
    """The side-tagged split and a model fitted on its train side."""
    split = split_ratings(ratings, seed=seed)
    train = split.where(F.col("side") == "train").drop("side")
    return split, fit_recommender(train, seed=seed, **params)


def predict_ratings(model: ALSModel, test: DataFrame) -> DataFrame:
    """Scores test rows; rows whose user or item was not trained on are dropped."""
    return _mirrored(model.transform(_mirrored(test))).select("user_id", "item_id", "rating", "prediction")


def evaluate_recommender(ratings: DataFrame, seed: int = 42, **params) -> DataFrame:
    """One row: held-out ``rmse``, ``n_scored``, ``n_train``, ``n_test``."""
    split, model = split_and_fit(ratings, seed=seed, **params)
    test = split.where(F.col("side") == "test").drop("side")
    scored = predict_ratings(model, test).select(
        F.lit(None).cast("string").alias("side"),
        ((F.col("rating") - F.col("prediction")) ** 2).alias("sq"))
    marks = split.select("side", F.lit(None).cast("double").alias("sq")).unionByName(scored)
    return marks.agg(
        F.sqrt(F.avg("sq")).alias("rmse"),
        F.count("sq").alias("n_scored"),
        F.count_if(F.col("side") == "train").alias("n_train"),
        F.count_if(F.col("side") == "test").alias("n_test"))


def _ranked(recs: DataFrame, key: str, other: str, n: int) -> DataFrame:
    exploded = _mirrored(recs.select(key, F.explode("recommendations").alias("r")).select(
        key, F.col(f"r.{other}").alias(other), F.col("r.rating").alias("score")))
    order = Window.partitionBy(key).orderBy(F.desc("score"), F.asc(other))
    return (exploded.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n).select(key, "rank", other, "score"))


def recommend_items(model: ALSModel, n: int = 10) -> DataFrame:
    """Top n items per trained user (already-rated items included)."""
    return _ranked(model.recommendForAllUsers(n), "user_id", "item_id", n)


def recommend_users(model: ALSModel, n: int = 10) -> DataFrame:
    """Top n users per trained item."""
    return _ranked(model.recommendForAllItems(n), "item_id", "user_id", n)


def tune_recommender(ratings: DataFrame, ranks: Sequence[int] = (5, 10, 20), regs: Sequence[float] = (0.01, 0.05, 0.1),
                     max_iter: int = 5, seed: int = 42, work_dir: str | None = None) -> DataFrame:
    """Errors of a model for each ``rank`` and ``reg``, and which of them to use.

    Rows are split 60/20/20 into train, validation and test by a hash of their values. Models are
    fitted on train rows and compared by ``validation_rmse``, over the ``n_scored`` validation rows
    whose user and item were trained on; ``baseline_rmse`` is the error there of always predicting the
    mean. The model with the smallest error is ``chosen`` (ties to the smaller rank, then the larger
    reg). Only its ``test_rmse`` is measured, after the choice, so test rows can't affect it. Errors
    are null where there is nothing to score; without train rows the result is empty.
    """
    spark = ratings.sparkSession
    work = work_dir.rstrip("/") if work_dir else run_dir(spark, "tune_recommender")
    draw = uniform_draw(RATING_COLUMNS, seed)
    side = F.when(draw < 0.6, "train").when(draw < 0.8, "validation").otherwise("test")
    split = write_table(ratings.select(*RATING_COLUMNS, side.alias("side")), f"{work}/split")
    train, validation, test = (split.where(F.col("side") == name).drop("side") for name in ("train", "validation", "test"))
    mean = train.agg(F.avg("rating")).first()[0]
    if mean is None:
        return spark.createDataFrame([], _TUNED)

    def errors(model: ALSModel, rows: DataFrame) -> tuple[float | None, int, float | None]:
        off = lambda guess: F.sqrt(F.avg((F.col("rating") - guess)**2))
        return tuple(predict_ratings(model, rows).agg(off(F.col("prediction")), F.count("*"), off(F.lit(mean))).first())

    models = {(rank, reg): fit_recommender(train, rank, max_iter, reg, seed) for rank in ranks for reg in regs}
    found = {key: errors(model, validation) for key, model in models.items()}
    chosen = min(found, key=lambda key: (math.inf if found[key][0] is None else found[key][0], key[0], -key[1]))
    return spark.createDataFrame(
        [(*key, *found[key], key == chosen, errors(models[key], test)[0] if key == chosen else None) for key in found],
        _TUNED)


_TUNED = ("rank int, reg double, validation_rmse double, n_scored long, baseline_rmse double, chosen boolean, "
          "test_rmse double")
