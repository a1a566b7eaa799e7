"""k-means over item rating vectors (MLlib), cluster listings and within-cluster cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import run_dir
from orchard.sources.sinks import write_table


def fit_clusters(vectors: DataFrame, k: int = 10, max_iter: int = 100, seed: int = 42) -> KMeansModel:
    """Euclidean k-means on the unscaled vectors.

    ``tol=0`` makes training stop only when no centre moves any more (or at
    ``max_iter``), so the final grouping is a fixed point: every item is nearest to
    the mean of its own cluster.
    """
    data = vectors.select("item_id", array_to_vector("features").alias("features"))
    km = KMeans(k=k, maxIter=max_iter, seed=seed, tol=0.0, featuresCol="features",
                predictionCol="cluster", distanceMeasure="euclidean")
    return km.fit(data)


def assign_clusters(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    data = vectors.select("item_id", array_to_vector("features").alias("features"))
    return model.transform(data).select("item_id", F.col("cluster").cast("int").alias("cluster"))


def cluster_assignments(vectors: DataFrame, k: int = 10, max_iter: int = 100, seed: int = 42) -> DataFrame:
    return assign_clusters(fit_clusters(vectors, k, max_iter, seed), vectors)


def cluster_items(vectors: DataFrame, movies: DataFrame, k: int = 10, max_iter: int = 100,
                  per_cluster: int = 5, seed: int = 42) -> DataFrame:
    """Up to ``per_cluster`` catalogue movies (smallest ids) from each cluster.

    Clustering uses every vector; movies are attached afterwards. The row-number
    filter is planned as a window group limit, so each task forwards at most
    ``per_cluster`` rows per cluster to the shuffle.
    """
    assigned = cluster_assignments(vectors, k, max_iter, seed)
    listed = assigned.join(movies, "item_id")
    order = Window.partitionBy("cluster").orderBy("item_id")
    return (listed.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_cluster)
            .select("cluster", "item_id", "title", "genres").orderBy("cluster", "item_id"))


def genre_mix(assigned: DataFrame, movies: DataFrame) -> DataFrame:
    """Share of each genre among the movies of every cluster, and among those of all clusters.

    ``assigned`` has ``item_id`` and ``cluster``; items without a movie are left out. A movie
    counts once for each distinct name between the bars of its ``genres``. What is summed
    over clusters has one row per cluster, or per cluster and genre.
    """
    names = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda name: name != ""))
    listed = assigned.join(movies, "item_id").select("cluster", names.alias("names"))
    sizes = listed.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_items"))
    everything = Window.partitionBy(F.lit(0))
    sizes = sizes.withColumn("n_all", F.sum("n_items").over(everything))
    found = (listed.select("cluster", F.explode("names").alias("genre"))
             .groupBy("cluster", "genre").agg(F.count(F.lit(1)).alias("n_with_genre")))
    overall = F.sum("n_with_genre").over(Window.partitionBy("genre"))
    return (found.withColumn("overall", overall).join(sizes, "cluster")
            .select("cluster", "genre", "n_items", "n_with_genre",
                    (F.col("n_with_genre") / F.col("n_items")).alias("share"),
                    (F.col("overall") / F.col("n_all")).alias("overall_share")))


def cluster_cost(vectors: DataFrame, k: int = 10, max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Per non-empty cluster: member count and sum of squared distances to the members' mean."""
    return grouping_cost(cluster_assignments(vectors, k, max_iter, seed), vectors)


def grouping_cost(assigned: DataFrame, vectors: DataFrame) -> DataFrame:
    """The same for a given grouping (``item_id`` and ``cluster``)."""
    cells = assigned.join(vectors, "item_id").select(
        "item_id", "cluster", F.posexplode("features").alias("dim", "x"))
    means = cells.groupBy("cluster", "dim").agg(F.avg("x").alias("mean"))
    cost = (cells.join(means, ["cluster", "dim"])
            .groupBy("cluster").agg(F.sum((F.col("x") - F.col("mean")) ** 2).alias("cost")))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_items"))
    return sizes.join(cost, "cluster").select("cluster", "n_items", "cost")


def compare_cluster_counts(vectors: DataFrame, counts: Sequence[int] = (2, 5, 10, 20, 40), max_iter: int = 100,
                           seed: int = 42, work_dir: str | None = None) -> DataFrame:
    """Cost and silhouette of a k-means grouping for every k that doesn't exceed the number of items.

    ``k, n_clusters`` (those with members)``, cost`` (sum of squared distances to the members'
    means)``, silhouette``. The silhouette compares an item's mean squared distances to its own and
    to the next cluster. They follow from each cluster's sums, so no pairs of items are
    compared. It is null when there is only one cluster.
    """
    spark = vectors.sparkSession
    work = work_dir.rstrip("/") if work_dir else run_dir(spark, "cluster_counts")
    items = vectors.count()
    measure = ClusteringEvaluator(predictionCol="cluster", featuresCol="features", distanceMeasure="squaredEuclidean")
    rows = []
    for k in counts:
        if k > items:
            continue
        assigned = write_table(cluster_assignments(vectors, k, max_iter, seed), f"{work}/{k}")
        found = grouping_cost(assigned, vectors).agg(F.count("*"), F.sum("cost")).first()
        points = assigned.join(vectors, "item_id").select(
            F.col("cluster").cast("double").alias("cluster"), array_to_vector("features").alias("features"))
        rows.append((k, *found, measure.evaluate(points) if found[0] > 1 else None))
    return spark.createDataFrame(rows, "k int, n_clusters int, cost double, silhouette double")
