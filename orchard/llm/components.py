"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import run_dir
from orchard.sources.sinks import write_table


def _min_neighbour(links: DataFrame) -> DataFrame:
    """The links (u, v) with ``low``, the smallest of u and all its neighbours."""
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(low, "u").withColumn("low", F.least("u", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two long columns, ``a`` and ``b``; repeated links and loops are
    allowed and rows with a null are ignored. The result has ``node`` and ``root``, one
    row per node that has a link to another node. An empty table gives an empty result.

    Each round replaces a node's links by links to its smallest neighbour, first for its
    larger neighbours and then for the smaller ones, until every component is a star.
    The number of rounds grows with the logarithm of a component's diameter. A round is
    written to shared storage, so a lost executor repeats one round at most.
    """
    folder = run_dir(links.sparkSession, "components")
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    edges = write_table(edges.distinct(), f"{folder}/0")
    state, turn = None, 0
    while True:
        turn += 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _min_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _min_neighbour(large.where("u != v").distinct())
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).where("u != v")
        edges = write_table(small.distinct(), f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
