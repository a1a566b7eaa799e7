"""Communities of the friendship graph, by moves that raise modularity.

Modularity compares the links inside groups with those to be expected from the members'
degrees. Every turn offers each node the group among its neighbours' that raises it most.
Moves of one turn don't know of each other, so only a third of the nodes, drawn anew each
time, may move at once. When few still want to, each group becomes a node, and whole groups move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.graph import neighbours
from orchard.session import run_dir
from orchard.sources.sinks import write_table

#: A level ends when a smaller share of its nodes than this wants to move.
SETTLED = 0.01


def _moved(links: DataFrame, state: DataFrame, twice: int, seed: int) -> DataFrame:
    """The nodes' groups after one turn, and which nodes would like to move on.

    ``links`` has ``x``, ``y`` and ``weight`` in both directions (groups that became nodes also have
    one to themselves, so that every node is listed), ``state`` has ``node``, ``degree``
    and ``community``, and ``twice`` is the sum of all degrees.
    """
    totals = state.groupBy("community").agg(F.sum("degree").alias("total"), F.count("*").alias("members"))
    offered = (links.join(state.select(F.col("node").alias("y"), "community"), "y")
               .groupBy("x", "community").agg(F.sum(F.when(F.col("x") != F.col("y"), F.col("weight")).otherwise(0)).alias("weight")))
    current = (state.withColumnRenamed("community", "current")
               .join(totals.toDF("current", "own_total", "own_members"), "current"))
    options = offered.join(totals, "community").join(current, F.col("x") == F.col("node"))
    own = F.col("community") == F.col("current")
    gain = lambda weight, others: weight - F.col("degree") * others / F.lit(float(twice))
    best = F.struct(gain(F.col("weight"), F.col("total")).alias("gain"), (-F.col("community")).alias("low"), "members")
    found = (options.groupBy("node", "degree", "current", "own_total", "own_members")
             .agg(F.max(F.when(~own, best)).alias("best"), F.sum(F.when(own, F.col("weight")).otherwise(0)).alias("inside")))
    here = gain(F.col("inside"), F.col("own_total") - F.col("degree"))
    # Of two nodes without a group only one may join the other, or they would swap places.
    swap = (F.col("best.members") == 1) & (F.col("own_members") == 1) & (-F.col("best.low") > F.col("current"))
    wants = F.coalesce((F.col("best.gain") > here + 1e-9) & ~swap, F.lit(False))
    drawn = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(3)) == 0
    group = F.when(wants & drawn, -F.col("best.low")).otherwise(F.col("current"))
    return found.select("node", "degree", group.alias("community"), wants.alias("wants"))


def friend_communities(adjacency: DataFrame, turns: int = 8, work_dir: str | None = None) -> DataFrame:
    """Every user with a friend, and the smallest id in the user's ``community``.

    Two users are friends when either lists the other. A level takes ``turns`` turns at most. Each
    turn is written to the work folder, so a lost executor repeats one turn at most.
    """
    work = work_dir.rstrip("/") if work_dir else run_dir(adjacency.sparkSession, "friend_communities")
    links = write_table(neighbours(adjacency).withColumn("weight", F.lit(1).cast("long")), f"{work}/links")
    users = links.select(F.col("x").alias("user_id"), F.col("x").alias("label")).distinct()
    twice = links.count()
    level = 0
    while True:
        state = write_table(links.groupBy(F.col("x").alias("node")).agg(F.sum("weight").alias("degree"))
                            .withColumn("community", F.col("node")), f"{work}/level-{level}")
        nodes = state.count()
        for turn in range(turns):
            state = write_table(_moved(links, state, twice, 100 * level + turn), f"{work}/level-{level}-{turn}")
            if state.where("wants").count() <= SETTLED * nodes:
                break
        groups = state.select("node", "community")
        users = write_table(users.join(groups, F.col("label") == F.col("node"))
                            .select("user_id", F.col("community").alias("label")), f"{work}/users-{level}")
        if groups.select("community").distinct().count() == nodes:
            break
        links = write_table(
            links.join(groups.toDF("x", "a"), "x").join(groups.toDF("y", "b"), "y")
            .groupBy(F.col("a").alias("x"), F.col("b").alias("y")).agg(F.sum("weight").alias("weight")), f"{work}/links-{level}")
        level += 1
    names = users.groupBy("label").agg(F.min("user_id").alias("community"))
    return users.join(names, "label").select("user_id", "community")
