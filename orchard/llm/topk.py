"""Exact top-k search by inner product over integer vectors.

Queries are taken in blocks of a fixed size. Every task multiplies a block with tiles of
its own vectors, keeps the best k per query, and the lists of all tasks are merged in
two steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import run_dir
from orchard.sources.sinks import write_table

#: Vectors in a tile; a block's scores of one tile are held in memory.
TILE_ROWS = 4096

#: Stands for the score of a query with itself.
OWN = np.iinfo(np.int64).min


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows of int64, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def tile_scores(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Integer inner products; by floating-point multiplication where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(tile).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ tile.T.astype(np.float64)).astype(np.int64)
    return queries @ tile.T


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the k highest scores and their ids; equal scores by smaller id.

    ``ids`` is one list for all rows, or a list per row. The k-th score of a
    row is found by partial selection, and only columns that can matter are sorted.
    """
    rows, width = scores.shape
    ids = np.broadcast_to(ids, scores.shape)
    if width > 4 * k:
        floor = np.partition(scores, width - k, axis=1)[:, width - k, None]
        keep = scores >= floor
        most = int(keep.sum(axis=1).max())
        if most < width:
            order = np.argsort(~keep, axis=1, kind="stable")[:, :most]
            scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
    order = np.lexsort((ids, ~scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def quantised(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with floor(scale * x) for every component x.

    Rows are left out if the id or vector is null or a component is null or not finite.
    """
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (rows.select(F.col(id_col).cast("long").alias("id"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & value.isNotNull() & finite)
            .select("id", F.transform(value, lambda x: F.floor(x * scale)).alias("vector")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 8192) -> DataFrame:
    """The k highest inner products of every query with all vectors but its own.

    Both tables have ``id`` (long) and ``vector`` (array of long); a shorter vector counts
    as filled up with zeros. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, ties to the smaller id; a query with fewer than k partners gets all of them
    and one without partners gets no row. Several queries with one id count as one, that
    with the lowest vector. ``block_rows`` bounds what is sent to the tasks at once; the vectors are read once per block and are never shuffled.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "top-k")
    queries = write_table(queries.groupBy("id").agg(F.min("vector").alias("vector")), f"{folder}/queries")
    blocks = -(-queries.count() // block_rows)
    lists = []
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toPandas()
        lists.append(write_table(_block_lists(vectors, block, k), f"{folder}/lists-{i}"))
    if not lists:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = reduce(DataFrame.unionByName, lists)
    for keys in (["query_id", F.pmod("task", F.lit(64))], ["query_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def tile_lists(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, tile: np.ndarray,
               k: int, step: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """The best k of one tile for each query; its own vector gets the lowest score there is."""
    lists = []
    for at in range(0, len(query_ids), step):
        scores = tile_scores(queries[at:at + step], tile)
        scores[query_ids[at:at + step, None] == ids] = OWN
        lists.append(best_of(scores, ids, k))
    return tuple(np.concatenate(x) for x in zip(*lists))


def _block_lists(vectors: DataFrame, block, k: int) -> DataFrame:
    """The best k of every task's own vectors, for each query of one block."""
    width = max(map(len, block["vector"]), default=0)
    sent = vectors.sparkSession.sparkContext.broadcast(
        (block["id"].to_numpy(np.int64), _matrix(list(block["vector"]), width)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        best = None
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_ROWS):
                piece = batch.slice(at, TILE_ROWS)
                tile = _matrix([v[:width] for v in piece.column(1).to_pandas()], width)
                found = tile_lists(query_ids, queries, piece.column(0).to_numpy(), tile, k)
                best = best_of(*map(np.hstack, zip(best, found)), k) if best else found
        if best:
            scores, names = best
            rows, columns = np.nonzero(scores != OWN)
            task = np.full(len(rows), TaskContext.get().partitionId())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (query_ids[rows], names[rows, columns], scores[rows, columns], task)],
                ["query_id", "vec_id", "score", "task"])

    return vectors.select("id", "vector").mapInArrow(
        search, "query_id long, vec_id long, score long, task long")
