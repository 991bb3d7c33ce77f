"""Exact search for the largest inner products with ball trees.

Rows are dealt over shards by a hash of their id, so that copies of one vector spread evenly. Each shard
builds a ball tree: no row in a ball has a larger product with q than q * centre + |q| * radius. A query
opens balls in the order of that bound and stops at the first whose bound is below its k-th best score.

Queries search their own shard first. The k-th score found there is a floor that goes with them to all
other shards, where most balls fall below it at once and only rows that reach it are returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedwatch.llm.vectors import matrix, usable
from bedwatch.sources.landed import read_table

SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192
LEAF_ROWS = 64
HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class BallTree:
    """Balls over the rows of ``points``, halved along the axis of largest spread down to LEAF_ROWS rows."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        centers, radii = [], []
        waiting = [(0, len(points), None)]
        while waiting:
            start, end, parent = waiting.pop()
            own = points[self.order[start:end]]
            center = own.mean(axis=0)
            node = len(self.spans)
            self.spans.append((start, end))
            self.children.append(None)
            centers.append(center)
            radii.append(np.sqrt(((own - center) ** 2).sum(axis=1).max()))
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            if end - start > LEAF_ROWS:
                axis, half = np.argmax(own.std(axis=0)), (end - start) // 2
                self.order[start:end] = self.order[start:end][np.argpartition(own[:, axis], half)]
                waiting += [(start, start + half, node), (start + half, end, node)]
        self.centers, self.radii = np.array(centers), np.array(radii)
        self.points = points[self.order]

    def search(self, ids: np.ndarray, query: np.ndarray, query_id: int, k: int, floor: float) -> list[tuple[int, int]]:
        """Up to ``k`` pairs (score, -id) of the best rows that reach ``floor``, without the query's own row."""
        bounds = self.centers @ query + self.radii * np.sqrt(query @ query)
        bounds += 1e-9 * (1 + np.abs(bounds))  # rounding must not hide a row
        best: list[tuple[int, int]] = []
        balls = [(-bounds[0], 0)]
        while balls:
            bound, node = heapq.heappop(balls)
            if -bound < floor:
                break
            if below := self.children[node]:
                for child in below:
                    heapq.heappush(balls, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            scores = self.points[start:end] @ query
            for i in np.flatnonzero(scores >= floor):
                row = (int(scores[i]), -int(ids[self.order[start + i]]))
                if row[1] == -query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, row)
                else:
                    heapq.heappushpop(best, row)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def _search_shard(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Hits of each query in the shard and block that it names."""

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return HITS.empty_table()
        points = matrix(held.column("vector"))
        wanted = matrix(asked.column("vector"), points.shape[1])
        points = np.pad(points, ((0, 0), (0, wanted.shape[1] - points.shape[1])))
        tree, ids, found = BallTree(points), held.column("vec_id").to_numpy(), []
        for query_id, query, floor in zip(asked.column("vec_id").to_pylist(), wanted, asked.column("floor").to_pylist()):
            hits = tree.search(ids, query, query_id, k, -np.inf if floor is None else floor)
            found += [(query_id, -minus, score) for score, minus in hits]
        return pa.table([pa.array(x, pa.int64()) for x in zip(*found)], schema=HITS) if found else HITS.empty_table()

    queries, rows = (x.toDF(*x.columns) for x in (queries, rows))  # both come from one table; new names keep their columns apart
    return queries.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64, id_col: str = "vec_id",
                 vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` rows with the largest inner products for each query.

    Components x count as floor(scale * x), and their magnitude stays below a million, so scores are exact.
    Queries are the rows that meet ``is_query`` (a condition on column vec_id); a query is no candidate of
    its own. Equal scores go to the smaller id. Null vectors and those with null or non-finite components
    take no part; short vectors count as filled up with zeros. With fewer than ``k`` candidates all are returned.
    """
    whole = usable(vectors, id_col, vector_col).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    shards = max(1, -(-whole.count() // shard_rows))
    whole = whole.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    asked = whole.filter(is_query)
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
    rows = whole.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    home = _search_shard(asked.withColumn("floor", F.lit(None).cast("double")), rows, k).checkpoint()
    if shards == 1:
        hits = home
    else:
        floors = home.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor"))
        away = (
            asked.withColumnRenamed("shard", "own").join(floors, F.col("vec_id") == F.col("query_id"), "left")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("shard != own")
        )
        hits = home.unionByName(_search_shard(away.select("vec_id", "vector", "shard", "block", "floor"), rows, k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer inner products for every 20th vector of ``embeddings``."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
