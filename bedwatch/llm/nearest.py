"""Approximate search for the largest inner products with a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast; its size is fixed by ``branches`` and does not grow
with the table. Every row goes to the leaf that it reaches by the nearest centre at each level. A query
walks the tree best bin first: a priority queue holds the open nodes by their product with the query,
and the best is opened next. How many leaves it visits is calibrated on the sample, where the true
neighbours are known: the fewest that reach ``recall``. Leaves with many rows are split into blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwatch.llm.vectors import matrix, usable
from bedwatch.sources.landed import read_table

SAMPLE_ROWS = 10_000
BRANCHES = 12
RECALL = 0.97
BLOCK_ROWS = 8_192
HITS = "query_id bigint, hits array<struct<less:double,vec_id:bigint>>"


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centers = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = _closest(points, centers)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, points)
        n = np.bincount(own, minlength=len(centers))[:, None]
        centers = np.where(n > 0, sums / np.maximum(n, 1), centers)
    return centers


def _closest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin((centers ** 2).sum(axis=1) - 2 * points @ centers.T, axis=1)


class MeansTree:
    """Two levels of centres: ``branches`` nodes with up to ``branches`` leaves each."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.top = _kmeans(sample, branches, rng)
        own = _closest(sample, self.top)
        parts = [_kmeans(sample[own == i], branches, rng) if (own == i).any() else self.top[i:i + 1] for i in range(len(self.top))]
        self.first = np.cumsum([0, *map(len, parts)])
        self.leaves = np.concatenate(parts)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        own, out = _closest(points, self.top), np.zeros(len(points), np.int64)
        for i in np.unique(own):
            low, high = self.first[i], self.first[i + 1]
            out[own == i] = low + _closest(points[own == i], self.leaves[low:high])
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        top, leaves = self.top @ query, self.leaves @ query
        waiting = [(-score, -1, i) for i, score in enumerate(top)]
        heapq.heapify(waiting)
        while waiting:
            _, leaf, node = heapq.heappop(waiting)
            if leaf >= 0:
                yield leaf
                continue
            for child in range(self.first[node], self.first[node + 1]):
                heapq.heappush(waiting, (-leaves[child], child, node))

    def calibrate(self, sample: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
        """The fewest leaves to visit so that ``recall`` of the true ``k`` neighbours in the sample lie in them."""
        leaf, ranks = self.leaf_of(sample), []
        for i in np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int):
            scores = sample @ sample[i]
            scores[i] = -np.inf
            order = np.argsort(list(self.visits(sample[i])))
            ranks.append(order[leaf[np.argsort(-scores)[:min(k, len(sample) - 1)]]])
        return int(np.quantile(np.concatenate(ranks), recall, method="higher")) + 1 if len(sample) > 1 else 1


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL, sample_rows: int = SAMPLE_ROWS, branches: int = BRANCHES) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of about the ``k`` rows with the largest inner products.

    Queries are the rows that meet ``is_query`` (a condition on column vec_id); a query is no candidate of its
    own. Scores are the true products in double precision; equal ones go to the smaller id. Vectors that are
    null, zero, or hold null or non-finite components take no part; short ones count as filled up with zeros.
    A query visits more leaves than calibrated where these hold ``k`` rows or fewer, so small tables give all.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    sampled = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    if not sampled.num_rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = matrix(sampled.column("vector"))
    width = sample.shape[1]
    tree = MeansTree(sample, max(1, min(branches, int((len(sample) / 20) ** 0.5))))
    visits = tree.calibrate(sample, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(matrix(batch.column("vector"), width)[:, :width])
            yield batch.append_column("leaf", pa.array(leaf, pa.int64()))

    held = rows.mapInArrow(placed, "vec_id bigint, vector array<double>, leaf bigint")
    sizes = {r["leaf"]: r["count"] for r in held.groupBy("leaf").count().collect()}  # a row per leaf of the tree
    blocks = {leaf: -(-n // BLOCK_ROWS) for leaf, n in sizes.items()}

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for query in matrix(batch.column("vector"), width)[:, :width]:
                seen, own = 0, []
                for at, leaf in enumerate(shared.value.visits(query)):
                    if at >= visits and seen > k:
                        break
                    seen += sizes.get(leaf, 0)
                    own += [leaf * 2**20 + b for b in range(blocks.get(leaf, 0))]
                chosen.append(own)
            yield batch.append_column("bins", pa.array(chosen, pa.list_(pa.int64())))

    asked = (
        rows.filter(is_query).mapInArrow(routed, "vec_id bigint, vector array<double>, bins array<bigint>")
        .select("vec_id", "vector", F.explode("bins").alias("bin"))
    )
    count = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("leaf"))
    binned = held.select("vec_id", "vector", (F.col("leaf") * 2**20 + F.pmod(F.xxhash64("vec_id"), count)).alias("bin"))

    def scored(queries: pa.Table, points: pa.Table) -> pa.Table:
        if not queries.num_rows or not points.num_rows:
            return empty
        left, right = matrix(queries.column("vector")), matrix(points.column("vector"))
        both = min(left.shape[1], right.shape[1])
        query_ids, ids, out = queries.column("vec_id").to_numpy(), points.column("vec_id").to_numpy(), []
        by_id = np.argsort(ids)
        right, ids = right[by_id, :both], ids[by_id]
        for at in range(0, len(left), 512):
            less = -(left[at:at + 512, :both] @ right.T)
            for own, row in zip(query_ids[at:at + 512], less):
                row[ids == own] = np.inf
                if len(row) > k:
                    near = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1])
                    near = near[np.argsort(row[near], kind="stable")][:k]
                else:
                    near = np.argsort(row, kind="stable")
                out.append([{"less": row[i], "vec_id": ids[i]} for i in near if row[i] != np.inf])
        return pa.table([pa.array(query_ids), pa.array(out, empty.schema.field("hits").type)], schema=empty.schema)

    empty = pa.schema([("query_id", pa.int64()), ("hits", pa.list_(pa.struct([("less", pa.float64()), ("vec_id", pa.int64())])))]).empty_table()
    hits = asked.groupBy("bin").cogroup(binned.groupBy("bin")).applyInArrow(scored, HITS)
    best = hits.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, k).alias("hits"))
    return best.select("query_id", F.posexplode("hits").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors by inner product for every 20th vector of ``embeddings``."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
