"""Nearest neighbours by cosine over a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under its leaf. A search visits
leaves best bin first, through a priority queue over the distances to the centres, and visits
as many as the recall asked for took on the sample. Leaves are compared block by block, so
one leaf may hold any share of the vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows the tree is fitted on, at most about, and the queries that calibrate the search.
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
LEAF_SAMPLE = 64
TARGET_RECALL = 0.97
#: Vectors and queries compared at once.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024


class KMeansTree:
    def __init__(self, sample: np.ndarray, seed: int = 7):
        self._random = np.random.default_rng(seed)
        self.centres: list[np.ndarray] = []  # of each inner node's children
        self.children: list[list[int]] = []  # inner nodes count from 0, leaves down from -1
        self.n_leaves = 0
        self.root = self._grow(sample)

    def _grow(self, points: np.ndarray) -> int:
        if len(points) > LEAF_SAMPLE:
            centres = points[self._random.choice(len(points), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = (points @ centres.T).argmax(axis=1)
                means = [points[nearest == k].mean(axis=0) for k in np.unique(nearest)]
                centres = unit(np.array(means))
            nearest = (points @ centres.T).argmax(axis=1)
            if len(np.unique(nearest)) > 1:
                node = len(self.centres)
                self.centres.append(centres)
                self.children.append([])
                self.children[node] = [self._grow(points[nearest == k])
                                       for k in range(len(centres))]
                return node
        self.n_leaves += 1
        return -self.n_leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        at = np.full(len(points), self.root)
        while (inner := at >= 0).any():
            for node in np.unique(at[inner]):
                here = np.flatnonzero(at == node)
                nearest = (points[here] @ self.centres[node].T).argmax(axis=1)
                at[here] = np.array(self.children[node])[nearest]
        return -at - 1

    def best_leaves(self, point: np.ndarray) -> Iterator[int]:
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -node - 1
            else:
                for near, child in zip((self.centres[node] @ point).tolist(), self.children[node],
                                       strict=True):
                    heapq.heappush(queue, (-near, child))

    def visits(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Leaves to visit so that the sample's own searches find this share of neighbours.

        The searches are drawn from the different vectors of the sample, so that neither the order
        of the rows nor a large group of copies decides how far all others are searched.
        """
        different = np.unique(sample.round(9), axis=0, return_index=True)[1]
        n, leaf = min(CALIBRATION_QUERIES, len(different)), self.leaf_of(sample)
        ranks = []
        for i in self._random.choice(different, n, replace=False) if n else []:
            near = sample @ sample[i]
            near[i] = -2
            order = {leaf_id: rank for rank, leaf_id in enumerate(self.best_leaves(sample[i]), 1)}
            ranks += [order[leaf[j]] for j in np.argsort(-near)[:min(k, len(sample) - 1)]]
        return int(np.quantile(ranks, recall, method="higher")) if ranks else 1


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers, not all zero, of the commonest length."""
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select("vec_id", v.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0))
    length = good.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size(v) == (length["n"] if length else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` nearest other rows of each row where ``is_query`` holds: ``query_id``, ``rank``,
    ``vec_id``, ``score`` (the cosine, of the original vectors in double precision).

    Ties go to the smaller id. Rows without a usable vector take no part; rows that share a
    query's id count as the query's own, and a repeated id is listed once.
    """
    good, spark = usable(vectors), vectors.sparkSession
    total = good.count()
    share = min(1.0, SAMPLE_ROWS / max(1, total))
    chosen = good.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Rows of one id are not each other's neighbours, so they must not calibrate the search.
    chosen = chosen.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).toArrow().sort_by("vec_id")
    sample = unit(matrix(chosen["embedding"])) if total else np.zeros((0, 1))
    tree = KMeansTree(sample)
    visits = tree.visits(sample, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf_of(column: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaf_of(unit(np.stack(column)))) if len(column) else pd.Series(
            [], dtype="int32")

    filed = good.withColumn("leaf", leaf_of("embedding"))
    # An id with vectors in several leaves counts in the first, so that sums count no id twice.
    first = F.col("leaf") == F.min("leaf").over(Window.partitionBy("vec_id"))
    places = filed.groupBy("vec_id", "leaf").count().withColumn("first", first.cast("long"))
    sizes = places.groupBy("leaf").agg(F.sum("count").alias("n"), F.sum("first").alias("ids")).collect()
    counts, ids_in = {r["leaf"]: r["n"] for r in sizes}, {r["leaf"]: r["ids"] for r in sizes}

    @F.pandas_udf("array<int>")
    def leaves_for(column: pd.Series) -> pd.Series:
        found = []
        for point in column:
            leaves, held = [], 0
            for leaf in shared.value.best_leaves(point / np.linalg.norm(point)):
                if len(leaves) >= visits and held > k:
                    break
                leaves.append(leaf)
                held += ids_in.get(leaf, 0)
            found.append(leaves)
        return pd.Series(found)

    queries = good.where(is_query).dropDuplicates(["vec_id"])
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
                           F.explode(leaves_for("embedding")).alias("leaf"))
    asked_of = {r["leaf"]: r["count"] for r in asked.groupBy("leaf").count().collect()}
    # Blocks of each leaf: there are at most as many leaves as sampled rows.
    blocks = spark.createDataFrame(
        [(leaf, -(-n // BLOCK_VECTORS), -(-asked_of.get(leaf, 1) // BLOCK_QUERIES))
         for leaf, n in counts.items()], "leaf int, v_blocks int, q_blocks int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def one(id_: str, n: str) -> Column:
        return F.pmod(F.xxhash64(id_), F.col(n)).cast("int")

    filed = filed.join(F.broadcast(blocks), "leaf").select(
        "vec_id", "embedding", "leaf", one("vec_id", "v_blocks").alias("v"), every("q_blocks").alias("q"))
    asked = asked.join(F.broadcast(blocks), "leaf").select(
        "query_id", "query", "leaf", one("query_id", "q_blocks").alias("q"), every("v_blocks").alias("v"))

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(queries):
            ids, asked_ids = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            points, targets = matrix(rows["embedding"]), matrix(queries["query"])
            norms = np.sqrt((points * points).sum(axis=1))
            rough = unit(targets) @ (points / norms[:, None]).T
            rough[asked_ids[:, None] == ids] = -2
            # A repeated id takes one of the k places, with its best row.
            by_id = np.argsort(ids, kind="stable")
            starts = np.unique(ids[by_id], return_index=True)[1]
            repeated = len(starts) < len(ids)
            for i, target in enumerate(targets):
                each = np.maximum.reduceat(rough[i][by_id], starts) if repeated else rough[i]
                at = max(0, len(each) - k)
                least = max(np.partition(each, at)[at], -1.5)
                near = np.flatnonzero(rough[i] >= least - 1e-9)
                # Equal vectors must score the same to the last bit, whatever block they are in.
                score = (points[near] * target).sum(axis=1) / (
                    norms[near] * np.sqrt((target * target).sum()))
                best = np.lexsort((ids[near], -score))
                if repeated:
                    best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])]
                best = best[:k]
                found.append((np.full(len(best), asked_ids[i]), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    key = ["leaf", "v", "q"]
    found = filed.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
