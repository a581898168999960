"""Exact nearest vectors by inner product, with a cover tree over each side.

Queries and data are dealt into blocks, and every pair of blocks is searched on
its own. Both blocks are indexed by a tree whose nodes cover their points within
a radius that shrinks from level to level. A pair of nodes, high up or low, is left
out when not even the best product that the two radii allow reaches the worst k-th
score among the node's queries. The best of all blocks are then merged per query.

Where vectors lie in clusters, most pairs are left out. Where they point in all
directions alike, every query has to meet every vector, and leaves are compared as
one product of matrices.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATA_BLOCK = 8192
QUERY_BLOCK = 4096
LEAF = 1024
FAN_OUT = 16
EXACT = 2.0**52  # whole numbers up to here keep their value as floats


def whole_numbers(vector: str = "embedding", scale: int = 1024) -> Column:
    """floor(scale * x) of every component, null for a vector that is null or has a null or non-finite one."""
    x = F.transform(vector, lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * scale)))


@dataclass
class Node:
    """Points within ``radius`` of ``center``: rows of a leaf, or children."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)

    def best_with(self, other: Node) -> float:
        """No point of this node has a higher product with one of the other; rounding is allowed for."""
        own, far = np.linalg.norm(self.center), np.linalg.norm(other.center)
        best = self.center @ other.center + own * other.radius + self.radius * (far + other.radius)
        return best + 1e-9 * (own + self.radius) * (far + other.radius) + 1e-6


def cover(points: np.ndarray, rows: np.ndarray) -> Node:
    """The tree over ``rows``.

    The centres of a node's children lie more than half its radius apart, and each
    row joins the nearest. Where that takes more than FAN_OUT centres, the points are
    so scattered that smaller balls would hold next to nothing, and no more are made.
    """
    center = points[rows[0]]
    off = ((points[rows] - center) ** 2).sum(axis=1)
    radius = float(np.sqrt(off.max()))
    if len(rows) <= LEAF or not radius:
        return Node(center, radius, rows)
    nearest_center = np.zeros(len(rows), int)
    for child in range(1, FAN_OUT):
        farthest = off.argmax()
        if off[farthest] <= (radius / 2) ** 2:
            break
        to_new = ((points[rows] - points[rows[farthest]]) ** 2).sum(axis=1)
        nearest_center[to_new < off] = child
        off = np.minimum(off, to_new)
    parts = [rows[nearest_center == child] for child in np.unique(nearest_center)]
    return Node(center, radius, rows, [cover(points, part) for part in parts])


class Search:
    """The k best data rows of every query of one pair of blocks."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
        self.query_ids, self.ids, self.k = query_ids, ids, k
        self.query_points, self.points = queries.astype(float), data.astype(float)
        longest = np.linalg.norm(self.query_points, axis=1).max() * np.linalg.norm(self.points, axis=1).max()
        # Products of floats are many times faster, and exact as long as no partial sum passes the bound.
        self.queries, self.data = (self.query_points, self.points) if longest < EXACT else (queries, data)
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.worst = np.full(len(queries), -np.inf)

    def run(self) -> None:
        self.visit(cover(self.query_points, np.arange(len(self.queries))), cover(self.points, np.arange(len(self.data))))

    def visit(self, group: Node, node: Node) -> None:
        """Search ``node`` for all queries of ``group``, unless none can gain; the larger side is opened first."""
        if group.best_with(node) < self.worst[group.rows].min():
            return
        if not group.children and not node.children:
            self.compare(group.rows, node.rows)
        elif not node.children or (group.children and group.radius > node.radius):
            for child in group.children:
                self.visit(child, node)
        else:
            for child in sorted(node.children, key=group.best_with, reverse=True):
                self.visit(group, child)

    def compare(self, group: np.ndarray, rows: np.ndarray) -> None:
        products = self.queries[group] @ self.data[rows].T
        own = self.query_ids[group][:, None] == self.ids[rows]
        query, row = np.nonzero((products >= self.worst[group][:, None]) & ~own)
        if not len(query):
            return
        # Every query keeps the first k of its earlier and new rows, by score and then id.
        queries = np.concatenate([np.repeat(np.arange(len(group)), self.k), query])
        scores = np.concatenate([self.scores[group].ravel(), products[query, row].astype(np.int64)])
        ids = np.concatenate([self.found[group].ravel(), self.ids[rows][row]])
        order = np.lexsort([ids, ~scores, queries])
        first = np.searchsorted(queries[order], np.arange(len(group)))
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[group], self.found[group] = scores[best], ids[best]
        full = self.found[group, -1] != np.iinfo(np.int64).max
        self.worst[group] = np.where(full, self.scores[group, -1], -np.inf)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def nearest(queries: DataFrame, data: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` highest inner products.

    Both tables have vec_id and vector, an array of whole numbers. Ties go to the
    smaller vec_id, and a vector is never its own neighbour. Null vectors and
    vectors without an id take no part; missing components count as 0. Products
    must fit in a long. An empty side gives an empty result.
    """
    valid = "vec_id is not null and vector is not null"
    queries, data = queries.where(valid).select("vec_id", "vector"), data.where(valid).select("vec_id", "vector")
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    data_blocks = max(1, -(-data.count() // DATA_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if left.empty or right.empty:
            return pd.DataFrame({n: pd.Series(dtype="int64") for n in names})
        width = max(left["vector"].map(len).max(), right["vector"].map(len).max())
        task = Search(matrix(left["vector"], width), left["vec_id"].to_numpy(),
                      matrix(right["vector"], width), right["vec_id"].to_numpy(), k)
        task.run()
        at, place = np.nonzero(task.found != np.iinfo(np.int64).max)
        return pd.DataFrame(dict(zip(names, (task.query_ids[at], task.found[at, place], task.scores[at, place]), strict=True)))

    blocks = ["query_block", "data_block"]
    left = dealt(queries, "query_block", query_blocks, "data_block", data_blocks)
    right = dealt(data, "data_block", data_blocks, "query_block", query_blocks)
    found = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
