"""Nearest neighbours by inner product, with one vantage-point tree per shard of the vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.shared import table

NEIGHBOURS = 20
SHARD_ROWS = 16_384
QUERY_ROWS = 16_384
LEAF_ROWS = 512
RELAXED = 1.25


class Node(NamedTuple):
    """A leaf has ``rows``; an inner node a vantage row, the median distance to it, and two halves."""

    rows: np.ndarray | None
    vantage: int = -1
    border: float = 0.0
    near: Node | None = None
    far: Node | None = None


class VantageTree:
    """Exact or relaxed search for the largest inner products with the rows of ``vectors``.

    All vectors get one more coordinate that lifts them to the same length, so that
    the largest inner product is the smallest distance and the triangle
    inequality holds.
    """

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        squares = (vectors**2).sum(axis=1)
        self.vectors, self.radius = vectors, float(np.sqrt(squares.max()))
        self.height = np.sqrt(np.maximum(self.radius**2 - squares, 0))
        self.leaf_rows = leaf_rows
        self.root = self._grown(np.arange(len(vectors)))

    def _grown(self, rows: np.ndarray) -> Node:
        if len(rows) <= self.leaf_rows:
            return Node(rows)
        vantage, rest = int(rows[0]), rows[1:]
        products = self.vectors[rest] @ self.vectors[vantage] + self.height[rest] * self.height[vantage]
        distances = np.sqrt(np.maximum(2 * self.radius**2 - 2 * products, 0))
        border = float(np.median(distances))
        near = distances <= border
        if near.all():
            return Node(rows)
        return Node(None, vantage, border, self._grown(rest[near]), self._grown(rest[~near]))

    def search(self, queries: np.ndarray, count: int, relaxed: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``count`` nearest found for each query; -1 where none.

        The nearest comes first, and of equally near ones the smallest row.

        A half is skipped if its border is further away than the worst neighbour
        found so far; ``relaxed`` multiplies the distance to the border, so that
        more is skipped the larger it is, and nothing wrongly at 1.
        """
        self.scale = self.radius / np.maximum(np.sqrt((queries**2).sum(axis=1)), 1e-300)
        self.queries, self.relaxed = queries, relaxed
        self.slack = 1e-12 * self.radius**2 / self.scale
        self.best = np.full((len(queries), count), -np.inf)
        self.found = np.full((len(queries), count), -1)
        self._visit(self.root, np.arange(len(queries)))
        return self.found, self.best

    def _offer(self, asked: np.ndarray, rows: np.ndarray, products: np.ndarray) -> None:
        """Keep the best of what the queries have and these rows; of equal products the smaller row.

        ``products`` may differ from the kept ones in the last digits, so all that
        come close enough are worked out anew in one way.
        """
        count, slack = self.best.shape[1], self.slack[asked]
        least = self.best[asked].min(axis=1) - slack
        if products.shape[1] > count:
            least = np.maximum(least, np.partition(products, -count, axis=1)[:, -count] - slack)
        query, at = np.nonzero(products >= least[:, None])
        if not len(query):
            return
        changed, query = np.unique(query, return_inverse=True)
        asked = asked[changed]
        names = np.concatenate([self.found[asked].ravel(), rows[at]])
        scores = np.concatenate([self.best[asked].ravel(), np.einsum(
            "ij,ij->i", self.queries[asked[query]], self.vectors[rows[at]])])
        query = np.concatenate([np.repeat(np.arange(len(asked)), count), query])
        order = np.lexsort((names, -scores, query))
        first = np.searchsorted(query[order], np.arange(len(asked)))
        top = order[first[:, None] + np.arange(count)]
        self.best[asked], self.found[asked] = scores[top], names[top]

    def _visit(self, node: Node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if node.rows is not None:
            self._offer(asked, node.rows, self.queries[asked] @ self.vectors[node.rows].T)
            return
        products = self.queries[asked] @ self.vectors[node.vantage]
        self._offer(asked, np.array([node.vantage]), products[:, None])
        square = 2 * self.radius**2
        gap = np.sqrt(np.maximum(square - 2 * products * self.scale[asked], 0)) - node.border
        for first, second, side in ((node.near, node.far, gap <= 0), (node.far, node.near, gap > 0)):
            own = asked[side]
            self._visit(first, own)
            worst = np.sqrt(np.maximum(square - 2 * self.best[own].min(axis=1) * self.scale[own], 0))
            # as near as the worst counts, too: its row may be smaller
            self._visit(second, own[np.abs(gap[side]) * self.relaxed <= worst + 1e-9 * self.radius])


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def nearest(vectors: DataFrame, asked: Column, count: int = NEIGHBOURS, relaxed: float = RELAXED) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product for each row where ``asked`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a row is not its own
    neighbour. Null and zero vectors, and those with null or non-finite parts,
    take no part; vectors of different lengths are not compared. Other columns are
    left out. An empty table gives an empty result.

    Every shard indexes all its rows in a tree and answers blocks of queries. Of
    equal vectors the tree holds one, with as many of the smallest ids as a result can
    show; no other copy could enter a result.
    """
    part = F.col("embedding")
    fit = part.isNotNull() & F.exists(part, lambda x: x != 0) & ~F.exists(
        part, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & fit).select(
        "vec_id", part.cast("array<double>").alias("embedding"), F.size(part).alias("size"), asked.alias("asked"))
    total, queries = rows.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-queries // QUERY_ROWS))

    def everywhere(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    place = F.xxhash64("vec_id")
    held = rows.select("vec_id", "embedding", "size", F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
                       everywhere(blocks).alias("block"))
    sent = rows.where("asked").select("vec_id", "embedding", "size", F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
                                      everywhere(shards).alias("shard"))

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        if not own.num_rows or not wanted.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in
                             (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
        ids, values = own.column("vec_id").to_numpy(), matrix(own.column("embedding"))
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order] + 0.0
        _, firsts, copies = np.unique(values.view([("", values.dtype)] * values.shape[1]).ravel(),
                                      return_index=True, return_inverse=True)
        # vectors in the order of their smallest ids, which settles ties
        order = np.argsort(firsts)
        firsts, copies = firsts[order], np.argsort(order)[copies]
        by_vector = np.argsort(copies, kind="stable")
        begins = np.searchsorted(copies[by_vector], np.arange(len(firsts) + 1))
        asked_ids, asked_values = wanted.column("vec_id").to_numpy(), matrix(wanted.column("embedding"))
        # one more than asked for, as a query's own row may be among them
        found, _ = VantageTree(values[firsts]).search(asked_values, count + 1, relaxed)
        query, at = np.nonzero(found >= 0)
        vector = found[query, at]
        scores = np.einsum("ij,ij->i", asked_values[query], values[firsts[vector]])
        sizes = np.minimum(np.diff(begins)[vector], count + 1)
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        query, scores = np.repeat(query, sizes), np.repeat(scores, sizes)
        named = ids[by_vector[np.repeat(begins[vector], sizes) + step]]
        other = named != asked_ids[query]
        query, scores, named = query[other], scores[other], named[other]
        order = np.lexsort((named, -scores, query))
        query, scores, named = query[order], scores[order], named[order]
        top = np.arange(len(query)) - np.searchsorted(query, query) < count
        return pa.table({"query_id": asked_ids[query[top]], "vec_id": named[top], "score": scores[top]})

    key = ("size", "shard", "block")
    found = held.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
