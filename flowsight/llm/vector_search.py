"""Exact search for the largest inner products with ball trees.

Vectors are dealt into shards and queries into blocks; each pair of them is one task. A task builds
a ball tree over its shard and sends the block's queries down together: the inner product of a
query with any vector of a ball is at most that with the ball's centre plus its radius times the
query's length. The child with the higher bound comes first, and a query leaves a ball whose
bound is below the k-th score it has. One shard is searched first and its k-th scores are
shared with all others, so that most balls are closed from the start.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.llm.tables import numbered, stored

SHARD_ROWS, BLOCK_QUERIES, LEAF = 25_000, 4_000, 256
NO_SCORE = -(2**62)


class BallTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        self.nodes: list[tuple] = []  # centre, radius, rows of a leaf or None, children
        if len(ids):
            self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        away = np.sqrt(((points - centre) ** 2).sum(axis=1))
        node = len(self.nodes)
        self.nodes.append(())
        if len(rows) <= LEAF or away.max() < 1e-9:
            self.nodes[node] = (centre, away.max(), rows, ())
            return node
        one = points[away.argmax()]
        other = points[((points - one) ** 2).sum(axis=1).argmax()]
        side = np.argsort(points @ (other - one), kind="stable")
        half = len(rows) // 2
        self.nodes[node] = (centre, away.max(), None, (self._build(np.sort(rows[side[:half]])), self._build(np.sort(rows[side[half:]]))))
        return node

    def search(self, ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query up to ``k`` (scores, ids), best first; only scores of at least ``known`` count."""
        queries = queries.astype(np.float64)
        length = np.sqrt((queries**2).sum(axis=1))
        scores, found = np.full((len(queries), k), NO_SCORE), np.full((len(queries), k), np.iinfo(np.int64).max)

        def bound(node: int, rows: np.ndarray) -> np.ndarray:
            centre, radius = self.nodes[node][:2]
            return queries[rows] @ centre + radius * length[rows] + 1e-6 * (1 + length[rows])

        def visit(node: int, rows: np.ndarray) -> None:
            rows = rows[bound(node, rows) >= np.maximum(scores[rows, -1], known[rows])]
            if not len(rows):
                return
            _, _, leaf, children = self.nodes[node]
            if leaf is None:
                for child in sorted(children, key=lambda c: -bound(c, rows).sum()):
                    visit(child, rows)
                return
            for part in range(0, len(leaf), 4 * LEAF):
                some = leaf[part : part + 4 * LEAF]
                new = np.rint(queries[rows] @ self.vectors[some].T).astype(np.int64)
                new[ids[rows][:, None] == self.ids[some]] = NO_SCORE
                better = new.max(axis=1) >= np.maximum(scores[rows, -1], known[rows])
                at, new = rows[better], new[better]
                both = np.hstack([scores[at], new]), np.hstack([found[at], np.where(new > NO_SCORE, self.ids[some], np.iinfo(np.int64).max)])
                best = np.lexsort((both[1], -both[0]), axis=1)[:, :k]
                scores[at], found[at] = (np.take_along_axis(x, best, axis=1) for x in both)

        if self.nodes and len(queries):
            visit(0, np.arange(len(queries)))
        return scores, found


def usable(vector: Column) -> Column:
    """Neither null nor empty, nor with a null, NaN or infinite component."""
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(plain & (F.size(vector) > 0), F.lit(False))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query.

    Both tables have ``id`` (whole number) and ``vector`` (array of whole numbers), all vectors of
    one length. A vector never matches the query with its own id; equal scores go to the smaller
    id; rows with a null in either column take no part; repeated rows count once. Different vectors
    of one id are candidates, and queries with ranks of their own, each.
    """
    clean = lambda df: df.select("id", "vector").where("id is not null and vector is not null").distinct()
    vectors, queries = stored(clean(vectors), "vectors"), numbered(stored(clean(queries), "vector_queries"), "id", "query")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    asked = queries.select("query", "id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def search(questions: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if questions.empty or shard.empty:
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = questions["id"].to_numpy()
        scores, found = BallTree(shard["id"].to_numpy(), np.stack(shard["vector"])).search(ids, np.stack(questions["vector"]), questions["known"].to_numpy(), k)
        real = scores > NO_SCORE
        sizes = real.sum(axis=1)
        return pd.DataFrame({"query": np.repeat(questions["query"].to_numpy(), sizes), "query_id": np.repeat(ids, sizes), "vec_id": found[real], "score": scores[real]})

    def searched(questions: DataFrame, part: DataFrame, places: Column) -> DataFrame:
        left = questions.select("query", "id", "vector", "known", "block", places.alias("shard")).groupBy("shard", "block")
        right = part.select("id", "vector", "shard", every(blocks).alias("block")).groupBy("shard", "block")
        return left.cogroup(right).applyInPandas(search, "query long, query_id long, vec_id long, score long")

    first = stored(searched(asked.withColumn("known", F.lit(NO_SCORE)), dealt.where("shard = 0"), F.lit(0)), "first_scores")
    found = first
    if shards > 1:
        reached = first.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).alias("known"))
        bounded = asked.join(reached, "query", "left").withColumn("known", F.coalesce("known", F.lit(NO_SCORE)))
        found = first.union(searched(bounded, dealt.where("shard > 0"), F.explode(F.sequence(F.lit(1), F.lit(shards - 1)))))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
