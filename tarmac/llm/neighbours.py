"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots. Vectors are posted
in the inverted files of those pivots with the place each pivot takes. A query
reads the files of its own pivots, ranks the vectors found there by footrule
distance between the two orders, and the nearest share is ranked again by exact
cosine in double precision.

Vectors are dealt into shards that each hold their own pivots and files, and
queries run in blocks against every shard, so no task grows with the table.
Of equal vectors in a shard only the smallest ids can be among the nearest, so
only those are kept. Null or zero vectors and those with null or non-finite
components take no part; vectors are compared with those of their own length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import by_part

SHARD = 8192            # vectors in a shard
QUERIES = 1024          # queries in a block
PIVOTS = 256
PREFIX = 32             # nearest pivots that represent a vector
SHARE = 0.35            # of a shard, ranked again exactly


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / norms


def _orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    near = (vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))) @ pivots.T
    return np.argsort(-near, axis=1, kind="stable")[:, :prefix]


class PermutationIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, share: float = SHARE):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        _, group = np.unique(vectors, axis=0, return_inverse=True)
        by_group = np.argsort(group.ravel(), kind="stable")
        first = np.searchsorted(group.ravel()[by_group], group.ravel()[by_group], "left")
        keep = np.sort(by_group[np.arange(len(ids)) - first <= k])  # one more than k: a query may be among them
        self.ids, self.vectors, self.k = ids[keep], vectors[keep], k
        distinct = self.vectors[np.unique(group.ravel()[keep], return_index=True)[1]]
        pivots = distinct[np.random.default_rng(0).permutation(len(distinct))[:PIVOTS]]
        self.pivots = pivots / np.sqrt((pivots**2).sum(axis=1, keepdims=True))
        self.prefix = min(PREFIX, len(pivots))
        nearest = _orders(self.vectors, self.pivots, self.prefix)
        posted = np.argsort(nearest.ravel(), kind="stable")
        self.rows, self.places = posted // self.prefix, posted % self.prefix
        self.files = np.searchsorted(nearest.ravel()[posted], np.arange(len(pivots) + 1))
        self.again = max(16 * k, int(share * len(self.ids)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray):
        """Query, neighbour and cosine of the ``k`` nearest found for each query."""
        for name, query, nearest in zip(query_ids, queries, _orders(queries, self.pivots, self.prefix)):
            spans = [slice(self.files[p], self.files[p + 1]) for p in nearest]
            rows = np.concatenate([self.rows[s] for s in spans])
            # The footrule distance falls by this much for each pivot that both orders hold.
            gain = np.concatenate([self.prefix - np.maximum(self.places[s], at) for at, s in enumerate(spans)])
            near = np.bincount(rows, gain, len(self.ids))
            near[self.ids == name] = -1
            some = np.argpartition(-near, self.again)[: self.again] if self.again < len(near) else np.arange(len(near))
            some = np.sort(some[near[some] >= 0])
            score = _cosines(self.vectors[some], query)
            best = np.lexsort((self.ids[some], -score))[: self.k]
            for i in best:
                yield name, self.ids[some[i]], score[i]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest other rows."""
    value = F.col("value")
    rows = (vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("value"),
                           F.coalesce(is_query, F.lit(False)).alias("query"))
            .where("vec_id IS NOT NULL AND value IS NOT NULL")
            .where(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists(value, lambda x: x != 0)))
    size = rows.agg(F.count("*").alias("n"), F.sum(F.col("query").cast("long")).alias("queries")).first()
    shards, blocks = size["n"] // SHARD + 1, (size["queries"] or 0) // QUERIES + 1
    shard, block = (F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int") for seed, n in ((1, shards), (2, blocks)))
    part = F.xxhash64(F.size("value"), "shard", "block").alias("part")
    held = rows.withColumn("shard", shard).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        part, F.lit(False).alias("query"), "vec_id", "value")
    asked = rows.where("query").withColumn("block", block).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).select(part, F.lit(True).alias("query"), "vec_id", "value")

    def search(batches):
        for cell in by_part(batches):
            ids, query = cell.column("vec_id").to_numpy(), cell.column("query").to_numpy()
            values = cell.column("value").combine_chunks().flatten().to_numpy(False).reshape(len(ids), -1)
            if query.all() or not query.any():
                continue
            found = list(PermutationIndex(ids[~query], values[~query], k).search(ids[query], values[query]))
            if found:
                a, b, score = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(score, pa.float64())],
                                                 ["query_id", "vec_id", "score"])

    found = (held.unionByName(asked).repartition(shards * blocks, "part").sortWithinPartitions("part")
             .mapInArrow(search, "query_id long, vec_id long, score double").distinct())
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
