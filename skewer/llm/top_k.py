"""Exact search for the highest inner products, by MaxScore over shards.

Vectors are dealt to shards, queries to blocks, and every shard meets every
block once. A shard keeps one posting list for each dimension, with the highest
and lowest value in it. For a query these give a bound on what each dimension
can add. The dimensions of highest bounds are *essential*: their postings are
traversed for all vectors. The others, whose bounds together could not change
the order by much, are probed only for vectors that can still reach the k-th
best score. The best of each shard are merged for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, on average.
SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096

#: Dimensions probed between two looks at which vectors are still competitive.
PROBE = 8


def quantised(vector: Column, scale: int = 64) -> Column:
    """Whole-number vector floor(scale * x); null if the vector cannot take part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Shard:
    """Posting lists by dimension: ``postings[d]`` holds every vector's value there."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T)
        self.high, self.low = self.postings.max(axis=1), self.postings.min(axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, ties to the smaller id; exact."""
        bounds = np.maximum(query * self.high, query * self.low)
        order = np.argsort(-bounds, kind="stable")
        rest = np.concatenate((np.cumsum(bounds[order][::-1])[::-1], [0]))
        others = self.ids != query_id
        # the k-th best of a few vectors is a floor for the k-th best of all
        seed = np.flatnonzero(others)[:8 * k]
        scores = query @ self.postings[:, seed]
        floor = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
        spread = rest[0] - rest
        essential = max(PROBE, int(np.searchsorted(spread, (rest[0] - floor) / 2)))
        lists = order[:essential]
        score = query[lists] @ self.postings[lists]
        alive = np.flatnonzero(others & (score + rest[min(essential, len(order))] >= floor))
        score = score[alive]
        for at in range(essential, len(order), PROBE):
            lists = order[at:at + PROBE]
            score = score + query[lists] @ self.postings[np.ix_(lists, alive)]
            left = rest[min(at + PROBE, len(order))]
            if len(score) > k:
                floor = max(floor, np.partition(score, -k)[-k] + _least(bounds, query, self, order,
                                                                         at + PROBE))
            keep = score + left >= floor
            alive, score = alive[keep], score[keep]
        best = np.lexsort((self.ids[alive], -score))[:k]
        return self.ids[alive[best]], score[best]


def _least(bounds, query, shard: Shard, order, at: int) -> float:
    """The least that the dimensions from ``at`` on can add."""
    lists = order[at:]
    return float(np.minimum(query[lists] * shard.high[lists], query[lists] * shard.low[lists]).sum())


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector has zeros at the end."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _search_shard(key, vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    width = max([1, *map(len, vectors["values"]), *map(len, queries["values"])])
    found = []
    if len(vectors):
        shard = Shard(vectors["vec_id"].to_numpy(), _matrix(vectors["values"], width))
        for query_id, query in zip(queries["vec_id"], _matrix(queries["values"], width)):
            ids, scores = shard.search(query_id, query, k)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids,
                                       "score": scores.astype(np.int64)}))
    return (pd.concat(found) if found
            else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64"))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS,
           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and whole-number ``values``; rows without values
    take no part, and a query never finds its own id. Scores are exact while
    they stay below 2**53. Every query has to meet every vector, so the work
    grows with both; it is dealt out evenly as pairs of a shard and a block,
    each of bounded size.
    """
    vectors, queries = (t.select("vec_id", "values").where("vec_id is not null and values is not null")
                        for t in (vectors, queries))
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-queries.count() // block_rows) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("shard", deal(shards)).withColumn("block", each(blocks))
    right = queries.withColumn("block", deal(blocks)).withColumn("shard", each(shards))
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        lambda key, a, b: _search_shard(key, a, b, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
