"""k-means that finds its own seeds.

Candidates are drawn in a few rounds, each point with a chance that grows with
its squared distance to the candidates so far, so small groups far from all
others are found too. The points nearest to each candidate form a cell. Many
starts are tried on the cells' means and sizes, which are few at any number of
points; the best start is refined over all points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.functions.hashing import uniform
from skewer.operators.clustering import Centroid, kmeans, near_places, nearest, step, weighted_points

#: Rounds of drawing, and candidates expected from each for every cluster wanted.
ROUNDS, DRAWN = 5, 2
#: Starts tried on the cells.
STARTS = 60


def _numbered(places) -> list[Centroid]:
    return [Centroid(i, round(float(x), 2), round(float(y), 2)) for i, (x, y) in enumerate(places)]


def _with_cost(weighted: DataFrame, centres: list[Centroid]) -> DataFrame:
    """``x, y, cost``: squared distance to the nearest centre, once for each row at the point."""
    look = near_places(centres)

    def costs(batches):
        for batch in batches:
            x, y, w = (column.to_numpy() for column in batch.columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(w * look(x, y)[1].astype(float))], ["x", "y", "cost"])

    return weighted.select(*(F.col(c).cast("long") for c in ("x", "y", "w"))).mapInArrow(
        costs, "x long, y long, cost double")


def draw_candidates(weighted: DataFrame, k: int, seed: int = 0) -> list[Centroid]:
    """About ``ROUNDS * DRAWN * k`` different points of ``weighted``, spread like the points' distances."""
    first = weighted.orderBy(uniform(seed, "x", "y"), "x", "y").select("x", "y").first()
    if first is None:
        return []
    chosen = [tuple(first)]
    for turn in range(1, ROUNDS + 1):
        far = _with_cost(weighted, _numbered(chosen))
        total = far.agg(F.sum("cost")).first()[0]
        if not total:
            break
        drawn = far.where(uniform(seed + turn, "x", "y") * total < DRAWN * k * F.col("cost"))
        chosen += sorted(map(tuple, drawn.select("x", "y").collect()))
    return _numbered(chosen)


def best_start(places: np.ndarray, weights: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """The cheapest ``k`` centres that :data:`STARTS` runs over weighted places lead to."""
    rng = np.random.default_rng(seed)
    squares = lambda centres: ((places[:, None] - centres[None]) ** 2).sum(axis=2)
    best, least = places[:k], np.inf
    for _ in range(STARTS if len(places) > k else 0):
        centres = places[rng.choice(len(places), 1, p=weights / weights.sum())]
        while len(centres) < k:
            chance = squares(centres).min(axis=1) * weights
            centres = np.concatenate((centres, places[rng.choice(len(places), 1, p=chance / chance.sum())]))
        owner = None
        while owner is None or (owner != squares(centres).argmin(axis=1)).any():
            owner = squares(centres).argmin(axis=1)
            held = np.bincount(owner, weights, k)
            sums = np.stack([np.bincount(owner, weights * axis, k) for axis in places.T], axis=1)
            centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
        cost = (squares(centres).min(axis=1) * weights).sum()
        if cost < least:
            best, least = centres, cost
    return best


def _all_used(weighted: DataFrame, centres: list[Centroid], k: int) -> list[Centroid]:
    """``centres`` with the number of rows nearest to each; unused ones give way to the farthest point."""
    while True:
        used = {row.cluster_id: row.n for row in step(weighted, centres).collect()}
        centres = [Centroid(c.cluster_id, c.cx, c.cy, used[c.cluster_id]) for c in centres if c.cluster_id in used]
        if len(centres) == k:
            return centres
        far = weighted.select(F.max(F.struct(nearest(centres)["d2"].alias("d2"), "x", "y")).alias("far")).first().far
        if far.d2 == 0:
            return centres
        centres = _numbered([(c.cx, c.cy) for c in centres] + [(far.x, far.y)])


def kmeans_with_own_seeds(points: DataFrame, k: int = 10, max_iter: int = 10, seed: int = 0) -> list[Centroid]:
    """``k`` centres of low cost, each with the number of rows nearest to it.

    Fewer if there are fewer different points; rows with a null coordinate are left out.
    """
    conf = points.sparkSession.conf
    tasks = max(points.sparkSession.sparkContext.defaultParallelism, int(conf.get("spark.sql.shuffle.partitions")))
    # comparing with many candidates takes long for few bytes, so small tables are spread over all cores too
    weighted = weighted_points(points).repartition(tasks, "x", "y").persist()
    try:
        candidates = draw_candidates(weighted, k, seed)
        if not candidates:
            return []
        cells = step(weighted, candidates).orderBy("cluster_id").collect()
        start = best_start(np.array([(c.cx, c.cy) for c in cells]), np.array([float(c.n) for c in cells]), k, seed)
        centres = _all_used(weighted, _numbered(start), k)
        refined = kmeans(points, centres, max_iter).final
        return _all_used(weighted, _numbered([(c.cx, c.cy) for c in refined]), k)
    finally:
        weighted.unpersist()
