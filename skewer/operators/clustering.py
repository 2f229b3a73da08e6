"""Lloyd's k-means from given seed centroids.

Each round assigns every point to its nearest centroid (Euclidean; among
equally near centroids the highest ``cluster_id`` wins) and moves each
centroid to the mean of its points, rounded half to even to two decimals from
the exact mean. A centroid without points disappears for good. Rounds stop
after ``max_iter`` or after the first round that moves no surviving centroid.

Points are collapsed to distinct coordinates with a weight once and cached,
so each round scans the distinct points only. The centroids travel to the
tasks as one constant array: the assignment is a projection without a join. Distances are compared in integer hundredths, so
ties are exact.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewer.functions.rounding import mean_half_even
from skewer.sources.fs import completed_steps
from skewer.operators.spatial import valid_points
from skewer.operators.weights import collapse

SCALE = 100  # centroids carry two decimals: compare distances in hundredths


@dataclass(frozen=True)
class Centroid:
    cluster_id: int
    cx: float
    cy: float
    n: int | None = None


def _scaled(v: float) -> int:
    return int(round(v * SCALE))


def nearest(centroids: list[Centroid]) -> Column:
    """Struct ``(d2, neg_id, cluster_id)`` of the nearest centroid (ties: highest id).

    The centroids are one constant array that the expression loops over, so
    its size does not depend on their number.
    """
    if not centroids:
        raise ValueError("at least one centroid is required")
    table = json.dumps([{"id": c.cluster_id, "x": _scaled(c.cx), "y": _scaled(c.cy)}
                        for c in centroids])
    known = F.from_json(F.lit(table), "array<struct<id: int, x: long, y: long>>")

    def option(c):
        dx, dy = F.col("x") * SCALE - c["x"], F.col("y") * SCALE - c["y"]
        return F.struct((dx * dx + dy * dy).alias("d2"), (-c["id"]).alias("neg_id"),
                        c["id"].alias("cluster_id"))

    return F.array_min(F.transform(known, option))


def near_places(centroids: list[Centroid]):
    """Function of arrays ``x, y``: place of the nearest centroid, highest id first, and ``d2`` as in :func:`nearest`.

    For many points or centroids; it takes a whole batch of points at a time.
    """
    known = sorted(centroids, key=lambda c: -c.cluster_id)
    cx, cy = (np.array([_scaled(v) for v in axis]) for axis in ([c.cx for c in known], [c.cy for c in known]))

    def look(x, y):
        x, y = x * SCALE, y * SCALE
        owner, least = np.zeros(len(x), np.int64), (x - cx[0]) ** 2 + (y - cy[0]) ** 2
        for i in range(1, len(known)):
            d2 = (x - cx[i]) ** 2 + (y - cy[i]) ** 2
            owner[d2 < least] = i
            np.minimum(least, d2, out=least)
        return owner, least

    return look


def assign(points: DataFrame, centroids: list[Centroid], with_distance: bool = False) -> DataFrame:
    """Each point row with ``cluster_id`` (and ``distance`` when asked); no shuffle."""
    best = nearest(centroids)
    df = valid_points(points).withColumn("_best", best)
    out = df.withColumn("cluster_id", F.col("_best.cluster_id").cast("int"))
    if with_distance:
        out = out.withColumn("distance", F.sqrt(F.col("_best.d2").cast("double")) / SCALE)
    return out.drop("_best")


def read_centroids(df: DataFrame) -> list[Centroid]:
    """Collect a centroid table ``cluster_id, cx, cy``."""
    rows = df.select("cluster_id", "cx", "cy").dropna().orderBy("cluster_id").collect()
    return [Centroid(int(r.cluster_id), float(r.cx), float(r.cy)) for r in rows]


def weighted_points(points: DataFrame) -> DataFrame:
    """Distinct points with their number of rows: ``x, y, w``."""
    return collapse(valid_points(points), ["x", "y"])


def step(weighted: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """One round: ``cluster_id, cx, cy, n`` for each centroid that received points."""
    look = near_places(centroids)
    ids = np.array(sorted((c.cluster_id for c in centroids), reverse=True))

    def partial_sums(batches):
        for batch in batches:
            x, y, w = (column.to_numpy() for column in batch.columns)
            if len(x):
                owner = look(x, y)[0]
                order = np.argsort(owner, kind="stable")
                found, starts = np.unique(owner[order], return_index=True)
                sums = [np.add.reduceat(values[order], starts) for values in (x * w, y * w, w)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found], pa.int32()), *map(pa.array, sums)], ["cluster_id", "sx", "sy", "n"])

    places = valid_points(weighted).select(*(F.col(c).cast("long") for c in ("x", "y", "w")))
    sums = (places.mapInArrow(partial_sums, "cluster_id int, sx long, sy long, n long")
            .groupBy("cluster_id").agg(*(F.sum(c).alias(c) for c in ("sx", "sy", "n"))))
    return sums.select("cluster_id", mean_half_even(F.col("sx"), F.col("n")).alias("cx"),
                       mean_half_even(F.col("sy"), F.col("n")).alias("cy"), "n")


@dataclass
class KMeansResult:
    rounds: list[list[Centroid]]
    converged: bool

    @property
    def final(self) -> list[Centroid]:
        return self.rounds[-1] if self.rounds else []

    @property
    def iterations(self) -> int:
        return len(self.rounds)


def _moved(old: list[Centroid], new: list[Centroid]) -> bool:
    before = {c.cluster_id: (c.cx, c.cy) for c in old}
    return any(before.get(c.cluster_id) != (c.cx, c.cy) for c in new)


def _round_path(out_dir: str, r: int) -> str:
    return f"{out_dir.rstrip('/')}/round={r:04d}"


def _load_round(spark: SparkSession, out_dir: str, r: int) -> list[Centroid]:
    rows = spark.read.parquet(_round_path(out_dir, r)).orderBy("cluster_id").collect()
    return [Centroid(int(x.cluster_id), float(x.cx), float(x.cy), int(x.n)) for x in rows]


def kmeans(points: DataFrame, seeds: list[Centroid], max_iter: int = 6,
           out_dir: str | None = None) -> KMeansResult:
    """Run Lloyd rounds from ``seeds``.

    With ``out_dir``, each round's centroids are written to
    ``out_dir/round=NNNN`` and a rerun resumes after the last completed
    round, giving the same final result.
    """
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")
    spark = points.sparkSession
    rounds: list[list[Centroid]] = []
    if out_dir:
        for r in completed_steps(spark, out_dir):
            if r == len(rounds) + 1 and r <= max_iter:
                rounds.append(_load_round(spark, out_dir, r))
    previous = rounds[-1] if rounds else seeds
    converged = len(rounds) >= 1 and not _moved(rounds[-2] if len(rounds) > 1 else seeds,
                                                 rounds[-1])
    if converged or len(rounds) >= max_iter:
        return KMeansResult(rounds, converged)
    weighted = weighted_points(points).persist()
    try:
        while len(rounds) < max_iter and previous:
            result = step(weighted, previous)
            if out_dir:
                path = _round_path(out_dir, len(rounds) + 1)
                result.write.mode("overwrite").parquet(path)
                current = _load_round(spark, out_dir, len(rounds) + 1)
            else:
                current = [Centroid(int(r.cluster_id), float(r.cx), float(r.cy), int(r.n))
                           for r in result.orderBy("cluster_id").collect()]
            rounds.append(current)
            if not _moved(previous, current):
                converged = True
                break
            previous = current
    finally:
        weighted.unpersist()
    return KMeansResult(rounds, converged)


def clusters_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    """``cluster_id, cx, cy, n, iterations, converged`` for the last round."""
    rows = [(c.cluster_id, c.cx, c.cy, c.n, result.iterations, result.converged)
            for c in result.final]
    return spark.createDataFrame(
        rows, "cluster_id int, cx double, cy double, n long, iterations int, converged boolean")


def rounds_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    """``round, cluster_id, cx, cy, n`` for every round run."""
    rows = [(i + 1, c.cluster_id, c.cx, c.cy, c.n)
            for i, cents in enumerate(result.rounds) for c in cents]
    return spark.createDataFrame(rows, "round int, cluster_id int, cx double, cy double, n long")



__all__ = ["Centroid", "KMeansResult", "assign", "clusters_frame", "kmeans", "nearest",
           "read_centroids", "rounds_frame", "step", "weighted_points"]
