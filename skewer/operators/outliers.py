"""Distance-based neighbour counts and outliers.

For each point row, its neighbours are the other point rows within Euclidean
distance ``r`` (coincident repeats included). Distinct points with their
multiplicity are dealt out in square tiles, each with the points up to ``r``
outside it. There the points are sorted by column and height: the neighbours of a
point in one column follow each other, so two searches count them, however many
they are. The result equals a brute-force pairwise check and does not depend on
tile borders.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.operators.spatial import valid_points
from skewer.operators.tiles import per_tile
from skewer.operators.weights import collapse, expand


def _check(r, k=0):
    if r is None or k is None:
        raise ValueError("both k and r are required")
    if r < 0:
        raise ValueError("r must be non-negative")
    if k < 0:
        raise ValueError("k must be non-negative")


def _cell(side: int, name: str):
    return F.floor(F.col(name) / side).cast("long")


def _count_neighbors(pts: DataFrame, r: float) -> DataFrame:
    """``x, y, w, n_neighbors`` for each of ``pts`` that is ``asked``, counted against all of them."""
    reach, square = math.floor(r), math.floor(float(r) * float(r))

    def count(near: pa.Table) -> pa.Table:
        x, y, w = (near.column(name).to_numpy() for name in ("x", "y", "w"))
        left, low = x.min(), y.min()
        height = y.max() - low + 1 + 2 * reach
        place = (x - left) * height + y - low + reach
        order = np.argsort(place)
        x, y, w, place = x[order], y[order], w[order], place[order]
        upto = np.concatenate(([0], np.cumsum(w)))
        mine = np.flatnonzero((near.column("own").to_numpy() & near.column("asked").to_numpy())[order])
        n = -np.ones(len(mine), np.int64)
        for dx in range(-reach, reach + 1):
            dy = math.isqrt(square - dx * dx)
            column = place[mine] + dx * height
            n += upto[np.searchsorted(place, column + dy, "right")] - upto[np.searchsorted(place, column - dy)]
        return pa.table({"x": x[mine], "y": y[mine], "w": w[mine], "n_neighbors": n})

    columns = [F.col(name).cast("long") for name in ("x", "y", "w")]
    return per_tile(pts.select(*columns, "asked"), reach, count, "x long, y long, w long, n_neighbors long")


def weighted_neighbor_counts(points: DataFrame, r: float) -> DataFrame:
    """Distinct points ``x, y, w`` with ``n_neighbors`` for each of their rows."""
    _check(r)
    pts = collapse(valid_points(points), ["x", "y"])
    if r < 1:
        # Distinct integer points are at least 1 apart: only repeats are neighbours.
        return pts.withColumn("n_neighbors", F.col("w") - 1)
    return _count_neighbors(pts.withColumn("asked", F.lit(True)), r)


def neighbor_counts(points: DataFrame, r: float) -> DataFrame:
    """One row ``x, y, n_neighbors`` per point row (null coordinates dropped)."""
    return expand(weighted_neighbor_counts(points, r))


def distance_outliers(points: DataFrame, k: int, r: float) -> DataFrame:
    """Point rows with fewer than ``k`` other rows within distance ``r``.

    Both parameters are required and checked before any job runs. A cell of
    side ``floor(r / sqrt(2))`` has a diagonal of at most ``r``, so when it
    holds more than ``k`` point rows each of them has at least ``k``
    neighbours inside it and none can be an outlier (after Knorr and Ng);
    only points of the other cells are tested against their neighbourhood.
    """
    return expand(weighted_outliers(points, k, r))


def weighted_outliers(points: DataFrame, k: int, r: float) -> DataFrame:
    """Distinct outliers ``x, y`` with their number of rows ``w``."""
    _check(r, k)
    pts = collapse(valid_points(points), ["x", "y"])
    if r < 1:
        flagged = pts.where(F.col("w") - 1 < k)
        return flagged.select("x", "y", "w")
    side = max(1, int(math.floor(r / math.sqrt(2))))
    fine = pts.withColumns({"_fx": _cell(side, "x"), "_fy": _cell(side, "y")})
    tested = (fine.groupBy("_fx", "_fy").agg(F.sum("w").alias("_n"))
               .select("_fx", "_fy", (F.col("_n") <= k).alias("asked")))
    flagged = _count_neighbors(fine.join(tested, ["_fx", "_fy"]), r).where(F.col("n_neighbors") < k)
    return flagged.select("x", "y", "w")
