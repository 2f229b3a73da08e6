"""Clusters of any shape: dense points joined by chains of close neighbours.

Points of one small cell are all close to each other, so cells, not points, are
linked: two cells are neighbours if they hold a pair of dense points within the
distance. Connected components of the cells are the clusters. They are first found
within tiles, so that only one link a cell is left to follow across the space.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.operators.components import connected_components
from skewer.operators.outliers import weighted_neighbor_counts
from skewer.operators.tiles import per_tile
from skewer.operators.weights import expand
from skewer.session import new_work_dir


def _cell_links(r: float, side: int):
    """For one tile: links that join cells with points within ``r``, as few as join them all."""
    reach, square = math.floor(r), math.floor(float(r) * float(r))

    def run(near: pa.Table) -> pa.Table:
        x, y = (near.column(name).to_numpy() for name in ("x", "y"))
        order = np.lexsort((y, x))
        x, y = x[order], y[order]
        own = near.column("own").to_numpy()[order]
        nodes, node = np.unique((x // side << 32) + y // side, return_inverse=True)
        left, low = x[0], y.min()
        height = y.max() - low + 1 + 2 * reach + side
        place = lambda x, y: (x - left) * height + y - low + reach
        places = place(x, y)
        x, y, mine = x[own], y[own], node[own]
        pairs = []
        for dx in range(reach + 1):
            dy = math.isqrt(square - dx * dx)
            end = place(x + dx, y + dy)
            # the first point of each row of cells that the column's near part crosses
            for step in range(2 * dy // side + 2):
                start = y - dy if step == 0 else ((y - dy) // side + step) * side
                at = np.searchsorted(places, np.minimum(place(x + dx, start), end + 1))
                met = np.flatnonzero(places[np.minimum(at, len(places) - 1)] <= end)
                met = met[at[met] < len(places)]
                pairs.append(np.unique(mine[met] * len(nodes) + node[at[met]]))
        a, b = np.divmod(np.unique(np.concatenate(pairs)), len(nodes))
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
            while (root != root[root]).any():
                root = root[root]
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table({"src": nodes[linked], "dst": nodes[root[linked]]})

    return run


def density_clusters(points: DataFrame, k: int, r: float) -> DataFrame:
    """``x, y, cluster_x, cluster_y, n_points`` for each point row with ``k`` others within ``r``.

    A cluster is named by its point with the smallest ``x``, then ``y``, and
    counts its rows. ``r`` must be at least 2; points with a null coordinate
    are left out.
    """
    if r < 2:
        raise ValueError("r must be at least 2")
    spark = points.sparkSession
    side = math.floor(r / math.sqrt(2))
    column, row = (F.floor(F.col(name) / side).cast("long") for name in ("x", "y"))
    path = f"{new_work_dir(spark, 'dense-points')}/table"
    (weighted_neighbor_counts(points, r).where(F.col("n_neighbors") >= k)
     .select("x", "y", "w", column.alias("column"), row.alias("row")).write.parquet(path))
    dense = spark.read.schema("x long, y long, w long, column long, row long").parquet(path)
    cell = lambda column, row: F.shiftleft(column, 32) + row

    links = per_tile(dense, math.floor(r), _cell_links(r, side), "src long, dst long")
    placed = (dense.withColumn("node", cell(F.col("column"), F.col("row")))
              .join(connected_components(links), "node", "left")
              .select("x", "y", "w", F.coalesce("component", "node").alias("component")))
    clusters = placed.groupBy("component").agg(F.min(F.struct("x", "y")).alias("first"),
                                               F.sum("w").alias("n_points"))
    return expand(placed.join(clusters, "component").select(
        "x", "y", F.col("first.x").alias("cluster_x"), F.col("first.y").alias("cluster_y"),
        "n_points", "w"))
