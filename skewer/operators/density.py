"""Relative density of grid cells.

Points are counted per cell of a bounded square grid (cells outside it and
points with a null coordinate are ignored). A cell's relative density index
is its count divided by the mean count of its adjacent cells (8 inside, 5 on
an edge, 3 in a corner, no wrap-around), empty neighbours counting 0; it is
0 when every neighbour is empty. The grid has a fixed number of cells, so
everything after the first aggregation is small whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewer.functions.grid import cell_id, cell_index, in_extent, n_cells_per_axis

#: (dx, dy) offsets of the eight adjacent cells.
NEIGHBOR_OFFSETS = ((-1, -1), (0, -1), (1, -1), (-1, 0), (1, 0), (-1, 1), (0, 1), (1, 1))


def make_grid(spark: SparkSession, extent: int = 10000, cell_size: int = 2500,
              origin: int = 1) -> DataFrame:
    """The cells tiling ``origin..extent`` squared: cell_id, col, row and bounds."""
    n = n_cells_per_axis(extent, cell_size, origin)
    ids = spark.range(n * n)
    col = (F.col("id") % n).cast("long")
    row = (F.col("id") / n).cast("long")
    x1 = F.lit(origin) + col * cell_size
    y1 = F.lit(origin) + row * cell_size
    return ids.select(cell_id(col, row, n).alias("cell_id"), col.alias("col"),
                      row.alias("row"), x1.alias("x1"), y1.alias("y1"),
                      F.least(x1 + cell_size - 1, F.lit(extent)).alias("x2"),
                      F.least(y1 + cell_size - 1, F.lit(extent)).alias("y2"))


def grid_cells(points: DataFrame, cell_size: int = 20, extent: int = 10000,
               origin: int = 1) -> DataFrame:
    """Each point row with ``col``, ``row`` and ``cell_id``.

    ``col``/``row`` are given for any coordinate; ``cell_id`` is null unless
    both coordinates lie in ``origin..extent``. Null coordinates are dropped.
    """
    n = n_cells_per_axis(extent, cell_size, origin)
    df = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    df = df.withColumns({"col": cell_index("x", cell_size, origin),
                         "row": cell_index("y", cell_size, origin)})
    return df.withColumn("cell_id", F.when(in_extent("x", "y", extent, origin),
                                           cell_id("col", "row", n)))


def cell_counts(points: DataFrame, cell_size: int = 20, extent: int = 10000,
                origin: int = 1) -> DataFrame:
    """Point rows per occupied cell: ``cell_id, n``."""
    return (grid_cells(points, cell_size, extent, origin)
            .where(F.col("cell_id").isNotNull())
            .groupBy("cell_id").agg(F.count(F.lit(1)).alias("n")))


def _col_row(n_cols: int):
    return (((F.col("cell_id") - 1) % n_cols).cast("long"),
            ((F.col("cell_id") - 1) / n_cols).cast("long"))


def cell_neighbors(cells: DataFrame, n_cols: int = 500, n_rows: int | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``cell_id, neighbor_id`` (plus ``keep`` columns) for each cell and adjacent cell."""
    n_rows = n_cols if n_rows is None else n_rows
    col, row = _col_row(n_cols)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in NEIGHBOR_OFFSETS])
    df = cells.select("cell_id", *keep, col.alias("_c"), row.alias("_r"), F.inline(offsets))
    nc, nr = F.col("_c") + F.col("dx"), F.col("_r") + F.col("dy")
    return (df.where(nc.between(0, n_cols - 1) & nr.between(0, n_rows - 1))
            .select("cell_id", cell_id(nc, nr, n_cols).alias("neighbor_id"), *keep))


def _neighbor_count(n_cols: int, n_rows: int):
    col, row = _col_row(n_cols)
    span_c = F.least(col + 1, F.lit(n_cols - 1)) - F.greatest(col - 1, F.lit(0)) + 1
    span_r = F.least(row + 1, F.lit(n_rows - 1)) - F.greatest(row - 1, F.lit(0)) + 1
    return span_c * span_r - 1


def density_from_counts(counts: DataFrame, n_cols: int = 500,
                        n_rows: int | None = None) -> DataFrame:
    """``cell_id, n, density`` for every cell of ``counts``.

    Each occupied cell pushes its count to its neighbours; the sums are
    joined back to the occupied cells, and the number of neighbours follows
    from the cell's position, so empty neighbours need no rows.
    """
    n_rows = n_cols if n_rows is None else n_rows
    pushed = (cell_neighbors(counts, n_cols, n_rows, keep=("n",))
              .groupBy(F.col("neighbor_id").alias("cell_id"))
              .agg(F.sum("n").alias("neighbor_sum")))
    joined = counts.join(pushed, "cell_id", "left")
    k = _neighbor_count(n_cols, n_rows)
    s = F.coalesce("neighbor_sum", F.lit(0))
    density = F.when(s > 0, (F.col("n") * k).cast("double") / s.cast("double")).otherwise(0.0)
    return joined.select("cell_id", "n", density.alias("density"))


def relative_density(points: DataFrame, cell_size: int = 20, extent: int = 10000,
                     origin: int = 1) -> DataFrame:
    """Relative density index of every occupied cell: ``cell_id, n, density``."""
    n = n_cells_per_axis(extent, cell_size, origin)
    return density_from_counts(cell_counts(points, cell_size, extent, origin), n, n)


def top_dense_cells(density: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` cells with the highest index, ties broken by ascending cell id.

    Equal fractions give equal doubles (division is correctly rounded), so
    ordering on the double is exact.
    """
    return (density.orderBy(F.desc("density"), F.asc("cell_id")).limit(k)
            .select("cell_id", "density"))


def dense_cell_neighbors(density: DataFrame, k: int = 50, n_cols: int = 500,
                         n_rows: int | None = None) -> DataFrame:
    """For each of the top ``k`` cells, each neighbour with its own index (0 if empty)."""
    top = top_dense_cells(density, k)
    pairs = cell_neighbors(top, n_cols, n_rows, keep=("density",))
    own = density.select(F.col("cell_id").alias("neighbor_id"),
                         F.col("density").alias("neighbor_density"))
    return (pairs.join(own, "neighbor_id", "left")
            .select("cell_id", "density", "neighbor_id",
                    F.coalesce("neighbor_density", F.lit(0.0)).alias("neighbor_density")))
