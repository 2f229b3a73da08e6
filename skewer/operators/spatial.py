"""Point-in-rectangle joins on a uniform grid.

A range join between points and rectangles has no equality to hash on, so
Spark would plan it as a nested loop. Giving every point its one grid cell
and copying every rectangle to each cell its closed box touches turns it into
an equi-join on ``(col, row)`` with a residual containment test. A point
lies in exactly one cell, so each (point, rectangle) pair is produced once,
and the result does not depend on the cell size. Repeated points are joined
once with their multiplicity and expanded afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.functions.grid import cell_index
from skewer.operators.dedupe import once_per_key
from skewer.operators.weights import collapse, expand

Window = tuple[int, int, int, int]


def _check_window(window: Window) -> Window:
    x1, y1, x2, y2 = window
    if x1 > x2 or y1 > y2:
        raise ValueError("window must be (x1, y1, x2, y2) with x1 <= x2 and y1 <= y2")
    return window


def valid_points(points: DataFrame) -> DataFrame:
    """Point rows with both coordinates present."""
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def valid_rects(rects: DataFrame) -> DataFrame:
    """Rectangles once per ``rect_id``, without a null corner, height or width."""
    df = rects.where(F.col("rect_id").isNotNull() & F.col("x").isNotNull()
                     & F.col("y").isNotNull() & F.col("h").isNotNull()
                     & F.col("w").isNotNull())
    return once_per_key(df, "rect_id")


def with_corners(rects: DataFrame) -> DataFrame:
    """Add ``x1, y1, x2, y2``; the box covers ``[x, x+w] x [y, y+h]``."""
    return rects.withColumns({
        "x1": F.col("x"), "y1": F.col("y"),
        "x2": F.col("x") + F.col("w"), "y2": F.col("y") + F.col("h")})


def points_in_window(points: DataFrame, window: Window) -> DataFrame:
    """Point rows inside the closed window, repeats kept."""
    x1, y1, x2, y2 = _check_window(window)
    return valid_points(points).where(F.col("x").between(x1, x2) & F.col("y").between(y1, y2))


def rects_in_window(rects: DataFrame, window: Window) -> DataFrame:
    """Rectangles whose closed box meets the closed window, with their corners.

    A true interval-overlap test: rectangles crossing or enclosing the window
    count although none of their corners lies inside it.
    """
    wx1, wy1, wx2, wy2 = _check_window(window)
    meets = ((F.col("x") <= wx2) & (F.col("x") + F.col("w") >= wx1)
             & (F.col("y") <= wy2) & (F.col("y") + F.col("h") >= wy1))
    return with_corners(valid_rects(rects.where(meets))).select("rect_id", "x1", "y1", "x2", "y2")


def assign_cells(points: DataFrame, cell_size: int, origin: int = 1) -> DataFrame:
    """Add the grid ``col`` and ``row`` of each point; no shuffle."""
    return points.withColumns({"col": cell_index("x", cell_size, origin),
                               "row": cell_index("y", cell_size, origin)})


def cover_cells(rects: DataFrame, cell_size: int, origin: int = 1) -> DataFrame:
    """One row per rectangle and grid cell its closed box touches (adds ``col, row``)."""
    r = rects if "x2" in rects.columns else with_corners(rects)
    return (r.withColumn("col", F.explode(F.sequence(cell_index("x1", cell_size, origin),
                                                     cell_index("x2", cell_size, origin))))
            .withColumn("row", F.explode(F.sequence(cell_index("y1", cell_size, origin),
                                                    cell_index("y2", cell_size, origin)))))


#: Fine cells a rectangle may cover before it is joined on the coarse grid.
MAX_FINE_CELLS = 256
#: Side of a coarse cell in fine cells.
COARSE_FACTOR = 32


def _boxes(rects: DataFrame) -> DataFrame:
    return valid_rects(rects).select(
        "rect_id", F.col("x").alias("x1"), F.col("y").alias("y1"),
        (F.col("x") + F.col("w")).alias("x2"), (F.col("y") + F.col("h")).alias("y2"))


def _n_cells(cell_size: int):
    return ((cell_index("x2", cell_size) - cell_index("x1", cell_size) + 1)
            * (cell_index("y2", cell_size) - cell_index("y1", cell_size) + 1))


def _contained(joined: DataFrame) -> DataFrame:
    return joined.where(F.col("x").between(F.col("x1"), F.col("x2"))
                        & F.col("y").between(F.col("y1"), F.col("y2"))
                        ).select("rect_id", "x", "y", "w")


def _weighted_pairs(points: DataFrame, rects: DataFrame, cell_size: int) -> DataFrame:
    """(rect_id, x, y, w) for each distinct point and rectangle containing it."""
    return _box_pairs(points, _boxes(rects), cell_size)


def _box_pairs(points: DataFrame, boxes: DataFrame, cell_size: int) -> DataFrame:
    """(rect_id, x, y, w) for boxes ``rect_id, x1, y1, x2, y2`` given once per id.

    Two grid levels bound the copies of a rectangle: one covering at most
    ``MAX_FINE_CELLS`` cells joins on the fine grid, a larger one on a grid
    ``COARSE_FACTOR`` times coarser. A point has one cell per level and a
    rectangle belongs to one level, so every pair is produced once.
    """
    coarse_size = cell_size * COARSE_FACTOR
    pts = collapse(valid_points(points), ["x", "y"])
    boxes = boxes.withColumn("_fine", _n_cells(cell_size) <= MAX_FINE_CELLS)
    fine = cover_cells(boxes.where("_fine").drop("_fine"), cell_size)
    fine_pairs = _contained(assign_cells(pts, cell_size).join(fine, ["col", "row"]))
    large = boxes.where("NOT _fine").drop("_fine")
    coarse = cover_cells(large, coarse_size)
    coarse_pairs = _contained(assign_cells(pts, coarse_size).join(coarse, ["col", "row"]))
    return fine_pairs.unionByName(coarse_pairs)


def spatial_join(points: DataFrame, rects: DataFrame, cell_size: int = 20) -> DataFrame:
    """One row ``(rect_id, x, y)`` per point row and rectangle containing it.

    Borders are included and a repeated point yields its rows once per
    repeat. Any coordinates work, also negative ones.
    """
    if cell_size <= 0:
        raise ValueError("cell_size must be positive")
    return expand(_weighted_pairs(points, rects, cell_size))


def spatial_join_window(points: DataFrame, rects: DataFrame, window: Window,
                        cell_size: int = 20) -> DataFrame:
    """:func:`spatial_join` for points inside ``window``; both inputs pruned first."""
    if cell_size <= 0:
        raise ValueError("cell_size must be positive")
    pts = points_in_window(points, window)
    return expand(_box_pairs(pts, rects_in_window(rects, window), cell_size))


def rect_point_counts(points: DataFrame, rects: DataFrame, cell_size: int = 20) -> DataFrame:
    """Number of point rows inside each rectangle, zero included."""
    counts = (_weighted_pairs(points, rects, cell_size)
              .groupBy("rect_id").agg(F.sum("w").alias("n_points")))
    return (valid_rects(rects).select("rect_id").join(counts, "rect_id", "left")
            .select("rect_id", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points")))
