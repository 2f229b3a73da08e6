"""Nearest rectangle of every point.

A point is first compared with the rectangles close to its grid cell, in a few rounds of
wider cells; the more rectangles, the narrower the first. A find within reach is final.
The points left over search from wide cells to narrow ones: a cell that holds a rectangle
bounds the distance from above, so all cells that begin beyond the least bound are dropped
before any rectangle is looked at. A point far from everything then meets only the
rectangles on the near edge, not all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewer.functions.grid import cell_index
from skewer.operators.spatial import MAX_FINE_CELLS, cover_cells, valid_points, valid_rects
from skewer.operators.weights import collapse, expand
from skewer.session import new_work_dir

#: How much wider the cells get from level to level.
GROWTH = 4
#: Rounds in which points look around themselves, each with wider cells.
CLOSE_ROUNDS = 3
#: Cells of the widest level, with all of which a point is compared.
WIDEST = 64
#: Boxes are numbered within this many ranges, which leaves numbers of at most 41 bits.
RANGES, NUMBER = 32, 1 << 41
#: Widest first search: a squared distance then fits beside a number in one long.
MAX_REACH = 1000


def _boxes(rects: DataFrame) -> DataFrame:
    """Each different box once, with the first id in character order; ``box`` numbers them in that order."""
    return (valid_rects(rects).where("w >= 0 and h >= 0")
            .select("rect_id", F.col("x").alias("x1"), F.col("y").alias("y1"),
                    (F.col("x") + F.col("w")).alias("x2"), (F.col("y") + F.col("h")).alias("y2"))
            .groupBy("x1", "y1", "x2", "y2").agg(F.min("rect_id").alias("rect_id"))
            .repartitionByRange(RANGES, "rect_id").sortWithinPartitions("rect_id")
            .withColumn("box", F.monotonically_increasing_id()))


def _square(x1, y1, x2, y2) -> Column:
    """Squared distance of the point ``x, y`` to a box."""
    gap = lambda v, low, high: F.greatest(low - F.col(v), F.col(v) - high, F.lit(0))
    dx, dy = gap("x", x1, x2), gap("y", y1, y2)
    return dx * dx + dy * dy


def _apart() -> Column:
    return _square(*map(F.col, ("x1", "y1", "x2", "y2")))


def _within(points: DataFrame, boxes: DataFrame, side: int, reach: int) -> DataFrame:
    """``x, y, key`` for each point and box at most ``reach`` apart; the least key is the nearest box."""
    grown = boxes.select("box", "x1", "y1", "x2", "y2", *(
        cell_index(F.col(v) + by, side).alias(name) for name, v, by in (
            ("c1", "x1", -reach), ("c2", "x2", reach), ("r1", "y1", -reach), ("r2", "y2", reach))))
    spread = (grown.withColumn("col", F.explode(F.sequence("c1", "c2")))
              .withColumn("row", F.explode(F.sequence("r1", "r2"))).drop("c1", "c2", "r1", "r2"))
    placed = points.select("x", "y", cell_index("x", side).alias("col"), cell_index("y", side).alias("row"))
    return (placed.join(spread, ["col", "row"]).where(_apart() <= reach * reach)
            .select("x", "y", (_apart() * NUMBER + F.col("box")).alias("key")))


def _close(points: DataFrame, levels: list[tuple[int, DataFrame]], n: int) -> DataFrame:
    """:func:`_within` for all boxes, reaching half as far as the cells of level ``n`` are wide."""
    reach = min(levels[n][0] // 2 + 1, MAX_REACH)
    small = reduce(DataFrame.union, [boxes for _, boxes in levels[:n + 1]])
    return reduce(DataFrame.union, [_within(points, boxes, side, reach)
                                    for side, boxes in [(levels[n][0], small), *levels[n + 1:]]])


def near_pairs(points: DataFrame, levels: list[tuple[int, DataFrame]], stored) -> DataFrame:
    """``x, y, square, box`` for each point and the boxes that may be nearest to it.

    ``levels`` has the width of cells and the boxes that belong to it, narrow to wide.
    """
    held, cells = [], None
    for n, (side, boxes) in enumerate(levels):
        own = cover_cells(boxes, side).select("col", "row")
        if cells is not None:
            own = own.union(cells.select(*(F.floor(F.col(c) / GROWTH).alias(c) for c in ("col", "row"))))
        cells = stored(own.distinct(), f"cells={n}")
        held.append(cells)
    kept, pairs = points.select("x", "y").crossJoin(held[-1]), []
    for n in reversed(range(len(levels))):
        side, boxes = levels[n]
        low = [F.col(c) * side + 1 for c in ("col", "row")]
        high = [v + side - 1 for v in low]
        far = [F.greatest(F.abs(F.col(v) - a), F.abs(F.col(v) - b)) for v, a, b in zip("xy", low, high)]
        kept = stored(kept.select("x", "y", "col", "row", _square(*low, *high).alias("least"),
                                  (far[0] * far[0] + far[1] * far[1]).alias("most")), f"kept={n}")
        bound = kept.groupBy("x", "y").agg(F.min("most").alias("bound"))
        kept = kept.join(bound, ["x", "y"]).where("least <= bound").select("x", "y", "col", "row")
        pairs.append(kept.join(cover_cells(boxes, side), ["col", "row"]).select(
            "x", "y", _apart().alias("square"), "box"))
        if n:
            inner = held[n - 1].select(F.col("col").alias("c"), F.col("row").alias("r"), *(
                F.floor(F.col(c) / GROWTH).alias(c) for c in ("col", "row")))
            kept = kept.join(inner, ["col", "row"]).select("x", "y", F.col("c").alias("col"), F.col("r").alias("row"))
    return reduce(DataFrame.union, pairs)


def fitting_width(boxes: DataFrame, widest: int) -> int:
    """Width of cells that hold about nine boxes each on average, at most ``widest``."""
    area = (F.max("x2") - F.min("x1") + 1.0) * (F.max("y2") - F.min("y1") + 1.0)
    return max(1, min(widest, round(3 * boxes.agg(F.sqrt(area / F.count("*"))).first()[0])))


def box_levels(boxes: DataFrame, cell_size: int) -> list[tuple[int, DataFrame]]:
    """Widths of cells, each with the boxes that cover few cells of it but many of the one before.

    The last is so wide that all boxes lie in at most :data:`WIDEST` cells.
    """
    x1, y1, x2, y2 = boxes.agg(F.min("x1"), F.min("y1"), F.max("x2"), F.max("y2")).first()
    count = lambda side: ((F.col("x2") - F.col("x1")) / side + 1) * ((F.col("y2") - F.col("y1")) / side + 1)
    levels, side, rest = [], cell_size, F.lit(True)
    while True:
        last = ((x2 - 1) // side - (x1 - 1) // side + 1) * ((y2 - 1) // side - (y1 - 1) // side + 1) <= WIDEST
        fits = F.lit(True) if last else count(side) <= MAX_FINE_CELLS
        levels.append((side, boxes.where(rest & fits)))
        if last:
            return levels
        rest, side = rest & ~fits, side * GROWTH


def nearest_rects(points: DataFrame, rects: DataFrame, cell_size: int = 20) -> DataFrame:
    """``x, y, rect_id, distance`` for each point row; borders belong to a rectangle.

    ``distance`` is Euclidean, 0 inside. Of equally near rectangles the ``rect_id``
    that is first in character order counts. Points with a null coordinate and
    rectangles with a null or negative size are left out. Without any rectangle
    ``rect_id`` and ``distance`` are null.
    """
    if cell_size <= 0:
        raise ValueError("cell_size must be positive")
    spark = points.sparkSession
    folder = new_work_dir(spark, "nearest-rects")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    boxes = stored(_boxes(rects), "boxes")
    left = stored(collapse(valid_points(points), ["x", "y"]), "points")
    if boxes.isEmpty():
        return expand(left.select("x", "y", F.lit(None).cast("string").alias("rect_id"),
                                  F.lit(None).cast("double").alias("distance"), "w"))
    cell_size = fitting_width(boxes, cell_size)
    levels = box_levels(boxes, cell_size)
    number, done = F.col("key") % NUMBER, []
    for n in range(min(CLOSE_ROUNDS, len(levels))):
        near = _close(left, levels, n).groupBy("x", "y").agg(F.min("key").alias("key"))
        seen = stored(left.join(near, ["x", "y"], "left"), f"close={n}")
        done.append(seen.where("key is not null").select(
            "x", "y", "w", ((F.col("key") - number) / NUMBER).cast("long").alias("square"), number.alias("box")))
        left = seen.where("key is null").select("x", "y", "w")
    if not left.isEmpty():
        near = near_pairs(left, levels, stored).groupBy("x", "y").agg(F.min(F.struct("square", "box")).alias("near"))
        done.append(left.join(near, ["x", "y"]).select("x", "y", "w", "near.square", "near.box"))
    return expand(reduce(DataFrame.union, done).join(boxes.select("box", "rect_id"), "box").select(
        "x", "y", "rect_id", F.sqrt("square").alias("distance"), "w"))
