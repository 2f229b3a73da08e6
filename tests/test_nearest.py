"""Nearest rectangles against a comparison of every point with every rectangle."""

import math
import random

import pytest

from skewer.operators.nearest import box_levels, near_pairs, nearest_rects
from tests.oracle import assert_same_rows, rows_of_spark

RECTS = "rect_id string, x long, y long, h long, w long"


@pytest.mark.parametrize("seed,cell_size", [(1, 20), (2, 3)])
def test_nearest_rects_equal_brute_force(spark, seed, cell_size):
    rng = random.Random(seed)
    points = [(rng.randint(-50, 900), rng.randint(-50, 900)) for _ in range(250)]
    points += points[:30] + [(5000, -4000), (None, 3), (3, None)]
    rects = [(f"r{i}", rng.randint(0, 800), rng.randint(0, 300), rng.randint(0, 20), rng.randint(0, 5))
             for i in range(60)]
    rects += [("big", 600, 500, 350, 200), ("r9", *rects[10][1:]), ("none", 1, 1, None, 2)]
    rects = list({r[0]: r for r in rects}.values())
    want = []
    for x, y in points:
        if x is not None and y is not None:
            square, rect_id = min((max(rx - x, x - rx - w, 0) ** 2 + max(ry - y, y - ry - h, 0) ** 2, name)
                                  for name, rx, ry, h, w in rects if h is not None)
            want.append((x, y, rect_id, math.sqrt(square)))
    got = nearest_rects(spark.createDataFrame(points, "x long, y long"),
                        spark.createDataFrame(rects + rects[:5], RECTS), cell_size)
    assert_same_rows(rows_of_spark(got), want)


def test_nearest_without_rectangles_or_points(spark):
    points, none = spark.createDataFrame([(1, 2)] * 2, "x long, y long"), spark.createDataFrame([], RECTS)
    assert rows_of_spark(nearest_rects(points, none)) == [(1, 2, None, None)] * 2
    some = spark.createDataFrame([("r", 1, 1, 1, 1)], RECTS)
    assert rows_of_spark(nearest_rects(points.limit(0), some)) == []


def test_far_points_meet_only_the_near_edge_of_many_rectangles(spark):
    boxes = spark.range(10_000).selectExpr(
        "id AS box", "(id % 100) * 10 AS x1", "id div 100 * 10 AS y1", "(id % 100) * 10 + 4 AS x2",
        "id div 100 * 10 + 4 AS y2").localCheckpoint()
    points = spark.range(20).selectExpr("3000 AS x", "id * 50 AS y")
    pairs = near_pairs(points, box_levels(boxes, 10), lambda table, name: table.localCheckpoint()).localCheckpoint()
    assert pairs.select("x", "y").distinct().count() == 20
    assert pairs.count() < 20 * 10_000 / 20
