"""Neighbours found tile by tile against a comparison of all points."""

import random

import pytest

from skewer.operators.outliers import neighbor_counts
from tests.oracle import rows_of_spark


@pytest.mark.parametrize("r", [1, 7.5, 60])
def test_counts_equal_brute_force_without_a_join(spark, r):
    rng = random.Random(5)
    points = [(rng.randint(-260, 260), rng.randint(-30, 230)) for _ in range(400)]
    points += points[:40] + [(200, y) for y in range(190, 210)]
    counted = neighbor_counts(spark.createDataFrame(points, "x long, y long"), r)
    # joined pairs of neighbours would grow with the square of the density
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
    near = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= r * r
    assert sorted(rows_of_spark(counted)) == sorted((*p, sum(near(p, q) for q in points) - 1) for p in points)
