"""k-means without given seeds, on small sets of made-up points with known best clusters."""

import random

import numpy as np

from skewer.operators.clustering import Centroid, near_places, nearest
from skewer.operators.seeding import kmeans_with_own_seeds


def found(spark, points, k):
    return kmeans_with_own_seeds(spark.createDataFrame(points, "x long, y long"), k)


def cost(points, centres):
    return sum(min((x - a) ** 2 + (y - b) ** 2 for a, b in centres) for x, y in points)


def test_finds_groups_of_very_different_size(spark):
    rng = random.Random(4)
    middles = [(rng.randrange(10) * 1000, 1000 * i) for i in range(6)]
    points, want = [], []
    for i, (x, y) in enumerate(middles):
        group = [(x + rng.randint(-9, 9), y + rng.randint(-9, 9)) for _ in range(3 if i == 0 else 300 * i)]
        points += group
        want.append(tuple(sum(axis) / len(group) for axis in zip(*group)))
    got = found(spark, points + [(None, 5), (5, None)], 6)
    assert sorted(c.n for c in got) == [3, 300, 600, 900, 1200, 1500]
    assert cost(points, [(c.cx, c.cy) for c in got]) <= 1.001 * cost(points, want)


def test_counts_belong_to_the_returned_centres(spark):
    rng = random.Random(5)
    points = [(rng.randint(0, 99), rng.randint(0, 99)) for _ in range(800)]
    got = found(spark, points, 4)
    assert sum(c.n for c in got) == 800
    for c in got:
        near = [all((x - c.cx) ** 2 + (y - c.cy) ** 2 < (x - o.cx) ** 2 + (y - o.cy) ** 2 for o in got if o != c)
                for x, y in points]
        assert sum(near) <= c.n
    # four squares of side 50 are the best four clusters of an even square
    assert cost(points, [(c.cx, c.cy) for c in got]) <= 1.1 * cost(points, [(25, 25), (25, 75), (75, 25), (75, 75)])


def test_fewer_positions_than_clusters(spark):
    got = found(spark, [(1, 1)] * 5 + [(2, 2)] + [(90000, -7)] * 2, 10)
    assert sorted((c.cx, c.cy, c.n) for c in got) == [(1, 1, 5), (2, 2, 1), (90000, -7, 2)]
    assert found(spark, [(None, 1)], 3) == []


def test_batches_of_points_find_the_same_centres_as_the_expression(spark):
    centres = [Centroid(i, x, y) for i, (x, y) in enumerate([(0.0, 0.0), (10.0, 0.0), (10.0, 0.0), (3.25, 7.5)])]
    places = [(x, y) for x in range(-3, 14) for y in range(-3, 10)]
    want = spark.createDataFrame(places, "x long, y long").select("x", "y", nearest(centres).alias("c")).collect()
    owner, least = near_places(centres)(*np.array([(r.x, r.y) for r in want]).T)
    assert [(3 - o, d) for o, d in zip(owner, least)] == [(r.c.cluster_id, r.c.d2) for r in want]
