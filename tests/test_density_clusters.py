import random

import pytest

from skewer.operators import density_clusters as clusters
from skewer.operators.density_clusters import density_clusters
from tests.oracle import rows_of_spark


def brute_force(points, k, r):
    points = [p for p in points if None not in p]
    near = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= r * r
    dense = [p for p in points if sum(near(p, q) for q in points) > k]
    left, out = set(dense), []
    while left:
        cluster, edge = set(), [min(left)]
        while edge:
            p = edge.pop()
            if p in left:
                left.remove(p)
                cluster.add(p)
                edge += [q for q in left if near(p, q)]
        rows = [p for p in dense if p in cluster]
        out += [(*p, *min(cluster), len(rows)) for p in rows]
    return sorted(out)


@pytest.mark.parametrize("r", [2, 5, 10])
def test_clusters_equal_brute_force(spark, r):
    rng = random.Random(r)
    points = [(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(500)]
    points += [(200 + 2 * i, -i) for i in range(60)] + [(500, 500)] * 5 + [(None, 3), (900, 900)]
    df = spark.createDataFrame(points, "x long, y long")
    assert sorted(rows_of_spark(density_clusters(df, 3, r))) == brute_force(points, 3, r)


def test_clusters_follow_few_links(spark, monkeypatch):
    followed = []

    def components(links):
        followed.append(links.count())
        return found(links)

    found = clusters.connected_components
    monkeypatch.setattr(clusters, "connected_components", components)
    points = spark.range(70 * 70).selectExpr("id % 70 as x", "id div 70 as y")
    rows = density_clusters(points, 3, 10).select("cluster_x", "cluster_y", "n_points").distinct()
    assert rows_of_spark(rows) == [(0, 0, 4900)]
    assert followed[0] < 2 * 10 * 10  # 100 cells of side 7
