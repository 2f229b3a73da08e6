"""Property tests on random small inputs, checked against brute force in Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skewer.operators import density, graph, outliers, spatial
from tests.oracle import assert_same_rows, rows_of_spark

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

coord = st.integers(min_value=-30, max_value=130)
points_st = st.lists(st.tuples(coord, coord), min_size=1, max_size=40)
rects_st = st.lists(st.tuples(st.integers(-20, 120), st.integers(-20, 120),
                              st.integers(0, 40), st.integers(0, 30)), min_size=1, max_size=15)


@SETTINGS
@given(points=points_st, rects=rects_st, cell_size=st.integers(1, 50))
def test_spatial_join_equals_brute_force(spark, points, rects, cell_size):
    pts = spark.createDataFrame(points, "x long, y long")
    rows = [(f"r{i}", x, y, h, w) for i, (x, y, h, w) in enumerate(rects)]
    rdf = spark.createDataFrame(rows, "rect_id string, x long, y long, h long, w long")
    want = [(rid, px, py) for rid, x, y, h, w in rows for px, py in points
            if x <= px <= x + w and y <= py <= y + h]
    got = rows_of_spark(spatial.spatial_join(pts, rdf, cell_size))
    assert_same_rows(got, want)


@SETTINGS
@given(points=points_st, r=st.integers(0, 25))
def test_neighbor_counts_equal_brute_force(spark, points, r):
    pts = spark.createDataFrame(points, "x long, y long")
    want = []
    for i, (x, y) in enumerate(points):
        n = sum(1 for j, (a, b) in enumerate(points)
                if j != i and (x - a) ** 2 + (y - b) ** 2 <= r * r)
        want.append((x, y, n))
    assert_same_rows(rows_of_spark(outliers.neighbor_counts(pts, r)), want)


@SETTINGS
@given(points=st.lists(st.tuples(st.integers(1, 100), st.integers(1, 100)),
                       min_size=1, max_size=60))
def test_relative_density_equals_brute_force(spark, points):
    pts = spark.createDataFrame(points, "x long, y long")
    size, n_cols = 20, 5
    counts = {}
    for x, y in points:
        cid = ((y - 1) // size) * n_cols + (x - 1) // size + 1
        counts[cid] = counts.get(cid, 0) + 1
    want = []
    for cid, n in counts.items():
        c, r = (cid - 1) % n_cols, (cid - 1) // n_cols
        nbrs = [(c + dx, r + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                if (dx, dy) != (0, 0) and 0 <= c + dx < n_cols and 0 <= r + dy < n_cols]
        s = sum(counts.get(rr * n_cols + cc + 1, 0) for cc, rr in nbrs)
        want.append((cid, n, n * len(nbrs) / s if s else 0.0))
    got = rows_of_spark(density.relative_density(pts, size, 100))
    assert_same_rows(got, want)


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), min_size=1,
                      max_size=40))
def test_undamped_total_rank_never_rises(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    n_nodes = len({v for e in edges for v in e})
    previous = float(n_nodes)
    ranks = None
    for it in (1, 2, 3):
        ranks = dict(rows_of_spark(graph.pagerank(df, it)))
        total = sum(v for v in ranks.values() if v is not None)
        assert total <= previous + 1e-9
        previous = total
    assert len(ranks) == n_nodes


@SETTINGS
@given(points=st.lists(st.tuples(st.integers(-5, 40), st.integers(-5, 40)), min_size=1,
                       max_size=50),
       k=st.integers(0, 6), r=st.integers(0, 12))
def test_distance_outliers_equal_brute_force(spark, points, k, r):
    pts = spark.createDataFrame(points, "x long, y long")
    want = []
    for i, (x, y) in enumerate(points):
        n = sum(1 for j, (a, b) in enumerate(points)
                if j != i and (x - a) ** 2 + (y - b) ** 2 <= r * r)
        if n < k:
            want.append((x, y))
    assert_same_rows(rows_of_spark(outliers.distance_outliers(pts, k, r)), want)
