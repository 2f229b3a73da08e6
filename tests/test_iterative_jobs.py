from fractions import Fraction

import duckdb
import pytest

from skewer.operators import clustering, graph
from skewer.plans import iterative_jobs as it
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, check_against_sql, duck, rows_of_spark

CASES = [
    (it.graph_nodes, it.GRAPH_NODES_SQL, False),
    (it.node_out_degrees, it.NODE_OUT_DEGREES_SQL, False),
    (it.node_degrees, it.NODE_DEGREES_SQL, False),
    (it.dangling_nodes, it.DANGLING_NODES_SQL, False),
    (it.pagerank_one_step, it.PAGERANK_ONE_STEP_SQL, False),
    (it.link_triangles, it.LINK_TRIANGLES_SQL, False),
    (it.link_distances, it.LINK_DISTANCES_SQL, False),
    (it.kmeans_assign_points, it.KMEANS_ASSIGN_POINTS_SQL, False),
    (it.kmeans_one_step, it.KMEANS_ONE_STEP_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql, ordered):
    data_dir = sf_dir(sf)
    check_against_sql(query(spark, data_dir), data_dir, sql, ordered)


@pytest.mark.parametrize("query,sql", [(it.pagerank_ranks, it.PAGERANK_RANKS_SQL),
                                       (it.pagerank_damped, it.PAGERANK_DAMPED_SQL),
                                       (it.pagerank_first_nodes, it.PAGERANK_FIRST_NODES_SQL),
                                       (it.top_ranked_nodes, it.TOP_RANKED_NODES_SQL)])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_pagerank_matches_unrolled_sql(spark, query, sql, sf):
    data_dir = sf_dir(sf)
    check_against_sql(query(spark, data_dir), data_dir, sql)


def test_pagerank_small_graph(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 2), (3, 4), (None, 4)],
                                  "src long, dst long")
    one = dict(rows_of_spark(graph.pagerank(edges, 1)))
    assert one == {1: None, 2: 1.0, 3: 1.5, 4: 0.5}
    two = dict(rows_of_spark(graph.pagerank(edges, 2)))
    assert two == {1: None, 2: 0.75, 3: 1.0, 4: 0.75}


def test_pagerank_resumes_from_saved_round(spark, tmp_out):
    data_dir = sf_dir("sf0.001")
    full = rows_of_spark(it.run_pagerank(spark, data_dir, tmp_out + "/a", iterations=12))
    it.run_pagerank(spark, data_dir, tmp_out + "/b", iterations=7)
    resumed = rows_of_spark(it.run_pagerank(spark, data_dir, tmp_out + "/b", iterations=12))
    assert_same_rows(resumed, full)


def test_top_ranked_nodes_order(spark):
    data_dir = sf_dir("sf0.001")
    got = rows_of_spark(it.top_ranked_nodes(spark, data_dir))
    con = duck(data_dir)
    ranks = con.execute(it.PAGERANK_RANKS_SQL).fetchall()
    key = [(n, r) for n, r in ranks]
    key.sort(key=lambda t: (t[1] is None, -(float(f"{t[1]:.8e}") if t[1] is not None else 0),
                            t[0]))
    assert [n for n, _ in got] == [n for n, _ in key[:100]]


def _brute_kmeans(points, seeds, max_iter=6):
    cents = {c: (Fraction(x), Fraction(y)) for c, x, y in seeds}
    rounds = []
    for _ in range(max_iter):
        groups = {}
        for x, y in points:
            best = min(cents, key=lambda c: ((x - cents[c][0]) ** 2 + (y - cents[c][1]) ** 2, -c))
            groups.setdefault(best, []).append((x, y))
        new = {}
        for c, pts in groups.items():
            mx = Fraction(sum(p[0] for p in pts), len(pts))
            my = Fraction(sum(p[1] for p in pts), len(pts))
            new[c] = (Fraction(round(mx * 100), 100), Fraction(round(my * 100), 100), len(pts))
        rounds.append(new)
        moved = any((cents.get(c) != v[:2]) for c, v in new.items())
        cents = {c: v[:2] for c, v in new.items()}
        if not moved:
            return rounds, True
    return rounds, False


def test_kmeans_tie_and_disappearing_cluster(spark):
    pts = spark.createDataFrame([(0, 0), (2, 0), (5, 0), (10, 0)], "x long, y long")
    seeds = [clustering.Centroid(0, 0.0, 0.0), clustering.Centroid(1, 10.0, 0.0),
             clustering.Centroid(2, 100.0, 100.0)]
    result = clustering.kmeans(pts, seeds)
    assert [(c.cluster_id, c.cx, c.cy) for c in result.final] == [(0, 1.0, 0.0), (1, 7.5, 0.0)]
    assert result.converged and result.iterations == 2


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_kmeans_matches_exact_arithmetic(spark, sf):
    data_dir = sf_dir(sf)
    con = duckdb.connect()
    points = con.execute(f"SELECT x, y FROM '{data_dir}/geo_points.parquet' "
                         "WHERE x IS NOT NULL AND y IS NOT NULL").fetchall()
    seeds = con.execute(f"SELECT cluster_id, cx, cy FROM '{data_dir}/kmeans_seeds.parquet'"
                        ).fetchall()
    rounds, converged = _brute_kmeans(points, seeds)
    got = rows_of_spark(it.kmeans_round_centroids(spark, data_dir))
    want = [(i + 1, c, float(v[0]), float(v[1]), v[2])
            for i, r in enumerate(rounds) for c, v in sorted(r.items())]
    assert_same_rows(got, want)
    final = rows_of_spark(it.kmeans_clusters(spark, data_dir))
    assert {r[5] for r in final} == {converged}
    assert {r[4] for r in final} == {len(rounds)}


def test_kmeans_resume_gives_same_result(spark, tmp_out):
    data_dir = sf_dir("sf0.001")
    once = rows_of_spark(it.run_kmeans(spark, data_dir, tmp_out + "/a"))
    again = rows_of_spark(it.run_kmeans(spark, data_dir, tmp_out + "/a"))
    assert_same_rows(again, once)
    fresh = rows_of_spark(it.kmeans_clusters(spark, data_dir))
    assert_same_rows(fresh, once)


def test_final_assignment_distance(spark):
    data_dir = sf_dir("sf0.001")
    df = it.kmeans_final_assignment(spark, data_dir)
    finals = {r.cluster_id: (r.cx, r.cy) for r in it.kmeans_clusters(spark, data_dir).collect()}
    for r in df.limit(200).collect():
        best = min(finals, key=lambda c: ((r.x - finals[c][0]) ** 2 + (r.y - finals[c][1]) ** 2,
                                          -c))
        assert r.cluster_id == best
        cx, cy = finals[best]
        assert abs(r.distance - ((r.x - cx) ** 2 + (r.y - cy) ** 2) ** 0.5) < 1e-9


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (it.kmeans_round_centroids, it.KMEANS_ROUND_CENTROIDS_SQL),
    (it.kmeans_clusters, it.KMEANS_CLUSTERS_SQL),
    (it.kmeans_final_assignment, it.KMEANS_FINAL_ASSIGNMENT_SQL)])
def test_kmeans_matches_unrolled_sql(spark, sf, query, sql):
    data_dir = sf_dir(sf)
    check_against_sql(query(spark, data_dir), data_dir, sql)
