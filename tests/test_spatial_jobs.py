import pytest
from pyspark.sql import functions as F

from skewer.operators import density, outliers, spatial
from skewer.plans import spatial_jobs as sp
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, check_against_sql, rows_of_spark

CASES = [
    (sp.points_in_window, sp.POINTS_IN_WINDOW_SQL, False),
    (sp.rects_in_window, sp.RECTS_IN_WINDOW_SQL, False),
    (sp.point_cells, sp.POINT_CELLS_SQL, False),
    (sp.rect_cell_cover, sp.RECT_CELL_COVER_SQL, False),
    (sp.point_rect_join, sp.POINT_RECT_JOIN_SQL, False),
    (sp.point_rect_join_window, sp.POINT_RECT_JOIN_WINDOW_SQL, False),
    (sp.rect_point_counts, sp.RECT_POINT_COUNTS_SQL, False),
    (sp.cell_point_counts, sp.CELL_POINT_COUNTS_SQL, False),
    (sp.cell_neighbor_pairs, sp.CELL_NEIGHBOR_PAIRS_SQL, False),
    (sp.relative_density_cells, sp.RELATIVE_DENSITY_CELLS_SQL, False),
    (sp.top_dense_cells, sp.TOP_DENSE_CELLS_SQL, True),
    (sp.dense_cell_neighbors, sp.DENSE_CELL_NEIGHBORS_SQL, False),
    (sp.point_neighbor_counts, sp.POINT_NEIGHBOR_COUNTS_SQL, False),
    (sp.distance_outliers, sp.DISTANCE_OUTLIERS_SQL, False),
    (sp.outlier_counts_by_region, sp.OUTLIER_COUNTS_BY_REGION_SQL, False),
    (sp.nearest_rects, sp.NEAREST_RECTS_SQL, False),
    (sp.adaptive_cells, sp.ADAPTIVE_CELLS_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql, ordered):
    data_dir = sf_dir(sf)
    check_against_sql(query(spark, data_dir), data_dir, sql, ordered)


def _points(spark, pts):
    return spark.createDataFrame(pts, "x long, y long")


def _rects(spark, rects):
    return spark.createDataFrame(rects, "rect_id string, x long, y long, h long, w long")


def test_spatial_join_edges_and_repeats(spark):
    pts = _points(spark, [(10, 10), (15, 30), (16, 30), (12, 20), (12, 20), (2500, 2500),
                          (2501, 2501), (None, 3)])
    rects = _rects(spark, [("r1", 10, 10, 20, 5), ("r2", 2498, 2495, 10, 5),
                           ("r2", 2498, 2495, 10, 5), ("r3", 1, 1, None, 3)])
    got = sorted(rows_of_spark(spatial.spatial_join(pts, rects, 20)))
    assert [r[0] for r in got].count("r1") == 4
    assert [r[0] for r in got].count("r2") == 2


@pytest.mark.parametrize("cell_size", [1, 3, 20, 1000])
def test_spatial_join_ignores_cell_size(spark, cell_size):
    data_dir = sf_dir("odd")
    pts = spatial.valid_points(spark.read.parquet(data_dir + "/geo_points.parquet"))
    rects = spark.read.parquet(data_dir + "/rects.parquet")
    check_against_sql(spatial.spatial_join(pts, rects, cell_size), data_dir,
                      sp.POINT_RECT_JOIN_SQL)


def test_window_keeps_crossing_rectangles(spark):
    pts = _points(spark, [(10, 10), (15, 30), (16, 30), (12, 20), (12, 20)])
    rects = _rects(spark, [("r1", 10, 10, 20, 5)])
    got = rows_of_spark(spatial.spatial_join_window(pts, rects, (5, 18, 20, 22)))
    assert sorted(got) == [("r1", 12, 20), ("r1", 12, 20)]


def test_outliers_brute_force_case(spark):
    pts = _points(spark, [(7499, 7600), (7501, 7600), (100, 100), (103, 104), (500, 500),
                          (500, 500), (2500, 900)])
    got = rows_of_spark(outliers.distance_outliers(pts, 1, 5))
    assert got == [(2500, 900)]


def test_outliers_reject_bad_parameters(spark):
    pts = _points(spark, [(1, 1)])
    with pytest.raises(ValueError):
        outliers.distance_outliers(pts, 3, -1)
    with pytest.raises(ValueError):
        outliers.distance_outliers(pts, None, 3)


def test_neighbor_counts_zero_radius(spark):
    pts = _points(spark, [(1, 1), (1, 1), (1, 2)])
    got = sorted(rows_of_spark(outliers.neighbor_counts(pts, 0)))
    assert got == [(1, 1, 1), (1, 1, 1), (1, 2, 0)]


def test_density_three_by_three(spark):
    pts = [(30, 30)] * 8
    for cx in (10, 30, 50):
        for cy in (10, 30, 50):
            if (cx, cy) != (30, 30):
                pts += [(cx, cy)] * 2
    df = density.density_from_counts(density.cell_counts(_points(spark, pts), 20, 60), 3, 3)
    got = {r.cell_id: r.density for r in df.collect()}
    assert got[5] == 4.0
    assert got[2] == 0.625 and got[4] == 0.625
    assert got[1] == 0.5 and got[9] == 0.5


def test_density_single_cell_is_zero(spark):
    df = density.relative_density(_points(spark, [(5, 5)]))
    assert [(r.n, r.density) for r in df.collect()] == [(1, 0.0)]


def test_spatial_join_plan_has_no_nested_loop(spark):
    df = sp.point_rect_join(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_large_rectangles_use_coarse_grid_and_agree(spark):
    pts = _points(spark, [(x, y) for x in range(0, 3000, 97) for y in range(0, 3000, 89)]
                  + [(1500, 1500)] * 3)
    rects = _rects(spark, [("big", 1, 1, 2900, 2800), ("small", 1490, 1490, 20, 20),
                           ("edge", 0, 0, 0, 2999), ("mid", 700, 100, 900, 60)])
    got = rows_of_spark(spatial.spatial_join(pts, rects, 20))
    want = [(rid, px, py) for rid, x, y, h, w in [("big", 1, 1, 2900, 2800),
                                                   ("small", 1490, 1490, 20, 20),
                                                   ("edge", 0, 0, 0, 2999),
                                                   ("mid", 700, 100, 900, 60)]
            for px, py in [(r[0], r[1]) for r in pts.collect()]
            if x <= px <= x + w and y <= py <= y + h]
    assert_same_rows(got, want)
    cover = spatial.cover_cells(spatial.with_corners(spatial.valid_rects(rects)), 20)
    assert cover.where("rect_id = 'big'").count() > spatial.MAX_FINE_CELLS
