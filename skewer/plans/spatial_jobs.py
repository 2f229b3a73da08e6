"""Spatial join, grid density and distance-outlier jobs over ``geo_points`` and ``rects``.

Query functions take ``(spark, data_dir)`` and return lazy DataFrames; the
``run_*`` jobs write their outputs. ``*_SQL`` constants state results by
brute force (plain predicates, no grid), so they cannot share a partitioning
mistake with the grid-based operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewer.functions.grid import cell_id, cell_index, in_extent
from skewer.operators import density, outliers, spatial
from skewer.operators import density_clusters as clusters
from skewer.operators import nearest, quadtree
from skewer.sources.sinks import write_delimited, write_lines, write_table
from skewer.sources.tables import read_table

#: Default query window (x1, y1, x2, y2), closed.
WINDOW = (2000, 2000, 4000, 4000)
CELL_SIZE = 20
EXTENT = 10000
N_COLS = 500
OUTLIER_K = 3
OUTLIER_R = 10
REGION_SIZE = 2500


def _points(spark, data_dir):
    return read_table(spark, data_dir, "geo_points")


def _rects(spark, data_dir):
    return read_table(spark, data_dir, "rects")


def points_in_window(spark: SparkSession, data_dir: str, window=WINDOW) -> DataFrame:
    """Point rows inside the closed query window, repeats kept."""
    return spatial.points_in_window(_points(spark, data_dir), window).select("x", "y")


def rects_in_window(spark: SparkSession, data_dir: str, window=WINDOW) -> DataFrame:
    """Rectangles meeting the closed query window, with their corners."""
    return spatial.rects_in_window(_rects(spark, data_dir), window)


def point_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point row with its grid column, row and cell id (null outside the space)."""
    return density.grid_cells(_points(spark, data_dir), CELL_SIZE, EXTENT).select(
        "x", "y", "col", "row", "cell_id")


def rect_cell_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rectangle copied to every grid cell its closed box touches."""
    return spatial.cover_cells(spatial.valid_rects(_rects(spark, data_dir)),
                               CELL_SIZE).select("rect_id", "col", "row")


def point_rect_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point row with every rectangle containing it, borders included."""
    return spatial.spatial_join(_points(spark, data_dir), _rects(spark, data_dir), CELL_SIZE)


def point_rect_join_window(spark: SparkSession, data_dir: str, window=WINDOW) -> DataFrame:
    """The point-in-rectangle join for points inside the query window."""
    return spatial.spatial_join_window(_points(spark, data_dir), _rects(spark, data_dir),
                                       window, CELL_SIZE)


def rect_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows inside each rectangle, zero included."""
    return spatial.rect_point_counts(_points(spark, data_dir), _rects(spark, data_dir),
                                     CELL_SIZE)


def cell_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point rows per occupied cell of the 500 x 500 grid of side 20."""
    return density.cell_counts(_points(spark, data_dir), CELL_SIZE, EXTENT)


def cell_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occupied cell with each adjacent cell, no wrap-around."""
    cells = density.cell_counts(_points(spark, data_dir), CELL_SIZE, EXTENT)
    return density.cell_neighbors(cells, N_COLS)


def relative_density_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative density index of each occupied cell."""
    return density.relative_density(_points(spark, data_dir), CELL_SIZE, EXTENT)


def top_dense_cells(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k cells with the highest relative density index."""
    return density.top_dense_cells(
        density.relative_density(_points(spark, data_dir), CELL_SIZE, EXTENT), k)


def dense_cell_neighbors(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Each neighbour of the k densest cells with its own density index."""
    return density.dense_cell_neighbors(
        density.relative_density(_points(spark, data_dir), CELL_SIZE, EXTENT), k, N_COLS)


def point_neighbor_counts(spark: SparkSession, data_dir: str, r: float = OUTLIER_R) -> DataFrame:
    """For each point row, the number of other point rows within distance r."""
    return outliers.neighbor_counts(_points(spark, data_dir), r).select(
        "x", "y", "n_neighbors")


def distance_outliers(spark: SparkSession, data_dir: str, k: int = OUTLIER_K,
                      r: float = OUTLIER_R) -> DataFrame:
    """Point rows with fewer than k other rows within distance r."""
    return outliers.distance_outliers(_points(spark, data_dir), k, r)


def outlier_counts_by_region(spark: SparkSession, data_dir: str, k: int = OUTLIER_K,
                             r: float = OUTLIER_R) -> DataFrame:
    """Distance outliers in each of the 16 coarse regions, all regions listed."""
    found = outliers.weighted_outliers(_points(spark, data_dir), k, r)
    n = EXTENT // REGION_SIZE
    counts = (found.where(in_extent("x", "y", EXTENT))
              .select(cell_id(cell_index("x", REGION_SIZE), cell_index("y", REGION_SIZE),
                              n).alias("cell_id"), "w")
              .groupBy("cell_id").agg(F.sum("w").alias("n_outliers")))
    regions = density.make_grid(spark, EXTENT, REGION_SIZE).select("cell_id")
    return (regions.join(counts, "cell_id", "left")
            .select("cell_id", F.coalesce("n_outliers", F.lit(0)).cast("long")
                    .alias("n_outliers")))


def density_clusters(spark: SparkSession, data_dir: str, k: int = OUTLIER_K,
                     r: float = OUTLIER_R) -> DataFrame:
    """Clusters of the points that are not distance outliers."""
    return clusters.density_clusters(_points(spark, data_dir), k, r)


def nearest_rects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point row with the rectangle nearest to it and its distance."""
    return nearest.nearest_rects(_points(spark, data_dir), _rects(spark, data_dir), CELL_SIZE)


def adaptive_cells(spark: SparkSession, data_dir: str, max_points: int = 100) -> DataFrame:
    """Square cells of at most ``max_points`` point rows each, small where points are dense."""
    return quadtree.adaptive_cells(_points(spark, data_dir), max_points, EXTENT)


# --------------------------------------------------------------------- jobs

def _pair_lines(df: DataFrame) -> DataFrame:
    return df.select(F.concat_ws("\t", "rect_id", F.concat_ws(",", "x", "y")).alias("value"))


def run_point_rect_join(spark: SparkSession, data_dir: str, out_dir: str,
                        window=None) -> DataFrame:
    """Write ``rect_id<TAB>x,y`` lines of the spatial join (optionally windowed)."""
    df = (point_rect_join(spark, data_dir) if window is None
          else point_rect_join_window(spark, data_dir, window))
    write_lines(_pair_lines(df), out_dir)
    return df


def run_distance_outliers(spark: SparkSession, data_dir: str, out_dir: str,
                          k: int = OUTLIER_K, r: float = OUTLIER_R) -> DataFrame:
    """Check k and r, then write the outliers as ``x,y`` text lines."""
    df = distance_outliers(spark, data_dir, k, r)
    write_delimited(df, out_dir)
    return df


def run_density(spark: SparkSession, data_dir: str, top_dir: str, neighbors_dir: str,
                k: int = 50) -> tuple[DataFrame, DataFrame]:
    """Write the k densest cells and their neighbours' indexes to two folders."""
    dens = density.relative_density(_points(spark, data_dir), CELL_SIZE, EXTENT).persist()
    try:
        top = density.top_dense_cells(dens, k)
        nbrs = density.dense_cell_neighbors(dens, k, N_COLS)
        write_delimited(top, top_dir)
        write_table(nbrs, neighbors_dir)
    finally:
        dens.unpersist()
    return top, nbrs


# ------------------------------------------------------- the results in SQL

_PTS = "(SELECT x, y FROM geo_points WHERE x IS NOT NULL AND y IS NOT NULL)"
_RECTS = ("(SELECT DISTINCT rect_id, x, y, h, w FROM rects "
          "WHERE h IS NOT NULL AND w IS NOT NULL)")
_PTS_ID = ("(SELECT row_number() OVER () AS pid, x, y FROM geo_points "
           "WHERE x IS NOT NULL AND y IS NOT NULL)")

POINTS_IN_WINDOW_SQL = f"""
SELECT x, y FROM {_PTS} WHERE x BETWEEN 2000 AND 4000 AND y BETWEEN 2000 AND 4000"""

RECTS_IN_WINDOW_SQL = f"""
SELECT rect_id, x AS x1, y AS y1, x + w AS x2, y + h AS y2 FROM {_RECTS}
WHERE x <= 4000 AND x + w >= 2000 AND y <= 4000 AND y + h >= 2000"""

POINT_CELLS_SQL = f"""
SELECT x, y, CAST(floor((x - 1) / 20.0) AS BIGINT) AS col,
       CAST(floor((y - 1) / 20.0) AS BIGINT) AS row,
       CASE WHEN x BETWEEN 1 AND 10000 AND y BETWEEN 1 AND 10000
            THEN CAST(floor((y - 1) / 20.0) * 500 + floor((x - 1) / 20.0) + 1 AS BIGINT) END
         AS cell_id
FROM {_PTS}"""

RECT_CELL_COVER_SQL = f"""
WITH c AS (
  SELECT rect_id, y, h,
         unnest(generate_series(CAST(floor((x - 1) / 20.0) AS BIGINT),
                                CAST(floor((x + w - 1) / 20.0) AS BIGINT))) AS col
  FROM {_RECTS})
SELECT rect_id, col,
       unnest(generate_series(CAST(floor((y - 1) / 20.0) AS BIGINT),
                              CAST(floor((y + h - 1) / 20.0) AS BIGINT))) AS row
FROM c"""

POINT_RECT_JOIN_SQL = f"""
SELECT r.rect_id, p.x, p.y FROM {_PTS} p JOIN {_RECTS} r
  ON p.x BETWEEN r.x AND r.x + r.w AND p.y BETWEEN r.y AND r.y + r.h"""

POINT_RECT_JOIN_WINDOW_SQL = POINT_RECT_JOIN_SQL + """
WHERE p.x BETWEEN 2000 AND 4000 AND p.y BETWEEN 2000 AND 4000"""

RECT_POINT_COUNTS_SQL = f"""
SELECT r.rect_id, count(p.x) AS n_points FROM {_RECTS} r LEFT JOIN {_PTS} p
  ON p.x BETWEEN r.x AND r.x + r.w AND p.y BETWEEN r.y AND r.y + r.h
GROUP BY r.rect_id"""

_COUNTS = f"""
SELECT CAST(floor((y - 1) / 20.0) * 500 + floor((x - 1) / 20.0) + 1 AS BIGINT) AS cell_id,
       count(*) AS n
FROM {_PTS} WHERE x BETWEEN 1 AND 10000 AND y BETWEEN 1 AND 10000
GROUP BY 1"""

CELL_POINT_COUNTS_SQL = _COUNTS

_PAIRS = f"""
SELECT c.cell_id, ((c.cell_id - 1) // 500 + o.dy) * 500 + ((c.cell_id - 1) % 500 + o.dx) + 1
         AS neighbor_id
FROM ({_COUNTS}) c,
     (SELECT * FROM (VALUES (-1,-1),(0,-1),(1,-1),(-1,0),(1,0),(-1,1),(0,1),(1,1)) t(dx, dy)) o
WHERE (c.cell_id - 1) % 500 + o.dx BETWEEN 0 AND 499
  AND (c.cell_id - 1) // 500 + o.dy BETWEEN 0 AND 499"""

CELL_NEIGHBOR_PAIRS_SQL = _PAIRS

_DENSITY = f"""
SELECT p.cell_id, c.n,
       CASE WHEN sum(coalesce(nb.n, 0)) > 0
            THEN c.n * count(*) / CAST(sum(coalesce(nb.n, 0)) AS DOUBLE) ELSE 0.0 END AS density
FROM ({_PAIRS}) p JOIN ({_COUNTS}) c ON p.cell_id = c.cell_id
LEFT JOIN ({_COUNTS}) nb ON p.neighbor_id = nb.cell_id
GROUP BY p.cell_id, c.n"""

RELATIVE_DENSITY_CELLS_SQL = _DENSITY

TOP_DENSE_CELLS_SQL = f"""
SELECT cell_id, density FROM ({_DENSITY}) ORDER BY density DESC, cell_id LIMIT 50"""

DENSE_CELL_NEIGHBORS_SQL = f"""
WITH d AS ({_DENSITY}),
top AS (SELECT cell_id, density FROM d ORDER BY density DESC, cell_id LIMIT 50),
pairs AS ({_PAIRS})
SELECT t.cell_id, t.density, p.neighbor_id, coalesce(d.density, 0.0) AS neighbor_density
FROM top t JOIN pairs p ON t.cell_id = p.cell_id
LEFT JOIN d ON d.cell_id = p.neighbor_id"""

_NEIGHBORS = f"""
SELECT a.pid, a.x, a.y, count(*) - 1 AS n_neighbors
FROM {_PTS_ID} a JOIN {_PTS_ID} b
  ON b.x BETWEEN a.x - 10 AND a.x + 10 AND b.y BETWEEN a.y - 10 AND a.y + 10
WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 100
GROUP BY a.pid, a.x, a.y"""

POINT_NEIGHBOR_COUNTS_SQL = f"SELECT x, y, n_neighbors FROM ({_NEIGHBORS})"

DISTANCE_OUTLIERS_SQL = f"SELECT x, y FROM ({_NEIGHBORS}) WHERE n_neighbors < 3"

OUTLIER_COUNTS_BY_REGION_SQL = f"""
WITH o AS (SELECT x, y FROM ({_NEIGHBORS}) WHERE n_neighbors < 3
           AND x BETWEEN 1 AND 10000 AND y BETWEEN 1 AND 10000),
c AS (SELECT CAST(floor((y - 1) / 2500.0) * 4 + floor((x - 1) / 2500.0) + 1 AS BIGINT)
               AS cell_id, count(*) AS n FROM o GROUP BY 1)
SELECT g.range + 1 AS cell_id, coalesce(c.n, 0) AS n_outliers
FROM range(16) g LEFT JOIN c ON c.cell_id = g.range + 1"""


NEAREST_RECTS_SQL = """
WITH p AS (SELECT x, y, count(*) AS n FROM geo_points
           WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y),
r AS (SELECT DISTINCT * FROM rects WHERE h IS NOT NULL AND w IS NOT NULL),
d AS (SELECT p.x, p.y, p.n, r.rect_id,
             greatest(r.x - p.x, p.x - r.x - r.w, 0) ** 2
             + greatest(r.y - p.y, p.y - r.y - r.h, 0) ** 2 AS square
      FROM p CROSS JOIN r),
near AS (SELECT x, y, n, min({'square': square, 'rect_id': rect_id}) AS best FROM d GROUP BY x, y, n)
SELECT x, y, best.rect_id AS rect_id, sqrt(best.square) AS distance
FROM near, range(near.n) copies"""

ADAPTIVE_CELLS_SQL = """
WITH p AS (SELECT x, y FROM geo_points WHERE x BETWEEN 1 AND 10000 AND y BETWEEN 1 AND 10000),
c AS (SELECT (x - 1) // side * side + 1 AS x, (y - 1) // side * side + 1 AS y, side, count(*) AS n_points
      FROM p, (SELECT CAST(2 ** range AS BIGINT) AS side FROM range(15)) GROUP BY 1, 2, 3)
SELECT x, y, side, n_points FROM c
WHERE (n_points <= 100 OR side = 1)
  AND NOT EXISTS (SELECT 1 FROM c o WHERE o.side = 2 * c.side AND o.n_points <= 100
                  AND o.x = (c.x - 1) // o.side * o.side + 1 AND o.y = (c.y - 1) // o.side * o.side + 1)"""
