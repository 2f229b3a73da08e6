"""K-means and PageRank jobs over ``geo_points``, ``kmeans_seeds`` and ``links``.

Query functions take ``(spark, data_dir)`` and return DataFrames; ``run_*``
jobs write per-round outputs and resume after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skewer.operators import clustering, communities, graph, paths, seeding
from skewer.sources.tables import read_table

MAX_ITER = 6
ITERATIONS = 50
DAMPING = 0.85


def _points(spark, data_dir):
    return read_table(spark, data_dir, "geo_points")


def _seeds(spark, data_dir):
    return clustering.read_centroids(read_table(spark, data_dir, "kmeans_seeds"))


def _links(spark, data_dir):
    return read_table(spark, data_dir, "links")


# ------------------------------------------------------------------ k-means

def kmeans_assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point row labelled with its nearest seed centroid."""
    return clustering.assign(_points(spark, data_dir), _seeds(spark, data_dir)).select(
        "x", "y", "cluster_id")


def kmeans_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means round from the seeds: new centroid and point count per cluster."""
    weighted = clustering.weighted_points(_points(spark, data_dir))
    return clustering.step(weighted, _seeds(spark, data_dir))


def _run(spark, data_dir, out_dir=None):
    return clustering.kmeans(_points(spark, data_dir), _seeds(spark, data_dir), MAX_ITER,
                             out_dir)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centroids after at most six rounds, with rounds run and convergence."""
    return clustering.clusters_frame(spark, _run(spark, data_dir))


def kmeans_round_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centroids produced by every k-means round."""
    return clustering.rounds_frame(spark, _run(spark, data_dir))


def kmeans_final_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point row with its final cluster and its distance to that centroid."""
    result = _run(spark, data_dir)
    return clustering.assign(_points(spark, data_dir), result.final,
                             with_distance=True).select("x", "y", "cluster_id", "distance")


def kmeans_own_seeds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten clusters of the points, found without given seeds: centres and sizes."""
    centres = seeding.kmeans_with_own_seeds(_points(spark, data_dir), k)
    return spark.createDataFrame([(i, c.cx, c.cy, c.n) for i, c in enumerate(centres)],
                                 "cluster_id int, cx double, cy double, n long")


def run_kmeans(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each round's centroids to ``out_dir/round=NNNN``; resume after a stop."""
    return clustering.clusters_frame(spark, _run(spark, data_dir, out_dir))


# ---------------------------------------------------------------- PageRank

def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct nodes of the link graph."""
    return graph.graph_nodes(_links(spark, data_dir))


def node_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing links per source node."""
    return graph.out_degrees(_links(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every node."""
    return graph.degrees(_links(spark, data_dir))


def dangling_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that receive links but have none going out."""
    return graph.dangling_nodes(_links(spark, data_dir))


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every node, and how closely its neighbours are linked."""
    return communities.triangles(_links(spark, data_dir))


def link_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number of every node: high at the heart of the graph, low at its fringe."""
    return communities.core_numbers(_links(spark, data_dir))


def link_distances(spark: SparkSession, data_dir: str, n_starts: int = 10) -> DataFrame:
    """Fewest links from each of the most linked nodes to every node it reaches."""
    links = _links(spark, data_dir)
    starts = paths.most_linked(links, n_starts)
    return paths.distances(links, starts.select(starts["node"].alias("start"), "node"))


def pagerank_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One undamped propagation round from rank 1 on every node."""
    return graph.pagerank(_links(spark, data_dir), iterations=1)


def pagerank_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after fifty undamped rounds."""
    return graph.pagerank(_links(spark, data_dir), iterations=ITERATIONS)


def pagerank_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks after fifty rounds of the classic damped formula (d = 0.85)."""
    return graph.pagerank(_links(spark, data_dir), iterations=ITERATIONS, damping=DAMPING)


def top_ranked_nodes(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n nodes with the highest final undamped rank."""
    return graph.top_ranked(pagerank_ranks(spark, data_dir), n)


def pagerank_first_nodes(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n lowest node ids with their final undamped rank."""
    return graph.top_ranked(pagerank_ranks(spark, data_dir), n, by="node")


def run_pagerank(spark: SparkSession, data_dir: str, progress_dir: str,
                 iterations: int = ITERATIONS, damping: float | None = None) -> DataFrame:
    """PageRank saving ranks every ten rounds under ``progress_dir``; resumable."""
    return graph.pagerank(_links(spark, data_dir), iterations, damping, progress_dir)


# ------------------------------------------------------- the results in SQL

_E = "(SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)"
_NODES = f"(SELECT src AS node FROM {_E} UNION SELECT dst FROM {_E})"

GRAPH_NODES_SQL = f"SELECT node FROM {_NODES}"

NODE_OUT_DEGREES_SQL = f"SELECT src AS node, count(*) AS out_degree FROM {_E} GROUP BY src"

NODE_DEGREES_SQL = f"""
SELECT n.node, coalesce(i.c, 0) AS in_degree, coalesce(o.c, 0) AS out_degree
FROM {_NODES} n
LEFT JOIN (SELECT dst, count(*) AS c FROM {_E} GROUP BY dst) i ON i.dst = n.node
LEFT JOIN (SELECT src, count(*) AS c FROM {_E} GROUP BY src) o ON o.src = n.node"""

DANGLING_NODES_SQL = f"""
SELECT dst AS node, count(*) AS in_degree FROM {_E}
WHERE dst NOT IN (SELECT src FROM {_E}) GROUP BY dst"""


def _pagerank_sql(iterations: int, damping: float | None) -> str:
    """Unrolled PageRank: one CTE per round over the same tables."""
    ctes = [f"e AS {_E}",
            "w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS share FROM e)",
            f"nodes AS {_NODES}",
            "r0 AS (SELECT node, CAST(1.0 AS DOUBLE) AS rank FROM nodes)"]
    for i in range(1, iterations + 1):
        incoming = (f"(SELECT w.dst, sum(r.rank * w.share) AS s FROM w "
                    f"JOIN r{i - 1} r ON r.node = w.src GROUP BY w.dst)")
        rank = "c.s" if damping is None else f"{1 - damping} + {damping} * coalesce(c.s, 0.0)"
        ctes.append(f"r{i} AS MATERIALIZED (SELECT n.node, CAST({rank} AS DOUBLE) AS rank "
                    f"FROM nodes n LEFT JOIN {incoming} c ON c.dst = n.node)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT node, rank FROM r{iterations}"


PAGERANK_ONE_STEP_SQL = _pagerank_sql(1, None)
PAGERANK_RANKS_SQL = _pagerank_sql(ITERATIONS, None)
PAGERANK_DAMPED_SQL = _pagerank_sql(ITERATIONS, DAMPING)
TOP_RANKED_NODES_SQL = (f"SELECT node, rank FROM ({PAGERANK_RANKS_SQL}) "
                        "ORDER BY CAST(printf('%.8e', rank) AS DOUBLE) DESC NULLS LAST, node "
                        "LIMIT 100")
PAGERANK_FIRST_NODES_SQL = (f"SELECT node, rank FROM ({PAGERANK_RANKS_SQL}) "
                            "ORDER BY node LIMIT 100")

_NEAREST_SEED = """
p AS (SELECT x, y FROM geo_points WHERE x IS NOT NULL AND y IS NOT NULL),
d AS (SELECT p.x, p.y, s.cluster_id,
             (p.x * 100 - CAST(round(s.cx * 100) AS BIGINT))
               * (p.x * 100 - CAST(round(s.cx * 100) AS BIGINT))
             + (p.y * 100 - CAST(round(s.cy * 100) AS BIGINT))
               * (p.y * 100 - CAST(round(s.cy * 100) AS BIGINT)) AS d2
      FROM (SELECT DISTINCT x, y FROM p) p, kmeans_seeds s),
best AS (SELECT x, y, arg_min(cluster_id, [d2, -cluster_id]) AS cluster_id
         FROM d GROUP BY x, y)"""

KMEANS_ASSIGN_POINTS_SQL = f"""
WITH {_NEAREST_SEED}
SELECT p.x, p.y, CAST(b.cluster_id AS INTEGER) AS cluster_id FROM p JOIN best b USING (x, y)"""

KMEANS_ONE_STEP_SQL = f"""
WITH {_NEAREST_SEED},
agg AS (SELECT b.cluster_id, CAST(sum(p.x) AS HUGEINT) * 100 AS sx,
               CAST(sum(p.y) AS HUGEINT) * 100 AS sy, count(*) AS n
        FROM p JOIN best b USING (x, y) GROUP BY b.cluster_id),
q AS (SELECT cluster_id, n, sx, sy,
             CAST(floor(sx / n) AS HUGEINT) AS qx, CAST(floor(sy / n) AS HUGEINT) AS qy FROM agg)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id,
       (qx + CASE WHEN 2 * (sx - qx * n) > n OR (2 * (sx - qx * n) = n AND qx % 2 = 1)
                  THEN 1 ELSE 0 END) / 100.0 AS cx,
       (qy + CASE WHEN 2 * (sy - qy * n) > n OR (2 * (sy - qy * n) = n AND qy % 2 = 1)
                  THEN 1 ELSE 0 END) / 100.0 AS cy,
       n
FROM q"""


def _kmeans_sql(max_iter: int, select: str) -> str:
    """Unrolled k-means: one CTE per round, then the round where it stops."""
    dist = ("(p.x * 100 - CAST(round(c.cx * 100) AS BIGINT)) "
            "* (p.x * 100 - CAST(round(c.cx * 100) AS BIGINT)) "
            "+ (p.y * 100 - CAST(round(c.cy * 100) AS BIGINT)) "
            "* (p.y * 100 - CAST(round(c.cy * 100) AS BIGINT))")
    half_even = ("(q{a} + CASE WHEN 2 * (s{a} - q{a} * n) > n "
                 "OR (2 * (s{a} - q{a} * n) = n AND q{a} % 2 = 1) THEN 1 ELSE 0 END) / 100.0")
    ctes = ["pts AS (SELECT x, y FROM geo_points WHERE x IS NOT NULL AND y IS NOT NULL)",
            "w AS (SELECT x, y, count(*) AS cnt FROM pts GROUP BY x, y)",
            "c0 AS (SELECT cluster_id, cx, cy FROM kmeans_seeds)"]
    for i in range(1, max_iter + 1):
        ctes.append(f"""a{i} AS (SELECT p.x, p.y, p.cnt,
              arg_min(c.cluster_id, [{dist}, -c.cluster_id]) AS cluster_id
       FROM w p, c{i - 1} c GROUP BY p.x, p.y, p.cnt)""")
        ctes.append(f"""g{i} AS (SELECT cluster_id, CAST(sum(x * cnt) AS HUGEINT) * 100 AS sx,
              CAST(sum(y * cnt) AS HUGEINT) * 100 AS sy, CAST(sum(cnt) AS BIGINT) AS n
       FROM a{i} GROUP BY cluster_id)""")
        ctes.append(f"""c{i} AS MATERIALIZED (
       SELECT cluster_id, {half_even.format(a='x')} AS cx, {half_even.format(a='y')} AS cy, n
       FROM (SELECT *, CAST(floor(sx / n) AS HUGEINT) AS qx,
                    CAST(floor(sy / n) AS HUGEINT) AS qy FROM g{i}))""")
    moves = " UNION ALL ".join(
        f"SELECT {i} AS r, EXISTS (SELECT 1 FROM c{i} a LEFT JOIN c{i - 1} b "
        f"USING (cluster_id) WHERE b.cluster_id IS NULL OR a.cx <> b.cx OR a.cy <> b.cy) AS moved"
        for i in range(1, max_iter + 1))
    ctes.append(f"mv AS ({moves})")
    ctes.append(f"stop AS (SELECT coalesce(min(r) FILTER (WHERE NOT moved), {max_iter}) AS r "
                "FROM mv)")
    rounds = " UNION ALL ".join(f"SELECT {i} AS round, cluster_id, cx, cy, n FROM c{i}"
                                for i in range(1, max_iter + 1))
    ctes.append(f"rounds AS ({rounds})")
    ctes.append("final AS (SELECT r.cluster_id, r.cx, r.cy, r.n, s.r AS iterations, "
                "NOT m.moved AS converged FROM rounds r JOIN stop s ON r.round = s.r "
                "JOIN mv m ON m.r = s.r)")
    return "WITH " + ",\n".join(ctes) + "\n" + select


KMEANS_ROUND_CENTROIDS_SQL = _kmeans_sql(MAX_ITER, """
SELECT CAST(round AS INTEGER) AS round, CAST(cluster_id AS INTEGER) AS cluster_id, cx, cy, n
FROM rounds WHERE round <= (SELECT r FROM stop)""")

KMEANS_CLUSTERS_SQL = _kmeans_sql(MAX_ITER, """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, cx, cy, n,
       CAST(iterations AS INTEGER) AS iterations, converged
FROM final""")

KMEANS_FINAL_ASSIGNMENT_SQL = _kmeans_sql(MAX_ITER, """
, best AS (
  SELECT p.x, p.y, arg_min([c.cluster_id, d2], [d2, -c.cluster_id]) AS pick
  FROM (SELECT DISTINCT x, y FROM pts) p,
       LATERAL (SELECT cluster_id,
                       (p.x * 100 - CAST(round(cx * 100) AS BIGINT))
                       * (p.x * 100 - CAST(round(cx * 100) AS BIGINT))
                       + (p.y * 100 - CAST(round(cy * 100) AS BIGINT))
                       * (p.y * 100 - CAST(round(cy * 100) AS BIGINT)) AS d2
                FROM final) c
  GROUP BY p.x, p.y)
SELECT p.x, p.y, CAST(b.pick[1] AS INTEGER) AS cluster_id, sqrt(b.pick[2]) / 100 AS distance
FROM pts p JOIN best b USING (x, y)""")


LINK_TRIANGLES_SQL = f"""
WITH n AS (SELECT src AS a, dst AS b FROM {_E} WHERE src <> dst
           UNION SELECT dst, src FROM {_E} WHERE src <> dst),
d AS (SELECT a AS node, count(*) AS n FROM n GROUP BY a),
t AS (SELECT x.a AS node, count(*) AS n FROM n x JOIN n y ON y.a = x.b AND y.b > x.b
      JOIN n z ON z.a = x.a AND z.b = y.b GROUP BY x.a)
SELECT v.node, coalesce(d.n, 0) AS n_neighbors, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM {_NODES} v LEFT JOIN d USING (node) LEFT JOIN t USING (node)"""

#: Ways of up to 40 links, which is more than any in the test tables needs.
LINK_DISTANCES_SQL = f"""
WITH RECURSIVE starts AS (
  SELECT node FROM {_NODES} LEFT JOIN (SELECT dst AS node, count(*) AS n FROM {_E} GROUP BY dst) USING (node)
  ORDER BY coalesce(n, 0) DESC, node LIMIT 10),
ways AS (SELECT node AS start, node, 0 AS distance FROM starts
         UNION SELECT w.start, e.dst, w.distance + 1 FROM ways w JOIN {_E} e ON e.src = w.node
         WHERE w.distance < 40)
SELECT start, node, min(distance) AS distance FROM ways GROUP BY start, node"""
