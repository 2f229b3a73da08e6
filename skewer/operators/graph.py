"""Link-graph operators: nodes, degrees and PageRank.

PageRank repeats a join of the ranks to the degree-tagged links and an
aggregation by target. The links are tagged with ``1 / out_degree`` once and
cached; every round adds a join and two aggregations to the plan, so the
ranks are checkpointed (or written to a progress folder) every few rounds to
keep the plan small and to let a stopped run resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.session import new_work_dir
from skewer.sources.fs import completed_steps, remove_own


def clean_edges(edges: DataFrame) -> DataFrame:
    """Links with both endpoints present; parallel links and self-loops kept."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct nodes appearing as source or target of a link."""
    e = clean_edges(edges)
    return e.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """``node, out_degree``: links per source (map-side partial counts)."""
    return (clean_edges(edges).groupBy(F.col("src").alias("node"))
            .agg(F.count(F.lit(1)).alias("out_degree")))


def degrees(edges: DataFrame) -> DataFrame:
    """``node, in_degree, out_degree`` for every node, in one aggregation."""
    e = clean_edges(edges)
    ends = e.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
    return ends.groupBy("node").agg(F.sum("i").cast("long").alias("in_degree"),
                                    F.sum("o").cast("long").alias("out_degree"))


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Nodes with incoming links and no outgoing link: ``node, in_degree``."""
    return (degrees(edges).where((F.col("out_degree") == 0) & (F.col("in_degree") > 0))
            .select("node", "in_degree"))


def weighted_links(edges: DataFrame) -> DataFrame:
    """``src, dst, share`` with share = 1 / out_degree(src), one row per link."""
    e = clean_edges(edges)
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return (e.join(deg, "src")
            .select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("share")))


def rank_step(links: DataFrame, nodes: DataFrame, ranks: DataFrame,
              damping: float | None = None) -> DataFrame:
    """One propagation round: ``node, rank`` for every node.

    Undamped: the sum over in-links of ``rank(src) * share``, skipping null
    ranks, and null when no share arrives. Damped by ``d``:
    ``(1 - d) + d * sum`` with an empty sum counting 0. Every node adds a
    null share for itself, so nodes without in-links come out of the same
    aggregation instead of a separate outer join.
    """
    current = ranks.select(F.col("node").alias("src"), "rank")
    shares = (links.join(current, "src")
              .select(F.col("dst").alias("node"), (F.col("rank") * F.col("share")).alias("c")))
    markers = nodes.select("node", F.lit(None).cast("double").alias("c"))
    incoming = shares.unionByName(markers).groupBy("node").agg(F.sum("c").alias("incoming"))
    if damping is None:
        rank = F.col("incoming")
    else:
        rank = F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))
    return incoming.select("node", rank.alias("rank"))


def _run_dir(progress_dir: str, damping: float | None) -> str:
    """Folder of the rounds of one formula, so that no run resumes from another's ranks."""
    return f"{progress_dir.rstrip('/')}/damping={'none' if damping is None else repr(damping)}"


def pagerank(edges: DataFrame, iterations: int = 50, damping: float | None = None,
             progress_dir: str | None = None, save_every: int = 10) -> DataFrame:
    """Ranks after ``iterations`` rounds from rank 1 on every node: ``node, rank``.

    ``damping=None`` is the plain propagation (rank held by nodes without
    out-links is lost; nodes without in-links become null). The links stay
    cached by source; a round brings the ranks to them and sums the shares by
    target, with partial sums first, so a hub's links never meet in one task.
    Every ``save_every`` rounds the ranks are written as Parquet and read back,
    which cuts the plan in one pass. With ``progress_dir`` the saved rounds
    stay there, and a rerun with the same damping resumes from the last one
    that is not past ``iterations``; without it they go to a fresh folder
    under the session's checkpoint root, and each is removed once the next is
    written.
    """
    if iterations < 0:
        raise ValueError("iterations must be non-negative")
    if damping is not None and not 0.0 <= damping <= 1.0:
        raise ValueError("damping must lie in [0, 1]")
    spark = edges.sparkSession
    keep = progress_dir is not None
    folder = _run_dir(progress_dir if keep else new_work_dir(spark, "pagerank"), damping)
    path = lambda r: f"{folder}/round={r:05d}"
    done = completed_steps(spark, folder) if keep else []
    start = max((r for r in done if r <= iterations), default=0)
    nodes = graph_nodes(edges).persist()
    links = weighted_links(edges).repartition("src").persist()
    ranks = (spark.read.parquet(path(start)) if start
             else nodes.select("node", F.lit(1.0).alias("rank")))
    saved = None
    for r in range(start + 1, iterations + 1):
        ranks = rank_step(links, nodes, ranks, damping)
        if r % save_every == 0 or r == iterations:
            ranks.write.mode("overwrite").parquet(path(r))
            ranks = spark.read.parquet(path(r))
            if saved and not keep:
                remove_own(spark, saved)
            saved = path(r)
    links.unpersist()
    nodes.unpersist()
    return ranks


def top_ranked(ranks: DataFrame, n: int = 100, by: str = "rank") -> DataFrame:
    """The ``n`` nodes with the highest rank, or the ``n`` lowest node ids (``by="node"``).

    Ranks equal to 9 significant digits count as ties (summation order must
    not decide the cut); ties go to the lower node id; null ranks come last.
    """
    if by == "node":
        return ranks.orderBy("node").limit(n).select("node", "rank")
    if by != "rank":
        raise ValueError("by must be 'rank' or 'node'")
    rounded = F.when(F.col("rank").isNotNull(),
                     F.format_string("%.8e", "rank").cast("double"))
    return (ranks.withColumn("_r", rounded)
            .orderBy(F.desc_nulls_last("_r"), F.asc("node")).limit(n)
            .select("node", "rank"))
