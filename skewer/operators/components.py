"""Connected components of a graph given as a table of links.

Alternating star steps: every node points its larger neighbours, then its
smaller ones, at the smallest node it knows. Each step is an aggregation with
partial sums and a join, so a hub or a giant component is never gathered in one
task, and long chains shrink by half or more with each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has ``src`` and ``dst``; direction, repeats, self-links and links
    with a null end do not matter, except that a node known only from a link to
    itself is a component of its own. Each round is written to the shared
    folder, so a lost executor costs no more than the current round.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    known = links.where("src is not null and dst is not null")
    # each row points a node at a smaller one, or at itself
    edges = stored(known.select(F.greatest("src", "dst").alias("node"),
                                F.least("src", "dst").alias("to")).distinct(), "round=0")
    alone = edges.where("node = to")
    edges, step = edges.where("node > to"), 0
    while not _all_stars(edges):
        step += 1
        edges = stored(_small_star(_large_star(edges)), f"round={step}")
    roots = edges.select("to").distinct().select(F.col("to").alias("node"), "to")
    lone = alone.join(edges.select("node"), "node", "left_anti")
    return edges.union(roots).union(lone).distinct().withColumnRenamed("to", "component")


def sized_components(links: DataFrame) -> DataFrame:
    """:func:`connected_components` with ``n_nodes``, the number of nodes in each component."""
    nodes = connected_components(links)
    sizes = nodes.groupBy("component").agg(F.count("*").alias("n_nodes"))
    return nodes.join(sizes, "component").select("node", "component", "n_nodes")


def _all_stars(edges: DataFrame) -> bool:
    """True if every node points at one other and that one points nowhere."""
    doubled = edges.groupBy("node").count().where("count > 1").select("node")
    chained = edges.select("node").join(edges.select(F.col("to").alias("node")), "node", "left_semi")
    return doubled.union(chained).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at its smallest neighbour or itself."""
    both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("least"))
    return (both.where("to > node").join(least, "node")
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = (edges.join(least, "node").where("to > least")
             .select(F.col("to").alias("node"), F.col("least").alias("to")))
    return moved.union(least.select("node", F.col("least").alias("to"))).distinct()
