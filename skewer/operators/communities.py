"""How closely the nodes of a link graph hang together: triangles and core numbers.

Links count in either direction here, once for each two different nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewer.operators.graph import clean_edges, graph_nodes
from skewer.session import new_work_dir
from skewer.sources.fs import remove_own

#: Values fall in few nodes if these are fewer than one in so many.
FEW_FALLEN = 20


def neighbours(links: DataFrame) -> DataFrame:
    """``node, other`` for each node and each of its neighbours."""
    pair = lambda a, b: F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
    return (clean_edges(links).where("src <> dst")
            .select(F.inline(F.array(pair("src", "dst"), pair("dst", "src")))).distinct())


def triangles(links: DataFrame) -> DataFrame:
    """``node, n_neighbors, n_triangles, clustering`` for every node.

    Each node lists only neighbours with more neighbours than itself, ties to
    the larger id. No list is then longer than the root of twice the number of
    links, hubs included, and a triangle shows once: as a node that both ends
    of a link list.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "triangles")
    neighbours(links).write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("node long, other long").parquet(f"{folder}/pairs")
    degree = pairs.groupBy("node").agg(F.count("*").alias("n"))
    upward = (pairs.join(degree, "node").join(degree.toDF("other", "m"), "other")
              .where(F.struct("n", "node") < F.struct("m", "other")).select("node", "other"))
    upward.write.parquet(f"{folder}/upward")
    upward = spark.read.schema("node long, other long").parquet(f"{folder}/upward")
    lists = upward.groupBy("node").agg(F.collect_list("other").alias("listed"))
    closed = (upward.join(lists, "node").join(lists.toDF("other", "other_listed"), "other")
              .select("node", "other", F.array_intersect("listed", "other_listed").alias("third"))
              .where(F.size("third") > 0))
    corner = lambda node, n: F.struct(node.alias("node"), n.cast("long").alias("n"))
    corners = F.concat(F.array(*(corner(F.col(end), F.size("third")) for end in ("node", "other"))),
                       F.transform("third", lambda node: corner(node, F.lit(1))))
    counts = closed.select(F.inline(corners)).groupBy("node").agg(F.sum("n").alias("n_triangles"))
    n, found = F.coalesce("n", F.lit(0)).cast("long"), F.coalesce("n_triangles", F.lit(0)).cast("long")
    return (graph_nodes(links).join(degree, "node", "left").join(counts, "node", "left")
            .select("node", n.alias("n_neighbors"), found.alias("n_triangles"),
                    F.when(n > 1, found / (n * (n - 1) / 2)).alias("clustering")))


def _lowered(pairs: DataFrame, nodes: DataFrame, values: DataFrame) -> DataFrame:
    """``node, core, before`` for those ``nodes`` that too few neighbours support.

    Neighbours are counted by value first, so a hub's are never gathered.
    """
    # what a neighbour has beyond a node's own value cannot raise the node
    met = (pairs.join(nodes.withColumnRenamed("core", "before"), "node").join(values.toDF("other", "value"), "other")
           .groupBy("node", "before", F.least("value", "before").alias("value")).agg(F.count("*").alias("n")))
    down = Window.partitionBy("node").orderBy(F.desc("value"))
    return (met.withColumn("upto", F.sum("n").over(down)).groupBy("node", "before")
            .agg(F.max(F.least("value", "upto")).alias("core"))
            .where("core < before").select("node", "core", "before"))


def core_numbers(links: DataFrame) -> DataFrame:
    """``node, core``: the largest c for which a node is in a set that gives each member c neighbours.

    Every node starts with its number of neighbours and takes, round by round,
    the largest h for which h neighbours have a value of h or more, until no
    value falls. Once few values fall in a round, the next one looks only at
    nodes that have lost the support of a neighbour. Each round is written to
    the shared folder; the one before it is removed.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "cores")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    pairs = stored(neighbours(links).repartition("other"), "pairs")
    values = stored(pairs.groupBy("node").agg(F.count("*").alias("core")), "round=0/values")
    nodes, n_nodes, turn = values, values.count(), 0
    while True:
        turn += 1
        fallen = stored(_lowered(pairs, nodes, values), f"round={turn}/fallen")
        n_fallen = fallen.count()
        if not n_fallen:
            break
        lower = fallen.select("node", F.col("core").alias("lower"))
        values = nodes = stored(values.join(lower, "node", "left").select(
            "node", F.coalesce("lower", "core").alias("core")), f"round={turn}/values")
        if n_fallen * FEW_FALLEN < n_nodes:
            lost = pairs.join(fallen.toDF("other", "now", "before"), "other").join(values, "node")
            nodes = stored(lost.where("now < core and core <= before").select("node", "core").distinct(),
                           f"round={turn}/nodes")
        remove_own(spark, f"{folder}/round={turn - 1}")
    return graph_nodes(links).join(values, "node", "left").select(
        "node", F.coalesce("core", F.lit(0)).cast("long").alias("core"))
