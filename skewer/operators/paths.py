"""Reachability along link direction: distances and strongly connected components.

A search keeps one row for each start and node it has reached and only follows
the links of those reached last. Strong components come from two searches, one
along the links and one against them, from a well linked node of each weakly
connected part: what both reach is its component, and no other component crosses
the borders between what only one, both or none have reached.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.operators.components import connected_components
from skewer.operators.graph import clean_edges, degrees, graph_nodes
from skewer.session import new_work_dir

#: Links up to which a weakly connected part is solved within one task.
SMALL_PART = 20_000


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def distances(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``start, node, distance``: fewest links from each start to every node it reaches.

    ``starts`` has ``start`` and ``node``, where the search begins; these have
    distance 0. Every round is written to the shared folder.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "distances")
    steps = _stored(clean_edges(links).where("src <> dst").distinct(), f"{folder}/links")
    schema = "start long, node long, distance int"
    reached = lambda: spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{folder}/reached")
    edge = _stored(starts.distinct().select("start", "node", F.lit(0).alias("distance")), f"{folder}/reached/0")
    distance = 0
    while not edge.isEmpty():
        distance += 1
        found = (edge.withColumnRenamed("node", "src").join(steps, "src")
                 .select("start", F.col("dst").alias("node")).distinct()
                 .join(reached(), ["start", "node"], "left_anti"))
        edge = _stored(found.withColumn("distance", F.lit(distance)), f"{folder}/reached/{distance}")
    return reached()


def most_linked(links: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` nodes with the most incoming links, ties to the smaller id."""
    return degrees(links).orderBy(F.desc("in_degree"), "node").limit(n).select("node")


def _strong_parts(links: list[tuple[int, int]]) -> Iterator[list[int]]:
    """Strongly connected components of a few links, by Kosaraju's two searches."""
    after, before = defaultdict(list), defaultdict(list)
    for src, dst in links:
        after[src].append(dst)
        before[dst].append(src)
    order, seen = [], set()
    for root in [*after]:
        if root in seen:
            continue
        seen.add(root)
        path = [(root, iter(after[root]))]
        while path:
            node, rest = path[-1]
            to = next((x for x in rest if x not in seen), None)
            if to is None:
                order.append(path.pop()[0])
            else:
                seen.add(to)
                path.append((to, iter(after.get(to, ()))))
    taken = set()
    for root in reversed(order):
        if root not in taken:
            taken.add(root)
            part, edge = [], [root]
            while edge:
                node = edge.pop()
                part.append(node)
                new = {x for x in before.get(node, ()) if x not in taken}
                taken |= new
                edge += new
            yield part


def _solved(links: DataFrame) -> DataFrame:
    """``node, component`` for links of small parts (``part, src, dst``), a part in one task."""

    def run(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist()
                                                          for name in ("part", "src", "dst"))))
        for _, part in groupby(rows, key=lambda row: row[0]):
            named = [(node, min(strong)) for strong in _strong_parts([row[1:] for row in part])
                     for node in strong]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*named)],
                                             ["node", "component"])

    return (links.repartition("part").sortWithinPartitions("part")
            .mapInArrow(run, "node long, component long"))


def strong_components(links: DataFrame, small_part: int = SMALL_PART) -> DataFrame:
    """``node, component, n_nodes`` for every node of the links.

    Nodes that reach each other along the links share a component, named by its
    smallest node. Links with a null end are left out. Parts of more than
    ``small_part`` links are never gathered; each round takes at least one
    component out of every such part.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "strong-components")
    nodes = _stored(graph_nodes(links), f"{folder}/nodes")
    left = _stored(clean_edges(links).where("src <> dst").distinct(), f"{folder}/links")
    known, turn = [], 0
    while not left.isEmpty():
        turn += 1
        weak = connected_components(left).select(F.col("node").alias("src"), F.col("component").alias("part"))
        parts = _stored(left.join(weak, "src").select("part", "src", "dst"), f"{folder}/parts-{turn}")
        sizes = parts.groupBy("part").agg((F.count("*") <= small_part).alias("small"))
        small = parts.join(sizes.where("small"), "part", "left_semi")
        known.append(_stored(_solved(small), f"{folder}/solved-{turn}"))
        large = _stored(parts.join(sizes.where("not small"), "part", "left_semi"), f"{folder}/large-{turn}")
        if large.isEmpty():
            break
        both = F.col("in_degree") * F.col("out_degree")
        pivots = (degrees(large).join(weak.withColumnRenamed("src", "node"), "node")
                  .groupBy("part").agg(F.max(F.struct(both.alias("ways"), "node"))["node"].alias("node"))
                  .select(F.col("part").alias("start"), "node"))
        pivots = _stored(pivots, f"{folder}/pivots-{turn}")
        along = distances(large, pivots).select("node", F.lit(1).alias("mark"))
        against = distances(large.select(F.col("dst").alias("src"), F.col("src").alias("dst")), pivots)
        marks = _stored(along.union(against.select("node", F.lit(2))).groupBy("node")
                        .agg(F.sum("mark").alias("mark")), f"{folder}/marks-{turn}")
        inside = marks.where("mark = 3").join(weak.withColumnRenamed("src", "node"), "node")
        names = inside.groupBy("part").agg(F.min("node").alias("component"))
        known.append(_stored(inside.join(names, "part").select("node", "component"), f"{folder}/found-{turn}"))
        ends = large
        for end in ("src", "dst"):
            ends = ends.join(marks.select(F.col("node").alias(end), F.col("mark").alias(f"{end}_mark")), end, "left")
        left = _stored(ends.where("src_mark <=> dst_mark and coalesce(src_mark, 0) <> 3").select("src", "dst"),
                       f"{folder}/left-{turn}")
    named = nodes.limit(0).withColumn("component", F.col("node"))
    for part in known:
        named = named.union(part)
    named = nodes.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    counts = named.groupBy("component").agg(F.count("*").alias("n_nodes"))
    return named.join(counts, "component").select("node", "component", "n_nodes")
