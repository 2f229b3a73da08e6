"""Balanced shards of documents that keep equal texts together.

Documents with equal texts are linked. Balanced label propagation starts from
shards of almost equal size and lets documents move, round by round, to the
shard where most of their links lead, as far as quotas allow. All members of a
group look alike to the others, so a round works on one row for each group and
shard, not on documents, and a group may span any number of shards. Documents
without links then even out the sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewer.llm.storage import stored

ROUNDS = 4
#: Linked documents fill at most this share of a shard, so that others can even it out.
QUOTA = 0.9
#: Documents above this part of a shard are placed before the others.
LARGE = 100
#: The order in which documents fill the shards is cut into so many parts.
PARTS = 1 << 12


def _text_group(text: Column) -> Column:
    return F.struct(F.xxhash64(text), F.xxhash64(F.reverse(text)), F.octet_length(text))


def _running(rows: DataFrame, by: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows of ``by`` that come before, in ``order``.

    Rows are cut into parts by a hash of ``order``'s first column. Sums of the
    parts give where each begins, so no task orders more than a part.
    """
    part = F.pmod(F.xxhash64(order[0]), F.lit(PARTS))
    rows = rows.withColumn("part", part)
    over = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (rows.groupBy(*by, "part").agg(F.sum(value).alias("total"))
              .withColumn("begin", F.coalesce(F.sum("total").over(over), F.lit(0)))
              .drop("total"))
    within = (Window.partitionBy(*by, "part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(begins, [*by, "part"])
            .withColumn(name, F.col("begin") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("part", "begin"))


def _propagate(cells: DataFrame, shards: int, capacity: float) -> DataFrame:
    """One round over ``group, shard, n, size``: groups move to their strongest shard.

    Groups ask for the shard that holds most of them. Where the askers' bytes
    exceed the quota, those that hold most already come first; the others stay
    where they are.
    """
    strongest = Window.partitionBy("group").orderBy(F.desc("n"), "shard")
    homes = (cells.withColumn("rank", F.row_number().over(strongest))
             .groupBy("group").agg(
                 F.sum("n").alias("all"), F.first("size").alias("size"),
                 F.max(F.when(F.col("rank") == 1, F.col("shard"))).alias("home"))
             .withColumn("bytes", F.col("all") * F.col("size")))
    asked = _running(homes.where(F.col("bytes") <= capacity), ["home"], ["group"], "bytes", "before")
    granted = asked.where(F.col("before") + F.col("bytes") <= capacity)
    moved = granted.select("group", F.col("home").alias("shard"), F.col("all").alias("n"), "size")
    stay = cells.join(granted.select("group"), "group", "left_anti")
    return stay.select("group", "shard", "n", "size").union(moved)


def _fill(free: DataFrame, dealt: DataFrame, shards: int) -> DataFrame:
    """Queue documents up and cut the queue where each shard reaches the common level."""
    taken = {row["shard"]: row["taken"] for row in
             dealt.groupBy("shard").agg(F.sum("size").alias("taken")).collect()}
    taken = [taken.get(shard, 0) for shard in range(shards)]
    more = free.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    level, below = 0.0, sorted(taken)
    for n in range(1, shards + 1):  # the n emptiest shards are filled up to one level
        level = (more + sum(below[:n])) / n
        if n == shards or level <= below[n]:
            break
    ends, upto = [], 0.0
    for size in taken:
        upto += max(0.0, level - size)
        ends.append(upto)
    queued = _running(free.withColumn("one", F.lit("")), ["one"], ["group", "doc_id"], "size",
                      "before")
    middle = F.col("before") + F.col("size") / 2
    return queued.withColumn("shard", F.aggregate(
        F.array(*(F.lit(end) for end in [*ends[:-1], float("inf")])), F.lit(0),
        lambda n, end: n + (middle >= end).cast("int")))


def assign(docs: DataFrame, shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus one, and shards are near equal in
    it. ``slot`` numbers a shard's documents from 0. Null and empty texts are
    equal texts of size 1. The result depends on the rows alone, not on how
    they are dealt out; repeated rows are documents of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(_text_group(text)).alias("group")), "sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    capacity = QUOTA * total / shards

    # groups that fit one shard travel as a whole; larger ones are spread from the start
    sizes = rows.groupBy("group").agg(F.count("*").alias("all"))
    linked = rows.join(sizes.where("all > 1"), "group")
    fits = F.col("all") * F.col("size") <= capacity
    start = F.pmod(F.xxhash64("doc_id", "group"), F.lit(shards)).cast("int")
    cells = linked.where(fits).groupBy("group", start.alias("shard")).agg(
        F.count("*").alias("n"), F.first("size").alias("size"))
    for _ in range(rounds if total else 0):
        cells = stored(_propagate(cells, shards, capacity), "cells")
    whole = cells.groupBy("group").agg(F.count("*").alias("parts"), F.min("shard").alias("home"))
    placed = rows.join(whole.where("parts = 1").select("group", "home"), "group", "left")
    fixed, free = placed.where("home is not null"), placed.where("home is null")

    # the others fill what is left of each shard, copies side by side; large ones
    # go first, so that the small ones can even out the ends
    columns = ["doc_id", "size", "text_crc32", "shard"]
    dealt = fixed.withColumn("shard", F.col("home")).select(*columns)
    large = F.col("size") * LARGE > total / shards
    for some in (free.where(large), free.where(~large)):
        dealt = stored(dealt, "dealt")
        dealt = dealt.union(_fill(some, dealt, shards).select(*columns))
    return _running(stored(dealt, "shards").withColumn("row", F.lit(1)), ["shard"],
                    ["doc_id", "text_crc32"], "row", "slot").select(
        *columns, F.col("slot").cast("long").alias("slot"))
