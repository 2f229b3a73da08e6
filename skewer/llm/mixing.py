"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words. Whole copies of all its documents are
taken as long as they fit; the rest is a sample without replacement in which
a document's inclusion odds grow with its number of words. For that every document
draws a repeatable random number u and is ranked by its odds u/(1-u) divided by
its inclusion odds; documents are taken in this order until the words that are
missing from the target are reached. A source without missing words takes no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix in percent of all words.
TOTAL_PERCENT = 150
#: No source gives more than so many times its own words.
MAX_COPIES = 2

#: The sampling order is cut into so many parts, whose sums show where a sample ends.
PARTS = 1 << 14

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_percent: float = TOTAL_PERCENT,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """Each source's size, target and mean document; ``sizes`` has ``source`` and ``size``.

    Sources take weights in code point order, a null source last. Targets share
    the total by weight; a source whose share is above ``max_copies`` times its
    size stops there, and the others share what is left. With sources in the
    order of size over weight, those that stop are the first ones, so running
    sums find them without a loop.
    """
    source_size = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                              F.avg("size").alias("usual_size"))
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = source_size.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"),
                             F.col("source").isNull(), F.encode("source", "UTF-8"))
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * (total_percent / 100)
    left = total - max_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    ranked = (weighted.withColumn("rank", F.row_number().over(fullest))
              .withColumn("rate", left / F.sum("weight").over(onwards)))
    stops = F.col("rate") * F.col("weight") > max_copies * F.col("source_size")
    shared_rate = F.min(F.when(~F.col("stops"), F.struct("rank", "rate"))).over(everything)["rate"]
    return (ranked.withColumn("stops", stops)
            .select("source", "source_size", "usual_size",
                    F.when(F.col("stops"), max_copies * F.col("source_size"))
                    .otherwise(shared_rate * F.col("weight")).cast("double").alias("target")))


def allocate(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """How often the mix takes each document: ``docs`` with ``source_size``, ``target``, ``copies``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words) and is read several
    times, so it should be a stored table. Documents are never gathered by
    source: sums over parts of the sampling order show in which part a sample
    ends, and only that part is put in order. The last document is taken if
    that brings the source nearer to its target. Equal rows draw equal numbers
    and are taken or left together.
    """
    size, missing = F.col("source_size"), F.col("missing")
    whole = F.coalesce(F.when(size > 0, F.floor(F.col("target") / size)), F.lit(0))
    targets = (source_targets(docs, **shares).withColumn("whole", whole)
               .withColumn("missing", F.col("target") - F.col("whole") * size)
               .withColumn("chance", F.coalesce(F.when(size > 0, missing / size), F.lit(0))))
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # the chance of a document of usual size, its odds scaled with the document's size
    inclusion = F.col("chance") / (1 - F.col("chance")) * F.greatest("size", F.lit(1)) / F.col("usual_size")
    odds = u / (1 - u) / inclusion
    known = _join(docs, targets)
    # less than a word is missing where rounding alone keeps a source from its target
    ranked = (known.where("missing >= 1")
              .withColumn("place", odds / (1 + odds))  # in the order of the odds, within 0 and 1
              .withColumn("part", F.floor(F.col("place") * PARTS)))
    running = Window.partitionBy("source").orderBy("part")
    last_part = (ranked.groupBy("source", "part")
                 .agg(F.sum("size").alias("words"), F.first("missing").alias("room"))
                 .withColumn("upto", F.sum("words").over(running))
                 .where("upto > room").groupBy("source")
                 .agg(F.min(F.struct("part", (F.col("upto") - F.col("words")).alias("used")))
                      .alias("last")))
    in_order = Window.partitionBy("source").orderBy("place")
    middle = F.col("last.used") + F.sum("size").over(in_order) - F.col("size") / 2
    ends = (_join(ranked.select("source", "size", "place", "part", "missing"), last_part)
            .where("part = last.part").withColumn("fits", middle <= missing)
            .groupBy("source").agg(
                F.coalesce(F.max(F.when(F.col("fits"), F.col("place"))),
                           F.min("part") / PARTS - 1e-15).alias("end")))
    taken = F.col("place") <= F.coalesce("end", F.lit(1.0))
    copies = lambda more: (F.col("whole") + more).cast("long").alias("copies")
    columns = [*docs.columns, "source_size", "target"]
    return (_join(ranked, ends, "left").select(*columns, copies(taken.cast("long")))
            .union(known.where("missing < 1").select(*columns, copies(F.lit(0)))))


def _join(docs: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join one row for each source; a null source is a source too."""
    other = by_source.withColumnRenamed("source", "source_name")
    return docs.join(other, F.col("source").eqNullSafe(F.col("source_name")), how).drop(
        "source_name")
