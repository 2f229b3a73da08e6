"""Documents linked by similar shingle sets, found with adaptive prefixes.

All sets are put in one order, common shingles last. Two sets that share enough
of their shingles then share at least one within the first few of each, and at
least m within prefixes that are m - 1 shingles longer. Each document picks its m:
where its prefix holds common shingles, a longer prefix with more matches to ask
for costs less than comparing all sets that share a single one.

Each set also has a row of bits, about one for each shingle, in which a shingle
flips the bit of its hash. Two rows differ in no more bits than the sets do in
shingles, so most candidates are ruled out without moving a set.

Shared prefix shingles are counted for each two sets only where few sets have a
shingle. Sets around a more common one are all compared with one of them, which
links nearly all that belong together. Where different classes are left around
one such set, they are compared in blocks of bounded size: first their bits, then
only the sets that these leave in question.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skewer.llm.near_duplicates import shingle_sets
from skewer.llm.storage import stored
from skewer.llm.text_arrays import mix, text_slices
from skewer.operators.components import connected_components

#: Counters for how common shingles are; each stands for many shingles.
COUNTERS = 1 << 18
#: Numbers of matches that a document may ask for; long ones need many to tell chance from likeness.
MATCHES = tuple(1 << i for i in range(13))
#: Sets that a rare shingle is expected to find.
RARE = 0.1
#: Documents around a shingle up to which shared shingles are counted for each two of them.
FEW = 30
#: Shingles of a set that are compared in the time in which one candidate is found.
COMPARED = 50
#: Shingles in a block of sets that are compared in one task.
BLOCK_SHINGLES = 1 << 21


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(COUNTERS)).astype(np.int64)


def shingle_loads(docs: DataFrame) -> np.ndarray:
    """By how much each counter is above what rare shingles alone would bring it to."""

    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for _, texts in text_slices(batches, lower=True):
            total += np.bincount(_counter(shingle_sets(texts)[0]), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["counter", "n"])

    counted = (docs.select("text").mapInArrow(count, "counter int, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())  # at most COUNTERS rows
    loads = np.zeros(COUNTERS, np.float32)
    loads[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    usual = np.median(loads)
    return np.maximum(0, loads - usual - 3 * np.sqrt(usual) - 1)


class OrderedSets:
    """Shingle sets of some texts in the common order, each with its matches and prefix."""

    def __init__(self, texts: list[bytes], loads: np.ndarray, percent: int):
        hashes, self.starts = shingle_sets(texts)
        self.sizes = sizes = np.diff(self.starts)
        load = loads[_counter(hashes)]
        order = np.lexsort((hashes, load, np.repeat(np.arange(len(texts)), sizes)))
        self.hashes = hashes[order]
        needed = -(-percent * sizes // 100)
        upto = np.concatenate(([0], np.cumsum(load[order] + RARE)))
        best, self.matches = np.full(len(texts), np.inf), np.minimum(sizes, 1)
        for matches in MATCHES:
            end = np.minimum(self.starts[:-1] + sizes - needed + matches, self.starts[1:])
            found = upto[end] - upto[self.starts[:-1]]
            # sets found `matches` times are at most the sets found over `matches`
            cost = found * (1 + sizes / COMPARED / matches)
            better = (matches <= needed) & (cost < best)
            best[better], self.matches[better] = cost[better], matches
        self.prefix = np.where(sizes > 0, sizes - needed + self.matches, 0)


def parity_bits(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of bits of all sets in 64-bit words, and where each row begins.

    A row has the next power of two as its length, at least 64. Its two halves
    laid over each other (exclusive or) are the row of half that length.
    """
    sizes = np.diff(starts)
    length = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    begin = np.concatenate(([0], np.cumsum(length)))
    place = (hashes & np.repeat(length - 1, sizes).astype(np.uint64)).astype(np.int64)
    flips = np.bincount(np.repeat(begin[:-1], sizes) + place, minlength=begin[-1])
    return np.packbits((flips & 1).astype(bool), bitorder="little").view(np.int64), begin // 64


def _sketches(docs: DataFrame, loads: Broadcast, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``words`` (digest of all words), ``matches``, ``prefix`` shingles and ``bits``."""

    def run(batches):
        for batch, texts in text_slices(batches, lower=True):
            sets = OrderedSets(texts, loads.value, percent)
            rank = np.arange(len(sets.hashes)) - np.repeat(sets.starts[:-1], sets.sizes)
            inside = rank < np.repeat(sets.prefix, sets.sizes)
            ends = np.concatenate(([0], np.cumsum(sets.prefix))).astype(np.int32)
            digests = [hashlib.blake2b(b" ".join(x.split()), digest_size=16).digest() for x in texts]
            bits, begin = parity_bits(sets.hashes, sets.starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets.sizes), pa.array(digests, pa.binary()),
                 pa.array(sets.matches), pa.ListArray.from_arrays(ends, pa.array(sets.hashes[inside].view(np.int64))),
                 pa.ListArray.from_arrays(begin.astype(np.int32), pa.array(bits))],
                ["doc_id", "n_shingles", "words", "matches", "prefix", "bits"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, words binary, matches long, prefix array<long>, bits array<long>")


def _whole_sets(docs: DataFrame, loads: Broadcast, percent: int) -> DataFrame:
    """Whole ordered sets, with how many ``matches`` each asks for and its prefix's length ``cut``."""

    def run(batches):
        for batch, texts in text_slices(batches, lower=True):
            sets = OrderedSets(texts, loads.value, percent)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets.matches), pa.array(sets.prefix),
                 pa.ListArray.from_arrays(sets.starts.astype(np.int32),
                                          pa.array(sets.hashes.view(np.int64)))],
                ["doc_id", "matches", "cut", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, matches long, cut long, shingles array<long>")


def links_of(sets: list[np.ndarray], matches: np.ndarray, cut: np.ndarray, classes: np.ndarray,
             lead: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between each set marked ``lead`` and sets of other classes, one for each class.

    A set is a candidate if the prefixes share as many shingles as the less
    demanding of both asks for. Candidates are compared as a whole.
    """
    sizes = np.array([len(x) for x in sets])
    start = np.cumsum(sizes) - sizes
    shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
    rank = np.arange(len(shingle)) - np.repeat(start, sizes)
    in_prefix = shingle[rank < np.repeat(cut, sizes)]
    prefix_start = np.cumsum(cut) - cut
    own = np.zeros(int(shingle.max()) + 1, np.int32)
    index = np.arange(len(sets))
    for i in np.flatnonzero(lead):
        mine = shingle[start[i]:start[i] + sizes[i]]
        alike = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        fits = alike & (classes != classes[i]) & (~lead | (index > i))
        if not fits.any():
            continue
        own[mine[:cut[i]]] = 1
        met = np.add.reduceat(own[in_prefix], prefix_start)
        own[mine] = 1
        met = np.flatnonzero(fits & (met >= np.minimum(matches, matches[i])))
        shared = np.array([own[shingle[start[j]:start[j] + sizes[j]]].sum() for j in met], np.int64)
        own[mine] = 0
        to = met[(100 + percent) * shared >= percent * (sizes[i] + sizes[met])]
        for at in np.unique(classes[to], return_index=True)[1]:
            yield i, to[at]


def _compared(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """True links within groups of ``doc_id, group, class, lead``."""

    def links(rows):
        columns = [np.array(x) for x in list(zip(*rows))[:5]]
        ids, matches, cut, classes, lead = columns
        pairs = np.array(list(links_of([row[5] for row in rows], matches, cut, classes, lead, percent)),
                         np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])],
                                          ["src", "dst"])

    def run(batches):
        group, rows = None, []
        for batch in batches:
            names = ("group", "doc_id", "matches", "cut", "class", "lead")
            for i, (key, *row) in enumerate(zip(*(batch.column(name).to_pylist() for name in names))):
                if key != group and rows:
                    yield links(rows)
                    rows = []
                group = key
                rows.append((*row, batch.column("shingles")[i].values.to_numpy()))
        if rows:
            yield links(rows)

    return (groups.join(sets, "doc_id").repartition("group").sortWithinPartitions("group", "doc_id")
            .mapInArrow(run, "src long, dst long"))


def _blocks(total: Column, size: int) -> Column:
    return F.ceil(total / size).cast("int")


def _around_leads(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Groups of one ``lead`` document and those it is compared with, in blocks of bounded size."""
    sized = pairs.join(sizes, "doc_id")
    blocks = sized.groupBy("lead").agg(_blocks(F.sum("n_shingles"), BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    key = F.xxhash64("lead", "block").alias("group")
    others = sized.join(blocks, "lead").withColumn("block", block).select("doc_id", key, F.lit(False).alias("is_lead"))
    leads = (blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col("lead").alias("doc_id"), key, F.lit(True).alias("is_lead")))
    return others.union(leads).select("doc_id", "group", F.col("doc_id").alias("class"),
                                      F.col("is_lead").alias("lead"))


def _alike(percent: int) -> Column:
    """Whether two sets are near enough in size to share ``percent`` of all their shingles."""
    return 100 * F.least("n_shingles", "lead_size") >= percent * F.greatest("n_shingles", "lead_size")


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``lead`` of sets that share as many prefix shingles as one of them asks for.

    Only for shingles that few documents have in their prefixes.
    """
    around = met.groupBy("shingle").agg(F.collect_list(F.struct("doc_id", "n_shingles", "matches")).alias("around"))
    lead = F.struct(F.col("one.doc_id").alias("lead"), F.col("one.n_shingles").alias("lead_size"),
                    F.col("one.matches").alias("lead_matches"))
    return (around.select("around", F.explode("around").alias("one")).select(lead.alias("one"), F.inline("around"))
            .select("one.*", "doc_id", "n_shingles", "matches")
            .where((F.col("lead") < F.col("doc_id")) & _alike(percent))
            .groupBy("doc_id", "lead", F.least("matches", "lead_matches").alias("asked")).count()
            .where("count >= asked").select("doc_id", "lead"))


def _possible(pairs: DataFrame, traits: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` whose bits do not show that their sets differ in too many shingles."""
    def folded(longer: str, other: str) -> Column:
        half = F.size(other)
        laid_over = F.zip_with(F.slice(longer, 1, half), F.slice(longer, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(longer) > half, laid_over).otherwise(F.col(longer))

    differing = F.aggregate(F.zip_with(folded("bits", "lead_bits"), folded("lead_bits", "bits"),
                                       lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    one = traits.select("doc_id", "n_shingles", "bits")
    return (pairs.join(one, "doc_id").join(one.toDF("lead", "lead_size", "lead_bits"), "lead")
            .where(_alike(percent))
            .where((100 + percent) * differing <= (100 - percent) * (F.col("n_shingles") + F.col("lead_size")))
            .select("doc_id", "lead"))


def _with_partner(groups: DataFrame, traits: DataFrame, percent: int) -> DataFrame:
    """Documents whose bits allow a link to another class in one of their ``groups``.

    ``src`` is the document; those that could be linked, also through others, have the same ``dst``.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("n_shingles")
        ids, sizes, classes, lead = (
            table.column(name).to_numpy() for name in ("doc_id", "n_shingles", "class", "lead"))
        rows = [x.values.to_numpy() for x in table.column("bits")]
        length = np.array([len(x) for x in rows])
        possible, chain = np.zeros(len(ids), bool), np.arange(len(ids))
        for long in np.unique(length):
            mine = np.flatnonzero(length == long)
            bits = np.stack([rows[i] for i in mine])
            while True:
                short = bits.shape[1]
                others = np.flatnonzero(length == short)
                if len(others):
                    other_bits = np.stack([rows[i] for i in others])
                    of_size = sizes[others]
                    for i, own in zip(mine, bits):
                        # sets of this size or smaller, but not too small
                        fits = slice(np.searchsorted(100 * of_size, percent * sizes[i]),
                                     np.searchsorted(of_size, sizes[i], "right"))
                        flipped = (other_bits[fits] ^ own).view(np.uint64)
                        differing = np.bitwise_count(flipped).sum(axis=1, dtype=np.int64)
                        near = others[fits][(100 + percent) * differing <= (100 - percent) * (of_size[fits] + sizes[i])]
                        near = near[(classes[near] != classes[i]) & (lead[near] | lead[i])]
                        if len(near):
                            near = np.append(near, i)
                            possible[near] = True
                            chains = np.unique(chain[near])
                            if len(chains) > 1:
                                chain[np.isin(chain, chains)] = chains[0]
                # sets with the next shorter rows have at most 32 * short shingles, these over 32 * long
                if short == 1 or percent * long >= 100 * short:
                    break
                bits = bits[:, :short // 2] ^ bits[:, short // 2:]
        return pa.table({"src": ids[possible], "dst": ids[chain[possible]]})

    return (groups.join(traits.select("doc_id", "n_shingles", "bits"), "doc_id").groupBy("group")
            .applyInArrow(run, "src long, dst long").distinct())


def _still_apart(met: DataFrame, links: DataFrame, traits: DataFrame, percent: int) -> DataFrame | None:
    """Groups for documents that share a common prefix shingle but no class; None if there are none.

    Bits are compared among the documents around one lead. Chance shingles chain
    most leads together, so only what the bits leave possible is put into families.
    """
    classes = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("class"))
    known = met.join(classes, "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id"))
    mixed = (known.groupBy("shingle").agg(F.min("class").alias("a"), F.max("class").alias("b"))
             .where("a <> b").select("shingle"))
    sizes = traits.select("doc_id", "n_shingles")
    rest = stored(known.join(mixed, "shingle").select("doc_id", F.col("lead").alias("family"), "class").distinct()
                  .join(sizes, "doc_id"), "still-apart")
    # bits take a small part of a set's room, so their blocks hold more documents
    possible = stored(_with_partner(_in_blocks(rest, 4 * BLOCK_SHINGLES), traits, percent), "possible")
    if possible.isEmpty():
        return None
    families = connected_components(possible).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    return _in_blocks(rest.drop("family").distinct().join(families, "doc_id"), BLOCK_SHINGLES)


def _in_blocks(members: DataFrame, size: int) -> DataFrame:
    """Groups of two blocks each, for the ``members`` of each family: two of any family meet in a group.

    A group has about ``size`` shingles. Members of the largest class are not
    compared with each other.
    """
    parts = members.groupBy("family", "class").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    largest = parts.groupBy("family").agg(F.max(F.struct("n", "class"))["class"].alias("largest"),
                                          _blocks(2 * F.sum("total"), size).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = members.join(largest, "family").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select("doc_id", F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other"))
                         .alias("group"), "class", (F.col("class") != F.col("largest")).alias("lead"))


def group_similar(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of five-word shingles (ASCII letters
    lower-cased) share at least ``percent`` of all their shingles;
    ``component_id`` is the smallest ``doc_id`` that links lead to. A text of fewer
    than five words is one shingle. Documents without words are linked with
    nothing. Repeated rows are copies; other columns play no part; rows need a
    ``doc_id``.
    """
    loads = docs.sparkSession.sparkContext.broadcast(shingle_loads(docs))
    sketches = stored(_sketches(docs, loads, percent), "prefixes")
    worded = sketches.where("n_shingles > 0")
    first = stored(worded.groupBy("words").agg(F.min("doc_id").alias("dst")), "first-copies")
    copies = (worded.select("words", F.col("doc_id").alias("src")).join(first, "words")
              .where("src <> dst").select("src", "dst"))
    firsts = worded.join(first.select(F.col("dst").alias("doc_id")), "doc_id", "left_semi")
    tokens = firsts.select("doc_id", F.posexplode("prefix").alias("place", "shingle"))
    met = stored(tokens.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1"),
                 "shared-shingles")
    # the document that has the fewest rarer shingles is the most like the others
    many = met.where(F.col("n") > FEW)
    leads = many.groupBy("shingle").agg(F.min(F.struct("place", "doc_id"))["doc_id"].alias("lead"))
    common = stored(many.join(leads, "shingle").select("shingle", "doc_id", "lead"), "common-shingles")
    traits = stored(firsts.select("doc_id", "n_shingles", "matches", "bits").dropDuplicates(["doc_id"]), "traits")
    few = met.where(F.col("n") <= FEW).join(traits, "doc_id").select("shingle", "doc_id", "n_shingles", "matches")
    around = common.where("doc_id <> lead").select("doc_id", "lead")
    pairs = stored(_possible(_candidates(few, percent).union(around).distinct(), traits, percent), "candidates")

    def compared(groups: DataFrame) -> DataFrame:
        groups = stored(groups, "groups")
        involved = stored(groups.select("doc_id").distinct(), "compared-documents")
        sets = _whole_sets(docs.select("doc_id", "text").join(involved, "doc_id", "left_semi"), loads, percent)
        return stored(_compared(groups, stored(sets, "shingle-sets"), percent), "links")

    links = compared(_around_leads(pairs, traits.select("doc_id", "n_shingles")))
    groups = _still_apart(common, links, traits, percent)
    if groups is not None:
        links = links.union(compared(groups))
    classes = connected_components(links.union(copies)).withColumnRenamed("node", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(classes, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
