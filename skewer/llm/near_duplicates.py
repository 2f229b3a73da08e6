"""Near-duplicate documents by SuperMinHash, banding and exact verification.

1. Texts with the same words are copies; one of them stands for all.
2. Each distinct text gets a SuperMinHash signature. Every shingle visits the
   signature's slots in an order of its own and brings its rank in that order,
   plus a random fraction, as value; slots keep the least. The ranks of one
   shingle are all different, which makes the estimate less noisy than
   independent hashes, and a text is done as soon as no later rank can win.
3. Texts that agree in all slots of a band are candidates. Linking them to one
   member of the band gives candidate groups by union-find.
4. Within a group the true links are found from the full shingle sets, and
   union-find over these gives the classes. Groups too large for one task are
   first compared in parts, which joins nearly all their texts; what shares a
   band and is still apart is then compared block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.llm.storage import stored
from skewer.llm.text_arrays import SLICE_BYTES, Words, mix, text_slices
from skewer.operators.components import connected_components

SHINGLE_WORDS = 5

#: Bands and slots in a band. Two texts of similarity 0.85 miss each other in
#: all bands with a chance of 6e-9, texts of similarity 0.8 with 5e-6.
BANDS, ROWS = 40, 6
#: Slots of a signature: a prime, so that steps of any size visit all of them.
SLOTS = 241

#: Candidate groups above this many texts are dealt out; see :func:`_deal`.
GROUP_TEXTS = 4_000
#: A longer text counts as one more for each so many bytes, which bounds a group's bytes too.
TEXT_BYTES = 4_000
#: Ways in which a larger group is dealt out.
DEALS = 12

_U = np.uint64


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all lower-cased texts, and where each text's begin.

    A text of fewer than five words has them all as its one shingle, a text
    without words has none.
    """
    words = Words(texts)
    at, hashes = words.shingles(SHINGLE_WORDS)
    edges = np.searchsorted(words.doc[at], np.arange(len(texts) + 1))
    sets = []
    for i in range(len(texts)):
        if edges[i] < edges[i + 1]:
            sets.append(np.unique(hashes[edges[i]:edges[i + 1]]))
        elif words.counts[i]:
            whole = hashlib.blake2b(b" ".join(texts[i].split()), digest_size=8).digest()
            sets.append(np.frombuffer(whole, np.uint64))
        else:
            sets.append(hashes[:0])
    starts = np.concatenate(([0], np.cumsum([len(x) for x in sets], dtype=np.int64)))
    return np.concatenate([hashes[:0], *sets]), starts


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row of :data:`SLOTS` values for each set."""
    n = len(starts) - 1
    doc = np.repeat(np.arange(n), np.diff(starts))
    out = np.full(n * SLOTS, np.iinfo(np.uint64).max)
    first = (mix(hashes ^ _U(0x5851F42D4C957F2D)) % _U(SLOTS)).astype(np.int64)
    step = (mix(hashes ^ _U(0x14057B7EF767814F)) % _U(SLOTS - 1)).astype(np.int64) + 1
    slot = first
    for rank in range(SLOTS):
        if not len(hashes):
            break
        value = (mix(hashes + _U(rank * 0x2545F4914F6CDD1D & (1 << 64) - 1)) >> _U(8)
                 | _U(rank << 56))
        np.minimum.at(out, doc * SLOTS + slot, value)
        # a later rank cannot win in a text whose slots all hold lower ones
        on = (out.reshape(n, SLOTS).max(axis=1) >> _U(56) > _U(rank))[doc]
        if not on.all():
            hashes, doc, slot, step = hashes[on], doc[on], slot[on], step[on]
        slot = (slot + step) % SLOTS
    return out.reshape(n, SLOTS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band, equal only for equal slots of the same band."""
    slots = signature[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), slots.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + slots[:, :, row])
    return keys


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``words`` (digest of all words in order), ``bands`` and ``weight``.

    The weight is the number of texts that a text counts as in its group.
    """
    text_bytes = TEXT_BYTES

    def run(batches):
        for batch, texts in text_slices(batches, lower=True):
            hashes, starts = shingle_sets(texts)
            keys = band_keys(signatures(hashes, starts)).view(np.int64)
            digests = [hashlib.blake2b(b" ".join(x.split()), digest_size=16).digest() for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS,
                                          keys.ravel()),
                 pa.array([1 + len(x) // text_bytes for x in texts], pa.int64())],
                ["doc_id", "n_shingles", "words", "bands", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, words binary, bands array<long>, weight long")


def _sliced_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingle_sets`, worked out for about a megabyte of text at a time."""
    sets, sizes, start, held = [], [], 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if i + 1 == len(texts) or held + len(texts[i + 1]) > SLICE_BYTES:
            hashes, starts = shingle_sets(texts[start:i + 1])
            sets.append(hashes)
            sizes.append(np.diff(starts))
            start, held = i + 1, 0
    return np.concatenate(sets), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def _linked(texts: list[bytes], percent: int, rows: np.ndarray | None = None) -> np.ndarray:
    """Whether each of ``rows`` (by default every text) is linked with each text.

    Shares are counted exactly, by products of 0/1 matrices over the shingles
    that at least two texts have.
    """
    hashes, starts = _sliced_sets(texts)
    sizes, n = np.diff(starts), len(texts)
    some = slice(None) if rows is None else rows
    doc = np.repeat(np.arange(n), sizes)
    _, column, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    common = seen[column] > 1
    order = np.argsort(column[common], kind="stable")
    column, doc = column[common][order], doc[common][order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    width = max(256, (1 << 24) // n)
    shared = np.zeros((len(sizes[some]), n), np.float32)
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at = slice(*np.searchsorted(column, (left, left + width)))
        marks = np.zeros((n, min(width, int(column[-1]) + 1 - left)), np.float32)
        marks[doc[at], column[at] - left] = 1
        shared += marks[some] @ marks.T
    linked = np.zeros(shared.shape, bool)
    for row, size in enumerate(sizes[some]):
        share = shared[row].astype(np.int64)
        linked[row] = (share > 0) & ((100 + percent) * share >= percent * (size + sizes))
    return linked


def links_within(texts: list[bytes], percent: int) -> np.ndarray:
    """For each text of a group, the first text of its class."""
    linked = _linked(texts, percent)
    label = np.arange(len(texts))
    while True:
        least = np.array([label[row].min() if row.any() else i for i, row in enumerate(linked)])
        least = np.minimum(least, label)[np.minimum(least, label)]
        if (least == label).all():
            return label
        label = least


def links_between(texts: list[bytes], classes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join different ``classes``, one for each text and class it reaches.

    Texts of the most common class are not compared with each other.
    """
    names, class_, sizes = np.unique(classes, return_inverse=True, return_counts=True)
    rows = np.flatnonzero(class_ != np.argmax(sizes))
    found = []
    for row, linked in zip(rows, _linked(texts, percent, rows) if len(rows) else ()):
        to = np.flatnonzero(linked & (class_ != class_[row]))
        found += [(row, to[i]) for i in np.unique(class_[to], return_index=True)[1]]
    return found


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes], list]]:
    """Ids, texts and classes of each group; rows come group by group."""
    group, rows = None, ([], [], [])
    for batch, lowered in text_slices(batches, lower=True):
        for key, *row in zip(batch.column("group").to_pylist(), batch.column("doc_id").to_pylist(),
                             lowered, batch.column("class").to_pylist()):
            if key != group and rows[0]:
                yield rows
                rows = ([], [], [])
            elif rows[0] and (rows[0][-1], rows[1][-1]) == (row[0], row[1]):
                continue  # a repeated row
            group = key
            for values, value in zip(rows, row):
                values.append(value)
    if rows[0]:
        yield rows


def _links(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """True links (``src``, ``dst``) found in groups of texts (``doc_id``, ``group``, ``class``).

    Where ``class`` is null all texts are compared, else those of different classes.
    """

    def run(batches):
        for ids, texts, classes in _groups(batches):
            if len(ids) == 1:
                continue
            if classes[0] is None:
                pairs = [(i, to) for i, to in enumerate(links_within(texts, percent)) if i != to]
            else:
                pairs = links_between(texts, np.array(classes), percent)
            src, dst = np.array(ids, np.int64)[np.array(pairs, np.int64).reshape(-1, 2)].T
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    # groups grow with the corpus, so they are never broadcast to the texts
    texts = docs.select("doc_id", "text").join(groups.hint("merge"), "doc_id")
    return (texts.repartition("group").sortWithinPartitions("group", "doc_id")
            .mapInArrow(run, "src long, dst long"))


def _sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("component").agg(F.sum("weight").alias("count"))


def _deal(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Split groups that are too large for one task; ``doc_id`` and ``group``.

    A text of a large group goes to one part for each of several bands' keys,
    and a part that is still too large is cut at random. Each part also gets
    the group's first texts, so that texts close to these are linked whichever
    part they are in. Long texts count as several.
    """
    sized = members.join(_sizes(members), "component")
    small = sized.where(F.col("count") <= GROUP_TEXTS).select(
        F.col("node").alias("doc_id"), F.xxhash64("component").alias("group"))
    large = (sized.where(F.col("count") > GROUP_TEXTS).withColumnRenamed("node", "doc_id")
             .join(sketches.select("doc_id", F.slice("bands", 1, DEALS).alias("bands")), "doc_id"))
    parts = F.ceil(F.col("count") / (GROUP_TEXTS // 2))
    dealt = large.select("doc_id", "component", "weight", parts.alias("parts"), F.posexplode("bands"))
    part = F.pmod(F.xxhash64("col"), F.col("parts"))
    dealt = dealt.withColumn("part", part)
    crowd = dealt.groupBy("component", "pos", "part").agg(
        F.ceil(F.sum("weight") / GROUP_TEXTS).alias("cuts"), F.min("doc_id").alias("first"))
    cut = F.pmod(F.xxhash64("doc_id", "pos"), F.col("cuts"))
    key = lambda piece: F.xxhash64("component", "pos", "part", piece).alias("group")
    firsts = crowd.groupBy("component").agg(F.min("first").alias("doc_id"))
    everywhere = crowd.join(firsts, "component").select(
        "doc_id", "component", "pos", "part", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("piece"))
    return (small.union(dealt.join(crowd, ["component", "pos", "part"]).select("doc_id", key(cut)))
            .union(everywhere.select("doc_id", key(F.col("piece"))))).distinct()


def _still_apart(members: DataFrame, sketches: DataFrame, links: DataFrame) -> DataFrame | None:
    """Texts of large groups that share a band but no class, as ``doc_id, group, class``.

    None without large groups. In each band with several classes, large classes
    are cut into blocks and small ones put together in blocks; every two blocks
    that can hold a new link are a group. So no link is lost however many texts
    share a band, and a class that is complete costs nothing.
    """
    large = _sizes(members).where(F.col("count") > GROUP_TEXTS)
    if large.isEmpty():
        return None
    classes = connected_components(links).withColumnRenamed("component", "class")
    bands = stored(
        members.join(large, "component", "left_semi").join(classes, "node", "left")
        .select(F.col("node").alias("doc_id"), F.coalesce("class", "node").alias("class"), "weight")
        .join(sketches.select("doc_id", "bands"), "doc_id")
        .select("doc_id", "class", "weight", F.explode("bands").alias("band")), "bands")
    block = GROUP_TEXTS // 2
    sizes = bands.groupBy("band", "class").agg(F.sum("weight").alias("n"))
    small = F.col("n") <= block // 8
    mixed = (sizes.groupBy("band").agg(F.count("*").alias("classes"),
                                       F.sum(F.when(small, F.col("n")).otherwise(0)).alias("rest"))
             .where("classes > 1"))
    blocks = F.ceil(F.when(small, F.col("rest")).otherwise(F.col("n")) / block)
    dealt = sizes.join(mixed, "band").select(
        "band", "class", F.when(~small, F.col("class")).alias("owner"), blocks.alias("blocks"))
    part = F.pmod(F.xxhash64(F.when(F.col("owner").isNull(), F.col("class"))
                             .otherwise(F.col("doc_id"))), F.col("blocks"))
    placed = stored(bands.join(dealt, ["band", "class"]).select(
        "doc_id", "class", "band", "owner", part.alias("part")), "blocks")
    units = placed.select("band", "owner", "part").distinct()
    one, other = F.struct("owner", "part"), F.struct("to_owner", "to_part")
    pairs = (units.join(units.toDF("band", "to_owner", "to_part"), "band")
             .where((one <= other) & ~F.coalesce(F.col("owner") == F.col("to_owner"), F.lit(False)))
             .select("band", F.xxhash64("band", "owner", "part", "to_owner", "to_part").alias("group"),
                     F.explode(F.array_distinct(F.array(
                         one, F.struct(F.col("to_owner").alias("owner"), F.col("to_part").alias("part"))
                     ))).alias("unit"))
             .select("band", "group", "unit.owner", "unit.part"))
    same = ((placed["band"] == pairs["band"]) & (placed["part"] == pairs["part"])
            & placed["owner"].eqNullSafe(pairs["owner"]))
    return placed.join(pairs, same).select("doc_id", "group", "class")


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Class of every document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of five-word shingles (ASCII letters
    lower-cased) share at least ``percent`` of all their shingles; a class is
    what links reach, named by its smallest ``doc_id``, and that document is
    kept. Documents without words are linked with nothing. Repeated rows are
    copies. Other columns play no part; rows need a ``doc_id``.
    """
    sketches = stored(sketch(docs), "sketches")
    worded = sketches.where("n_shingles > 0")
    first = worded.groupBy("words").agg(F.min("doc_id").alias("doc_id"))
    copies = (worded.select("words", F.col("doc_id").alias("src"))
              .join(first.withColumnRenamed("doc_id", "dst"), "words").where("src <> dst")
              .select("src", "dst"))
    firsts = worded.join(first.select("doc_id"), "doc_id", "left_semi")
    bands = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.min("doc_id").alias("to"), F.max("doc_id").alias("last"))
              .where("`to` < last").select("band", "to"))
    candidates = bands.join(shared, "band").where("doc_id <> `to`").select(
        F.col("doc_id").alias("src"), F.col("to").alias("dst"))
    weights = sketches.groupBy(F.col("doc_id").alias("node")).agg(F.max("weight").alias("weight"))
    members = stored(connected_components(candidates).join(weights, "node"), "members")
    groups = stored(_deal(members, sketches).withColumn("class", F.lit(None).cast("long")), "groups")
    links = stored(_links(docs, groups, percent), "links")
    apart = _still_apart(members, sketches, links)
    if apart is not None:
        links = links.union(_links(docs, apart, percent))
    classes = connected_components(links.union(copies))
    return (sketches.select("doc_id", "n_shingles")
            .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
