"""Stretches of documents that repeat earlier text, found without comparing documents.

A *window* is a fixed number of consecutive symbols (bytes or words). Inside
each window the short gram of least hash is its anchor, so equal windows have
equal anchors at equal places. Consecutive windows with one anchor form a
*phrase*; phrases overlap so that every window lies whole in exactly one.

Only phrases whose anchor occurs elsewhere can hold a repeated window. Of those,
copies of a phrase repeat its first occurrence as a whole. What is left are
phrases that share an anchor but differ somewhere. Where these are few they are
gathered by anchor with their symbols, and a resolver finds their common windows.
A line that stands in many documents gives one anchor to any number of phrases;
these are not gathered. Their windows are cut into blocks by the distance to the
anchor; only where what all windows of a block have in common stands elsewhere
too is each of them looked up by its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.llm.storage import stored
from skewer.llm.text_arrays import Words, byte_sums, mix, row_hashes, stretch_hash, text_slices

#: Low bits of a gram's order that hold its place.
_PLACES = np.uint64((1 << 28) - 1)
SLICE_BYTES = 1 << 19
#: Most windows in a block around a common anchor.
BLOCK = 16
#: Phrases of an anchor up to which they are gathered in one task.
GATHERED = 1_000


@dataclass(frozen=True)
class Unit:
    """What a window counts: ``window`` symbols, anchored by grams of ``gram`` symbols.

    ``words``: symbols are words, else bytes. ``across``: only repeats of other
    documents count, else a document may repeat itself too.
    """

    window: int
    gram: int
    words: bool
    across: bool


class Symbols:
    """Symbols of several texts in a row; ``begin`` has each text's first, ``size`` its number."""

    def __init__(self, texts: list[bytes], unit: Unit):
        if unit.words:
            words = Words(texts)
            self.begin, self.size = words.first[:-1], words.counts
            self.codes, self.sums = words.hash, words.word_sums
        else:
            self.size = np.fromiter(map(len, texts), np.int64, len(texts))
            self.begin = np.cumsum(self.size) - self.size
            self.codes = np.frombuffer(b"".join(texts), np.uint8)
            self.sums = byte_sums(self.codes)


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def phrases(symbols: Symbols, unit: Unit) -> tuple[np.ndarray, ...]:
    """Text index, first window, number of windows, anchor hash and phrase hash."""
    total = len(symbols.codes)
    none = np.zeros(0, np.int64)
    if total < unit.window:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    # the order of grams: hash first, then place, so that of equal grams the first wins
    ordered = row_hashes(symbols.sums, unit.gram)
    ordered &= ~_PLACES
    ordered |= np.arange(len(ordered), dtype=np.uint64) & _PLACES
    least = _least_of(ordered, unit.window - unit.gram + 1)
    # windows that cross from one text into the next do not count
    last = symbols.begin + symbols.size - unit.window
    edge = np.ones(len(least) + 1, bool)
    np.not_equal(least[1:], least[:-1], out=edge[1:-1])
    crossing = np.clip(np.concatenate((last + 1, symbols.begin)), 0, len(least))
    edge[crossing] = True
    edges = np.flatnonzero(edge)
    start, count = edges[:-1], np.diff(edges)
    doc = np.searchsorted(symbols.begin + symbols.size, start, side="right")
    whole = start <= last[doc]
    doc, start, count = doc[whole], start[whole], count[whole]
    back = (least[start] - start.astype(np.uint64)) & _PLACES
    anchor = start + back.astype(np.int64)
    return (doc, start - symbols.begin[doc], count,
            stretch_hash(symbols.sums, anchor, anchor + unit.gram),
            stretch_hash(symbols.sums, start, start + count - 1 + unit.window))


def _phrase_rows(docs: DataFrame, unit: Unit, slim: bool) -> DataFrame:
    """One row for each phrase; only anchor and document if ``slim``."""

    def run(batches):
        for batch, texts in text_slices(batches, max_bytes=SLICE_BYTES):
            doc, start, count, anchor, phrase = phrases(Symbols(texts, unit), unit)
            columns = [pa.array(anchor.view(np.int64)), batch.column("doc_id").take(pa.array(doc))]
            names = ["anchor", "doc_id"]
            if not slim:
                columns += [pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                            pa.array(phrase.view(np.int64))]
                names += ["start", "n", "phrase"]
            table = pa.RecordBatch.from_arrays(columns, names)
            for at in range(0, len(table), 100_000):
                yield table.slice(at, 100_000)

    schema = "anchor long, doc_id long" + ("" if slim else ", start int, n int, phrase long")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def covered_spans(docs: DataFrame, unit: Unit, resolve: Callable) -> DataFrame:
    """``doc_id`` and ``spans``: symbol ranges ``(start, end)`` that repeat earlier windows.

    ``resolve(rows)`` gets phrases that share anchors, as dicts of ``doc_id``,
    ``start`` and ``symbols`` in the order of documents, and yields
    ``(doc_id, start, end)`` ranges.
    """
    slim = _phrase_rows(docs, unit, True)
    if unit.across:
        repeated = (slim.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                    .where("a < b").select("anchor"))
    else:
        repeated = slim.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stored(_phrase_rows(docs, unit, False).join(repeated, "anchor"), "phrases")

    place = ["doc_id"] if unit.across else ["doc_id", "start"]
    key = ["anchor", "phrase"]
    first = (shared.groupBy(*key).agg(F.min(F.struct(*place)).alias("first"))
             .select(*key, "first.*", F.lit(True).alias("is_first")))
    marked = stored(shared.join(first, [*place, *key], "left")
                    .select("anchor", "doc_id", "start", "n", "is_first"), "marked")
    copies = marked.where("is_first is null").select(
        "doc_id", "start", (F.col("start") + F.col("n") + (unit.window - 1)).alias("end"))

    differing = (shared.groupBy("anchor")
                 .agg(F.min("phrase").alias("a"), F.max("phrase").alias("b"),
                      (F.count("*") > GATHERED).alias("many"))
                 .where("a <> b").select("anchor", "many"))
    open_phrases = (marked.where("is_first").join(differing, "anchor").groupBy("doc_id")
                    .agg(F.collect_list(F.struct("anchor", "start", "n", "many")).alias("phrases")))
    contents = stored(docs.select("doc_id", "text").join(open_phrases, "doc_id").mapInArrow(
        lambda batches: _contents(batches, unit),
        "anchor long, doc_id long, start int, symbols binary, core long, windows array<long>"), "contents")
    resolved = (contents.where("symbols is not null").drop("core", "windows")
                .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
                .mapInArrow(lambda batches: _resolved(batches, resolve),
                            "doc_id long, start int, end int"))
    looked_up = _later_windows(contents.where("windows is not null").drop("symbols"), place, unit)
    return (copies.union(resolved).union(looked_up).groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def _later_windows(blocks: DataFrame, place: list[str], unit: Unit) -> DataFrame:
    """Ranges of the windows that do not stand at the first place of their hash.

    Copies of a block repeat its first occurrence as a whole. Of the other blocks
    each document gets the list of its windows that come first; the rest are the
    later ones. So a window that many documents have takes no row for each of them.
    """
    seen = blocks.groupBy("core").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    shared = seen.where("a < b" if unit.across else "n > 1").select("core")
    blocks = stored(blocks.join(shared, "core").withColumn("whole", F.xxhash64("core", "windows")), "shared-blocks")
    whole = (blocks.groupBy("whole").agg(F.min(F.struct(*place)).alias("first"))
             .select("whole", "first.*", F.lit(True).alias("is_first")))
    marked = stored(blocks.join(whole, ["whole", *place], "left"), "marked-blocks")
    phrases = marked.where("is_first")
    copies = marked.where("is_first is null").select(
        "doc_id", "start", (F.col("start") + F.size("windows") + (unit.window - 1)).alias("end"))
    mark = "window" if unit.across else "start"
    windows = phrases.select("anchor", "doc_id", F.col("start").alias("begin"), F.posexplode("windows").alias("i", "window"))
    first = (windows.withColumn("start", F.col("begin") + F.col("i")).groupBy("anchor", "window")
             .agg(F.min(F.struct(*place)).alias("first")).select("window", "first.*")
             .groupBy("doc_id").agg(F.collect_list(mark).alias("first")))
    held = phrases.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("phrases"))

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, held, first in zip(batch.column("doc_id").to_pylist(), batch.column("phrases"),
                                           batch.column("first")):
                start = held.values.field("start").to_numpy()
                hashes = held.values.field("windows")
                n = np.diff(hashes.offsets.to_numpy())
                places = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
                known = first.values.to_numpy() if first.is_valid else np.zeros(0, np.int64)
                later = places[~np.isin(hashes.flatten().to_numpy() if unit.across else places, known)]
                rows += [(doc_id, *span) for span in ranges(np.sort(later), unit.window)]
            yield _span_batch(rows)

    return copies.union(held.join(first, "doc_id", "left").mapInArrow(run, "doc_id long, start int, end int"))


def _blocks(many: list[tuple], symbols: Symbols, unit: Unit) -> pa.RecordBatch:
    """Blocks of the windows of phrases ``(anchor, doc_id, start, n, place among all symbols)``.

    ``core`` is a hash of the symbols that all windows of a block hold, and of
    the block's distance to the anchor.
    """
    anchor, doc, start, n, at = np.array(many, np.int64).T
    size = max(1, min(BLOCK, unit.window // 4))
    # the anchor is the first gram with its hash
    gram = at[:, None] + np.arange(unit.window - unit.gram + 1)
    found = stretch_hash(symbols.sums, gram, gram + unit.gram).view(np.int64) == anchor[:, None]
    back = found.argmax(axis=1)
    phrase = np.repeat(np.arange(len(n)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    block = (inside - back[phrase]) // size
    first = np.flatnonzero(np.diff(phrase, prepend=-1) | np.diff(block, prepend=1))
    owner = phrase[first]
    low = at[owner] + back[owner] + block[first] * size
    core = stretch_hash(symbols.sums, low + size - 1, low + unit.window)
    core = mix(core + block[first].astype(np.uint64)).view(np.int64)
    window = at[phrase] + inside
    hashes = stretch_hash(symbols.sums, window, window + unit.window).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor[owner]), pa.array(doc[owner]), pa.array((start[owner] + inside[first]).astype(np.int32)),
         pa.nulls(len(first), pa.binary()), pa.array(core),
         pa.ListArray.from_arrays(pa.array(np.append(first, len(phrase)), pa.int32()), pa.array(hashes))], CONTENTS)


CONTENTS = ["anchor", "doc_id", "start", "symbols", "core", "windows"]


def _contents(batches: Iterator[pa.RecordBatch], unit: Unit) -> Iterator[pa.RecordBatch]:
    """Symbols of each document's listed phrases, or blocks of their windows if there are many."""
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.list_(pa.int64()))
    for batch, texts in text_slices(batches, max_bytes=SLICE_BYTES):
        symbols = Symbols(texts, unit)
        rows, many = [], []
        for i, (doc_id, listed) in enumerate(zip(batch.column("doc_id").to_pylist(),
                                                 batch.column("phrases").to_pylist())):
            for phrase in listed:
                at = symbols.begin[i] + phrase["start"]
                if phrase["many"]:
                    many.append((phrase["anchor"], doc_id, phrase["start"], phrase["n"], at))
                    continue
                content = symbols.codes[at:at + phrase["n"] + unit.window - 1].tobytes()
                rows.append((phrase["anchor"], doc_id, phrase["start"], content, None, None))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 6, kinds)], CONTENTS)
        if many:
            yield _blocks(many, symbols, unit)


def _span_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 3, kinds)],
        ["doc_id", "start", "end"])


#: Bytes of phrases resolved at once; the gathered phrases of an anchor stay together.
RESOLVE_BYTES = 1 << 20


def _resolved(batches: Iterator[pa.RecordBatch], resolve: Callable) -> Iterator[pa.RecordBatch]:
    rows, size, anchor = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["anchor"] != anchor and size > RESOLVE_BYTES:
                yield _span_batch(list(resolve(rows)))
                rows, size = [], 0
            anchor = row["anchor"]
            rows.append(row)
            size += len(row["symbols"])
    if rows:
        yield _span_batch(list(resolve(rows)))


def ranges(places: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Merge windows that begin at ascending ``places`` into ranges without gaps."""
    if len(places):
        breaks = np.flatnonzero(np.diff(places) > 1) + 1
        for part in np.split(places, breaks):
            yield int(part[0]), int(part[-1]) + window


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Unite sorted spans that overlap or touch."""
    out: list[list[int]] = []
    for span in spans or ():
        if out and span["start"] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], span["end"])
        else:
            out.append([span["start"], span["end"]])
    return [tuple(x) for x in out]


def with_spans(docs: DataFrame, spans: DataFrame, *carried: str) -> DataFrame:
    """``doc_id``, ``text``, ``spans`` and other columns; null spans where nothing repeats."""
    return docs.select("doc_id", "text", *carried).join(spans, "doc_id", "left")
