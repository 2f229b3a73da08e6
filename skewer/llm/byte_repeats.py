"""Exact deduplication of repeated byte strings, by prefix-free parsing.

Rolling-hash triggers cut the corpus into phrases that overlap by a window less
one byte, so whether two windows are equal shows inside two phrases alone. The
distinct phrases are the dictionary; its suffixes are put in order by their
first bytes, window length deep, by rank doubling as for a suffix array. Equal
windows are neighbours in that order, and the phrases' places in the corpus say
which comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.llm.repeats import Unit, covered_spans, merged, ranges, with_spans

#: Length in bytes from which a repeated string is removed.
WINDOW = 100
GRAM = 37


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix by its first ``depth`` bytes; equal ranks for equal prefixes.

    Bytes past the end count as zeros, so ranks near the end mean less. Ranks
    by four bytes are read off directly; each sort then doubles the depth.
    """
    padded = np.concatenate((text, np.zeros(4, np.uint8))).astype(np.uint64)
    known = min(4, depth)
    ranks = np.zeros(len(text), np.uint64)
    for i in range(known):
        ranks = ranks << np.uint64(8) | padded[i:len(text) + i]
    while known < depth:
        step = min(known, depth - known)
        pair = ranks << np.uint64(32)
        pair[:len(ranks) - step] |= ranks[step:]
        order = np.argsort(pair)
        ordered = pair[order]
        new = np.zeros(len(order), np.uint64)
        new[1:] = ordered[1:] != ordered[:-1]
        ranks[order] = np.cumsum(new)
        known += step
    return ranks


def _repeated(rows: list[dict], window: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of windows that occur earlier among the phrases."""
    sizes = np.array([len(row["symbols"]) for row in rows])
    begin = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(row["symbols"] for row in rows), np.uint8)
    ranks = suffix_ranks(text, window)
    phrase = np.repeat(np.arange(len(rows)), sizes)
    inside = np.arange(len(text)) - begin[phrase]
    at = np.flatnonzero(inside <= sizes[phrase] - window)
    phrase, inside = phrase[at], inside[at]
    doc = np.array([row["doc_id"] for row in rows])[phrase]
    place = np.array([row["start"] for row in rows])[phrase] + inside
    order = np.lexsort((place, doc, ranks[at]))
    sorted_ranks = ranks[at][order]
    later = order[1:][sorted_ranks[1:] == sorted_ranks[:-1]]
    later = later[np.lexsort((inside[later], phrase[later]))]
    edges = np.searchsorted(phrase[later], np.arange(len(rows) + 1))
    for i in np.unique(phrase[later]):
        for start, end in ranges(place[later[edges[i]:edges[i + 1]]], window):
            yield rows[i]["doc_id"], start, end


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts earlier.

    Earlier is a smaller ``doc_id`` or a smaller place in the same document; all
    strings are judged on the input. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept``, the other bytes in order. A null
    text has no bytes. ``doc_id`` must be present and tell documents apart.
    """
    unit = Unit(window, max(1, min(GRAM, window // 2)), words=False, across=False)
    spans = covered_spans(docs, unit, lambda rows: _repeated(rows, window))

    def cut(batches):
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").cast(pa.large_binary()),
                                   batch.column("spans").to_pylist()):
                text = text.as_py() or b""
                gone = merged(found)
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(text), len(text) - len(kept), len(gone), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, kind) for x, kind in
                                           zip(zip(*out) if out else [()] * 4, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(docs, spans).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(docs: DataFrame) -> DataFrame:
    return remove_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
