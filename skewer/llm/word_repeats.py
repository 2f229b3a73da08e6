"""Deduplication of passages that repeat words of earlier documents.

Reference text is held in suffix automata. Broadcasting automata of the whole
corpus would need memory that grows with it; instead the passages that can
match at all are sent to the shard of their anchor, where documents stream in
order through the automaton of the documents before them. The matching
statistics (how many words up to each place occur in the reference) show the
spans at or above the window length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.llm.repeats import Unit, covered_spans, merged, ranges, with_spans
from skewer.llm.text_arrays import mix, prefix_sums, stretch_hash

#: Length in words from which a repeated passage is removed.
WINDOW = 50
GRAM = 10


class SuffixAutomaton:
    """Accepts every stretch of the sequences added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.last = 0

    def add(self, sequence: list) -> None:
        """Add one sequence; a mark that occurs nowhere else keeps it apart from the last."""
        for symbol in (*sequence, ("end", len(self.next))):
            self._extend(symbol)

    def _extend(self, symbol) -> None:
        new = self._state({}, self.length[self.last] + 1, 0)
        at = self.last
        while at >= 0 and symbol not in self.next[at]:
            self.next[at][symbol] = new
            at = self.link[at]
        if at >= 0:
            to = self.next[at][symbol]
            if self.length[to] == self.length[at] + 1:
                self.link[new] = to
            else:
                copy = self._state(dict(self.next[to]), self.length[at] + 1, self.link[to])
                while at >= 0 and self.next[at].get(symbol) == to:
                    self.next[at][symbol] = copy
                    at = self.link[at]
                self.link[to] = self.link[new] = copy
        self.last = new

    def _state(self, transitions: dict, length: int, link: int) -> int:
        self.next.append(transitions)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def matches(self, sequence: list) -> Iterator[int]:
        """For each place, how many symbols that end there occur in the reference."""
        at = length = 0
        for symbol in sequence:
            while at and symbol not in self.next[at]:
                at = self.link[at]
                length = self.length[at]
            if symbol in self.next[at]:
                at = self.next[at][symbol]
                length += 1
            yield length


def _repeated(rows: list[dict], window: int) -> Iterator[tuple[int, int, int]]:
    """Ranges of words that also stand in phrases of smaller documents.

    Windows found once among all phrases cannot match; only runs of the others
    enter the automaton. Phrases of different anchors share no window, so each
    anchor is a shard of its own.
    """
    codes = [np.frombuffer(row["symbols"], np.uint64) for row in rows]
    sizes = np.array([len(x) for x in codes])
    begin = np.cumsum(sizes) - sizes
    every = np.concatenate(codes)
    phrase = np.repeat(np.arange(len(rows)), sizes)
    at = np.flatnonzero(np.arange(len(every)) - begin[phrase] <= sizes[phrase] - window)
    hashes = stretch_hash(prefix_sums(mix(every)), at, at + window)
    _, same, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    at = at[seen[same] > 1]
    edges = np.searchsorted(at, np.append(begin, len(every)))
    busy = [i for i in range(len(rows)) if edges[i] < edges[i + 1]]
    for _, shard in groupby(busy, key=lambda i: rows[i]["anchor"]):
        reference = SuffixAutomaton()
        for doc_id, own in groupby(shard, key=lambda i: rows[i]["doc_id"]):
            runs = []
            for i in own:
                for start, end in ranges(at[edges[i]:edges[i + 1]] - begin[i], window):
                    runs.append((rows[i]["start"] + start, codes[i][start:end].tolist()))
            for start, run in runs:
                ends = [j for j, n in enumerate(reference.matches(run), 1) if n >= window]
                for first, last in ranges(np.array(ends, np.int64) - window, window):
                    yield doc_id, start + first, start + last
            for run in {tuple(run) for _, run in runs}:
                reference.add(run)


def remove_passages(docs: DataFrame, window: int = WINDOW,
                    carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Remove every word in a passage of ``window`` words that a smaller ``doc_id`` has too.

    Passages are judged on the input. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``: the untouched text if nothing is removed, else
    the other words joined by spaces, lines kept apart. A null text has no
    words. ``doc_id`` must be present and tell documents apart. The columns
    ``carried`` are passed on unchanged.
    """
    unit = Unit(window, max(1, min(GRAM, window // 2)), words=True, across=True)
    spans = covered_spans(docs, unit, lambda rows: _repeated(rows, window))

    def cut(batches):
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").cast(pa.large_binary()),
                                   batch.column("spans").to_pylist()):
                text = text.as_py() or b""
                gone = merged(found)
                out.append((len(text.split()), sum(b - a for a, b in gone), _without(text, gone)))
            kinds = (pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, carried), *(pa.array(x, kind) for x, kind in
                                                zip(zip(*out) if out else [()] * 3, kinds))],
                [*carried, "n_words", "n_removed", "kept"])

    types = dict(docs.dtypes)
    schema = [f"`{name}` {types[name]}" for name in carried]
    others = [name for name in carried if name != "doc_id"]
    return with_spans(docs, spans, *others).mapInArrow(
        cut, ", ".join([*schema, "n_words long, n_removed long, kept string"]))


def _without(text: bytes, gone: list[tuple[int, int]]) -> bytes:
    if not gone:
        return text
    removed = iter([*gone, (1 << 62, 1 << 62)])
    start, end = next(removed)
    lines, n = [], 0
    for line in text.split(b"\n"):
        kept = []
        for word in line.split():
            while n >= end:
                start, end = next(removed)
            if n < start:
                kept.append(word)
            n += 1
        if kept:
            lines.append(b" ".join(kept))
    return b"\n".join(lines)


def passage_digests(docs: DataFrame) -> DataFrame:
    """Digest of the kept words joined by one space, beside the counts."""
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return remove_passages(docs).withColumn("kept_sha256", F.sha2(words, 256)).drop("kept")
