"""Document quality: statistics of the text, two fixed rules and a tree model.

The statistics cover every whole text. The model is fitted on a bounded sample
of labelled documents and scores the same statistics, so a document's verdict
depends on its text alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.llm.boosted_trees import Trees, fit
from skewer.llm.text_arrays import SPACE, Words, mix, text_slices

#: At most so many labelled documents are used to fit the model.
SAMPLE_ROWS = 20_000

#: Rules that reject a document whatever the model says.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_digits", "n_distinct", "n_stops"]

#: What the model sees, each with the direction its score may take: more
#: symbols, capitals or repetition never make a document better.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeats": -1,
            "capitals": -1, "digits": 0, "distinct": 0, "line_ends": 0}


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOL = _table(b"#*$%&|<>")
_UPPER = _table(bytes(range(65, 91)))
_DIGIT = _table(b"0123456789")
_STOP = _table(b".!?")
_LEAD = (np.arange(256) & 0xC0) != 0x80


def text_counts(texts: list[bytes]) -> np.ndarray:
    """One row of :data:`COUNTS` for each UTF-8 text."""
    words = Words(texts)
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    if not texts:
        return out
    total = lambda marks: np.add.reduceat(marks, words.doc_start[:-1], dtype=np.int64)
    out[:, 0] = words.counts
    out[:, 1] = total(_LEAD[words.buf] & ~SPACE[words.buf])
    out[:, 2] = total(_SYMBOL[words.buf])
    for i, text in enumerate(texts):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        out[i, 3] = len(lines) - len(set(lines))
        out[i, 5] = len(lines)
        out[i, 9] = sum(line.rstrip().endswith((b".", b"!", b"?")) for line in lines)
    at, hashes = words.shingles(3)
    covered = np.zeros(len(words.start) + 1, bool)
    repeated = at[_repeated(hashes, words.doc[at])]
    for step in range(3):
        covered[repeated + step] = True
    out[:, 4] = np.bincount(words.doc, covered[:-1], len(texts))
    out[:, 6] = total(_UPPER[words.buf])
    out[:, 7] = total(_DIGIT[words.buf])
    again = _later(words.hash, words.doc)
    out[:, 8] = words.counts - np.bincount(words.doc, again, len(texts)).astype(np.int64)
    return out


def _sorted(hashes, doc):
    key = hashes ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    key = key[order]
    return order, key[1:] == key[:-1]


def _repeated(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Marks the hashes found twice or more within their document."""
    out = np.zeros(len(hashes), bool)
    if len(hashes) > 1:
        order, same = _sorted(hashes, doc)
        out[order[1:][same]] = True
        out[order[:-1][same]] = True
    return out


def _later(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Marks all but one of the equal hashes within a document."""
    out = np.zeros(len(hashes), bool)
    if len(hashes) > 1:
        order, same = _sorted(hashes, doc)
        out[order[1:][same]] = True
    return out


def features(counts: np.ndarray) -> np.ndarray:
    """:data:`FEATURES` from rows of :data:`COUNTS`; an empty text has zeros."""
    c = counts.astype(float)
    words, chars, lines = np.maximum(c[:, 0], 1), np.maximum(c[:, 1], 1), np.maximum(c[:, 5], 1)
    return np.stack([np.log1p(c[:, 0]), c[:, 1] / words, c[:, 2] / words, c[:, 3] / lines,
                     c[:, 4] / words, c[:, 6] / chars, c[:, 7] / chars, c[:, 8] / words,
                     c[:, 9] / lines], axis=1)


def _statistics(docs: DataFrame, model: Trees | None, *carried: str) -> DataFrame:
    """Counts of every text, with the model's score (1 without a model)."""

    def run(batches):
        for batch, texts in text_slices(batches):
            counts = text_counts(texts)
            score = (model.probability(features(counts)) if model and len(counts)
                     else np.ones(len(counts)))
            kept = [batch.column(name) for name in carried]
            yield pa.RecordBatch.from_arrays(
                [*kept, *map(pa.array, counts.T), pa.array(score)], [*carried, *COUNTS, "score"])

    types = dict(docs.dtypes)
    schema = [f"`{name}` {types[name]}" for name in carried]
    schema += [f"{name} long" for name in COUNTS] + ["score double"]
    texts = docs.select(*(F.col(name) for name in carried), F.col("text"))
    return texts.mapInArrow(run, ", ".join(schema))


def fit_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees | None:
    """Fit on at most ``sample_rows`` labelled documents, the same ones in every run.

    Rows without a label or an id do not take part. Returns None if the labels
    do not show both classes; then only the fixed rules decide.
    """
    sample = (labels.where("quality in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    table = _statistics(rows, None, "quality").toPandas()
    y = table["quality"].to_numpy()
    if len(np.unique(y)) < 2:
        return None
    return fit(features(table[COUNTS].to_numpy()), y, np.array(list(FEATURES.values())))


def judge(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
          carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows. ``kept``: not that, and the model's ``score`` is at
    least a half. A null text counts as empty and fails; repeated rows are each
    judged. The columns ``carried`` come first in the result, unchanged; others of
    ``docs`` play no part.
    """
    inputs = docs.select(*(F.col(name).alias(f"in_{name}") for name in carried), "text")
    judged = _statistics(inputs, fit_model(docs, labels, sample_rows),
                         *(f"in_{name}" for name in carried))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return judged.withColumn("base_failed", failed).select(
        *(F.col(f"in_{name}").alias(name) for name in carried), *COUNTS[:5], "base_failed",
        (~F.col("base_failed") & (F.col("score") >= 0.5)).alias("kept"), "score")
