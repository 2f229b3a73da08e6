"""Short codes for vectors, by product quantisation in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the index of the
nearest entry of its codebook. Distances are compared after a Walsh-Hadamard
transform of parts and entries, zero-padded to a power of two. It multiplies all
squared distances by that power, uses sums and differences only, and gathers most
of a difference in the coefficients of few sign changes. These are added up
first; an entry whose sum is above the distance of a known one is out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.llm.vectors import matrix

#: Components up to this size keep every squared distance within 64 bits.
LARGEST = 1 << 24
#: Vectors compared with a codebook at once.
BLOCK = 8_192


def walsh_matrix(width: int) -> np.ndarray:
    """Rows of +1 and -1 in the order of their sign changes, for ``width`` leading inputs."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < width:
        rows = np.block([[rows, rows], [rows, -rows]])
    changes = (np.diff(rows, axis=1) != 0).sum(axis=1)
    return rows[np.argsort(changes, kind="stable"), :width]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, ties to the lower, and the squared distance."""
    walsh = walsh_matrix(parts.shape[1])
    a, b = parts @ walsh.T, entries @ walsh.T
    total = (a[:, :1] - b[:, 0]) ** 2
    likely = total.argmin(axis=1)
    limit = ((a - b[likely]) ** 2).sum(axis=1)
    row, entry = np.nonzero(total <= limit[:, None])  # in the order of rows, then entries
    total = total[row, entry]
    for place in range(1, len(walsh)):
        total = total + (a[row, place] - b[entry, place]) ** 2
        left = total <= limit[row]
        row, entry, total = row[left], entry[left], total[left]
    begin = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(total, begin) if len(parts) else total
    best = np.flatnonzero(total == least[row])
    first = best[np.searchsorted(row[best], np.arange(len(parts)))]
    return entry[first], least // len(walsh)


def _assigned(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of every part and the squared distance over all parts."""
    if len(vectors) and max(vectors.max(), -vectors.min()) > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST} for exact distances")
    codes = np.zeros((len(vectors), len(codebooks)), np.int64)
    error = np.zeros(len(vectors), np.int64)
    cut = vectors.reshape(len(vectors), len(codebooks), -1)
    for start in range(0, len(vectors), BLOCK):
        rows = slice(start, start + BLOCK)
        for part, entries in enumerate(codebooks):
            codes[rows, part], distance = nearest_entries(cut[rows, part], entries)
            error[rows] += distance
    return codes, error


def _means(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    n_parts, n_entries, width = codebooks.shape

    def run(batches):
        count = np.zeros(n_parts * n_entries, np.int64)
        sums = np.zeros((n_parts * n_entries, width), np.int64)
        for batch in batches:
            found = matrix(batch, n_parts * width)
            entry = (_assigned(found, codebooks)[0] + np.arange(n_parts) * n_entries).ravel()
            count += np.bincount(entry, minlength=len(count))
            np.add.at(sums, entry, found.reshape(-1, width))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["entry", "n", "sums"])

    totals = (vectors.select("x").mapInArrow(run, "entry long, n long, sums array<long>")
              .groupBy("entry").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width)))
              .collect())  # a row for each entry at most
    moved = codebooks.reshape(-1, width).copy()
    for entry, n, *sums in totals:
        moved[entry] = [total // n for total in sums]
    return moved.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, width: int, parts: int = 16, entries: int = 64,
                  rounds: int = 2) -> np.ndarray:
    """Codebooks of shape (``parts``, ``entries``, ``width / parts``) for whole-number vectors ``x``.

    They start as the vectors of the smallest ``vec_id`` (among equal ones those
    of smaller components) and move to the means of all parts nearest to them,
    ``rounds`` times. An entry that no part is nearest to stays.
    """
    if width % parts:
        raise ValueError(f"{width} components cannot be cut into {parts} equal parts")
    first = vectors.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    start = np.array([row["x"] for row in first], np.int64).reshape(len(first), parts, -1)
    codebooks = start.transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _means(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace ``x`` by ``code``, a byte for each part, and ``error``, the squared distance.

    At most 256 entries fit a byte. Other columns stay as they are.
    """
    width = codebooks.shape[0] * codebooks.shape[2]
    others = [name for name in vectors.columns if name != "x"]

    def run(batches):
        for batch in batches:
            codes, error = _assigned(matrix(batch, width), codebooks)
            packed = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, others), packed, pa.array(error)], [*others, "code", "error"])

    types = dict(vectors.dtypes)
    schema = ", ".join([*(f"`{name}` {types[name]}" for name in others), "code binary, error long"])
    return vectors.select(*others, "x").mapInArrow(run, schema)


def decode(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that rows of entry indexes stand for."""
    return codebooks[np.arange(len(codebooks)), codes].reshape(len(codes), -1)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in the order of part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
