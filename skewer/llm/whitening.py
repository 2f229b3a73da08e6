"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the spectrum of the vectors it has seen and adds one vector
after the other to it. The spectra of all tasks are merged in a tree, again by
rank-one updates. Last, the covariance is projected on the directions found and
solved there once more (Rayleigh-Ritz), in a pass over all vectors. That takes
out the rounding of the many updates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewer.llm.spectra import Spectrum
from skewer.llm.storage import stored
from skewer.llm.vectors import matrix

#: Spectra merged in one task.
MERGED = 8
#: Largest exact sum of squares that a long can hold.
_LONG = float(1 << 63)


@dataclass
class Whitening:
    """What whitening needs: ``n`` vectors, their ``sums``, and the leading components.

    ``directions`` has a unit eigenvector in each column, ``values`` the
    eigenvalues and ``explained`` their shares of the variance. ``identity_error``
    is how far the covariance of the whitened vectors is from the identity.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each vector to the mean, as whole numbers."""
        return self.n * vectors - self.sums

    def scaled(self) -> np.ndarray:
        """Directions over the root of their eigenvalue; NaN where nothing varies."""
        return self.directions / np.sqrt(np.where(self.values > 0, self.values, np.nan))


def _spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """Spectrum of all vectors ``x``, merged from those of the tasks."""
    schema = "task long, n long, mean array<double>, `values` array<double>, basis array<double>"

    def row(task: int, found: Spectrum) -> pd.DataFrame:
        return pd.DataFrame({"task": [task], "n": [found.n], "mean": [found.mean],
                             "values": [found.values], "basis": [found.basis.ravel()]})

    def gather(batches):
        found, task = Spectrum.empty(width), 0
        for batch in batches:
            task = batch.column("task")[0].as_py()
            for vector in matrix(batch, width).astype(float):
                found.add(vector)
        if found.n:
            yield pa.RecordBatch.from_pandas(row(task, found), preserve_index=False)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found = Spectrum.empty(width)
        for part in rows.sort_values("task").itertuples():
            found.merge(Spectrum(part.n, part.mean, part.values, part.basis.reshape(width, width)))
        return row(int(rows["task"].min()) // MERGED, found)

    spectra = stored(vectors.select("x", F.spark_partition_id().cast("long").alias("task")).mapInArrow(gather, schema),
                     "spectra")
    tasks = spectra.agg(F.max("task")).first()[0] + 1
    while tasks > 1:
        spectra = spectra.groupBy(F.floor(F.col("task") / MERGED)).applyInPandas(merge, schema)
        tasks = -(-tasks // MERGED)
    last = spectra.first()
    return Spectrum(last["n"], *(np.array(last[name]) for name in ("mean", "values")),
                    np.array(last["basis"]).reshape(width, width))


def _moments(vectors: DataFrame, model: Whitening, directions: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' projections on ``directions``."""
    width, found = directions.shape

    def run(batches):
        total = np.zeros((found, found))
        for batch in batches:
            projected = model.centred(matrix(batch, width)) / model.n @ directions
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(found * found)), pa.array(total.ravel())], ["place", "total"])

    sums = (vectors.select("x").mapInArrow(run, "place long, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).toPandas())
    out = np.zeros(found * found)
    out[sums["place"]] = sums["total"]
    return out.reshape(found, found) / model.n


def fit(vectors: DataFrame, width: int, components: int = 4) -> Whitening | None:
    """The leading principal components of whole-number vectors ``x``, equal ones taken once.

    None without vectors. What reaches the driver grows with the square of the
    vectors' length, not with their number.
    """
    if not width:
        return None
    once = stored(vectors.select("x").distinct(), "distinct-vectors")
    sums = (once.select(F.posexplode("x").alias("place", "value")).groupBy("place")
            .agg(F.sum("value").alias("total"), F.count("*").alias("n")).orderBy("place").collect())
    blank = np.zeros(0)
    model = Whitening(sums[0]["n"], np.array([row["total"] for row in sums], np.int64),
                      blank, blank, blank, 0.0)
    basis = np.linalg.qr(_spectrum(once, width).basis)[0]
    values, turned = np.linalg.eigh(_moments(once, model, basis))
    total = values.sum()
    leading = np.argsort(-values, kind="stable")[:components]
    values, directions = values[leading], basis @ turned[:, leading]
    # below this, an eigenvalue is rounding
    model.values = np.where(values > 1e-12 * total, values, 0)
    largest = np.abs(directions).argmax(axis=0)
    model.directions = directions * np.sign(directions[largest, np.arange(len(leading))])
    model.explained = model.values / total if total > 0 else np.zeros(len(leading))
    varied = model.scaled()[:, model.values > 0]
    if varied.size:
        left = _moments(once, model, varied) - np.eye(varied.shape[1])
        model.identity_error = float(np.abs(left).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each row's ``vec_id``, ``deviation`` and ``whitened``, one value for each component.

    ``deviation`` is the exact sum of squares of ``n * x - sums``, null where a
    long cannot hold it. A component along which nothing varies gives null.
    """
    width, scaled = len(model.sums), model.scaled()

    def run(batches):
        for batch in batches:
            centred = model.centred(matrix(batch, width))
            fits = (centred.astype(float) ** 2).sum(axis=1) < _LONG * (1 - 1e-12)
            whitened = centred / model.n @ scaled
            flat = pa.array(whitened.ravel(), from_pandas=True)
            ends = np.arange(len(centred) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((centred ** 2).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(ends, flat)], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(
        run, "vec_id long, deviation long, whitened array<double>")
