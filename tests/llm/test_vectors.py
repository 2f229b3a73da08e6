"""Vector codes and whitening against plain numpy. All vectors here are made up for the test."""

import hashlib

import numpy as np
import pytest

from skewer.llm import spectra, vector_codes, vectors, whitening
from skewer.llm.ship import ship_package

SCHEMA = "vec_id long, embedding array<float>, label int, code string, x string, n int"


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def table(spark, rows):
    """Vectors with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, x, i % 3 or None, "a", "b", 1) for i, x in rows], SCHEMA)


def odd_vectors(n=150, width=32):
    """Usual vectors, repeated ones, and ones that cannot take part."""
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(n, width)) * np.linspace(0.1, 1, width)).astype(np.float32)
    good[20:40] = good[3]
    good[:, 5] = 0.25
    rows = [(2 * i, x.tolist()) for i, x in enumerate(good)]
    broken = [None, [], [1.0], [None] * width, [float("nan")] * width, [float("inf")] * width]
    return rows, [(2 * i + 1, x) for i, x in enumerate(broken)]


def whole(rows, scale=256):
    return np.floor(np.array([x for _, x in rows], float) * scale).astype(np.int64)


def test_nearest_entries_equal_brute_force():
    rng = np.random.default_rng(4)
    for width in (1, 2, 3, 5, 12):
        parts, entries = rng.integers(-3, 3, (300, width)), rng.integers(-3, 3, (9, width))
        distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
        found, least = vector_codes.nearest_entries(parts, entries)
        assert (found == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()


def test_vector_codes_equal_brute_force(spark):
    rows, broken = odd_vectors()
    found, width = vectors.whole_vectors(table(spark, rows + broken).repartition(5), 256, "label", "n")
    codebooks = vector_codes.fit_codebooks(found, width, parts=8, entries=20)
    x = whole(rows)
    cut = x.reshape(len(x), 8, -1)
    books = cut[:20].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distance = ((cut[:, :, None] - books) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        for part, entry in np.ndindex(8, 0 if last else 20):
            near = cut[codes[:, part] == entry, part]
            if len(near):
                books[part, entry] = near.sum(axis=0) // len(near)
    assert (codebooks == books).all()
    coded = vector_codes.encode(found, codebooks).orderBy("vec_id").collect()
    assert [list(r.code) for r in coded] == codes.tolist()
    assert [r.error for r in coded] == distance.min(axis=2).sum(axis=1).tolist()
    assert [r.error for r in coded] == ((vector_codes.decode(codes, books) - x) ** 2).sum(axis=1).tolist()
    text = ",".join(str(v) for v in books.ravel())
    assert vector_codes.codebook_digest(codebooks) == hashlib.sha256(text.encode()).hexdigest()


def test_components_beyond_exact_distances_are_refused():
    with pytest.raises(ValueError, match="exact"):
        vector_codes._assigned(np.array([[1 << 40]]), np.zeros((1, 1, 1), np.int64))


def test_updated_spectrum_equals_a_full_decomposition():
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(400, 12)) * 50)
    x[:, 3], x[:, 4] = x[:, 5], 7  # directions without any variance
    one, other = spectra.Spectrum.empty(12), spectra.Spectrum.empty(12)
    for i, vector in enumerate(x):
        (one if i < 150 else other).add(vector)
    one.merge(other)
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert one.n == 400 and np.allclose(one.mean, x.mean(axis=0))
    assert np.allclose(one.values, np.linalg.eigvalsh(scatter), atol=1e-9 * one.values[-1])
    assert np.allclose(one.basis * one.values @ one.basis.T, scatter, atol=1e-9 * one.values[-1])
    assert np.allclose(one.basis.T @ one.basis, np.eye(12), atol=1e-11)


def test_whitening_equals_a_full_decomposition(spark):
    rows, broken = odd_vectors()
    found, width = vectors.whole_vectors(table(spark, rows + broken + rows[:9]).repartition(20), 256)
    model = whitening.fit(found, width)
    x = whole(rows)
    once = np.unique(x, axis=0)
    centred = once - once.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(once))
    values, directions = values[::-1], directions[:, ::-1]
    assert model.n == len(once) and np.allclose(model.values, values[:4], rtol=1e-12)
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-12)
    assert model.identity_error < 1e-12
    out = whitening.whiten(found, model).orderBy("vec_id").dropDuplicates(["vec_id"]).collect()
    want = (x - once.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
    got = np.array([r.whitened for r in sorted(out)])
    assert len(got) == len(x) and np.allclose(np.abs(got), np.abs(want), atol=1e-10)
    assert [r.deviation for r in sorted(out)] == ((len(once) * x - once.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_or_none_at_all(spark):
    found, width = vectors.whole_vectors(table(spark, [(1, [0.5, 1.0]), (2, [0.5, 1.0])]), 256)
    model = whitening.fit(found, width)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(found, model).collect()] == [
        (0, [None, None])] * 2
    found, width = vectors.whole_vectors(table(spark, [(1, None)]), 256)
    assert width == 0 and whitening.fit(found, width) is None
