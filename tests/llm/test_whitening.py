"""Whitening and its eigenvalues, compared with plain numpy on the same vectors."""

import math
import os

import numpy as np
import pytest

from peoplemart.llm import eigen, whitening
from peoplemart.llm.sources import read_corpus


def symmetric(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (turn * np.array(values, float)) @ turn.T


SPECTRA = {"close": np.linspace(50, 90, 64), "steep": 10.0 ** np.linspace(6, -3, 40), "equal": [3.0] * 30,
           "pairs": [5, 5, 4, 4, 3, 3, 2, 2] * 5, "low rank": [9, 4, 1] + [0] * 20, "one": [2.0]}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs(name):
    matrix = symmetric(SPECTRA[name])
    values, vectors = eigen.leading_eigenpairs(matrix, 16)
    want = [v for v in sorted(SPECTRA[name], reverse=True) if v > 0][:16]
    assert values == pytest.approx(want, rel=1e-9, abs=1e-9 * max(want))
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * max(want)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_inertia_counts():
    matrix = symmetric([-3, -1, 0.5, 2, 2, 7])
    assert [eigen.count_above(matrix, s) for s in (-4, -2, 0, 1, 3, 8)] == [6, 5, 4, 3, 1, 0]
    assert eigen.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_diagonal_matrix_with_round_eigenvalues():
    values, _ = eigen.leading_eigenpairs(np.diag([1.0, 2.0, 4.0, 8.0] * 8), 16)
    assert values == pytest.approx([8.0] * 8 + [4.0] * 8)


def compare(got, vectors):
    """Check rows against numpy; ``vectors`` maps ids to usable vectors."""
    x = {i: [math.floor(64 * float(c)) + 1_000_000 for c in v] for i, v in vectors.items()}
    distinct = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:16]
    assert set(got.n) == {n} and len(got) == 16 * len(x) and got.identity_error.nunique() == 1
    assert got.identity_error.max() < 1e-9
    for component, rows in got.groupby("component"):
        rows, at = rows.set_index("vec_id").loc[list(x)], order[component - 1]
        want = (np.array(list(x.values())) - sums / n) @ directions[:, at] / np.sqrt(values[at])
        sign = np.sign(want @ rows.whitened)
        assert np.abs(rows.whitened * sign - want).max() < 1e-7
        assert rows.explained.tolist() == pytest.approx([values[at] / values.sum()] * len(rows))
        assert rows.deviation.tolist() == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x.values()]


def test_embeddings_match_numpy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    known = {r["vec_id"]: r["embedding"] for r in read_corpus(spark, folder, "embeddings").collect()}
    usable = {i: v for i, v in known.items() if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    compare(whitening.whitened_embeddings(spark, folder).toPandas(), usable)


def test_odd_vectors(spark):
    rng = np.random.default_rng(5)
    good = {i: rng.normal(size=20).tolist() for i in range(300)}
    good |= {1000 + i: good[7] for i in range(200)} | {2000: [0.0] * 20}
    odd = [(3000, None), (3001, []), (3002, [None] * 20), (3003, [float("inf")] * 20), (3004, [float("nan")] * 20), (3005, [1.0])]
    df = spark.createDataFrame([(i, v, "x", "y") for i, v in [*good.items(), *odd]],
                               "vec_id long, embedding array<double>, x string, component string").repartition(5)
    compare(whitening.whitened_vectors(df).toPandas(), good)
    assert whitening.whitened_vectors(df.limit(0)).count() == 0
    assert whitening.whitened_vectors(df.filter("vec_id >= 1000 and vec_id < 2000")).count() == 0
    few = whitening.whitened_vectors(df.filter("vec_id < 3")).toPandas()
    assert few.component.max() == 2 and len(few) == 6
