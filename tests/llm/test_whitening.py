import numpy as np
import pytest

from meterflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def _scatter(x):
    centred = x - x.mean(0)
    return centred.T @ centred


@pytest.mark.parametrize("shape", ["round", "flat", "long", "tied", "few", "same"])
def test_incremental_spectrum_equals_direct_one(shape):
    rng = np.random.default_rng(1)
    x = {
        "round": rng.integers(-30, 30, (300, 12)),
        "flat": np.column_stack([rng.integers(-9, 9, (200, 5)), np.full((200, 3), 7)]),
        "long": (rng.normal(size=(300, 8)) * 10.0 ** np.arange(8)).astype(int),
        "tied": np.vstack([s * 10 * np.eye(6, dtype=int) for s in (1, -1, 2, -2)]),
        "few": rng.integers(-5, 5, (4, 20)),
        "same": np.full((5, 4), 3),
    }[shape] + 1_000_000
    parts = []
    for rows in np.array_split(x, 3):
        parts.append(whitening.Spectrum(0, np.zeros(x.shape[1], np.int64)))
        for row in rows:
            parts[-1].take(row)
    first, *rest = parts
    for other in rest:
        first.merge(whitening.Spectrum.of(other.row()))
    want, size = _scatter(x), max(1.0, np.trace(_scatter(x)))
    assert np.abs(first.vectors * first.values @ first.vectors.T - want).max() < 1e-11 * size
    assert np.abs(first.vectors.T @ first.vectors - np.eye(len(first.values))).max(initial=0) < 1e-11
    assert first.n == len(x) and (first.sums == x.sum(0)).all()


def test_secular_roots_against_eigenvalues():
    rng = np.random.default_rng(2)
    for m in (1, 2, 9, 40):
        poles, z = np.sort(rng.random(m)) * 50, rng.normal(size=m) * 10.0 ** rng.integers(-6, 2, m)
        near, x = whitening.secular_roots(poles, z * z)
        assert np.allclose(poles[near] + x, np.linalg.eigvalsh(np.diag(poles) + np.outer(z, z)), rtol=1e-12, atol=1e-12)


def _rows(n=400, m=24):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(n, m)) * np.linspace(0.3, 0.05, m) @ np.linalg.qr(rng.normal(size=(m, m)))[0]).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    return rows + [(k + n, rows[7][1], None) for k in range(90)] + [rows[3], rows[3], (None, rows[5][1], None)]


def test_whitened_rows(spark):
    good = _rows()
    nan, inf = float("nan"), float("inf")
    bad = [(9001, None, "a"), (9002, [], "a"), (9003, [None] + [0.0] * 23, "a"), (9004, [nan] * 24, "a"), (9005, [inf] + [0.0] * 23, "a"), (9006, [1.0], "a")]
    got = whitening.whiten(spark.createDataFrame(good + bad, SCHEMA).repartition(5)).collect()
    assert len(got) == 16 * len(good)
    grid = {k: np.floor(64 * np.array(v, np.float32).astype(float)).astype(np.int64) + 1_000_000 for k, v, _ in good}
    x = np.unique(np.array(list(grid.values())), axis=0)
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(_scatter(x) / n)
    want = {k: (v - sums / n) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]) for k, v in grid.items()}
    sign = {}
    for r in got:
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * grid[r.vec_id] - sums)
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-10
        one = want[r.vec_id][r.component - 1]
        if abs(one) > 0.1:
            assert sign.setdefault(r.component, np.sign(r.whitened * one)) == np.sign(r.whitened * one)
        assert abs(abs(r.whitened) - abs(one)) < 1e-9


@pytest.mark.parametrize("vectors, n", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 1), ([[1.0, 2.0], [1.0, 4.0]], 2)])
def test_few_vectors(spark, vectors, n):
    got = whitening.whiten(spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], SCHEMA)).collect()
    assert len(got) == 2 * len(vectors) * (n > 0)
    assert {r.n for r in got} <= {n}
    assert {(r.component, r.whitened if r.whitened is None else abs(r.whitened), r.explained) for r in got} == (
        {(1, 1.0, 1.0), (2, None, 0.0)} if n == 2 else {(1, None, None), (2, None, None)} if n else set()
    )
