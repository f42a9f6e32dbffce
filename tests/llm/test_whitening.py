"""Whitened vectors against NumPy's eigenvectors of the covariance."""

import numpy as np
import pytest

from tessera.llm.whitening import in_steps, whiten

SCHEMA = "id long, component string, x array<long>"


def whitened(spark, rows, count=8, parts=5):
    # A clashing column name goes along.
    df = spark.createDataFrame([(i, "c", x) for i, x in rows], SCHEMA).repartition(parts)
    return whiten(df, "id", "x", count).collect()


@pytest.mark.parametrize("equal", [False, True])
def test_components_match_covariance_eigenvectors(spark, equal):
    rng = np.random.default_rng(3)
    # Either all variances differ, or twelve of twenty are equal.
    scale = np.full(20, 300.0) if equal else np.geomspace(900, 20, 20)
    x = (rng.normal(size=(700, 20)) * scale).astype(int) + 100_000
    if equal:
        x = np.concatenate((np.eye(20, dtype=int) * 500, np.eye(20, dtype=int) * -500, np.zeros((3, 20), int)))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, None] + [0] * 18), (902, []), (903, [5])]
    got = whitened(spark, rows)
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 8 * n and {r["n"] for r in got} == {n}
    w = np.zeros((n, 8))
    for r in got:
        w[r["id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == sum(int(v) ** 2 for v in n * x[r["id"]] - x.sum(axis=0))
        assert abs(r["explained"] / (values[r["component"] - 1] / values.sum()) - 1) < 1e-9 and r["identity_error"] < 1e-9
    assert np.abs(w.T @ w / n - np.eye(8)).max() < 1e-9
    if not equal:
        want = centred @ axes[:, :8] / np.sqrt(values[:8])
        assert np.abs(np.abs(w) - np.abs(want)).max() < 1e-8


def test_few_and_equal_vectors(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [(1, None)]) == []
    assert whitened(spark, [(1, [3, 4]), (2, [3, 4])]) == []
    line = whitened(spark, [(1, [0, 0, 7]), (1, [0, 0, 7]), (2, [3, 3, 7])])
    assert sorted((r["id"], r["component"]) for r in line) == [(1, 1), (1, 1), (2, 1)]
    assert {round(abs(r["whitened"]), 9) for r in line} == {round(0.5 ** 0.5, 9), round(2 ** 0.5, 9)}
    assert all(abs(r["explained"] - 1) < 1e-12 for r in line)
    # Deviations beyond 64 bits are null.
    far = whitened(spark, [(1, [1 << 31]), (2, [-(1 << 31)]), (3, [0])])
    assert {r["id"]: r["deviation"] for r in far} == {1: None, 2: None, 3: 0}


def test_entries_in_steps(spark):
    rows = [([0.5, -0.0001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([3e38],)]
    df = spark.createDataFrame(rows, "v array<float>")
    got = [r[0] for r in df.select(in_steps("v")).collect()]
    assert got == [[100_512, 99_999], None, None, None, None, [1 << 31]]
