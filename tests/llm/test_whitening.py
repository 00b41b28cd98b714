"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from sieveline.llm import whitening


@pytest.mark.parametrize("values", [[5, 5, 5, 5 - 1e-9, 2, 2, 1, 0.5], [3, 1e-5, 0, 0], [7], [0, 0]])
def test_eigenpairs_with_equal_and_missing_values(values):
    draw = np.random.default_rng(5)
    turn, _ = np.linalg.qr(draw.normal(size=(len(values), len(values))))
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 8)
    assert found == pytest.approx([v for v in values if v], rel=1e-9)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(found)), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * found, abs=1e-12)


def test_whitened_vectors_equal_a_plain_calculation(spark):
    draw = np.random.default_rng(2)
    plain = draw.normal(size=(400, 12)) * np.linspace(3, 0.5, 12)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(plain)] + [(5, plain[5].tolist(), "x")]  # one row twice
    odd = [(900, None, "x"), (901, [None] * 12, "x"), (902, [float("nan")] * 12, "x"), (903, [float("inf")] * 12, "x"),
           (904, [], "x"), (905, [1.0, 2.0], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string")
    model, error = whitening.fit_whitening(frame, 4)
    got = whitening.whiten(frame, model).toPandas().sort_values("vec_id", kind="stable")
    assert set(got["vec_id"]) == set(range(400)) and len(got) == 401 * 4 and error < 1e-9

    x = np.array([np.floor(64 * np.array(v)) + 1_000_000 for _, v, _ in sorted(rows)])
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    expected = apart @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(got["whitened"].to_numpy().reshape(-1, 4)) == pytest.approx(np.abs(expected), abs=1e-8)
    assert got["explained"].iloc[:4].tolist() == pytest.approx((values[::-1][:4] / values.sum()).tolist())
    exact = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert got["deviation"].iloc[::4].tolist() == exact


def test_no_vectors_and_equal_vectors_have_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    for rows in (frame, frame.where("vec_id < 0")):
        model, error = whitening.fit_whitening(rows)
        assert whitening.whiten(rows, model).count() == 0 and error == 0
