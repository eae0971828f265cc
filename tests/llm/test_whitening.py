"""Whitening against an eigendecomposition of the whole covariance, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from courtline.llm.whitening import run_whitening, whiten
from courtline.llm.texts import saved

SCHEMA = "vec_id long, x array<long>, whitened string"


def made_vectors(seed=4):
    rng = np.random.default_rng(seed)
    x = np.floor(rng.normal(size=(400, 7)) * [900, 300, 100, 40, 9, 1, 0] + [0, 5, -70, 10**6, 0, 0, 3]).astype(int)
    x[:, 4] = x[:, 0] - 2 * x[:, 1]  # depends on two others; the last dimension is constant
    return x


def expected(x, k=4):
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    order = np.argsort(-values)[:k]
    total = fit.astype(object).sum(0)
    return n, (x - mean) @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum(), \
        [int(((n * row.astype(object) - total) ** 2).sum()) for row in x]


def test_components_match_an_eigendecomposition(spark):
    x = made_vectors()
    x = np.vstack([x, np.repeat(x[:1], 300, 0)])  # a very common vector counts once
    data = [(i, row.tolist(), "other") for i, row in enumerate(x)] + [(9000, None, None), (3, x[3].tolist(), None)]
    got = whiten(spark.createDataFrame(data, SCHEMA)).toPandas()
    n, white, explained, deviation = expected(x)
    assert len(got) == 4 * (len(x) + 1) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for j in range(4):
        part = got[got["component"] == j + 1].drop_duplicates("vec_id").sort_values("vec_id")
        sign = np.sign(part["whitened"].iloc[0] * white[0, j])
        np.testing.assert_allclose(part["whitened"] * sign, white[:, j], atol=1e-7)
        np.testing.assert_allclose(part["explained"], explained[j], rtol=1e-9)
        assert part["deviation"].tolist() == deviation


def test_small_variances_survive_large_ones(spark):
    """The second direction has 1e-18 of the first one's variance, below what a covariance keeps."""
    rng = np.random.default_rng(1)
    x = np.stack([rng.integers(-10**9, 10**9, 500) * 3, rng.integers(0, 2, 500)], 1)
    x[:, 0] -= x[:, 0] % 3
    got = whiten(spark.createDataFrame([(i, r.tolist(), "") for i, r in enumerate(x)], SCHEMA), 2).toPandas()
    second = got[got["component"] == 2].sort_values("vec_id")["whitened"].to_numpy()
    assert abs(np.corrcoef(second, x[:, 1])[0, 1]) > 0.99 and got["identity_error"].max() < 1e-4


@pytest.mark.parametrize("data", [[], [(1, None, "")], [(1, [], "")], [(1, [2, 3], "")], [(1, [2, 3], ""), (2, [2, 3], "")]])
def test_without_variance_there_are_no_components(spark, data):
    assert whiten(spark.createDataFrame(data, SCHEMA)).count() == 0


def test_vectors_of_unequal_length_and_far_values(spark):
    data = [(1, [5], ""), (2, [5, 0], ""), (3, [1, 2**40], ""), (4, [], "")]
    got = whiten(spark.createDataFrame(data, SCHEMA), 1).toPandas().set_index("vec_id")
    assert set(got["n"]) == {3} and got.loc[1, "whitened"] == got.loc[2, "whitened"]
    assert got["deviation"].isna().all()  # beyond 64 bits


def test_query_covers_every_embedding(spark, tmp_path):
    nan = float("nan")
    rng = np.random.default_rng(0)
    data = [(i, rng.normal(size=5).tolist(), i) for i in range(50)] + [(50, None, 0), (51, [nan] * 5, 0), (52, [None] * 5, 0)]
    saved(spark.createDataFrame(data, "vec_id long, embedding array<float>, label int"), "made-up").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = run_whitening(spark, str(tmp_path)).toPandas()
    assert got.groupby("vec_id").size().to_dict() == {i: 4 for i in range(50)}
    assert list(got.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
