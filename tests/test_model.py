"""Model pieces against NumPy and closed forms; the split against its laws."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import ml
from courtline.plans import model
from courtline.sources.tables import read_table


@pytest.fixture(scope="module")
def players(spark, root):
    return read_table(spark, root, "player_rows")


def test_split_exact_size_and_stable(spark, players):
    ex = players.distinct()
    n = ex.count()
    for shuffle in (True, False):
        a = ml.with_test_flag(ex, 0.2, 42, shuffle)
        b = ml.with_test_flag(ex.repartition(5), 0.2, 42, shuffle)
        assert a.filter("is_test").count() == math.ceil(n * 0.2)
        assert a.count() == n
        key = ["link", "team", "name"]
        ta = sorted(tuple(r) for r in a.filter("is_test").select(*key).collect())
        tb = sorted(tuple(r) for r in b.filter("is_test").select(*key).collect())
        assert ta == tb
    other = ml.with_test_flag(ex, 0.2, 7, True).filter("is_test").select("link", "team").collect()
    base = ml.with_test_flag(ex, 0.2, 42, True).filter("is_test").select("link", "team").collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, base))


def test_unshuffled_split_takes_the_tail(spark, players):
    ex = players.distinct()
    flagged = ml.with_test_flag(ex, 0.2, 42, False).toPandas()
    ordered = flagged.sort_values(["name", "link", "team"], na_position="first")
    k = math.ceil(len(ordered) * 0.2)
    tail = ordered.tail(k)
    assert tail["is_test"].all() or (
        ordered.iloc[-k - 1][["name", "link", "team"]].tolist()
        == tail.iloc[0][["name", "link", "team"]].tolist())


def test_small_split_sizes(spark):
    df = spark.range(11).withColumnRenamed("id", "x")
    assert ml.with_test_flag(df, 0.2, 42, True).filter("is_test").count() == 3


def test_bucketed_first_k_matches_sort(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v"))
    flagged = ml.flag_first_k(df, [F.col("v")], 1234, 5000, rows_per_bucket=100, max_buckets=32)
    got = sorted(r["v"] for r in flagged.filter("first_k").collect())
    assert got == sorted(r["v"] for r in df.orderBy("v").limit(1234).collect())


def test_scores_from_confusion_counts(spark):
    rows = [(0, 0.0)] * 3 + [(0, 1.0)] + [(1, 0.0)] * 2 + [(1, 1.0)] * 4
    s = ml.scores(spark.createDataFrame(rows, "label long, prediction double")).first()
    assert (s["tn"], s["fp"], s["fn"], s["tp"]) == (3, 1, 2, 4)
    assert s["accuracy"] == pytest.approx(0.7)
    assert s["precision"] == pytest.approx(0.8)
    assert s["recall"] == pytest.approx(2 / 3)
    assert s["f1"] == pytest.approx(8 / 11)
    assert s["weighted_f1"] == pytest.approx(116 / 165)
    none = ml.scores(spark.createDataFrame([(0, 0.0), (1, 0.0)], "label long, prediction double")).first()
    assert none["precision"] is None and none["f1"] is None


def test_scaled_stats_match_numpy(spark, players):
    got = model.scaled_stats(players).toPandas()
    ex = players.distinct().toPandas()
    for c in ["g_season", "pts_per_g_career", "fg_pct_season"]:
        x = pd.to_numeric(ex[c], errors="coerce").astype(float)
        x = x.where(np.isfinite(x), 0.0)
        sd = x.std(ddof=1)
        expected = np.sort((x / sd).to_numpy())
        assert np.allclose(np.sort(got[c].to_numpy()), expected)


def test_variance_curve_matches_numpy(spark, root, players):
    curve = model.run_pca_variance_curve(spark, root).orderBy("component").toPandas()
    ex = players.distinct().toPandas()
    x = ex[schemas.ALL_STAT_COLUMNS].apply(pd.to_numeric, errors="coerce").astype(float)
    x = x.where(np.isfinite(x), 0.0).to_numpy()
    sd = x.std(axis=0, ddof=1)
    xs = np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0.0)
    eig = np.sort(np.linalg.eigvalsh(np.cov(xs, rowvar=False)))[::-1]
    assert np.allclose(curve["ratio"].to_numpy(), (eig / eig.sum())[:len(curve)], atol=1e-9)
    assert (np.diff(curve["ratio"].to_numpy()) <= 1e-12).all()
    approx = model.run_approx_pca_variance(spark, root).orderBy("component").toPandas()
    assert np.allclose(approx["ratio"], curve["ratio"], rtol=0.05)


def test_two_column_pca_closed_form(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=400)
    b = 0.6 * a + rng.normal(size=400)
    ratios = ml.explained_variance_from_correlation(spark.createDataFrame(
        pd.DataFrame({c: (a if i == 0 else b if i == 1 else np.zeros(400))
                      for i, c in enumerate(schemas.ALL_STAT_COLUMNS)})), 2)
    r = abs(np.corrcoef(a, b)[0, 1])
    assert ratios == pytest.approx([(1 + r) / 2, (1 - r) / 2], rel=1e-6)


def test_tree_learns_separable_label(spark, players):
    ex = ml.examples(players)
    data = ex.withColumn("playoff", (F.col("age") > 27).cast("long"))
    positions = ml.categories(data, "pos")
    flagged = ml.model_input(ml.with_test_flag(data, 0.2, 42, True), positions)
    fitted = ml.fit_playoff_model(flagged.filter(~F.col("is_test")), positions, 3, 42)
    pred = fitted.transform(flagged.filter("is_test"))
    assert pred.filter(F.col("label").cast("double") != F.col("prediction")).count() == 0
    names = ml.feature_names(positions, 3)
    imp = dict(zip(names, fitted.stages[-1].featureImportances.toArray()))
    assert imp["age"] + imp["birth"] == pytest.approx(1.0)


def test_playoff_model_laws(spark, root):
    s = model.run_playoff_model(spark, root).first()
    n = s["n_train"] + s["n_test"]
    assert s["n_test"] == math.ceil(n * 0.2)
    assert s["tn"] + s["fp"] + s["fn"] + s["tp"] == s["n_test"]
    assert s["accuracy"] == pytest.approx((s["tp"] + s["tn"]) / s["n_test"])
    preds = model.run_playoff_predictions(spark, root)
    assert preds.count() == s["n_test"]
    scored = model.run_score_all_players(spark, root)
    assert scored.filter("in_test").count() == s["n_test"]
    joined = scored.filter("in_test").join(preds, ["link", "team", "label"])
    assert joined.filter(scored["prediction"] != preds["prediction"]).count() == 0


def test_component_sweep_matches_single_runs(spark, root, players):
    sweep = {r["run_name"]: r for r in model.run_component_sweep(spark, root).collect()}
    params = model.read_params(spark, root)
    assert set(sweep) == {p.run_name for p in params}
    base = model.baseline(params)
    single = model.run_playoff_model(spark, root).first()
    got = sweep[base.run_name]
    for c in ("n_train", "n_test", "tn", "fp", "fn", "tp"):
        assert got[c] == single[c]
    shared = [sweep[p.run_name] for p in params
              if (p.split, p.seed, p.shuffle) == (base.split, base.seed, base.shuffle)]
    ordered = sorted(shared, key=lambda r: r["n_components"])
    assert all(a["explained_variance"] <= b["explained_variance"] + 1e-12
               for a, b in zip(ordered, ordered[1:]))
    assert all(0 < r["explained_variance"] <= 1 for r in sweep.values())


def test_bucketed_first_k_on_string_keys_with_nulls(spark):
    # Made-up rows: names repeat, some teams are NULL, so ties and NULLs meet bucket edges.
    rows = [(f"n{i % 37:02d}", f"/p/{i}", None if i % 5 == 0 else f"T{i % 3}") for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, link string, team string")
    order = [F.col("name"), F.col("link"), F.col("team")]
    flagged = ml.flag_first_k(df, order, 1111, 3000, rows_per_bucket=100, max_buckets=16)
    got = sorted(tuple(r) for r in flagged.filter("first_k").select("name", "link", "team").collect())
    expected = sorted(tuple(r) for r in df.orderBy(F.col("name"), F.col("link"),
                                                    F.col("team").asc_nulls_first()).limit(1111).collect())
    assert got == expected


def test_projection_matches_numpy(spark, root, players):
    """Each component is the stats, scaled, along one eigenvector of their covariance, either sign."""
    k = model.baseline(model.read_params(spark, root)).n_components
    got = model.run_pca_components(spark, root).toPandas()
    assert list(got.columns) == ["link", "team", *[f"pca{i + 1}" for i in range(k)]]
    ex = players.distinct().toPandas()
    x = ex[schemas.ALL_STAT_COLUMNS].apply(pd.to_numeric, errors="coerce").astype(float)
    x = x.where(np.isfinite(x), 0.0).to_numpy()
    x = x / np.where(x.std(0, ddof=1) > 0, x.std(0, ddof=1), 1)
    values, axes = np.linalg.eigh(np.cov(x, rowvar=False))
    for i in range(k):
        expected = np.sort(x @ axes[:, -1 - i])
        column = np.sort(got[f"pca{i + 1}"])
        assert np.allclose(column, expected, atol=1e-6) or np.allclose(column, np.sort(-expected), atol=1e-6)


def test_feature_importance_ranks_the_tree(spark, root, players):
    got = model.run_feature_importance(spark, root).orderBy("rank").collect()
    run = model.fit_run(players, model.baseline(model.read_params(spark, root)))
    values = run.model.stages[-1].featureImportances.toArray()
    names = ml.feature_names(run.positions, run.params.n_components)
    run.release()
    best = sorted(zip(names, values), key=lambda x: (-x[1], x[0]))[:10]
    assert [r["rank"] for r in got] == list(range(1, 11)) and sum(values) == pytest.approx(1)
    assert [(r["feature"], r["importance"]) for r in got] == [(n, pytest.approx(v)) for n, v in best]
