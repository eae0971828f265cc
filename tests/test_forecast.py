"""Team forecasts: held-out teams teach their own model nothing, and scores go to a file."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from courtline.plans import forecast, model, relational
from courtline.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, root):
    return (read_table(spark, root, "player_rows"), read_table(spark, root, "team_results"),
            model.baseline(model.read_params(spark, root)))


@pytest.fixture(scope="module")
def written(inputs, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("forecast"))
    return forecast.write_forecast(forecast.team_playoff_forecast(*inputs), out), out


def test_every_team_is_forecast(spark, inputs, written):
    got, out = written
    rows = got.collect()
    teams = relational.normalize_teams(inputs[1], inputs[0])
    assert {(r["league"], r["team"], r["label"]) for r in rows} == {(t["league"], t["team_code"], t["playoff"]) for t in teams.collect()}
    assert len(rows) == teams.count() and {r["fold"] for r in rows} <= set(range(5))
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == (r["probability"] >= 0.5) for r in rows)
    scores = json.loads(spark.read.text(f"{out}/scores_json").first()[0])
    right = sum(r["label"] == r["prediction"] for r in rows)
    assert set(scores) == {"accuracy", "precision", "recall", "f1"} and scores["accuracy"] == pytest.approx(right / len(rows))


def test_labels_of_a_fold_do_not_reach_its_own_forecast(inputs, written):
    """The labels of all players in one fold are turned round, and rows are repeated and reordered."""
    players, teams, params = inputs
    before = {(r["league"], r["team"]): r for r in written[0].collect()}
    fold = next(iter(before.values()))["fold"]
    inside = F.pmod(F.xxhash64(F.lit(params.seed), "league", "team"), F.lit(5)) == fold
    turned = players.withColumn("playoff", F.when(inside, 1 - F.col("playoff")).otherwise(F.col("playoff")))
    turned = turned.unionByName(turned.limit(50)).repartition(3)
    after = forecast.team_playoff_forecast(turned, teams, params).collect()
    assert len(after) == len(before)
    for r in after:
        assert r["fold"] == before[r["league"], r["team"]]["fold"]
        if r["fold"] == fold:
            assert r["probability"] == pytest.approx(before[r["league"], r["team"]]["probability"], abs=1e-9)


def test_one_fold_alone_has_no_model(inputs):
    players, teams, params = inputs
    one = relational.normalize_teams(teams, players).select("league", F.col("team_code").alias("team")).limit(1)
    only = players.join(one, ["league", "team"], "left_semi")
    row = forecast.team_playoff_forecast(only, teams, params).first()
    assert row["probability"] is None and row["prediction"] is None and row["label"] is not None


def test_classifiers_are_compared_on_teams_they_have_not_seen(spark, inputs, tmp_path):
    players, _, params = inputs
    got = {r["classifier"]: r for r in forecast.classifier_comparison(players, params, str(tmp_path)).collect()}
    assert set(got) == {"majority", "tree", "logistic", "forest", "boosted"}
    labels = players.distinct().groupBy("playoff").count().collect()
    for r in got.values():
        assert {0: r["tn"] + r["fp"], 1: r["fn"] + r["tp"]} == {row["playoff"]: row["count"] for row in labels}
    best = max(got.values(), key=lambda r: (r["weighted_f1"], r["classifier"]))
    assert [r["weighted_f1"] for r in got.values() if r["chosen"]] == [best["weighted_f1"]]
    found = spark.read.parquet(str(tmp_path / "predictions"))
    assert found.groupBy("league", "team").agg(F.count_distinct("fold").alias("n")).filter("n > 1").isEmpty()
    scores = json.loads(spark.read.text(str(tmp_path / "scores_json")).first()[0])
    assert scores["tree"]["tp"] == got["tree"]["tp"] and got[scores["chosen"]]["chosen"]
    assert (tmp_path / "model").exists()


def test_one_label_elsewhere_is_predicted(spark, inputs):
    players, _, params = inputs
    ex = forecast.ml.examples(players.withColumn("playoff", F.lit(1).cast("long")))
    assert forecast.held_out_predictions(ex, params).filter("tree != 1 or majority != 1 or boosted != 1").isEmpty()
