"""Forecasts of which teams reach the playoffs, by models that never saw the team, and the choice of such a model.

A split by player leaves team-mates on both sides, and they share their label. Here whole teams are held
out: each team belongs to one of five folds, and its players are judged by the playoff model fitted on the
other four, scaling and components included. A team's probability is the mean over its players.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import ml
from courtline.plans import model
from courtline.plans.relational import normalize_teams
from courtline.sources.tables import job_path, overwrite_parquet, read_table

FOLDS = 5
SCORES = ["accuracy", "precision", "recall", "f1"]


def with_fold(teams: DataFrame, seed: int, folds: int = FOLDS) -> DataFrame:
    """Adds `fold`, drawn from the seed, the league and the team code alone."""
    return teams.withColumn("fold", F.pmod(F.xxhash64(F.lit(int(seed)), "league", "team"), F.lit(folds)).cast("int"))


def team_playoff_forecast(players: DataFrame, results: DataFrame, p: model.Params) -> DataFrame:
    """league, team, label, fold, probability and prediction for each team with players.

    Both forecasts are NULL where no other fold has players to learn from.
    """
    teams = with_fold(normalize_teams(results, players).select(
        "league", F.col("team_code").alias("team"), F.col("playoff").cast("int").alias("label")), p.seed).persist()
    ex = ml.examples(players).join(teams.select("league", "team", "fold"), ["league", "team"]).persist()
    try:
        positions = ml.categories(ex, "pos")
        data = ex.select("league", "fold", "link", "team", *ml.feature_columns(ex, positions), *schemas.ALL_STAT_COLUMNS)
        sizes = dict(ex.groupBy("fold").count().collect())
        parts = []
        for fold in sorted(sizes):
            if sum(sizes.values()) == sizes[fold]:
                continue
            fitted = ml.fit_playoff_model(data.filter(F.col("fold") != fold), positions, p.n_components, p.seed)
            # A model that has only seen teams without playoffs knows no other label.
            chance = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
            parts.append(fitted.transform(data.filter(F.col("fold") == fold)).groupBy("league", "team")
                         .agg(F.avg(chance).alias("probability")))
        found = players.sparkSession.createDataFrame([], "league string, team string, probability double")
        for part in parts:
            found = found.unionByName(part)
        return teams.join(found, ["league", "team"], "left").select(
            "league", "team", "label", "fold", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))
    finally:
        ex.unpersist()
        teams.unpersist()


def write_forecast(forecast: DataFrame, out_dir: str) -> DataFrame:
    """Writes the forecast and, as one JSON object, its scores over all teams; returns the former."""
    written = overwrite_parquet(forecast, posixpath.join(out_dir, "teams"))
    scores = ml.scores(written.filter("prediction is not null")).first().asDict()
    model.write_scores_json({name: scores[name] for name in SCORES}, posixpath.join(out_dir, "scores_json"), written.sparkSession)
    return written


def run_team_playoff_forecast(spark: SparkSession, root: str) -> DataFrame:
    forecast = team_playoff_forecast(read_table(spark, root, "player_rows"), read_table(spark, root, "team_results"),
                                     model.baseline(model.read_params(spark, root)))
    return write_forecast(forecast, job_path(spark, root, "team_forecast"))


# --- choice of the classifier -----------------------------------------------------------

METRICS = ["tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "weighted_f1"]


def classifiers(positions: list[str], seed: int) -> dict[str, object]:
    """The kinds of model that are compared, untrained, each predicting into a column of its name."""
    columns = {"labelCol": "label_d", "featuresCol": ml.FEATURES}
    kinds = {
        "tree": ml.tree_stages(positions, seed)[1],
        "logistic": LogisticRegression(**columns, regParam=0.01, maxIter=50),
        "forest": RandomForestClassifier(**columns, numTrees=20, maxDepth=5, seed=seed),
        "boosted": GBTClassifier(**columns, maxIter=5, maxDepth=3, seed=seed),
    }
    return {name: kind.copy({kind.predictionCol: name, kind.probabilityCol: f"{name}_p", kind.rawPredictionCol: f"{name}_r"})
            for name, kind in kinds.items()}


def held_out_predictions(ex: DataFrame, p: model.Params) -> DataFrame:
    """Each example with its fold and, for each kind of model, the label predicted by the one
    fitted on all other folds. Where these hold one label only, that is predicted; where they are empty, 0."""
    positions = ml.categories(ex, "pos")
    data = (with_fold(ex, p.seed).select("league", "fold", "link", "team", *ml.feature_columns(ex, positions), *schemas.ALL_STAT_COLUMNS)
            .withColumn("label_d", F.col("label").cast("double")))
    counts = {(r["fold"], int(r["label"])): r["count"] for r in data.groupBy("fold", "label").count().collect()}
    parts = []
    for fold in sorted({f for f, _ in counts}):
        seen = [sum(n for (f, label), n in counts.items() if f != fold and label == of) for of in (0, 1)]
        common = F.lit(float(seen[1] > seen[0]))
        test = data.filter(F.col("fold") == fold).withColumn("majority", common)
        if min(seen):
            train = data.filter(F.col("fold") != fold)
            prepared = Pipeline(stages=ml.stat_stages(p.n_components) + ml.tree_stages(positions, p.seed)[:1]).fit(train)
            features = prepared.transform(train).select("label_d", ml.FEATURES).persist()
            fitted = [kind.fit(features) for kind in classifiers(positions, p.seed).values()]
            features.unpersist()
            test = PipelineModel(stages=[prepared, *fitted]).transform(test)
        else:
            test = test.withColumns({name: common for name in classifiers(positions, p.seed)})
        parts.append(test.select("league", "team", "link", "fold", "label", "majority", *classifiers(positions, p.seed)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def classifier_comparison(players: DataFrame, p: model.Params, out_dir: str) -> DataFrame:
    """Scores of each kind of model on teams that it was not fitted on; `chosen` marks the best weighted F1.

    Writes under `out_dir`: the held-out `predictions`, all scores as one JSON object, and the chosen kind
    fitted on all examples (for `majority`, just its label).
    """
    spark = players.sparkSession
    ex = ml.examples(players).persist()
    try:
        found = overwrite_parquet(held_out_predictions(ex, p), posixpath.join(out_dir, "predictions"))
        scores = {name: {m: row[m] for m in METRICS} for name in found.columns[5:]
                  for row in [ml.scores(found.select("label", F.col(name).alias("prediction"))).first()]}
        best = min(scores, key=lambda name: (-(scores[name]["weighted_f1"] or 0.0), name))
        model.write_scores_json({"chosen": best, **scores}, posixpath.join(out_dir, "scores_json"), spark)
        if best == "majority":
            label = int(ex.filter("playoff = 1").count() * 2 > ex.count())
            spark.createDataFrame([(json.dumps({"label": label}),)], "value string").write.mode("overwrite").text(posixpath.join(out_dir, "model"))
        else:
            positions = ml.categories(ex, "pos")
            data = ex.select(*ml.feature_columns(ex, positions), *schemas.ALL_STAT_COLUMNS).withColumn("label_d", F.col("label").cast("double"))
            stages = ml.stat_stages(p.n_components) + [ml.tree_stages(positions, p.seed)[0], classifiers(positions, p.seed)[best]]
            Pipeline(stages=stages).fit(data).write().overwrite().save(posixpath.join(out_dir, "model"))
    finally:
        ex.unpersist()
    rows = [(name, *[s[m] for m in METRICS], name == best) for name, s in scores.items()]
    return spark.createDataFrame(rows, "classifier string, tn long, fp long, fn long, tp long, accuracy double, precision double, "
                                       "recall double, f1 double, weighted_f1 double, chosen boolean")


def run_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    return classifier_comparison(read_table(spark, root, "player_rows"), model.baseline(model.read_params(spark, root)),
                                 job_path(spark, root, "classifiers"))
