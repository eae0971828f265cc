"""The playoff model: does a roster entry's team reach the playoffs, judged from the
player's attributes and the principal components of his standardised statistics?

Examples are the distinct rows of the player table. Each parameter row (split share,
seed, shuffle, number of components) gives an exact-size hold-out split; scaling and
components are fitted on the training examples, a depth-5 gini tree is trained on them,
and the held-out examples are scored. Labels belong to teams while the split is by
player, so team-mates fall on both sides of it; scores say how well team membership
leaks through player attributes, not more.
"""

from __future__ import annotations

import json
import posixpath
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.operators import ml
from courtline.sources.tables import job_path, overwrite_parquet, read_table


@dataclass(frozen=True)
class Params:
    run_name: str
    split: float
    seed: int
    shuffle: bool
    n_components: int


def read_params(spark: SparkSession, root: str) -> list[Params]:
    """The parameter table is a handful of named runs; it is read to the driver."""
    rows = read_table(spark, root, "model_params").collect()
    return [Params(r["run_name"], float(r["split"]), int(r["seed"]), bool(r["shuffle"]),
                   int(r["n_components"])) for r in rows]


def baseline(params: list[Params], name: str = "baseline") -> Params:
    for p in params:
        if p.run_name == name:
            return p
    raise KeyError(f"no parameter row named {name!r}")


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "player_rows"), read_params(spark, root)


# --- features and split -----------------------------------------------------------------

def run_model_features(spark: SparkSession, root: str) -> DataFrame:
    return ml.model_features(read_table(spark, root, "player_rows"))


def split_examples(ex: DataFrame, p: Params) -> DataFrame:
    return ml.with_test_flag(ex, p.split, p.seed, p.shuffle)


def train_test_split(players: DataFrame, params: list[Params]) -> DataFrame:
    ex = players.distinct()
    parts = [split_examples(ex, p).select(F.lit(p.run_name).alias("run_name"), "link", "team",
                                          "is_test") for p in params]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return train_test_split(*_inputs(spark, root))


# --- scaling and components over all examples -------------------------------------------

def scaled_stats(players: DataFrame) -> DataFrame:
    ex = ml.examples(players)
    stds = ml.stat_standard_deviations(ex)
    return ex.select("link", "team", *ml.scaled_stat_columns(stds))


def run_scaled_stats(spark: SparkSession, root: str) -> DataFrame:
    return scaled_stats(read_table(spark, root, "player_rows"))


def _component_model(ex: DataFrame, k: int):
    return Pipeline(stages=ml.stat_stages(k)).fit(ex)


def run_pca_components(spark: SparkSession, root: str) -> DataFrame:
    players, params = _inputs(spark, root)
    k = baseline(params).n_components
    ex = ml.examples(players)
    model = _component_model(ex, k)
    return model.transform(ex).select("link", "team", *ml.component_columns(ml.COMPONENTS, k))


def variance_curve(spark: SparkSession, ratios: list[float]) -> DataFrame:
    rows, total = [], 0.0
    for i, r in enumerate(ratios, start=1):
        total += r
        rows.append((i, float(r), float(min(total, 1.0))))
    schema = "component int, ratio double, cumulative double"
    return spark.createDataFrame(rows, schema)


def run_pca_variance_curve(spark: SparkSession, root: str) -> DataFrame:
    players, params = _inputs(spark, root)
    k = baseline(params).n_components
    model = _component_model(ml.examples(players), k)
    return variance_curve(spark, list(model.stages[-1].explainedVariance.toArray()))


def run_approx_pca_variance(spark: SparkSession, root: str) -> DataFrame:
    players, params = _inputs(spark, root)
    k = baseline(params).n_components
    return variance_curve(spark, ml.explained_variance_from_correlation(ml.examples(players), k))


# --- the classifier ---------------------------------------------------------------------

@dataclass
class Run:
    params: Params
    data: DataFrame        # model input of every example, with is_test
    positions: list[str]
    model: object          # fitted PipelineModel
    predictions: DataFrame  # test examples with prediction
    scores: DataFrame      # one row
    cached: DataFrame | None = None  # examples held in memory while the run is used

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()
            self.cached = None


SCORE_COLUMNS = ["run_name", "n_train", "n_test", "tn", "fp", "fn", "tp", "accuracy",
                 "precision", "recall", "f1", "weighted_f1"]


def fit_run(players: DataFrame, p: Params, refit_on_test: bool = False,
            ex: DataFrame | None = None) -> Run:
    """Split, fit and score one parameter row. The examples are persisted for the many
    passes a fit makes (count, split histogram, scaler, components, tree levels, scores)
    unless the caller passes examples it already holds; `Run.release` frees them."""
    owned = ex is None
    if owned:
        ex = ml.examples(players).persist()
    positions = ml.categories(ex, "pos")
    data = ml.model_input(split_examples(ex, p), positions)
    train = data.filter(~F.col("is_test"))
    test = data.filter(F.col("is_test"))
    model = ml.fit_playoff_model(train, positions, p.n_components, p.seed)
    if refit_on_test:
        # The original protocol: the test side is standardised and projected with a
        # scaler and components fitted on the test examples themselves.
        stat_model = Pipeline(stages=ml.stat_stages(p.n_components)).fit(test)
        projected = stat_model.transform(test)
        predictions = model.stages[-1].transform(model.stages[-2].transform(projected))
    else:
        predictions = model.transform(test)
    n_train = train.count()
    sc = ml.scores(predictions).select(
        F.lit(p.run_name).alias("run_name"), F.lit(n_train).cast("long").alias("n_train"),
        *[c for c in SCORE_COLUMNS if c not in ("run_name", "n_train")])
    return Run(p, data, positions, model, predictions, sc, ex if owned else None)


def write_scores_json(scores_row: dict, path: str, spark: SparkSession) -> None:
    """One JSON object per run with the true metric names."""
    spark.createDataFrame([(json.dumps(scores_row, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def _run_dir(spark: SparkSession, root: str, p: Params, variant: str = "") -> str:
    return job_path(spark, root, "model", p.run_name + variant)


def persist_run(spark: SparkSession, run: Run, d: str) -> DataFrame:
    """Saves model, test predictions and scores under `d`; returns the scores as written."""
    run.model.write().overwrite().save(posixpath.join(d, "model"))
    overwrite_parquet(run.predictions.select("link", "team", "label", "prediction"),
                      posixpath.join(d, "predictions"))
    written = overwrite_parquet(run.scores, posixpath.join(d, "scores"))
    row = written.first().asDict()
    write_scores_json(row, posixpath.join(d, "scores_json"), spark)
    run.release()
    return written


def run_playoff_model(spark: SparkSession, root: str) -> DataFrame:
    players, params = _inputs(spark, root)
    run = fit_run(players, baseline(params))
    return persist_run(spark, run, _run_dir(spark, root, run.params))


def run_playoff_model_as_published(spark: SparkSession, root: str) -> DataFrame:
    players, params = _inputs(spark, root)
    run = fit_run(players, baseline(params), refit_on_test=True)
    return persist_run(spark, run, _run_dir(spark, root, run.params, "_as_published"))


def run_playoff_predictions(spark: SparkSession, root: str) -> DataFrame:
    players, params = _inputs(spark, root)
    run = fit_run(players, baseline(params))
    d = _run_dir(spark, root, run.params)
    persist_run(spark, run, d)
    return spark.read.parquet(posixpath.join(d, "predictions"))


def run_score_all_players(spark: SparkSession, root: str) -> DataFrame:
    """The baseline model, fitted on its training examples, applied to every example."""
    players, params = _inputs(spark, root)
    run = fit_run(players, baseline(params))
    scored = run.model.transform(run.data).select(
        "link", "team", "label", "prediction", "is_test").withColumnRenamed("is_test", "in_test")
    d = _run_dir(spark, root, run.params)
    run.model.write().overwrite().save(posixpath.join(d, "model"))
    out = overwrite_parquet(scored, posixpath.join(d, "scored_all"))
    run.release()
    return out


def run_feature_importance(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    players, params = _inputs(spark, root)
    p = baseline(params)
    run = fit_run(players, p)
    names = ml.feature_names(run.positions, p.n_components)
    importances = run.model.stages[-1].featureImportances.toArray()
    run.release()
    ranked = sorted(zip(names, (float(v) for v in importances)), key=lambda x: (-x[1], x[0]))
    rows = [(i + 1, n, v) for i, (n, v) in enumerate(ranked[:top])]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def sweep_group(ex: DataFrame, group: list[Params]) -> list[tuple[Run, float]]:
    """Runs that share one split (same share, seed and shuffle) share the split, the scaler
    and one component fit at the largest k; each run slices its leading k components and
    trains its own tree. Returns each run with the variance share its k components keep."""
    p0 = group[0]
    positions = ml.categories(ex, "pos")
    data = ml.model_input(split_examples(ex, p0), positions).persist()
    train = data.filter(~F.col("is_test")).withColumn("label_d", F.col("label").cast("double"))
    test = data.filter(F.col("is_test"))
    k_max = max(p.n_components for p in group)
    stat_model = Pipeline(stages=ml.stat_stages(k_max)).fit(train)
    ratios = stat_model.stages[-1].explainedVariance.toArray()
    projected_train = stat_model.transform(train).persist()
    n_train = train.count()
    out = []
    for p in group:
        head = Pipeline(stages=[ml.leading_components(p.n_components)]
                        + ml.tree_stages(positions, p.seed, ml.LEADING)).fit(projected_train)
        model = PipelineModel(stages=stat_model.stages + head.stages)
        predictions = model.transform(test)
        sc = ml.scores(predictions).select(
            F.lit(p.run_name).alias("run_name"), F.lit(n_train).cast("long").alias("n_train"),
            *[c for c in SCORE_COLUMNS if c not in ("run_name", "n_train")])
        out.append((Run(p, data, positions, model, predictions, sc),
                    float(sum(ratios[:p.n_components]))))
    projected_train.unpersist()
    return out


def run_component_sweep(spark: SparkSession, root: str) -> DataFrame:
    players, params = _inputs(spark, root)
    ex = ml.examples(players).persist()
    groups: dict = {}
    for p in params:
        groups.setdefault((p.split, p.seed, p.shuffle), []).append(p)
    parts = []
    for group in groups.values():
        runs = sweep_group(ex, group)
        for run, kept in runs:
            written = persist_run(spark, run, _run_dir(spark, root, run.params))
            parts.append(written.select(
                "run_name", F.lit(run.params.n_components).cast("long").alias("n_components"),
                F.lit(kept).alias("explained_variance"),
                *[c for c in SCORE_COLUMNS if c != "run_name"]))
        runs[0][0].data.unpersist()
    ex.unpersist()
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
