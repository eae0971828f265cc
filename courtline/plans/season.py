"""The whole season in one command: pages to tables, model, published tables and ranking.

    python -m courtline.plans.season FOLDER

The stages run one after the other, each on what the ones before it wrote. The first that fails
ends the run: nothing that comes after it is written, and its name is in the error.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans import model, players, relational, teams, warehouse
from courtline.sources.tables import Scratch, job_path, overwrite_parquet, read_table

NAMESPACE = "courtline_season"


class StageFailed(RuntimeError):
    """A stage of the season ended with an error, which is this one's cause."""


def run_stages(stages: list[tuple[str, Callable[[], list[tuple]]]]) -> list[tuple]:
    """Rows that the stages report, each with its stage's name before it."""
    report = []
    for name, stage in stages:
        try:
            report += [(name, *row) for row in stage()]
        except Exception as e:
            raise StageFailed(f"stage {name} failed: {e}") from e
    return report


def season_refresh(pages: DataFrame, params: list[model.Params], out_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Rebuilds all tables of the season from `pages`; returns one row for each table written.

    Under `out_dir`: `stages` with the team and player tables and what could not be read,
    `model` with the fitted model, its test predictions and its scores, `warehouse` with the relational
    tables, registered in `namespace` (players that break a key are in players_quarantine there), and
    `top_guaranteed`, the ranking of the players that were loaded.
    """
    spark = pages.sparkSession
    stage_dir = posixpath.join(out_dir, "stages")

    def table(name: str) -> DataFrame:
        return spark.read.parquet(posixpath.join(stage_dir, name))

    def build_teams() -> list[tuple]:
        snapshot = overwrite_parquet(players.stage_pages(pages), posixpath.join(stage_dir, "stage_pages"))
        return [("team", teams.build_teams(snapshot, stage_dir, is_latest=True).count(), 0)]

    def build_players() -> list[tuple]:
        return [("players", players.build_players(table("stage_pages"), stage_dir, is_latest=True).count(), 0)]

    def fit_model() -> list[tuple]:
        run = model.fit_run(table("players"), model.baseline(params))
        model.persist_run(spark, run, posixpath.join(out_dir, "model"))
        return []

    def publish() -> list[tuple]:
        one_run = table("team").withColumn("run_at", F.current_timestamp())
        with Scratch(spark) as scratch:
            load = warehouse.checked_tables(one_run, table("players"), scratch.save)
            loaded = warehouse.reload_namespace(load, namespace, posixpath.join(out_dir, "warehouse"))
            return [tuple(row) for row in loaded.collect()]

    def rank() -> list[tuple]:
        listed = spark.table(f"{namespace}.players").withColumnsRenamed({"id": "link", "possition": "pos"})
        careers = spark.table(f"{namespace}.current_career_result").withColumnsRenamed({"id": "link", "g": "g_career"})
        overwrite_parquet(relational.top_guaranteed(listed, careers), posixpath.join(out_dir, "top_guaranteed"))
        return []

    report = run_stages([("team", build_teams), ("players", build_players), ("ml", fit_model),
                         ("write_into_database", publish), ("top_guaranteed", rank)])
    return spark.createDataFrame(report, "stage string, table_name string, loaded long, quarantined long")


def run_season_refresh(spark: SparkSession, root: str) -> DataFrame:
    return season_refresh(read_table(spark, root, "site_pages"), model.read_params(spark, root), job_path(spark, root, "season"))


if __name__ == "__main__":
    run_season_refresh(SparkSession.builder.appName("season refresh").getOrCreate(), sys.argv[1]).show(truncate=False)
