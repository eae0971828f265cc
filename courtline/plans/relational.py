"""Jobs over the stage tables: cleaning, normalisation into the relational schema, key
checks, the warehouse reload and the flagship ranking query.

Inputs are `player_rows` (one wide row per roster entry, repeated rows included) and
`team_results` (team rows appended by repeated runs).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.functions import html as H
from courtline.functions import parse as P
from courtline.operators import quality
from courtline.sources.tables import job_path, overwrite_parquet, read_table


def _players(spark, root):
    return read_table(spark, root, "player_rows")


def _teams(spark, root):
    return read_table(spark, root, "team_results")


# --- cleaning ---------------------------------------------------------------------------

def clean_stats(players: DataFrame) -> DataFrame:
    """Every NULL, NaN or infinite stat becomes 0 of its type; other columns unchanged."""
    types = {f.name: f.dataType for f in players.schema.fields}
    return players.select(*[
        (P.zero_if_not_finite(F.col(c), types[c]) if c in schemas.ALL_STAT_COLUMNS else F.col(c))
        .alias(c) for c in players.columns])


def run_clean_stats(spark: SparkSession, root: str) -> DataFrame:
    return clean_stats(_players(spark, root))


def latest_team_results(teams: DataFrame) -> DataFrame:
    """The row with the greatest run_at per (league, team); equal run_at rows are copies."""
    cols = ["team", "league", "name", "win", "loss", "in_playoff", "run_at"]
    return (teams.groupBy("league", "team")
            .agg(F.max_by(F.struct(*cols), "run_at").alias("r")).select("r.*").select(*cols))


def run_latest_team_results(spark: SparkSession, root: str) -> DataFrame:
    return latest_team_results(_teams(spark, root))


# --- normalisation ----------------------------------------------------------------------

def normalize_teams(teams: DataFrame, players: DataFrame) -> DataFrame:
    """Latest result per team that has players; conference = max is_eastern of its players."""
    latest = latest_team_results(teams)
    conference = (players.filter(F.col("team").isNotNull())
                  .groupBy("league", "team").agg(F.max("is_eastern").alias("is_eastern")))
    return latest.join(conference, ["league", "team"]).select(
        "league",
        F.col("team").alias("team_code"), F.col("name").alias("team_name"),
        F.col("win").cast("int").alias("wins"), F.col("loss").cast("int").alias("loss"),
        F.col("in_playoff").cast("int").alias("playoff"),
        F.col("is_eastern").cast("int").alias("is_eastern"))


def normalize_players(players: DataFrame) -> DataFrame:
    return players.select(
        F.col("link").alias("id"), "name", "league", F.col("team").alias("team_code"),
        F.col("birth").cast("int").alias("birth_year"), F.col("age").cast("int").alias("age"),
        "number", F.col("pos").alias("possition"),
        P.int32_or_null(F.col("guaranteed")).alias("guaranteed"),
        F.col("height").cast("double").alias("height"),
        F.col("weight").cast("double").alias("weight"),
        F.col("exp").cast("double").alias("exp"))


def normalize_results(players: DataFrame, scope: str) -> DataFrame:
    """id and the 16 stats of one scope under the relational names, finite doubles."""
    cols = [F.col("link").alias("id")]
    for wide, rel in zip(schemas.stat_columns(scope), schemas.RELATIONAL_STATS):
        cols.append(P.zero_if_not_finite(F.col(wide).cast("double"), T.DoubleType()).alias(rel))
    return players.select(*cols)


def _write(spark: SparkSession, root: str, df: DataFrame, name: str) -> DataFrame:
    return overwrite_parquet(df, job_path(spark, root, "relational", name))


def run_normalize_teams(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, root, normalize_teams(_teams(spark, root), _players(spark, root)), "teams")


def run_normalize_players(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, root, normalize_players(_players(spark, root)), "players")


def run_normalize_season_results(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, root, normalize_results(_players(spark, root), "season"),
                  "current_season_result")


def run_normalize_career_results(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, root, normalize_results(_players(spark, root), "career"),
                  "current_career_result")


# --- checks -----------------------------------------------------------------------------

def run_duplicate_player_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_keys(_players(spark, root).select("link"), ["link"])


def run_duplicate_team_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_keys(_teams(spark, root).select("league", "team", "run_at"),
                                 ["league", "team", "run_at"])


def orphan_player_teams(players: DataFrame, teams: DataFrame) -> DataFrame:
    rows = players.select("link", "league", "team").distinct()
    return quality.missing_parents(rows, teams.select("league", "team"),
                                   ["league", "team"]).select("link", "league", "team")


def run_orphan_player_teams(spark: SparkSession, root: str) -> DataFrame:
    return orphan_player_teams(_players(spark, root), _teams(spark, root))


def type_conformance(players: DataFrame) -> DataFrame:
    return quality.unrepresentable_values(players, ["link", "team"], ["guaranteed"],
                                          schemas.ALL_STAT_COLUMNS)


def run_type_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Writes the failing player rows to a quarantine table, then reports the values."""
    players = _players(spark, root)
    failing = players.filter(F.size(quality.findings(players, ["guaranteed"], schemas.ALL_STAT_COLUMNS)) > 0)
    overwrite_parquet(failing, job_path(spark, root, "quarantine", "player_rows_untyped"))
    return type_conformance(players)


def namesake_players(players: DataFrame) -> DataFrame:
    trimmed = players.select("league", H.trim_space(F.col("name")).alias("name"), "link")
    return (trimmed.distinct().groupBy("league", "name").agg(F.count("*").alias("links"))
            .filter(F.col("links") >= 2))


def run_namesake_players(spark: SparkSession, root: str) -> DataFrame:
    return namesake_players(_players(spark, root))


def run_table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the input tables, one aggregation per table."""
    parts = []
    for name in ["site_pages", "crawl_targets", "team_results", "player_rows", "model_params"]:
        df = spark.read.parquet(posixpath.join(root, f"{name}.parquet"))
        parts.append(df.select(F.lit(name).alias("table_name"), F.count("*").alias("rows"),
                               F.lit(len(df.columns)).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- the flagship ranking ---------------------------------------------------------------

def rank_order() -> list:
    return [F.col("guaranteed").desc(), F.col("name").asc(), F.col("possition").asc(),
            F.col("g").asc(), F.col("exp").asc(), F.col("age").asc()]


def top_guaranteed(players: DataFrame, careers: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The k players with the most remaining guaranteed money.

    Candidates pair every player row p with every row c of the same link; identical
    (name, possition, g, exp, age, guaranteed) tuples count once. The pairing is never
    materialised in full: every p tuple yields at least one candidate and candidates of
    a smaller (guaranteed desc, name, possition) prefix sort first, so only p tuples whose
    prefix is among the k best prefixes can reach the top k. Those few tuples are joined
    to the distinct career games of their links, then ranked with a bounded top-k sort.
    """
    careers = players if careers is None else careers
    p = players.select(
        "link", F.col("name"), F.col("pos").alias("possition"),
        F.col("exp").cast("double").alias("exp"), F.col("age").cast("int").alias("age"),
        P.int32_or_null(F.col("guaranteed")).alias("guaranteed"),
    ).filter(F.col("guaranteed").isNotNull()).distinct()
    prefix = ["guaranteed", "name", "possition"]
    best_prefixes = (p.select(*prefix).distinct()
                     .orderBy(F.col("guaranteed").desc(), "name", "possition").limit(k))
    finalists = p.join(best_prefixes, prefix)
    games = careers.select("link", F.col("g_career").cast("double").alias("g")).distinct()
    candidates = finalists.join(games.join(finalists.select("link").distinct(), "link"), "link")
    return (candidates.select("name", "possition", "g", "exp", "age", "guaranteed").distinct()
            .orderBy(*rank_order()).limit(k))


def run_top_guaranteed(spark: SparkSession, root: str) -> DataFrame:
    return top_guaranteed(_players(spark, root))


# --- reference SQL ----------------------------------------------------------------------
# Standard SQL (DuckDB dialect) over the input tables registered under their own names,
# stating what the jobs above return. Tests compare each job with its statement.

def _finite_or_zero_sql(c: str) -> str:
    if schemas.stat_type(c).typeName() == "long":
        return f"coalesce({c}, 0) AS {c}"
    return f"CASE WHEN {c} IS NULL OR NOT isfinite({c}) THEN 0.0 ELSE {c} END AS {c}"


CLEAN_STATS_SQL = "SELECT " + ", ".join(
    _finite_or_zero_sql(c) if c in schemas.ALL_STAT_COLUMNS else c
    for c in schemas.PLAYER_COLUMNS) + " FROM player_rows"

LATEST_TEAM_RESULTS_SQL = """
SELECT team, league, name, win, loss, in_playoff, run_at
FROM (SELECT *, row_number() OVER (PARTITION BY league, team ORDER BY run_at DESC) AS rn
      FROM team_results)
WHERE rn = 1
"""

NAMESAKE_PLAYERS_SQL = """
SELECT league, trim(name) AS name, count(DISTINCT link) AS links
FROM player_rows GROUP BY league, trim(name) HAVING count(DISTINCT link) >= 2
"""

DUPLICATE_PLAYER_IDS_SQL = """
SELECT link, count(*) AS rows FROM player_rows GROUP BY link HAVING count(*) > 1
"""

DUPLICATE_TEAM_CODES_SQL = """
SELECT league, team, run_at, count(*) AS rows FROM team_results
GROUP BY league, team, run_at HAVING count(*) > 1
"""

ORPHAN_PLAYER_TEAMS_SQL = """
SELECT DISTINCT p.link, p.league, p.team FROM player_rows p
WHERE p.team IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM team_results t WHERE t.league = p.league AND t.team = p.team)
"""

NORMALIZE_TEAMS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league, team ORDER BY run_at DESC) AS rn
                 FROM team_results) WHERE rn = 1),
conf AS (SELECT league, team, max(is_eastern) AS is_eastern FROM player_rows
         WHERE team IS NOT NULL GROUP BY league, team)
SELECT l.league, l.team AS team_code, l.name AS team_name, CAST(l.win AS INTEGER) AS wins,
       CAST(l.loss AS INTEGER) AS loss, CAST(l.in_playoff AS INTEGER) AS playoff,
       CAST(c.is_eastern AS INTEGER) AS is_eastern
FROM latest l JOIN conf c ON l.league = c.league AND l.team = c.team
"""

NORMALIZE_PLAYERS_SQL = """
SELECT link AS id, name, league, team AS team_code, CAST(birth AS INTEGER) AS birth_year,
       CAST(age AS INTEGER) AS age, number, pos AS possition,
       CASE WHEN guaranteed BETWEEN -2147483648 AND 2147483647
            THEN CAST(guaranteed AS INTEGER) END AS guaranteed,
       CAST(height AS DOUBLE) AS height, CAST(weight AS DOUBLE) AS weight,
       CAST(exp AS DOUBLE) AS exp
FROM player_rows
"""


def _results_sql(scope: str) -> str:
    cols = []
    for wide, rel in zip(schemas.stat_columns(scope), schemas.RELATIONAL_STATS):
        x = f"CAST({wide} AS DOUBLE)"
        cols.append(f'CASE WHEN {x} IS NULL OR NOT isfinite({x}) THEN 0.0 ELSE {x} END AS "{rel}"')
    return "SELECT link AS id, " + ", ".join(cols) + " FROM player_rows"


NORMALIZE_SEASON_RESULTS_SQL = _results_sql("season")
NORMALIZE_CAREER_RESULTS_SQL = _results_sql("career")

TOP_GUARANTEED_SQL = """
SELECT DISTINCT p.name, p.pos AS possition, CAST(c.g_career AS DOUBLE) AS g,
       CAST(p.exp AS DOUBLE) AS exp, CAST(p.age AS INTEGER) AS age,
       CAST(p.guaranteed AS INTEGER) AS guaranteed
FROM player_rows p JOIN player_rows c ON p.link = c.link
WHERE p.guaranteed BETWEEN -2147483648 AND 2147483647
ORDER BY guaranteed DESC, name, possition, g, exp, age
LIMIT 10
"""

TABLE_SHAPES_SQL = """
SELECT 'site_pages' AS table_name, count(*) AS rows, 6 AS columns FROM site_pages
UNION ALL SELECT 'crawl_targets', count(*), 6 FROM crawl_targets
UNION ALL SELECT 'team_results', count(*), 7 FROM team_results
UNION ALL SELECT 'player_rows', count(*), 47 FROM player_rows
UNION ALL SELECT 'model_params', count(*), 5 FROM model_params
"""
