"""Declared schemas of the input tables and the column vocabularies every stage shares.

Reading with a declared schema (instead of inferring it) keeps a job's plan stable when a
file in the store was written by a different producer, and lets the Parquet reader prune
columns before any row is decoded.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen per-game statistics printed on a player page, in page order, as their
# `data-stat` attribute names. `g` (games) and `gs` (games started) are counts.
STATS = [
    "g", "gs", "mp_per_g", "fg_pct", "fg3_pct", "fg2_pct", "efg_pct", "ft_pct",
    "orb_per_g", "drb_per_g", "ast_per_g", "stl_per_g", "blk_per_g", "tov_per_g",
    "pf_per_g", "pts_per_g",
]
INTEGER_STATS = {"g", "gs"}

# Database column names of the same sixteen statistics, in the same order, as the
# relational result tables spell them.
RELATIONAL_STATS = [
    "g", "gs", "mp", "fgperc", "3pperc", "2pperc", "efgperc", "ftperc",
    "orb", "drb", "ast", "stl", "blk", "tov", "pf", "pts",
]

SCOPES = ("season", "career")


def stat_columns(scope: str) -> list[str]:
    """Wide-table names of the sixteen stats of one scope, e.g. `fg_pct_season`."""
    return [f"{s}_{scope}" for s in STATS]


ALL_STAT_COLUMNS = stat_columns("season") + stat_columns("career")


def stat_type(name: str) -> T.DataType:
    base = name.rsplit("_", 1)[0] if name.endswith(("_season", "_career")) else name
    return T.LongType() if base in INTEGER_STATS else T.DoubleType()


SITE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

CRAWL_TARGETS = T.StructType([
    T.StructField("league", T.StringType()),
    T.StructField("league_name", T.StringType()),
    T.StructField("season", T.LongType()),
    T.StructField("root_url", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("active", T.BooleanType()),
])

TEAM_RESULTS = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("win", T.LongType()),
    T.StructField("loss", T.LongType()),
    T.StructField("in_playoff", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
])

PLAYER_ATTRIBUTES = T.StructType([
    T.StructField("link", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("playoff", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.LongType()),
    T.StructField("birth", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("exp", T.DoubleType()),
    T.StructField("is_eastern", T.LongType()),
    T.StructField("in_season", T.BooleanType()),
    T.StructField("guaranteed", T.LongType()),
])

PLAYER_ROWS = T.StructType(
    list(PLAYER_ATTRIBUTES.fields)
    + [T.StructField(c, stat_type(c)) for c in ALL_STAT_COLUMNS]
)
PLAYER_COLUMNS = [f.name for f in PLAYER_ROWS.fields]

MODEL_PARAMS = T.StructType([
    T.StructField("run_name", T.StringType()),
    T.StructField("split", T.DoubleType()),
    T.StructField("seed", T.LongType()),
    T.StructField("shuffle", T.BooleanType()),
    T.StructField("n_components", T.LongType()),
])

TABLES = {
    "site_pages": SITE_PAGES,
    "crawl_targets": CRAWL_TARGETS,
    "team_results": TEAM_RESULTS,
    "player_rows": PLAYER_ROWS,
    "model_params": MODEL_PARAMS,
}

# Relational schema of the warehouse: names and types as the database declares them.
RELATIONAL_TEAMS = T.StructType([
    T.StructField("league", T.StringType()),
    T.StructField("team_code", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("wins", T.IntegerType()),
    T.StructField("loss", T.IntegerType()),
    T.StructField("playoff", T.IntegerType()),
    T.StructField("is_eastern", T.IntegerType()),
])

RELATIONAL_PLAYERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("team_code", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("number", T.StringType()),
    T.StructField("possition", T.StringType()),
    T.StructField("guaranteed", T.IntegerType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("exp", T.DoubleType()),
])

RELATIONAL_RESULTS = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in RELATIONAL_STATS]
)
