"""The player stage: roster, contract and player pages to the 46-column player table.

build_players reads the team table written by the team stage, lists the roster, contract
and player URLs it needs, records those without a good fetch, and joins four narrow
extractions on their keys:

    roster rows (league, team)  --inner-->  teams          playoff label
                                --left--->  conference     is_eastern
                                --left--->  stat lines     by link
                                --left--->  guaranteed     by (league, name)

Every side but the roster is one row per key, so no join multiplies rows. AQE turns a
join into a broadcast only when the runtime size of a side is under its threshold.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions import parse as P
from courtline.operators import extract
from courtline.plans import teams as team_stage
from courtline.site import DEFAULT_SITE, Site
from courtline.sources import crawl
from courtline.sources.tables import job_path, overwrite_parquet, read_table


def _pages(spark, root):
    return read_table(spark, root, "site_pages")


# --- rosters ----------------------------------------------------------------------------

def roster_pages(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    pattern = site.roster_pattern()
    return crawl.matching(crawl.latest_of(pages, pattern, is_latest), pattern, "league", "team")


def roster_rows(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    return extract.roster_rows(roster_pages(pages, site, is_latest).select("league", "team", "html"),
                               ["league", "team"], site.season)


def run_roster_rows(spark: SparkSession, root: str) -> DataFrame:
    return roster_rows(_pages(spark, root))


def team_conference(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    return roster_pages(pages, site, is_latest).select(
        "league", "team", extract.conference_flag(F.col("html"), F.col("league")).alias("is_eastern"))


def run_team_conference(spark: SparkSession, root: str) -> DataFrame:
    return team_conference(_pages(spark, root))


# --- contracts --------------------------------------------------------------------------

def contract_rows(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    pattern = site.contracts_pattern()
    latest = crawl.matching(crawl.latest_of(pages, pattern, is_latest), pattern, "league", "team")
    return extract.contract_rows(latest.select("league", "team", "html"), ["league", "team"])


def run_contract_rows(spark: SparkSession, root: str) -> DataFrame:
    return contract_rows(_pages(spark, root))


def _last_contract() -> F.Column:
    return F.max_by("amount", F.struct("team", "row_pos"))


def guaranteed_by_name(contracts: DataFrame) -> DataFrame:
    """One amount per (league, name): the row last in (team, row_pos) order wins."""
    return contracts.groupBy("league", "name").agg(_last_contract().alias("amount"))


def run_guaranteed_by_name(spark: SparkSession, root: str) -> DataFrame:
    return guaranteed_by_name(contract_rows(_pages(spark, root)))


def contract_name_conflicts(contracts: DataFrame) -> DataFrame:
    return (contracts.groupBy("league", "name").agg(
        F.count("*").alias("rows"), F.count_distinct("amount").alias("amounts"),
        _last_contract().alias("chosen"))
        .filter((F.col("rows") >= 2) & (F.col("amounts") >= 2)))


def run_contract_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return contract_name_conflicts(contract_rows(_pages(spark, root)))


def players_without_contract(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    roster = roster_rows(pages, site)
    contracts = contract_rows(pages, site).select("league", "name")
    return roster.join(contracts, ["league", "name"], "left_anti").select(
        "league", "team", "row_pos", "link", "name")


def run_players_without_contract(spark: SparkSession, root: str) -> DataFrame:
    return players_without_contract(_pages(spark, root))


# --- player pages -----------------------------------------------------------------------

def player_pages(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    pattern = site.player_pattern()
    return crawl.matching(crawl.latest_of(pages, pattern, is_latest), pattern, "link")


def player_stat_lines(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    return extract.stat_lines(player_pages(pages, site, is_latest).select("link", "html"),
                              site.season)


def run_player_stat_lines(spark: SparkSession, root: str) -> DataFrame:
    return player_stat_lines(_pages(spark, root))


def player_season_history(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    return extract.season_history(player_pages(pages, site).select("link", "html"))


def run_player_season_history(spark: SparkSession, root: str) -> DataFrame:
    return player_season_history(_pages(spark, root))


def multi_row_seasons(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    hist = player_season_history(pages, site).filter(F.col("season") == site.season)
    return (hist.groupBy("link").agg(F.count("*").alias("rows"),
                                     F.min_by("team_label", "row_pos").alias("first_label"))
            .filter(F.col("rows") > 1))


def run_multi_row_seasons(spark: SparkSession, root: str) -> DataFrame:
    return multi_row_seasons(_pages(spark, root))


# --- the player table -------------------------------------------------------------------

PLAYER_COLUMNS = schemas.PLAYER_COLUMNS


def stage_frontier(teams: DataFrame, roster: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """(url, kind, league) of every page the player stage reads for these teams."""
    t = teams.select("league", "team")
    team_pages = t.select(site.roster_url(F.col("league"), F.col("team")).alias("url"),
                          F.lit("roster").alias("kind"), "league").unionByName(
        t.select(site.contracts_url(F.col("league"), F.col("team")).alias("url"),
                 F.lit("contracts").alias("kind"), "league"))
    players = roster.join(t, ["league", "team"]).select(
        site.page_url(F.col("link")).alias("url"), F.lit("player").alias("kind"), "league")
    return team_pages.unionByName(players).groupBy("url", "kind").agg(
        F.min("league").alias("league"))


def stage_pages(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Latest good fetch of every page kind the stages read, reduced in one aggregation."""
    return crawl.latest_good(pages, site.stage_pattern())


def player_table(pages: DataFrame, teams: DataFrame, site: Site = DEFAULT_SITE,
                 is_latest: bool = False) -> DataFrame:
    """The 46-column player table for `teams`. Roster, contract and player pages are all
    taken from one reduction of the fetch table (skipped when `is_latest`)."""
    latest = pages if is_latest else stage_pages(pages, site)
    roster = roster_rows(latest, site, is_latest=True)
    team_keys = teams.select("league", "team", F.col("in_playoff").alias("playoff"))
    conference = team_conference(latest, site, is_latest=True)
    lines = player_stat_lines(latest, site, is_latest=True)
    money = guaranteed_by_name(contract_rows(latest, site, is_latest=True)).withColumnRenamed(
        "amount", "guaranteed")
    joined = (roster.join(team_keys, ["league", "team"])
              .join(conference, ["league", "team"], "left")
              .join(lines, "link", "left")
              .join(money, ["league", "name"], "left"))
    zero_long = F.lit(0).cast("long")
    cols = []
    for f in schemas.PLAYER_ROWS.fields:
        c = F.col(f.name)
        if f.name == "is_eastern" or f.name == "guaranteed":
            c = F.coalesce(c, zero_long)
        elif f.name == "in_season":
            c = F.coalesce(c, F.lit(False))
        elif f.name in schemas.ALL_STAT_COLUMNS:
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        cols.append(c.cast(f.dataType).alias(f.name))
    return joined.select(*cols)


def build_players(pages: DataFrame, stage_dir: str, site: Site = DEFAULT_SITE,
                  is_latest: bool = False) -> DataFrame:
    """Reads `team` from `stage_dir`, writes `player_frontier_unresolved` and `players`."""
    teams = pages.sparkSession.read.parquet(posixpath.join(stage_dir, "team"))
    latest = pages if is_latest else stage_pages(pages, site)
    frontier = stage_frontier(teams, roster_rows(latest, site, is_latest=True), site)
    unresolved = frontier.join(latest.select("url"), "url", "left_anti")
    overwrite_parquet(unresolved, posixpath.join(stage_dir, "player_frontier_unresolved"))
    return overwrite_parquet(player_table(latest, teams, site, is_latest=True),
                             posixpath.join(stage_dir, "players"))


def run_build_players(spark: SparkSession, root: str) -> DataFrame:
    """Both stages over one reduction of the fetch table, written once as the stage
    snapshot (this also cuts the lineage between the two stage jobs)."""
    stage_dir = job_path(spark, root, "stages")
    snapshot = overwrite_parquet(stage_pages(_pages(spark, root)),
                                 posixpath.join(stage_dir, "stage_pages"))
    team_stage.build_teams(snapshot, stage_dir, is_latest=True)
    return build_players(snapshot, stage_dir, is_latest=True)


def zero_stats(df: DataFrame) -> DataFrame:
    """Replace NULL/NaN/infinite stats by zero of the column's type."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in schemas.ALL_STAT_COLUMNS:
            c = P.zero_if_not_finite(c, f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)


def roster_moves(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Players listed on more than one team's latest roster page: trades the crawl has
    caught. One row per (link, league, team) listing such a player, with the number of
    rosters that list the link; counts are aggregated map-side, nothing is gathered."""
    roster = roster_rows(pages, site).select("link", "league", "team").distinct()
    counts = roster.groupBy("link").agg(F.count("*").alias("rosters")).filter(F.col("rosters") > 1)
    return roster.join(counts, "link").select("link", "league", "team", "rosters")


def run_roster_moves(spark: SparkSession, root: str) -> DataFrame:
    return roster_moves(_pages(spark, root))


def contract_history(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Guaranteed contract rows of every good fetch of the contract pages, not only the
    latest, to follow remaining guaranteed money over the season. Copies of a fetch are
    identical, so rows are parsed first and de-duplicated by (page_id, row_pos)."""
    pattern = site.contracts_pattern()
    fetches = crawl.matching(pages.filter(crawl.is_good()).filter(F.col("url").rlike(pattern)),
                             pattern, "league", "team").select(
        "page_id", "fetched_at", "league", "team", "html")
    rows = extract.contract_rows(fetches, ["page_id", "fetched_at", "league", "team"])
    return rows.dropDuplicates(["page_id", "row_pos"]).select(
        "league", "team", "page_id", "fetched_at", "row_pos", "link", "name", "amount")


def run_contract_history(spark: SparkSession, root: str) -> DataFrame:
    return contract_history(_pages(spark, root))
