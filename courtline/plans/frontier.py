"""The crawl frontier: which URLs the jobs need, and how the store covers them.

page_frontier starts from the active crawl targets of the season, adds the roster and
contract page of every team on each league's latest standings page, and every player
linked from those rosters. The other jobs compare the frontier with the store.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import extract
from courtline.plans import players as player_stage
from courtline.plans import teams as team_stage
from courtline.site import DEFAULT_SITE, Site
from courtline.sources import crawl
from courtline.sources.fetch import append_fetches, fetch_urls
from courtline.sources.tables import job_path, overwrite_parquet, read_table


def page_frontier(pages: DataFrame, targets: DataFrame, site: Site = DEFAULT_SITE,
                  is_latest: bool = False) -> DataFrame:
    """(url, kind, league): one row per URL, league = smallest slug that led to it.
    With `is_latest`, `pages` already holds one latest good fetch per URL."""
    active = (targets.filter(F.col("active") & (F.col("season") == site.season))
              .select("league", "root_url").distinct())
    leagues = active.select("league").distinct()
    roots = active.select(F.col("root_url").alias("url"), F.lit("standings").alias("kind"), "league")
    playoffs = leagues.select(site.playoffs_url(F.col("league")).alias("url"),
                              F.lit("playoffs").alias("kind"), "league")
    latest = crawl.latest_of(pages, site.patterns("standings", "playoffs", "roster"), is_latest)
    teams, _ = team_stage.team_table(latest, site, is_latest=True)
    teams = teams.join(leagues, "league", "left_semi").select("league", "team")
    rosters = teams.select(site.roster_url(F.col("league"), F.col("team")).alias("url"),
                           F.lit("roster").alias("kind"), "league")
    contracts = teams.select(site.contracts_url(F.col("league"), F.col("team")).alias("url"),
                             F.lit("contracts").alias("kind"), "league")
    roster_rows = player_stage.roster_rows(latest, site, is_latest=True).join(
        teams, ["league", "team"], "left_semi")
    players = roster_rows.select(site.page_url(F.col("link")).alias("url"),
                                 F.lit("player").alias("kind"), "league")
    every = roots.unionByName(playoffs).unionByName(rosters).unionByName(contracts).unionByName(players)
    return every.groupBy("url").agg(F.min_by("kind", "league").alias("kind"),
                                    F.min("league").alias("league"))


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "site_pages"), read_table(spark, root, "crawl_targets")


def run_page_frontier(spark: SparkSession, root: str) -> DataFrame:
    return page_frontier(*_inputs(spark, root))


def frontier_lookup(pages: DataFrame, targets: DataFrame, site: Site = DEFAULT_SITE,
                    is_latest: bool = False) -> DataFrame:
    """Each frontier URL with the page to read, or found = false. The frontier and the lookup
    both read each URL's latest good fetch; `is_latest` says that `pages` holds just these."""
    best = pages if is_latest else crawl.latest_good(pages)
    frontier = page_frontier(best, targets, site, is_latest=True)
    return frontier.join(best, "url", "left").select(
        "url", "kind", "league", F.col("page_id").isNotNull().alias("found"), "page_id", "html")


def run_frontier_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The fetch table is reduced once and written; frontier and lookup read the result."""
    pages, targets = _inputs(spark, root)
    latest = overwrite_parquet(crawl.latest_good(pages), job_path(spark, root, "lookup_pages"))
    return frontier_lookup(latest, targets, is_latest=True)


def crawl_gaps(pages: DataFrame, targets: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    frontier = page_frontier(pages, targets, site)
    good = crawl.latest_good(pages, with_html=False).select("url")
    gaps = frontier.join(good, "url", "left_anti")
    tried = crawl.latest_any(pages.join(gaps.select("url"), "url", "left_semi"))
    return gaps.join(tried, "url", "left").select(
        "url", "kind", "league", F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
        "last_status")


def run_crawl_gaps(spark: SparkSession, root: str) -> DataFrame:
    return crawl_gaps(*_inputs(spark, root))


def orphan_player_pages(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Player pages with a good fetch that no current roster links."""
    pattern = site.player_pattern()
    fetched = crawl.matching(crawl.latest_good(pages, pattern, with_html=False), pattern, "link")
    rostered = player_stage.roster_rows(pages, site).select("link")
    return fetched.join(rostered, "link", "left_anti").select("url", "fetched_at")


def run_orphan_player_pages(spark: SparkSession, root: str) -> DataFrame:
    return orphan_player_pages(read_table(spark, root, "site_pages"))


def approx_distinct_players(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Distinct rostered links per league. Rosters are small beside their pages, so the
    count is exact: one distinct over narrow rows, whatever a league's size."""
    links = player_stage.roster_rows(pages, site).select("league", "link").distinct()
    return links.groupBy("league").agg(F.count("link").cast("double").alias("players"))


def run_approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_players(read_table(spark, root, "site_pages"))


def player_page_freshness(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """How old each rostered player's page was when a roster last listed the player: one row per
    link, with a negative age where the player page is newer and none where it was never fetched.
    Only roster pages are read in full; of player pages the latest good fetch's time is enough."""
    pattern = site.roster_pattern()
    rosters = crawl.matching(crawl.latest_good(pages, pattern), pattern, "league", "team")
    listed = (extract.roster_rows(rosters.select("league", "team", "fetched_at", "html"), ["fetched_at"], site.season)
              .groupBy("link").agg(F.max("fetched_at").alias("roster_fetched_at")))
    fetched = crawl.latest_good(pages, site.player_pattern(), with_html=False).select(
        "url", F.col("fetched_at").alias("page_fetched_at"))
    age = (F.unix_micros("roster_fetched_at") - F.unix_micros("page_fetched_at")) / 1e6
    return (listed.join(fetched, site.page_url(F.col("link")) == F.col("url"), "left")
            .select("link", "roster_fetched_at", "page_fetched_at", age.alias("age_seconds")))


def run_player_page_freshness(spark: SparkSession, root: str) -> DataFrame:
    return player_page_freshness(read_table(spark, root, "site_pages"))


def league_coverage(pages: DataFrame, targets: DataFrame, site: Site = DEFAULT_SITE,
                    is_latest: bool = False) -> DataFrame:
    """How complete each league's tables are: teams on its standings page, rostered players, and
    those among them with a row for this season and with a contract in the league. Leagues
    come from active targets, standings and rosters; one without pages has four zeros."""
    latest = crawl.latest_of(pages, site.patterns("standings", "roster", "contracts", "player"), is_latest)
    standings = crawl.matching(latest, site.standings_pattern(), "league").select("league", "html")
    teams = (extract.standings_rows(standings, ["league"]).groupBy("league")
             .agg(F.count_distinct("team").alias("teams")))
    roster = player_stage.roster_rows(latest, site, is_latest=True).select("league", "link", "name").distinct()
    contracts = (player_stage.contract_rows(latest, site, is_latest=True).select("league", "name").distinct()
                 .withColumn("paid", F.lit(True)))
    seasons = (extract.season_history(player_stage.player_pages(latest, site, is_latest=True).select("link", "html"))
               .filter(F.col("season") == site.season).select("link").distinct().withColumn("played", F.lit(True)))
    players = (roster.join(contracts, ["league", "name"], "left").groupBy("league", "link").agg(F.max("paid").alias("paid"))
               .join(seasons, "link", "left").groupBy("league")
               .agg(F.count("*").alias("players"), F.count("played").alias("with_season"), F.count("paid").alias("with_contract")))
    active = targets.filter(F.col("active") & (F.col("season") == site.season)).select("league")
    leagues = active.unionByName(standings.select("league")).unionByName(players.select("league")).distinct()
    return leagues.join(teams, "league", "left").join(players, "league", "left").select(
        "league", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("teams", "players", "with_season", "with_contract")])


def run_league_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The pages are reduced to each URL's latest good fetch once, for all four kinds."""
    pages, targets = _inputs(spark, root)
    latest = overwrite_parquet(player_stage.stage_pages(pages), job_path(spark, root, "coverage_pages"))
    return league_coverage(latest, targets, is_latest=True)


def fetch_frontier_pages(pages: DataFrame, targets: DataFrame, store_dir: str, run_id: str,
                         site: Site = DEFAULT_SITE, retries: int = 2, backoff: float = 0.1,
                         fetch=None) -> DataFrame:
    """Fetches every frontier URL and appends each attempt to the crawl store at
    `store_dir`; returns this run's fetch rows."""
    frontier = page_frontier(pages, targets, site).select("url")
    kwargs = {"fetch": fetch} if fetch is not None else {}
    fetches = fetch_urls(frontier, retries=retries, backoff=backoff, **kwargs)
    return append_fetches(fetches, store_dir, run_id)


def run_fetch_frontier_pages(spark: SparkSession, root: str) -> DataFrame:
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return fetch_frontier_pages(*_inputs(spark, root), job_path(spark, root, "crawl_store"), run_id)
