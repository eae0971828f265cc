"""The team stage: standings and playoff pages to the team table.

build_teams reads each league's latest good standings page, keeps one row per team code,
and flags the teams whose full name appears on the league's latest good playoff page.
Rows whose wins or losses do not parse are quarantined to a side table, not dropped
silently.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators import extract
from courtline.site import DEFAULT_SITE, Site
from courtline.sources import crawl
from courtline.sources.tables import job_path, overwrite_parquet, read_table

TEAM_COLUMNS = ["league", "team", "name", "win", "loss", "in_playoff"]
MICROS_PER_DAY = 86_400_000_000


def standings_pages(pages: DataFrame, site: Site = DEFAULT_SITE, latest: bool = True) -> DataFrame:
    """Standings fetches with their league; only each URL's latest good one if `latest`."""
    pattern = site.standings_pattern()
    src = crawl.latest_good(pages, pattern) if latest else pages.filter(crawl.is_good()).filter(
        F.col("url").rlike(pattern))
    return crawl.matching(src, pattern, "league")


def standings_rows(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Team rows of every good standings fetch (each fetch once). Copies of a fetch are
    identical, so rows are parsed first and the parsed rows de-duplicated by
    (page_id, row_pos); html never crosses a shuffle."""
    fetches = standings_pages(pages, site, latest=False).select(
        "page_id", "league", "fetched_at", "html")
    return (extract.standings_rows(fetches, ["page_id", "league", "fetched_at"])
            .dropDuplicates(["page_id", "row_pos"])
            .select("page_id", "league", "fetched_at", "row_pos", "team", "name", "win", "loss"))


def run_standings_rows(spark: SparkSession, root: str) -> DataFrame:
    return standings_rows(read_table(spark, root, "site_pages"))


def playoff_pages(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    """Latest good playoff page of each league (`<lg>/playoffs/<LG>_<season>.html`)."""
    pattern = site.playoffs_pattern()
    latest = crawl.matching(crawl.latest_of(pages, pattern, is_latest), pattern, "league", "upper")
    return latest.filter(F.col("upper") == F.upper("league")).drop("upper")


def playoff_teams(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    return extract.playoff_names(playoff_pages(pages, site, is_latest), ["league"])


def run_playoff_teams(spark: SparkSession, root: str) -> DataFrame:
    return playoff_teams(read_table(spark, root, "site_pages"))


def latest_standings(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    """Team rows of each league's latest good standings page, with parse status."""
    pattern = site.standings_pattern()
    latest = crawl.matching(crawl.latest_of(pages, pattern, is_latest), pattern, "league").select(
        "league", "page_id", "fetched_at", "html")
    return extract.standings_rows(latest, ["league", "page_id", "fetched_at"])


def team_table(pages: DataFrame, site: Site = DEFAULT_SITE,
               is_latest: bool = False) -> tuple[DataFrame, DataFrame]:
    """(teams, quarantined standings rows).

    One team per league and code: the last valid row of the latest standings page wins.
    in_playoff is a mark join against the distinct playoff names of the same league.
    Standings and playoff pages come from one reduction of the fetch table.
    """
    if not is_latest:
        pages = crawl.latest_good(pages, site.patterns("standings", "playoffs"))
    rows = latest_standings(pages, site, is_latest=True)
    valid = F.col("win").isNotNull() & F.col("loss").isNotNull()
    quarantine = rows.filter(~valid)
    last = rows.filter(valid).groupBy("league", "team").agg(
        F.max_by(F.struct("name", "win", "loss"), "row_pos").alias("r"))
    flags = playoff_teams(pages, site, is_latest=True).withColumn("listed", F.lit(1).cast("long"))
    teams = (last.select("league", "team", "r.name", "r.win", "r.loss")
             .join(flags, ["league", "name"], "left")
             .select("league", "team", "name", "win", "loss",
                     F.coalesce("listed", F.lit(0).cast("long")).alias("in_playoff")))
    return teams, quarantine


def build_teams(pages: DataFrame, out_dir: str, site: Site = DEFAULT_SITE,
                is_latest: bool = False) -> DataFrame:
    """Writes `team` and `team_quarantine` under `out_dir`; returns the team table."""
    teams, quarantine = team_table(pages, site, is_latest)
    overwrite_parquet(quarantine, posixpath.join(out_dir, "team_quarantine"))
    return overwrite_parquet(teams.select(*TEAM_COLUMNS), posixpath.join(out_dir, "team"))


def run_build_teams(spark: SparkSession, root: str) -> DataFrame:
    return build_teams(read_table(spark, root, "site_pages"), job_path(spark, root, "stages"))


def unmatched_playoff_names(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    latest = crawl.latest_good(pages, site.patterns("standings", "playoffs"))
    teams, _ = team_table(latest, site, is_latest=True)
    return playoff_teams(latest, site, is_latest=True).join(
        teams.select("league", "name"), ["league", "name"], "left_anti")


def run_unmatched_playoff_names(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_playoff_names(read_table(spark, root, "site_pages"))


def standings_changes(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Each change of a team's record between consecutive good standings fetches of its
    league, the first sighting included (previous values NULL). The last row per code
    within a fetch stands for that fetch.

    A constantly refetched league gives each of its teams one row per fetch, so the
    previous record is found in two steps, as in the page change log: within the UTC day
    by a window keyed by (league, team, day), and across days from each day's last
    record, which is one row per day.
    """
    rows = standings_rows(pages, site).filter(F.col("win").isNotNull() & F.col("loss").isNotNull())
    per_fetch = rows.groupBy("league", "team", "page_id", "fetched_at").agg(
        F.max_by(F.struct("win", "loss"), "row_pos").alias("r")).select(
        "league", "team", "page_id", "fetched_at", "r.win", "r.loss",
        F.floor(F.unix_micros("fetched_at") / MICROS_PER_DAY).alias("day"))
    record = F.struct("win", "loss")
    in_day = Window.partitionBy("league", "team", "day").orderBy("fetched_at", "page_id")
    with_prev = per_fetch.withColumn("prev_in_day", F.lag(record).over(in_day))
    day_last = per_fetch.groupBy("league", "team", "day").agg(
        F.max_by(record, F.struct("fetched_at", "page_id")).alias("last"))
    by_day = Window.partitionBy("league", "team").orderBy("day")
    day_prev = day_last.select("league", "team", "day", F.lag("last").over(by_day).alias("prev_day"))
    prev = F.coalesce(F.col("prev_in_day"), F.col("prev_day"))
    seq = with_prev.join(day_prev, ["league", "team", "day"], "left").select(
        "league", "team", "page_id", "fetched_at", "win", "loss",
        prev["win"].alias("previous_win"), prev["loss"].alias("previous_loss"))
    return seq.filter(F.col("previous_win").isNull() | (F.col("win") != F.col("previous_win"))
                      | (F.col("loss") != F.col("previous_loss")))


def run_standings_changes(spark: SparkSession, root: str) -> DataFrame:
    return standings_changes(read_table(spark, root, "site_pages"))


def team_payroll(pages: DataFrame, site: Site = DEFAULT_SITE, is_latest: bool = False) -> DataFrame:
    """What each team of the team table pays for its wins: its payroll as the standings print it, the money
    it still guarantees, to how many players, and the cost of a win.

    A link that a contract page lists several times counts with its last row. Traded players count for
    every team whose page lists them, with that page's amount.
    """
    latest = crawl.latest_of(pages, site.patterns("standings", "contracts"), is_latest)
    standings = crawl.matching(latest, site.standings_pattern(), "league").select("league", "html")
    rows = extract.standings_rows(standings, ["league"], payroll=True)
    teams = (rows.filter(F.col("win").isNotNull() & F.col("loss").isNotNull()).groupBy("league", "team")
             .agg(F.max_by(F.struct("name", F.col("win").alias("wins"), "payroll"), "row_pos").alias("r"))
             .select("league", "team", "r.*"))
    listed = crawl.matching(latest, site.contracts_pattern(), "league", "team").select("league", "team", "html")
    owed = (extract.contract_rows(listed, ["league", "team"]).groupBy("league", "team", "link")
            .agg(F.max_by("amount", "row_pos").alias("amount")).groupBy("league", "team")
            .agg(F.sum("amount").alias("guaranteed"), F.count_if(F.col("amount") > 0).alias("players")))
    zero = F.lit(0).cast("long")
    return teams.join(owed, ["league", "team"], "left").select(
        "league", "team", "name", "wins", "payroll", F.coalesce("guaranteed", zero).alias("guaranteed"),
        F.coalesce("players", zero).alias("players"), F.try_divide(F.col("payroll").cast("double"), F.col("wins")).alias("cost_per_win"))


def run_team_payroll(spark: SparkSession, root: str) -> DataFrame:
    latest = crawl.latest_good(read_table(spark, root, "site_pages"), DEFAULT_SITE.patterns("standings", "contracts"))
    return team_payroll(overwrite_parquet(latest, job_path(spark, root, "payroll_pages")), is_latest=True)
