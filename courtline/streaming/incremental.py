"""Team and player tables maintained from the crawl stream by merging, not rebuilding.

Each micro-batch adds its good fetches to a page store (see `page_store`), which tells which URLs
gained a newer page. Only what those pages feed is read and worked out again:

* teams: the leagues whose standings or playoff page changed;
* players: the teams whose roster changed, whose entry in the team table appeared, vanished or
  changed its playoff flag, or that roster a player whose page or contract changed.

What is worked out again is appended whole, one row for each league or team with its entries inside, so a team
that leaves the standings, or a player who leaves a roster, is gone with the next row. After
each batch the tables equal a full rebuild over the rows read so far.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.plans import players as player_stage
from courtline.plans import teams as team_stage
from courtline.site import DEFAULT_SITE, Site
from courtline.streaming import page_store, store

TEAM = ["league", "team"]
LEAGUE_ROWS = T.StructType([
    T.StructField("league", T.StringType()),
    T.StructField("teams", T.ArrayType(T.StructType([
        T.StructField("team", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("win", T.LongType()),
        T.StructField("loss", T.LongType()),
        T.StructField("in_playoff", T.LongType())]))),
])
PLAYER_FIELDS = [f for f in schemas.PLAYER_ROWS.fields if f.name not in TEAM]
ROSTERS = T.StructType([
    T.StructField("league", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("players", T.ArrayType(T.StructType(PLAYER_FIELDS))),
])


def league_of(url: Column, site: Site) -> Column:
    """League slug of a standings, playoff, roster or contracts URL; NULL otherwise."""
    return F.when(site.kind(url).isin("standings", "playoffs", "roster", "contracts"), site.league(url))


def _entries(schema: T.StructType, name: str) -> Column:
    return F.collect_list(F.struct(*schema[name].dataType.elementType.fieldNames())).alias(name)


def run_teams_incremental(spark: SparkSession, root: str, files_per_batch: int | None = None,
                          source_path: str | None = None, site: Site = DEFAULT_SITE) -> DataFrame:
    d = store.stream_dir(spark, "teams_incremental", source_path or root)
    pages_dir, teams_dir = posixpath.join(d, "pages"), posixpath.join(d, "teams")

    def merge(batch: DataFrame, i: int) -> None:
        pages = (page_store.append_pages(batch, pages_dir, i, site.patterns("standings", "playoffs"))
                 .withColumn("league", league_of(F.col("url"), site)))
        leagues = pages.filter(F.col("batch") == i).select("league").distinct()
        teams, _ = team_stage.team_table(pages.join(leagues, "league", "left_semi").drop("league", "batch"), site, is_latest=True)
        store.append_batch(leagues.join(teams.groupBy("league").agg(_entries(LEAGUE_ROWS, "teams")), "league", "left"), teams_dir, i)

    stream = store.read_site_pages_stream(spark, root, files_per_batch, source_path)
    store.run_to_end(stream.writeStream.foreachBatch(merge), posixpath.join(d, "checkpoint"))
    return (store.newest(store.read_batches(spark, teams_dir, LEAGUE_ROWS), ["league"])
            .select("league", F.inline("teams")))


def changed_teams(pages: DataFrame, batch: int, stored: DataFrame, teams: DataFrame, site: Site) -> DataFrame:
    """(league, team) of the teams whose player rows the pages of one batch may change.

    `pages` is the page store, `stored` the player rows before the batch, and `teams` the team
    table of the leagues with a new page.
    """
    new = pages.filter(F.col("batch") == batch)
    pattern = site.roster_pattern()
    rosters = new.filter(F.col("url").rlike(pattern)).select(
        F.regexp_extract("url", pattern, 1).alias("league"), F.regexp_extract("url", pattern, 2).alias("team"))

    entries = stored.select(*TEAM, F.inline("players"))
    leagues = new.select(league_of(F.col("url"), site).alias("league")).filter("league is not null").distinct()
    flags = (entries.join(leagues, "league", "left_semi").groupBy(*TEAM).agg(F.max("playoff").alias("playoff"))
             .join(teams.select(*TEAM, "in_playoff"), TEAM, "full").filter(~F.col("playoff").eqNullSafe(F.col("in_playoff"))))

    pattern = site.player_pattern()
    links = new.filter(F.col("url").rlike(pattern)).select(F.regexp_extract("url", pattern, 1).alias("link"))

    # A contract page can change what any player of that name in the league is guaranteed.
    paying = (new.filter(F.col("url").rlike(site.contracts_pattern())).select(league_of(F.col("url"), site).alias("league")).distinct())
    contracts = (pages.filter(F.col("url").rlike(site.contracts_pattern())).withColumn("league", league_of(F.col("url"), site))
                 .join(paying, "league", "left_semi").drop("league", "batch"))
    money = player_stage.guaranteed_by_name(player_stage.contract_rows(contracts, site, is_latest=True))
    paid = (entries.join(paying, "league", "left_semi").join(money, ["league", "name"], "left")
            .filter(F.coalesce("amount", F.lit(0)) != F.col("guaranteed")))
    return (rosters.unionByName(flags.select(*TEAM)).unionByName(entries.join(links, "link", "left_semi").select(*TEAM))
            .unionByName(paid.select(*TEAM)).distinct())


def pages_of_teams(pages: DataFrame, wanted: DataFrame, site: Site) -> DataFrame:
    """What the player rows of the wanted teams are built from: their rosters, the pages of the
    players on them, and the contract pages of their leagues."""
    pattern = site.roster_pattern()
    keyed = pages.filter(F.col("url").rlike(pattern)).withColumns(
        {"league": F.regexp_extract("url", pattern, 1), "team": F.regexp_extract("url", pattern, 2)})
    rosters = keyed.join(wanted, TEAM, "left_semi").select(*pages.columns)
    urls = player_stage.roster_rows(rosters, site, is_latest=True).select(site.page_url(F.col("link")).alias("url"))
    contracts = (pages.filter(F.col("url").rlike(site.contracts_pattern())).withColumn("league", league_of(F.col("url"), site))
                 .join(wanted, "league", "left_semi").select(*pages.columns))
    return rosters.unionByName(contracts).unionByName(pages.join(urls, "url", "left_semi").select(*pages.columns))


def run_players_incremental(spark: SparkSession, root: str, files_per_batch: int | None = None,
                            source_path: str | None = None, site: Site = DEFAULT_SITE) -> DataFrame:
    d = store.stream_dir(spark, "players_incremental", source_path or root)
    pages_dir, changed_dir, players_dir = (posixpath.join(d, t) for t in ("pages", "changed", "players"))

    def merge(batch: DataFrame, i: int) -> None:
        s = batch.sparkSession
        pages = page_store.append_pages(batch, pages_dir, i, site.stage_pattern())
        stored = store.newest(store.read_batches(s, players_dir, ROSTERS, i), TEAM)
        leagues = (pages.filter(F.col("batch") == i).select(league_of(F.col("url"), site).alias("league"))
                   .filter("league is not null").distinct())

        def teams_of(leagues: DataFrame) -> DataFrame:
            listed = pages.filter(F.col("url").rlike(site.patterns("standings", "playoffs"))).withColumn("league", league_of(F.col("url"), site))
            return team_stage.team_table(listed.join(leagues, "league", "left_semi").drop("league", "batch"), site, is_latest=True)[0]

        store.append_batch(changed_teams(pages, i, stored, teams_of(leagues), site), changed_dir, i)
        wanted = store.read_batches(s, changed_dir, T.StructType(ROSTERS.fields[:2]), i + 1).filter(F.col("batch") == i).drop("batch")
        rows = player_stage.player_table(pages_of_teams(pages.drop("batch"), wanted, site), teams_of(wanted), site, is_latest=True)
        store.append_batch(wanted.join(rows.groupBy(*TEAM).agg(_entries(ROSTERS, "players")), TEAM, "left"), players_dir, i)

    stream = store.read_site_pages_stream(spark, root, files_per_batch, source_path)
    store.run_to_end(stream.writeStream.foreachBatch(merge), posixpath.join(d, "checkpoint"))
    return (store.newest(store.read_batches(spark, players_dir, ROSTERS), TEAM)
            .select(*TEAM, F.inline("players")).select(*schemas.PLAYER_COLUMNS))
