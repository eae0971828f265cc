"""The playoff race: where each team stands in its conference on every day of the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.plans import players as player_stage
from courtline.plans import teams as team_stage
from courtline.site import DEFAULT_SITE, Site
from courtline.sources.tables import read_table
from courtline.streaming.monitors import standings_days, team_records

QUALIFYING = 8  # teams of each conference that go through


def playoff_race(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """One row for each team and day with a standings fetch: its share of wins, its place by that share in its
    conference, whether the place qualifies, and whether the team made the playoffs in the end.

    Teams with equal shares have the same place, so a tie can let more than eight through. Teams
    without a roster page have no known conference and take no part.
    """
    conference = player_stage.team_conference(pages, site)
    final = team_stage.team_table(pages, site)[0].select("league", "team", "in_playoff")
    games = F.col("wins") + F.col("losses")
    days = (team_records(standings_days(pages, site)).join(conference, ["league", "team"])
            .withColumn("win_share", F.coalesce(F.try_divide(F.col("wins").cast("double"), games), F.lit(0.0))))
    place = F.rank().over(Window.partitionBy("league", "day", "is_eastern").orderBy(F.desc("win_share")))
    return (days.withColumn("place", place).join(final, ["league", "team"], "left")
            .select("league", "day", "team", "is_eastern", "wins", "losses", "win_share", "place",
                    (F.col("place") <= QUALIFYING).alias("qualifies"), "in_playoff"))


def run_playoff_race(spark: SparkSession, root: str) -> DataFrame:
    return playoff_race(read_table(spark, root, "site_pages"))
