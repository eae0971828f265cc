"""Forecasts of players' stats for the next season, from how their seasons have followed one another.

Great seasons tend to be followed by lesser ones, and poor ones by better. For each stat a line through all
pairs of consecutive seasons of all players says by how much; a forecast is that line's value at the
player's latest season. The season just played is forecast from the ones before it, to test the method.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline import schemas
from courtline.plans.players import player_season_history
from courtline.site import DEFAULT_SITE, Site
from courtline.sources.tables import job_path, overwrite_parquet, read_table

DECIMALS = 4  # of a line's slope and offset, so that the order in which Spark adds does not show


def season_pairs(history: DataFrame, last: int) -> DataFrame:
    """link, season, stat, value and previous, the value in the player's season before, if there is one.
    Of several rows for one season the first counts."""
    one = (history.filter(F.col("season") <= last).groupBy("link", "season")
           .agg(F.min_by(F.struct(*schemas.STATS), "row_pos").alias("now")))
    before = F.lag("now").over(Window.partitionBy("link").orderBy("season"))
    stats = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(f"now.{s}").cast("double").alias("value"),
                               F.col(f"before.{s}").cast("double").alias("previous")) for s in schemas.STATS])
    return one.withColumn("before", before).select("link", "season", F.inline(stats))


def fit_lines(pairs: DataFrame, season: int) -> DataFrame:
    """season, stat, slope and offset for forecasts of `season`, from the seasons before it. A stat
    that never varied is repeated."""
    fitted = pairs.filter((F.col("season") < season) & F.col("previous").isNotNull()).groupBy("stat").agg(
        F.round(F.regr_slope("value", "previous"), DECIMALS).alias("slope"), F.round(F.regr_intercept("value", "previous"), DECIMALS).alias("offset"))
    every = pairs.sparkSession.createDataFrame([(season, s) for s in schemas.STATS], "season int, stat string")
    known = F.col("slope").isNotNull() & F.col("offset").isNotNull()
    return every.join(fitted, "stat", "left").select(
        "season", "stat", F.when(known, F.col("slope")).otherwise(1.0).alias("slope"), F.when(known, F.col("offset")).otherwise(0.0).alias("offset"))


def season_forecast(history: DataFrame, out_dir: str, season: int) -> DataFrame:
    """link, season, stat, forecast and actual: for `season`, which was played, and for the next one.

    Writes under `out_dir` the fitted `lines`, the `forecast`, and the `errors` on `season`: each
    stat's mean squared error, and the one of expecting every player's last season again.
    """
    pairs = overwrite_parquet(season_pairs(history, season), posixpath.join(out_dir, "seasons"))
    lines = overwrite_parquet(fit_lines(pairs, season).unionByName(fit_lines(pairs, season + 1)), posixpath.join(out_dir, "lines"))
    played = pairs.filter(F.col("season") == season)
    known = (played.filter("previous is not null").select("link", "season", "stat", F.col("previous").alias("latest"), F.col("value").alias("actual"))
             .unionByName(played.select("link", (F.col("season") + 1).alias("season"), "stat", F.col("value").alias("latest"),
                                        F.lit(None).cast("double").alias("actual"))))
    value = F.greatest(F.lit(0.0), F.col("offset") + F.col("slope") * F.col("latest"))
    value = F.when(F.col("stat").endswith("_pct"), F.least(F.lit(1.0), value)).otherwise(value)
    written = overwrite_parquet(known.join(F.broadcast(lines), ["season", "stat"])  # one line for each stat and season
                                .select("link", "season", "stat", value.alias("forecast"), "actual", "latest"), posixpath.join(out_dir, "forecast"))
    errors = written.filter("actual is not null").groupBy("stat").agg(
        F.count("*").alias("players"), F.avg(F.pow(F.col("forecast") - F.col("actual"), 2)).alias("error"),
        F.avg(F.pow(F.col("latest") - F.col("actual"), 2)).alias("error_of_repeating"))
    overwrite_parquet(errors, posixpath.join(out_dir, "errors"))
    return written.drop("latest")


def run_season_forecast(spark: SparkSession, root: str, site: Site = DEFAULT_SITE) -> DataFrame:
    return season_forecast(player_season_history(read_table(spark, root, "site_pages"), site), job_path(spark, root, "season_forecast"), site.season)
