"""Streaming monitors over the crawl: hourly fetch health and daily standings history.

hourly_fetch_counts appends one small row for each fetch and counts every fetch once, however
late or often it arrives.

standings_daily appends, for each league and UTC day in a batch, that day's latest good standings fetch with
the records on it; the table is the latest of these. Days are logged once they are over, and
again when a later arrival changes them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions import html as H
from courtline.operators import extract
from courtline.site import DEFAULT_SITE, Site
from courtline.sources import crawl
from courtline.streaming import store

MICROS_PER_HOUR, MICROS_PER_DAY = 3_600_000_000, 86_400_000_000

FETCH_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("failure", T.BooleanType()),
    T.StructField("cut_off", T.BooleanType()),
])


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def fetch_facts(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """What the hourly counts need of each fetch."""
    return pages.select(
        "page_id", utc_hour(F.col("fetched_at")).alias("window_start"),
        site.kind(F.col("url")).alias("kind"), (F.col("http_status") != 200).alias("failure"),
        ((F.col("http_status") == 200) & ~H.is_complete(F.col("html"))).alias("cut_off"))


def hourly_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("window_start", "kind").agg(
        F.count("*").alias("fetches"), F.count_if("failure").alias("failures"),
        F.count_if("cut_off").alias("truncated"))


def run_hourly_fetch_counts(spark: SparkSession, root: str, files_per_batch: int | None = None,
                            source_path: str | None = None) -> DataFrame:
    d = store.stream_dir(spark, "hourly_fetch_counts", source_path or root)
    fetches = posixpath.join(d, "fetches")
    stream = fetch_facts(store.read_site_pages_stream(spark, root, files_per_batch, source_path))
    store.run_to_end(stream.writeStream.foreachBatch(lambda batch, i: store.append_batch(batch, fetches, i)),
                     posixpath.join(d, "checkpoint"))
    return hourly_counts(store.read_batches(spark, fetches, FETCH_SCHEMA).dropDuplicates(["page_id"]))


# --- daily standings --------------------------------------------------------------------

DAY_SCHEMA = T.StructType([
    T.StructField("league", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("teams", T.ArrayType(T.StructType([
        T.StructField("team", T.StringType()),
        T.StructField("wins", T.LongType()),
        T.StructField("losses", T.LongType())]))),
])
DAY, LATEST = ["league", "day"], ["fetched_at", "page_id"]


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def standings_days(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """One row for each league and UTC day with a good standings fetch: the day's latest, and its
    teams as the team stage reads them (valid rows, the last one for each code), if any."""
    pattern = site.standings_pattern()
    good = crawl.matching(pages.filter(crawl.is_good()).filter(F.col("url").rlike(pattern)),
                          pattern, "league").withColumn("day", utc_day(F.col("fetched_at")))
    best = good.groupBy(*DAY).agg(F.max_by(F.struct("page_id", "fetched_at", "html"), crawl.fetch_order()).alias("b"))
    best = best.select(*DAY, "b.page_id", "b.fetched_at", "b.html")
    rows = extract.standings_rows(best, DAY).filter(F.col("win").isNotNull() & F.col("loss").isNotNull())
    teams = (rows.groupBy(*DAY, "team").agg(F.max_by(F.struct(F.col("win").alias("wins"), F.col("loss").alias("losses")), "row_pos").alias("r"))
             .groupBy(*DAY).agg(F.collect_list(F.struct("team", "r.wins", "r.losses")).alias("teams")))
    return best.join(teams, DAY, "left").select(*DAY_SCHEMA.fieldNames())


def team_records(days: DataFrame) -> DataFrame:
    """league, day, team, wins, losses and fetched_at for each team of each day."""
    return days.select(*DAY, "fetched_at", F.inline("teams")).select(*DAY, "team", "wins", "losses", "fetched_at")


def _logged(spark: SparkSession, d: str, before: int | None = None, closed_before: int | None = None) -> DataFrame:
    return (store.read_batches(spark, posixpath.join(d, "log"), DAY_SCHEMA, before)
            .unionByName(store.read_batches(spark, posixpath.join(d, "closing"), DAY_SCHEMA, closed_before)))


def read_standings_log(spark: SparkSession, source: str) -> DataFrame:
    """Every entry that standings_daily has logged for the input in `source`, with its `batch`."""
    return _logged(spark, store.stream_dir(spark, "standings_daily", source))


def run_standings_daily(spark: SparkSession, root: str, files_per_batch: int | None = None,
                        source_path: str | None = None) -> DataFrame:
    """The records of every day seen. While it runs, each batch logs the days that are over, that is,
    before the latest day seen; when all input is read, the rest is logged too. A day
    is logged again when a later fetch of it arrives."""
    d = store.stream_dir(spark, "standings_daily", source_path or root)
    days_dir = posixpath.join(d, "days")

    def days(s: SparkSession, before: int | None = None) -> DataFrame:
        return store.newest(store.read_batches(s, days_dir, DAY_SCHEMA, before), DAY, LATEST).drop("batch")

    def log(now: DataFrame, logged: DataFrame, name: str, i: int) -> None:
        store.append_batch(now.join(logged, [*DAY, *LATEST], "left_anti"), posixpath.join(d, name), i)

    def add(batch: DataFrame, i: int) -> None:
        store.append_batch(standings_days(batch), days_dir, i)
        now = days(batch.sparkSession, i + 1)
        latest = now.agg(F.max("day")).first()[0]
        log(now.filter(F.col("day") < F.lit(latest)), _logged(batch.sparkSession, d, i, i), "log", i)

    stream = store.read_site_pages_stream(spark, root, files_per_batch, source_path)
    last = store.run_to_end(stream.writeStream.foreachBatch(add), posixpath.join(d, "checkpoint"))
    if last is not None:
        log(days(spark), _logged(spark, d, last + 1, last), "closing", last)
    return team_records(days(spark))
