"""Players whose careers look alike, as replacements when one leaves or costs too much."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import ml
from courtline.sources.tables import read_table

BLOCK_ROWS = 4000  # rows of a league that one task compares with as many others
FOUND = "league string, link string, similar_link string, distance double"


def _by_link(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links in order, where each one's rows start, and all rows' stats."""
    rows = rows.sort_values("link", kind="stable")
    links, first = np.unique(rows["link"].to_numpy(object), return_index=True)
    return links, first, np.stack(rows["stats"].to_numpy())


def _nearest(players: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each link of `players` the k other links of `others` at the smallest distance."""
    found = []
    if len(players) and len(others):
        links, first, stats = _by_link(players)
        names, starts, values = _by_link(others)
        for link, own in zip(links, np.split(stats, first[1:])):
            least = np.full(len(values), np.inf)
            for row in own:
                np.minimum(least, ((values - row) ** 2).sum(1), out=least)
            distance = np.round(np.sqrt(np.minimum.reduceat(least, starts)), 6)
            distance[names == link] = np.inf
            best = np.argsort(distance, kind="stable")[:k]  # ties stay in the order of links
            found += [(players["league"].iloc[0], link, names[i], distance[i]) for i in best if distance[i] < np.inf]
    return pd.DataFrame(found, columns=["league", "link", "similar_link", "distance"])


def similar_players(players: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k players of the league with the most similar career stats, for every player.

    Stats are scaled by their standard deviation over the whole table. A player with several rows is as
    near to another as the nearest two of their rows; rows without any career stat are left out, and so
    are rows without a league or link. Ties go to the smaller link.

    A league is dealt into blocks by a hash of its rows, and every block meets every other in a task of
    its own that returns k players for each one. No task's size depends on how large a league is, and
    only these short lists are shuffled again.
    """
    ex = ml.examples(players)
    scaled = dict(zip(schemas.ALL_STAT_COLUMNS, ml.scaled_stat_columns(ml.stat_standard_deviations(ex))))
    rows = (ex.filter("league is not null and link is not null")
            .select("league", "link", F.array(*[scaled[c] for c in schemas.stat_columns("career")]).alias("stats"))
            .filter(F.exists("stats", lambda x: x != 0)).distinct())
    blocks = rows.groupBy("league").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    dealt = rows.join(blocks, "league").withColumn("block", F.pmod(F.xxhash64("link", "stats"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    asking = dealt.select("league", "link", "stats", F.col("block").alias("mine"), every.alias("theirs"))
    asked = dealt.select(*[F.col(c).alias(c) for c in ("league", "link", "stats")],  # columns apart from those of `asking`
                         F.col("block").alias("theirs"), every.alias("mine"))
    meeting = ["league", "mine", "theirs"]
    found = (asking.groupBy(*meeting).cogroup(asked.groupBy(*meeting))
             .applyInPandas(lambda a, b: _nearest(a, b, k), FOUND)
             .groupBy("league", "link", "similar_link").agg(F.min("distance").alias("distance")))
    rank = F.row_number().over(Window.partitionBy("league", "link").orderBy("distance", "similar_link"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("league", "link", "rank", "similar_link", "distance")


def run_similar_players(spark: SparkSession, root: str) -> DataFrame:
    return similar_players(read_table(spark, root, "player_rows"))


# --- reference SQL ----------------------------------------------------------------------

_CAREER = schemas.stat_columns("career")
SIMILAR_PLAYERS_SQL = (
    "WITH ex AS (SELECT DISTINCT * FROM player_rows), f AS (SELECT league, link, "
    + ", ".join(f"CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE ELSE 0.0 END AS {c}" for c in _CAREER)
    + " FROM ex), s AS (SELECT " + ", ".join(f"stddev_samp({c}) AS {c}" for c in _CAREER) + " FROM f), "
    "v AS (SELECT DISTINCT league, link, [" + ", ".join(f"coalesce(f.{c} / nullif(s.{c}, 0), 0.0)" for c in _CAREER)
    + "] AS stats FROM f, s WHERE " + " OR ".join(f"f.{c} != 0" for c in _CAREER) + """),
d AS (SELECT a.league, a.link, b.link AS similar_link, round(min(list_distance(a.stats, b.stats)), 6) AS distance
      FROM v a JOIN v b ON a.league = b.league AND a.link != b.link GROUP BY ALL)
SELECT league, link, row_number() OVER w AS rank, similar_link, distance
FROM d WINDOW w AS (PARTITION BY league, link ORDER BY distance, similar_link) QUALIFY rank <= 10""")
