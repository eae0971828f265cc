"""Streams fed in arrival order, one file per micro-batch, stopped and resumed midway.

The site_pages table is cut into files by received_at, so fetches that arrived days late
land in later batches, and redelivered copies arrive again. Each stream's final table
must equal its batch counterpart over the whole table.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtline.plans import players, teams
from courtline.sources.tables import read_table
from courtline.streaming import incremental, monitors, store
from tests.compare import assert_same, spark_rows

N_FILES = 6


@pytest.fixture(scope="module")
def arrival_files(root):
    """site_pages cut into N_FILES parts by arrival time (a scratch copy)."""
    parts_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = pd.read_parquet(os.path.join(root, "site_pages.parquet")).sort_values("received_at")
    size = -(-len(pages) // N_FILES)
    names = []
    for i in range(N_FILES):
        name = os.path.join(parts_dir, f"part-{i:03d}.parquet")
        pages.iloc[i * size:(i + 1) * size].to_parquet(name, index=False)
        names.append(name)
    return names


def run_in_two_sessions(spark, job, files):
    """Feed half the files, stop, add the rest, resume from the checkpoint."""
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, source)
    first = job(spark, "", files_per_batch=1, source_path=source)
    first.count()
    for f in files[half:]:
        shutil.copy(f, source)
    return job(spark, "", files_per_batch=1, source_path=source)


def test_teams_incremental_equals_build(spark, root, arrival_files):
    got = run_in_two_sessions(spark, incremental.run_teams_incremental, arrival_files)
    expected, _ = teams.team_table(read_table(spark, root, "site_pages"))
    assert_same(spark_rows(got), spark_rows(expected.select(*teams.TEAM_COLUMNS)))


def test_players_incremental_equals_build(spark, root, arrival_files):
    got = run_in_two_sessions(spark, incremental.run_players_incremental, arrival_files)
    pages = read_table(spark, root, "site_pages")
    expected = players.player_table(pages, teams.team_table(pages)[0])
    assert_same(spark_rows(got), spark_rows(expected))


def test_standings_daily_equals_batch(spark, root, arrival_files):
    got = run_in_two_sessions(spark, monitors.run_standings_daily, arrival_files)
    batch = read_table(spark, root, "site_pages")
    expected = monitors.team_records(monitors.standings_days(batch))
    assert_same(spark_rows(got), spark_rows(expected))
    assert got.select("league", "day").distinct().count() > 1


def test_standings_log_ends_with_the_table(spark, arrival_files):
    """Days are logged when they are over, again when a late fetch corrects them, and at the end."""
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(arrival_files[0], source)
    for files in (arrival_files[1:4], arrival_files[4:], []):
        table = monitors.run_standings_daily(spark, "", files_per_batch=1, source_path=source)
        log = monitors.read_standings_log(spark, source)
        assert_same(spark_rows(monitors.team_records(store.newest(log, monitors.DAY, monitors.LATEST))), spark_rows(table))
        for f in files:
            shutil.copy(f, source)
    entries = log.select("league", "day", "page_id", "batch")
    assert entries.dropDuplicates(["league", "day", "page_id"]).count() == entries.count()  # only changes are logged
    days = entries.groupBy("day").agg(F.min("batch").alias("first"))
    assert days.select("first").distinct().count() > 2  # while the stream runs, not all at its end
