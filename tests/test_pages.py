"""Page jobs against the plain-Python parser, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from courtline.plans import frontier, players, teams
from courtline.sources.tables import read_table
from tests import bruteforce
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_build_teams(spark, scale):
    root = data_dir(scale)
    got, _ = teams.team_table(read_table(spark, root, "site_pages"))
    assert_same(spark_rows(got.select(*teams.TEAM_COLUMNS)), bruteforce.build_teams(root))


@pytest.mark.parametrize("scale", SCALES)
def test_playoff_teams(spark, scale):
    root = data_dir(scale)
    got = teams.playoff_teams(read_table(spark, root, "site_pages"))
    assert_same(spark_rows(got.select("league", "name")), bruteforce.playoff_teams(root))


@pytest.mark.parametrize("scale", SCALES)
def test_roster_rows(spark, scale):
    root = data_dir(scale)
    got = players.roster_rows(read_table(spark, root, "site_pages"))
    assert_same(spark_rows(got), bruteforce.roster_rows(root))


@pytest.mark.parametrize("scale", SCALES)
def test_contract_rows(spark, scale):
    root = data_dir(scale)
    got = players.contract_rows(read_table(spark, root, "site_pages"))
    assert_same(spark_rows(got), bruteforce.contract_rows(root))


@pytest.mark.parametrize("scale", SCALES)
def test_stat_lines(spark, scale):
    root = data_dir(scale)
    got = players.player_stat_lines(read_table(spark, root, "site_pages"))
    assert_same(spark_rows(got), bruteforce.stat_lines(root))


@pytest.mark.parametrize("scale", SCALES)
def test_season_history(spark, scale):
    root = data_dir(scale)
    got = players.player_season_history(read_table(spark, root, "site_pages"))
    assert_same(spark_rows(got), bruteforce.season_history(root))


def test_standings_rows_keep_every_good_fetch(spark, root):
    rows = teams.standings_rows(read_table(spark, root, "site_pages"))
    per_fetch = rows.groupBy("page_id").count().collect()
    assert len(per_fetch) > 1
    assert rows.filter("row_pos < 0").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_build_players(spark, scale):
    root = data_dir(scale)
    pages = read_table(spark, root, "site_pages")
    got = players.player_table(pages, teams.team_table(pages)[0])
    assert_same(spark_rows(got), bruteforce.build_players(root))


@pytest.mark.parametrize("scale", SCALES)
def test_page_frontier(spark, scale):
    root = data_dir(scale)
    got = frontier.page_frontier(read_table(spark, root, "site_pages"),
                                 read_table(spark, root, "crawl_targets"))
    assert_same(spark_rows(got), bruteforce.page_frontier(root))
