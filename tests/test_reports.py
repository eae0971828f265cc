"""Reports derived from the page jobs, against the plain-Python parser; approximate
jobs against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from courtline.plans import frontier, players, race, teams
from courtline.sources.tables import read_table
from tests import bruteforce
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def pages_of(spark, root):
    return read_table(spark, root, "site_pages")


@pytest.mark.parametrize("scale", SCALES)
def test_team_conference(spark, scale):
    root = data_dir(scale)
    got = players.team_conference(pages_of(spark, root))
    assert_same(spark_rows(got), [(lg, t, f) for (lg, t), f in bruteforce.conference(root).items()])


@pytest.mark.parametrize("scale", SCALES)
def test_guaranteed_and_conflicts(spark, scale):
    root = data_dir(scale)
    contracts = players.contract_rows(pages_of(spark, root))
    assert_same(spark_rows(players.guaranteed_by_name(contracts)),
                [(lg, n, a) for (lg, n), a in bruteforce.guaranteed_by_name(root).items()])
    assert_same(spark_rows(players.contract_name_conflicts(contracts)),
                bruteforce.contract_name_conflicts(root))


@pytest.mark.parametrize("scale", SCALES)
def test_players_without_contract(spark, scale):
    root = data_dir(scale)
    assert_same(spark_rows(players.players_without_contract(pages_of(spark, root))),
                bruteforce.players_without_contract(root))


@pytest.mark.parametrize("scale", SCALES)
def test_unmatched_playoff_names(spark, scale):
    root = data_dir(scale)
    assert_same(spark_rows(teams.unmatched_playoff_names(pages_of(spark, root))),
                bruteforce.unmatched_playoff_names(root))


@pytest.mark.parametrize("scale", SCALES)
def test_multi_row_seasons(spark, scale):
    root = data_dir(scale)
    assert_same(spark_rows(players.multi_row_seasons(pages_of(spark, root))),
                bruteforce.multi_row_seasons(root))


@pytest.mark.parametrize("scale", SCALES)
def test_standings_rows(spark, scale):
    root = data_dir(scale)
    got = teams.standings_rows(pages_of(spark, root)).select(
        "page_id", "league", "row_pos", "team", "name", "win", "loss")
    assert_same(spark_rows(got), bruteforce.standings_history(root))


def _nearest_rank(values, p):
    v = np.sort(values)
    return v[max(0, math.ceil(p * len(v)) - 1)]


def test_approx_distinct_players_exact_when_small(spark, root):
    got = {r["league"]: r["players"] for r in frontier.run_approx_distinct_players(spark, root).collect()}
    exact = pd.DataFrame(bruteforce.roster_rows(root)).groupby(0)[3].nunique().to_dict()
    assert got.keys() == exact.keys()
    for lg, n in exact.items():
        assert got[lg] == n if n < 100 else abs(got[lg] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_roster_moves(spark, scale):
    root = data_dir(scale)
    assert_same(spark_rows(players.roster_moves(pages_of(spark, root))), bruteforce.roster_moves(root))


@pytest.mark.parametrize("scale", SCALES)
def test_standings_changes(spark, scale):
    root = data_dir(scale)
    got = teams.standings_changes(pages_of(spark, root)).select(
        "league", "team", "page_id", "win", "loss", "previous_win", "previous_loss")
    assert_same(spark_rows(got), bruteforce.standings_changes(root))


@pytest.mark.parametrize("scale", SCALES)
def test_frontier_lookup_and_gaps(spark, scale):
    root = data_dir(scale)
    pages, targets = pages_of(spark, root), read_table(spark, root, "crawl_targets")
    latest = bruteforce.latest_good(root)
    best = dict(zip(latest.url, latest.page_id))
    expected = [(u, k, lg, u in best, int(best[u]) if u in best else None)
                for u, k, lg in bruteforce.page_frontier(root)]
    got = frontier.frontier_lookup(pages, targets).select("url", "kind", "league", "found", "page_id")
    assert_same(spark_rows(got), expected)
    fetches = pd.read_parquet(f"{root}/site_pages.parquet").drop_duplicates("page_id")
    gaps = []
    for u, k, lg, found, _ in expected:
        if found:
            continue
        mine = fetches[fetches.url == u].sort_values(["fetched_at", "page_id"])
        gaps.append((u, k, lg, len(mine), int(mine.http_status.iloc[-1]) if len(mine) else None))
    assert_same(spark_rows(frontier.crawl_gaps(pages, targets)), gaps)


@pytest.mark.parametrize("scale", SCALES)
def test_contract_history(spark, scale):
    root = data_dir(scale)
    got = players.contract_history(pages_of(spark, root)).select(
        "league", "team", "page_id", "row_pos", "link", "name", "amount")
    assert_same(spark_rows(got), bruteforce.contract_history(root))


@pytest.mark.parametrize("scale", SCALES)
def test_player_page_freshness(spark, scale):
    root = data_dir(scale)
    got = [(r[0], pd.Timestamp(r[1]), r[2] and pd.Timestamp(r[2]), r[3])
           for r in frontier.player_page_freshness(pages_of(spark, root)).collect()]
    expected = bruteforce.player_page_freshness(root)
    local = pd.Timestamp.fromtimestamp(0) - pd.Timestamp(0)  # collected times are in local time
    naive = [(a, t.tz_localize(None) + local if t.tz else t + local,
              p if p is None else (p.tz_localize(None) + local if p.tz else p + local), s) for a, t, p, s in expected]
    assert_same(got, naive)
    assert any(s is None for *_, s in expected) and any(s for *_, s in expected)


@pytest.mark.parametrize("scale", SCALES)
def test_league_coverage(spark, scale):
    root = data_dir(scale)
    assert_same(spark_rows(frontier.run_league_coverage(spark, root)), bruteforce.league_coverage(root))


@pytest.mark.parametrize("scale", SCALES)
def test_team_payroll(spark, scale):
    root = data_dir(scale)
    assert_same(spark_rows(teams.run_team_payroll(spark, root)), bruteforce.team_payroll(root))


@pytest.mark.parametrize("scale", SCALES)
def test_playoff_race(spark, scale):
    root = data_dir(scale)
    assert_same(spark_rows(race.run_playoff_race(spark, root)), bruteforce.playoff_race(root))
