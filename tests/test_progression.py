"""Season forecasts against lines fitted by NumPy, on the crawl and on made-up seasons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.plans.progression import season_forecast
from tests import bruteforce
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def history(spark):
    from courtline.plans.players import run_player_season_history
    return run_player_season_history(spark, data_dir("sf0.01")).persist()


def test_forecasts_are_on_the_fitted_line(spark, history, tmp_path):
    got = {(r["link"], r["season"]): r for r in season_forecast(history, str(tmp_path), 2026).filter("stat = 'pts_per_g'").collect()}
    seasons: dict = {}
    for link, _, season, _, *stats in sorted(bruteforce.season_history(data_dir("sf0.01")), key=lambda r: r[:2]):
        seasons.setdefault(link, {}).setdefault(season, stats[-1])
    pairs = [(s[b], s[a], a) for s in seasons.values() for b, a in zip(sorted(s), sorted(s)[1:])]
    for season in (2026, 2027):
        x, y = np.array([p[:2] for p in pairs if p[2] < season]).T
        slope, offset = np.polyfit(x, y, 1)
        expected = {link: s[max(k for k in s if k < season)] for link, s in seasons.items()
                    if 2026 in s and any(k < season for k in s)}
        assert {link for link, of in got if of == season} == set(expected)
        for link, latest in expected.items():
            row = got[link, season]
            assert row["forecast"] == pytest.approx(max(0, slope * latest + offset), abs=0.01)
            assert row["actual"] == (seasons[link][2026] if season == 2026 else None)
    errors = spark.read.parquet(str(tmp_path / "errors")).collect()
    assert len(errors) == 16 and np.mean([r["error"] <= 1.05 * r["error_of_repeating"] for r in errors]) > 0.8


def test_the_season_played_does_not_reach_its_own_forecast(history, tmp_path):
    changed = history.withColumns({s: F.when(F.col("season") == 2026, F.lit(0).cast(history.schema[s].dataType)).otherwise(F.col(s)) for s in schemas.STATS})
    before, after = (season_forecast(h, str(tmp_path / n), 2026).filter("season = 2026").select("link", "stat", "forecast")
                     for n, h in (("a", history), ("b", changed)))
    assert before.exceptAll(after).isEmpty() and before.count() == after.count() > 0
    assert season_forecast(history, str(tmp_path / "c"), 2026).filter("forecast < 0 or forecast > 1 and stat like '%pct'").isEmpty()


def test_without_earlier_seasons_the_last_one_is_repeated(history, tmp_path):
    only = history.filter("season = 2026")
    rows = season_forecast(only, str(tmp_path), 2026)
    assert rows.filter("season != 2027").isEmpty()
    first = rows.filter("stat = 'g'").join(only.groupBy("link").agg(F.min_by("g", "row_pos").alias("g")), "link")
    assert first.filter("forecast != g").isEmpty() and first.count() > 0
