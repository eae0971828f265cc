"""The season refresh: its tables against the single jobs, and a run that stops at a failing stage."""

from __future__ import annotations

import json
import os

import pytest

from courtline.plans import model, players, season
from courtline.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, root):
    return read_table(spark, root, "site_pages"), model.read_params(spark, root)


def test_a_failing_stage_leaves_later_tables_alone(spark, inputs, tmp_path, monkeypatch):
    out = str(tmp_path / "season")
    monkeypatch.setattr(players, "player_table", lambda *_, **__: 1 / 0)
    with pytest.raises(season.StageFailed, match="stage players") as failure:
        season.season_refresh(*inputs, out, "season_failed")
    assert isinstance(failure.value.__cause__, ZeroDivisionError)
    assert os.path.exists(f"{out}/stages/team") and not os.path.exists(f"{out}/stages/players")
    assert not os.path.exists(f"{out}/model") and not spark.catalog.databaseExists("season_failed")
