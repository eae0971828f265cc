"""Similar players against SQL, whatever the blocks in which they are compared."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtline.plans import similar
from courtline.sources.tables import read_table
from tests.compare import duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale,block_rows", [("sf0.01", 4000), ("sf0.01", 50), ("odd", 60)])
def test_similar_players_equal_sql(spark, scale, block_rows):
    root = data_dir(scale)
    found = similar.similar_players(read_table(spark, root, "player_rows"), block_rows=block_rows).collect()
    got = {(r.league, r.link, r.rank): (r.similar_link, r.distance) for r in found}
    expected = {tuple(r[:3]): tuple(r[3:]) for r in duckdb_rows(root, similar.SIMILAR_PLAYERS_SQL)}
    assert len(got) == len(found) and got.keys() == expected.keys() and len(got) > 1000
    for key, (link, distance) in expected.items():
        assert got[key][0] == link and got[key][1] == pytest.approx(distance, abs=1.1e-6)


def test_repeated_rows_and_units_change_nothing(spark):
    players = read_table(spark, data_dir("sf0.01"), "player_rows")
    other = players.union(players.limit(50)).withColumn("pts_per_g_career", F.col("pts_per_g_career") * 4)
    a, b = ({(r.league, r.link, r.rank): r.similar_link for r in similar.similar_players(p).collect()} for p in (players, other))
    assert a == b
    assert similar.similar_players(players.limit(0)).count() == 0
