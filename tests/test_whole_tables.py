"""Nothing is dropped, cut or left behind: late, emptied, over-long and unusual rows.
Pages and names here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions import html as H
from courtline.operators import extract, ml
from courtline.plans import relational
from courtline.sources.tables import job_path, read_table
from courtline.streaming import incremental, monitors


def test_references_are_decoded_once(spark):
    cases = {"Don&#269;i&#x107;": "Dončić", "Jos&eacute;": "José", "&amp;#38;": "&#38;", "&amp;lt;": "&lt;",
             "A &amp B &unknown; & &#0; &": "A &amp B &unknown; & &#0; &", "&#128512;": "\U0001f600", "": "", "x": "x"}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", H.decode_references(F.col("t"))).collect()
    assert {a: b for a, b in rows} == cases


def test_money_is_decoded_before_its_digits_are_read(spark):
    page = ('<tr><th data-stat="player"><a href="/players/a/x.html">X</a></th>'
            '<td data-stat="remain_gtd">&#36;1,000</td></tr>')
    got = extract.contract_rows(spark.createDataFrame([(page,)], "html string"), []).first()
    assert got.amount == 1000


def test_conference_needs_the_exact_link(spark):
    page = '<a href="/ABC/">x</a>\nWestern Conference\n<a href="/abc/">x</a>\nEastern Conference\n'
    assert spark.range(1).select(extract.conference_flag(F.lit(page), F.lit("abc"))).first()[0] == 1


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.SITE_PAGES)


def _standings(codes):
    cells = "".join(f'<tr><th data-stat="team_name"><a href="/zzz/teams/{c}/2026.html">Team {c}</a></th>'
                    f'<td data-stat="payroll_text"><a href="/zzz/contracts/{c}.html" title="Team {c} Team Payroll">p</a></td>'
                    f'<td data-stat="wins">3</td><td data-stat="losses">1</td></tr>' for c in codes)
    return f"<html><body><table>{cells}</table></body></html>"


def test_streams_read_part_files_count_late_fetches_and_empty_leagues(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 4, 1) + dt.timedelta(days=n)
    url = "https://hoopsarchive.example/zzz/"
    path = f"{tmp_path}/site_pages.parquet"
    first = [(1, url, day(40), day(40), 200, _standings(["AAA", "BBB"])), (1, url, day(40), day(40), 200, _standings(["AAA", "BBB"]))]
    _pages(spark, first).coalesce(1).write.parquet(path)
    assert monitors.run_hourly_fetch_counts(spark, str(tmp_path)).agg(F.sum("fetches")).first()[0] == 1
    assert incremental.run_teams_incremental(spark, str(tmp_path)).count() == 2
    _pages(spark, [(2, url, day(5), day(45), 200, _standings(["AAA"]))]).coalesce(1).write.mode("append").parquet(path)
    assert monitors.run_hourly_fetch_counts(spark, str(tmp_path)).count() == 2  # 35 days late
    assert incremental.run_teams_incremental(spark, str(tmp_path)).count() == 2
    _pages(spark, [(3, url, day(50), day(50), 200, _standings([]))]).coalesce(1).write.mode("append").parquet(path)
    assert incremental.run_teams_incremental(spark, str(tmp_path)).count() == 0


def test_only_failing_rows_are_quarantined(spark, root, monkeypatch):
    good = read_table(spark, root, "player_rows").fillna(0).filter("guaranteed < 1000 and link is not null").limit(1)
    good = relational.clean_stats(good) if hasattr(relational, "clean_stats") else good
    good = good.select(*schemas.PLAYER_COLUMNS)
    both = good.unionByName(good.withColumn("guaranteed", F.lit(2**40))).cache()
    monkeypatch.setattr(relational, "_players", lambda s, r: both)
    assert relational.run_type_conformance(spark, root).count() == 1
    kept = spark.read.parquet(job_path(spark, root, "quarantine", "player_rows_untyped"))
    assert [r.guaranteed for r in kept.collect()] == [2**40]


def test_every_position_becomes_a_feature(spark):
    values = ml.categories(spark.range(1500).select(F.format_string("P%05d", "id").alias("pos")), "pos")
    assert len(values) == 1500 and values == sorted(values)
