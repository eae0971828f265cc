"""Edge cases of the parsers and extractors on small hand-written pages.

All markup, names and amounts below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from courtline.functions import html as H
from courtline.functions import parse as P
from courtline.operators import extract


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_height_experience_money_birth(spark):
    assert [one(spark, P.height_feet_inches, h) for h in ["6-7", "6-1", "6-10", "6-11", "", "x"]] == \
        [6.7, 6.1, 6.1, 6.11, 0.0, 0.0]
    assert [one(spark, P.height_inches, h) for h in ["6-7", "6-1", "6-10", "6-11"]] == [79, 73, 82, 83]
    assert [one(spark, P.experience, e) for e in ["R", "12", " 3 ", ""]] == [0.5, 12.0, 3.0, 0.0]
    assert [one(spark, P.money, m) for m in ["$1,234,567", "", None, "$0"]] == [1234567, 0, 0, 0]
    assert one(spark, P.birth_year, "19951231") == 1995
    assert one(spark, P.birth_year, "") == 0


def test_numbers_reject_words(spark):
    assert [one(spark, P.to_double, t) for t in [".512", "30.6", "NaN", "Infinity", "", "1e5"]] == \
        [0.512, 30.6, 0.0, 0.0, 0.0, 0.0]
    assert [one(spark, P.to_long, t) for t in ["33", "33.0", "", "-2"]] == [33, 0, 0, -2]


def test_clean_text_decodes_and_trims(spark):
    assert one(spark, H.clean_text, "  <b>Ben &amp; Jerry&#x27;s</b>\n") == "Ben & Jerry's"
    assert one(spark, H.clean_text, "a &amp;lt; b") == "a &lt; b"
    assert one(spark, H.clean_text, " Zoë ") == "Zoë"


def test_cells_any_attribute_order_and_quotes(spark):
    row = ("<tr><td class='x' data-stat='wins'>5</td><td data-stat=losses class=y>7</td>"
           "<td data-stat=\"pts_per_g\"><strong>30.6</strong></td><td data-stat=\"gs\">1</td></tr>")
    df = spark.createDataFrame([(row,)], "r string")
    got = df.select(H.cell_value(F.col("r"), "wins"), H.cell_value(F.col("r"), "losses"),
                    H.cell_value(F.col("r"), "pts_per_g"), H.cell_value(F.col("r"), "g")).first()
    assert tuple(got) == ("5", "7", "30.6", "")


def test_attributes(spark):
    tag = " title='A &amp; B Team Payroll' href=\"/x/contracts/ABC.html\" data-x=1"
    df = spark.createDataFrame([(tag,)], "t string")
    got = df.select(H.attribute(F.col("t"), "href"), H.attribute(F.col("t"), "title"),
                    H.attribute(F.col("t"), "data-x"), H.attribute(F.col("t"), "missing")).first()
    assert tuple(got) == ("/x/contracts/ABC.html", "A &amp; B Team Payroll", "1", "")


def test_standings_rows_skip_headers_other_leagues_and_bad_numbers(spark):
    html = """<table>
<tr class="thead"><th data-stat="team_name">Team</th><td data-stat="payroll_text">Payroll</td></tr>
<tr><td data-stat="payroll_text"><a title="Alpha &amp; Co Team Payroll" href="/lg/contracts/AAA.html">$1</a></td><td data-stat="wins">10</td><td data-stat="losses">2</td></tr>
<tr><td data-stat="payroll_text"><a href='/other/contracts/BBB.html' title='Beta Team Payroll'>$1</a></td><td data-stat="wins">1</td><td data-stat="losses">1</td></tr>
<!-- <tr><td data-stat="payroll_text"><a href="/lg/contracts/CCC.html" title="Gamma Team Payroll">$1</a></td><td data-stat="wins">x</td><td data-stat="losses">3</td></tr> -->
</table></body>"""
    pages = spark.createDataFrame([("lg", html)], "league string, html string")
    rows = [tuple(r) for r in extract.standings_rows(pages, ["league"]).collect()]
    assert rows == [("lg", 0, "AAA", "Alpha & Co", 10, 2), ("lg", 1, "CCC", "Gamma", None, 3)]


def test_playoff_names_inside_comment_distinct(spark):
    html = """<div><!--
<table><tr><td data-stat='team' ><a href='/lg/teams/A/2026.html'>Alpha  Club</a></td></tr>
<tr><td data-stat='team'><a href='/lg/teams/A/2026.html'>Alpha  Club</a></td></tr>
<tr><td data-stat="team"><a href="/lg/teams/B/2026.html"> Beta &#x27;B&#x27; </a></td></tr>
</table>--></div></body>"""
    pages = spark.createDataFrame([("lg", html)], "league string, html string")
    names = sorted(r["name"] for r in extract.playoff_names(pages, ["league"]).collect())
    assert names == ["Alpha  Club", "Beta 'B'"]


def test_contract_rows_skip_italics_and_totals(spark):
    html = """<table>
<tr><th data-stat="player"><a href="/players/a/a1.html">Ann One</a></th><td data-stat="remain_gtd">$1,000</td></tr>
<tr><th data-stat="player"><em><a href="/players/b/b1.html">Bo Two</a></em></th><td data-stat="remain_gtd">$5</td></tr>
<tr><th data-stat="player">Team Totals</th><td data-stat="remain_gtd">$9</td></tr>
<tr><th data-stat="player"><a href="/players/c/c1.html">Cy Three</a></th><td data-stat="remain_gtd"></td></tr>
<tr><th data-stat="player"><a href="/players/d/d1.html">Di Four</a></th></tr>
</table></body>"""
    pages = spark.createDataFrame([("lg", "T", html)], "league string, team string, html string")
    rows = [tuple(r) for r in extract.contract_rows(pages, ["league", "team"]).collect()]
    assert rows == [("lg", "T", 0, "/players/a/a1.html", "Ann One", 1000),
                    ("lg", "T", 1, "/players/c/c1.html", "Cy Three", 0),
                    ("lg", "T", 2, "/players/d/d1.html", "Di Four", 0)]


def test_conference_flag_uses_first_exact_league_anchor(spark):
    pages = spark.createDataFrame([
        ("lg", '<a href="/">Home</a>\n<a href="/lg/">LG</a> \nEastern Conference\n'),
        ("lg", '<a href="/lgx/">X</a>\nEastern\n<a href="/lg/">LG</a>\nWestern Conference\n'),
        ("lg", "<p>no league link</p>\nEastern\n"),
    ], "league string, html string")
    got = [r[0] for r in pages.select(extract.conference_flag(F.col("html"), F.col("league"))).collect()]
    assert got == [1, 0, 0]


def test_stat_lines_first_season_row_and_missing_rows(spark):
    link = "/players/z/zz01.html"
    html = """<table><tbody>
<tr><th data-stat="season"><a href="/players/z/zz01/gamelog/2026">2025-26</a></th><td data-stat="team_id">TOT</td><td data-stat="g">50</td><td data-stat="fg_pct">.512</td><td data-stat="pts_per_g"><strong>30.6</strong></td></tr>
<tr><th data-stat="season"><a href="/players/z/zz01/gamelog/2026">2025-26</a></th><td data-stat="team_id">AAA</td><td data-stat="g">20</td></tr>
</tbody><tfoot><tr><th data-stat="season">Career</th><td data-stat="g">400</td><td data-stat="fg_pct"></td></tr></tfoot></table></body>"""
    other = '<p><a href="/players/y/yy01/gamelog/2026">log</a></p><table></table></body>'
    pages = spark.createDataFrame([(link, html), ("/players/y/yy01.html", other)],
                                  "link string, html string")
    rows = {r["link"]: r for r in extract.stat_lines(pages, 2026).collect()}
    z, y = rows[link], rows["/players/y/yy01.html"]
    assert (z["in_season"], z["g_season"], z["fg_pct_season"], z["pts_per_g_season"]) == (True, 50, 0.512, 30.6)
    assert (z["g_career"], z["fg_pct_career"], z["gs_career"]) == (400, 0.0, 0)
    assert y["in_season"] is True and y["g_season"] == 0 and y["g_career"] == 0


def test_page_links_in_order_with_comments_and_truncation(spark):
    html = ('<a href="/a">A &amp; <b>B</b></a><a name="x">no href</a><!-- <a href=\'/c\'>C</a> -->'
            '<a title=t href=/d>D</a><a href="/cut">never closed')
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    rows = [tuple(r) for r in extract.page_links(pages, ["page_id"]).collect()]
    assert rows == [(1, 0, "/a", "A & B"), (1, 1, "/c", "C"), (1, 2, "/d", "D")]


def test_body_marks(spark):
    df = spark.createDataFrame([("<html><BODY class=x>hi</body></html>",), ("<body>cut",), (None,)],
                               "h string")
    assert [r[0] for r in df.select(H.body(F.col("h"))).collect()] == \
        ["<BODY class=x>hi</body>", None, None]


def test_recommended_settings_scale_with_input():
    from courtline.settings import recommended_settings
    small = recommended_settings(10 << 20, 8)
    large = recommended_settings(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 * 1024 // 128
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_references_are_read_like_a_browser_reads_them(spark):
    import html
    texts = ["Don&ccaron;i&cacute;", "a &equals; b&Tab;c", "&#146;&#x80;&#129;", "&NotEqualTilde;", "&nosuch; &amp;#38; &#0; &", "&AMP;&lt;", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", H.decode_references(F.col("t"))).collect()
    expected = [t and html.unescape(t) for t in texts]
    expected[2] = "’€\x81"
    expected[4] = "&nosuch; &#38; &#0; &"  # a number that is no character stays as written
    assert dict(map(tuple, got)) == dict(enumerate(expected))
