"""Page tables to typed rows.

Each function takes a DataFrame of pages (an `html` column plus whatever identifies the
page) and returns one row per table row, anchor or page. They are narrow transformations:
rows of a page are cut with `regexp_extract_all`, filtered with a higher-order `filter`
so that positions count only kept rows, and numbered with `posexplode`. No shuffle, no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions import html as H
from courtline.functions import parse as P

# An anchor linking a player page; group 1 is the link, group 2 the anchor content.
PLAYER_ANCHOR = (r"(?is)<a\b[^>]*?\bhref\s*=\s*[\"']?(/players/[^\"'\s>]*)[\"']?"
                 r"(?=[\s>])[^>]*>(.*?)</a\s*>")


def _explode_kept(pages: DataFrame, keep: list[str], items: Column, predicate) -> DataFrame:
    """posexplode of `items` after `predicate`, so `row_pos` counts kept items from 0."""
    return pages.select(*keep, F.posexplode(F.filter(items, predicate)).alias("row_pos", "row"))


# --- standings --------------------------------------------------------------------------

def _payroll_href(row: Column) -> Column:
    return H.first_anchor_href(H.cell(row, "payroll_text"))


CONTRACT_HREF = r"^/([^/]+)/contracts/([^/]+)\.html$"


def standings_rows(pages: DataFrame, keep: list[str], payroll: bool = False) -> DataFrame:
    """Team rows of standings pages: (keep..., row_pos, team, name, win, loss[, payroll]).

    A team row is one whose `payroll_text` cell links `/<league>/contracts/<CODE>.html`
    of the page's own league. win/loss are NULL when the cell is not an integer.
    """
    def is_team_row(r: Column) -> Column:
        href = _payroll_href(r)
        return (F.regexp_extract(href, CONTRACT_HREF, 1) == F.col("league")) & href.rlike(
            CONTRACT_HREF)

    rows = _explode_kept(pages, keep + ["league"] if "league" not in keep else keep,
                         H.rows(F.col("html")), is_team_row)
    payroll_attrs = F.regexp_extract(H.cell(F.col("row"), "payroll_text"), H.ANCHOR, 1)
    title = H.trim_space(H.decode_references(H.attribute(payroll_attrs, "title")))
    name = H.trim_space(F.regexp_replace(title, r" Team Payroll$", ""))
    return rows.select(
        *[c for c in rows.columns if c not in ("row", "row_pos")],
        F.col("row_pos").cast("int").alias("row_pos"),
        F.regexp_extract(H.attribute(payroll_attrs, "href"), CONTRACT_HREF, 2).alias("team"),
        name.alias("name"),
        P.to_long(H.cell_value(F.col("row"), "wins"), default=None).alias("win"),
        P.to_long(H.cell_value(F.col("row"), "losses"), default=None).alias("loss"),
        *([P.digits(H.first_anchor_text(H.cell(F.col("row"), "payroll_text"))).alias("payroll")] if payroll else []),
    )


# --- playoffs ---------------------------------------------------------------------------

def playoff_names(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct link texts inside `team` cells (comments included): (keep..., name)."""
    texts = F.flatten(F.transform(
        H.cells(F.col("html"), "team"),
        lambda c: F.regexp_extract_all(c, F.lit(H.ANCHOR), 2),
    ))
    names = pages.select(*keep, F.explode(F.array_distinct(F.transform(texts, H.clean_text)))
                         .alias("name"))
    return names.distinct()


# --- rosters ----------------------------------------------------------------------------

def _player_cell_link(row: Column) -> Column:
    return F.regexp_extract(H.cell(row, "player"), PLAYER_ANCHOR, 1)


def roster_rows(pages: DataFrame, keep: list[str], season: int) -> DataFrame:
    """Roster entries: one row per table row whose `player` cell links a player page."""
    rows = _explode_kept(pages, keep, H.rows(F.col("html")),
                         lambda r: H.cell(r, "player").rlike(PLAYER_ANCHOR))
    r = F.col("row")
    player = H.cell(r, "player")
    birth = P.birth_year(H.cell_attribute(r, "birth_date", "csk"))
    return rows.select(
        *keep,
        F.col("row_pos").cast("int").alias("row_pos"),
        F.regexp_extract(player, PLAYER_ANCHOR, 1).alias("link"),
        H.clean_text(F.regexp_extract(player, PLAYER_ANCHOR, 2)).alias("name"),
        H.cell_text(r, "number").alias("number"),
        H.cell_text(r, "pos").alias("pos"),
        P.height_feet_inches(H.cell_value(r, "height")).alias("height"),
        P.height_inches(H.cell_value(r, "height")).alias("height_in"),
        P.to_long(H.cell_value(r, "weight")).alias("weight"),
        birth.alias("birth"),
        F.when(birth > 0, F.lit(season) - birth).otherwise(F.lit(0)).cast("long").alias("age"),
        P.experience(H.cell_value(r, "years_experience")).alias("exp"),
    )


def conference_flag(html: Column, league: Column) -> Column:
    """1 if the line after the first anchor linking exactly `/<league>/` says 'Eastern'."""
    anchor = F.concat(
        F.lit(r"(?is)<a\b[^>]*?\bhref\s*=\s*[\"']?(?-i:/\Q"), league,
        F.lit(r"\E/)[\"']?(?=[\s>])[^>]*>"),
    )
    start = F.regexp_instr(html, anchor)
    tail = F.when(start > 0, F.substring(html, start, F.length(html)))
    next_line = F.regexp_extract(tail, r"(?s)^.*?</a\s*>[^\n]*\n([^\n]*)", 1)
    return F.coalesce(next_line.contains("Eastern").cast("long"), F.lit(0).cast("long"))


# --- contracts --------------------------------------------------------------------------

def contract_rows(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Guaranteed contract rows: `player` cell links a player page and has no `<em>`."""
    def is_guaranteed(r: Column) -> Column:
        c = H.cell(r, "player")
        return c.rlike(PLAYER_ANCHOR) & ~c.rlike(r"(?i)<em\b")

    rows = _explode_kept(pages, keep, H.rows(F.col("html")), is_guaranteed)
    player = H.cell(F.col("row"), "player")
    return rows.select(
        *keep,
        F.col("row_pos").cast("int").alias("row_pos"),
        F.regexp_extract(player, PLAYER_ANCHOR, 1).alias("link"),
        H.clean_text(F.regexp_extract(player, PLAYER_ANCHOR, 2)).alias("name"),
        P.money(H.decode_references(H.cell_value(F.col("row"), "remain_gtd"))).alias("amount"),
    )


# --- player pages -----------------------------------------------------------------------

def stat_values(cells: Column, suffix: str = "") -> list[Column]:
    """The sixteen stats of a row's `stat_cells` as typed columns; absent row or cell -> 0."""
    out = []
    for s in schemas.STATS:
        text = H.lookup_value(cells, s)
        v = P.to_long(text) if s in schemas.INTEGER_STATS else P.to_double(text)
        out.append(v.alias(s + suffix))
    return out


def link_stem(link: Column) -> Column:
    """'/players/a/abc01.html' -> 'players/a/abc01' (no leading slash, no '.html')."""
    return F.regexp_replace(F.regexp_replace(link, r"^/", ""), r"\.html$", "")


def stat_lines(pages: DataFrame, season: int) -> DataFrame:
    """One row per player page (columns `link`, `html`): in_season and 32 stat columns."""
    html = F.col("html")
    needle = F.concat(link_stem(F.col("link")), F.lit(f"/gamelog/{season}"))
    season_row = F.get(F.filter(H.rows(html), lambda r: r.contains(needle)), 0)
    career_row = F.get(F.filter(H.footer_rows(html),
                                lambda r: H.cell_value(r, "season") == "Career"), 0)
    return pages.select(
        "link",
        html.contains(f"gamelog/{season}").alias("in_season"),
        H.stat_cells(season_row).alias("_s"), H.stat_cells(career_row).alias("_c"),
    ).select(
        "link", "in_season",
        *stat_values(F.col("_s"), "_season"),
        *stat_values(F.col("_c"), "_career"),
    )


SEASON_HREF = r"/gamelog/(\d+)$"


def season_history(pages: DataFrame) -> DataFrame:
    """Every season row of player pages (columns `link`, `html`), footers excluded."""
    prefix = F.concat(F.lit("/"), link_stem(F.col("link")), F.lit("/gamelog/"))

    def season_href(r: Column) -> Column:
        return H.first_anchor_href(H.cell(r, "season"))

    def is_season_row(r: Column) -> Column:
        h = season_href(r)
        return h.startswith(prefix) & h.rlike(r"^[^?#]*/gamelog/\d+$") & (
            F.length(h) > F.length(prefix))

    rows = _explode_kept(pages, ["link"], H.rows(H.without_footers(F.col("html"))),
                         is_season_row)
    r = F.col("row")
    return rows.select(
        "link", "row_pos", "row", H.stat_cells(r).alias("cells"),
    ).select(
        "link",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.substring(season_href(r), F.length(prefix) + 1, 1 << 20).try_cast("int").alias("season"),
        H.cell_text(r, "team_id").alias("team_label"),
        *stat_values(F.col("cells")),
    )


# --- any page ---------------------------------------------------------------------------

def page_links(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Every `<a>` with an href, in page order: (keep..., pos, href, text)."""
    kept = F.filter(H.anchors(F.col("html")), lambda a: H.has_attribute(a["attrs"], "href"))
    out = pages.select(*keep, F.posexplode(kept).alias("pos", "a"))
    return out.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        H.attribute(F.col("a.attrs"), "href").alias("href"),
        H.clean_text(F.col("a.content")).alias("text"),
    )
