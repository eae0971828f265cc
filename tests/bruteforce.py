"""Plain-Python versions of the page jobs, used to check the Spark jobs row for row.

They read the same Parquet files with pandas and walk each page with the standard
library's HTMLParser, an approach that shares no code or pattern with the Spark jobs.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd

HOST = "https://hoopsarchive.example"
SEASON = 2026
STATS = ["g", "gs", "mp_per_g", "fg_pct", "fg3_pct", "fg2_pct", "efg_pct", "ft_pct",
         "orb_per_g", "drb_per_g", "ast_per_g", "stl_per_g", "blk_per_g", "tov_per_g",
         "pf_per_g", "pts_per_g"]


class TableRows(HTMLParser):
    """Collects <tr> rows: cells with attributes, text, anchors and <em> marks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.rows, self.anchors = [], []
        self.row = self.cell = self.anchor = None
        self.tfoot = 0

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "tfoot":
            self.tfoot += 1
        elif tag == "tr":
            self.row = {"cells": [], "tfoot": self.tfoot > 0, "anchors": []}
        elif tag in ("td", "th") and self.row is not None:
            self.cell = {"attrs": a, "text": "", "anchors": [], "em": False}
        elif tag == "a":
            self.anchor = {"attrs": a, "text": ""}
        elif tag == "em" and self.cell is not None:
            self.cell["em"] = True

    def handle_endtag(self, tag):
        if tag == "a" and self.anchor is not None:
            if self.cell is not None:
                self.cell["anchors"].append(self.anchor)
            if self.row is not None:
                self.row["anchors"].append(self.anchor)
            self.anchors.append(self.anchor)
            self.anchor = None
        elif tag in ("td", "th") and self.cell is not None and self.row is not None:
            self.row["cells"].append(self.cell)
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None
        elif tag == "tfoot":
            self.tfoot -= 1

    def handle_data(self, data):
        if self.cell is not None:
            self.cell["text"] += data
        if self.anchor is not None:
            self.anchor["text"] += data

    def handle_comment(self, data):
        inner = TableRows()
        inner.feed(data)
        inner.close()
        self.rows.extend(inner.rows)
        self.anchors.extend(inner.anchors)


def parse(html: str) -> TableRows:
    p = TableRows()
    p.feed(html)
    p.close()
    return p


def cell(row, stat):
    for c in row["cells"]:
        if c["attrs"].get("data-stat") == stat:
            return c
    return None


def text(row, stat) -> str:
    c = cell(row, stat)
    return c["text"].strip() if c else ""


def as_int(s):
    return int(s) if re.fullmatch(r"[+-]?\d+", s or "") else None


def as_float(s):
    return float(s) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", s or "") else None


def latest_good(root: str) -> pd.DataFrame:
    pages = pd.read_parquet(f"{root}/site_pages.parquet")
    good = pages[(pages.http_status == 200) & pages.html.fillna("").str.contains("</body>", regex=False)]
    good = good.drop_duplicates("page_id").sort_values(["url", "fetched_at", "page_id"])
    return good.groupby("url").tail(1)


def _by_pattern(latest, pattern):
    out = []
    for url, html in zip(latest.url, latest.html):
        m = re.fullmatch(pattern, url)
        if m:
            out.append((m, html))
    return out


def standings(root: str) -> list[tuple]:
    """(league, row_pos, team, name, win, loss) of latest standings pages."""
    rows = []
    for m, html in _by_pattern(latest_good(root), re.escape(HOST) + r"/([^/]+)/"):
        lg = m.group(1)
        pos = 0
        for r in parse(html).rows:
            c = cell(r, "payroll_text")
            if not c or not c["anchors"]:
                continue
            a = c["anchors"][0]
            hm = re.fullmatch(r"/([^/]+)/contracts/([^/]+)\.html", a["attrs"].get("href") or "")
            if not hm or hm.group(1) != lg:
                continue
            name = (a["attrs"].get("title") or "").strip()
            name = name.removesuffix(" Team Payroll").strip()
            rows.append((lg, pos, hm.group(2), name, as_int(text(r, "wins")), as_int(text(r, "losses"))))
            pos += 1
    return rows


def playoff_teams(root: str) -> set[tuple]:
    out = set()
    pattern = re.escape(HOST) + r"/([^/]+)/playoffs/([^/]+)_" + str(SEASON) + r"\.html"
    for m, html in _by_pattern(latest_good(root), pattern):
        if m.group(2) != m.group(1).upper():
            continue
        for r in parse(html).rows:
            for c in r["cells"]:
                if c["attrs"].get("data-stat") == "team":
                    for a in c["anchors"]:
                        out.add((m.group(1), a["text"].strip()))
    return out


def build_teams(root: str) -> list[tuple]:
    last = {}
    for lg, pos, team, name, win, loss in standings(root):
        if win is not None and loss is not None:
            last[(lg, team)] = (name, win, loss)
    playoff = playoff_teams(root)
    return [(lg, team, name, win, loss, 1 if (lg, name) in playoff else 0)
            for (lg, team), (name, win, loss) in last.items()]


def roster_rows(root: str) -> list[tuple]:
    out = []
    pattern = re.escape(HOST) + r"/([^/]+)/teams/([^/]+)/" + str(SEASON) + r"\.html"
    for m, html in _by_pattern(latest_good(root), pattern):
        pos = 0
        for r in parse(html).rows:
            c = cell(r, "player")
            links = [a for a in (c["anchors"] if c else [])
                     if (a["attrs"].get("href") or "").startswith("/players/")]
            if not links:
                continue
            h = text(r, "height")
            hm = re.fullmatch(r"(\d+)-(\d+)", h)
            csk = (cell(r, "birth_date") or {"attrs": {}})["attrs"].get("csk") or ""
            birth = int(csk[:4]) if re.match(r"\d{4}", csk) else 0
            e = text(r, "years_experience")
            out.append((m.group(1), m.group(2), pos, links[0]["attrs"]["href"],
                        links[0]["text"].strip(), text(r, "number"), text(r, "pos"),
                        float(f"{hm.group(1)}.{hm.group(2)}") if hm else 0.0,
                        int(hm.group(1)) * 12 + int(hm.group(2)) if hm else 0,
                        as_int(text(r, "weight")) or 0, birth, SEASON - birth if birth else 0,
                        0.5 if e == "R" else (as_float(e) or 0.0)))
            pos += 1
    return out


def contract_rows(root: str) -> list[tuple]:
    out = []
    pattern = re.escape(HOST) + r"/([^/]+)/contracts/([^/]+)\.html"
    for m, html in _by_pattern(latest_good(root), pattern):
        pos = 0
        for r in parse(html).rows:
            c = cell(r, "player")
            links = [a for a in (c["anchors"] if c else [])
                     if (a["attrs"].get("href") or "").startswith("/players/")]
            if not links or c["em"]:
                continue
            digits = re.sub(r"\D", "", text(r, "remain_gtd"))
            out.append((m.group(1), m.group(2), pos, links[0]["attrs"]["href"],
                        links[0]["text"].strip(), int(digits) if digits else 0))
            pos += 1
    return out


def _stats(row) -> list:
    vals = []
    for s in STATS:
        t = text(row, s) if row is not None else ""
        if s in ("g", "gs"):
            vals.append(as_int(t) or 0)
        else:
            vals.append(as_float(t) or 0.0)
    return vals


def stat_lines(root: str) -> list[tuple]:
    out = []
    for m, html in _by_pattern(latest_good(root), re.escape(HOST) + r"(/players/.+)"):
        link = m.group(1)
        needle = link.lstrip("/").removesuffix(".html") + f"/gamelog/{SEASON}"
        rows = parse(html).rows
        season = next((r for r in rows if any(needle in (a["attrs"].get("href") or "")
                                              for a in r["anchors"])), None)
        career = next((r for r in rows if r["tfoot"] and text(r, "season") == "Career"), None)
        out.append((link, f"gamelog/{SEASON}" in html, *_stats(season), *_stats(career)))
    return out


def season_history(root: str) -> list[tuple]:
    out = []
    for m, html in _by_pattern(latest_good(root), re.escape(HOST) + r"(/players/.+)"):
        link = m.group(1)
        prefix = "/" + link.lstrip("/").removesuffix(".html") + "/gamelog/"
        pos = 0
        for r in parse(html).rows:
            if r["tfoot"]:
                continue
            c = cell(r, "season")
            href = (c["anchors"][0]["attrs"].get("href") or "") if c and c["anchors"] else ""
            if href.startswith(prefix) and href[len(prefix):].isdigit():
                out.append((link, pos, int(href[len(prefix):]), text(r, "team_id"), *_stats(r)))
                pos += 1
    return out


def conference(root: str) -> dict:
    """(league, team) -> 1 if the line after the first exact league link says Eastern."""
    out = {}
    pattern = re.escape(HOST) + r"/([^/]+)/teams/([^/]+)/" + str(SEASON) + r"\.html"
    for m, html in _by_pattern(latest_good(root), pattern):
        lg = m.group(1)
        flag = 0
        for a in re.finditer(r"<a\s[^>]*>", html, flags=re.I):
            hm = re.search(r"href\s*=\s*[\"']?([^\"'\s>]*)", a.group(0), flags=re.I)
            if hm and hm.group(1) == f"/{lg}/":
                close = html.find("</a>", a.end())
                rest = html[close:].split("\n")
                flag = int(len(rest) > 1 and "Eastern" in rest[1])
                break
        out[(lg, m.group(2))] = flag
    return out


def guaranteed_by_name(root: str) -> dict:
    out = {}
    for lg, team, pos, link, name, amount in sorted(contract_rows(root), key=lambda r: (r[0], r[1], r[2])):
        out[(lg, name)] = amount
    return out


def build_players(root: str) -> list[tuple]:
    teams = {(t[0], t[1]): t[5] for t in build_teams(root)}
    east = conference(root)
    lines = {r[0]: r[1:] for r in stat_lines(root)}
    money = guaranteed_by_name(root)
    out = []
    for lg, team, pos, link, name, number, position, height, _, weight, birth, age, exp in roster_rows(root):
        if (lg, team) not in teams:
            continue
        line = lines.get(link, (False,) + tuple([0, 0] + [0.0] * 14) * 2)
        out.append((link, lg, team, teams[(lg, team)], name, number, position, height, weight,
                    birth, age, exp, east.get((lg, team), 0), line[0], money.get((lg, name), 0),
                    *line[1:]))
    return out


def page_frontier(root: str) -> set[tuple]:
    targets = pd.read_parquet(f"{root}/crawl_targets.parquet")
    active = targets[targets.active & (targets.season == SEASON)]
    urls: dict[str, tuple[str, str]] = {}

    def add(url, kind, lg):
        if url not in urls or lg < urls[url][1]:
            urls[url] = (kind, lg)

    leagues = set(active.league)
    for lg, root_url in zip(active.league, active.root_url):
        add(root_url, "standings", lg)
        add(f"{HOST}/{lg}/playoffs/{lg.upper()}_{SEASON}.html", "playoffs", lg)
    codes = {(t[0], t[1]) for t in build_teams(root) if t[0] in leagues}
    for lg, code in codes:
        add(f"{HOST}/{lg}/teams/{code}/{SEASON}.html", "roster", lg)
        add(f"{HOST}/{lg}/contracts/{code}.html", "contracts", lg)
    for r in roster_rows(root):
        if (r[0], r[1]) in codes:
            add(HOST + r[3], "player", r[0])
    return {(u, k, lg) for u, (k, lg) in urls.items()}


def page_links(root: str) -> list[tuple]:
    pages = pd.read_parquet(f"{root}/site_pages.parquet").drop_duplicates("page_id")
    out = []
    for pid, html in zip(pages.page_id, pages.html):
        if html is None:
            continue
        for pos, a in enumerate(a for a in parse(html).anchors if "href" in a["attrs"]):
            out.append((int(pid), pos, a["attrs"]["href"], a["text"].strip()))
    return out


def contract_name_conflicts(root: str) -> list[tuple]:
    groups: dict = {}
    for lg, team, pos, link, name, amount in contract_rows(root):
        groups.setdefault((lg, name), []).append(amount)
    chosen = guaranteed_by_name(root)
    return [(lg, name, len(a), len(set(a)), chosen[(lg, name)])
            for (lg, name), a in groups.items() if len(a) >= 2 and len(set(a)) >= 2]


def players_without_contract(root: str) -> list[tuple]:
    named = {(r[0], r[4]) for r in contract_rows(root)}
    return [(r[0], r[1], r[2], r[3], r[4]) for r in roster_rows(root) if (r[0], r[4]) not in named]


def unmatched_playoff_names(root: str) -> set[tuple]:
    names = {(t[0], t[2]) for t in build_teams(root)}
    return {p for p in playoff_teams(root) if p not in names}


def multi_row_seasons(root: str) -> list[tuple]:
    rows: dict = {}
    for r in season_history(root):
        if r[2] == SEASON:
            rows.setdefault(r[0], []).append((r[1], r[3]))
    return [(link, len(v), min(v)[1]) for link, v in rows.items() if len(v) > 1]


def standings_history(root: str) -> list[tuple]:
    """(page_id, league, row_pos, team, name, win, loss) of every good standings fetch."""
    pages = pd.read_parquet(f"{root}/site_pages.parquet").drop_duplicates("page_id")
    good = pages[(pages.http_status == 200) & pages.html.fillna("").str.contains("</body>", regex=False)]
    out = []
    for pid, url, html in zip(good.page_id, good.url, good.html):
        m = re.fullmatch(re.escape(HOST) + r"/([^/]+)/", url)
        if not m:
            continue
        lg, pos = m.group(1), 0
        for r in parse(html).rows:
            c = cell(r, "payroll_text")
            if not c or not c["anchors"]:
                continue
            a = c["anchors"][0]
            hm = re.fullmatch(r"/([^/]+)/contracts/([^/]+)\.html", a["attrs"].get("href") or "")
            if not hm or hm.group(1) != lg:
                continue
            name = (a["attrs"].get("title") or "").strip().removesuffix(" Team Payroll").strip()
            out.append((int(pid), lg, pos, hm.group(2), name, as_int(text(r, "wins")),
                        as_int(text(r, "losses"))))
            pos += 1
    return out


def roster_moves(root: str) -> list[tuple]:
    teams: dict = {}
    for r in roster_rows(root):
        teams.setdefault(r[3], set()).add((r[0], r[1]))
    return [(link, lg, team, len(t)) for link, t in teams.items() if len(t) > 1 for lg, team in t]


def standings_changes(root: str) -> list[tuple]:
    pages = pd.read_parquet(f"{root}/site_pages.parquet").drop_duplicates("page_id")
    at = dict(zip(pages.page_id, pages.fetched_at))
    last: dict = {}
    for pid, lg, pos, team, name, win, loss in standings_history(root):
        if win is not None and loss is not None:
            last[(lg, team, pid)] = (win, loss)
    series: dict = {}
    for (lg, team, pid), (win, loss) in last.items():
        series.setdefault((lg, team), []).append((at[pid], pid, win, loss))
    out = []
    for (lg, team), seq in series.items():
        prev = None
        for fetched, pid, win, loss in sorted(seq):
            if prev is None or (win, loss) != prev:
                out.append((lg, team, pid, win, loss, prev[0] if prev else None, prev[1] if prev else None))
            prev = (win, loss)
    return out


def contract_history(root: str) -> list[tuple]:
    pages = pd.read_parquet(f"{root}/site_pages.parquet").drop_duplicates("page_id")
    good = pages[(pages.http_status == 200) & pages.html.fillna("").str.contains("</body>", regex=False)]
    out = []
    for pid, url, html in zip(good.page_id, good.url, good.html):
        m = re.fullmatch(re.escape(HOST) + r"/([^/]+)/contracts/([^/]+)\.html", url)
        if not m:
            continue
        pos = 0
        for r in parse(html).rows:
            c = cell(r, "player")
            links = [a for a in (c["anchors"] if c else [])
                     if (a["attrs"].get("href") or "").startswith("/players/")]
            if not links or c["em"]:
                continue
            digits = re.sub(r"\D", "", text(r, "remain_gtd"))
            out.append((m.group(1), m.group(2), int(pid), pos, links[0]["attrs"]["href"],
                        links[0]["text"].strip(), int(digits) if digits else 0))
            pos += 1
    return out


def player_page_freshness(root: str) -> list[tuple]:
    latest = latest_good(root)
    at = dict(zip(latest.url, latest.fetched_at))
    listed: dict = {}
    for r in roster_rows(root):
        url = f"{HOST}/{r[0]}/teams/{r[1]}/{SEASON}.html"
        listed[r[3]] = max(at[url], listed.get(r[3], at[url]))
    return [(link, t, at.get(HOST + link), (t - at[HOST + link]).total_seconds() if HOST + link in at else None)
            for link, t in listed.items()]


def league_coverage(root: str) -> list[tuple]:
    targets = pd.read_parquet(f"{root}/crawl_targets.parquet")
    good = [m.group(1) for m, _ in _by_pattern(latest_good(root), re.escape(HOST) + r"/([^/]+)/")]
    roster, codes = roster_rows(root), {(r[0], r[2]) for r in standings(root)}
    played = {r[0] for r in season_history(root) if r[2] == SEASON}
    paid = {(r[0], r[4]) for r in contract_rows(root)}
    players = {(r[0], r[3]) for r in roster}
    contracted = {(r[0], r[3]) for r in roster if (r[0], r[4]) in paid}
    leagues = set(targets[targets.active & (targets.season == SEASON)].league) | set(good) | {r[0] for r in roster}
    return [(lg, sum(c[0] == lg for c in codes), sum(p[0] == lg for p in players),
             sum(p[0] == lg and p[1] in played for p in players), sum(p[0] == lg for p in contracted)) for lg in leagues]


def team_payroll(root: str) -> list[tuple]:
    kept, owed = {}, {}
    for m, html in _by_pattern(latest_good(root), re.escape(HOST) + r"/([^/]+)/"):
        for r in parse(html).rows:
            c = cell(r, "payroll_text")
            hm = c and c["anchors"] and re.fullmatch(r"/([^/]+)/contracts/([^/]+)\.html", c["anchors"][0]["attrs"].get("href") or "")
            if hm and hm.group(1) == m.group(1) and as_int(text(r, "wins")) is not None and as_int(text(r, "losses")) is not None:
                kept[m.group(1), hm.group(2)] = re.sub(r"\D", "", c["anchors"][0]["text"])
    for lg, team, pos, link, name, amount in sorted(contract_rows(root), key=lambda r: r[:3]):
        owed.setdefault((lg, team), {})[link] = amount
    out = []
    for lg, team, name, win, _, _ in build_teams(root):
        payroll, amounts = int(kept[lg, team]) if kept[lg, team] else None, owed.get((lg, team), {}).values()
        out.append((lg, team, name, win, payroll, sum(amounts), sum(a > 0 for a in amounts), payroll / win if win and payroll is not None else None))
    return out


def playoff_race(root: str) -> list[tuple]:
    pages = pd.read_parquet(f"{root}/site_pages.parquet").drop_duplicates("page_id").set_index("page_id")
    east, final, last, records = conference(root), {t[:2]: t[5] for t in build_teams(root)}, {}, {}
    for pid, lg, _, team, _, win, loss in standings_history(root):
        day = pages.fetched_at[pid].date()
        last[lg, day] = max(last.get((lg, day), (pages.fetched_at[pid], pid)), (pages.fetched_at[pid], pid))
        if win is not None and loss is not None:
            records[pid, team] = (lg, day, win, loss)
    rows = [(lg, day, team, east[lg, team], w, lo, w / (w + lo) if w + lo else 0.0) for (pid, team), (lg, day, w, lo) in records.items()
            if last[lg, day][1] == pid and (lg, team) in east]
    out = []
    for r in rows:
        place = 1 + sum(o[0] == r[0] and o[1] == r[1] and o[3] == r[3] and o[6] > r[6] for o in rows)
        out.append((*r, place, place <= 8, final.get((r[0], r[2]))))
    return out
