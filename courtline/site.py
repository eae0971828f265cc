"""URL layout of the statistics site and the season being collected.

Every job takes a `Site` so that the host and season are arguments, not constants buried
in expressions. Paths after the host decide a page's kind and league:

    /<lg>/                         standings
    /<lg>/playoffs/<LG>_<season>.html  playoffs
    /<lg>/teams/<CODE>/<season>.html   roster
    /<lg>/contracts/<CODE>.html        contracts
    /players/<c>/<slug>.html           player (no league)
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Site:
    host: str = "https://hoopsarchive.example"
    season: int = 2026

    # --- URL builders (Column -> Column) -------------------------------------------
    def standings_url(self, league: Column) -> Column:
        return F.concat(F.lit(self.host + "/"), league, F.lit("/"))

    def playoffs_url(self, league: Column) -> Column:
        return F.concat(
            F.lit(self.host + "/"), league, F.lit("/playoffs/"), F.upper(league),
            F.lit(f"_{self.season}.html"),
        )

    def roster_url(self, league: Column, team: Column) -> Column:
        return F.concat(F.lit(self.host + "/"), league, F.lit("/teams/"), team,
                        F.lit(f"/{self.season}.html"))

    def contracts_url(self, league: Column, team: Column) -> Column:
        return F.concat(F.lit(self.host + "/"), league, F.lit("/contracts/"), team, F.lit(".html"))

    def page_url(self, path: Column) -> Column:
        return F.concat(F.lit(self.host), path)

    # --- URL parsing -------------------------------------------------------------------
    def path(self, url: Column) -> Column:
        """The path after the host, or NULL for a URL on another host."""
        prefix = self.host
        return F.when(url.startswith(prefix), F.substring(url, len(prefix) + 1, 1 << 30))

    def kind(self, url: Column) -> Column:
        p = self.path(url)
        return (
            F.when(p.rlike(r"^/players/"), F.lit("player"))
            .when(p.rlike(r"^/[^/]+/$"), F.lit("standings"))
            .when(p.rlike(r"^/[^/]+/playoffs/"), F.lit("playoffs"))
            .when(p.rlike(r"^/[^/]+/teams/"), F.lit("roster"))
            .when(p.rlike(r"^/[^/]+/contracts/"), F.lit("contracts"))
            .otherwise(F.lit("other"))
        )

    def league(self, url: Column) -> Column:
        """League slug of a league page; NULL for player pages and anything else."""
        p = self.path(url)
        slug = F.regexp_extract(p, r"^/([^/]+)/", 1)
        return F.when(
            p.rlike(r"^/[^/]+/(?:$|playoffs/|teams/|contracts/)") & ~p.rlike(r"^/players/"), slug
        )

    # URL patterns of the pages the jobs read; group 1 is the league, group 2 the code.
    def standings_pattern(self) -> str:
        return "^" + re.escape(self.host) + r"/([^/]+)/$"

    def playoffs_pattern(self) -> str:
        return "^" + re.escape(self.host) + r"/([^/]+)/playoffs/([^/]+)_" + str(self.season) + r"\.html$"

    def roster_pattern(self) -> str:
        return "^" + re.escape(self.host) + r"/([^/]+)/teams/([^/]+)/" + str(self.season) + r"\.html$"

    def contracts_pattern(self) -> str:
        return "^" + re.escape(self.host) + r"/([^/]+)/contracts/([^/]+)\.html$"

    def player_pattern(self) -> str:
        return "^" + re.escape(self.host) + r"(/players/.+)$"

    def patterns(self, *kinds: str) -> str:
        """One pattern matching the URLs of any of the named page kinds."""
        return "|".join("(?:" + getattr(self, f"{k}_pattern")() + ")" for k in kinds)

    def stage_pattern(self) -> str:
        """Every page kind the team and player stages read."""
        return self.patterns("standings", "playoffs", "roster", "contracts", "player")


DEFAULT_SITE = Site()
