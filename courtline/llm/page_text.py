"""Main text of web pages by a consensus of each host's pages.

Pages of one host share their templates. Every page scores its containers, named by their paths of tags and
classes without numbers, and votes for the one that holds its article. Spark counts these votes by
host, and how often the text at each path is the same as on other pages. A path whose text mostly
repeats is part of the template: a notice, a sidebar or a footer, whatever its class is called. Each page is
then read again from the containers on the first of its host's winning paths that holds all of its
article, without the host's repeated parts, and from its own container where no path wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.texts import free_name, saved, with_columns
from courtline.sources.tables import read_table

#: A comment, a declaration or a tag; quoted attribute values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>"""
                    r"""|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""", re.DOTALL)
#: One attribute with its value, so that nothing is sought inside values.
ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "table"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, or never part of the text.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp"}
BOILERPLATE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
#: Class names and ids that mark what surrounds an article, alone or joined to each other.
BOILERPLATE_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
sidebar comment comments respond disqus cookie cookies consent gdpr notice newsletter subscribe subscription social
share sharing related recommended menu nav navbar navigation breadcrumb breadcrumbs footer masthead popup modal
pagination pager toolbar widget login signup skip""".split())
#: Those that no theme gives to a whole page.
SURE_NAMES = {"comment", "comments", "respond", "disqus", "cookie", "cookies", "consent", "gdpr"}
#: Words that change nothing about such a name, as in site-footer or comment-list.
NEUTRAL_NAMES = set("""site list area bar box body div section wrapper wrap container inner outer block content left right
top bottom main primary secondary global page fixed sticky thread user users reader readers item items entry panel
col column row text""".split())
#: A path is part of its host's template if it is on so many different pages and has at most half as many texts.
LEAST_PAGES = 3
#: A doubtful element is read if it holds so many times the text around it: it wraps the page.
WRAPPED = 10
MAX_DEPTH = 64  # containers nested deeper share their ancestor's path


def _attributes(source: str) -> dict[str, str]:
    """Values by lower-case name; of repeated attributes the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), "".join(values))
    return found


def _marks(attributes: dict[str, str]) -> set[str]:
    """Words of the class names, and of the id, that consist of boilerplate names as a whole."""
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split()
    found = [set(re.findall("[a-z]{2,}", n)) - NEUTRAL_NAMES for n in names]
    return {word for words in found if words <= BOILERPLATE_NAMES for word in words}


#: How sure it is that an element is boilerplate.
KEPT, DOUBTFUL, LEFT_OUT = range(3)


def _doubt(tag: str, attributes: dict[str, str], in_article: bool) -> int:
    """Names and forms are doubtful marks: themes and frameworks put them on whole pages too."""
    if (tag in BOILERPLATE_TAGS and tag != "form" and not (tag == "header" and in_article) or "hidden" in attributes
            or attributes.get("aria-hidden", "").lower() == "true" or attributes.get("role", "").lower() in BOILERPLATE_ROLES):
        return LEFT_OUT
    if attributes and tag not in ("html", "body", "main"):
        marks = _marks(attributes)
        if marks & SURE_NAMES:
            return LEFT_OUT
        if marks and tag != "article":
            return DOUBTFUL
    return DOUBTFUL if tag == "form" else KEPT


def _covers(outer: list, inner: list) -> bool:
    return outer[1] <= inner[1] and outer[2] >= inner[2]


class Page:
    """A page's text outside boilerplate, and its containers as ranges of that text.

    An element that is boilerplate by its name alone, but holds nearly all of the page's text outside
    links, is read like any other, unless that text stands beside an article.
    """

    def __init__(self, html: str | None):
        if wrappers := self._read(html or "", set()):
            self._read(html or "", wrappers)

    def _read(self, html: str, wrappers: set[int]) -> set[int]:
        """Reads the page; returns where the doubtful elements start that should be kept.
        Those in `wrappers` are."""
        self.pieces: list[str] = []
        self.linked = 0
        #: path, first piece, end piece, characters outside links
        self.containers: list[list] = []
        self.titles: list[int] = []  # pieces in first-level headings
        # of each open element: tag, container, doubt, in a link?, path, depth, in an article?, number among the doubtful
        stack: list[tuple] = [("", -1, KEPT, False, "", 0, False, -1)]
        opened, at = Counter(), 0
        sizes = [0, 0, 0]  # characters outside links: kept, in doubtful elements, kept in articles
        doubtful: list[list[int]] = []  # start, characters, in an article?

        def text(end: int) -> None:
            if end > at and stack[-1][2] < LEFT_OUT:
                piece = html[at:end]
                piece = unescape(piece) if "&" in piece else piece
                size = 0 if stack[-1][3] else len(piece) - piece.count(" ")
                sizes[stack[-1][2]] += size
                if stack[-1][2] == KEPT:
                    if opened["h1"] > 0 and not piece.isspace():
                        self.titles.append(len(self.pieces))
                    self.pieces.append(piece)
                    sizes[2] += size * stack[-1][6]

        def close(depth: int) -> None:
            while len(stack) > depth:
                tag, container, *_, number = stack.pop()
                opened[tag] -= 1
                if tag in CONTAINERS and container >= 0:
                    own = self.containers[container]
                    own[2], own[3] = len(self.pieces), sizes[0] - own[3]
                if number >= 0:
                    doubtful[number][1] = sizes[1] - doubtful[number][1]

        closed = html.rfind(">") + 1  # no tag ends after it, so none is looked for there
        while m := MARKUP.search(html, at, closed):
            if m[0].startswith("<!--") and not (len(m[0]) > 6 and m[0].endswith("-->")):
                break
            text(m.start())
            at = m.end()
            tag = (m[2] or m[5] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                self.pieces.append(" ")
            if m[1] or m[4]:
                if opened[tag] > 0:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
                continue
            attributes = m[3] if m[2] else m[6]
            if tag in RAW:
                if not attributes.endswith("/") or tag != "svg":
                    end = re.compile(rf"</{tag}[^>]*>", re.IGNORECASE).search(html, at)
                    at = end.end() if end else len(html)
                continue
            if tag in VOID:
                continue
            if tag in ("p", "li", "tr", "td") and stack[-1][0] == tag:
                close(len(stack) - 1)  # these end where the next one starts
            _, container, doubt, link, path, depth, article, _ = stack[-1]
            names, number = _attributes(attributes) if attributes else {}, -1
            if doubt < LEFT_OUT:
                own = _doubt(tag, names, article)
                if own == DOUBTFUL and m.start() in wrappers:
                    own = KEPT
                elif own == DOUBTFUL:
                    number = len(doubtful)
                    doubtful.append([m.start(), sizes[1], article])
                doubt = max(doubt, own)
            if tag in CONTAINERS and doubt == KEPT:
                classes = sorted(re.sub(r"\d+", "", names.get("class", "")).split())
                path = f"{path}>{'.'.join([tag, *classes])}" if depth < MAX_DEPTH else path
                self.containers.append([path, len(self.pieces), len(self.pieces), sizes[0]])
                container, depth = len(self.containers) - 1, depth + 1
            elif tag in CONTAINERS:
                container = -1
            stack.append((tag, container, doubt, link or tag == "a", path, depth, article or tag == "article", number))
            opened[tag] += 1
        endless = html.find("<!--", at)  # a comment that nothing ends
        text(endless if endless >= 0 else len(html))
        close(1)
        self.size = sizes[0]
        return {start for start, size, inside in doubtful
                if 2 * size > sizes[0] + sizes[1] and size > WRAPPED * sizes[0] and (inside or not sizes[2])}

    def _own(self, share: float = 0.8) -> list | None:
        """The innermost container of the whole article: of the outermost article element, if that
        has at least `share` of the text outside links, or else of all that text; and of the
        titles in either case."""
        article = next((c for c in self.containers if c[3] and c[3] >= share * self.size
                        and re.match(r"article\b", c[0].rpartition(">")[2])), None)
        holding = [c for c in self.containers if c[3] and (_covers(c, article) if article else c[3] == self.size)
                   and (not self.titles or c[1] <= self.titles[0] and self.titles[-1] < c[2])]
        return holding[-1] if holding else None

    def best(self) -> str:
        """Path of the innermost container that holds the whole article; empty if none does."""
        own = self._own()
        return own[0] if own else ""

    def scored(self) -> list[tuple[str, int, int, bool]]:
        """(path, digest of the text there, digest of the page's text, whether the page votes for
        the path) for each path with text."""
        def digest(ranges: list[list[int]]) -> int:
            text = self._joined(ranges, []).encode("utf-8", "replace")
            return int.from_bytes(blake2b(text, digest_size=8).digest(), "big", signed=True)

        own, places = self.best(), {}
        for path, start, end, size in self.containers:
            if size:
                places.setdefault(path, []).append([start, end])
        whole = digest([[0, len(self.pieces)]])
        return [(path, digest(ranges), whole, path == own) for path, ranges in places.items()]

    def text(self, paths: list[str], repeated: list[str] | None = None) -> str:
        """Text of the containers on the first of `paths` that hold the whole article; all text if
        none do. Containers on `repeated` paths are left out."""
        left_out = [c[1:3] for c in self.containers if c[0] in (repeated or ())]
        own = self._own()
        for path in paths if own else ():
            found = [c for c in self.containers if c[0] == path and c[3]]
            if any(_covers(c, own) for c in found):
                return self._joined([c[1:3] for c in found], left_out)
        return self._joined([[0, len(self.pieces)]], left_out)

    def _joined(self, ranges: list[list[int]], left_out: list[list[int]]) -> str:
        pieces = self.pieces
        if left_out:
            pieces = list(pieces)
            for start, end in left_out:
                pieces[start:end] = [" "] * (end - start)
            if not "".join(pieces).strip():  # nothing but repeated parts
                pieces = self.pieces
        done, parts = 0, []
        for start, end in ranges:  # in page order; a nested one adds nothing
            parts += [*pieces[max(start, done):end], " "]
            done = max(done, end)
        return " ".join("".join(parts).split())


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(url, r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def host_paths(pages: DataFrame, min_share: float = 0.2) -> DataFrame:
    """host, paths, repeated: for each host the container paths that at least `min_share` of its
    pages vote for, most votes first, and the paths whose text mostly repeats. Pages without
    a host or text have no vote."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [(host, *row) for host, html in zip(b["host"].to_pylist(), b["html"].to_pylist()) for row in Page(html).scored()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, [pa.string()] * 2 + [pa.int64()] * 2 + [pa.bool_()])],
                                  names=["host", "path", "text", "page", "best"])

    scored = (pages.select(_host("url").alias("host"), "html").filter("host != ''")
              .mapInArrow(vote, "host string, path string, text long, page long, best boolean")
              .groupBy("host", "path", "text", "page").agg(F.count_if("best").alias("votes"))  # copies of a page count as one
              .groupBy("host", "path").agg(F.count("*").alias("pages"), F.count_distinct("text").alias("texts"), F.sum("votes").alias("votes")))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    wins = F.when(F.col("share") >= min_share, F.struct((-F.col("votes")).alias("votes"), "path"))  # at most 1 / min_share
    repeats = F.when((F.col("pages") >= LEAST_PAGES) & (2 * F.col("texts") <= F.col("pages")), F.col("path"))
    return (scored.withColumn("share", share).groupBy("host")
            .agg(F.array_sort(F.collect_list(wins))["path"].alias("paths"), F.collect_list(repeats).alias("repeated")))


def extract_text(pages: DataFrame) -> DataFrame:
    """pages with `text`, the main text of the whole `html`.

    Character references are decoded, white space becomes single spaces, and blocks are
    joined in page order. NULL and empty pages, and pages of boilerplate alone, give an empty
    text. Pages without a usable url are read by their own best container. A column named
    text is replaced; all others are kept, whatever their names.
    """
    pages = pages.drop("text")
    name = free_name(pages)
    winners = saved(host_paths(pages), "host-paths").select(F.struct("host", "paths", "repeated").alias(name))
    joined = pages.join(winners, _host("url") == F.col(name)["host"], "left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = []
            for html, host in zip(b["html"].to_pylist(), b[name].to_pylist()):
                page, host = Page(html), host or {"paths": [], "repeated": []}
                texts.append(page.text([*host["paths"], page.best()], host["repeated"]))
            yield with_columns(b.drop_columns([name]), text=pa.array(texts, pa.string()))

    return joined.mapInArrow(read, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
