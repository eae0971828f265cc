"""The crawl store: classification of fetches and the latest good fetch of each URL.

`site_pages` holds one row per fetch, redelivered fetches repeated with identical values.
A fetch is *good* when it returned 200 and its body was not cut off. Every extraction job
reads only the latest good fetch of each URL (greatest `fetched_at`, then `page_id`).

Scale: the latest fetch is a `max_by` aggregation keyed by URL. Its partial aggregate runs
before the shuffle, so each map task sends at most one candidate page per URL; a URL
refetched constantly (the busiest league's standings) never lands whole in one task, and
redelivered copies need no separate de-duplication because `max_by` is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions import html as H
from courtline.site import DEFAULT_SITE, Site


def is_good() -> Column:
    return (F.col("http_status") == 200) & H.is_complete(F.col("html"))


def classify(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Adds `kind` and `league` (NULL for player and unrecognised pages)."""
    return pages.withColumn("kind", site.kind(F.col("url"))).withColumn(
        "league", site.league(F.col("url")))


def fetch_order() -> Column:
    return F.struct(F.col("fetched_at"), F.col("page_id"))


def latest_good(pages: DataFrame, url_pattern: str | None = None,
                with_html: bool = True) -> DataFrame:
    """(url, page_id, fetched_at[, html]) of each URL's latest good fetch.

    `url_pattern` restricts the URLs before the aggregation, so pages of other kinds are
    dropped map-side and never shuffled.
    """
    good = pages.filter(is_good())
    if url_pattern is not None:
        good = good.filter(F.col("url").rlike(url_pattern))
    fields = [F.col("page_id"), F.col("fetched_at")] + ([F.col("html")] if with_html else [])
    best = good.groupBy("url").agg(F.max_by(F.struct(*fields), fetch_order()).alias("b"))
    return best.select("url", *[F.col(f"b.{f}") for f in
                                ["page_id", "fetched_at"] + (["html"] if with_html else [])])


def latest_of(pages: DataFrame, url_pattern: str, is_latest: bool = False) -> DataFrame:
    """Latest good fetch of the URLs matching `url_pattern`.

    With `is_latest`, `pages` already holds one latest good fetch per URL (the output of
    `latest_good` over a wider pattern, or a page store); it is only filtered. Jobs that
    read several page kinds reduce the store once and share that result, so the fetch
    table is scanned and shuffled once rather than once per kind.
    """
    if is_latest:
        return pages.filter(F.col("url").rlike(url_pattern)).select(
            "url", "page_id", "fetched_at", "html")
    return latest_good(pages, url_pattern)


def latest_any(pages: DataFrame) -> DataFrame:
    """(url, last_page_id, last_status, attempts) over all fetches of each URL."""
    meta = pages.select("url", "page_id", "fetched_at", "http_status")
    last = meta.groupBy("url").agg(
        F.max_by(F.struct("page_id", "http_status"), fetch_order()).alias("b"))
    attempts = (meta.select("url", "page_id").distinct()
                .groupBy("url").agg(F.count("*").alias("attempts")))
    return (last.join(attempts, "url")
            .select("url", F.col("b.page_id").alias("last_page_id"),
                    F.col("b.http_status").alias("last_status"), "attempts"))


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per page_id: repeated deliveries of a fetch are identical, keep one."""
    return pages.dropDuplicates(["page_id"])


def matching(pages: DataFrame, pattern: str, *names: str) -> DataFrame:
    """Rows whose URL matches `pattern`, with its capture groups as named columns."""
    out = pages.filter(F.col("url").rlike(pattern))
    for i, name in enumerate(names, start=1):
        out = out.withColumn(name, F.regexp_extract("url", pattern, i))
    return out
