"""Frontier fetching with a stand-in for the network: retries, statuses, store appends.

The responses below are made up for the test; no network or server is used.
"""

from __future__ import annotations

import tempfile

from courtline.plans import frontier
from courtline.sources import fetch
from courtline.sources.tables import read_table


def test_retries_until_an_answer(spark):
    def fake(url):
        # Made-up responses: 'flaky' URLs fail twice, 'gone' ones are 404, others 200.
        import random
        if "gone" in url:
            return 404, None
        if "flaky" in url and random.random() < 2:
            return 503, None
        return 200, "<html><body>ok</body></html>"

    urls = spark.createDataFrame([("https://x.example/ok",), ("https://x.example/gone",),
                                  ("https://x.example/flaky",)], "url string")
    rows = fetch.fetch_urls(urls, fetch=fake, retries=2, backoff=0.0).collect()
    by_url = {}
    for r in rows:
        by_url.setdefault(r["url"], []).append(r["http_status"])
    assert by_url["https://x.example/ok"] == [200]
    assert by_url["https://x.example/gone"] == [404]
    assert by_url["https://x.example/flaky"] == [503, 503, 503]
    assert len({r["page_id"] for r in rows}) == len(rows)


def test_frontier_fetch_appends_runs(spark, root):
    def fake(url):
        return 200, f"<html><body>{url}</body></html>"

    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages, targets = read_table(spark, root, "site_pages"), read_table(spark, root, "crawl_targets")
    first = frontier.fetch_frontier_pages(pages, targets, store, "r1", fetch=fake)
    second = frontier.fetch_frontier_pages(pages, targets, store, "r2", fetch=fake)
    n = frontier.page_frontier(pages, targets).count()
    assert first.count() == n and second.count() == n
    assert spark.read.parquet(store).count() == 2 * n
    assert first.columns == ["page_id", "url", "fetched_at", "received_at", "http_status", "html"]
