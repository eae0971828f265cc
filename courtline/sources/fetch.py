"""Fetching frontier URLs from the live site into a crawl store.

URLs are spread over tasks by a hash of the URL; each task fetches its share one at a
time with `mapInPandas`, retrying throttled (429), failed (5xx) and unanswered requests
with exponential backoff. Every attempt becomes one fetch row in the `site_pages` shape,
so the store keeps the full history that the snapshot and health jobs read. A request
that gets no HTTP answer at all (DNS or connection failure) is recorded with status 0.

Work is at-least-once: if a task is lost and rerun, its URLs are fetched again and the
store gains a few more fetches, which the latest-fetch logic already tolerates.
"""

from __future__ import annotations

import socket
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETRY_STATUSES = {0, 429, 500, 502, 503, 504}
USER_AGENT = "courtline-crawler/0.1"
DNS_FAILURE_TTL = 60.0

# Hosts whose name did not resolve, with the time of the failure. Kept per Python worker,
# so a task does not wait on the resolver again for every URL of a host that is down.
_unresolved: dict[str, float] = {}


def _host(url: str) -> str:
    return urllib.parse.urlsplit(url).hostname or ""


def unreachable(url: str) -> bool:
    """True while the URL's host is in the negative DNS cache."""
    failed = _unresolved.get(_host(url))
    return failed is not None and time.monotonic() - failed < DNS_FAILURE_TTL


FETCH_SCHEMA = ("url string, attempt int, fetched_at timestamp, received_at timestamp, "
                "http_status int, html string")


def http_get(url: str, timeout: float = 10.0) -> tuple[int, str | None]:
    """(status, body) of one GET; (0, None) when no HTTP answer came back."""
    if unreachable(url):
        return 0, None
    request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp is not None else None
        return e.code, body or None
    except urllib.error.URLError as e:
        if isinstance(e.reason, socket.gaierror):
            _unresolved[_host(url)] = time.monotonic()
        return 0, None
    except (OSError, ValueError):
        return 0, None


def _fetcher(fetch: Callable[[str], tuple[int, str | None]], retries: int, backoff: float,
             pause: float):
    def run(batches):
        for pdf in batches:
            out = []
            for url in pdf["url"]:
                for attempt in range(retries + 1):
                    started = pd.Timestamp.now(tz="UTC")
                    status, body = fetch(url)
                    out.append((url, attempt, started, pd.Timestamp.now(tz="UTC"),
                                int(status), body))
                    if status not in RETRY_STATUSES or unreachable(url):
                        break
                    time.sleep(backoff * (2 ** attempt))
                time.sleep(pause)
            yield pd.DataFrame(out, columns=["url", "attempt", "fetched_at", "received_at",
                                             "http_status", "html"])
    return run


def fetch_urls(urls: DataFrame, fetch: Callable[[str], tuple[int, str | None]] = http_get,
               retries: int = 3, backoff: float = 0.5, pause: float = 0.0,
               tasks: int | None = None) -> DataFrame:
    """One `site_pages` row per attempt for every URL in `urls` (column `url`)."""
    spark = urls.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = urls.select("url").distinct().repartition(n, "url")
    fetched = spread.mapInPandas(_fetcher(fetch, retries, backoff, pause), FETCH_SCHEMA)
    return fetched.select(
        F.xxhash64("url", "fetched_at", "attempt").alias("page_id"), "url", "fetched_at",
        "received_at", "http_status", "html")


def append_fetches(fetches: DataFrame, store_dir: str, run_id: str) -> DataFrame:
    """Appends one run's fetches to the store, partitioned by run; returns that run."""
    fetches.withColumn("fetch_run", F.lit(run_id)).write.mode("append") \
        .partitionBy("fetch_run").parquet(store_dir)
    spark = fetches.sparkSession
    return (spark.read.option("basePath", store_dir).parquet(f"{store_dir}/fetch_run={run_id}")
            .drop("fetch_run"))
