"""The page store kept current from the crawl stream.

Each micro-batch appends its latest good fetch of every URL; the store is the latest of these. A fetch
that arrives days late, or a redelivered copy, is not the latest and changes nothing, so the
result does not depend on batch sizes, arrival order or where the stream was stopped and resumed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtline.sources import crawl
from courtline.streaming import store

STORE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])


def read_pages(spark: SparkSession, store_dir: str, before: int | None = None) -> DataFrame:
    """Each URL's latest good fetch, with the batch that brought it."""
    return store.newest(store.read_batches(spark, store_dir, STORE_SCHEMA, before), ["url"], ["fetched_at", "page_id"])


def append_pages(batch: DataFrame, store_dir: str, batch_id: int, url_pattern: str | None = None) -> DataFrame:
    """Adds a batch to the store and returns the store as it is then. Rows whose `batch` is
    `batch_id` are the pages that changed."""
    store.append_batch(crawl.latest_good(batch, url_pattern), store_dir, batch_id)
    return read_pages(batch.sparkSession, store_dir, batch_id + 1)


def run_page_store_stream(spark: SparkSession, root: str, files_per_batch: int | None = None,
                          source_path: str | None = None) -> DataFrame:
    d = store.stream_dir(spark, "page_store", source_path or root)
    store_dir = posixpath.join(d, "store")
    stream = store.read_site_pages_stream(spark, root, files_per_batch, source_path)
    store.run_to_end(stream.writeStream.foreachBatch(lambda batch, i: store.append_batch(crawl.latest_good(batch), store_dir, i)),
                     posixpath.join(d, "checkpoint"))
    return read_pages(spark, store_dir).drop("batch")
