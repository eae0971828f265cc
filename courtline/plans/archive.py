"""The crawl archive: every distinct page body stored once, and a log that leads back to each fetch.

Most refetches of a page bring the body it had. The archive keeps two tables: `bodies`, one row
for each distinct body under its SHA-256 digest, and `fetches`, one narrow row for each fetch with
the digest of what it brought.

Bodies never cross a shuffle for this. Digests are taken where the files are read; the rest works on
narrow rows, down to the place (file and row) of one fetch for each digest. Only those rows are
read again with their body.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.sources.tables import Scratch, job_path, overwrite_parquet, read_table

PLACE = ["file", "row"]


def located(pages: DataFrame) -> DataFrame:
    """The rows of Parquet files with the file and the row in it that each comes from."""
    return pages.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def archive(pages: DataFrame, out_dir: str) -> DataFrame:
    """Writes `fetches` and `bodies` under `out_dir`, checks them, and returns `archive_summary`.

    `pages` is read from Parquet files. A fetch that was delivered twice is logged once; its
    copies are equal. Fetches without a body have no digest; an empty body is a body.
    """
    spark = pages.sparkSession
    facts = located(pages).select(*[c for c in pages.columns if c != "html"], F.sha2("html", 256).alias("digest"),
                                  F.octet_length("html").cast("long").alias("bytes"), *PLACE)
    with Scratch(spark) as scratch:
        # Digests are the costly part, so the narrow rows are written before they are sorted out.
        facts = scratch.save(facts, "facts")
        log = overwrite_parquet(facts.dropDuplicates(["page_id"]).drop("bytes", *PLACE), posixpath.join(out_dir, "fetches"))
        first = (facts.filter("digest is not null").groupBy("digest")
                 .agg(F.min(F.struct(*PLACE)).alias("at"), F.first("bytes").alias("bytes"))
                 .select("digest", "bytes", "at.*"))
        first = scratch.save(first, "first")
        bodies = located(pages.select("html")).join(first, PLACE).select("digest", "bytes", "html")
        bodies = overwrite_parquet(bodies, posixpath.join(out_dir, "bodies"))
    check_archive(log, bodies)
    return archive_summary(log, bodies)


def check_archive(log: DataFrame, bodies: DataFrame) -> None:
    """Raises ValueError unless log and bodies, as written, give back every fetch: each body
    still has its digest, no digest has two bodies, and every digest in the log has one."""
    stored = bodies.select("digest", (F.sha2("html", 256) == F.col("digest")).alias("intact"))
    count, distinct, intact = stored.agg(F.count("*"), F.count_distinct("digest"), F.count_if("intact")).first()
    missing = log.filter("digest is not null").join(stored.select("digest"), "digest", "left_anti").count()
    if missing or not count == distinct == intact:
        raise ValueError(f"the archive is damaged: {count - intact} bodies changed, {count - distinct} stored twice, "
                         f"{missing} fetches without their body")


def restore(log: DataFrame, bodies: DataFrame) -> DataFrame:
    """Every archived fetch as it was crawled, once."""
    return log.join(bodies.select("digest", "html"), "digest", "left").drop("digest")


def archive_summary(log: DataFrame, bodies: DataFrame) -> DataFrame:
    """What each stored body saves: how many fetches of how many URLs brought it, and when."""
    uses = log.filter("digest is not null").groupBy("digest").agg(
        F.count("*").alias("fetches"), F.count_distinct("url").alias("urls"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    return bodies.select("digest", "bytes").join(uses, "digest").select(
        "digest", "bytes", "fetches", "urls", "first_fetched_at", "last_fetched_at")


def run_crawl_archive(spark: SparkSession, root: str) -> DataFrame:
    return archive(read_table(spark, root, "site_pages"), job_path(spark, root, "crawl_archive"))


CRAWL_ARCHIVE_SQL = """
SELECT sha256(html) AS digest, strlen(html) AS bytes, count(DISTINCT page_id) AS fetches, count(DISTINCT url) AS urls,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM site_pages WHERE html IS NOT NULL GROUP BY html
"""
