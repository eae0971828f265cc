"""The crawl archive: its summary against SQL, its restored fetches against the crawl, and damage."""

from __future__ import annotations

import pytest

from courtline.plans import archive
from courtline.sources.tables import read_table
from tests.compare import assert_same, duckdb_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_gives_back_every_fetch(spark, scale, tmp_path):
    root = data_dir(scale)
    pages = read_table(spark, root, "site_pages")
    assert_same(spark_rows(archive.archive(pages, str(tmp_path))), duckdb_rows(root, archive.CRAWL_ARCHIVE_SQL))
    log, bodies = (spark.read.parquet(str(tmp_path / t)) for t in ("fetches", "bodies"))
    again = archive.restore(log, bodies).select(*pages.columns)
    once = pages.dropDuplicates(["page_id"])
    assert again.count() == once.count() and again.exceptAll(once).isEmpty()
    assert bodies.count() == pages.select("html").filter("html is not null").distinct().count()

    with pytest.raises(ValueError, match="[1-9][0-9]* fetches without"):
        archive.check_archive(log, bodies.orderBy("digest").offset(1))
    changed = bodies.selectExpr("digest", "bytes", "concat(html, ' ') as html")
    with pytest.raises(ValueError, match="bodies changed"):
        archive.check_archive(log, changed)
    with pytest.raises(ValueError, match="stored twice"):
        archive.check_archive(log, bodies.unionByName(bodies))
