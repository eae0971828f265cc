"""Jobs with a reference SQL statement, compared with DuckDB over the same files."""

from __future__ import annotations

import pytest

from courtline.plans import relational
from tests.compare import duckdb_rows, spark_rows


def test_top_guaranteed_is_ordered(spark, root):
    got = spark_rows(relational.run_top_guaranteed(spark, root))
    assert got == [tuple(r) for r in duckdb_rows(root, relational.TOP_GUARANTEED_SQL)]
