"""Removal of boilerplate lines that many sites share, in DataFrame operations only.

A line's spread is the number of distinct sites that print it. HyperLogLog sketches, merged
by aggregation, estimate it for every line; lines whose estimate lies near the threshold are
counted exactly. Widespread lines are cut from the documents that carry them. A document
without any other line is a copy, not a carrier of boilerplate: it stays whole, for
document-level de-duplication to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.texts import broadcast_if_small, free_name, saved
from courtline.sources.tables import read_table

#: log2 of the sketch's registers: a relative error of about 3 %.
SKETCH_BITS = 10
#: Estimates within this factor of the threshold, eight errors wide, are counted exactly.
NEAR = 0.25


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The `line` keys that occur on at least `min_sites` distinct sites of lines(line, site)."""
    spread = saved(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .filter(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    sure = spread.filter(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    near = broadcast_if_small(spread.filter(F.col("sites") <= min_sites * (1 + NEAR)).select("line"))
    exact = (lines.join(near, "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").count().filter(F.col("count") >= min_sites).select("line"))
    return sure.unionByName(exact)


def drop_widespread_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """docs(doc_id, text, source, ...) with widespread lines cut from `text`, plus `n_lines`
    and `n_removed`.

    Lines are compared without blanks at their ends; blank lines never count. Documents that
    hold nothing but widespread lines stay whole. A NULL source is a site of its own. NULL texts
    stay NULL with 0 lines, empty texts stay empty; other columns pass through, save that columns named n_lines or n_removed are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    row = F.xxhash64("doc_id", "text")
    lines = saved(docs.select(row.alias("row"), F.xxhash64("source").alias("site"),
                              F.explode(F.split("text", "\n")).alias("text"))
                  .filter(F.trim("text") != "")
                  .select("row", "site", _line_key(F.col("text")).alias("line")), "lines")
    spread = saved(widespread_lines(lines, min_sites), "widespread-lines")
    found = (lines.join(broadcast_if_small(spread), "line", "left_semi").groupBy("row")
             .agg(F.collect_set("line").alias("lines")))
    found = saved(found.select(F.struct("row", "lines").alias(free_name(docs))), "line-cuts")
    cut = F.col(found.columns[0])
    joined = docs.join(broadcast_if_small(found, F.size(cut["lines"])), row == cut["row"], "left")

    all_lines = F.split("text", "\n")
    kept = F.filter(all_lines, lambda x: (F.trim(x) == "") | ~F.array_contains(cut["lines"], _line_key(x)))
    name = free_name(joined)
    cleaned = joined.withColumn(name, F.when(cut.isNotNull(), kept))
    kept = F.col(name)
    cuts = F.coalesce(F.exists(kept, lambda x: F.trim(x) != ""), F.lit(False))
    return cleaned.select(
        *[F.when(cuts, F.array_join(kept, "\n")).otherwise(F.col("text")).alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines)).alias("n_lines"),
        F.when(cuts, F.size(all_lines) - F.size(kept)).otherwise(0).alias("n_removed"))


def run_line_spread(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines cut that ten or more sites share."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return drop_widespread_lines(docs).select("doc_id", "text", "n_lines", "n_removed")
