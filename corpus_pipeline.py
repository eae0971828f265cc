"""Builds a training corpus from crawled documents in five stages.

Toxic documents go; boilerplate lines that many sites share are cut; of each group of near
duplicates one document stays; benchmark passages are cut; and the rest is mixed to target
weights by source. Every stage works on the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.decontaminate import find_contamination
from courtline.llm.line_spread import drop_widespread_lines
from courtline.llm.shingle_join import near_duplicates
from courtline.llm.source_mix import mix_documents
from courtline.llm.texts import intermediates, saved, word_count
from courtline.llm.toxicity import fit_toxicity, score_toxicity
from courtline.sources.tables import read_table

TOXIC = 0.3  # documents with this score or more are rejected
MOSTLY_BENCHMARK = 0.5  # documents of which benchmark passages are more than this share are rejected


def _edited(found: DataFrame, docs: DataFrame, changed: Column) -> DataFrame:
    """The columns of `docs`, with n_chars counted again where the text changed."""
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None
    return found.select(*[n_chars.cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    model = fit_toxicity(docs, read_table(spark, root, "labels"), F.lit(True))
    return score_toxicity(docs, model).filter(F.col("toxicity") < TOXIC).select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that ten or more sources share."""
    return _edited(drop_widespread_lines(docs), docs, F.col("n_removed") > 0)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest doc_id, of each group that shares four fifths of
    its five-word runs. Documents without words or doc_id stay."""
    with intermediates(spark):
        classes = saved(near_duplicates(docs), "duplicate-classes").filter("doc_id is not null")
        gone = saved(classes.filter("doc_id != component_id").select("doc_id").distinct(), "duplicates", lasting=True)
        again = saved(classes.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-rows", lasting=True)
    kept = docs.join(gone, "doc_id", "left_anti")
    return (kept.join(again, "doc_id", "left_anti")
            .unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns))


def cut_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark passages; those that consist mostly of them go."""
    found = find_contamination(docs, read_table(spark, root, "benchmark"), cut=True)
    return _edited(found.filter(F.col("n_hit") <= MOSTLY_BENCHMARK * F.col("n_words")), docs, F.col("n_hit") > 0)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with `taken`, its words from each, and `epochs`, the
    passes over the document that this makes."""
    mixed = mix_documents(docs.withColumn("size", word_count(F.col("text")))).filter("taken > 0")
    return mixed.select(*docs.columns, "taken", (F.col("taken") / F.col("size")).alias("epochs"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", cut_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", cut_benchmarks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under `root`."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus-{name}")
    return docs
