"""Exact top-k search by inner product: exhaustive term-at-a-time accumulation.

Vectors are sparse rows of integer weights, one term for each component. A task turns its
candidates into posting lists, one for each term, and adds every query's weighted postings
into dense score arrays, one term after the other. It keeps the k best candidates of each
query; Spark merges those of all tasks. Queries are broadcast in blocks of bounded size, so
neither side ever has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.texts import saved
from courtline.sources.tables import read_table

QUERY_BLOCK = 8192  # queries broadcast at once; of 64 components, 4 MB
CANDIDATE_ROWS, QUERY_ROWS = 1024, 128  # score arrays of this size stay in the processor's cache


def quantised(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; NULL for vectors that are NULL or hold a component
    that is NULL or not finite."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(ok, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _width(weights: np.ndarray, queries: np.ndarray) -> type:
    """The narrowest type in which every partial sum is exact."""
    top = float(np.abs(weights).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, weights.shape[1])
    return np.float32 if top < 2**24 else np.float64 if top < 2**53 else np.int64


def accumulate(weights: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores of all candidates (rows) for all queries (columns), one term at a time."""
    kind = _width(weights, queries)
    weights, queries = weights.astype(kind), np.ascontiguousarray(queries.T.astype(kind))
    scores, step = np.zeros((len(weights), queries.shape[1]), kind), np.empty((len(weights), queries.shape[1]), kind)
    for term in range(weights.shape[1]):
        posting = np.flatnonzero(weights[:, term])
        if 2 * len(posting) > len(weights):  # a dense posting list adds in place
            np.multiply(weights[:, term, None], queries[term], out=step)
            scores += step
        elif len(posting):
            scores[posting] += weights[posting, term, None] * queries[term]
    return scores


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of `scores`, the `k` highest with their ids; ties go to the smaller id."""
    if scores.shape[1] > k:
        bar = np.partition(scores, scores.shape[1] - k, axis=1)[:, [-k]]
        rows, columns = np.nonzero(scores >= bar)
        order = np.lexsort((ids[rows, columns], -scores[rows, columns], rows))
        rows, columns = rows[order], columns[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = columns[place < k].reshape(len(scores), k)
        scores, ids = np.take_along_axis(scores, kept, 1), np.take_along_axis(ids, kept, 1)
    return scores, ids


def _search(query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Function for mapInArrow over candidates(vec_id, weights)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.iinfo(np.int64).min
        top = np.full((len(query_ids), 0), low, np.int64)
        top_ids = np.zeros((len(query_ids), 0), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATE_ROWS):
                part = batch.slice(at, CANDIDATE_ROWS)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                lists = part.column(1)
                sizes = np.diff(lists.offsets.to_numpy())
                rows = np.zeros((len(ids), queries.shape[1]), np.int64)
                inside = np.arange(rows.shape[1]) < sizes[:, None]  # components beyond the queries' meet nothing
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                at_list = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                rows[inside] = flat[at_list < rows.shape[1]]
                found, found_ids = [], []
                for q in range(0, len(query_ids), QUERY_ROWS):
                    scores = accumulate(rows, queries[q:q + QUERY_ROWS]).T
                    own = ids[None, :] == query_ids[q:q + QUERY_ROWS, None]
                    scores = np.where(own, low if scores.dtype == np.int64 else -np.inf, scores)
                    s, i = best(np.ascontiguousarray(scores), np.broadcast_to(ids, scores.shape), k)
                    found_ids.append(np.where(s == (low if s.dtype == np.int64 else -np.inf), -1, i))
                    found.append(np.where(found_ids[-1] < 0, low, np.where(np.isfinite(s), s, 0).astype(np.int64)))
                top, top_ids = best(np.hstack([top, np.vstack(found)]), np.hstack([top_ids, np.vstack(found_ids)]), k)
        rows, columns = np.nonzero(top > low)
        yield pa.record_batch([pa.array(query_ids[rows]), pa.array(top_ids[rows, columns]), pa.array(top[rows, columns])],
                              names=["query_id", "vec_id", "score"])

    return run


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: each query's `k` best candidates, itself left out.

    Both tables hold vec_id and integer `weights`, one for each term; rows with a NULL in either take no
    part. Repeated candidates rank separately; a repeated query is answered once. Vectors
    of different lengths are compared over the terms both have. Scores are exact while they
    fit 64 bits. An empty side gives an empty result.
    """
    spark = candidates.sparkSession
    complete = F.col("vec_id").isNotNull() & F.col("weights").isNotNull()
    candidates = candidates.filter(complete).select(F.col("vec_id").cast("long"), "weights")
    queries = queries.filter(complete).select(F.col("vec_id").cast("long"), "weights").dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for b in range(blocks):
        rows = queries.filter(block == b).toArrow()
        if not rows.num_rows:
            continue
        lists = rows["weights"].to_pylist()
        dense = np.zeros((len(lists), max(map(len, lists))), np.int64)
        for i, x in enumerate(lists):
            dense[i, :len(x)] = x
        found = found.unionByName(candidates.mapInArrow(
            _search(rows["vec_id"].to_numpy(), dense, k), found.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_k_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth of them."""
    vectors = saved(read_table(spark, root, "embeddings")
                    .select("vec_id", quantised(F.col("embedding")).alias("weights")), "search-vectors")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
