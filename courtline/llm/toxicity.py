"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the machine learns a short vector for each, whose inner products
weigh pairs of terms: an insult together with the mention of a group says more than both
weights add up to. It is fitted with numpy on a bounded sample of labelled documents and
applied to every document in Arrow batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.texts import plain_text, with_columns
from courtline.sources.tables import read_table

BUCKETS = 1 << 24
#: Labelled documents to fit on, drawn by a hash of their id.
SAMPLE_DOCS = 20_000


def hashed_terms(text: str | None) -> list[int]:
    """Bucket of each distinct word of the text."""
    return [zlib.crc32(w) % BUCKETS for w in set(plain_text(text).split())]


class FactorizationMachine:
    """sigmoid(bias + sum of weights + sum over pairs of the vectors' inner products)."""

    def __init__(self, terms: int = 4096, paired: int = 2048, factors: int = 4, epochs: int = 30, rate: float = 0.05,
                 penalty: float = 1e-4, seed: int = 0):
        self.terms, self.paired, self.factors, self.epochs = terms, paired, factors, epochs
        self.rate, self.penalty, self.seed = rate, penalty, seed

    def _informative(self, flat: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
        """Buckets whose document counts depart most from the share of toxic documents."""
        buckets, at = np.unique(flat, return_inverse=True)
        n, k = np.bincount(at), np.bincount(at, toxic)
        gain = np.abs(k - n * share) / np.sqrt(n * share * (1 - share) + 1)
        sure = np.flatnonzero((n >= 3) & (gain > 3))  # a smaller surplus may be chance
        return buckets[np.sort(sure[np.argsort(-gain[sure], kind="stable")[:self.terms]])]

    def _telling_pairs(self, docs: list[np.ndarray], toxic: np.ndarray, share: float) -> np.ndarray:
        """Buckets of which two together tell more or less than both do alone, among the most
        frequent ones: those whose joint documents depart far from what their own shares add up to."""
        buckets, n = np.unique(np.concatenate(docs), return_counts=True)
        frequent = np.sort(np.argsort(-n, kind="stable")[:self.paired])
        buckets, n = buckets[frequent], n[frequent]
        both, bad = np.zeros((2, len(buckets), len(buckets)), np.float32)
        for start in range(0, len(docs), 2000):
            part = docs[start:start + 2000]
            held = np.zeros((len(part), len(buckets)), np.float32)
            for row, d in zip(held, part):
                at = np.minimum(np.searchsorted(buckets, d), len(buckets) - 1)
                row[at[buckets[at] == d]] = 1
            both += held.T @ held
            held = held[toxic[start:start + 2000] > 0]
            bad += held.T @ held
        own = (np.diag(bad) + share) / (n + 1)
        odds = np.log(own / (1 - own))
        expected = 1 / (1 + np.exp(np.log(share / (1 - share)) - odds[:, None] - odds))
        apart = np.abs(bad - both * expected) / np.sqrt(both * expected * (1 - expected) + 1)
        np.fill_diagonal(apart, 0)
        return buckets[apart.max(1) > 6]  # of millions of pairs, none gets this far by chance

    def fit(self, docs: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
        """`docs` holds each document's distinct buckets. Without both labels every score is
        the share of toxic documents, 0 if there are none."""
        sizes = np.array([len(d) for d in docs], np.int64)
        flat = np.concatenate([*docs, np.zeros(0, np.int64)]).astype(np.int64)
        share = float(labels.mean()) if len(labels) else 0.0
        self.bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        kept = flat[:0]
        if 0 < share < 1 and len(flat):
            kept = np.union1d(self._informative(flat, np.repeat(labels, sizes), share), self._telling_pairs(docs, labels, share))
        self.index = {int(b): i for i, b in enumerate(kept)}
        rng = np.random.default_rng(self.seed)
        self.weights = np.zeros(len(kept))
        self.vectors = rng.normal(0, 0.05, (len(kept), self.factors))
        if not len(kept):
            return self
        rows = [np.array([self.index[b] for b in d.tolist() if b in self.index], np.int64) for d in docs]
        sums = [np.full(x.shape, 1e-8) for x in (self.weights, self.vectors)]
        for _ in range(self.epochs):
            for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 256)):
                at = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
                terms = np.concatenate([rows[i] for i in part])
                error = self._scores(at, terms, len(part)) - labels[part]
                total = np.zeros((len(part), self.factors))
                np.add.at(total, at, self.vectors[terms])
                slope = error[at]
                for x, total_square, grad in (
                        (self.weights, sums[0], slope),
                        (self.vectors, sums[1], slope[:, None] * (total[at] - self.vectors[terms]))):
                    step = np.zeros(x.shape)
                    np.add.at(step, terms, grad)
                    step = step / len(part) + self.penalty * x
                    total_square += step ** 2
                    x -= self.rate * step / np.sqrt(total_square)
                self.bias -= self.rate * float(error.mean())
        return self

    def _scores(self, at: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        total = np.zeros((n, self.factors))
        np.add.at(total, at, self.vectors[terms])
        pairs = (total ** 2).sum(1) - np.bincount(at, (self.vectors[terms] ** 2).sum(1), n)
        z = self.bias + np.bincount(at, self.weights[terms], n) + pairs / 2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def predict(self, docs: list[list[int]]) -> np.ndarray:
        """One score from 0 to 1 for each document's buckets; terms not learnt add nothing."""
        known = [[self.index[b] for b in d if b in self.index] for d in docs]
        at = np.repeat(np.arange(len(docs)), [len(k) for k in known])
        return self._scores(at, np.array([i for k in known for i in k], np.int64), len(docs))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column,
                 sample_docs: int = SAMPLE_DOCS) -> FactorizationMachine:
    """Learns `labels.toxic` from the texts of at most `sample_docs` labelled documents for
    which `usable`, a condition on doc_id, holds. Rows without id or label are left out."""
    chosen = (labels.filter(usable & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b["toxic"].cast(pa.int32()), pa.array(
                [hashed_terms(t) for t in b["text"].to_pylist()], pa.list_(pa.int32()))], names=["toxic", "terms"])

    # the sample is bounded, so it can go to every task
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
            .mapInArrow(terms, "toxic int, terms array<int>").toArrow())
    lists = rows["terms"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    flat, ends = lists.flatten().to_numpy(), np.cumsum([0, *lists.value_lengths().to_pylist()])
    order = np.lexsort([rows["toxic"].to_numpy(), ends[1:] - ends[:-1], [int(flat[a:b].sum(dtype=np.int64)) for a, b in zip(ends, ends[1:])]])
    toxic = rows["toxic"].to_numpy()
    # copies count once, in an order that no task's timing changes
    once = {np.sort(flat[ends[i]:ends[i + 1]]).tobytes(): i for i in order[::-1]}.values()
    return FactorizationMachine().fit([flat[ends[i]:ends[i + 1]] for i in once],
                                      np.array([toxic[i] for i in once], float))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """docs with `toxicity`, a score from 0 to 1 that depends on the text alone. NULL and empty
    texts get the score of a text without known terms; a column of that name is replaced."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.predict([hashed_terms(t) for t in batch["text"].to_pylist()])
            yield with_columns(batch, toxicity=pa.array(scores, pa.float64()))

    docs = docs.drop("toxicity")
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())]))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, root, "labels"), ~held_out)
    return (score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.3).cast("int").alias("predicted")))
