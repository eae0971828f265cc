"""Removal of passages that already stand in an earlier document, with suffix automata.

The reference is the corpus itself, cut into shards. Every window of fifty words has an
anchor, the least hash among its shorter word runs; equal windows have equal anchors, so
passages dealt out by anchor meet every passage they can repeat. A task builds the suffix
automaton of its shard's passages in document order and streams each further one through
it: where the matching length reaches a window, the words go.

An anchor that very many documents share (a licence, say) would make one shard too large.
There Spark aggregates the windows' hashes instead, which finds the same repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.shingle_join import runs
from courtline.llm.suffix_automaton import SuffixAutomaton
from courtline.llm.texts import WordHashes, encoded, saved
from courtline.sources.tables import read_table

WINDOW = 50
ANCHOR_WORDS = 16
#: Anchors in more documents than this are resolved by aggregation.
SHARD_DOCS = 1000


def anchored_runs(hashes: WordHashes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """anchor, first window, end window for each run of windows with the same anchor."""
    width = min(ANCHOR_WORDS, window)
    least, span, want = hashes.ngrams(width), 1, window - width + 1
    if len(least) < want:
        return (np.zeros(0, np.uint64), *2 * [np.zeros(0, np.int64)])
    while span < want:  # minima over ever longer spans
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return least[starts], starts, np.append(starts[1:], len(least))


def _spans(covered: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False]))))
    return zip(edges[::2].tolist(), edges[1::2].tolist())


def repeats_in_shard(passages: list[tuple[int, int, int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """(text key, first word, end word) of what passages (doc_id, text key, first word, text), in
    document order, repeat from smaller doc_ids."""
    shard, known, added, last = SuffixAutomaton(), set(), [], None
    for doc, copy, at, text in passages:
        if doc != last:
            for t in added:
                shard.add(t.split())
            known.update(added)
            added, last = [], doc
        words = text.split()
        if text in known:
            yield copy, at, at + len(words)
            continue
        if text not in added:
            added.append(text)
        if known:
            covered = np.zeros(len(words), bool)
            for end, (_, matched) in enumerate(shard.stream(words), 1):
                if matched >= window:
                    covered[end - window:end] = True
            for start, end in _spans(covered):
                yield copy, at + start, at + end


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256 for each row of docs(doc_id, text).

    A word is removed when a run of `window` words that covers it also starts in a document
    with a smaller doc_id; runs are judged on the texts as given. kept_sha256 is the digest of
    the remaining words, joined by single spaces. NULL and empty texts have no words. Rows
    with the same doc_id do not count against each other; rows without one stay whole and count
    against no other.
    """
    # Copies of a text are handled once, under the smallest id.
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("copy"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, anchors, lines = [], [], []
            for text in b["text"].to_pylist():
                words = encoded(text).split()
                counts.append(len(words))
                anchors.append(np.unique(anchored_runs(WordHashes(words), window)[0]).view(np.int64) if len(words) >= window
                               else np.zeros(0, np.int64))
                lines.append(sha256(b" ".join(words)).hexdigest())
            ends = np.cumsum([0, *map(len, anchors)])
            yield pa.record_batch([b["doc_id"], b["copy"], pa.array(counts, pa.int64()), pa.array(lines, pa.string()),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(anchors)))],
                                  names=["doc_id", "copy", "n_words", "whole", "anchors"])

    described = saved(docs.mapInArrow(describe, "doc_id long, copy long, n_words long, whole string, anchors array<long>"), "anchors")
    firsts = described.filter("doc_id is not null").groupBy("copy").agg(F.min("doc_id").alias("doc_id"))

    anchors = described.filter("doc_id is not null").select("copy", F.explode("anchors").alias("anchor"))
    shared = saved(anchors.groupBy("anchor").agg(F.min("copy").alias("a"), F.max("copy").alias("b"), F.count("*").alias("n"))
                   .filter("a != b").select("anchor", (F.col("n") > SHARD_DOCS).alias("common")), "shared-anchors")
    wanted = (anchors.distinct().join(shared, "anchor").groupBy("copy")
              .agg(F.collect_list(F.when(~F.col("common"), F.col("anchor"))).alias("rare"),
                   F.collect_list(F.when(F.col("common"), F.col("anchor"))).alias("common")))
    texts = saved(docs.join(saved(wanted.join(firsts, "copy"), "anchored-documents"), ["copy", "doc_id"])
                  .dropDuplicates(["copy"]), "anchored-texts")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list[tuple] = []
            for doc, copy, text, rare, common in zip(*(b[c].to_pylist() for c in ("doc_id", "copy", "text", "rare", "common"))):
                words = encoded(text).split()
                hashes = WordHashes(words)
                anchor, start, end = anchored_runs(hashes, window)
                anchor = anchor.view(np.int64)
                for i in np.flatnonzero(np.isin(anchor, np.array(rare, np.int64))).tolist():
                    out.append((int(anchor[i]), doc, copy, int(start[i]), b" ".join(words[start[i]:end[i] + window - 1])))
                if common:
                    digests = hashes.ngrams(window).view(np.int64)
                    for i in np.flatnonzero(np.isin(anchor, np.array(common, np.int64))).tolist():
                        out += [(d, doc, copy, at, None) for at, d in enumerate(digests[start[i]:end[i]].tolist(), int(start[i]))]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [*4 * [pa.int64()], pa.binary()])],
                                  names=["key", "doc_id", "copy", "at", "words"])

    dealt = saved(texts.mapInArrow(passages, "key long, doc_id long, copy long, at long, words binary"), "passages")

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in runs(batches, "key"):
            found = list(repeats_in_shard(list(zip(*(t[c].to_pylist() for c in ("doc_id", "copy", "at", "words")))), window))
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["copy", "start", "end"])

    rare = (dealt.filter("words is not null").repartition("key").sortWithinPartitions("key", "doc_id", "copy", "at")
            .mapInArrow(resolve, "copy long, start long, end long"))
    windows = dealt.filter("words is null").select("key", "doc_id", "copy", "at")
    earliest = windows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    common = (windows.join(earliest, "key").filter("doc_id > first")
              .select("copy", F.col("at").alias("start"), (F.col("at") + window).alias("end")))
    spans = saved(rare.unionByName(common).groupBy("copy")
                  .agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            removed, digests = [], []
            for text, found in zip(b["text"].to_pylist(), b["spans"].to_pylist()):
                words = encoded(text).split()
                gone = np.zeros(len(words), bool)
                for s in found:
                    gone[s["start"]:s["end"]] = True
                removed.append(int(gone.sum()))
                digests.append(sha256(b" ".join(w for w, g in zip(words, gone.tolist()) if not g)).hexdigest())
            yield pa.record_batch([b["copy"], pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                  names=["copy", "removed", "kept"])

    edited = texts.join(spans, "copy").select("copy", "text", "spans").mapInArrow(cut, "copy long, removed long, kept string")
    known = saved(firsts.withColumnRenamed("doc_id", "first").join(edited, "copy", "left"), "edited-documents")
    is_copy = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= window)
    is_edited = (F.col("doc_id") == F.col("first")) & F.col("removed").isNotNull()
    return (described.join(known, "copy", "left")
            .select("doc_id", "n_words",
                    F.when(is_copy, F.col("n_words")).when(is_edited, F.col("removed")).otherwise(0).alias("n_removed"),
                    F.when(is_copy, F.sha2(F.lit(""), 256)).when(is_edited, F.col("kept")).otherwise(F.col("whole")).alias("kept_sha256")))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the fifty-word runs of earlier ones."""
    return drop_repeated_passages(read_table(spark, root, "documents"))
