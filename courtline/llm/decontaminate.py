"""Benchmark decontamination with a generalised suffix automaton of the test items.

The items' normalised words form an automaton, which every task builds. Documents are
streamed through it; wherever the matching length reaches a window (ten consecutive item
words, or a shorter item as a whole) the window's words are hit. Items too large for one
automaton are dealt to several, and what each of them finds in a text is united.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.suffix_automaton import SuffixAutomaton
from courtline.llm.texts import encoded, plain_text, saved, with_columns
from courtline.sources.tables import read_table

WINDOW = 10
#: Item text in one automaton, which takes some 500 MB in a task.
MAX_ITEM_BYTES = 4 << 20


class ItemIndex:
    """Finds item windows in documents."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window, self.words = window, {}
        self.automaton = SuffixAutomaton()
        number = lambda w: self.words.setdefault(w, len(self.words))
        sequences = [(item, [number(w) for w in plain_text(text).split()]) for item, text in items]
        sequences = [(item, words) for item, words in sequences if words]
        for _, words in sequences:
            self.automaton.add(words)
        self.shortest = min([window, *(len(w) for _, w in sequences)])
        #: By state of a window: its length and the items that hold it.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, words in sequences:
            size = min(window, len(words))
            for state, matched in self.automaton.stream(words):
                if matched >= size:
                    at = self.automaton.suffix_state(state, size)
                    self.windows.setdefault(at, {}).setdefault(size, set()).add(item)
        self._ending: dict[int, list[tuple[int, frozenset[str]]]] = {}

    def ending(self, state: int) -> list[tuple[int, frozenset[str]]]:
        """Length and items of every window that some run of `state` ends with."""
        found = self._ending.get(state)
        if found is None:
            found, at = [], state
            while at > 0:
                found += [(n, frozenset(items)) for n, items in self.windows.get(at, {}).items()]
                at = self.automaton.link[at]
            self._ending[state] = found
        return found

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """A flag for each word, and the items of which windows occur."""
        hit, items = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.words.get, words, [-1] * len(words)), np.int64, len(words))
        # only runs of item words can hold a window
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0]))))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= self.shortest
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            for i, (state, matched) in enumerate(self.automaton.stream(ids[start:end].tolist()), start + 1):
                if matched >= self.shortest:
                    for size, found in self.ending(state):
                        if size <= matched:
                            hit[i - size:i] = True
                            items |= found
        return hit, items


def _without(text: str, hit: np.ndarray) -> str:
    """The text without its hit words and what stands between them."""
    source, keep, at = encoded(text), [], 0
    spans = [m.span() for m in re.finditer(rb"[^ ]+", plain_text(text))]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False]))))
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        keep.append(source[at:spans[first][0]])
        at = spans[last - 1][1]
    return b"".join([*keep, source[at:]]).decode("utf-8", "surrogatepass")


_held: dict[str, ItemIndex] = {}


def _index(name: str, items: Broadcast, window: int) -> ItemIndex:
    """The index of these items. A Python worker keeps the last one for its next tasks."""
    if name not in _held:
        _held.clear()
        _held[name] = ItemIndex(items.value, window)
    return _held[name]


def _blocks(items: Iterable[tuple[str, str]]) -> Iterator[list[tuple[str, str]]]:
    """All items in blocks that end once they hold MAX_ITEM_BYTES; one block if there are none."""
    block, size = [], 0
    for item, text in items:
        more = len(encoded(text))
        if block and size + more > MAX_ITEM_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += more
    yield block


def _hits_by_text(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """_key, _hits, _items for the texts, by their digest, in which a window occurs: packed flags
    of the hit words and the item ids, one element for each block of items."""
    texts, parts = docs.select(F.sha2("text", 256).alias("_key"), "text").filter("text is not null"), []
    for rows in _blocks(map(tuple, items.toLocalIterator())):
        name, shared = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(rows)

        def run(batches: Iterator[pa.RecordBatch], name=name, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [_index(name, shared, window).hits(plain_text(t).split()) for t in batch["text"].to_pylist()]
                some = [i for i, (hit, _) in enumerate(found) if hit.any()]
                yield pa.record_batch([batch["_key"].take(pa.array(some, pa.int64())),
                                       pa.array([np.packbits(found[i][0]).tobytes() for i in some], pa.binary()),
                                       pa.array([sorted(found[i][1]) for i in some], pa.list_(pa.string()))],
                                      names=["_key", "_hits", "_items"])

        parts.append(saved(texts.mapInArrow(run, "_key string, _hits binary, _items array<string>")
                           .dropDuplicates(["_key"]), "benchmark-hits"))
        shared.unpersist()
    return reduce(DataFrame.unionByName, parts).groupBy("_key").agg(
        F.collect_list("_hits").alias("_hits"), F.flatten(F.collect_list("_items")).alias("_items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       cut: bool = False) -> DataFrame:
    """docs with n_words, n_hit and items (sorted ids, as strings, of the benchmark items of
    which a window occurs); with `cut`, hit passages are also removed from `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared in lower
    case. NULL and empty texts have no words; items without words or id match nothing;
    repeated items count once; repeated documents are judged alike. Columns that bear a
    result's name are replaced. A benchmark of any size is searched for: over MAX_ITEM_BYTES,
    the documents are read once for each block of items.
    """
    items = benchmark.filter("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    docs = docs.drop("n_words", "n_hit", "items")
    columns = docs.columns
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= MAX_ITEM_BYTES:
        name, shared = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])
        source = docs

        def search(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, set[str]]]:
            return (_index(name, shared, window).hits(plain_text(t).split()) for t in batch["text"].to_pylist())
    else:
        source = (docs.withColumn("_key", F.sha2("text", 256))
                  .join(_hits_by_text(docs, items, window), "_key", "left").select(*columns, "_hits", "_items"))

        def search(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, set[str]]]:
            for text, hits, of in zip(*(batch[c].to_pylist() for c in ("text", "_hits", "_items"))):
                hit = np.zeros(len(plain_text(text).split()), bool)
                for h in hits or ():
                    hit |= np.unpackbits(np.frombuffer(h, np.uint8), count=len(hit)).astype(bool)
                yield hit, set(of or ())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, found, texts = [], [], [], []
            for text, (hit, of) in zip(batch["text"].to_pylist(), search(batch)):
                counts.append(len(hit))
                hits.append(int(hit.sum()))
                found.append(sorted(of))
                if cut:
                    texts.append(_without(text, hit) if hits[-1] else text)
            new = {"n_words": pa.array(counts, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                   "items": pa.array(found, pa.list_(pa.string()))}
            yield with_columns(batch.select(columns), **new | ({"text": pa.array(texts, pa.string())} if cut else {}))

    added = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
             T.StructField("items", T.ArrayType(T.StringType()))]
    return source.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark."""
    found = find_contamination(read_table(spark, root, "documents").select("doc_id", "text"),
                               read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
