"""Near-duplicate documents: an exact Jaccard join of word n-gram sets with a count-vector R-tree.

A document's n-grams are hashed into groups, the more of them the longer it is; the group counts make it a point. For two
points the sum of the smaller coordinates bounds the overlap of their sets, and so does the
sum against the upper corner of a tree node for all points inside. Only pairs that pass
the bound are verified.

Spark brings possible pairs together without losing one. Sets that differ in at most d
n-grams agree in at least one of any d + 1 parts, so documents are dealt out by digests of
their parts, as many as their length calls for. Identical sets are folded first, and
a group of many similar sets yields a spanning forest of links, never all its pairs. Groups
too large for one task are compared in chunks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.texts import WordHashes, broadcast_if_small, encoded, mixed, saved, with_columns
from courtline.sources.tables import read_table

#: Coordinates of a point: a power of two, at least FEWEST_GROUPS and one for every GRAMS_PER_GROUP
#: n-grams. With many n-grams in each group, the bound would let unlike texts through.
FEWEST_GROUPS, GRAMS_PER_GROUP = 16, 8
READ_TEXTS = 256  # texts whose n-grams a task holds at once
LEAF = 32
#: Documents up to SHORTEST n-grams form the first size class; each further class ends at
#: CLASS times the one before. CLASS must be at least 1 / similarity.
SHORTEST, CLASS = 8, 2
#: A task compares about this many sets, or n-grams of them, at once.
CHUNK_SETS, CHUNK_GRAMS = 1000, 2_000_000
PIVOTS = 8  # members of a large group that are put into each of its chunks

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_PART, _SCHEME = np.uint64(0x9FB21C651E98DF25), 0xA24BAED4963EE407
_UNUSED = np.uint64(20)  # bits that digests do without, which makes them smaller to store and send


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `n` words; of all words if there are fewer."""
    words = encoded(text).translate(_LOWER).split()
    return np.unique(WordHashes(words).ngrams(min(n, len(words)) or n))


def count_vector(grams: np.ndarray) -> bytes:
    """How many n-grams fall into each group, a byte for each."""
    groups = max(FEWEST_GROUPS, 1 << max(0, math.ceil(math.log2(max(1, len(grams)) / GRAMS_PER_GROUP))))
    while True:
        counts = np.bincount((grams % np.uint64(groups)).astype(np.int64), minlength=groups)
        if counts.max() < 256:
            return counts.astype(np.uint8).tobytes()
        groups *= 2


def part_digests(grams: np.ndarray, similarity: float) -> np.ndarray:
    """Digests of which any two sets that reach `similarity`, and differ, share one."""
    n, found = len(grams), []
    size_class = max(0, math.ceil(math.log(max(n, 1) / SHORTEST) / math.log(CLASS) - 1e-9))
    for c in (size_class, size_class - 1):  # a pair meets in the class of its smaller set
        top = SHORTEST * CLASS ** c
        if c < 0 or n * similarity > top:
            continue
        # n-grams in which two sets can differ: any two of this class, and this one and its partners
        most = math.floor(top * (1 - similarity) / similarity + 1e-9)
        differ = math.floor((n + min(n / similarity, top if c < size_class else math.inf)) * (1 - similarity) / (1 + similarity) + 1e-9)
        if not differ:
            continue
        # Some parts are empty; with `spare` parts more, hardly any set has as few others as can differ.
        empty = (most + 1) * math.exp(-top / (most + 1))
        parts = most + 1 + math.ceil(empty + 4 * math.sqrt(empty) + 3)
        part = (grams >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        part, starts = np.unique(part[order], return_index=True)
        sums = np.add.reduceat(mixed(grams[order]), starts)
        scheme = np.uint64((c + 1) * _SCHEME & 0xFFFFFFFFFFFFFFFF)
        digests = mixed(sums + part * _PART + scheme) >> _UNUSED
        # In one order for all sets, at most `differ` parts come before the first that a pair shares.
        # Parts with many n-grams lead, since unlike sets seldom share these.
        found.append(digests[np.lexsort((digests, -np.diff(starts, append=n)))[:differ + 1]])
        if len(part) <= differ:  # then a pair may share empty parts alone
            missing = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
            found.append(mixed(missing * _PART + scheme) >> _UNUSED)
    return np.concatenate([*found, np.zeros(0, np.uint64)])


class CountVectorTree:
    """R-tree over count vectors, packed along their order of size."""

    def __init__(self, points: np.ndarray, similarity: float):
        self.points, self.sizes = points, points.sum(1)
        self.share = similarity / (1 + similarity)
        self.order = np.lexsort((points[:, 0], self.sizes))
        self.open = np.ones(len(points), bool)
        starts = np.arange(0, len(points), LEAF)
        self.upper = np.maximum.reduceat(points[self.order], starts, axis=0)
        self.least = self.sizes[self.order][starts]

    def near(self, i: int) -> np.ndarray:
        """The points not yet taken whose sets may be similar to that of `i`."""
        point, size = self.points[i], self.sizes[i]
        leaves = np.flatnonzero(np.minimum(self.upper, point).sum(1) >= self.share * (size + self.least) - 1e-6)
        at = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = self.order[at[at < len(self.order)]]
        at = at[self.open[at]]
        bound = np.minimum(self.points[at], point).sum(1)
        return at[bound >= self.share * (size + self.sizes[at]) - 1e-6]


def spanning_links(points: np.ndarray, similarity: float,
                   similar: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Links that connect all points whose sets are similar, or may be when no test is given.
    A point is left out of the search once it is linked, so alike points cost one test each."""
    if len(points) == 2 and not similar:  # most groups are a pair, which needs no tree
        share = similarity / (1 + similarity)
        return [(0, 1)] if np.minimum(*points).sum() >= share * points.sum() - 1e-6 else []
    tree, links, left = CountVectorTree(points, similarity), [], len(points)
    for seed in range(len(points)):
        if not tree.open[seed]:
            continue
        tree.open[seed], reached = False, [seed]
        left -= 1
        for i in reached:
            if not left:
                return links
            found = tree.near(i).tolist()
            found = [j for j in found if similar(i, j)] if similar else found
            tree.open[found] = False
            left -= len(found)
            links += [(i, j) for j in found]
            reached += found
    return links


def joining_links(points: np.ndarray, labels: np.ndarray, asks: np.ndarray, similarity: float,
                  similar: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Links between points of different `labels`, one of each pair in `asks`, that connect
    all labels which any such pair of similar sets connects."""
    tree, links = CountVectorTree(points, similarity), []
    labels = np.unique(labels, return_inverse=True)[1]
    for i in np.flatnonzero(asks).tolist():
        for j in tree.near(i).tolist():
            if labels[i] != labels[j] and (not similar or similar(i, j)):
                links.append((i, j))
                labels[labels == labels[j]] = labels[i]
    return links


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of one key at a time from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def _links(nodes: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(found, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(nodes[at[:, 0]]), pa.array(nodes[at[:, 1]])], names=["a", "b"])


def points_of(vectors: list[bytes]) -> np.ndarray:
    """Count vectors as rows. Longer ones are folded to the shortest one's length, which merges groups."""
    counts = [np.frombuffer(v, np.uint8) for v in vectors]
    groups = min(map(len, counts))
    return np.stack([c.reshape(-1, groups).sum(0, dtype=np.int32) for c in counts])


def _set_node(grams: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mixed(np.array([mixed(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def components_within(members: DataFrame, large: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """node, component: what the similar ones among members(key, node) with the same key connect.

    `compare` takes a table (place, node), each place the work of one task, and returns
    links (a, b). large(key, n, chunks) lists the keys with too many members for that. Their
    `n` members are dealt out to `chunks` places, and a few pivots go to all of these, which
    joins most of what belongs together. Members that are still apart from their key's largest
    component are then held, in blocks, against each chunk; that table also has `label`, the
    component so far, and `asks`, true for the members of the block. So no link is lost.
    """
    large = saved(large, "large-groups")
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks"))
    every_chunk = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)

    def place(number: Column) -> Column:
        return F.when(number.isNull(), F.col("key")).otherwise(F.xxhash64("key", number)).alias("place")

    pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("n")) < PIVOTS
    placed = (members.join(broadcast_if_small(large), "key", "left")
              .select("key", "node", F.explode(F.when(pivot, every_chunk).otherwise(F.array(chunk))).alias("number"))
              .select(place(F.col("number")), "node"))
    groups = saved(connected_components(compare(placed)), "joined-in-chunks")

    known = saved(members.join(broadcast_if_small(large), "key").join(groups, "node", "left")
                  .select("key", "node", "n", "chunks", F.coalesce("component", "node").alias("label")), "large-group-members")
    apart = saved(known.groupBy("key", "label").agg(F.count("*").alias("size")).groupBy("key")
                  .agg(F.max_by("label", "size").alias("main"), (F.sum("size") - F.max("size")).alias("others"))
                  .filter("others > 0"), "members-apart")
    if apart.isEmpty():
        return groups
    blocks = F.col("blocks")
    block = F.when(F.col("label") != F.col("main"), F.pmod(F.xxhash64("node", F.lit("block")), blocks))
    asked = known.join(apart, "key").withColumn("blocks", F.ceil(F.col("others") * F.col("chunks") / F.col("n"))).withColumn("block", block)
    numbers = F.array_union(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: chunk * blocks + b),
                            F.when(F.col("block").isNull(), F.array().cast("array<long>"))
                            .otherwise(F.transform(every_chunk, lambda c: c * blocks + F.col("block"))))
    asked = (asked.withColumn("number", F.explode(numbers))
             .select(place(F.col("number")), "node", "label", F.col("block").eqNullSafe(F.col("number") % blocks).alias("asks")))
    return saved(connected_components(compare(asked).unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))),
                 "joined-groups")


def _found(t: pa.Table, similarity: float, similar: Callable[[int, int], bool] | None = None) -> pa.RecordBatch:
    points = points_of(t["point"].to_pylist())
    found = (joining_links(points, t["label"].to_numpy(), t["asks"].to_numpy(), similarity, similar)
             if "asks" in t.column_names else spanning_links(points, similarity, similar))
    return _links(t["node"].to_numpy(), found)


def near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of docs(doc_id, text).

    Two documents link when the Jaccard similarity of their sets of `n`-word runs, in lower
    case, is at least `similarity`. component_id is the smallest doc_id that links reach.
    Texts that are NULL or without words have an empty set and link with nothing. Repeated
    rows are copies of each other; a row without doc_id gets its copies' component, if any.
    """
    percent = round(100 * similarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = set()  # one of a task's copies is enough to be dealt out
        for b in batches:
            sizes, nodes, points, digests = [], [], [], []
            for text in b["text"].to_pylist():
                grams = shingles(text, n)
                sizes.append(len(grams))
                nodes.append(_set_node(grams) if len(grams) else None)
                points.append(count_vector(grams))
                digests.append(part_digests(grams if nodes[-1] not in dealt else grams[:0], similarity).view(np.int64))
                dealt.add(nodes[-1])
            ends = np.cumsum([0, *map(len, digests)])
            yield pa.record_batch(
                [b["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(points, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(digests)))],
                names=["doc_id", "n_shingles", "node", "point", "digests"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = saved(docs.mapInArrow(describe, "doc_id long, n_shingles long, node long, point binary, digests array<long>"), "shingle-sets")
    firsts = (sets.filter("node is not null").groupBy("node")
              .agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles")))

    # Sets that share a digest and pass the count bound form clusters ...
    key = Window.partitionBy("key")
    members = saved(sets.select("node", F.explode("digests").alias("key"))
                    .withColumns({"a": F.min("node").over(key), "b": F.max("node").over(key)})
                    .filter("a != b").select("key", "node").distinct(), "digest-members")
    points = sets.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("point").alias("point"))
    points = saved(points, "set-points")

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in runs(batches, "place"):
            if t.num_rows > 1:
                yield _found(t, similarity)

    def by_points(placed: DataFrame) -> DataFrame:
        return (placed.join(points, "node").repartition("place").sortWithinPartitions("place", "node")
                .mapInArrow(bounded, "a long, b long"))

    def clustered(members: DataFrame) -> DataFrame:
        large = (members.groupBy("key").agg(F.count("*").alias("n"))
                 .withColumn("chunks", F.ceil(F.col("n") / CHUNK_SETS)).filter("chunks > 1"))
        return components_within(members, large, by_points)

    # Near copies share most of their digests. Two of each set's join nearly all of them; of the other
    # digests only those can add something whose sets are still apart, and one of those that the same sets share.
    two = (members.groupBy("node").agg(F.min("key").alias("a"), F.max("key").alias("b"))
           .select(F.explode(F.array("a", "b")).alias("key")).distinct())
    close = saved(clustered(saved(members.join(two, "key", "left_semi"), "first-members")), "close-sets")
    label = F.coalesce("component", "node")
    apart = (members.join(close, "node", "left").groupBy("key")
             .agg(F.min(label).alias("a"), F.max(label).alias("b"), F.count("*").alias("n"),
                  F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
             .filter("a != b").groupBy("n", "x", "y").agg(F.min("key").alias("key")).select("key"))
    more = clustered(saved(members.join(saved(apart, "digests-apart"), "key", "left_semi"), "other-members"))
    clusters = connected_components(close.unionByName(more).select(F.col("node").alias("a"), F.col("component").alias("b")))
    clusters = saved(clusters.join(firsts, "node").withColumnRenamed("component", "key"), "shingle-clusters")

    # ... inside which the sets themselves decide.
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in runs(batches, "place"):
            t = t.take(np.unique(t["node"].to_numpy(), return_index=True)[1])  # repeated rows
            grams = [np.frombuffer(g, np.uint64) for g in t["grams"].to_pylist()]

            def similar(i: int, j: int) -> bool:
                common = len(np.intersect1d(grams[i], grams[j], assume_unique=True))
                return 100 * common >= percent * (len(grams[i]) + len(grams[j]) - common)

            yield _found(t, similarity, similar)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, READ_TEXTS):
                b = batch.slice(at, READ_TEXTS)
                sets_ = [shingles(t, n) for t in b["text"].to_pylist()]
                rows = [i for i, (g, node) in enumerate(zip(sets_, b["node"].to_pylist())) if len(g) and _set_node(g) == node]
                yield with_columns(b.drop_columns(["doc_id", "text"]).take(pa.array(rows, pa.int64())),
                                   point=pa.array([count_vector(sets_[i]) for i in rows], pa.binary()),
                                   grams=pa.array([sets_[i].tobytes() for i in rows], pa.binary()))

    def by_sets(placed: DataFrame) -> DataFrame:
        # Each text is read and hashed once, then goes to all its places.
        to = placed.drop("node").columns
        wanted = saved(placed.groupBy("node").agg(F.collect_list(F.struct(*to)).alias("places"))
                       .join(clusters.select("node", F.col("first").alias("doc_id")), "node"), "cluster-documents")
        kept = f"node long, places {wanted.schema['places'].dataType.simpleString()}"
        return (docs.join(broadcast_if_small(wanted, F.size("places")), "doc_id").select("doc_id", "text", "node", "places")
                .mapInArrow(read, f"{kept}, point binary, grams binary")
                .select("node", "point", "grams", F.inline("places"))
                .repartition("place").sortWithinPartitions("place", "node").mapInArrow(verified, "a long, b long"))

    large = (clusters.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("grams"))
             .select("key", "n", F.ceil(F.greatest(F.col("n") / CHUNK_SETS, F.col("grams") / CHUNK_GRAMS)).alias("chunks"))
             .filter("chunks > 1"))
    groups = components_within(clusters.select("key", "node"), large, by_sets)
    named = firsts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = saved(named.join(smallest, "component").select("node", "component_id"), "shingle-components")
    return (sets.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def run_shingle_join(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word runs."""
    return near_duplicates(read_table(spark, root, "documents"), n=3, similarity=0.9)
