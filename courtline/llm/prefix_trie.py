"""The trie of turns that conversations begin with, and what sharing its nodes would save.

A conversation becomes a path: the digests of its turns, one after the other. Equal paths are
folded and the rest is put in order, so that conversations which begin alike stand side by side.
Spark cuts the order into stretches of bounded size, wherever that falls, so a beginning that
very many conversations share is spread over tasks. In a stretch, the number of turns that neighbours
share (their LCP) tells everything: a sparse table holds its least value over all ranges of 2**k
neighbours, and each candidate prefix finds the left and the right end of its members by a binary
search over that table. Nodes that reach past a stretch are put together afterwards; a stretch has
no more of them than its first and last path have turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.texts import broadcast_if_small, saved

TURNS_PER_STRETCH = 500_000
IDS_PER_ROW = 4096  # conversation ids that go into one piece of a list
DIGEST = 16  # bytes of a turn's digest


class RangeMinimum:
    """Sparse table: levels[k][i] is the least of the 2**k values from i on."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least of values[first..last], ends included, for each pair."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - 2 ** k])
        return found

    def right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The end of the longest run from `start` on, itself not included, of values from `least` up."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            inside = np.flatnonzero(at < len(level))
            at[inside[level[at[inside]] >= least[inside]]] += 2 ** k
        return at

    def left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first value of the longest run before `start` of values from `least` up."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            inside = np.flatnonzero(at >= 2 ** k)
            at[inside[self.levels[k][at[inside] - 2 ** k] >= least[inside]]] -= 2 ** k
        return at


def shared_turns(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each path but the first, how many turns it begins with like the one before."""
    common = np.zeros(len(sizes) - 1, np.int64)
    at, depth = np.arange(len(common)), 0
    while len(at):
        at = at[np.minimum(sizes[at], sizes[at + 1]) > depth]
        at = at[(turns[starts[at] + depth] == turns[starts[at + 1] + depth]).all(1)]
        depth += 1
        common[at] = depth
    return common


def prefixes(shared: RangeMinimum, lcp: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(depth, left, right) of every prefix of some path: paths left..right begin with its `depth` turns.

    Candidates are each path as a whole and what it shares with its neighbour. All prefixes of a
    candidate down to the depth at which others join have the same members.
    """
    n = len(sizes)
    row = np.concatenate((np.arange(n), np.arange(n - 1)))
    depth = np.concatenate((sizes, lcp))
    left, right = shared.left(row, depth), shared.right(row, depth)
    once = np.unique(np.stack((left, depth)), axis=1, return_index=True)[1]
    depth, left, right = depth[once], left[once], right[once]
    outside = np.concatenate(([-1], lcp, [-1]))
    count = depth - np.maximum(outside[left], outside[right + 1])
    each = np.repeat(np.arange(len(depth)), count)
    return depth[each] - (np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)), left[each], right[each]


NODES = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def stretch_nodes(t: pa.Table) -> pa.Table:
    """The trie's nodes in one stretch of paths, of which t also has the neighbours (`own` is false).

    `node` and `parent` name nodes that may have members in other stretches; of these the row
    tells only this stretch's part. For all others the names are NULL and the row is final.
    """
    t = t.sort_by("path")
    raw = t["path"].to_pylist()
    lengths = np.array([len(p) // DIGEST for p in raw])
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(raw), np.uint64).reshape(-1, DIGEST // 8)
    own = np.flatnonzero(t["own"].to_numpy())
    # before[i]: turns that path i shares with the one before it, and after[i] with the next; -1 without one
    lcp = np.concatenate(([-1], shared_turns(turns, starts, lengths), [-1]))
    before, after, sizes, starts, n = lcp[own], lcp[own + 1], lengths[own], starts[own], len(own)
    members, ids = t["n"].to_numpy()[own], RangeMinimum(t["conv_id"].to_numpy()[own])
    text = np.concatenate(([0], np.cumsum(t["sizes"].combine_chunks().flatten().to_numpy())))

    def size_of(path: np.ndarray, turns_: np.ndarray) -> np.ndarray:
        """Bytes in the texts of a path's first turns."""
        return text[starts[path] + np.maximum(turns_, 0)] - text[starts[path]]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(values)))

    shared = RangeMinimum(after[:-1])
    depth, left, right = prefixes(shared, after[:-1], sizes)
    up = depth - 1
    up_left, up_right = shared.left(left, up), shared.right(right, up)
    reaches_out = [(a == 0) & (d <= before[0]) | (b == n - 1) & (d <= after[-1])
                   for a, b, d in ((left, right, depth), (up_left, up_right, up))]

    every = np.arange(n)
    convs, leaves = sums(members), sums(after < sizes)
    n_convs = convs[right + 1] - convs[left]
    # A child begins at a path that shares just `depth` turns with the one before it, or at the first.
    joined = np.sort(before * n + every)
    n_children = (np.searchsorted(joined, depth * n + right, "right") - np.searchsorted(joined, depth * n + left)
                  + ((before[left] < depth) & (sizes[left] > depth)))
    # Sharing stores each node once, where the order first meets it, instead of once for each member.
    apart, once = sums(size_of(every, sizes) * members), sums(size_of(every, sizes) - size_of(every, before))
    stored = once[right + 1] - once[left + 1] + size_of(left, sizes[left]) - size_of(left, np.maximum(before[left], up))
    saved_tokens = apart[right + 1] - apart[left] - n_convs * size_of(left, up) - stored

    def names(open_: np.ndarray, first: np.ndarray, turns_: np.ndarray) -> pa.Array:
        found, known = np.full(len(first), None, object), {}
        for i in np.flatnonzero(open_).tolist():
            key = int(first[i]), int(turns_[i])
            if key not in known:
                known[key] = hashlib.sha256(raw[own[key[0]]][:DIGEST * key[1]]).digest()
            found[i] = known[key]
        return pa.array(found, pa.binary())

    ends = t["ends_sha256"].combine_chunks().take(pa.array(np.where(sizes[left] == depth, own[left], 0), mask=sizes[left] != depth))
    parent_open = reaches_out[1] & (up >= 0)
    return pa.table([names(reaches_out[0], left, depth), names(parent_open, up_left, up), pa.array(ids.over(left, right)),
                     pa.array(depth), pa.array(ids.over(up_left, up_right), mask=parent_open | (up < 0)), pa.array(n_convs),
                     pa.array(n_children), pa.array(leaves[right + 1] - leaves[left]), pa.array(saved_tokens), ends],
                    names=[c.split()[0] for c in NODES.split(", ")])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from pieces in the order of path and ids, which may be many."""
    names = ["path", "sizes", "conv_id", "n", "ends_sha256"]
    kinds = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    last = None

    def batch(rows: list[list]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)], names=names)

    for b in batches:
        done = []
        for path, sizes, low, n, ids in zip(*[b[c].to_pylist() for c in ("path", "sizes", "conv_id", "n", "ids")]):
            if last and last[0] == path:
                last[3] += n
                last[4].update(b"," + ids.encode())
            else:
                if last:
                    done.append([*last[:4], last[4].hexdigest()])
                last = [path, sizes, low, n, hashlib.sha256(ids.encode())]
        yield batch(done)
    if last:
        yield batch([[*last[:4], last[4].hexdigest()]])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """path, sizes (bytes of each text), conv_id (the smallest), n and ends_sha256 for each distinct conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    listed = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull(), "turn", digest.alias("digest"),
                                                  F.octet_length(text).cast("long").alias("size"))))
    paths = (turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(listed.alias("turns"))
             .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
        paths = ids.join(paths, "conv_id", "full").select(
            "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes"))
    pieces = (paths.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("piece"))
              .agg(F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
                   F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (pieces.repartition("path").sortWithinPartitions("path", "piece")
            .mapInArrow(_listed, "path binary, sizes array<long>, conv_id long, n long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of turns with which some conversation begins.

    turns(conv_id, turn, role, text) holds the conversations, ordered by `turn`, NULL first; equal
    ones are ordered by a digest of role and text. A NULL role or text is like an empty one,
    repeated rows are turns of their own, and rows without conv_id are left out. conversations(conv_id) may
    list others, which have no turns and belong to the root only.

    conv_id: the smallest member, that is, conversation that begins with the node's `depth` turns;
    parent_conv_id: that of the node with one turn less; n_convs: members; n_children: nodes with one turn
    more; n_leaves: nodes in the subtree, itself included, that have no children; saved_tokens: bytes of text
    that storing each node of the subtree once saves; ends_sha256: SHA-256 of the ascending,
    comma-joined ids of the conversations that end here. No conversations give no rows, and
    no root either. One task holds a whole conversation's digests: 32 bytes for each turn.
    """
    paths = saved(conversation_paths(turns, conversations), "conversation-paths")
    size = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    stretches = saved(paths.repartitionByRange(-(-size // TURNS_PER_STRETCH) or 1, "path")
                      .withColumn("stretch", F.spark_partition_id()), "conversation-order")
    row = F.struct(*paths.columns)
    order = Window.orderBy("stretch")  # of one row for each stretch
    edges = (stretches.groupBy("stretch").agg(F.min_by(row, "path").alias("first"), F.max_by(row, "path").alias("last"))
             .select("first", "last", F.lead("stretch").over(order).alias("next"), F.lag("stretch").over(order).alias("previous")))
    neighbours = (edges.select("last.*", F.col("next").alias("stretch"))
                  .unionByName(edges.select("first.*", F.col("previous").alias("stretch")))
                  .filter("stretch is not null").withColumn("own", F.lit(False)))
    nodes = saved(stretches.withColumn("own", F.lit(True)).unionByName(neighbours)
                  .groupBy("stretch").applyInArrow(stretch_nodes, NODES), "trie-nodes")

    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joined = saved(nodes.filter("node is not null").groupBy("node")
                   .agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                        F.first("parent_conv_id").alias("parent_conv_id"), *total, F.max("ends_sha256").alias("ends_sha256")), "trie-joined-nodes")
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("_conv_id"))
    return (nodes.filter("node is null").unionByName(joined).join(broadcast_if_small(parents), "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
