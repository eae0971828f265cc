"""Connected components of a graph that Spark holds as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.texts import saved

ONE_TASK = 1_000_000  # links that one task joins at once, in some 100 MB


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ends of the links a[i]-b[i] and the smallest end that each is connected with."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        lower = root.copy()
        np.minimum.at(lower, root[left], low)
        np.minimum.at(lower, root[right], low)
        lower = lower[lower]
        if (lower == root).all():
            return nodes, nodes[root]
        root = lower


def _in_one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    t = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    nodes, components = joined(t["a"].to_numpy(), t["b"].to_numpy())
    yield pa.record_batch([pa.array(nodes), pa.array(components)], names=["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: for every end of links(a, b) the smallest node it is connected with.

    Links are counted first; as many as fit one task are joined there. Otherwise each pass ties all neighbours of a node to the smallest of them, first those above the
    node, then those below, until only stars are left; the number of passes grows with
    the logarithm of the longest chain. Links are aggregated before any join, so a node
    with very many neighbours is no single task's work.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a != b").distinct(), "links")
    if links.count() <= ONE_TASK:
        return links.select("a", "b").repartition(1).mapInArrow(_in_one_task, "node long, component long")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = (both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
              .unionByName(lowest.filter("low < a").select("a", F.col("low").alias("b"))).filter("a != b").distinct())
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        links = saved(up.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(lowest.select("a", F.col("low").alias("b"))).filter("a != b").distinct(), "links")
        row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))))
