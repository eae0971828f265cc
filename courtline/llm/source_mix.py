"""Mixing sources to target weights by capped water-filling, in DataFrame operations only.

Every source gets a share of the mix in proportion to its weight, but no more than
`max_epochs` passes over its own words. What a source cannot take is shared again among the
others by weight until nobody is above the limit. The mix then takes whole passes over a
source's documents and, for the rest of the target, a seeded part of one more pass. Where that
part ends is found on the documents' sizes alone; texts are never moved for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.texts import broadcast_if_small, free_name, saved, word_count
from courtline.sources.tables import read_table

#: The last, partial pass takes a source's documents group by group, in an order drawn from the seed.
#: One group lies across the target; each of its documents gives the same share of its words.
GROUPS = 4096


def numbered(sources: DataFrame, column: str) -> DataFrame:
    """Adds `position`, the row's 0-based rank by `column` (code points, NULL last), without
    bringing all rows together: ranks inside sorted partitions plus the partitions' offsets."""
    rows = saved(sources.orderBy(F.col(column).asc_nulls_last())
                 .withColumn("_at", F.monotonically_increasing_id()), "mix-order")
    part = F.shiftright("_at", 33)
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    offset, before = F.lit(0).cast("long"), 0
    for r in sizes:  # one entry for each sorted partition
        offset = F.when(part == r["part"], F.lit(before).cast("long")).otherwise(offset)
        before += r["count"]
    return rows.withColumn("position", offset + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at")


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds `target` to sources(source_size, weight): the mix holds `share` times all words,
    or every source at `max_epochs` when that is less. Each pass clamps the sources that
    the current level overfills and raises the level for the others."""
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = share * (total[0] or 0)
    level, clamped = budget / total[1] if total[1] else 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        spent, free, n = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
                                     F.count(F.when(full, 1))).first()
        if n == clamped or not free:
            break
        level, clamped = (budget - (spent or 0.0)) / free, n
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0),
                  share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Each row of docs(doc_id, source, size, ...) with source_size, target and taken.

    `weights` repeat over the sources in code point order, NULL last. `taken` is the number
    of words the mix takes from the document, repeats counted: its size for every whole
    pass, and in the last pass all, part or none of it, in an order drawn from `seed`.
    Documents without words take part with 0; repeated rows count separately; columns named
    source_size, target or taken are replaced, all others are kept; an empty table gives an empty one.
    """
    docs = docs.drop("source_size", "target", "taken")
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(GROUPS))
    groups = saved(docs.groupBy("source", group.alias("group")).agg(F.sum("size").alias("words")), "mix-groups")
    ranked = numbered(groups.groupBy("source").agg(F.sum("words").alias("source_size")), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("position") % len(weights) + 1).cast("int"))
    targets = saved(water_fill(ranked.withColumn("weight", weight), share, max_epochs), "mix-targets")

    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    left = (F.col("passes") - F.floor("passes")) * F.col("source_size")
    before = F.sum("words").over(Window.partitionBy("of").orderBy("group")) - F.col("words")
    of = targets.select(F.col("source").alias("of"), "source_size", "target", passes.alias("passes"))
    cut = (of.join(groups, of["of"].eqNullSafe(groups["source"]))
           .select("of", "source_size", "target", "passes", "group", "words", before.alias("before"), left.alias("left"))
           .filter((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words")))
           .select("of", ((F.col("left") - F.col("before")) / F.col("words")).alias("part"), F.col("group").alias("cut")))
    plan = (of.join(cut.withColumnRenamed("of", "_of"), F.col("of").eqNullSafe(F.col("_of")), "left")
            .select(F.struct("of", "source_size", "target", "passes", "cut", "part").alias(free_name(docs))))
    plan = saved(plan, "mix-plan")
    p = F.col(plan.columns[0])
    last = F.when(group < p["cut"], F.col("size")).when(group == p["cut"], F.round(p["part"] * F.col("size"))).otherwise(0)
    return (docs.join(broadcast_if_small(plan), docs["source"].eqNullSafe(p["of"]))
            .select(*docs.columns, p["source_size"].alias("source_size"), p["target"].alias("target"),
                    (F.floor(p["passes"]) * F.col("size") + last).cast("long").alias("taken")))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mixing plan of all documents: 1.5 times their words, at most two passes each."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_documents(saved(docs, "mix-sizes")).select("doc_id", "size", "source_size", "target", "taken")
