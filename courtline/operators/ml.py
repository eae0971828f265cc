"""Model building blocks: examples, one-hot positions, exact-size split, scaling, PCA,
a decision tree and its scores.

Fits go through MLlib, which aggregates across partitions and brings only coefficients
(a 32 x 32 covariance, a tree) to the driver. The exact-size split ranks no more than a
bounded number of rows around the cut, which bucket counts find.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schemas
from courtline.functions import parse as P

ATTRIBUTES = ["height", "weight", "birth", "age", "exp", "is_eastern", "in_season", "guaranteed"]


# --- examples and features --------------------------------------------------------------

def examples(players: DataFrame) -> DataFrame:
    """Distinct player rows (exact copies once), stats made finite and double."""
    distinct = players.distinct()
    cols = []
    for f in distinct.schema.fields:
        c = F.col(f.name)
        if f.name in schemas.ALL_STAT_COLUMNS:
            c = P.zero_if_not_finite(c.cast("double"), T.DoubleType())
        cols.append(c.alias(f.name))
    return distinct.select(*cols)


def categories(df: DataFrame, column: str) -> list[str]:
    """Distinct values of a categorical column, sorted by code point. Each becomes a column of
    the feature table, so there are as few as a table has columns."""
    values = [r[0] for r in df.select(column).distinct().collect()]
    return sorted(v for v in values if v is not None)


def one_hot(column: str, values: list[str], prefix: str = "is_") -> list[Column]:
    return [(F.col(column) == F.lit(v)).cast("int").alias(prefix + v) for v in values]


def feature_columns(df: DataFrame, positions: list[str]) -> list[Column]:
    """label, the eight attributes (in_season as 1/0) and one is_<pos> per position."""
    attrs = [F.col("in_season").cast("int").alias("in_season") if a == "in_season" else F.col(a)
             for a in ATTRIBUTES]
    return [F.col("playoff").alias("label")] + attrs + one_hot("pos", positions)


def model_features(players: DataFrame) -> DataFrame:
    ex = players.distinct()
    return ex.select("link", "team", *feature_columns(ex, categories(ex, "pos")))


# --- exact-size split -------------------------------------------------------------------

def _bucket_expr(key: Column, bounds: list[Column]) -> Column:
    """Number of boundaries below `key`, by binary search over sorted boundaries."""
    def search(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > bounds[mid], search(mid + 1, hi)).otherwise(search(lo, mid))
    return search(0, len(bounds))


def flag_first_k(df: DataFrame, order: list[Column], k: int, n: int, flag: str = "first_k",
                 rows_per_bucket: int = 100_000, max_buckets: int = 256,
                 seed: int = 17) -> DataFrame:
    """Adds boolean `flag`: true for exactly the first k of n rows in `order`.

    The cut is found level by level. Boundaries sampled from the order (a bounded sample) divide
    the rows into buckets, whose counts tell which of them holds the cut; that bucket is
    divided again until it has at most `rows_per_bucket` rows. Only those are ranked.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    keyed = df.withColumn("_key", key)
    if k <= 0 or k >= n:
        return keyed.drop("_key").withColumn(flag, F.lit(k >= n and k > 0))
    fields = keyed.schema["_key"].dataType.fields
    low = high = None  # the cut lies in (low, high]
    before, size = 0, n

    def inside() -> Column:
        return ((F.lit(True) if low is None else F.col("_key") > low)
                & (F.lit(True) if high is None else ~(F.col("_key") > high)))

    while size > rows_per_bucket:
        part = keyed.filter(inside()).select("_key")
        n_buckets = max(2, min(max_buckets, size // rows_per_bucket))
        sample = part.sample(False, min(1.0, 64.0 * n_buckets / size), seed).orderBy("_key").collect()
        step = max(1, len(sample) // n_buckets)
        bounds = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row[0], fields)])
                  for row in sample[step::step][: n_buckets - 1]]
        counts = dict(part.groupBy(_bucket_expr(F.col("_key"), bounds).alias("_bucket")).count().collect())
        cut = min(counts)
        while before + counts[cut] < k:
            before += counts[cut]
            cut = min(b for b in counts if b > cut)
        low, high = (bounds[cut - 1] if cut else low), (bounds[cut] if cut < len(bounds) else high)
        if counts[cut] == size:  # nothing but equal keys
            break
        size = counts[cut]
    rest = keyed.filter(~inside()).withColumn(flag, F.lit(False) if low is None else ~(F.col("_key") > low))
    ranked = (keyed.filter(inside())
              .withColumn("_rn", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("_key")))
              .withColumn(flag, F.col("_rn") <= k - before).drop("_rn"))
    return rest.unionByName(ranked).drop("_key")


def split_hash(seed: int, columns: list[str]) -> Column:
    """64-bit hash of the seed and the whole example: a pseudo-random rank that depends
    on the example alone, never on partitioning, row order or reruns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns])


def test_size(n: int, split: float) -> int:
    return int(math.ceil(n * split - 1e-9))


def with_test_flag(ex: DataFrame, split: float, seed: int, shuffle: bool) -> DataFrame:
    """Adds `is_test` to exactly ceil(n * split) examples.

    Shuffled: the examples with the smallest split hash. Unshuffled: the last examples
    in ascending (name, link, team) order, NULL team first; the hash breaks ties.
    """
    n = ex.count()
    k = test_size(n, split)
    h = split_hash(seed, ex.columns)
    if shuffle:
        return flag_first_k(ex, [h], k, n, flag="is_test")
    train = flag_first_k(ex, [F.col("name"), F.col("link"), F.col("team"), h], n - k, n,
                         flag="_train")
    return train.withColumn("is_test", ~F.col("_train")).drop("_train")


# --- scaling and components -------------------------------------------------------------

STATS_VECTOR, SCALED, COMPONENTS, FEATURES = "stats_vec", "scaled_vec", "pca_vec", "features"


def stat_stages(k: int) -> list:
    return [
        VectorAssembler(inputCols=schemas.ALL_STAT_COLUMNS, outputCol=STATS_VECTOR),
        StandardScaler(inputCol=STATS_VECTOR, outputCol=SCALED, withMean=False, withStd=True),
        PCA(k=k, inputCol=SCALED, outputCol=COMPONENTS),
    ]


def stat_standard_deviations(ex: DataFrame) -> list[float]:
    """Sample standard deviation of each stat over `ex`; 0 where undefined or zero."""
    row = ex.agg(*[F.stddev_samp(c).alias(c) for c in schemas.ALL_STAT_COLUMNS]).first()
    return [float(row[c]) if row[c] is not None and row[c] > 0 else 0.0
            for c in schemas.ALL_STAT_COLUMNS]


def scaled_stat_columns(stds: list[float]) -> list[Column]:
    return [(F.col(c) / F.lit(s) if s > 0 else F.lit(0.0)).alias(c)
            for c, s in zip(schemas.ALL_STAT_COLUMNS, stds)]


def component_columns(vec: str, k: int, prefix: str = "pca") -> list[Column]:
    arr = vector_to_array(F.col(vec))
    return [arr[i].alias(f"{prefix}{i + 1}") for i in range(k)]


def explained_variance_from_correlation(ex: DataFrame, k: int) -> list[float]:
    """Shares of the leading eigenvalues of the stats' correlation matrix, which is the
    covariance of the standardised stats. Constant stats have no part in it."""
    varying = [c for c, s in zip(schemas.ALL_STAT_COLUMNS, stat_standard_deviations(ex)) if s > 0]
    if not varying:
        return [0.0] * k
    vectors = VectorAssembler(inputCols=varying, outputCol=STATS_VECTOR).transform(ex)
    correlation = Correlation.corr(vectors, STATS_VECTOR).first()[0].toArray()
    eig = np.sort(np.clip(np.linalg.eigvalsh(correlation), 0, None))[::-1]
    return [float(v / eig.sum()) for v in np.pad(eig, (0, k))[:k]]


# --- model and scores -------------------------------------------------------------------

def feature_names(positions: list[str], k: int) -> list[str]:
    return ATTRIBUTES + [f"is_{p}" for p in positions] + [f"pca{i + 1}" for i in range(k)]


def model_input(ex: DataFrame, positions: list[str]) -> DataFrame:
    """Examples with label, attributes, one-hot positions and the raw stats."""
    return ex.select("link", "team", *feature_columns(ex, positions),
                     *schemas.ALL_STAT_COLUMNS, "is_test")


def tree_stages(positions: list[str], seed: int, components: str = COMPONENTS) -> list:
    inputs = ATTRIBUTES + [f"is_{p}" for p in positions] + [components]
    return [
        VectorAssembler(inputCols=inputs, outputCol=FEATURES),
        DecisionTreeClassifier(labelCol="label_d", featuresCol=FEATURES, impurity="gini",
                               maxDepth=5, maxBins=32, seed=int(seed)),
    ]


LEADING = "pca_leading"


def leading_components(k: int) -> VectorSlicer:
    """The first k components of a projection fitted with more: principal components come
    sorted by variance, so these equal a projection fitted with k alone."""
    return VectorSlicer(inputCol=COMPONENTS, outputCol=LEADING, indices=list(range(k)))


def fit_playoff_model(train: DataFrame, positions: list[str], k: int, seed: int) -> PipelineModel:
    pipeline = Pipeline(stages=stat_stages(k) + tree_stages(positions, seed))
    cached = train.withColumn("label_d", F.col("label").cast("double")).persist()
    try:
        return pipeline.fit(cached)
    finally:
        cached.unpersist()


def scores(predictions: DataFrame) -> DataFrame:
    """One row: confusion counts and the scores, NULL where a denominator is 0."""
    label, pred = F.col("label").cast("int"), F.col("prediction").cast("int")
    counts = predictions.agg(
        F.count("*").alias("n_test"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
    )
    tn, fp, fn, tp, n = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp", "n_test"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    f1_pos = F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
    f1_neg = F.coalesce(F.try_divide(2 * tn, 2 * tn + fn + fp), F.lit(0.0))
    weighted = F.try_divide((tp + fn) * f1_pos + (tn + fp) * f1_neg, n)
    return counts.select(
        "n_test", "tn", "fp", "fn", "tp",
        F.try_divide(tp + tn, n).alias("accuracy"), precision.alias("precision"),
        recall.alias("recall"), f1.alias("f1"), weighted.alias("weighted_f1"))
