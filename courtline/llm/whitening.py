"""Whitening of embeddings by shifted CholeskyQR.

The distinct vectors, less their mean, are the rows of a tall matrix A that no machine holds. A
pass over Spark's partitions adds up the Gram matrix of its rows; the Cholesky factor of that, R,
turns A into rows closer to orthonormal by a triangular solve. Repeated passes make them
orthonormal to rounding, so that A = Q R with R the product of all factors, and the singular values
and vectors of the small R are those of A. Squaring A's condition, as its covariance would,
is thus made good. A shift of the Gram matrix keeps each factor defined where dimensions depend
on each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.texts import saved
from courtline.llm.topk_search import quantised
from courtline.sources.tables import read_table

MAX_PASSES = 8  # three are enough unless dimensions depend on each other
SETTLED = 1e-8  # how far an eigenvalue of the Gram matrix may be from 1, or from 0 if it has no share in A
UNIT = np.finfo(np.float64).eps / 2


@dataclass(frozen=True)
class Centre:
    """Sums of n integer vectors as n * whole + rest, so that differences from their mean are exact."""
    n: int
    whole: np.ndarray
    rest: np.ndarray

    def rows(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n * x - sum) ** 2; None beyond 64 bits."""
        apart = x - self.whole
        widest = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        if x.shape[1] * widest ** 2 < 1 << 63:
            return ((self.n * apart - self.rest) ** 2).sum(1).tolist()
        exact = [int(v) for v in ((self.n * apart.astype(object) - self.rest.astype(object)) ** 2).sum(1)]
        return [v if v < 1 << 63 else None for v in exact]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def solved(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Q with Q @ r = rows, for an upper triangular r: one column after the other."""
    q = np.empty_like(rows)
    for j in range(r.shape[0]):
        q[:, j] = (rows[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def centre_of(vectors: DataFrame, width: int) -> Centre:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for b in batches:
            n, total = n + b.num_rows, total + _matrix(b["x"], width).sum(0)
        yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array([n] * width, pa.int64()), pa.array(total)],
                              names=["place", "n", "total"])

    sums = (vectors.select("x").mapInArrow(add, "place int, n long, total long")
            .groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect())
    n = sums[0]["n"]
    parts = [divmod(row["total"], n) for row in sums]
    return Centre(n, np.array([p[0] for p in parts], np.int64), np.array([p[1] for p in parts], np.int64))


def gram(vectors: DataFrame, centre: Centre, factors: list[np.ndarray], onto: np.ndarray | None = None) -> np.ndarray:
    """Q^T Q over all vectors, Q being the centred rows after a solve with each factor in turn,
    or their projection `onto` some columns. Every task sends one number for each cell."""
    width = len(centre.whole)
    size = width if onto is None else onto.shape[1]
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for b in batches:
            q = centre.rows(_matrix(b["x"], width))
            for r in factors:
                q = solved(q, r)
            q = q if onto is None else q @ onto
            total += q.T @ q
        yield pa.record_batch([pa.array(range(len(upper[0])), pa.int32()), pa.array(total[upper])], names=["cell", "value"])

    cells = (vectors.select("x").mapInArrow(add, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow())
    found = np.zeros((size, size))
    at = cells["cell"].to_numpy()
    found[upper[0][at], upper[1][at]] = cells["value"].to_numpy()
    return np.triu(found) + np.triu(found, 1).T


def triangular_factor(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """R of width x width with R^T R = A^T A for the centred vectors A, without the rounding of A^T A."""
    width = len(centre.whole)
    factors, product = [], np.eye(width)
    while True:
        g = gram(vectors, centre, factors)
        eigen, axes = np.linalg.eigh(g)
        done = np.minimum(np.abs(eigen - 1), np.abs(eigen)).max() < SETTLED and len(factors) > 1
        if done or eigen[-1] <= 0 or len(factors) == MAX_PASSES:
            # What Q still lacks in orthogonality goes into R.
            return (axes * np.sqrt(np.maximum(eigen, 0))).T @ product
        shift = 11 * (centre.n * width + width * (width + 1)) * UNIT * eigen[-1]
        r = np.linalg.cholesky(g + (shift if eigen[0] <= shift else 0) * np.eye(width)).T
        factors.append(r)
        product = r @ product


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error for each row of
    vectors(vec_id, x) and each of the leading `components`.

    x holds integers. The fit takes each distinct vector once, n in all. `component` counts from 1
    by falling variance; `whitened` is the row's place along it in standard deviations,
    `explained` the component's share of all variance and `deviation` the exact squared distance of
    n * x from the sum of the fit. `identity_error` says how far the covariance of the whitened fit
    is from the identity at most. Rows whose x is NULL take no part; repeated rows each get
    their result; shorter vectors count as followed by zeros. Directions without variance are
    no components, so equal vectors, one vector and an empty table give no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    spark = vectors.sparkSession
    vectors = vectors.filter("x is not null").select(F.col("vec_id").cast("long"), F.col("x").cast("array<long>"))
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    if not width:
        return spark.createDataFrame([], schema)
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
    vectors = vectors.withColumn("x", F.concat("x", zeros))
    fit = saved(vectors.select("x").distinct(), "whitening-fit")
    centre = centre_of(fit, width)

    _, spread, axes = np.linalg.svd(triangular_factor(fit, centre))
    kept = int((spread[:components] > 10 * width * UNIT * spread[0]).sum())
    if not kept:
        return spark.createDataFrame([], schema)
    axes = axes[:kept].T
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(kept)])  # the same sign in every run
    scales = axes / (spread[:kept] / np.sqrt(centre.n))
    explained = spread[:kept] ** 2 / (spread ** 2).sum()
    error = float(np.abs(gram(fit, centre, [], scales) / centre.n - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, rows = _matrix(b["x"], width), b.num_rows
            each = np.repeat(np.arange(rows), kept)
            yield pa.record_batch(
                [b["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * kept, centre.n)), pa.array(centre.deviations(x), pa.int64()).take(pa.array(each)),
                 pa.array((centre.rows(x) @ scales).ravel()), pa.array(np.tile(explained, rows)),
                 pa.array(np.full(rows * kept, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings, in steps of 1/256, along the four directions in which they vary most."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", quantised(F.col("embedding"), 256).alias("x"))
    return whiten(saved(vectors, "whitening-vectors"))
