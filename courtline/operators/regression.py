"""Least squares over a table whose features may depend on each other.

Spark adds up the products of all pairs of columns; the driver solves the small system that they
make with a pseudo-inverse, which picks one of the best solutions where there are several. Columns are
centred and scaled first, and the solution is corrected by what its residuals still have in common with the
features, so dollars stay right beside features of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEGLIGIBLE = 1e-12  # share of the largest eigenvalue below which a direction counts as dependent
CORRECTIONS = 2


@dataclass(frozen=True)
class LinearModel:
    features: list[str]
    centres: np.ndarray
    weights: np.ndarray
    constant: float

    def predicted(self) -> Column:
        """The function's value, from columns named like the features."""
        value = F.lit(float(self.constant))
        for name, centre, weight in zip(self.features, self.centres, self.weights):
            if weight:
                value = value + (F.col(f"`{name}`") - F.lit(float(centre))) * F.lit(float(weight))
        return value


def row_sums(df: DataFrame, centres: np.ndarray, scales: np.ndarray, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of what `of` gives for batches of rows, their columns centred and scaled. Tasks send one
    number for each of its cells."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = of(np.zeros((0, len(centres))))
        for b in batches:
            total = total + of((np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns], 1) - centres) / scales)
        yield pa.record_batch([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["cell", "value"])

    cells = (df.select(*[F.col(f"`{c}`").cast("double") for c in df.columns]).mapInArrow(add, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    total = of(np.zeros((0, len(centres))))
    for cell, value in cells:
        total.flat[cell] = value
    return total


def least_squares(df: DataFrame, features: list[str], target: str) -> LinearModel:
    """The linear function of `features`, with a constant, that is closest to `target` over all rows.
    Features and target are finite numbers. Without rows it is 0 everywhere."""
    columns = [*features, target]
    row = df.agg(*[F.avg(f"`{c}`") for c in columns], *[F.stddev_pop(f"`{c}`") for c in columns]).first()
    centres = np.array([v or 0.0 for v in row[:len(columns)]], float)
    scales = np.array([v or 1.0 for v in row[len(columns):]], float)
    rows = df.select(*[f"`{c}`" for c in columns])
    sums = row_sums(rows, centres, scales, lambda x: x.T @ x)
    eigen, axes = np.linalg.eigh(sums[:-1, :-1])
    kept = eigen > NEGLIGIBLE * max(eigen[-1], 0)
    inverse = (axes[:, kept] / eigen[kept]) @ axes[:, kept].T
    weights = inverse @ sums[:-1, -1]
    for _ in range(CORRECTIONS):
        weights = weights + inverse @ row_sums(
            rows, centres, scales, lambda x, w=weights: x[:, :-1].T @ (x[:, -1] - x[:, :-1] @ w))
    return LinearModel(features, centres[:-1], weights * scales[-1] / scales[:-1], centres[-1])
