"""Newton's method for binary logistic regression, over blocks of rows.

Rows are packed once into blocks of numbers, compressed and persisted. Each iteration is
one pass: tasks sum the gradient and the p x p curvature of the log-likelihood by matrix
products, and a tree aggregation combines the sums. Only those reach the driver, which
solves for the next weights.

The iterations are those of iteratively reweighted least squares. The result is MLlib's own
model of a binomial generalized linear regression with the logit link.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, Row

from riskline.functions import sql

# Tasks are sent these functions themselves, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows that one matrix product takes, so that they stay in a core's cache.
STEP_ROWS = 2048
#: Probabilities stay this far from 0 and 1.
MARGIN = 1e-16
#: Directions whose share of the curvature is smaller are those of features that repeat others.
FLAT = 1e-13


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of labels and features as one compressed block, column after column."""
    for batch in batches:
        if batch.num_rows:
            numbers = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            if not np.isfinite(numbers).all():
                raise ValueError("Labels and features must not be null, NaN or infinite.")
            yield pa.RecordBatch.from_pydict({
                "row_count": [batch.num_rows], "width": [numbers.shape[1]],
                "block": [pa.compress(numbers.tobytes("F"), codec="lz4", asbytes=True)]})


def unpacked(row: Row) -> np.ndarray:
    """The block's rows: the label, then the features."""
    size, width = row["row_count"], row["width"]
    numbers = pa.decompress(bytes(row["block"]), 8 * size * width, codec="lz4", asbytes=True)
    return np.frombuffer(numbers).reshape(width, size).T


def ranges(found: tuple, row: Row) -> tuple:
    """Number of rows, and each column's sum, lowest and highest value."""
    x = unpacked(row)
    return merged(found, (len(x), x.sum(0), x.min(0), x.max(0)))


def merged(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1], np.minimum(a[2], b[2]), np.maximum(a[3], b[3])


def normal_equations(centre: np.ndarray, scale: np.ndarray,
                     weights: np.ndarray | None) -> Callable[[np.ndarray, Row], np.ndarray]:
    """Adds a block's curvature and, as the last column, its gradient at ``weights``.

    Without weights, the equations are those of least squares towards log-odds of 1/4 and 3/4.
    """
    def added(total: np.ndarray, row: Row) -> np.ndarray:
        numbers = unpacked(row)
        for start in range(0, len(numbers), STEP_ROWS):
            part = numbers[start:start + STEP_ROWS]
            z = np.ones(part.shape)
            z[:, 1:] = (part[:, 1:] - centre) * scale
            if weights is None:
                share = (part[:, 0] + 0.5) / 2
                missing, bend = np.log(share / (1 - share)), z
            else:
                odds = np.exp(-np.clip(z @ weights, -700, 700))
                share = np.clip(1 / (1 + odds), MARGIN, 1 - MARGIN)
                missing = part[:, 0] - share
                bend = z * np.sqrt(share * (1 - share))[:, None]
            total = total + np.column_stack([bend.T @ bend, z.T @ missing])
        return total
    return added


def solved(equations: np.ndarray) -> np.ndarray:
    """The shortest step that solves the equations; constant features get none."""
    curvature, gradient = equations[:, :-1], equations[:, -1]
    size = np.sqrt(np.diag(curvature))
    size[size == 0] = 1
    return np.linalg.pinv(curvature / np.outer(size, size), rcond=FLAT, hermitian=True) @ (
        gradient / size) / size


@dataclass(frozen=True)
class NewtonRegression:
    """Logistic regression with an intercept and no penalty, for labels from 0 to 1."""

    settings: GeneralizedLinearRegression
    features: tuple[str, ...]

    def fit(self, rows: DataFrame) -> GeneralizedLinearRegressionModel:
        """Iterate until no weight moves by the tolerance, or to the settings' limit."""
        settings = self.settings
        # One array for each row: Spark measures every column after each row that it hands over.
        numbers = ", ".join(f"CAST({sql.ident(name)} AS DOUBLE)"
                            for name in [settings.getLabelCol(), *self.features])
        blocks = rows.selectExpr(f"array({numbers}) AS numbers").mapInArrow(
            packed, "row_count bigint, width bigint, block binary").rdd
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weights, intercept = newton_weights(blocks, settings.getMaxIter(), settings.getTol())
        finally:
            blocks.unpersist()
        fitted = GeneralizedLinearRegressionModel._new_java_obj(
            "org.apache.spark.ml.regression.GeneralizedLinearRegressionModel",
            settings.uid, Vectors.dense(weights), float(intercept))
        return settings._copyValues(GeneralizedLinearRegressionModel(fitted))


def newton_weights(blocks: RDD, max_iter: int, tol: float) -> tuple[np.ndarray, float]:
    """Weights on the features' own scale, and the intercept."""
    rows, total, low, high = blocks.treeAggregate((0, 0.0, np.inf, -np.inf), ranges, merged)
    centre, width = (total / rows)[1:], (high - low)[1:]
    scale = np.divide(1, width, out=np.zeros(len(width)), where=width > 0)

    def step(weights: np.ndarray | None) -> np.ndarray:
        return solved(blocks.treeAggregate(
            np.zeros((len(centre) + 1, len(centre) + 2)),
            normal_equations(centre, scale, weights), operator.add))

    def own_scale(weights: np.ndarray) -> np.ndarray:
        slopes = weights[1:] * scale
        return np.append(slopes, weights[0] - slopes @ centre)

    weights = step(None)
    for _ in range(max_iter):
        change = step(weights)
        weights = weights + change
        if np.abs(own_scale(change)).max() < tol:
            break
    found = own_scale(weights)
    return found[:-1], found[-1]
