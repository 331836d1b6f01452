"""Find features that the scoring split carries under another name, by their values.

A feature that the scoring split lacks by name becomes 0 for every row. Each column in
question is summed up by a sketch of its distribution: evenly spaced quantiles,
which Spark merges from all tasks in one pass a split. Sketches have a fixed size, so
comparing all pairs of columns costs nothing next to that pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from riskline.functions import sql
from riskline.functions.columns import is_numeric
from riskline.operators.features import FeatureSpec

#: Quantiles in a sketch, and the accuracy of each: shares are right to about 0.001.
QUANTILES = 1000
ACCURACY = 10_000


def sketches(df: DataFrame, columns: Sequence[str]) -> dict[str, np.ndarray | None]:
    """Evenly spaced quantiles of each numeric column; none for one without values.

    Nulls and NaN are no values.
    """
    if not columns:
        return {}
    steps = f"array({', '.join(f'{(i + 0.5) / QUANTILES}D' for i in range(QUANTILES))})"
    row = df.selectExpr(*[
        f"percentile_approx(nullif(CAST({sql.ident(c)} AS DOUBLE), CAST('NaN' AS DOUBLE)), "
        f"{steps}, {ACCURACY}) AS q{i}" for i, c in enumerate(columns)]).first()
    return {c: None if values is None else np.array(values) for c, values in zip(columns, row)}


def distance(a: np.ndarray | None, b: np.ndarray | None) -> float | None:
    """Largest difference between the shares of values at or below any one number."""
    if a is None or b is None:
        return None
    at = np.concatenate([a, b])
    gaps = np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)
    return float(abs(gaps).max())


def renamed_features(training: DataFrame, scoring: DataFrame, spec: FeatureSpec,
                     limit: float = 0.1) -> list[tuple[str, str, float | None, bool]]:
    """``(feature, candidate, distance, matched)`` for every pair that could be one column.

    Features are those the scoring split lacks by exact name, candidates its
    numeric columns that the training split lacks. A pair is matched if its distance is at most
    ``limit`` and smaller than that of every other pair of either column. Both
    splits come joined and unfilled, since filled gaps would count as zeros.
    """
    features = [c for c in spec.features if c not in scoring.columns]
    candidates = [f.name for f in scoring.schema.fields
                  if is_numeric(f.dataType) and f.name not in training.columns]
    if not features or not candidates:
        return []
    old, new = sketches(training, features), sketches(scoring, candidates)
    pairs = {(f, c): distance(old[f], new[c]) for f in features for c in candidates}

    def closest(pair: tuple[str, str]) -> bool:
        here = pairs[pair]
        return here is not None and here <= limit and all(
            other is None or here < other for (f, c), other in pairs.items()
            if (f, c) != pair and (f == pair[0] or c == pair[1]))

    return [(*pair, gap, closest(pair)) for pair, gap in pairs.items()]


def with_features_renamed(scoring: DataFrame,
                          pairs: Sequence[tuple[str, str, float | None, bool]]) -> DataFrame:
    """``scoring`` with each matched candidate under its feature's name."""
    names = {candidate: feature for feature, candidate, _, matched in pairs if matched}
    return scoring.selectExpr(
        *[f"{sql.ident(c)} AS {sql.ident(names.get(c, c))}" for c in scoring.columns])
