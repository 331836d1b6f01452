"""Choose a model's penalty by how well models fitted on the past rank later frauds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.columns import ref
from riskline.operators.evaluation import ranking_quality
from riskline.operators.features import FeatureSpec
from riskline.operators.model import fit_each, fraud_probability
from riskline.sources.tables import wide_rows

#: Enough steps for the fit to reach its minimum.
STEPS = 300


def tuned_penalties(features: DataFrame, spec: FeatureSpec, penalties: Sequence[float],
                    windows: Sequence[tuple[int, int | None]],
                    at: str) -> list[tuple[float, int, int, int, float | None, bool]]:
    """``(penalty, start, fit_rows, test_rows, pr_auc, chosen)`` per penalty and window.

    A window is the rows with ``at`` from its start to before its end, or to
    the last row. For each, a model is fitted on all rows before it. The chosen penalty has the
    highest mean ``pr_auc``, the greatest one among equals; windows without frauds
    have none and do not count.
    """
    scored = []
    for place, (start, end) in enumerate(windows):
        past = features.where(ref(at) < start)
        window = features.where(ref(at) >= start)
        if end is not None:
            window = window.where(ref(at) < end)
        models = fit_each(past, spec, penalties, max_iter=STEPS, solver="lbfgs")
        for penalty, model in zip(penalties, models):
            scored.append(model.transform(window).select(
                F.lit(f"{penalty!r} {place}").alias("part"), ref(spec.label_column).alias("label"),
                fraud_probability(model).alias("probability")))
    with wide_rows(features.sparkSession):
        quality = {row.part: row
                   for row in ranking_quality(reduce(DataFrame.union, scored)).collect()}
    fitted = features.agg(*[F.count_if(ref(at) < start) for start, _ in windows]).first()

    def on(penalty: float, place: int):
        return quality.get(f"{penalty!r} {place}")

    def mean_quality(penalty: float) -> float:
        found = [on(penalty, i) for i in range(len(windows))]
        known = [row.pr_auc for row in found if row is not None and row.pr_auc is not None]
        return fmean(known) if known else 0.0

    best = max(penalties, key=lambda penalty: (mean_quality(penalty), penalty))
    return [(penalty, start, fitted[i], row.row_count if row else 0, row.pr_auc if row else None,
             penalty == best)
            for penalty in penalties for i, (start, _) in enumerate(windows)
            for row in [on(penalty, i)]]
