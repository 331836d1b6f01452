"""Turn a model's scores into probabilities that match observed fraud rates.

The calibration is the non-decreasing function of the score with the smallest sum of
squared differences from the labels of rows that the model was not fitted on
(isotonic regression). Rows of equal score are summed first. Tasks then pool
neighbouring scores that would break the order, so only pooled blocks meet on the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.columns import ref
from riskline.operators.features import FeatureSpec
from riskline.operators.model import PROBABILITY_COLUMN, fraud_probability

CALIBRATED_COLUMN = "calibrated_probability"


def calibrate(model: PipelineModel, held_out: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """``model`` with one more stage, which adds ``calibrated_probability``.

    Between two scores of ``held_out`` the function is a straight line, beyond
    the ends it stays level. Raises ``ValueError`` when ``held_out`` has no rows.
    """
    levels = model.transform(held_out).groupBy(
        fraud_probability(model).alias(PROBABILITY_COLUMN)).agg(
        F.avg(ref(spec.label_column)).alias("share"), F.count("*").cast("double").alias("rows"))
    if levels.isEmpty():
        raise ValueError("There are no held-out rows to calibrate on.")
    steps = IsotonicRegression(
        featuresCol=PROBABILITY_COLUMN, labelCol="share", weightCol="rows",
        predictionCol=CALIBRATED_COLUMN).fit(levels)
    # Models that give one probability for each class keep that of class 1 in second place.
    return PipelineModel(stages=[*model.stages, steps.setFeatureIndex(1)])
