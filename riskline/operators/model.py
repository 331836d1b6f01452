"""Logistic-regression fraud model on Spark MLlib.

The model is a two-stage ``PipelineModel``: a ``VectorAssembler`` that packs
the features in manifest order, then a binomial generalized linear model
with the logit link, which is logistic regression with an intercept and no
penalty. It is fitted by Newton's method, at most 20 iterations
(:mod:`riskline.operators.newton`). Each iteration is one pass:
tasks sum the weighted normal equations (a p x p matrix for p features)
and a tree aggregation combines them, so only those sums reach the driver.

Newton's method reaches the maximum-likelihood optimum in about a dozen
iterations, where 20 quasi-Newton steps can stop visibly short of it on a
hundred unscaled features. The fitted probability is
``1 / (1 + exp(-(b + w.x)))``.

Two inputs are not a binary Newton problem and go to MLlib's
``LogisticRegression`` instead: a constant label (no fit is needed; every
score is exactly 0.0 or 1.0) and labels beyond {0, 1} (a multinomial fit,
whose P(class 1) is reported).

Scoring is ``PipelineModel.transform`` followed by one projection, so it
runs as JVM expressions inside the scan's code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, LogisticRegressionModel)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from riskline.functions.columns import quoted, ref
from riskline.operators.features import FeatureSpec
from riskline.operators.newton import NewtonRegression
from riskline.sources.tables import even_parts, wide_rows

VECTOR_COLUMN = "features"
PROBABILITY_COLUMN = "probability"
TOLERANCE = 1e-8
#: The widest fit whose normal equations every task can hold.
NEWTON_FEATURES = 4096
#: Numbers in the rows that one task of a fit holds: 128 MB.
PART_NUMBERS = 2 ** 24


def assembler(spec: FeatureSpec, output: str = VECTOR_COLUMN) -> VectorAssembler:
    """Pack features in manifest order; a null or NaN feature is an error."""
    return VectorAssembler(
        inputCols=[quoted(c) for c in spec.features],
        outputCol=output,
        handleInvalid="error",
    )


def feature_arrays(training_features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Id, label and the feature vector as ``array<double>``, element i = feature i."""
    packed = assembler(spec).transform(training_features)
    return packed.select(
        ref(spec.id_column),
        ref(spec.label_column),
        vector_to_array(F.col(VECTOR_COLUMN)).alias(VECTOR_COLUMN),
    )


def fit(
    training_features: DataFrame,
    spec: FeatureSpec,
    max_iter: int = 20,
    tol: float = TOLERANCE,
    solver: str = "newton",
    family: str = "auto",
    penalty: float = 0.0,
) -> PipelineModel:
    """Fit assembler and logistic regression on every training row.

    Raises ``ValueError`` on a null label, an empty training table or an
    empty feature list before the fit starts; the row checks share one
    aggregate.

    ``solver`` is "newton", or "lbfgs" for more than ``NEWTON_FEATURES``
    features, whose normal equations no longer fit one machine's solver.
    ``family`` is "auto", "binomial" or "multinomial"; a binomial fit refuses
    labels beyond {0, 1}. ``penalty`` times the sum of squared weights, each on
    the scale of its feature's standard deviation, is added to the mean
    log-loss; it needs the "lbfgs" solver.

    Every iteration reads the training rows, so the packed features and labels are
    persisted (memory, spilling to disk) for the duration of the fit. Newton's method
    checks the labels before, in a pass that reads no features.
    """
    return fit_each(training_features, spec, [penalty], max_iter, tol, solver, family)[0]


def fit_each(
    training_features: DataFrame,
    spec: FeatureSpec,
    penalties: Sequence[float],
    max_iter: int = 20,
    tol: float = TOLERANCE,
    solver: str = "newton",
    family: str = "auto",
) -> list[PipelineModel]:
    """One model as of :func:`fit` for each penalty; the rows are read and packed once for all."""
    if not spec.features:
        raise ValueError("The feature list is empty; there is nothing to fit.")
    if solver not in ("newton", "lbfgs"):
        raise ValueError(f"Unknown solver '{solver}'; use 'newton' or 'lbfgs'.")
    if any(penalties) and solver != "lbfgs":
        raise ValueError("A penalty needs solver='lbfgs'.")
    if solver == "newton" and len(spec.features) > NEWTON_FEATURES:
        raise ValueError(f"{len(spec.features)} features are too many for solver='newton' "
                         f"(at most {NEWTON_FEATURES}); pass solver='lbfgs'.")
    packer, spark = assembler(spec), training_features.sparkSession
    rows = packer.transform(training_features)
    # Persisted rows keep the settings of the moment they are persisted.
    with wide_rows(spark), even_parts(spark):
        if solver != "newton":
            rows = rows.select(ref(spec.label_column), F.col(VECTOR_COLUMN))
            rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return [without_summaries(PipelineModel(stages=[
                packer,
                _regression(rows, spec, max_iter, tol, solver, family, penalty).fit(rows)]))
                for penalty in penalties]
        finally:
            rows.unpersist()


def without_summaries(model: PipelineModel) -> PipelineModel:
    """``model``, its logistic regressions freed of what they remember of their fit.

    That memory holds the session. Scoring sends the model to tasks, which
    fails once the session has observed any write, as a publish does.
    """
    for stage in model.stages:
        if isinstance(stage, LogisticRegressionModel):
            none = SparkSession.active().sparkContext._jvm.scala.Option.empty()
            stage._call_java("setSummary", none)
    return model


def _regression(rows: DataFrame, spec: FeatureSpec, max_iter: int, tol: float,
                solver: str, family: str,
                penalty: float) -> LogisticRegression | NewtonRegression:
    """The estimator that suits the labels, once they are checked."""
    label = ref(spec.label_column)
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(label.isNull()).alias("nulls"),
        F.min(label).alias("low"),
        F.max(label).alias("high"),
    ).first()
    if counts["rows"] == 0:
        raise ValueError("The training table has no rows.")
    if counts["nulls"] > 0:
        raise ValueError(f"The training label has {counts['nulls']} null values.")
    binary = counts["low"] >= 0 and counts["high"] <= 1
    if family == "binomial" and not binary:
        raise ValueError("A binomial fit takes the labels 0 and 1; "
                         f"these go from {counts['low']} to {counts['high']}.")
    if (counts["low"] == counts["high"] or not binary or solver == "lbfgs"
            or family == "multinomial"):
        return LogisticRegression(
            featuresCol=VECTOR_COLUMN,
            labelCol=spec.label_column,
            probabilityCol=PROBABILITY_COLUMN,
            maxIter=max_iter,
            tol=min(tol, 1e-6),
            regParam=2 * penalty,
            family=family if binary else "multinomial",
        )
    return NewtonRegression(GeneralizedLinearRegression(
        family="binomial",
        link="logit",
        featuresCol=VECTOR_COLUMN,
        labelCol=spec.label_column,
        predictionCol=PROBABILITY_COLUMN,
        fitIntercept=True,
        regParam=0.0,
        maxIter=max_iter,
        tol=tol,
    ), spec.features)


def spread(rows: DataFrame, numbers: int) -> DataFrame:
    """``rows``, each of ``numbers`` numbers, dealt into parts of at most ``PART_NUMBERS``.

    Some fits hold their rows unpacked, as they come from the files. Files of many equal
    values are small, and a task that reads one would hold many gigabytes. Rows that fit one
    part stay as they are.
    """
    parts = -(-rows.count() * numbers // PART_NUMBERS)
    return rows.repartition(max(parts, rows.rdd.getNumPartitions())) if parts > 1 else rows


def boosted_trees(training_features: DataFrame, spec: FeatureSpec, trees: int = 30,
                  depth: int = 5, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on the same features, for labels 0 and 1.

    Trees find thresholds and combinations of features that a linear model
    lacks. Each level of a tree is one pass that sums histograms of the features.
    """
    return Pipeline(stages=[assembler(spec), GBTClassifier(
        featuresCol=VECTOR_COLUMN, labelCol=spec.label_column, maxIter=trees, maxDepth=depth,
        stepSize=0.2, subsamplingRate=0.8, seed=seed,
    )]).fit(spread(training_features, spec.feature_count))


def score(
    model: PipelineModel,
    features: DataFrame,
    spec: FeatureSpec,
    output_id: str = "transaction_id",
    output_probability: str = "fraud_probability",
) -> DataFrame:
    """One row per input row: the id under ``output_id`` and P(class 1)."""
    return model.transform(features).select(
        ref(spec.id_column).alias(output_id),
        fraud_probability(model).alias(output_probability),
    )


def class_probabilities(model: PipelineModel, features: DataFrame, spec: FeatureSpec,
                        names: Sequence[str]) -> DataFrame:
    """The id and the probability of each class 0, 1, ... under ``names``.

    A class beyond those of the training labels has probability 0.
    """
    classes = vector_to_array(F.col(PROBABILITY_COLUMN))
    return model.transform(features).select(ref(spec.id_column), *[
        F.coalesce(F.get(classes, i), F.lit(0.0)).alias(name) for i, name in enumerate(names)])


def fraud_probability(model: PipelineModel) -> Column:
    """P(class 1) in the output of ``model.transform``."""
    probability = F.col(PROBABILITY_COLUMN)
    if not isinstance(model.stages[-1], GeneralizedLinearRegressionModel):
        probability = F.get(vector_to_array(probability), 1)
    return probability.cast("double")


def regression_stage(
    model: PipelineModel,
) -> GeneralizedLinearRegressionModel | LogisticRegressionModel:
    for stage in model.stages:
        if isinstance(stage, (GeneralizedLinearRegressionModel, LogisticRegressionModel)):
            return stage
    raise ValueError("The pipeline holds no logistic regression stage.")


COEFFICIENT_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("term", StringType(), False),
    StructField("coefficient", DoubleType(), False),
])


def coefficients(spark: SparkSession, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """Intercept (position -1) and one weight per feature, on the features' own scale."""
    stage = regression_stage(model)
    if isinstance(stage, LogisticRegressionModel) and stage.numClasses > 2:
        raise ValueError("Coefficients are reported for binary models only.")
    weights = stage.coefficients.toArray().tolist()
    rows = [(-1, "intercept", float(stage.intercept))]
    rows += [(i, name, float(w)) for i, (name, w) in enumerate(zip(spec.features, weights))]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)
