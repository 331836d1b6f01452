"""Feature selection and alignment.

The training split decides the feature list: its numeric columns in column
order, minus the id and the label. A frozen :class:`FeatureSpec` carries that
list to every later step, so training and scoring see the same features in
the same order.

All functions here are single projections, or work on schemas alone, so
they add no shuffle. Each feature is one expression of one ``selectExpr``,
passed to the JVM in one call; no ``withColumn`` loop grows the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from riskline.functions import sql
from riskline.functions.columns import is_numeric

ID_COLUMN = "transaction_id"
LABEL_COLUMN = "is_fraud"


def numeric_columns(schema: StructType, exclude: Iterable[str] = ()) -> list[StructField]:
    """Numeric fields of ``schema`` in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f for f in schema.fields if f.name not in skip and is_numeric(f.dataType)]


@dataclass(frozen=True)
class FeatureSpec:
    """Roles shared by training and scoring: id, label and ordered features."""

    id_column: str
    label_column: str
    features: tuple[str, ...]

    @property
    def feature_count(self) -> int:
        return len(self.features)

    @classmethod
    def infer(
        cls,
        training: DataFrame,
        id_column: str = ID_COLUMN,
        label_column: str = LABEL_COLUMN,
        exclude: Iterable[str] = (),
    ) -> FeatureSpec:
        """Derive the feature list from the training split's schema.

        Raises ``ValueError`` when the training split has no label column.
        """
        if label_column not in training.columns:
            raise ValueError(
                f"The training table must contain the label column '{label_column}'.")
        skip = {id_column, label_column, *exclude}
        names = tuple(f.name for f in numeric_columns(training.schema, skip))
        return cls(id_column, label_column, names)


def feature_columns_table(spark: SparkSession, schema: StructType, spec: FeatureSpec) -> DataFrame:
    """One row per feature: ``position, column_name, data_type`` (the input type)."""
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = [(i, name, types[name]) for i, name in enumerate(spec.features)]
    out = StructType([
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
    ])
    return spark.createDataFrame(rows, out)


def training_table(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Id, label, then each feature as a non-null double. Id and label keep their types.

    Columns in ``keep`` follow unchanged.
    """
    if spec.label_column not in df.columns:
        raise ValueError(
            f"The training table must contain the label column '{spec.label_column}'.")
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.selectExpr(
        sql.ident(spec.id_column),
        sql.ident(spec.label_column),
        *[f"{sql.numeric_feature(sql.ident(c), types[c])} AS {sql.ident(c)}"
          for c in spec.features],
        *map(sql.ident, keep),
    )


def align(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Id, then exactly the training features in training order.

    A feature present under its exact name is cast leniently and null is
    read as 0.0; an absent one is the constant 0.0. Columns in ``keep`` follow
    unchanged. All others, a label included, are dropped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    columns = [sql.ident(spec.id_column)]
    for name in spec.features:
        value = sql.numeric_feature(sql.ident(name), types[name]) if name in types else "0.0D"
        columns.append(f"{value} AS {sql.ident(name)}")
    return df.selectExpr(*columns, *map(sql.ident, keep))


def _normalised(name: str) -> str:
    return name.lower().replace("-", "_")


def drift_rows(spec: FeatureSpec, scoring_schema: StructType) -> list[tuple]:
    """Per feature: position, feature, scoring type, defaulted flag, similar name."""
    types = {f.name: f.dataType.simpleString() for f in scoring_schema.fields}
    by_normal: dict[str, str] = {}
    for field in scoring_schema.fields:
        by_normal.setdefault(_normalised(field.name), field.name)
    rows = []
    for i, name in enumerate(spec.features):
        present = name in types
        similar = None if present else by_normal.get(_normalised(name))
        rows.append((i, name, types.get(name), not present, similar))
    return rows


DRIFT_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("feature", StringType(), False),
    StructField("scoring_type", StringType(), True),
    StructField("defaulted", BooleanType(), False),
    StructField("similar_name", StringType(), True),
])


def drift_report(spark: SparkSession, spec: FeatureSpec, scoring: DataFrame) -> DataFrame:
    """Which training features the scoring table lacks, retypes or misspells.

    Absent features silently become 0.0 in :func:`align`; ``similar_name``
    points at a scoring column equal to the feature once both are lower-cased
    and '-' is read as '_'.
    """
    return spark.createDataFrame(drift_rows(spec, scoring.schema), DRIFT_SCHEMA)


def cast_failures(scoring: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per feature present in the scoring table: non-null values, and those giving no number.

    One aggregate pass; numeric columns report 0 unreadable values.
    Columns: ``feature, non_null, unreadable``.
    """
    types = {f.name: f.dataType for f in scoring.schema.fields}
    present = [name for name in spec.features if name in types]
    if not present:
        return scoring.sparkSession.createDataFrame(
            [], "feature string, non_null bigint, unreadable bigint")
    aggregates = []
    for i, name in enumerate(present):
        column = sql.ident(name)
        aggregates.append(f"count({column}) AS n{i}")
        aggregates.append(f"count_if({sql.unreadable_number(column, types[name])}) AS u{i}")
    cells = ", ".join(
        f"struct({sql.literal(name)} AS feature, n{i} AS non_null, u{i} AS unreadable)"
        for i, name in enumerate(present))
    return scoring.selectExpr(*aggregates).selectExpr(f"inline(array({cells}))")


def non_finite_values(training_features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One row per training row and feature whose value is NaN or infinite.

    A row holds a non-finite feature only if the sum of its features is
    non-finite, so one linear expression pre-filters the rows (an overflow
    to infinity only lets a row through to the exact per-cell check). The
    unpivot then runs over those rows alone. Columns: ``<id>, feature, value``.
    """
    key = sql.ident(spec.id_column)
    if not spec.features:
        return training_features.selectExpr(
            key, "CAST(NULL AS STRING) AS feature", "CAST(NULL AS STRING) AS value"
        ).where("false")
    names = [sql.ident(name) for name in spec.features]
    total = sql.balanced_sum(names)
    cells = ", ".join(
        f"struct({sql.literal(name)} AS feature, {sql.non_finite_text(column)} AS value)"
        for name, column in zip(spec.features, names))
    return (
        training_features.where(sql.non_finite(total))
        .selectExpr(key, f"inline(filter(array({cells}), c -> c.value IS NOT NULL))")
    )


def present_features(spec: FeatureSpec, columns: Sequence[str]) -> list[str]:
    names = set(columns)
    return [c for c in spec.features if c in names]
