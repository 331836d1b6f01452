"""Feature manifest storage: roles and the ordered feature names.

The manifest is one JSON record written by Spark, so it lives on any
filesystem the cluster reads (no driver-local file I/O). A rerun replaces
it. Reading it back returns the same names in the same order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from riskline.operators.features import FeatureSpec

MANIFEST_SCHEMA = StructType([
    StructField("label_column", StringType(), False),
    StructField("id_column", StringType(), False),
    StructField("feature_columns", ArrayType(StringType(), False), False),
    StructField("feature_count", IntegerType(), False),
])


def manifest_frame(spark: SparkSession, spec: FeatureSpec) -> DataFrame:
    row = (spec.label_column, spec.id_column, list(spec.features), spec.feature_count)
    return spark.createDataFrame([row], MANIFEST_SCHEMA)


def save_manifest(spark: SparkSession, spec: FeatureSpec, path: str) -> None:
    """Store the manifest at ``path``, replacing an earlier one."""
    manifest_frame(spark, spec).coalesce(1).write.mode("overwrite").json(path)


def load_manifest(spark: SparkSession, path: str) -> FeatureSpec:
    """Read a stored manifest; a missing one raises ``FileNotFoundError`` naming the path."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path).collect()
    except AnalysisException as error:
        raise FileNotFoundError(f"Missing feature manifest: {path}") from error
    if len(rows) != 1:
        raise ValueError(f"Expected one manifest record at {path}, found {len(rows)}.")
    row = rows[0]
    return FeatureSpec(row["id_column"], row["label_column"], tuple(row["feature_columns"]))
