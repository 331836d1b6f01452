"""Logistic regression on numeric features and categories with any number of values.

Each value that a category column has in training becomes a 0/1 feature.
Values are compared exactly; a null or a value unknown to the training split
sets none.

Values stay in tables. They are numbered where they lie, rows look their
numbers up by join, and the stored model is a table with a weight for each
value, which scoring joins in the same way. The fit alone holds one number
for each value on the driver and in every task: about 200 MB a million values
on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskline.functions import sql
from riskline.functions.columns import ref
from riskline.operators.features import FeatureSpec
from riskline.operators.model import (
    COEFFICIENT_SCHEMA, VECTOR_COLUMN, spread, without_summaries)
from riskline.operators.totals import running_totals
from riskline.sources.tables import replace_table, scan_table, storage_root


def with_categories(df: DataFrame, spec: FeatureSpec, categories: Sequence[str]) -> DataFrame:
    """Id, label if present, the numeric features, and ``category_<i>`` as text.

    Columns that ``df`` lacks are 0.0 and null.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    roles = [sql.ident(c) for c in (spec.id_column, spec.label_column) if c in types]
    numbers = [f"{sql.numeric_feature(sql.ident(c), types[c]) if c in types else '0.0D'}"
               f" AS {sql.ident(c)}" for c in spec.features]
    texts = [f"CAST({sql.ident(c) if c in types else 'NULL'} AS STRING) AS category_{i}"
             for i, c in enumerate(categories)]
    return df.selectExpr(*roles, *numbers, *texts)


def numbered_values(rows: DataFrame, categories: Sequence[str], first: int) -> DataFrame:
    """``category``, ``value`` and ``place``: every distinct value, counted on from ``first``.

    Places rise with the category's position, then the value.
    """
    cells = ", ".join(f"struct({i} AS category, category_{i} AS value)"
                      for i in range(len(categories)))
    values = rows.selectExpr(f"inline(array({cells}))").where("value IS NOT NULL").distinct()
    return running_totals(
        values.selectExpr("0 AS table", "struct(category, value) AS entry", "1 AS entries"),
        "table", "entry", ["entries"],
    ).selectExpr("entry.category", "entry.value",
                 f"CAST(running_entries + {first - 1} AS INT) AS place")


def looked_up(rows: DataFrame, path: str, column: str, kind: str) -> DataFrame:
    """``rows`` with ``<column>_<i>``: what the table at ``path`` holds for ``category_<i>``.

    The table is stored by category, so Spark knows the size of each one's
    values and broadcasts the short lists only. Null values, which match
    nothing, are spread over all tasks of a join instead of meeting in one.
    """
    spark = rows.sparkSession
    stored_values = spark.read.schema(f"value string, {column} {kind}, category int").parquet(path)
    filled = {r.category for r in stored_values.select("category").distinct().collect()}
    wanted = [c for c in rows.columns if c.startswith("category_")]
    spread = F.xxhash64(ref(rows.columns[0]))
    for i, name in enumerate(wanted):
        if i not in filled:
            rows = rows.withColumn(f"{column}_{i}", F.lit(None).cast(kind))
            continue
        values = spark.read.schema(f"value string, {column} {kind}").parquet(
            f"{path}/category={i}").select(
                F.col("value").alias(f"value_{i}"), F.col(column).alias(f"{column}_{i}"),
                F.lit(0).cast("long").alias(f"spread_{i}"))
        rows = rows.join(values, (F.col(name) == F.col(f"value_{i}")) & (
            F.when(F.col(name).isNull(), spread).otherwise(0) == F.col(f"spread_{i}")), "left"
        ).drop(f"value_{i}", f"spread_{i}")
    return rows


def fit_categories(training: DataFrame, spec: FeatureSpec, categories: Sequence[str],
                   penalty: float, path: str, max_iter: int = 300) -> None:
    """Fit on the output of :func:`with_categories` and store the model at ``path``.

    Minimises the mean log-loss plus ``penalty`` times the sum of squared
    weights, each on the scale of its feature's standard deviation. Raises
    ``ValueError`` if there is nothing to fit. A NaN feature is an error.
    """
    if not spec.features and not categories:
        raise ValueError("There are neither features nor categories; there is nothing to fit.")
    spark, width = training.sparkSession, len(spec.features)
    root = storage_root(spark, "category-fit")
    places = f"{root}/places"
    numbers = ", ".join(map(sql.ident, spec.features))
    names = [f"category_{i}" for i in range(len(categories))]
    # Features are packed before the joins: plans with few columns are planned faster.
    rows = training.selectExpr(
        sql.ident(spec.id_column), sql.ident(spec.label_column),
        f"""IF(isnan(greatest(0D, 0D{', ' if numbers else ''}{numbers})),
               raise_error('A training feature is NaN.'),
               CAST(array({numbers}) AS ARRAY<DOUBLE>)) AS numbers""", *names)
    size = width
    if categories:
        replace_table(numbered_values(training, categories, width), places, ["category"])
        size += scan_size(spark, places)
        rows = looked_up(rows, places, "place", "int")
    flags = ", ".join(f"place_{i}" for i in range(len(categories))) or "CAST(NULL AS INT)"
    vectors = read_vectors(rows.selectExpr(
        sql.ident(spec.label_column), "numbers", f"array_compact(array({flags})) AS flags",
    ).selectExpr(
        sql.ident(spec.label_column),
        sparse(size, f"concat({list_sql(range(width))}, flags)",
               "concat(numbers, array_repeat(1D, size(flags)))")), f"{root}/rows")
    fitted = without_summaries(Pipeline(stages=[LogisticRegression(
        featuresCol=VECTOR_COLUMN, labelCol=spec.label_column, regParam=2 * penalty,
        maxIter=max_iter, tol=1e-9)]).fit(
            # A place and a number for each feature and category.
            spread(vectors, 2 * (width + len(categories)))))
    intercept = float(fitted.stages[0].intercept)

    def weighted(terms: DataFrame, name: str) -> DataFrame:
        """``terms`` with ``weight``: what the feature at ``place`` adds to the log-odds."""
        units = read_vectors(terms.selectExpr("*", sparse(size, "array(place)", "array(1D)")),
                             f"{root}/{name}")
        odds = F.get(vector_to_array("rawPrediction"), 1)
        # A constant label has an infinite intercept and no weights.
        return fitted.transform(units).withColumn(
            "weight", F.nanvl(odds - intercept, F.lit(0.0)))

    terms = spark.createDataFrame(list(enumerate(spec.features)), "place int, term string")
    linear = weighted(terms, "numbers").selectExpr("place", "term", "weight")
    replace_table(linear.union(spark.createDataFrame(
        [(-1, "intercept", intercept)], linear.schema)).toDF(
            *COEFFICIENT_SCHEMA.names), f"{path}/linear")
    if categories:
        values = spark.read.schema("value string, place int, category int").parquet(places)
        replace_table(weighted(values, "values").select("value", "weight", "category"),
                      f"{path}/values", ["category"])


def score_categories(rows: DataFrame, spec: FeatureSpec, path: str) -> DataFrame:
    """Id and ``fraud_probability`` of each row of :func:`with_categories`, by the stored model."""
    linear = {r.term if r.position >= 0 else None: r.coefficient
              for r in scan_table(rows.sparkSession, f"{path}/linear").collect()}
    texts = [c for c in rows.columns if c.startswith("category_")]
    odds = " + ".join([f"CAST('{linear[None]!r}' AS DOUBLE)",
                       *[f"{linear[c]!r}D * {sql.ident(c)}" for c in spec.features]])
    rows = rows.selectExpr(sql.ident(spec.id_column), f"{odds} AS odds", *texts)
    if texts:
        rows = looked_up(rows, f"{path}/values", "weight", "double")
    odds = " + ".join(["odds", *[f"coalesce(weight_{i}, 0D)" for i in range(len(texts))]])
    return rows.selectExpr(f"{sql.ident(spec.id_column)} AS transaction_id",
                           f"1 / (1 + exp(-({odds}))) AS fraud_probability")


def scan_size(spark: SparkSession, path: str) -> int:
    """Rows of the value table at ``path``, from its files' footers."""
    return spark.read.schema("value string, category int").parquet(path).count()


def list_sql(numbers: range) -> str:
    return f"CAST(array({', '.join(map(str, numbers))}) AS ARRAY<INT>)"


def sparse(size: int, places: str, values: str) -> str:
    """A sparse vector in the form in which Parquet files hold it."""
    return (f"named_struct('type', CAST(0 AS TINYINT), 'size', {size}, 'indices', {places},"
            f" 'values', {values}) AS {VECTOR_COLUMN}")


def read_vectors(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` stored at ``path`` and read back, the structs of :func:`sparse` as vectors."""
    replace_table(rows, path)
    return rows.sparkSession.read.schema(StructType([
        StructField(f.name, VectorUDT() if f.name == VECTOR_COLUMN else f.dataType)
        for f in rows.schema.fields])).parquet(path)
