"""Checked publishing and merging of the scored transactions table.

``publish`` reads its input once. Rows are written aside, into the one of two
folders that is not in use, and the contract's rules are counted on the way. Only if
all hold is the new folder promoted, by one more line in a small log; that is a
single file, which is there or not. So the old table or the new one can be
read at every moment, also after a rejected or failed publish, and a reader of the old rows
is undisturbed until the publish after the next. One publisher at a time may write to a table, and
:func:`read_published` reads it.

``upsert`` merges fresh scores by id without rewriting the whole table.
The published table is stored partitioned by an id bucket; a merge rewrites
only the buckets that receive new ids, through dynamic partition overwrite.
The merged buckets are first written to a staging folder of the run, so the
table is never read and overwritten by the same job.

Buckets are a hash of the id by default. Hashing spreads any id set evenly,
so a merge of many more ids than buckets touches every bucket; when ids
grow with time and merges mostly re-score recent transactions, range
buckets (``range_width`` ids each) keep a merge to the latest buckets.
Partitioned writes use the ``rebalance`` hint: a few files per bucket, and
adaptive execution splits a bucket that holds a large share of the rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskline.functions.columns import ref
from riskline.operators.contracts import (
    ID_COLUMN,
    PROBABILITY_COLUMN,
    AuditResult,
    accepted,
    enforce,
    enforce_columns,
    output_projection,
    rule_counts,
)
from riskline.sources.tables import replace_table, scan_table

#: A published table's two folders of rows, and the log of which was promoted when.
FOLDERS = ("rows-a", "rows-b")
PROMOTIONS = "promotions"
PROMOTION = "number bigint, folder string"
BUCKET_COLUMN = "id_bucket"
DEFAULT_BUCKETS = 64


def publish(df: DataFrame, path: str, id_column: str = ID_COLUMN,
            probability_column: str = PROBABILITY_COLUMN) -> int:
    """Write ``df`` aside, check it against the output contract, then make it the table at ``path``.

    Extra columns are dropped and the probability is cast to double. Raises
    ``ContractError`` for the first broken rule, leaving the table as it was. Returns the
    number of rows published, which may be none.
    """
    enforce_columns(df, id_column, probability_column)
    spark, root = df.sparkSession, path.rstrip("/")
    number, folder = _promoted(spark, root) or (0, None)
    aside = FOLDERS[folder == FOLDERS[0]]
    counts = Observation()
    (output_projection(df, id_column, probability_column)
     .observe(counts, *rule_counts(id_column, probability_column))
     .write.mode("overwrite").parquet(f"{root}/{aside}"))
    found = accepted(AuditResult(missing_columns=(), **counts.get), id_column, probability_column)
    spark.createDataFrame([(number + 1, aside)], PROMOTION).coalesce(1).write.mode("append").parquet(
        f"{root}/{PROMOTIONS}")
    return found.row_count


def _promoted(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the latest promotion; none for tables stored by id bucket."""
    try:
        log = scan_table(spark, f"{root}/{PROMOTIONS}")
    except FileNotFoundError:
        return None
    return tuple(log.orderBy(F.desc("number")).first())


def id_bucket(column, buckets: int = DEFAULT_BUCKETS, range_width: int | None = None):
    """Bucket of an id; equal ids always share a bucket.

    A hash of the integer value modulo ``buckets``, or with ``range_width``
    the id divided by that width (consecutive ids share a bucket).
    """
    value = column.cast("bigint")
    if range_width:
        return F.floor(value / F.lit(range_width)).cast("bigint")
    return F.pmod(F.xxhash64(value), F.lit(buckets)).cast("bigint")


def publish_bucketed(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS,
                     id_column: str = ID_COLUMN,
                     probability_column: str = PROBABILITY_COLUMN,
                     range_width: int | None = None) -> int:
    """Checked publish of a table laid out for merging: partitioned by id bucket."""
    enforce_columns(df, id_column, probability_column)
    out = output_projection(df, id_column, probability_column)
    checked = enforce(out, id_column, probability_column)
    laid_out = out.withColumn(
        BUCKET_COLUMN, id_bucket(ref(id_column), buckets, range_width)
    ).hint("rebalance", BUCKET_COLUMN)
    replace_table(laid_out, path, partition_by=[BUCKET_COLUMN])
    return checked.row_count


def read_published(spark: SparkSession, path: str, id_column: str = ID_COLUMN,
                   probability_column: str = PROBABILITY_COLUMN) -> DataFrame:
    """The published rows, without any layout column."""
    promoted = _promoted(spark, path.rstrip("/"))
    rows = scan_table(spark, f"{path.rstrip('/')}/{promoted[1]}") if promoted else _bucketed(
        spark, path, f"`{id_column}` bigint, `{probability_column}` double")
    return rows.select(ref(id_column), ref(probability_column))


def _bucketed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table stored by id bucket; one published without rows has no files and is empty."""
    try:
        return scan_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return spark.createDataFrame([], schema)
        raise


def upsert(spark: SparkSession, fresh: DataFrame, path: str, staging_root: str,
           buckets: int = DEFAULT_BUCKETS, id_column: str = ID_COLUMN,
           probability_column: str = PROBABILITY_COLUMN,
           range_width: int | None = None) -> None:
    """Merge ``fresh`` scores into the bucketed table at ``path`` by id.

    After the merge the table holds every old row whose id is absent from
    ``fresh`` plus every fresh row; repeated rows stay repeated. The fresh
    rows are checked against the contract first. Only buckets receiving
    fresh ids are rewritten, and rerunning the same merge gives the same
    table. Without fresh rows the table stays as it is.
    """
    enforce_columns(fresh, id_column, probability_column)
    new_rows = output_projection(fresh, id_column, probability_column)
    if not enforce(new_rows, id_column, probability_column).row_count:
        return
    new_rows = new_rows.withColumn(
        BUCKET_COLUMN, id_bucket(ref(id_column), buckets, range_width))

    current = _bucketed(spark, path, new_rows.schema)
    new_ids = new_rows.select(ref(id_column).cast("bigint").alias("__merge_id")).distinct()
    touched = new_rows.select(BUCKET_COLUMN).distinct()
    # Old rows of touched buckets whose id gets no fresh score.
    kept = (
        current.join(touched, on=BUCKET_COLUMN, how="left_semi")
        .join(new_ids, ref(id_column).cast("bigint") == F.col("__merge_id"), "left_anti")
    )
    merged = kept.select(*new_rows.columns).unionByName(new_rows)
    staging = f"{staging_root.rstrip('/')}/merge-{uuid.uuid4().hex}"
    merged.hint("rebalance", BUCKET_COLUMN).write.mode("overwrite").partitionBy(
        BUCKET_COLUMN).parquet(staging)
    (
        spark.read.parquet(staging)
        .select(*new_rows.columns)
        .hint("rebalance", BUCKET_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COLUMN)
        .parquet(path)
    )
