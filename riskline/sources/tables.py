"""Parquet tables: scan, replace, and the per-run storage root.

Layer tables are flat Parquet directories that a rerun replaces whole. A
write can report its row count from the written files' footers, so
counting costs no extra pass over the data.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: Bytes of code beyond which the JVM only interprets a method.
COMPILED_METHOD = 8000


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Steps over many columns that run within the block are compiled by the JVM.

    Spark generates one method for several steps over a row. With some eighty columns
    it is too large for the JVM to compile, and interpreting it takes several
    times as long. Such steps run one by one here. The session's own setting returns afterwards.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(min(int(before or COMPILED_METHOD), COMPILED_METHOD)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


#: Stored bytes that one task reads of a large table: with some eighty columns, a few hundred thousand rows.
PART_BYTES = 16 * 2 ** 20


@contextmanager
def even_parts(spark: SparkSession) -> Iterator[None]:
    """Steps over stored rows that run within the block are dealt to tasks in small parts.

    Layers compress well, so Spark's parts of 128 MB hold millions of wide rows: too few
    tasks to keep a cluster evenly busy, each with gigabytes to hold in a fit.
    Settings of the session's own stay as they are.
    """
    settings = {
        "spark.sql.files.maxPartitionBytes": f"{PART_BYTES}b",
    }
    added = [name for name in settings if spark.conf.get(name, None) is None]
    for name in added:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def table_path(folder: str, name: str) -> str:
    """Path of the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _missing_path(error: AnalysisException) -> bool:
    condition = error.getCondition() or ""
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(error)


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; a missing path raises ``FileNotFoundError`` naming it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if _missing_path(error):
            raise FileNotFoundError(f"Missing table: {path}") from error
        raise


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return scan_table(spark, table_path(folder, name))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  count: bool = False) -> int | None:
    """Write ``df`` over any table at ``path``, compressed with zstd, in blocks of ``PART_BYTES``.

    With ``count``, return the rows written.

    The count is read back from the written files' footers, which costs no
    pass over the data, only a listing and a small job.
    """
    writer = df.write.mode("overwrite").options(
        **{"compression": "zstd", "parquet.block.size": PART_BYTES})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with wide_rows(df.sparkSession), even_parts(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path).count() if count else None


def storage_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's stored tables, under the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, the shared location the
    cluster names for lineage cuts, or from the context's checkpoint folder.
    On a local master with neither, as in tests, a new temporary folder serves
    this run. On any other master the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a shared folder; stored layers go under it.")
        base = tempfile.mkdtemp(prefix="riskline-")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that moves rows between tasks and gathers none on the driver.

    Spark broadcasts a side whose files are small. Files of repeated or sorted
    values are, with many millions of rows in them, which the driver cannot hold.
    """
    return df.hint("merge")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder under :func:`storage_root` and read back.

    This cuts lineage: a lost executor costs a reread and not a recomputation,
    and a step that several later steps read from runs once.
    """
    path = storage_root(df.sparkSession, purpose)
    with wide_rows(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
