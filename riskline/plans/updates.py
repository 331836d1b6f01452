"""Keep the stored layers up to date as raw rows are delivered, without a full rebuild.

Layers kept this way are stored by ranges of transaction ids. A delivery of new or
corrected transactions, or of identity rows for transactions that came
earlier, is added to the raw tables. Only the ranges that it touches are then joined,
filled and turned into features again; the files of all others stay as they are. Ids
rise with time, so most deliveries touch the latest ranges only.

The layers then equal those of a full run over all deliveries together. Rows
without an id never match, so those of each delivery have a range of their own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskline.functions import sql
from riskline.operators.features import FeatureSpec, align, training_table
from riskline.plans.layers import (
    LAYERS, RAW_TABLES, SPLITS, Layout, Options, cleaned_split, write_progress)
from riskline.sources.manifest import save_manifest
from riskline.sources.tables import replace_table, scan_table, wide_rows

#: Folders that the stored tables are split into.
RANGE_COLUMN = "stored_id_range"
DELIVERY_COLUMN = "stored_delivery"


def add_delivery(spark: SparkSession, arrivals: Mapping[str, DataFrame], layout: Layout,
                 delivery: str, width: int = 1_000_000,
                 options: Options = Options()) -> list[str]:
    """Add raw rows to the layers at ``layout`` and return the id ranges that were rebuilt.

    ``arrivals`` holds any of the four raw tables, and all of them the first
    time; later ones must have the same columns. ``delivery`` names this
    delivery: after a failure, the same call again finishes the work and adds no
    row twice. ``width`` is the number of ids in a range and stays the same for
    all deliveries; choose it so that a range of transactions is a few files.

    Afterwards :func:`riskline.plans.layers.resume` fits, scores and publishes.
    """
    for name, df in arrivals.items():
        _check_columns(spark, name, df, layout)
    write_progress(spark, layout, [])
    touched: dict[str, set[str]] = {name: set() for name in RAW_TABLES}
    for name, df in arrivals.items():
        touched[name] = _add_rows(df, layout.bronze(name), delivery, width, options.key)
    rebuilt = {split: sorted(touched[facts] | touched[side])
               for split, (facts, side) in SPLITS.items()}
    for split, (facts, side) in SPLITS.items():
        if rebuilt[split]:
            rows = cleaned_split(
                _ranges(_raw(spark, layout, facts).drop(DELIVERY_COLUMN), rebuilt[split]),
                _ranges(_raw(spark, layout, side), rebuilt[split]).drop(
                    DELIVERY_COLUMN, RANGE_COLUMN), options)
            _replace_ranges(rows, layout.silver(split))
    spec = FeatureSpec.infer(scan_table(spark, layout.silver("train")), options.key,
                             options.label, options.not_features)
    for split, build in (("train", training_table), ("score", align)):
        if rebuilt[split]:
            rows = _ranges(scan_table(spark, layout.silver(split)), rebuilt[split])
            # Each stored file holds one range, so rows need not move between tasks.
            _write_ranges(build(rows, spec, keep=[RANGE_COLUMN]), layout.gold(split))
    save_manifest(spark, spec, layout.manifest)
    write_progress(spark, layout, list(LAYERS[:LAYERS.index("features") + 1]))
    return sorted({part for parts in rebuilt.values() for part in parts})


def _columns_path(layout: Layout, name: str) -> str:
    return layout.bronze(f"{name}_columns")


def _check_columns(spark: SparkSession, name: str, df: DataFrame, layout: Layout) -> None:
    """Compare with the first delivery, whose columns are kept in an empty table."""
    try:
        known = scan_table(spark, _columns_path(layout, name)).schema
    except FileNotFoundError:
        replace_table(df.limit(0), _columns_path(layout, name))
        return
    old, new = [{(f.name, f.dataType.simpleString()) for f in schema.fields}
                for schema in (known, df.schema)]
    if old != new:
        changed = ", ".join(sorted({column for column, _ in old ^ new}))
        raise ValueError(f"Delivered rows of {name} differ from the stored ones in: {changed}.")


def _add_rows(df: DataFrame, path: str, delivery: str, width: int, key: str) -> set[str]:
    """Store the rows by delivery and id range; returns the ranges that got rows."""
    part = (f"coalesce(concat('ids-', CAST({sql.ident(key)} DIV {width} AS STRING)), "
            f"{sql.literal('no-id-' + delivery)})")
    placed = df.selectExpr("*", f"{sql.literal(delivery)} AS {DELIVERY_COLUMN}",
                           f"{part} AS {RANGE_COLUMN}")
    _replace_ranges(placed, path, DELIVERY_COLUMN)
    # Folder names, of which the session lists as many for every read of the table.
    return {row[0] for row in _stored(df.sparkSession, path, df.schema).where(
        F.col(DELIVERY_COLUMN) == delivery).select(RANGE_COLUMN).distinct().collect()}


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    placed = StructType([*schema.fields]).add(DELIVERY_COLUMN, StringType()).add(
        RANGE_COLUMN, StringType())
    return spark.read.schema(placed).parquet(path)


def _raw(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    return _stored(spark, layout.bronze(name),
                   scan_table(spark, _columns_path(layout, name)).schema)


def _ranges(df: DataFrame, names: list[str]) -> DataFrame:
    """Rows of these ranges; the scan opens no other folder."""
    return df.where(F.col(RANGE_COLUMN).isin(names))


def _replace_ranges(df: DataFrame, path: str, *above: str) -> None:
    """Write each range that ``df`` has rows of in place of the stored one."""
    _write_ranges(df.hint("rebalance", *above, RANGE_COLUMN), path, *above)


def _write_ranges(df: DataFrame, path: str, *above: str) -> None:
    """As :func:`_replace_ranges`, for rows that lie together by range already."""
    with wide_rows(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "zstd").partitionBy(*above, RANGE_COLUMN).parquet(path))
