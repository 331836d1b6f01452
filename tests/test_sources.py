"""Manifest storage, table scans and the storage root."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from riskline.operators.features import FeatureSpec
from riskline.sources.manifest import load_manifest, save_manifest
from riskline.sources import tables
from riskline.sources.tables import replace_table, scan_table, storage_root


def test_manifest_round_trip_keeps_order_and_is_replaced(spark, scratch):
    path = f"{scratch}/manifest"
    first = FeatureSpec("transaction_id", "is_fraud", ("b", "a.b", "c-d", "a"))
    save_manifest(spark, first, path)
    assert load_manifest(spark, path) == first
    second = FeatureSpec("transaction_id", "is_fraud", ("z",))
    save_manifest(spark, second, path)
    assert load_manifest(spark, path) == second


def test_missing_manifest_and_table_name_the_path(spark, scratch):
    with pytest.raises(FileNotFoundError, match="no-manifest"):
        load_manifest(spark, f"{scratch}/no-manifest")
    with pytest.raises(FileNotFoundError, match="no-table"):
        scan_table(spark, f"{scratch}/no-table")


def test_replace_table_overwrites_and_counts(spark, scratch):
    path = f"{scratch}/t"
    assert replace_table(spark.range(10), path, count=True) == 10
    assert replace_table(spark.range(3), path, count=True) == 3
    assert scan_table(spark, path).count() == 3


def test_storage_root_is_fresh_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    first, second = storage_root(spark, "job"), storage_root(spark, "job")
    assert first != second and first.startswith(base.rstrip("/"))


def test_wide_tables_are_written_by_compiled_steps(spark, scratch, monkeypatch):
    setting, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(setting, None)
    write = DataFrameWriter.parquet

    def watched(writer, path):
        seen.append(int(spark.conf.get(setting)))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    replace_table(spark.range(3), f"{scratch}/wide")
    assert seen == [8000]
    assert spark.conf.get(setting, None) == before


def test_replaced_tables_are_stored_with_zstd(spark, scratch):
    replace_table(spark.range(3), f"{scratch}/small")
    assert all(path.endswith(".zstd.parquet") for path in spark.read.parquet(
        f"{scratch}/small").inputFiles())


def test_stored_tables_are_read_in_small_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "PART_BYTES", 100_000)
    replace_table(spark.range(100_000).selectExpr("id", "rand(1) AS x").coalesce(1), f"{scratch}/parts")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting, None)
    with tables.even_parts(spark):
        parts = spark.read.parquet(f"{scratch}/parts").rdd.glom().map(len).collect()
    assert sum(parts) == 100_000 and max(parts) <= 25_000
    assert spark.conf.get(setting, None) == before
