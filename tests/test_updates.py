"""Layers kept up to date by deliveries, against a full rebuild; all rows are made up."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import DataFrameWriter

from riskline.operators.features import FeatureSpec, align, training_table
from riskline.plans.layers import Layout, cleaned_split, completed_layers, resume
from riskline.plans.updates import RANGE_COLUMN, add_delivery
from riskline.sources.manifest import load_manifest
from riskline.sources.tables import scan_table

TXN = "transaction_id bigint, amount double, shop string"
IDENT = "transaction_id bigint, age double"


def tables(spark, train, ident, score=(), ident_score=()):
    return {
        "txn_train": spark.createDataFrame(
            [(*row, (row[0] or 0) % 2) for row in train], f"{TXN}, is_fraud int"),
        "ident_train": spark.createDataFrame(list(ident), IDENT),
        "txn_score": spark.createDataFrame(list(score), TXN),
        "ident_score": spark.createDataFrame(list(ident_score), IDENT),
    }


FIRST = dict(train=[(1, 5.0, "a"), (2, None, "b"), (11, 1.0, "a"), (25, 2.0, None), (None, 3.0, "x")],
             ident=[(2, 30.0), (99, 1.0)], score=[(31, 4.0, "a"), (45, 1.0, "b")])
#: A new row, a corrected one, one without an id, and identity rows for old transactions.
SECOND = dict(train=[(26, 7.0, "new"), (11, 1.5, "a"), (None, 8.0, "y")],
              ident=[(12, 4.0), (11, 40.0), (11, 41.0), (None, 2.0)], ident_score=[(31, 9.0)])


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.drop(RANGE_COLUMN).collect())))


def files(folder):
    return {path: os.stat(path).st_mtime_ns
            for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def assert_equals_full_rebuild(spark, layout, *deliveries):
    whole = {name: df for name, df in deliveries[0].items()}
    for later in deliveries[1:]:
        whole = {name: df.union(later[name]) for name, df in whole.items()}
    train = cleaned_split(whole["txn_train"], whole["ident_train"])
    scoring = cleaned_split(whole["txn_score"], whole["ident_score"])
    spec = FeatureSpec.infer(train)
    assert load_manifest(spark, layout.manifest) == spec
    assert rows(scan_table(spark, layout.silver("train"))) == rows(train)
    assert rows(scan_table(spark, layout.silver("score"))) == rows(scoring)
    assert rows(scan_table(spark, layout.gold("train"))) == rows(training_table(train, spec))
    assert rows(scan_table(spark, layout.gold("score"))) == rows(align(scoring, spec))


def test_deliveries_give_the_layers_of_a_full_run_and_leave_other_files(spark, scratch):
    layout = Layout(scratch)
    first, second = tables(spark, **FIRST), tables(spark, **SECOND)
    add_delivery(spark, first, layout, "1", width=10)
    assert_equals_full_rebuild(spark, layout, first)
    before = {**files(layout.silver("train")), **files(layout.gold("train")),
              **files(layout.silver("score"))}

    assert add_delivery(spark, second, layout, "2", width=10) == [
        "ids-1", "ids-2", "ids-3", "no-id-2"]
    assert_equals_full_rebuild(spark, layout, first, second)
    after = {**files(layout.silver("train")), **files(layout.gold("train")),
             **files(layout.silver("score"))}
    for path in before:
        untouched = any(part in path for part in ("=ids-0", "=ids-4", "=no-id-1"))
        assert (after.get(path) == before[path]) == untouched, path

    # The same delivery once more, as after a failure, adds nothing.
    add_delivery(spark, second, layout, "2", width=10)
    assert_equals_full_rebuild(spark, layout, first, second)
    assert completed_layers(spark, layout) == ["ingest", "clean", "features"]
    assert resume(spark, None, layout).count() == 2


def test_deliveries_may_hold_one_table_only_or_no_rows(spark, scratch):
    layout = Layout(scratch)
    first = tables(spark, train=FIRST["train"], ident=[])
    add_delivery(spark, first, layout, "1", width=10)
    later = tables(spark, train=[], ident=[(25, 3.0)])
    assert add_delivery(spark, {"ident_train": later["ident_train"]}, layout, "2", 10) == ["ids-2"]
    assert add_delivery(spark, {"txn_train": later["txn_train"]}, layout, "3", 10) == []
    rebuilt = cleaned_split(first["txn_train"], later["ident_train"])
    assert rows(scan_table(spark, layout.silver("train"))) == rows(rebuilt)


def test_other_columns_are_refused_before_anything_is_stored(spark, scratch):
    layout = Layout(scratch)
    first = tables(spark, **FIRST)
    add_delivery(spark, first, layout, "1", width=10)
    changed = first["txn_train"].withColumnRenamed("shop", "store")
    with pytest.raises(ValueError, match="txn_train differ from the stored ones in: shop, store"):
        add_delivery(spark, {"txn_train": changed}, layout, "2", width=10)
    assert_equals_full_rebuild(spark, layout, first)


def test_features_are_written_where_their_cleaned_rows_lie(spark, scratch, monkeypatch):
    layout, moved = Layout(scratch), {}
    write = DataFrameWriter.parquet

    def watched(writer, path):
        moved[path] = "RebalancePartitions" in writer._df._jdf.queryExecution().toString()
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    first = tables(spark, **FIRST)
    add_delivery(spark, first, layout, "1", width=10)
    assert moved[layout.silver("train")] and not moved[layout.gold("train")]
    assert_equals_full_rebuild(spark, layout, first)
