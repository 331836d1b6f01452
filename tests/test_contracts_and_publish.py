"""Output contract, checked publish and merging by id."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskline.operators.contracts import (
    ContractError,
    audit,
    audit_frame,
    enforce,
    missing_columns,
    violations,
)
from riskline.operators.publish import (
    BUCKET_COLUMN,
    publish,
    publish_bucketed,
    read_published,
    upsert,
)

SCHEMA = "transaction_id bigint, fraud_probability double"


def test_probability_rule_counts_null_nan_and_out_of_range(spark):
    values = [0.0, 1.0, 0.5, None, -0.1, 1.1, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], SCHEMA)
    result = audit(df)
    assert (result.row_count, result.null_ids, result.bad_probabilities) == (7, 0, 4)
    assert not result.passed
    assert violations(df).count() == 4


def test_row_breaking_both_rules_appears_twice(spark):
    df = spark.createDataFrame([(None, 2.0), (None, 0.5), (1, 0.5)], SCHEMA)
    rules = sorted(r.rule for r in violations(df).collect())
    assert rules == ["bad_probability", "null_id", "null_id"]


def test_empty_input_and_repeated_ids_pass(spark):
    assert enforce(spark.createDataFrame([], SCHEMA)).passed
    assert enforce(spark.createDataFrame([(1, 0.5), (1, 0.5)], SCHEMA)).passed


def test_missing_columns_fail_before_any_row_is_read(spark):
    # A plan that fails if it is ever executed.
    df = spark.range(1).select(F.raise_error(F.lit("rows were read")).alias("transaction_id"))
    assert missing_columns(df) == ["fraud_probability"]
    with pytest.raises(ContractError, match=r"\['fraud_probability'\]"):
        enforce(df)
    row = audit_frame(spark.createDataFrame([(1, 0.5)], "transaction_id bigint, Fraud_Probability double")).first()
    assert row.missing_columns == ["fraud_probability"] and not row.passed


def test_null_id_is_reported_before_bad_probability(spark):
    df = spark.createDataFrame([(None, 0.5), (2, 7.0)], SCHEMA)
    with pytest.raises(ContractError) as error:
        enforce(df)
    assert error.value.rule == "null_id" and error.value.count == 1


def test_rejected_publish_keeps_the_previous_table(spark, scratch):
    target = f"{scratch}/published"
    good = spark.createDataFrame([(1, 0.2), (2, 0.9)], SCHEMA)
    assert publish(good, target) == 2
    bad = spark.createDataFrame([(None, 0.2), (3, 0.4)], SCHEMA)
    with pytest.raises(ContractError, match="1"):
        publish(bad, target)
    assert sorted(tuple(r) for r in read_published(spark, target).collect()) == [(1, 0.2), (2, 0.9)]


def test_publish_drops_extra_columns_and_casts_probability(spark, scratch):
    df = spark.createDataFrame([(1, 0.25, "x")], "transaction_id bigint, fraud_probability float, note string")
    publish(df, f"{scratch}/p")
    out = read_published(spark, f"{scratch}/p")
    assert out.columns == ["transaction_id", "fraud_probability"]
    assert out.schema["fraud_probability"].dataType.simpleString() == "double"


def brute_force_merge(current, fresh):
    fresh_ids = {i for i, _ in fresh}
    return sorted([r for r in current if r[0] not in fresh_ids] + list(fresh))


def test_upsert_replaces_scores_of_fresh_ids_only(spark, scratch):
    current = [(i, 0.25) for i in range(40)] + [(5, 0.25)]
    fresh = [(i, 0.75) for i in range(30, 60)] + [(31, 0.75)]
    target = f"{scratch}/table"
    publish_bucketed(spark.createDataFrame(current, SCHEMA), target, buckets=8)
    before = {d: os.path.getmtime(os.path.join(target, d)) for d in os.listdir(target)
              if d.startswith(BUCKET_COLUMN)}
    upsert(spark, spark.createDataFrame(fresh, SCHEMA), target, f"{scratch}/staging", buckets=8)
    merged = sorted(tuple(r) for r in read_published(spark, target).collect())
    assert merged == brute_force_merge(current, fresh)
    upsert(spark, spark.createDataFrame(fresh, SCHEMA), target, f"{scratch}/staging", buckets=8)
    assert sorted(tuple(r) for r in read_published(spark, target).collect()) == merged
    touched = set(pd.DataFrame(fresh, columns=["i", "p"]).i.map(
        lambda i: spark.range(1).select(F.pmod(F.xxhash64(F.lit(i).cast("bigint")), F.lit(8))).first()[0]))
    for d, mtime in before.items():
        if int(d.split("=")[1]) not in touched:
            assert os.path.getmtime(os.path.join(target, d)) == mtime


def test_upsert_checks_fresh_rows_first(spark, scratch):
    target = f"{scratch}/table"
    publish_bucketed(spark.createDataFrame([(1, 0.1)], SCHEMA), target, buckets=4)
    with pytest.raises(ContractError):
        upsert(spark, spark.createDataFrame([(None, 0.5)], SCHEMA), target, f"{scratch}/s", buckets=4)
    assert [tuple(r) for r in read_published(spark, target).collect()] == [(1, 0.1)]


def test_upsert_leaves_other_id_ranges_and_empty_merges_alone(spark, scratch):
    target = f"{scratch}/published"
    old = spark.createDataFrame([(i, 0.25) for i in range(100)], SCHEMA)
    publish_bucketed(old, target, range_width=10)
    before = set(spark.read.parquet(target).inputFiles())
    upsert(spark, old.limit(0), target, f"{scratch}/s", range_width=10)
    assert set(spark.read.parquet(target).inputFiles()) == before
    upsert(spark, spark.createDataFrame([(95, 0.5), (120, 0.5)], SCHEMA), target, f"{scratch}/s",
           range_width=10)
    after = set(spark.read.parquet(target).inputFiles())
    assert len(before - after) == 1 and len(after - before) == 2
    assert read_published(spark, target).count() == 101


def test_failed_write_keeps_the_previous_table(spark, scratch):
    target = f"{scratch}/published"
    publish(spark.createDataFrame([(1, 0.2)], SCHEMA), target)
    source = f"{scratch}/source"
    spark.range(4000).selectExpr("id AS transaction_id", "0.5D AS fraud_probability").repartition(
        8).write.parquet(source)

    # Made up for the test: the last rows fail while the others are written.
    failing = spark.read.parquet(source).selectExpr(
        "IF(transaction_id = 3999, raise_error('lost'), transaction_id) AS transaction_id",
        "fraud_probability")
    with pytest.raises(Exception, match="lost"):
        publish(failing, target)
    assert [tuple(r) for r in read_published(spark, target).collect()] == [(1, 0.2)]


def test_empty_publish_replaces_the_table_and_can_be_replaced(spark, scratch):
    target = f"{scratch}/published"
    some = spark.createDataFrame([(1, 0.2)], SCHEMA)
    for rows, count in ((some, 1), (some.limit(0), 0), (some, 1), (some, 1)):
        assert publish(rows, target) == count
        out = read_published(spark, target)
        assert out.count() == count and out.columns == ["transaction_id", "fraud_probability"]


def test_publish_reads_its_input_once_and_keeps_one_table_readable(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    schema = "transaction_id bigint, fraud_probability double"
    for score in (0.1, 0.2, 0.3):
        rows = spark.range(100).selectExpr("id AS transaction_id", f"{score}D AS fraud_probability")
        assert publish(rows.mapInArrow(counted, schema), f"{scratch}/scores") == 100
        before = read_published(spark, f"{scratch}/scores")
        with pytest.raises(ContractError):
            publish(rows.selectExpr("transaction_id", "-1D AS fraud_probability"), f"{scratch}/scores")
        assert {r[0] for r in before.select("fraud_probability").collect()} == {score}
        assert read_published(spark, f"{scratch}/scores").count() == 100
    assert reads.value == 300


def test_merge_into_a_table_published_without_rows(spark, scratch):
    none = spark.createDataFrame([], "transaction_id bigint, fraud_probability double")
    publish_bucketed(none, f"{scratch}/scores")
    assert read_published(spark, f"{scratch}/scores").collect() == []
    fresh = spark.createDataFrame([(1, 0.5), (1, 0.5), (2, 1.0)], none.schema)
    for _ in range(2):
        upsert(spark, fresh, f"{scratch}/scores", f"{scratch}/staging")
        assert sorted(map(tuple, read_published(spark, f"{scratch}/scores").collect())) == [
            (1, 0.5), (1, 0.5), (2, 1.0)]
