"""The enrich join, feature selection, alignment and drift reports."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riskline.operators.enrich import (
    ColumnConflictError, bucketed_side, enrich, shared_columns)
from riskline.operators.features import (
    FeatureSpec,
    align,
    cast_failures,
    drift_rows,
    non_finite_values,
    training_table,
)


def test_left_join_keeps_every_fact_and_multiplies_on_repeated_keys(spark):
    facts = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "k int, f string")
    side = spark.createDataFrame([(1, 10), (1, 11), (None, 12), (9, 13)], "k int, v int")
    rows = sorted(enrich(facts, side, "k").collect(), key=lambda r: (r.f, r.v or 0))
    assert [(r.k, r.f, r.v) for r in rows] == [
        (1, "a", 10), (1, "a", 11), (None, "b", None), (2, "c", None)]


def test_join_output_order_is_key_then_facts_then_side(spark):
    facts = spark.createDataFrame([("a", 1, 2.0)], "f1 string, k int, f2 double")
    side = spark.createDataFrame([(3, 1)], "s1 int, k int")
    assert enrich(facts, side, "k").columns == ["k", "f1", "f2", "s1"]


def test_shared_non_key_column_fails_naming_it(spark):
    facts = spark.createDataFrame([(1, 2)], "k int, v int")
    side = spark.createDataFrame([(1, 3)], "k int, v int")
    assert shared_columns(facts, side, "k") == ["v"]
    with pytest.raises(ColumnConflictError, match="v"):
        enrich(facts, side, "k")


def test_shared_names_compare_exactly(spark):
    facts = spark.createDataFrame([(1, 2)], "k int, v int")
    side = spark.createDataFrame([(1, 3)], "k int, V int")
    assert shared_columns(facts, side, "k") == []


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=0, max_size=12),
       st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=0, max_size=8))
def test_enrich_equals_plain_join(spark, left_keys, right_keys):
    facts = spark.createDataFrame([(k, i) for i, k in enumerate(left_keys)], "k int, i int")
    side = spark.createDataFrame([(k, j) for j, k in enumerate(right_keys)], "k int, j int")
    enriched = [tuple(r) for r in enrich(facts, side, "k").collect()]
    plain = [tuple(r) for r in facts.join(side, "k", "left").collect()]
    assert sorted(enriched, key=repr) == sorted(plain, key=repr)
    if len(set(k for k in right_keys if k is not None)) == len(
            [k for k in right_keys if k is not None]):
        assert len(enriched) == len(left_keys)


def test_null_keys_are_spread_over_partitions(spark):
    facts = spark.range(4000).select(F.lit(None).cast("int").alias("k"),
                                     F.col("id").alias("i"))
    side = spark.createDataFrame([(1, 1)], "k int, j int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = enrich(facts, side, "k")
        sizes = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(sizes) > 1
    assert max(r["count"] for r in sizes) < 4000


def test_feature_selection_takes_numeric_types_only(spark):
    schema = StructType([
        StructField("id", LongType()), StructField("y", IntegerType()),
        StructField("a", IntegerType()), StructField("s", StringType()),
        StructField("b", BooleanType()), StructField("m", DecimalType(5, 2)),
        StructField("d", DateType()),
    ])
    df = spark.createDataFrame([], schema)
    assert FeatureSpec.infer(df, "id", "y").features == ("a", "m")


def test_training_table_requires_label(spark):
    df = spark.createDataFrame([(1, 2.0)], "id bigint, a double")
    with pytest.raises(ValueError, match="label"):
        FeatureSpec.infer(df, "id", "y")


def test_training_table_keeps_id_and_label_types(spark):
    df = spark.createDataFrame([(1, 0, 3, None)], "id bigint, y int, a int, b double")
    spec = FeatureSpec("id", "y", ("a", "b"))
    out = training_table(df, spec)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "bigint", "int", "double", "double"]
    assert tuple(out.first()) == (1, 0, 3.0, 0.0)


def test_alignment_defaults_absent_features_and_drops_others(spark):
    spec = FeatureSpec("id", "y", ("a", "b"))
    scoring = spark.createDataFrame([(1, 2.0, 5.0, "x")], "id bigint, b double, A double, extra string")
    out = align(scoring, spec)
    assert out.columns == ["id", "a", "b"]
    assert tuple(out.first()) == (1, 0.0, 2.0)
    rows = drift_rows(spec, scoring.schema)
    assert rows == [(0, "a", None, True, "A"), (1, "b", "double", False, None)]


def test_alignment_reads_drifted_text_without_error(spark):
    spec = FeatureSpec("id", "y", ("p",))
    scoring = spark.createDataFrame([(1, "1.5"), (2, "n/a"), (3, None)], "id bigint, p string")
    assert [r.p for r in align(scoring, spec).orderBy("id").collect()] == [1.5, 0.0, 0.0]
    counts = cast_failures(scoring, spec).first()
    assert (counts.feature, counts.non_null, counts.unreadable) == ("p", 2, 1)


def test_hyphen_in_drifted_name_is_similar(spark):
    spec = FeatureSpec("id", "y", ("geo_01",))
    scoring = spark.createDataFrame([], "id bigint, `geo-01` int")
    assert drift_rows(spec, scoring.schema) == [(0, "geo_01", None, True, "geo-01")]


def test_dotted_and_hyphenated_features_project(spark):
    df = spark.createDataFrame([(1, 0, 1.0, 2.0)], "id bigint, y int, `a.b` double, `a-b` double")
    spec = FeatureSpec.infer(df, "id", "y")
    assert spec.features == ("a.b", "a-b")
    assert tuple(training_table(df, spec).first()) == (1, 0, 1.0, 2.0)
    assert tuple(align(df, spec).first()) == (1, 1.0, 2.0)


def test_both_splits_share_feature_order(spark):
    train = spark.createDataFrame([(1, 0, 1.0, 2.0, 3.0)], "id bigint, y int, c double, a double, b double")
    scoring = spark.createDataFrame([(1, 3.0, 1.0, 2.0)], "id bigint, b double, c double, a double")
    spec = FeatureSpec.infer(train, "id", "y")
    assert training_table(train, spec).columns[2:] == align(scoring, spec).columns[1:]


def test_non_finite_values_lists_each_cell(spark):
    rows = [(1, 0, float("nan"), 1.0), (2, 0, float("inf"), float("-inf")), (3, 0, 1.0, 2.0),
            (2, 0, float("inf"), float("-inf")), (4, 0, 1e308, 1e308)]
    df = spark.createDataFrame(rows, "id bigint, y int, a double, b double")
    spec = FeatureSpec("id", "y", ("a", "b"))
    out = sorted(tuple(r) for r in non_finite_values(df, spec).collect())
    assert out == [(1, "a", "NaN"), (2, "a", "Infinity"), (2, "a", "Infinity"),
                   (2, "b", "-Infinity"), (2, "b", "-Infinity")]


def test_a_bucketed_side_is_not_shuffled(spark, capsys):
    facts = spark.range(3000).selectExpr("IF(id % 7 = 0, NULL, id) AS transaction_id", "id AS amount")
    side = spark.createDataFrame([(1, 2.0), (1, 3.0), (5, 4.0), (None, 1.0), (9999, 1.0)],
                                 "transaction_id bigint, device double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with bucketed_side(side, buckets=16) as stored:
            joined = enrich(facts, stored)
            joined.explain()
            plan = capsys.readouterr().out
            assert sorted(map(repr, joined.collect())) == sorted(map(repr, enrich(facts, side).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
