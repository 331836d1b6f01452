"""Column functions and the numeric fill."""

from __future__ import annotations

import datetime
import decimal
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riskline.functions import sql
from riskline.functions.columns import bad_probability, ref
from riskline.operators.fill import fill_numeric, numeric_gap_counts


def test_lenient_double_reads_text_and_gives_null_for_no_number(spark):
    df = spark.createDataFrame([("1.5",), ("n/a",), (None,), ("",), (" 7 ",)], "s string")
    out = [r[0] for r in df.selectExpr(sql.lenient_double("s", StringType())).collect()]
    assert out == [1.5, None, None, None, 7.0]


def test_feature_of_text_and_dates_never_fails(spark):
    df = spark.createDataFrame(
        [("1.5", datetime.date(2020, 1, 1)), ("n/a", None), (None, datetime.date(2021, 1, 1))],
        StructType([StructField("s", StringType()), StructField("d", DateType())]))
    rows = df.selectExpr(sql.numeric_feature("s", StringType()) + " AS s",
                         sql.numeric_feature("d", DateType()) + " AS d").collect()
    assert [r.s for r in rows] == [1.5, 0.0, 0.0]
    assert [r.d for r in rows] == [0.0, 0.0, 0.0]


def test_feature_keeps_nan_and_infinity(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    out = [r[0] for r in df.selectExpr(sql.numeric_feature("x", DoubleType())).collect()]
    assert out[0] == 0.0 and math.isnan(out[1]) and out[2] == float("inf")


def test_fill_replaces_null_and_nan_but_not_infinity(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    assert [r[0] for r in fill_numeric(df).collect()] == [0.0, 0.0, float("inf")]


def test_fill_hits_key_label_and_decimal_but_not_other_types(spark):
    schema = StructType([
        StructField("id", LongType()), StructField("y", IntegerType()),
        StructField("m", DecimalType(5, 2)), StructField("s", StringType()),
        StructField("b", BooleanType()), StructField("d", DateType()),
    ])
    df = spark.createDataFrame([(None, None, None, None, None, None)], schema)
    out = fill_numeric(df)
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in schema.fields]
    row = out.first()
    assert (row.id, row.y, row.m) == (0, 0, decimal.Decimal("0.00"))
    assert (row.s, row.b, row.d) == (None, None, None)


def test_fill_exclude_leaves_columns_alone(spark):
    df = spark.createDataFrame([(None, None)], "id bigint, x double")
    row = fill_numeric(df, exclude=["id"]).first()
    assert row.id is None and row.x == 0.0


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
                min_size=1, max_size=8))
def test_filling_twice_equals_filling_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    once = [r[0] for r in fill_numeric(df).collect()]
    twice = [r[0] for r in fill_numeric(fill_numeric(df)).collect()]
    assert once == twice
    assert all(v is not None and not math.isnan(v) for v in once)


def test_fill_handles_dotted_names(spark):
    df = spark.createDataFrame([(None, None)], "`a.b` double, `a-b` int")
    assert tuple(fill_numeric(df).first()) == (0.0, 0)


def test_bad_probability_rule(spark):
    values = [0.0, 1.0, 0.5, None, -0.1, 1.1, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    flags = [r[0] for r in df.select(bad_probability(F.col("p"))).collect()]
    assert flags == [False, False, False, True, True, True, True]


def test_non_finite_text(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (float("-inf"),)],
                               "x double")
    assert [r[0] for r in df.selectExpr(sql.non_finite_text("x")).collect()] == [
        None, "NaN", "Infinity", "-Infinity"]


def test_gap_counts_per_numeric_column(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (None, float("nan"), None), (3, 2.0, "c")],
        "k int, x double, s string")
    rows = {r.column_name: r for r in numeric_gap_counts(df).collect()}
    assert set(rows) == {"k", "x"}
    assert (rows["k"].null_count, rows["k"].nan_count, rows["k"].filled_count) == (1, 0, 1)
    assert (rows["x"].null_count, rows["x"].nan_count, rows["x"].filled_count) == (1, 1, 2)
    assert rows["x"].row_count == 3


def test_ref_quotes_names(spark):
    df = spark.createDataFrame([(1,)], "`a.b` int")
    assert df.select(ref("a.b")).first()[0] == 1
