"""Field counts of raw lines, and CSV ingest with inferred and declared schemas."""

from __future__ import annotations

import csv
import decimal
import io
import os

import pytest
from pyspark.sql import functions as F

from riskline.operators.rawlines import field_count, ragged_line_counts
from riskline.sources.csv import (
    FEED_SCORE_SCHEMA,
    ingest,
    ingest_all,
    inferred_columns,
    scan_csv,
    scan_declared,
)

# Made-up lines with quoted commas, doubled quotes and empty fields.
LINES = [
    "a,b,c",
    'a,"b,c",d',
    '"say ""hi"", then",x',
    ",,",
    "",
    '"",""',
    'x,"a ""quoted"" word, and more",y,z',
]


def python_fields(line: str) -> int:
    return len(next(csv.reader(io.StringIO(line)))) if line else 1


def test_field_count_matches_python_csv(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    got = [r[0] for r in df.select(field_count(F.col("line"))).collect()]
    assert got == [python_fields(line) for line in LINES]


def test_ragged_counts_match_brute_force(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/feed_lines.parquet")
    got = {r.file_name: (r.data_lines, r.short_lines, r.long_lines)
           for r in ragged_line_counts(lines).collect()}
    files = {}
    for r in lines.collect():
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    want = {}
    for name, by_number in files.items():
        header = python_fields(by_number[0])
        data = [line for n, line in by_number.items() if n > 0 and line != ""]
        want[name] = (len(data), sum(python_fields(x) < header for x in data),
                      sum(python_fields(x) > header for x in data))
    assert got == want


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_inference_rules(spark, scratch):
    path = f"{scratch}/in/types.csv"
    write(path, "small,big,huge,flag,empty,frac,truth\n"
                "007,3000000000,123456789012345678901234,T,,1.5,true\n"
                "8,1,1,F,,2,FALSE\n")
    schema = scan_csv(spark, path).schema
    assert [f.dataType.simpleString() for f in schema.fields] == [
        "int", "bigint", "decimal(24,0)", "string", "string", "double", "boolean"]
    assert scan_csv(spark, path).first().small == 7


def test_short_rows_are_padded_and_long_rows_cut(spark, scratch):
    path = f"{scratch}/in/ragged.csv"
    write(path, "k,v,w\n1,2\n2,3,4,5\n")
    rows = sorted(tuple(r) for r in scan_csv(spark, path).collect())
    assert rows == [(1, 2, None), (2, 3, 4)]


def test_header_names_are_kept_exactly(spark, scratch):
    path = f"{scratch}/in/spaced.csv"
    write(path, " transaction_id,amount\n1,2.5\n")
    assert scan_csv(spark, path).columns == [" transaction_id", "amount"]


def test_ingest_replaces_on_rerun_and_counts_rows(spark, scratch):
    path = f"{scratch}/in/rows.csv"
    write(path, "k,v\n1,a\n\n1,a\n2,b\n")
    first = ingest(spark, "rows.csv", path, f"{scratch}/out/rows")
    second = ingest(spark, "rows.csv", path, f"{scratch}/out/rows")
    assert (first.row_count, first.column_count) == (3, 2)
    assert second.row_count == 3
    assert spark.read.parquet(f"{scratch}/out/rows").count() == 3


def test_first_missing_file_is_named(spark, scratch):
    present = f"{scratch}/in/present.csv"
    write(present, "k\n1\n")
    files = {"present.csv": present, "gone.csv": f"{scratch}/in/gone.csv",
             "later.csv": present}
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        ingest_all(spark, files, f"{scratch}/out")


def test_inferred_columns_report(spark, scratch):
    path = f"{scratch}/in/a.csv"
    write(path, "x,y\n1,n/a\n")
    rows = [tuple(r) for r in inferred_columns(spark, {"a.csv": path}).collect()]
    assert rows == [("a.csv", 0, "x", "int"), ("a.csv", 1, "y", "string")]


def test_declared_schema_keeps_row_when_a_field_is_no_value(spark, scratch):
    path = f"{scratch}/in/feed_score.csv"
    header = ",".join(f.name for f in FEED_SCORE_SCHEMA.fields)
    write(path, header + "\n"
          '5,100,9.5,W,42,visa,n/a,mail.test,T,007,3000000000,123456789012345678901234,,'
          '"memo, with ""quotes"""\n'
          "6,101\n"
          "7,102,1.0,W,1,visa,12,m,F,1,2,3,,memo,extra,fields\n")
    df = scan_declared(spark, {"feed_score.csv": path}, FEED_SCORE_SCHEMA)
    rows = {r.transaction_id: r for r in df.collect()}
    assert len(rows) == 3
    first = rows[5]
    assert first.addr1 is None and first.card1 == 42 and first.store_code == 7
    assert first.acct_ref == 3000000000
    assert first.trace_no == decimal.Decimal("123456789012345678901234")
    assert first.memo == 'memo, with "quotes"' and first.legacy_flag is None
    assert rows[6].transaction_amt is None and rows[6].transaction_dt == 101
    assert rows[7].memo == "memo" and first.file_name == "feed_score.csv"


def test_inferred_read_keeps_quoted_text_codes_and_partial_dates(spark, scratch):
    # Made-up lines: a doubled quote before a comma, dates, a month, a time of day, codes.
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('a,b,c,d,e,f,g,h\n'
                   '1,"a ""b"", c",2024-01-02,2024-01-02 03:04:05,2024-01,08:30,12d,NaN\n'
                   '2,x,,2024-01-02 03:04:05,2024-02,09:30,7,1.5\n')
    df = scan_csv(spark, f"{scratch}/a.csv")
    assert [t for _, t in df.dtypes] == [
        "int", "string", "date", "timestamp", "string", "string", "string", "double"]
    row = df.orderBy("a").first()
    assert (row.b, row.e, row.f, row.g) == ('a "b", c', "2024-01", "08:30", "12d")
    assert df.selectExpr("CAST(c AS STRING)", "CAST(d AS STRING)").first() == (
        "2024-01-02", "2024-01-02 03:04:05")


def test_each_column_has_the_one_type_that_holds_all_its_values(spark, scratch):
    # Made-up values; text that only looks like a number stays text.
    columns = {
        "int": ["007", "+5", "-2147483648"], "bigint": ["1", "2147483648"],
        "decimal(20,0)": ["1", "-00012345678901234567890"], "double": ["1", "1e3", "-Infinity"],
        "double ": ["9" * 39, "", "1"], "date": ["2026-01-31", "", "2024-02-29"],
        "timestamp": ["2026-01-31 08:30:00", "2026-01-31T08:30"], "boolean": ["TRUE", "false"],
        "string": [" 12", "7"], "string ": ["0x1p3", "1"], "string  ": ["12d", "1"], "string   ": ["T", "F"],
        "string    ": ["", ""], "string     ": ["2026-02-30"], "string      ": ["2026-01-31", "2026-01-31 08:30:00"],
        "string       ": ["1", "true"],
    }
    lines = [",".join((values + [""] * 3)[i] for values in columns.values()) for i in range(3)]
    write(f"{scratch}/types.csv", "\n".join([",".join(f'"{name}"' for name in columns), *lines]) + "\n")
    df = scan_csv(spark, f"{scratch}/types.csv")
    assert [kind for _, kind in df.dtypes] == [name.strip() for name in columns]
    for column, values in zip(df.columns, columns.values()):
        assert df.where(f"`{column}` IS NOT NULL").count() == sum(value != "" for value in values)


def test_many_files_take_a_fixed_number_of_jobs(spark, scratch):
    def files(count):
        for i in range(count):
            write(f"{scratch}/{count}/day {i}%.csv", f"id,{'other' if i % 2 else 'amount'}\n{i},1.5\n{i},2\n")
        write(f"{scratch}/{count}/none.csv", "id,amount\n")
        return {f"day {i}%.csv": f"{scratch}/{count}/day {i}%.csv" for i in range(count)} | {
            "none.csv": f"{scratch}/{count}/none.csv"}

    def jobs(work, group):
        spark.sparkContext.setJobGroup(group, group)
        try:
            return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        finally:
            spark.sparkContext.setJobGroup("", "")

    few, many = files(4), files(24)
    results, needed = jobs(lambda: ingest_all(spark, many, f"{scratch}/many"), "many-files")
    assert needed == jobs(lambda: ingest_all(spark, few, f"{scratch}/few"), "few-files")[1]
    assert [(r.name, r.row_count, r.column_count) for r in results] == [
        (name, 0 if name == "none.csv" else 2, 2) for name in many]
    third = spark.read.parquet(results[3].target)
    assert third.dtypes == [("id", "int"), ("other", "double")]
    assert sorted(map(tuple, third.collect())) == [(3, 1.5), (3, 2.0)]
    assert spark.read.parquet(results[-1].target).dtypes == [("id", "string"), ("amount", "string")]
    again = ingest_all(spark, few, f"{scratch}/few")
    assert [r.row_count for r in again] == [2, 2, 2, 2, 0]
