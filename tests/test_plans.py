"""Physical plans: no Python in the hot path, pruned scans, spread null keys."""

from __future__ import annotations

import contextlib
import io

import pytest

from riskline.operators.enrich import enrich
from riskline.plans import reports
from riskline.plans.layers import score_tables
from riskline.sources.tables import read_folder_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas", "MapInArrow")


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_scoring_plan_has_no_python(spark, tiny):
    t = {n: read_folder_table(spark, tiny, n)
         for n in ("txn_train", "ident_train", "txn_score", "ident_score")}
    text = plan_text(score_tables(t["txn_train"], t["ident_train"], t["txn_score"], t["ident_score"]))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [
    reports.fill_impact_report, reports.cast_failure_report, reports.non_finite_feature_rows,
    reports.join_fanout_report, reports.transaction_key_repeats, reports.csv_ragged_rows,
])
def test_reports_have_no_python(spark, tiny, job):
    assert not any(node in plan_text(job(spark, tiny)) for node in PYTHON_NODES)


def test_key_report_reads_only_the_key(spark, tiny):
    text = plan_text(reports.identity_key_repeats(spark, tiny))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all(line.strip() == "ReadSchema: struct<transaction_id:bigint>"
                           for line in schemas)


def test_large_side_join_is_sort_merge_without_null_keys(spark, tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(reports.enrich_left_join(spark, tiny))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text
    filters = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(transaction_id)" in line for line in filters)
    assert any("IsNull(transaction_id)" in line for line in filters)


def test_enrich_reads_only_the_columns_in_use(spark, tiny):
    joined = enrich(read_folder_table(spark, tiny, "txn_train"),
                    read_folder_table(spark, tiny, "ident_train"))
    text = plan_text(joined.groupBy("is_fraud").count())
    schemas = {line.split("struct")[1] for line in text.splitlines() if line.startswith("ReadSchema")}
    assert len(schemas) == 2
    assert all(schema.count(":") <= 2 for schema in schemas)
