"""Reports against the DuckDB SQL that states their results, on the small and odd tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from riskline.plans import reports, runs

TABLES = ("txn_train", "txn_score", "ident_train", "ident_score", "feed_lines")

CASES = {
    "numeric_feature_columns": (reports.numeric_feature_columns, reports.NUMERIC_FEATURE_COLUMNS_SQL),
    "schema_drift_report": (reports.schema_drift_report, reports.SCHEMA_DRIFT_SQL),
    "split_type_drift_report": (reports.split_type_drift_report, reports.SPLIT_TYPE_DRIFT_SQL),
    "identity_key_repeats": (reports.identity_key_repeats, reports.IDENTITY_KEY_REPEATS_SQL),
    "transaction_key_repeats": (reports.transaction_key_repeats, reports.TRANSACTION_KEY_REPEATS_SQL),
    "join_fanout_report": (reports.join_fanout_report, reports.JOIN_FANOUT_SQL),
    "orphan_identity_rows": (reports.orphan_identity_rows, reports.ORPHAN_IDENTITY_ROWS_SQL),
    "published_duplicate_ids": (reports.published_duplicate_ids, reports.PUBLISHED_DUPLICATE_IDS_SQL),
    "enrich_left_join": (reports.enrich_left_join, reports.ENRICH_LEFT_JOIN_SQL),
    "csv_ragged_rows": (reports.csv_ragged_rows, reports.CSV_RAGGED_ROWS_SQL),
    "fill_impact_report": (reports.fill_impact_report, reports.FILL_IMPACT_SQL),
    "cast_failure_report": (reports.cast_failure_report, reports.CAST_FAILURE_SQL),
    "non_finite_feature_rows": (reports.non_finite_feature_rows,
                                reports.NON_FINITE_FEATURE_ROWS_SQL),
    "card_history_features": (reports.card_history_features, reports.CARD_HISTORY_SQL),
    "linked_card_features": (reports.linked_card_features, reports.LINKED_CARDS_SQL),
    "resolve_repeated_transactions": (reports.resolve_repeated_transactions,
                                      reports.RESOLVED_TRANSACTIONS_SQL),
    "feature_manifest": (runs.feature_manifest, runs.FEATURE_MANIFEST_SQL),
    "layer_shape_report": (runs.layer_shape_report, runs.LAYER_SHAPE_SQL),
}


def normal(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows(values):
    return sorted((tuple(normal(v) for v in r) for r in values), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_sql(spark, folder, duck, name):
    job, query = CASES[name]
    df = job(spark, folder)
    expected = duck.sql(query)
    assert df.columns == expected.columns
    assert rows(df.collect()) == rows(expected.fetchall())


def test_non_finite_oracle_on_made_up_infinities(spark, tmp_path):
    # Made-up tables: infinities and NaNs in feature columns, a null id, a repeated side key.
    folder = str(tmp_path)
    inf = float("inf")
    spark.createDataFrame(
        [(1, 0, inf, 1), (2, 1, float("nan"), 2), (None, 0, -inf, None), (4, 0, 1.0, 3)],
        "transaction_id bigint, is_fraud int, a double, b int",
    ).write.parquet(f"{folder}/txn_train.parquet")
    spark.createDataFrame([(1, -inf), (1, 2.0), (9, inf)], "transaction_id bigint, c double"
                          ).write.parquet(f"{folder}/ident_train.parquet")
    con = duckdb.connect()
    for name in ("txn_train", "ident_train"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    expected = rows(con.sql(reports.NON_FINITE_FEATURE_ROWS_SQL).fetchall())
    got = rows(reports.non_finite_feature_rows(spark, folder).collect())
    assert got == expected == rows([(1, "a", "Infinity"), (1, "a", "Infinity"),
                                    (1, "c", "-Infinity"), (0, "a", "-Infinity")])
