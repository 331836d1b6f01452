"""The stored-layer run, restarts, and the one-session flow, on the sf0.001 tables."""

from __future__ import annotations

import numpy as np
import pytest

from riskline.operators.features import FeatureSpec, align, training_table
from riskline.operators.profiling import fanout
from riskline.operators.publish import read_published
from riskline.plans.layers import (
    LAYERS,
    RAW_TABLES,
    Layout,
    cleaned_split,
    completed_layers,
    resume,
    run_layers,
    score_tables,
    shape_rows,
)
from riskline.sources.tables import read_folder_table

from exact_fit import newton_fit


def raw_tables(spark, folder):
    return {name: read_folder_table(spark, folder, name) for name in RAW_TABLES}


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def full_run(spark, tiny, tmp_path_factory):
    layout = Layout(str(tmp_path_factory.mktemp("full-run")))
    run_layers(spark, raw_tables(spark, tiny), layout)
    return layout


def test_full_run_publishes_one_row_per_enriched_scoring_row(spark, tiny, full_run):
    published = read_published(spark, full_run.published)
    facts, side = read_folder_table(spark, tiny, "txn_score"), read_folder_table(spark, tiny, "ident_score")
    assert published.count() == fanout(facts, side, "transaction_id").first().joined_rows
    assert published.columns == ["transaction_id", "fraud_probability"]
    assert published.where("transaction_id IS NULL").count() == 0
    assert completed_layers(spark, full_run) == list(LAYERS)


def test_rerun_replaces_every_layer(spark, tiny, full_run):
    first = sorted_rows(read_published(spark, full_run.published))
    run_layers(spark, raw_tables(spark, tiny), full_run)
    assert sorted_rows(read_published(spark, full_run.published)) == first


@pytest.mark.parametrize("stop", ["ingest", "clean", "features", "scoring"])
def test_resume_after_any_layer_reaches_the_same_table(spark, tiny, full_run, stop, tmp_path):
    layout = Layout(str(tmp_path / "run"))
    tables = raw_tables(spark, tiny)
    run_layers(spark, tables, layout, stop=stop)
    assert completed_layers(spark, layout) == list(LAYERS[:LAYERS.index(stop) + 1])
    resumed = sorted_rows(resume(spark, None, layout))
    expected = sorted_rows(read_published(spark, full_run.published))
    assert [r[0] for r in resumed] == [r[0] for r in expected]
    assert np.allclose([r[1] for r in resumed], [r[1] for r in expected], rtol=1e-9, atol=0)


def test_layer_shapes_follow_the_rules(spark, tiny, full_run):
    shapes = {(r[0], r[1]): r for r in shape_rows(spark, full_run)}
    for name in RAW_TABLES:
        raw = read_folder_table(spark, tiny, name)
        assert shapes[("bronze", name)][2:4] == (raw.count(), len(raw.columns))
    assert shapes[("gold", "train_features")][2] == shapes[("silver", "train_joined")][2]
    assert shapes[("final", "scored_transactions")][2] == shapes[("silver", "score_joined")][2]
    features = shapes[("gold", "train_features")][4]
    assert shapes[("gold", "train_features")][3] == features + 2
    assert shapes[("gold", "score_features")][3] == features + 1


def test_one_session_flow_equals_stored_flow(spark, tiny, full_run):
    t = raw_tables(spark, tiny)
    direct = sorted_rows(score_tables(t["txn_train"], t["ident_train"], t["txn_score"], t["ident_score"]))
    stored = sorted_rows(read_published(spark, full_run.published))
    assert [r[0] for r in direct] == [r[0] for r in stored]
    assert np.allclose([r[1] for r in direct], [r[1] for r in stored], rtol=1e-9)


def test_scores_match_the_exact_fit_within_tolerance(spark, data_root):
    # At sf0.01 the maximum-likelihood optimum exists; the smallest tables
    # are separable, so there the exact fit diverges.
    t = raw_tables(spark, f"{data_root}/sf0.01")
    train = cleaned_split(t["txn_train"], t["ident_train"])
    spec = FeatureSpec.infer(train)
    pdf = training_table(train, spec).toPandas()
    x, y = pdf[list(spec.features)].to_numpy(float), pdf["is_fraud"].to_numpy(float)
    keep = x.std(0) > 0
    w = newton_fit(x[:, keep], y)
    scoring = align(cleaned_split(t["txn_score"], t["ident_score"]), spec).toPandas()
    xs = scoring[list(spec.features)].to_numpy(float)[:, keep]
    exact = sorted(zip(scoring.transaction_id, 1 / (1 + np.exp(-(w[0] + xs @ w[1:])))))
    got = sorted(tuple(r) for r in score_tables(
        t["txn_train"], t["ident_train"], t["txn_score"], t["ident_score"]).collect())
    assert [i for i, _ in got] == [i for i, _ in exact]
    a, b = np.array([p for _, p in got]), np.array([p for _, p in exact])
    assert (np.abs(a - b) <= np.maximum(0.005, 0.05 * b)).mean() >= 0.99


def test_missing_raw_table_is_named(spark, tiny, tmp_path):
    tables = raw_tables(spark, tiny)
    del tables["ident_score"]
    with pytest.raises(FileNotFoundError, match="ident_score"):
        run_layers(spark, tables, Layout(str(tmp_path)))


def test_failing_layer_stops_the_run(spark, tmp_path):
    # Made-up tables whose training split has no label, so the feature layer fails.
    txn = spark.createDataFrame([(1, 2.0), (2, 3.0)], "transaction_id bigint, a double")
    ident = spark.createDataFrame([(1, 5.0)], "transaction_id bigint, b double")
    tables = {"txn_train": txn, "ident_train": ident, "txn_score": txn, "ident_score": ident}
    layout = Layout(str(tmp_path))
    with pytest.raises(ValueError, match="label"):
        run_layers(spark, tables, layout)
    assert completed_layers(spark, layout) == ["ingest", "clean"]
