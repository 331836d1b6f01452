"""Model fit and scoring against an independent NumPy Newton fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.operators import model as models
from riskline.operators import newton
from riskline.operators.features import FeatureSpec
from riskline.operators.model import coefficients, feature_arrays, fit, regression_stage, score
from riskline.sources import tables
from riskline.sources.models import load_model, save_model

from exact_fit import newton_fit


@pytest.fixture(scope="module")
def made_up(spark):
    # Made-up training rows: three features on very different scales.
    rng = np.random.default_rng(7)
    n = 3000
    x = np.column_stack([rng.normal(size=n), rng.exponential(200.0, n),
                         rng.integers(0, 2_000_000, n).astype(float)])
    logit = -3 + 0.8 * x[:, 0] + 0.004 * x[:, 1] + 2e-7 * x[:, 2]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, y int, a double, b double, c double")
    return df, x, y, FeatureSpec("id", "y", ("a", "b", "c"))


def test_fit_matches_exact_maximum_likelihood(spark, made_up):
    df, x, y, spec = made_up
    model = fit(df, spec)
    got = [r.coefficient for r in coefficients(spark, model, spec).orderBy("position").collect()]
    want = newton_fit(x, y)
    assert np.allclose(got, want, rtol=1e-6, atol=1e-9)
    probs = np.array([r.fraud_probability for r in score(model, df, spec).orderBy("transaction_id").collect()])
    exact = 1 / (1 + np.exp(-(want[0] + x @ want[1:])))
    assert np.abs(probs - exact).max() < 1e-9


def test_a_fit_keeps_its_rows_packed(spark, made_up):
    df, _, _, spec = made_up
    kept, summed = [], newton.newton_weights

    def watched(blocks, *rest):
        kept.extend(blocks.collect())
        return summed(blocks, *rest)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(newton, "newton_weights", watched)
        fit(df, spec)
    # Whole blocks, not a row for each transaction, and smaller than plain numbers.
    assert sum(r["row_count"] for r in kept) == 3000 and len(kept) < 100
    assert sum(len(r["block"]) for r in kept) < 3000 * 4 * 8


def test_repeated_and_infinite_features(spark):
    # Made-up rows: one feature is the double of another, as the fit must bear.
    rng = np.random.default_rng(9)
    x = rng.normal(size=500)
    y = (rng.random(500) < 1 / (1 + np.exp(-x))).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), float(x[i]), float(2 * x[i])) for i in range(500)],
                               "id bigint, y int, a double, b double")
    spec = FeatureSpec("id", "y", ("a", "b"))
    want = newton_fit(x[:, None], y)
    found = regression_stage(fit(df, spec))
    weights = found.coefficients.toArray()
    assert np.allclose([found.intercept, weights[0] + 2 * weights[1]], want, rtol=1e-6)
    with pytest.raises(Exception, match="infinite"):
        fit(df.selectExpr("id", "y", "a", "IF(id = 3, double('Infinity'), b) AS b"), spec)


def test_saved_model_scores_the_same(spark, made_up, scratch):
    df, _, _, spec = made_up
    model = fit(df, spec)
    save_model(model, f"{scratch}/model")
    save_model(model, f"{scratch}/model")
    before = score(model, df, spec).orderBy("transaction_id").collect()
    after = score(load_model(f"{scratch}/model"), df, spec).orderBy("transaction_id").collect()
    assert [r.fraud_probability for r in before] == pytest.approx(
        [r.fraud_probability for r in after], rel=1e-12)


def test_missing_model_names_the_path(scratch):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_model(f"{scratch}/nowhere")


def test_equal_features_get_equal_probabilities(spark, made_up):
    df, _, _, spec = made_up
    model = fit(df, spec)
    twice = df.limit(5).unionByName(df.limit(5))
    out = score(model, twice, spec).groupBy("transaction_id").agg(
        F.countDistinct("fraud_probability").alias("n")).collect()
    assert all(r.n == 1 for r in out)


def test_constant_feature_gets_zero_weight(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=400)
    y = (rng.random(400) < 1 / (1 + np.exp(-a))).astype(int)
    df = spark.createDataFrame([(i, int(y[i]), float(a[i]), 5.0) for i in range(400)],
                               "id bigint, y int, a double, k double")
    spec = FeatureSpec("id", "y", ("a", "k"))
    weights = {r.term: r.coefficient for r in coefficients(spark, fit(df, spec), spec).collect()}
    assert weights["k"] == 0.0


@pytest.mark.parametrize("label, expected", [(0, 0.0), (1, 1.0)])
def test_constant_labels_score_exactly(spark, label, expected):
    df = spark.createDataFrame([(i, label, float(i)) for i in range(20)], "id bigint, y int, a double")
    spec = FeatureSpec("id", "y", ("a",))
    probs = {r.fraud_probability for r in score(fit(df, spec), df, spec).collect()}
    assert probs == {expected}


def test_three_classes_report_class_one(spark):
    rows = [(i, i % 3, float(i % 3) + 0.1 * (i % 7)) for i in range(90)]
    df = spark.createDataFrame(rows, "id bigint, y int, a double")
    spec = FeatureSpec("id", "y", ("a",))
    probs = [r.fraud_probability for r in score(fit(df, spec), df, spec).collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_null_label_and_empty_table_are_errors(spark):
    spec = FeatureSpec("id", "y", ("a",))
    with_null = spark.createDataFrame([(1, None, 1.0), (2, 1, 2.0)], "id bigint, y int, a double")
    with pytest.raises(ValueError, match="null"):
        fit(with_null, spec)
    with pytest.raises(ValueError, match="no rows"):
        fit(spark.createDataFrame([], "id bigint, y int, a double"), spec)


def test_feature_arrays_follow_manifest_order(spark):
    df = spark.createDataFrame([(1, 0, 1.0, 2.0, 3.0)], "id bigint, y int, a double, b double, c double")
    spec = FeatureSpec("id", "y", ("c", "a", "b"))
    row = feature_arrays(df, spec).first()
    assert row.features == [3.0, 1.0, 2.0]


def test_nan_feature_is_an_assembly_error(spark):
    df = spark.createDataFrame([(1, 0, float("nan"))], "id bigint, y int, a double")
    with pytest.raises(Exception):
        feature_arrays(df, FeatureSpec("id", "y", ("a",))).collect()


def test_wide_fits_ask_for_the_other_solver(spark):
    spec = FeatureSpec("id", "y", tuple(f"f{i}" for i in range(4097)))
    with pytest.raises(ValueError, match="solver='lbfgs'"):
        fit(spark.range(1), spec)


def test_a_fit_holds_its_rows_in_small_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "PART_BYTES", 100_000)
    path, parts, regression = f"{scratch}/fitted", [], models._regression
    tables.replace_table(spark.range(60_000).selectExpr(
        "id AS transaction_id", "CAST(rand(1) < 0.3 AS INT) AS is_fraud", "rand(2) AS x").coalesce(1), path)

    def watched(rows, *rest):
        parts.extend(rows.rdd.glom().map(len).collect())
        return regression(rows, *rest)

    monkeypatch.setattr(models, "_regression", watched)
    fit(spark.read.parquet(path), FeatureSpec("transaction_id", "is_fraud", ("x",)))
    assert sum(parts) == 60_000 and max(parts) <= 20_000
