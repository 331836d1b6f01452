"""Ranking measures, drift and fits on categories, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from riskline.operators.categories import fit_categories, score_categories, with_categories
from riskline.operators.evaluation import (
    binned, feature_drift, feature_values, gaps, open_bins, ranking_quality)
from riskline.operators.features import FeatureSpec
from riskline.operators import model as models
from riskline.operators.model import boosted_trees, class_probabilities, fit, score, spread


def test_ranking_measures_equal_their_definitions(spark):
    draw = np.random.default_rng(3)
    label, p = draw.integers(0, 2, 400), draw.integers(0, 20, 400) / 20
    df = spark.createDataFrame(
        [("a", int(y), float(x)) for y, x in zip(label, p)] + [("b", 0, 0.9)],
        "part string, label int, probability double")
    got = {r.part: r for r in ranking_quality(df).collect()}
    hit, miss = p[label == 1], p[label == 0]
    wins = (hit[:, None] > miss).sum() + (hit[:, None] == miss).sum() / 2
    precision = sum((hit == x).mean() * label[p >= x].mean() for x in np.unique(hit))
    assert got["a"].roc_auc == pytest.approx(wins / len(hit) / len(miss))
    assert got["a"].pr_auc == pytest.approx(precision)
    assert got["a"].recall == pytest.approx((hit > 0.5).mean())
    assert tuple(got["b"]) == ("b", 1, 0, None, None, None)


def test_drift_is_the_largest_gap_of_the_distributions(spark):
    draw = np.random.default_rng(4)
    a, b = draw.integers(-3, 4, 200) / 1.0, draw.integers(-1, 6, 100) / 1.0
    b[:5] = np.nan
    spec = FeatureSpec("id", "y", ("x", "same", "apart"))
    old = spark.createDataFrame([(float(v), 1.0, 0.0) for v in a], "x double, same double, apart double")
    new = spark.createDataFrame([(float(v), 1.0, 2.0) for v in b], old.schema)
    got = {r.feature: r for r in feature_drift(old, new, spec).collect()}
    gap = max(abs((a <= x).mean() - (b <= x).mean()) for x in np.arange(-3, 6))
    assert got["x"].distance == pytest.approx(gap)
    assert got["x"].train_zero_share == pytest.approx((a == 0).mean())
    assert got["x"].score_zero_share == pytest.approx((b == 0).mean())
    assert (got["same"].distance, got["apart"].distance) == (0.0, 1.0)
    assert (got["apart"].train_zero_share, got["apart"].score_zero_share) == (1.0, 0.0)


def test_drift_inside_a_bin_is_found_and_other_bins_stay_out(spark):
    draw = np.random.default_rng(5)
    # The last two features differ only within one narrow bin: around 1000, and around -1000.
    a = np.column_stack([draw.lognormal(0, 3, 500) * draw.choice([-1, 1], 500),
                         1000 + np.arange(500) / 100, -1000 - np.arange(500) / 100])
    b = np.column_stack([draw.lognormal(0.4, 3, 300) * draw.choice([-1, 1], 300),
                         1002 + np.arange(300) / 1000, -1002 - np.arange(300) / 1000])
    a[:3, 0], b[:2, 0] = (np.inf, -np.inf, -0.0), (np.inf, 5e-324)
    spec = FeatureSpec("id", "y", ("wide", "up", "down"))
    old, new = (spark.createDataFrame(x.tolist(), "wide double, up double, down double")
                for x in (a, b))
    got = {r.position: r.distance for r in feature_drift(old, new, spec).collect()}
    for i in range(3):
        both = np.concatenate([a[:, i], b[:, i]])
        gap = max(abs((a[:, i] <= x).mean() - (b[:, i] <= x).mean()) for x in both)
        assert got[i] == pytest.approx(gap)
    bins = gaps(binned(feature_values(old, new, spec, [0])))
    assert open_bins(bins).count() < bins.count() / 4
    assert {r.distance for r in feature_drift(old, new.limit(0), spec).collect()} == {None}


def test_equal_values_leave_a_task_as_one_row(spark):
    spec = FeatureSpec("id", "y", ("x", "z"))
    table = spark.createDataFrame([(float(i % 3), 5.0) for i in range(900)], "x double, z double")
    one = table.coalesce(1)
    got = feature_values(one, one.limit(300), spec).collect()
    assert sorted((r.position, r.value, r.train, r.score) for r in got) == sorted(
        [(0, v, n, 0) for v, n in ((0.0, 300), (1.0, 300), (2.0, 300))] + [(1, 5.0, 900, 0)]
        + [(0, v, 0, 100) for v in (0.0, 1.0, 2.0)] + [(1, 5.0, 0, 300)])


def penalised(x: np.ndarray, y: np.ndarray, penalty: float, classes: int) -> np.ndarray:
    """Class probabilities at the minimum of the penalised log-loss, by gradient descent."""
    sd = x.std(0, ddof=1)
    z = np.hstack([np.ones((len(x), 1)), x / np.where(sd > 0, sd, 1)])
    w, truth = np.zeros((z.shape[1], classes)), np.eye(classes)[y]
    shrink = np.full((z.shape[1], 1), 2 * penalty)
    shrink[0] = 0
    for _ in range(20_000):
        p = np.exp(z @ w)
        p /= p.sum(1, keepdims=True)
        w -= 0.3 * (z.T @ (p - truth) / len(x) + shrink * w)
    return p


def made_up_rows(count: int = 300):
    draw = np.random.default_rng(6)
    x, shop = draw.normal(size=count), draw.integers(0, 4, count)
    y = (x + (shop == 2) + draw.normal(size=count) > 1).astype(int)
    return x, shop, y


def test_category_fit_reaches_the_exact_minimum(spark, scratch):
    x, shop, y = made_up_rows()
    names = np.array(["", "a", "A ", None])
    df = spark.createDataFrame([(i, int(y[i]), float(x[i]), names[shop[i]]) for i in range(len(x))],
                               "transaction_id bigint, is_fraud int, x double, shop string")
    spec = FeatureSpec("transaction_id", "is_fraud", ("x",))
    rows = with_categories(df, spec, ["shop", "absent"])
    fit_categories(rows, spec, ["shop", "absent"], penalty=0.05, path=scratch)
    got = [r[1] for r in sorted(score_categories(rows, spec, scratch).collect())]
    # A two-class fit has one weight a feature, half on each side here, so half the penalty twice.
    want = penalised(np.column_stack([x, *[shop == k for k in range(3)]]), y, 0.1, 2)[:, 1]
    assert np.allclose(got, want, atol=2e-3)
    unknown = with_categories(spark.createDataFrame(
        [(1, 0.5, "new"), (2, 0.5, None)], "transaction_id bigint, x double, shop string"),
        spec, ["shop", "absent"])
    first, second = score_categories(unknown, spec, scratch).collect()
    assert first.fraud_probability == second.fraud_probability


@pytest.mark.parametrize("features, categories, label, low, high", [
    (("x",), [], "is_fraud", 0.2, 0.5), ((), ["shop"], "is_fraud", 0.33, 0.34), (("x",), ["shop"], "1", 1, 1)])
def test_category_fits_need_no_numbers_no_categories_and_one_label(
        spark, scratch, features, categories, label, low, high):
    df = spark.range(60).selectExpr(
        "id AS transaction_id", "INT(id % 3 = 0) AS is_fraud", "DOUBLE(id) AS x",
        "IF(id % 2 = 0, 'a', 'b') AS shop").selectExpr(
        "transaction_id", f"{label} AS is_fraud", "x", "shop")
    spec = FeatureSpec("transaction_id", "is_fraud", features)
    rows = with_categories(df, spec, categories)
    fit_categories(rows, spec, categories, 0.1, scratch)
    got = [r.fraud_probability for r in score_categories(rows, spec, scratch).collect()]
    assert len(got) == 60 and low <= min(got) <= max(got) <= high


def test_three_class_fit_reaches_the_exact_minimum_and_two_classes_are_refused(spark):
    x, shop, y = made_up_rows()
    severity = y * (1 + (shop > 1))
    df = spark.createDataFrame(
        [(i, int(severity[i]), float(x[i]), float(shop[i])) for i in range(len(x))],
        "transaction_id bigint, is_fraud int, x double, shop double")
    spec = FeatureSpec("transaction_id", "is_fraud", ("x", "shop"))
    model = fit(df, spec, max_iter=300, solver="lbfgs", family="multinomial", penalty=0.005)
    got = sorted(class_probabilities(model, df, spec, ["a", "b", "c"]).collect())
    want = penalised(np.column_stack([x, shop]), severity, 0.005, 3)
    assert np.allclose([tuple(r)[1:] for r in got], want, atol=2e-3)
    with pytest.raises(ValueError, match="binomial fit"):
        fit(df, spec, family="binomial")


def test_boosted_trees_find_what_a_line_misses(spark):
    x = np.linspace(-1, 1, 400)
    df = spark.createDataFrame([(i, int(abs(v) < 0.5), float(v)) for i, v in enumerate(x)],
                               "transaction_id bigint, is_fraud int, x double")
    spec = FeatureSpec("transaction_id", "is_fraud", ("x",))
    got = np.array([r[1] for r in sorted(score(boosted_trees(df, spec, trees=5), df, spec).collect())])
    assert ((got > 0.5) == (abs(x) < 0.5)).mean() > 0.95


def test_fits_hold_rows_in_parts_of_bounded_size(spark, monkeypatch):
    rows = spark.range(1000).coalesce(1)
    assert spread(rows, 10).rdd.getNumPartitions() == 1
    monkeypatch.setattr(models, "PART_NUMBERS", 2000)
    parts = spread(rows, 10).rdd.glom().map(len).collect()
    assert len(parts) == 5 and sum(parts) == 1000 and max(parts) <= 220
