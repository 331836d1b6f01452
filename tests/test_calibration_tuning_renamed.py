"""Calibration, the choice of a penalty, renamed features and components, against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.operators.calibration import calibrate
from riskline.operators.categories import fit_categories, score_categories, with_categories
from riskline.operators.components import components
from riskline.operators.features import FeatureSpec
from riskline.operators.linked import card_groups, linked_history
from riskline.operators.model import fit, fit_each, fraud_probability, score
from riskline.operators.publish import publish
from riskline.operators.renamed import renamed_features, with_features_renamed
from riskline.operators.tuning import tuned_penalties
from riskline.sources.models import load_model, save_model

SPEC = FeatureSpec("transaction_id", "is_fraud", ("x",))


def made_up(spark, count, seed, levels=25):
    draw = np.random.default_rng(seed)
    x = draw.integers(0, levels, count) / levels
    y = draw.random(count) < x ** 3
    return spark.createDataFrame([(i, int(b), float(a)) for i, (a, b) in enumerate(zip(x, y))],
                                 "transaction_id bigint, is_fraud int, x double")


def least_squares_steps(score, label):
    """For each row the greatest lower mean over ranges around it (max-min formula)."""
    levels = np.unique(score)
    total = np.array([label[score == s].sum() for s in levels])
    rows = np.array([(score == s).sum() for s in levels])
    steps = [max(min(total[i:j + 1].sum() / rows[i:j + 1].sum() for j in range(k, len(levels)))
                 for i in range(k + 1)) for k in range(len(levels))]
    return np.array(steps)[np.searchsorted(levels, score)]


@pytest.mark.parametrize("solver", ["newton", "lbfgs"])
def test_calibration_is_the_closest_rising_function_of_the_score(spark, scratch, solver):
    model = fit(made_up(spark, 300, 1), SPEC, solver=solver)
    held_out = made_up(spark, 400, 2)
    save_model(calibrate(model, held_out, SPEC), f"{scratch}/model")
    got = np.array(load_model(f"{scratch}/model").transform(held_out).select(
        fraud_probability(model), "calibrated_probability", "is_fraud").collect(), float)
    want = least_squares_steps(got[:, 0], got[:, 2])
    assert np.allclose(got[:, 1], want, atol=1e-9)
    error = [np.square(got[:, i] - got[:, 2]).mean() for i in (0, 1)]
    assert error[1] < error[0]
    with pytest.raises(ValueError, match="no held-out rows"):
        calibrate(model, held_out.where("false"), SPEC)


def test_penalised_models_score_after_a_publish_in_the_same_session(spark, scratch):
    rows = made_up(spark, 50, 7)
    publish(rows.selectExpr("transaction_id", "x AS fraud_probability"), f"{scratch}/published")
    numbers, shops = fit(rows, SPEC, solver="lbfgs", penalty=0.1), with_categories(rows, SPEC, ["x"])
    assert score(numbers, rows, SPEC).where("fraud_probability > 0").count() == 50
    fit_categories(shops, SPEC, ["x"], 0.1, f"{scratch}/model")
    assert score_categories(shops, SPEC, f"{scratch}/model").where(
        "fraud_probability > 0").count() == 50


def test_models_of_several_penalties_read_their_rows_once(spark):
    rows, read = made_up(spark, 200, 5), spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        read.add(1)
        return x

    models = fit_each(rows.withColumn("x", counted("x")), SPEC, [0.01, 0.1], solver="lbfgs")
    assert read.value == 200
    for penalty, model in zip([0.01, 0.1], models):
        alone = fit(rows, SPEC, solver="lbfgs", penalty=penalty)
        assert model.stages[-1].coefficients == alone.stages[-1].coefficients


def test_the_penalty_is_chosen_on_later_rows_only(spark):
    rows = made_up(spark, 600, 3).selectExpr("*", "transaction_id AS at")
    # From row 500 on labels are turned round: a fit that saw them would rank them well.
    turned = rows.selectExpr("transaction_id", "IF(at >= 500, 1 - is_fraud, is_fraud) AS is_fraud",
                             "x", "at")
    found = tuned_penalties(turned, SPEC, [0.01, 0.1], [(300, 500), (500, None), (600, None)], "at")
    assert [row[:4] for row in found] == [
        (p, start, start, n) for p in (0.01, 0.1) for start, n in ((300, 200), (500, 100), (600, 0))]
    # One feature ranks alike under every penalty, so the greatest one is taken.
    assert [row[5] for row in found] == [False] * 3 + [True] * 3
    assert found[0][4] == pytest.approx(found[3][4])
    frauds = turned.where("at >= 500").agg({"is_fraud": "avg"}).first()[0]
    assert found[1][4] < frauds and found[2][4] is None


def test_a_renamed_feature_is_matched_and_an_unrelated_one_is_not(spark):
    draw = random.Random(4)
    old = [(i, draw.gauss(0, 1), float(draw.randrange(4)), None, 1.0) for i in range(3000)]
    new = [(i, float(draw.randrange(4)), draw.gauss(0, 1), draw.gauss(5, 1), float("nan"))
           for i in range(2000)]
    train = spark.createDataFrame(old, "id bigint, score double, Kind double, empty double, same double")
    scoring = spark.createDataFrame(new, "id bigint, kind double, points double, other double, nan double")
    spec = FeatureSpec("id", "y", ("score", "Kind", "empty", "same"))
    pairs = renamed_features(train, scoring, spec)
    assert {(f, c) for f, c, _, matched in pairs if matched} == {
        ("score", "points"), ("Kind", "kind"), }
    assert len(pairs) == 4 * 4
    assert all(gap is None for f, c, gap, _ in pairs if f == "empty" or c == "nan")
    a, b = np.array([r[1] for r in old]), np.array([r[2] for r in new])
    exact = max(abs((a <= x).mean() - (b <= x).mean()) for x in np.concatenate([a, b]))
    assert dict(((f, c), gap) for f, c, gap, _ in pairs)["score", "points"] == pytest.approx(
        exact, abs=0.004)
    assert with_features_renamed(scoring, pairs).columns == ["id", "Kind", "score", "other", "nan"]
    assert renamed_features(train, train, spec) == []


def groups_of(edges):
    """Smallest member of each node's component, by repeated merging."""
    group = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_stars_and_repeated_edges(spark):
    draw = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)]
    edges += [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(110)]
    edges += edges[:30] + [(7, 7)]
    draw.shuffle(edges)
    got = {r.node: r.component for r in components(
        spark.createDataFrame(edges, "a int, b int")).collect()}
    want = groups_of([e for e in edges if e[0] != e[1]])
    assert {n: g for n, g in got.items() if n != g} == {n: g for n, g in want.items() if n != g}
    assert components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_linked_cards_share_their_frauds_and_odd_rows_have_their_own(spark):
    uses = spark.createDataFrame([(3, "p", "x"), (5, "p", "x"), (5, "q", "x"), (9, "q", "x"),
                                  (4, "p", None), (None, "p", "x"), (6, "p", "X")],
                                 "card1 int, d1 string, d2 string")
    payments = spark.createDataFrame(
        [(9, 10, 1), (9, 10, 1), (3, 10, 0), (5, 20, None), (4, 20, 1), (6, 30, 0), (None, 5, 1),
         (4, None, 1)], "card1 int, transaction_dt bigint, is_fraud int")
    got = linked_history(payments, card_groups(uses, "card1", ["d1", "d2"])).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [
        (9, 10, 1, 3, 3, 0), (9, 10, 1, 3, 3, 0), (3, 10, 0, 3, 3, 0), (5, 20, None, 3, 3, 2),
        (4, 20, 1, 4, 1, 0), (6, 30, 0, 6, 1, 0), (None, 5, 1, None, None, None),
        (4, None, 1, 4, 1, None)]))


def test_linked_cards_gather_no_side_of_a_join_on_the_driver(spark, capsys):
    uses = spark.createDataFrame([(3, "p"), (5, "p"), (5, "q"), (9, "q")], "card1 int, d1 string")
    payments = spark.createDataFrame([(9, 10, 1), (3, 20, 0)],
                                     "card1 int, transaction_dt bigint, is_fraud int")
    linked_history(payments, card_groups(uses, "card1", ["d1"])).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
