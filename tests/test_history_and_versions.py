"""Card history and current versions on made-up payments, against plain loops."""

from __future__ import annotations

import math
import random

from riskline.operators.history import card_history
from riskline.operators.totals import running_totals
from riskline.operators.versions import resolve_versions

DAY = 86_400


def test_history_of_busy_and_idle_cards_equals_a_loop(spark):
    draw = random.Random(5)
    edges = [(1, t, 1.5) for t in (0, DAY - 1, DAY, DAY + 1, 2 * DAY, 2 * DAY + 1, 9 * DAY)]
    rows = edges + [(2, draw.randrange(-DAY, 3 * DAY), draw.choice([2.25, -1.0, float("nan")]))
                    for _ in range(300)] + [(3, 5, None), (None, 5, 1.0)]
    df = spark.createDataFrame(rows, "card1 int, transaction_dt bigint, transaction_amt double")
    got = {(r.card1, r.transaction_dt): tuple(r)[2:] for r in card_history(df).collect()}
    want = {}
    for card, at, _ in rows:
        if card is not None:
            earlier = [(t, a) for c, t, a in rows if c == card and t < at]
            day = [a for t, a in earlier if t >= at - DAY]
            want[card, at] = (len(day), sum(a for a in day if a and not math.isnan(a)),
                              at - max(t for t, _ in earlier) if earlier else None)
    assert got == want


def test_every_delivery_is_stored_under_its_state(spark, scratch):
    # Made-up deliveries: a correction, an exact repeat, an amount that is no number, no id.
    df = spark.createDataFrame(
        [(1, 10, 5.0, "a"), (1, 20, 1.0, "b"), (2, 10, 3.0, "c"), (2, 10, 3.0, "c"),
         (3, 10, 9.0, "d"), (3, 10, float("nan"), "e"), (None, 10, 1.0, "f")],
        "transaction_id bigint, received_at bigint, transaction_amt double, memo string")
    current = resolve_versions(df, f"{scratch}/versions")
    assert sorted((r.transaction_id, r.memo, r.superseded) for r in current.collect()) == [
        (1, "b", 1), (2, "c", 1), (3, "e", 1)]
    states = spark.read.parquet(f"{scratch}/versions").groupBy("state").count().collect()
    assert {r["state"]: r["count"] for r in states} == {
        "current": 3, "superseded": 3, "without_id": 1}


def test_running_totals_cross_partitions(spark):
    df = spark.range(2000).selectExpr("id % 3 AS part", "id", "id % 7 AS n").repartition(16)
    totals = {"part": [0, 0, 0]}
    got = sorted(running_totals(df, "part", "id", ["n"]).collect(), key=lambda r: r.id)
    for row in got:
        totals["part"][row.part] += row.n
        assert row.running_n == totals["part"][row.part]
    assert len(got) == 2000
