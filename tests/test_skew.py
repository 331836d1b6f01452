"""Reports and the enrich join on skewed keys, against pandas brute force.

The made-up tables give one key a third of the fact rows and null keys
another third, the shapes that would put most of the work into one task.
"""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskline.operators.enrich import enrich
from riskline.operators.profiling import (
    duplicate_ids_after_join,
    fanout,
    orphan_side_rows,
    repeated_keys_with_versions,
)

HOT = 7


@pytest.fixture(scope="module")
def skewed(spark):
    facts = ([(HOT, float(i % 3)) for i in range(900)]
             + [(None, float(i % 5)) for i in range(900)]
             + [(1000 + i, 1.0) for i in range(900)])
    side = ([(HOT, "a"), (HOT, "b")] + [(1000 + i, "x") for i in range(0, 1200, 2)]
            + [(None, "n")] * 50)
    facts_df = spark.createDataFrame(facts, "k bigint, v double")
    side_df = spark.createDataFrame(side, "k bigint, s string")
    return facts_df, side_df, pd.DataFrame(facts, columns=["k", "v"]), pd.DataFrame(side, columns=["k", "s"])


def brute_join(facts, side):
    keyed = facts[facts.k.notna()].merge(side[side.k.notna()], on="k", how="left")
    return pd.concat([keyed, facts[facts.k.isna()].assign(s=None)])


def test_enrich_counts_and_null_spread(spark, skewed):
    facts_df, side_df, facts, side = skewed
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = enrich(facts_df, side_df, "k")
        assert joined.count() == len(brute_join(facts, side))
        nulls = joined.where(F.col("k").isNull()).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(r["count"] for r in nulls) == 900
    assert max(r["count"] for r in nulls) < 900 / 2


def test_fanout_on_skewed_keys(skewed):
    facts_df, side_df, facts, side = skewed
    row = fanout(facts_df, side_df, "k").first()
    side_keys = set(side.k.dropna())
    fact_keys = set(facts.k.dropna())
    assert row.fact_rows == len(facts) and row.side_rows == len(side)
    assert row.matched_fact_rows == int(facts.k.isin(side_keys).sum())
    assert row.orphan_side_rows == int((side.k.isna() | ~side.k.isin(fact_keys)).sum())
    assert row.joined_rows == len(brute_join(facts, side))


def test_duplicate_ids_on_skewed_keys(skewed):
    facts_df, side_df, facts, side = skewed
    joined = brute_join(facts, side)
    counts = joined.k.fillna(0).astype("int64").value_counts()
    side_counts = side.k.dropna().astype("int64").value_counts()
    want = {int(k): (int(n), int(side_counts.get(k, 0)) > 1) for k, n in counts.items() if n > 1}
    got = {r.k: (r.copies, r.from_identity)
           for r in duplicate_ids_after_join(facts_df, side_df, "k").collect()}
    assert got == want


def test_orphans_and_versions_on_skewed_keys(skewed):
    facts_df, side_df, facts, side = skewed
    orphans = orphan_side_rows(facts_df, side_df, "k").count()
    assert orphans == int((side.k.isna() | ~side.k.isin(set(facts.k.dropna()))).sum())
    got = {r.k: (r.copies, r.versions)
           for r in repeated_keys_with_versions(facts_df, "k").collect()}
    keyed = facts[facts.k.notna()]
    sizes = keyed.groupby("k").size()
    versions = keyed.drop_duplicates().groupby("k").size()
    assert got == {int(k): (int(n), int(versions[k])) for k, n in sizes.items() if n > 1}
