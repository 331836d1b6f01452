"""Stream scoring and running contract counts, across restarts."""

from __future__ import annotations

import pathlib

import pytest

from riskline.operators.contracts import audit
from riskline.operators.features import FeatureSpec, align, training_table
from riskline.operators.model import fit, score
from riskline.plans.layers import cleaned_split
from riskline.streaming.audit import read_counts, running_counts, start_contract_audit
from riskline.streaming.ingest import start_feed_ingest
from riskline.streaming.scoring import (
    checked_appender,
    read_appended,
    start_scoring_stream,
)

TXN = "transaction_id bigint, amount double, code string"
IDENT = "transaction_id bigint, device double"


def made_up_transactions(spark, start, count):
    # Made-up transactions: ids from ``start``, every seventh id missing its amount.
    rows = [(i, None if i % 7 == 0 else float(i % 13), "c") for i in range(start, start + count)]
    return spark.createDataFrame(rows, TXN)


@pytest.fixture(scope="module")
def model_setup(spark):
    train = made_up_transactions(spark, 0, 200).selectExpr(
        "*", "CAST(transaction_id % 3 = 0 AND amount > 6 AS INT) AS is_fraud")
    side = spark.createDataFrame([(i, float(i % 5)) for i in range(0, 400, 2)], IDENT)
    cleaned = cleaned_split(train, side)
    spec = FeatureSpec.infer(cleaned)
    return fit(training_table(cleaned, spec), spec), spec, side


def batch_scores(spark, model, spec, side, txn):
    return sorted(tuple(r) for r in score(model, align(cleaned_split(txn, side), spec), spec).collect())


def test_stream_scores_like_batch_and_survives_restarts(spark, scratch, model_setup):
    model, spec, side = model_setup
    arrivals, out = f"{scratch}/arrivals", f"{scratch}/out"
    made_up_transactions(spark, 1000, 30).write.mode("append").parquet(arrivals)
    made_up_transactions(spark, 2000, 30).write.mode("append").parquet(arrivals)

    def run():
        stream = spark.readStream.schema(TXN).option("maxFilesPerTrigger", 1).parquet(arrivals)
        start_scoring_stream(stream, side, model, spec, f"{out}/published",
                             f"{out}/quarantine", f"{out}/checkpoint").awaitTermination()
        return sorted(tuple(r) for r in read_appended(spark, f"{out}/published").collect())

    first = run()
    assert first == batch_scores(spark, model, spec, side, spark.read.parquet(arrivals))
    made_up_transactions(spark, 3000, 30).write.mode("append").parquet(arrivals)
    second = run()
    assert len(second) == 90
    assert second == batch_scores(spark, model, spec, side, spark.read.parquet(arrivals))
    assert run() == second


def test_replayed_batch_replaces_its_own_rows(spark, scratch):
    rows = spark.createDataFrame([(1, 0.2), (2, 0.4), (None, 0.5), (3, 1.5)],
                                 "transaction_id bigint, fraud_probability double")
    write = checked_appender(f"{scratch}/published", f"{scratch}/quarantine")
    write(rows, 0)
    write(rows, 0)
    published = sorted(tuple(r) for r in read_appended(spark, f"{scratch}/published").collect())
    assert published == [(1, 0.2), (2, 0.4)]
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert sorted(r.rule for r in quarantine.collect()) == ["bad_probability", "null_id"]


def test_running_counts_equal_batch_audit_across_restarts(spark, scratch):
    arrivals = f"{scratch}/preds"
    schema = "transaction_id bigint, fraud_probability double"
    parts = [
        [(1, 0.5), (None, 0.2), (2, -1.0)],
        [(3, float("nan")), (3, 1.0), (None, None)],
        [(4, 0.0), (5, 2.0)],
    ]
    spark.createDataFrame(parts[0], schema).write.mode("append").parquet(arrivals)
    spark.createDataFrame(parts[1], schema).write.mode("append").parquet(arrivals)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
        start_contract_audit(stream, f"{scratch}/counts", f"{scratch}/checkpoint").awaitTermination()
        return tuple(read_counts(spark, f"{scratch}/counts").first())

    assert run() == (6, 2, 3)
    spark.createDataFrame(parts[2], schema).write.mode("append").parquet(arrivals)
    result = run()
    expected = audit(spark.read.parquet(arrivals))
    assert result == (expected.row_count, expected.null_ids, expected.bad_probabilities) == (8, 2, 4)
    assert run() == result


def test_running_counts_need_the_columns(spark):
    with pytest.raises(ValueError, match="fraud_probability"):
        running_counts(spark.createDataFrame([(1,)], "transaction_id bigint"))


def test_landed_feed_files_are_stored_once_across_restarts(spark, scratch):
    # Made-up feed lines: a doubled quote, a short line, text for a number, a repeated line.
    landing, target = f"{scratch}/landing", f"{scratch}/ingested"

    def land(name, text):
        folder = pathlib.Path(landing, f"file_name={name}")
        folder.mkdir(parents=True)
        folder.joinpath("part-0.csv").write_text(text)

    def run():
        start_feed_ingest(spark, landing, target, f"{scratch}/checkpoint").awaitTermination()
        return sorted(((r.file_name, r.transaction_id, r.is_fraud, r.transaction_dt, r.transaction_amt,
                        r.product_cd) for r in spark.read.parquet(target).collect()), key=repr)

    land("a_train.csv", "id,label,dt,amt,cd\n007,1,5,n/a,\"x \"\"y\"\", z\"\n\n8,0\n8,0\n")
    first = [("a_train.csv", 7, 1, 5, None, 'x "y", z')] + 2 * [("a_train.csv", 8, 0, None, None, None)]
    assert run() == first
    land("b_score.csv", "id,dt,amt,cd\n9,6,1.5, W\n")
    land("other", "id,dt,amt,cd\n10,7,2.5,C\n")
    second = first + [("b_score.csv", 9, None, 6, 1.5, " W"), ("other", 10, None, 7, 2.5, "C")]
    assert run() == second
    assert run() == second
