"""Measure a model's ranking of frauds, and how far features have moved since training."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions import sql
from riskline.operators.features import FeatureSpec
from riskline.operators.totals import running_totals
from riskline.sources.tables import stored


def ranking_quality(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``part``, ``row_count``, ``fraud_count``, ``roc_auc``, ``pr_auc`` and ``recall``.

    ``scored`` has ``part``, ``label`` (0 or 1) and ``probability``. Equal
    probabilities count half in ``roc_auc``; ``pr_auc`` adds up the recall
    gained at each distinct probability times the precision down to it.
    A measure without the frauds or other rows it needs is null.
    """
    levels = running_totals(
        scored.groupBy("part", (-F.col("probability")).alias("level")).agg(
            F.sum("label").cast("long").alias("frauds"), F.count("*").alias("rows")),
        "part", "level", ["frauds", "rows"])
    return levels.groupBy("part").agg(
        F.sum("rows").alias("row_count"), F.sum("frauds").alias("fraud_count"),
        F.expr("sum(CAST(rows - frauds AS DOUBLE) * (running_frauds - frauds / 2))").alias("won"),
        F.expr("sum(frauds * (running_frauds / running_rows))").alias("gained"),
        F.sum(F.when(F.col("level") < -threshold, F.col("frauds")).otherwise(0)).alias("caught"),
    ).selectExpr(
        "part", "row_count", "fraud_count",
        "try_divide(won, CAST(fraud_count AS DOUBLE) * (row_count - fraud_count)) AS roc_auc",
        "try_divide(gained, fraud_count) AS pr_auc",
        "try_divide(caught, fraud_count) AS recall")


#: Rows whose values are counted at once.
COUNTED_ROWS = 65_536
#: A value's bin: bins rise with the value and are 1/64 of it wide; 0 and NaN have their own.
VALUE_BIN = """CAST(CASE WHEN isnan(value) THEN 200000 WHEN value = 0 THEN 0
    ELSE signum(value) * (floor(64 * least(ln(abs(value)), 1000D)) + 50000) END AS BIGINT)"""


def feature_drift(training: DataFrame, scoring: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per feature the share of zeros in both tables and the distance of their distributions.

    ``distance`` is the largest difference between the shares of rows at or
    below any one number (Kolmogorov-Smirnov): 0 for equal distributions, 1
    for disjoint ones. NaN is greater than every number. Shares of an empty table are null.

    A first pass counts values in narrow bins, which gives the difference at the end of
    each bin. Exact values are moved only from bins that may hold a larger one inside.
    """
    bins = stored(gaps(binned(feature_values(training, scoring, spec))), "drift-bins")
    inside = open_bins(bins)
    # At most one row a feature; columns without open bins are not read again.
    positions = {r.position for r in inside.select("position").distinct().collect()}
    exact = gaps_inside(feature_values(training, scoring, spec, positions), inside)
    names = F.array(*[F.lit(name) for name in spec.features]).cast("array<string>")
    return bins.selectExpr("position", "IF(bin = 0, train, 0) AS train_zeros",
                           "IF(bin = 0, score, 0) AS score_zeros", "train_rows", "score_rows",
                           "gap").unionByName(exact, allowMissingColumns=True).groupBy(
        "position").agg(
        F.get(names, F.col("position")).alias("feature"),
        F.expr("try_divide(sum(train_zeros), max(train_rows))").alias("train_zero_share"),
        F.expr("try_divide(sum(score_zeros), max(score_rows))").alias("score_zero_share"),
        F.max("gap").alias("distance"))


def feature_values(training: DataFrame, scoring: DataFrame, spec: FeatureSpec,
                   positions: Collection[int] | None = None) -> DataFrame:
    """``position``, ``value`` and ``bin``, and how many rows of ``train`` and ``score`` hold it.

    With ``positions``, of the features there only. Values are counted where the rows
    lie, ``COUNTED_ROWS`` at a time, so a value can come several times.
    """
    chosen = [i for i in range(len(spec.features)) if positions is None or i in positions]

    def counted(table: DataFrame) -> DataFrame:
        columns = [f"CAST({sql.ident(spec.features[i])} AS DOUBLE) AS value_{i}" for i in chosen]
        return table.selectExpr(*columns or ["0D AS nothing"]).mapInArrow(
            lambda batches: _value_counts(batches, chosen), "position int, value double, rows long")

    return counted(training).selectExpr("rows AS train", "0L AS score", "position", "value").unionAll(
        counted(scoring).selectExpr("0L", "rows", "position", "value")
    ).withColumn("bin", F.expr(VALUE_BIN))


def _value_counts(batches: Iterable[pa.RecordBatch],
                  positions: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """Each feature's distinct values and their rows; column i holds feature ``positions[i]``."""
    def counts(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column, position in enumerate(positions):
            values, rows = np.unique(np.concatenate(
                [batch.column(column).to_numpy(zero_copy_only=False) for batch in held]),
                return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), position, np.int32)), pa.array(values),
                 pa.array(rows.astype(np.int64))], ["position", "value", "rows"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= COUNTED_ROWS:
            yield from counts(held)
            held = []
    if held:
        yield from counts(held)


def binned(both: DataFrame) -> DataFrame:
    """Rows of both tables in each bin, and whether its values differ."""
    return both.groupBy("position", "bin").agg(
        F.sum("train").alias("train"), F.sum("score").alias("score"),
        (F.min("value") < F.max("value")).alias("differ"))


def gaps(bins: DataFrame) -> DataFrame:
    """``bins`` with running counts, the rows of each table and the ``gap`` after each bin."""
    running = running_totals(bins, "position", "bin", ["train", "score"])
    rows = bins.groupBy("position").agg(F.sum("train").alias("train_rows"),
                                        F.sum("score").alias("score_rows"))
    return running.join(rows, "position").withColumn("gap", F.expr(
        "abs(try_divide(running_train, train_rows) - try_divide(running_score, score_rows))"))


def open_bins(bins: DataFrame) -> DataFrame:
    """Bins of the output of :func:`gaps` that may hold a greater gap than any bin's end.

    Inside a bin the gap is greatest if all rows of one table come before those of the other.
    """
    greatest = bins.groupBy("position").agg(F.max("gap").alias("known"))
    return bins.join(greatest, "position").where("""differ AND known < greatest(
        try_divide(running_train, train_rows) - try_divide(running_score - score, score_rows),
        try_divide(running_score, score_rows) - try_divide(running_train - train, train_rows))""").selectExpr(
        "position", "bin", "train_rows", "score_rows",
        "running_train - train AS train_before", "running_score - score AS score_before")


def gaps_inside(both: DataFrame, bins: DataFrame) -> DataFrame:
    """``position`` and ``gap`` at each distinct value in ``bins``."""
    values = both.join(bins.select("position", "bin"), ["position", "bin"]).groupBy(
        (F.col("position") * 1_000_000 + F.col("bin")).alias("place"), "value").agg(
        F.sum("train").alias("train"), F.sum("score").alias("score"))
    return running_totals(values, "place", "value", ["train", "score"]).join(
        bins.withColumn("place", F.col("position") * 1_000_000 + F.col("bin")), "place"
    ).selectExpr("position", """abs((train_before + running_train) / train_rows
                                    - (score_before + running_score) / score_rows) AS gap""")
