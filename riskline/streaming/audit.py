"""Running contract counts over predictions as they arrive.

A streaming aggregate keeps ``row_count``, ``null_ids`` and
``bad_probabilities`` in Spark's state store; the counts are partial sums
per task, so the state is one row however large the stream. Every
micro-batch replaces the output table with the current totals, which makes
a replayed batch harmless, and the checkpoint carries the state across
restarts, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskline.operators.contracts import (
    ID_COLUMN, PROBABILITY_COLUMN, enforce_columns, rule_counts)


def running_counts(predictions: DataFrame, id_column: str = ID_COLUMN,
                   probability_column: str = PROBABILITY_COLUMN) -> DataFrame:
    """The streaming aggregate: ``row_count, null_ids, bad_probabilities``."""
    enforce_columns(predictions, id_column, probability_column)
    return predictions.agg(*rule_counts(id_column, probability_column))


def start_contract_audit(predictions: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the running counts in the table at ``output``."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output)

    writer = (
        running_counts(predictions)
        .writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("row_count", "null_ids", "bad_probabilities")
