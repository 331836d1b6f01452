"""Score transactions as they arrive, with a stored model and manifest.

Arriving transaction files are read by Spark's file stream source. Each
micro-batch is enriched against identity rows at rest, zero-filled, aligned to
the manifest's features and scored by the stored model, exactly as the batch
layers do. Identity rows stored by hash of their key (``bucketed_side``) stay
where they are while each batch is joined to them. Rows that pass the output
contract are appended to the published table; rows that break it go to a
quarantine table with the rule broken.

Progress lives in the query's checkpoint folder. Each micro-batch writes
its rows into a partition named by its batch id, replacing that partition
only (dynamic partition overwrite); a batch replayed after a failure
therefore replaces its own earlier output, and a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.operators.contracts import (
    ID_COLUMN,
    PROBABILITY_COLUMN,
    enforce_columns,
    output_projection,
    valid_rows,
    violations,
)
from riskline.operators.enrich import bucketed_side
from riskline.operators.features import FeatureSpec, align
from riskline.operators.model import score
from riskline.plans.layers import (
    Layout,
    cleaned_split,
    model_and_manifest,
    run_layers,
    train_model,
)
from riskline.sources.tables import scan_table, table_path

BATCH_COLUMN = "batch_id"


def scored_stream(arrivals: DataFrame, side: DataFrame, model: PipelineModel,
                  spec: FeatureSpec) -> DataFrame:
    """The streaming plan: enrich, fill, align, score, project."""
    features = align(cleaned_split(arrivals, side), spec)
    return output_projection(score(model, features, spec))


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def checked_appender(published: str, quarantine: str):
    """A ``foreachBatch`` function that checks a batch and writes it idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        enforce_columns(batch)
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch_partition(valid_rows(batch), published, batch_id)
            _write_batch_partition(violations(batch), quarantine, batch_id)
        finally:
            batch.unpersist()

    return write


def start_scoring_stream(
    arrivals: DataFrame,
    side: DataFrame,
    model: PipelineModel,
    spec: FeatureSpec,
    published: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the scoring stream; with ``available_now`` it stops once caught up.

    With identity rows from :func:`bucketed_side`, a micro-batch shuffles its
    own transactions only.
    """
    writer = (
        scored_stream(arrivals, side, model, spec)
        .writeStream.foreachBatch(checked_appender(published, quarantine))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_appended(spark: SparkSession, published: str) -> DataFrame:
    """The rows a scoring stream has published so far."""
    return scan_table(spark, published).select(ID_COLUMN, PROBABILITY_COLUMN)


def stream_score_transactions(spark: SparkSession, folder: str,
                              max_files_per_trigger: int = 1000) -> DataFrame:
    """Fit and store a model from the folder's tables, then stream ``txn_score`` through it.

    The stored layers are built through the feature layer and the model is
    fitted and stored; the stream then uses only the stored model and
    manifest. The scoring transactions are read as a file stream; identity
    rows, the model and the manifest are at rest. Returns the published
    rows after the stream has caught up.
    """
    from riskline.plans.runs import new_layout, raw_tables

    layout: Layout = new_layout(spark, "stream-scoring")
    tables = raw_tables(spark, folder)
    run_layers(spark, tables, layout, stop="features")
    train_model(spark, layout)
    model, spec = model_and_manifest(spark, layout)
    arrivals = (
        spark.readStream.schema(tables["txn_score"].schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(table_path(folder, "txn_score")[:-1] + "[t]")  # a pattern finds a file or a folder
    )
    published = f"{layout.root}/stream/scored_transactions"
    with bucketed_side(tables["ident_score"]) as side:
        query = start_scoring_stream(
            arrivals, side, model, spec, published,
            quarantine=f"{layout.root}/stream/quarantine",
            checkpoint=f"{layout.root}/stream/_checkpoint",
        )
        query.awaitTermination()
    return read_appended(spark, published)
