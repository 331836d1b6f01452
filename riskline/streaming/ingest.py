"""Ingest transaction files as they land, each line once even across restarts.

A file lands in a folder ``file_name=<its name>`` of the landing folder, whole or
in parts that each start with the header line. Fields are read by
position under the declared feed schema. Rows are appended to one stored
table by Spark's file sink, whose log, together with the query's checkpoint, keeps
a replayed batch from adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from riskline.sources.csv import FEED_OUTPUT_SCHEMA, FEED_SCORE_SCHEMA, FEED_TRAIN_SCHEMA, RFC4180

FILE_NAME = StructField("file_name", StringType())


def feed_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of all landed files; those not named ``*_train.csv`` are scoring files, without a label."""
    def landed(names: str, schema: StructType) -> DataFrame:
        return (
            spark.readStream.schema(StructType([*schema.fields, FILE_NAME]))
            .options(header=True, basePath=landing, **RFC4180)
            .csv(f"{landing}/file_name={names}")
        )

    columns = ["file_name", *FEED_OUTPUT_SCHEMA.names]
    # The name is a partition, so files that the filter leaves out are not read.
    unlabelled = landed("*", FEED_SCORE_SCHEMA).where(~F.col("file_name").endswith("_train.csv"))
    return landed("*_train.csv", FEED_TRAIN_SCHEMA).select(columns).union(
        unlabelled.withColumn("is_fraud", F.lit(None).cast("int")).select(columns))


def start_feed_ingest(spark: SparkSession, landing: str, target: str,
                      checkpoint: str) -> StreamingQuery:
    """Append what has landed since the last start to the table at ``target``, then stop."""
    return (
        feed_stream(spark, landing).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target)
    )
