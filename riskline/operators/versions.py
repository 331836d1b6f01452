"""Keep one current version of each transaction and set its other deliveries aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.columns import ref
from riskline.sources.tables import replace_table, scan_table, stored

CURRENT, SUPERSEDED, WITHOUT_ID = "current", "superseded", "without_id"


def resolve_versions(transactions: DataFrame, path: str, key: str = "transaction_id",
                     received: str = "received_at", amount: str = "transaction_amt") -> DataFrame:
    """Store every row under ``path`` by its ``state`` and return the current versions.

    The current version is the row received last; among several, one with the
    greatest amount, NaN being greatest. ``superseded`` counts the other rows
    of its key. Rows without a key can't be matched and have a state of their
    own. Only row numbers are joined back, so a key delivered very often does
    not gather in one task.
    """
    rows = stored(transactions.withColumn("__row", F.monotonically_increasing_id()), "deliveries")
    latest = rows.where(ref(key).isNotNull()).groupBy(ref(key)).agg(
        F.max(F.struct(ref(received), ref(amount), F.col("__row"))).alias("version"),
        (F.count("*") - 1).alias("superseded"),
    ).select("version.__row", "superseded")
    state = (F.when(ref(key).isNull(), WITHOUT_ID)
             .when(F.col("superseded").isNull(), SUPERSEDED).otherwise(CURRENT))
    replace_table(rows.join(latest, "__row", "left").withColumn("state", state).drop("__row"),
                  path, partition_by=["state"])
    return scan_table(transactions.sparkSession, path).where(F.col("state") == CURRENT)
