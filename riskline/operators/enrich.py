"""Enrich transactions with side attributes: a left outer equi-join on one key.

Every transaction row is kept. A side key that occurs twice yields two
joined rows, and a null key never matches. Output columns are the key, then
the transaction columns, then the side columns, as in a ``USING`` join.

Scale notes
-----------
* Join strategy is left to Spark: a side whose runtime size is under the
  broadcast threshold is broadcast by adaptive execution, any larger side is
  joined by sort-merge. Nothing is broadcast on a guess, since the side table
  grows with the transactions.
* Rows with a null key can never match, yet hash partitioning would send all
  of them to one reducer. They stay out of the join: a second branch reads them
  where they are stored and gives them null side columns. Both branches read
  only the columns that the caller goes on to use.
* Hot non-null keys are split by adaptive skew-join handling
  (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from riskline.functions import sql
from riskline.functions.columns import ref
from riskline.sources.tables import storage_root


class ColumnConflictError(ValueError):
    """Both join inputs carry a non-key column of the same name."""

    def __init__(self, columns: Sequence[str]):
        self.columns = sorted(columns)
        super().__init__(
            "Both inputs carry the non-key columns " + ", ".join(self.columns)
            + "; rename or drop them before enriching."
        )


def shared_columns(facts: DataFrame, side: DataFrame, key: str) -> list[str]:
    """Non-key column names present in both inputs, compared exactly, in facts order."""
    side_names = set(side.columns)
    return [c for c in facts.columns if c != key and c in side_names]


def enrich(facts: DataFrame, side: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Left outer join ``facts`` to ``side`` on ``key``.

    Raises ``ColumnConflictError`` naming the non-key columns both inputs
    carry, before any job runs, and ``ValueError`` when either input lacks
    the key. ``side`` may be the output of :func:`bucketed_side`.
    """
    for name, df in (("facts", facts), ("side", side)):
        if key not in df.columns:
            raise ValueError(f"The {name} input has no key column '{key}'.")
    conflicts = shared_columns(facts, side, key)
    if conflicts:
        raise ColumnConflictError(conflicts)
    has_key = f"{sql.ident(key)} IS NOT NULL"
    joined = facts.where(has_key).join(side, on=key, how="left")
    without_key = facts.where(f"NOT ({has_key})").selectExpr(
        sql.ident(key), *[sql.ident(c) for c in facts.columns if c != key],
        *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {sql.ident(f.name)}"
          for f in side.schema.fields if f.name != key])
    return joined.union(without_key)


@contextmanager
def bucketed_side(side: DataFrame, key: str = "transaction_id", buckets: int = 64) -> Iterator[DataFrame]:
    """A side table stored by hash of its key, for repeated enrich joins such as every micro-batch.

    A join with the result shuffles the other input only, into ``buckets`` partitions:
    choose as many as suit the side table. Rows without a key are left out. Pass the result to
    :func:`enrich` in place of the side table, within the ``with`` block; its name
    leaves the session's catalog afterwards.
    """
    spark, name = side.sparkSession, f"side_{uuid.uuid4().hex}"
    (side.where(f"{sql.ident(key)} IS NOT NULL").repartition(buckets, ref(key))
     .write.bucketBy(buckets, key).sortBy(key).option("path", storage_root(spark, "side"))
     .saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
