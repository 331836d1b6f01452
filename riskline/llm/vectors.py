"""Vectors of a table: which take part, their matrix, and the ranking of what searches find."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, id_column: str = "vec_id",
                   vector_column: str = "embedding", keep: Sequence[str] = ()) -> DataFrame:
    """``id``, ``vector array<double>`` and the columns ``keep`` of the rows that can be compared.

    Left out are null ids, null and empty vectors, and vectors that hold null or
    non-finite components. Searches compare vectors of equal length.
    """
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    return table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"),
                        *keep).where(
        F.col("id").isNotNull() & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def equal_lengths(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[pa.RecordBatch]:
    """The rows of each batch, those with lists of one length in every column of ``names`` at a time.

    Without names, the column is ``vector``.
    """
    name, *rest = names or ("vector",)
    for batch in batches:
        lengths = pc.list_value_length(batch.column(name))
        for length in pc.unique(lengths):
            part = batch.filter(pc.equal(lengths, length))
            yield from equal_lengths([part], *rest) if rest else [part]


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix."""
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1)


def ranked(found: DataFrame, count: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``: highest scores, then smaller ids."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
