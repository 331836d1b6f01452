"""Helpers for work on groups of rows: blocks of large groups, streams of whole groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(df: DataFrame, key: str, item: str, parts: Column, name: str = "group") -> DataFrame:
    """Rows dealt so that any two rows of a key meet in at least one group of bounded size.

    A key of ``parts`` parts has its rows dealt by the hash of ``item``, and
    each part meets each other part in a group of its own. A key with one
    part is one group. ``name`` is the group's 64-bit hash, ``part`` the row's
    part, and ``inside`` tells the group in which a part meets itself.
    """
    return (
        df.withColumn("part", F.pmod(F.xxhash64(item), parts).cast("int"))
        .withColumn("__other", F.explode(F.sequence(F.lit(0), parts.cast("int") - 1)))
        .withColumn(name, F.xxhash64(key, F.least("part", "__other"),
                                     F.greatest("part", "__other")))
        .withColumn("inside", F.col("part") == F.col("__other"))
        .drop("__other")
    )


def in_groups(df: DataFrame, name: str = "group") -> DataFrame:
    """Rows of a group next to each other in one partition."""
    return df.repartition(name).sortWithinPartitions(name)


def whole_groups(batches: Iterable[pa.RecordBatch], name: str = "group",
                 rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the row at which each group ends.

    Batches come sorted by group. A table holds at least ``rows`` rows, or
    the last ones, and is only longer by the rest of a group and a batch.
    """
    held: list[pa.RecordBatch] = []
    count = 0

    def table(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        whole = pa.Table.from_batches(parts).combine_chunks()
        groups = whole.column(name).to_numpy()
        return whole, np.append(np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups))

    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch.column(name).to_numpy()
        last = int(np.searchsorted(groups, groups[-1]))
        if count and groups[0] != held[-1].column(name)[-1].as_py() and count >= rows:
            yield table(held)
            held, count = [], 0
        if last and count + last >= rows:
            yield table([*held, batch.slice(0, last)])
            held, count = [], 0
            batch = batch.slice(last)
        held.append(batch)
        count += batch.num_rows
    if held:
        yield table(held)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of ``left[i]`` and ``right[i]``; a set's label is its smallest place."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            above = labels[labels]
            if (above == labels).all():
                break
            labels[:] = above
