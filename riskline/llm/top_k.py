"""Exact top-k search by inner product, with a uniform threshold in three phases.

Vectors are packed in blocks, and each block of queries meets each block of
candidates of the same length in one task. A score is the sum of two partial scores, one for
each half of the dimensions.

1. Every block lists its best partial scores of both halves and resolves those
   candidates' whole scores. The k-th best of all lists is a safe cutoff: k
   candidates reach it.
2. A whole score at the cutoff needs a half at half the cutoff or more. Only
   such entries are collected.
3. Their other half is looked up, and the exact scores are ranked.

A block returns at most k rows for a query, so many equal vectors cost no more
than a few.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.vectors import equal_lengths, matrix, ranked
from riskline.sources.tables import stored

CANDIDATES = 2048
QUERIES = 256


def top_products(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score double`` of each query's ``count`` best.

    ``vectors`` has ``id`` and a finite ``vector``; ``is_query`` picks the
    queries. Every row with a vector as long as the query's is a candidate but
    those with the query's own id. Ties go to the smaller id. Integer components give
    exact scores below 2^53. Fewer candidates than ``count`` are all returned.
    """
    candidates = stored(_packed(vectors, CANDIDATES), "candidate-blocks")
    queries = stored(_packed(vectors.where(is_query), QUERIES).select(
        F.xxhash64("ids", "data").alias("group"), F.col("ids").alias("query_ids"),
        F.col("data").alias("query_data"), F.col("length").alias("query_length")), "query-blocks")
    # As a range, since an equality would send all blocks of a length to one task.
    comparable = F.col("length").between(F.col("query_length"), F.col("query_length"))
    lists = queries.join(candidates, comparable).mapInArrow(
        lambda batches: _local_lists(batches, count), "group long, best binary")
    cutoffs = lists.repartition("group").sortWithinPartitions("group").mapInArrow(
        lambda batches: _cutoffs(batches, count), "group long, cutoffs binary")
    found = queries.join(cutoffs, "group").join(candidates, comparable).mapInArrow(
        lambda batches: _sufficient(batches, count), "query_id long, vec_id long, score double")
    return ranked(found, count)


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in equal_lengths(batches):
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values = matrix(part.column("vector"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("id").to_numpy().tobytes()], pa.binary()),
                     pa.array([values.tobytes()], pa.binary()),
                     pa.array([values.shape[1]], pa.int32())], ["ids", "data", "length"])

    return vectors.select("id", "vector").mapInArrow(pack, "ids binary, data binary, length int")


def _halves(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of queries and candidates, and both partial scores; a query's own id scores lowest."""
    query_ids, ids = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "ids"))
    queries = np.frombuffer(row["query_data"]).reshape(len(query_ids), -1)
    candidates = np.frombuffer(row["data"]).reshape(len(ids), -1)
    middle = queries.shape[1] // 2
    parts = [queries[:, part] @ candidates[:, part].T
             for part in (slice(0, middle), slice(middle, None))]
    own = query_ids[:, None] == ids
    for part in parts:
        part[own] = -np.inf
    return query_ids, ids, *parts


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _local_lists(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Whole scores of the candidates with the best partial scores, best first."""
    for row in _rows(batches):
        _, ids, first, second = _halves(row)
        take = min(count, len(ids))
        at = np.sort(np.hstack([np.argpartition(-part, take - 1, axis=1)[:, :take]
                                for part in (first, second)]), axis=1)
        scores = np.take_along_axis(first + second, at, axis=1)
        scores[:, 1:][at[:, 1:] == at[:, :-1]] = -np.inf  # listed for both halves
        yield _block(row["group"], "best", _best(scores, count))


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` highest of each row, filled up with minus infinity."""
    short = max(count - scores.shape[1], 0)
    scores = np.pad(scores, ((0, 0), (0, short)), constant_values=-np.inf)
    return -np.sort(-scores, axis=1)[:, :count]


def _block(group: int, name: str, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([group], pa.int64()), pa.array([values.tobytes()], pa.binary())],
        ["group", name])


def _cutoffs(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The k-th best score of each query over all lists, which come block by block."""
    group, best = None, None
    for row in _rows(batches):
        scores = np.frombuffer(row["best"]).reshape(-1, count)
        if row["group"] != group:
            if best is not None:
                yield _block(group, "cutoffs", best[:, -1])
            group, best = row["group"], scores
        else:
            best = _best(np.hstack([best, scores]), count)
    if best is not None:
        yield _block(group, "cutoffs", best[:, -1])


def _sufficient(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Candidates at or above the cutoff, at most ``count`` for each query and block."""
    for row in _rows(batches):
        query_ids, ids, first, second = _halves(row)
        cutoff = np.frombuffer(row["cutoffs"])[:, None]
        query, at = np.nonzero((np.maximum(first, second) >= cutoff / 2) & np.isfinite(first))
        scores = first[query, at] + second[query, at]
        enough = scores >= cutoff[query, 0]
        query, at, scores = query[enough], at[enough], scores[enough]
        order = np.lexsort((ids[at], -scores, query))
        query, at, scores = query[order], at[order], scores[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < count
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[query[keep]]), pa.array(ids[at[keep]]), pa.array(scores[keep])],
            ["query_id", "vec_id", "score"])
