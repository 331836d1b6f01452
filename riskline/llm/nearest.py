"""Approximate nearest neighbours by inner product: multiprobe p-stable hashing.

Vectors are lifted to one norm (a further component takes what is missing to
the largest), so that the largest inner product is the smallest distance.
Each of ``TABLES`` tables cuts space into cells along ``HASHES`` random
Gaussian directions. A query visits its own cell and then the neighbouring
ones in order of estimated success: the nearer its projections lie to a cell,
the sooner. The candidates of all visited cells are ranked by their exact inner
product on the original vectors.

The cells are wide, as vectors without structure need: on isotropic random
vectors a search then sees most of the table to find nine in ten neighbours.
Clustered vectors allow narrower cells through ``width``.

Cells with many vectors or queries are dealt into parts of bounded size. Queries
that find fewer than asked for, as in tiny tables, search all vectors.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.groups import in_groups, whole_groups
from riskline.llm.vectors import equal_lengths, matrix, ranked
from riskline.llm.words import mix
from riskline.sources.tables import stored

TABLES = 4
HASHES = 3
WIDTH = 1.5
PROBES = 10
PART_VECTORS = 4096
PART_QUERIES = 1024


def nearest_products(vectors: DataFrame, is_query: Column, count: int = 20, width: float = WIDTH,
                     probes: int = PROBES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's nearest found.

    ``vectors`` has ``id`` and a finite ``vector``; zero vectors take no part.
    Every row with a vector as long as the query's is a candidate but those with
    the query's own id. Ties go to the smaller id.
    """
    vectors = stored(vectors.where(F.exists("vector", lambda x: x != 0)), "vectors")
    length = F.size("vector")
    norms = {size: float(np.sqrt(largest)) for size, largest in vectors.groupBy(length).agg(
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).collect()}
    queries = vectors.where(is_query)
    cells = "bucket long, id long, vector array<double>"
    members = vectors.mapInArrow(lambda b: _cells(b, norms, width, 1, False), cells)
    visits = queries.mapInArrow(lambda b: _cells(b, norms, width, probes, True), cells)
    found = stored(_search(members, visits, count).dropDuplicates(["query_id", "vec_id"]), "found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= count)
    short = queries.join(enough, F.col("id") == F.col("query_id"), "left_anti")
    everywhere = length.cast("long").alias("bucket")
    rest = _search(vectors.select(everywhere, "id", "vector"),
                   short.select(everywhere, "id", "vector"), count)
    return ranked(found.unionByName(rest).dropDuplicates(["query_id", "vec_id"]), count)


def _cells(batches: Iterable[pa.RecordBatch], norms: dict[int, float], width: float, probes: int,
           queries: bool) -> Iterator[pa.RecordBatch]:
    """Each vector once for each table and cell that it lies in or visits."""
    steps = np.array(list(itertools.product((-2, -1, 0, 1, 2), repeat=HASHES)))
    for batch in equal_lengths(batches):
        rows = matrix(batch.column("vector"))
        norm = norms[rows.shape[1]]
        lengths = np.linalg.norm(rows, axis=1)
        if queries:
            lifted = np.column_stack([rows / lengths[:, None], np.zeros(len(rows))])
        else:
            lifted = np.column_stack(
                [rows / norm, np.sqrt(np.maximum(1 - (lengths / norm) ** 2, 0))])
        for table in range(TABLES):
            draw = np.random.default_rng([20260103, table])
            directions = draw.normal(size=(lifted.shape[1], HASHES))
            place = (lifted @ directions + draw.random(HASHES) * width) / width
            cell = np.floor(place).astype(np.int64)
            inside = (place - cell)[:, None]
            gap = np.where(steps > 0, steps - inside, np.where(steps < 0, inside - steps - 1, 0))
            order = np.argsort((gap ** 2).sum(2), axis=1, kind="stable")[:, :probes]
            visited = cell[:, None] + (steps[order] if queries else 0)
            bucket = np.full(visited.shape[:2], table + TABLES * rows.shape[1], np.uint64)
            for i in range(HASHES):
                bucket = mix(bucket ^ visited[:, :, i].astype(np.uint64), i)
            at = np.repeat(np.arange(len(rows)), bucket.shape[1])
            copies = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.ravel().view(np.int64)), copies.column("id"),
                 copies.column("vector")], ["bucket", "id", "vector"])


def _search(members: DataFrame, visits: DataFrame, count: int) -> DataFrame:
    """Best of each bucket for each query that visits it, part by part."""
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts")).join(
        visits.groupBy("bucket").agg(
            F.ceil(F.count("*") / PART_QUERIES).cast("int").alias("query_parts")), "bucket")

    def dealt(rows: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        return rows.join(sizes, "bucket").select(
            "bucket", "id", "vector", F.lit(query).alias("query"),
            F.pmod(F.xxhash64("id"), own).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    met = dealt(members, "parts", "query_parts", False).unionByName(
        dealt(visits, "query_parts", "parts", True))
    return in_groups(met.select(F.xxhash64("bucket", "parts", "query_parts").alias("group"),
                                "query", "id", "vector")).mapInArrow(
        lambda batches: _best(batches, count), "query_id long, vec_id long, score double")


def _best(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    for table, ends in whole_groups(batches):
        every_id = table.column("id").to_numpy()
        query = table.column("query").to_numpy()
        vectors = table.column("vector").combine_chunks()
        for start, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
            asks = np.flatnonzero(query[start:end])
            held = np.flatnonzero(~query[start:end])
            if not len(asks) or not len(held):
                continue
            ids, rows = every_id[start:end], matrix(vectors.slice(start, end - start))
            near = rows[asks] @ rows[held].T
            near[ids[asks][:, None] == ids[held]] = -np.inf
            take = min(count, len(held))
            least = -np.partition(-near, take - 1, axis=1)[:, take - 1:take]
            # Equal vectors may differ in the last bits of a product of matrices.
            slack = 1e-9 * np.where(np.isfinite(least), np.abs(least), 0)
            at, of = np.nonzero((near >= least - slack) & np.isfinite(near))
            scores = (rows[asks[at]] * rows[held[of]]).sum(1)
            order = np.lexsort((ids[held[of]], -scores, at))
            at, of, scores = at[order], of[order], scores[order]
            keep = np.arange(len(at)) - np.searchsorted(at, at) < count
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[asks[at[keep]]]), pa.array(ids[held[of[keep]]]),
                 pa.array(scores[keep])], ["query_id", "vec_id", "score"])
