"""Join documents whose sets of word n-grams are alike: Jaccard similarity at or above a threshold.

1. Documents with the same set of n-grams form a class; only its smallest
   document goes on, so thousands of exact copies cost one.
2. A document gets ``HASHES`` MinHash values of a byte each. Classes that agree
   on a band of four meet in a bucket. At similarity 0.8 all 32 bands fail
   for one pair in twenty million.
3. In a bucket, pairs compare their MinHash values a few at a time. A pair is
   dropped as soon as the posterior probability that its similarity reaches
   the threshold is below ``TOLERANCE``. The rest link up to components.
4. Documents of a component meet with their whole texts, and every pair's
   similarity is computed exactly.

Pairs exist only inside a task. Buckets and components with many members are
dealt into blocks that meet two at a time, so no task holds a large group
whole, and what leaves a task is a row for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.groups import block_pairs, in_groups, merge_labels, whole_groups
from riskline.llm.words import blocks, mix, run_hashes, split_words
from riskline.operators.components import components
from riskline.sources.tables import stored

N = 5
SIMILARITY = 0.8
HASHES = 128
BAND = 4
STEP = 32
TOLERANCE = 1e-6
#: Documents and n-grams in one part of a large bucket or component.
PART_ROWS = 1024
PART_GRAMS = 1 << 20
#: Pairs compared at once inside a task.
PAIRS = 1 << 19

_FACTORS = np.random.default_rng(20260102).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) \
    + np.uint64(1)


def similar_documents(documents: DataFrame, n: int = N, similarity: float = SIMILARITY,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``group_id`` and ``n_links`` for each document.

    ``n_links`` counts the other documents at or above ``similarity``, copies
    included. ``group_id`` is the smallest id that a chain of links leads to,
    the document's own if it has none. A text of fewer than ``n`` words has
    its whole word sequence as its one n-gram. Null texts and texts without
    words link to nothing, nor do rows with a null id, whose group is null.
    Rows that repeat an id are copies of one document and count as one.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"),
                             F.col(text_column).alias("text"))
    known = texts.where("id IS NOT NULL AND text IS NOT NULL")
    sketches = stored(known.mapInArrow(
        lambda batches: _sketches(batches, n),
        "id long, set1 long, set2 long, grams long, hashes binary"), "sketches")
    same = ["set1", "set2"]
    classes = stored(sketches.groupBy(*same).agg(
        F.min("id").alias("first"), F.count_distinct("id").alias("size"),
        F.first("grams").alias("grams"), F.first("hashes").alias("hashes")), "classes")

    likely = components(_likely_links(classes, similarity))
    members = likely.union(likely.select("component", "component")).distinct()
    linked = stored(_exact_links(texts, classes, members, n, similarity), "links")
    links = linked.groupBy("first").agg(F.sum("links").alias("links"))
    groups = components(linked.select(F.col("first").alias("a"), F.col("leader").alias("b")))

    of_class = (
        classes.select(*same, "first", "size").join(links, "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select(*same, F.coalesce("component", "first").alias("group_id"),
                (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"))
    )
    found = sketches.select("id", *same).distinct().join(of_class, same)
    return texts.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _grams(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct n-grams: the document's index and the hash, in that order."""
    words = split_words(column)
    sizes = np.diff(words.first)
    grams = run_hashes(words.hashes, n)
    places = np.arange(len(grams))
    document = words.document
    fits = places + n <= words.first[document[:len(grams)] + 1]
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    whole = [run_hashes(words.hashes[words.first[d]:words.first[d + 1]], int(sizes[d]))[0]
             for d in short]
    document = np.concatenate([document[:len(grams)][fits], short])
    grams = np.concatenate([grams[fits], mix(np.array(whole, np.uint64), 3)])
    order = np.lexsort((grams, document))
    document, grams = document[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
    return document[new], grams[new]


def _sketches(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Size, hash and MinHash bytes of each document's set of n-grams."""
    for block in blocks(batches, "text"):
        document, grams = _grams(block.column("text"), n)
        if not len(grams):
            continue
        starts = np.flatnonzero(np.diff(document, prepend=-1))
        hashes = np.empty((len(starts), HASHES), np.uint8)
        for i, factor in enumerate(_FACTORS):
            low = np.minimum.reduceat(grams * factor, starts)
            hashes[:, i] = (mix(low) & np.uint64(255)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([
            block.column("id").take(pa.array(document[starts])),
            pa.array(np.add.reduceat(mix(grams, 1), starts).view(np.int64)),
            pa.array(np.add.reduceat(mix(grams, 2), starts).view(np.int64)),
            pa.array(np.diff(starts, append=len(grams))),
            pa.array([row.tobytes() for row in hashes], pa.binary()),
        ], ["id", "set1", "set2", "grams", "hashes"])


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document and band of its MinHash values."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bands = _matrix(batch.column("hashes")).view(f"u{BAND}").astype(np.int64)
        bands += np.arange(bands.shape[1]) << (8 * BAND)
        yield pa.RecordBatch.from_arrays(
            [pa.array(bands.ravel()),
             pa.array(np.repeat(batch.column("first").to_numpy(), bands.shape[1]))],
            ["bucket", "first"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _likely_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Edges that link all pairs of classes which MinHash values do not rule out."""
    least = least_matches(similarity)
    rows = classes.select("first", "hashes").mapInArrow(_bands, "bucket long, first long")
    sizes = rows.groupBy("bucket").count().where("count > 1")
    met = block_pairs(rows.join(sizes, "bucket"), "bucket", "first",
                      F.ceil(F.col("count") / PART_ROWS)).select("group", "first")
    return in_groups(met.join(classes.select("first", "hashes"), "first")).mapInArrow(
        lambda batches: _compare(batches, least), "a long, b long")


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After so many MinHash values compared, the fewest equal ones that keep a pair.

    With fewer, the posterior probability of reaching ``similarity`` is below
    ``tolerance``, from a uniform prior. Two bytes also agree by chance, once
    in 256 times.
    """
    grid = np.linspace(0, 1, 10_001)[1:-1]
    agree = grid + (1 - grid) / 256
    least = {}
    for seen in range(STEP, HASHES + 1, STEP):
        for equal in range(seen + 1):
            weight = equal * np.log(agree) + (seen - equal) * np.log1p(-agree)
            weight = np.exp(weight - weight.max())
            if weight[grid >= similarity].sum() >= tolerance * weight.sum():
                least[seen] = equal
                break
    return least


def _compare(batches: Iterable[pa.RecordBatch], least: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Compare all pairs of each group step by step; link what remains to its smallest place."""
    for table, ends in whole_groups(batches):
        hashes = _matrix(table.column("hashes").combine_chunks())
        labels = np.arange(len(hashes))
        for left, right in _pairs(ends):
            apart = labels[left] != labels[right]
            left, right = left[apart], right[apart]
            for seen, equal in least.items():
                part = slice(seen - STEP, seen)
                same = (hashes[left, part] == hashes[right, part]).sum(1)
                total = same if seen == STEP else total + same
                stay = total >= equal
                left, right, total = left[stay], right[stay], total[stay]
            merge_labels(labels, left, right)
        first = table.column("first").to_numpy()
        hung = labels != np.arange(len(labels))
        yield pa.RecordBatch.from_arrays([pa.array(first[hung]), pa.array(first[labels[hung]])],
                                         ["a", "b"])


def _pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places inside each group, about ``PAIRS`` at a time."""
    places = np.arange(ends[-1])
    partners = np.repeat(ends, np.diff(ends, prepend=0)) - places - 1
    total = np.cumsum(partners)
    at = 0
    while at < len(places):
        done = total[at - 1] if at else 0
        to = max(int(np.searchsorted(total, done + PAIRS, "right")), at + 1)
        counts = partners[at:to]
        left = np.repeat(places[at:to], counts)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts)
        if len(left):
            yield left, right
        at = to


def _exact_links(texts: DataFrame, classes: DataFrame, members: DataFrame, n: int,
                 similarity: float) -> DataFrame:
    """For each member of a component, linked documents and the smallest place it links up to."""
    sized = members.withColumnRenamed("node", "first").join(
        classes.select("first", "size", "grams"), "first")
    parts = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / PART_ROWS), F.ceil(F.sum("grams") / PART_GRAMS)).alias("parts"))
    placed = sized.join(parts, "component").select("component", "first", "size", "parts")
    whole = texts.join(placed, F.col("id") == F.col("first"))
    met = block_pairs(whole, "component", "first", F.col("parts"))
    return in_groups(met.select("group", "first", "size", "part", "inside", "text")).mapInArrow(
        lambda batches: _verify(batches, n, similarity), "first long, links long, leader long")


def _verify(batches: Iterable[pa.RecordBatch], n: int,
            similarity: float) -> Iterator[pa.RecordBatch]:
    """Exact similarity of all pairs of each group, from shared n-grams."""
    for table, ends in whole_groups(batches, rows=256):
        out = []
        for start, end in zip(np.append(0, ends[:-1]), ends):
            group = table.slice(start, end - start)
            _, once = np.unique(group.column("first").to_numpy(), return_index=True)
            group = group.take(pa.array(once)).combine_chunks()
            first, size, part = (group.column(c).to_numpy() for c in ("first", "size", "part"))
            document, grams = _grams(group.column("text").combine_chunks(), n)
            counts = np.bincount(document, minlength=len(first))
            shared = _shared(document, grams, len(first))
            linked = shared / (counts[:, None] + counts - shared) >= similarity
            np.fill_diagonal(linked, False)
            left, right = np.nonzero(np.triu(linked))
            labels = np.arange(len(first))
            merge_labels(labels, left, right)
            if not group.column("inside")[0].as_py():  # pairs inside a part have a group of their own
                linked &= part[:, None] != part
            out.append((first, linked @ size, first[labels]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                         ["first", "links", "leader"])


def _shared(document: np.ndarray, grams: np.ndarray, count: int) -> np.ndarray:
    """How many n-grams each two documents share, by products of narrow 0/1 matrices."""
    _, column, seen = np.unique(grams, return_inverse=True, return_counts=True)
    common = seen > 1
    number = np.cumsum(common) - 1
    keep = common[column]
    document, column = document[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    document, column = document[order], column[order]
    shared = np.zeros((count, count))
    width = 4096
    for low in range(0, int(common.sum()), width):
        at, to = np.searchsorted(column, [low, low + width])
        part = np.zeros((count, min(width, int(common.sum()) - low)), np.float32)
        part[document[at:to], column[at:to] - low] = 1
        shared += part @ part.T
    return shared
