"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are inner products. Vectors are lifted to one norm (a further component
takes what is missing to the largest), so a window of scores around an anchor is
an annulus of distances, and the triangle inequality holds.

Rows are arranged in a tree in the manner of GNAT. Split points are chosen far
apart from a sample of bounded size, and every row goes to the nearest one, twice over.
Each split point stores the range of its distances to the rows under every
sibling. A sibling whose range cannot meet the annulus is left out, and every
row of the leaves that remain is compared exactly.

A first visit to each anchor's own leaf finds rows that narrow the annulus for the
rest. Large leaves, of many equal vectors too, are dealt into parts that are searched apart.
An anchor travels once to a leaf with the windows of all its positives, which share its scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.groups import in_groups, whole_groups
from riskline.llm.vectors import equal_lengths, matrix
from riskline.sources.tables import stored

#: Split points of a node; leaves are its square.
ARITY = 16
#: Rows from which split points are chosen.
SAMPLE = 2048
#: Numbers in the vectors of a leaf's rows, and in those of its visitors, that meet in one task.
#: Both sides are copied once for each part of the other, so small parts cost many copies.
PART_NUMBERS = 2 ** 20
#: Scores held at once.
SCORES = 2 ** 21
#: Error allowed for distances, as a part of the longest vector, so that rounding leaves no row out.
SLACK = 1e-6

_FOUND = "anchor long, slot long, vec_id long, score double"


class Tree(NamedTuple):
    """Split points for vectors of one length, and the ranges of distances they store."""

    norm: float           # of the longest vector
    points: np.ndarray    # of the root, then of each of its children
    low: np.ndarray       # node, split point, sibling: least distance to the rows below it
    high: np.ndarray

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.norm ** 2 - (rows ** 2).sum(1), 0)
        return np.column_stack([rows, np.sqrt(rest)])

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """From each lifted row to each split point, by row, node and point."""
        points = self.points.reshape(-1, rows.shape[1])
        squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
        return np.sqrt(np.maximum(squares, 0)).reshape(len(rows), *self.points.shape[:2])

    def leaves(self, distances: np.ndarray) -> np.ndarray:
        """The leaf that each row belongs to."""
        first = distances[:, 0].argmin(1)
        return first * ARITY + distances[np.arange(len(first)), first + 1].argmin(1)

    def meets(self, distances: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """For each row and leaf, whether the leaf may hold distances from ``near`` to ``far``."""
        slack = SLACK * self.norm
        open_ = np.empty(distances.shape, bool)
        for node in range(distances.shape[1]):
            to = distances[:, node, :, None]
            least = np.maximum(self.low[node] - to, to - self.high[node]).max(1)
            most = (to + self.high[node]).min(1)
            open_[:, node] = (least <= far[:, None] + slack) & (most >= near[:, None] - slack)
        return (open_[:, 0, :, None] & open_[:, 1:]).reshape(len(distances), -1)


def _far_apart(rows: np.ndarray) -> np.ndarray:
    """``ARITY`` rows, each the farthest from those before it; repeated where there are fewer."""
    chosen = [rows[0]]
    nearest = np.full(len(rows), np.inf)
    while len(chosen) < ARITY:
        nearest = np.minimum(nearest, ((rows - chosen[-1]) ** 2).sum(1))
        chosen.append(rows[nearest.argmax()])
    return np.array(chosen)


def grow_trees(vectors: DataFrame) -> dict[int, Tree]:
    """A tree for each vector length, from at most ``SAMPLE`` rows and two passes over all of them.

    What reaches the driver is the sample, one norm for each length, and two
    distances for each pair of siblings. Lengths outside the sample are missing.
    """
    length = F.size("vector")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    norms = {size: float(np.sqrt(top)) for size, top in
             vectors.groupBy(length).agg(F.max(square)).collect()}
    sample: dict[int, list] = {}
    for row in vectors.select("vector").orderBy(F.xxhash64("id", "vector"), "id").limit(SAMPLE).collect():
        sample.setdefault(len(row["vector"]), []).append(row["vector"])
    trees = {}
    shape = (ARITY + 1, ARITY, ARITY)
    for size, rows in sample.items():
        bare = Tree(norms[size], np.zeros((0, ARITY, size + 1)), np.zeros(shape), np.zeros(shape))
        lifted = bare.lifted(np.array(rows))
        root = _far_apart(lifted)
        nearest = ((lifted[:, None] - root) ** 2).sum(2).argmin(1) if len(root) else np.zeros(0)
        below = [_far_apart(lifted[nearest == i] if (nearest == i).any() else root[i:i + 1])
                 for i in range(ARITY)]
        trees[size] = bare._replace(points=np.array([root, *below]))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in equal_lengths(batches):
            rows = matrix(batch.column("vector"))
            if rows.shape[1] not in trees:
                continue
            tree = trees[rows.shape[1]]
            far = tree.distances(tree.lifted(rows))
            leaf = tree.leaves(far)
            low, high = ranges.setdefault(
                rows.shape[1], (np.full(shape, np.inf), np.full(shape, -np.inf)))
            for node, child, of in [(np.zeros_like(leaf), leaf // ARITY, far[:, 0]),
                                    (leaf // ARITY + 1, leaf % ARITY,
                                     far[np.arange(len(leaf)), leaf // ARITY + 1])]:
                np.minimum.at(low.transpose(0, 2, 1), (node, child), of)
                np.maximum.at(high.transpose(0, 2, 1), (node, child), of)
        for size, (low, high) in ranges.items():
            node, point, child = np.nonzero(low <= high)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
                np.full(len(node), size), node, point, child,
                low[node, point, child], high[node, point, child])],
                ["size", "node", "point", "child", "low", "high"])

    met = vectors.mapInArrow(
        measured, "size long, node long, point long, child long, low double, high double"
    ).groupBy("size", "node", "point", "child").agg(F.min("low"), F.max("high")).collect()
    for size, tree in trees.items():
        tree.low.fill(np.inf)
        tree.high.fill(-np.inf)
    for size, node, point, child, low, high in met:
        trees[size].low[node, point, child] = low
        trees[size].high[node, point, child] = high
    return trees


def _leaf_numbers(batches: Iterable[pa.RecordBatch], trees: dict[int, Tree]) -> Iterator[pa.RecordBatch]:
    """Each row with its leaf; vectors without a tree share one for each length."""
    for batch in equal_lengths(batches):
        rows = matrix(batch.column("vector"))
        leaf = np.zeros(len(rows), np.int64)
        if rows.shape[1] in trees:
            tree = trees[rows.shape[1]]
            leaf = tree.leaves(tree.distances(tree.lifted(rows)))
        yield batch.append_column("leaf", pa.array(rows.shape[1] * ARITY ** 2 + leaf))


def _other_leaves(batches: Iterable[pa.RecordBatch], trees: dict[int, Tree]) -> Iterator[pa.RecordBatch]:
    """Each anchor once for every other leaf that its windows of scores may reach into."""
    for batch in equal_lengths(batches, "vector", "slots"):
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            rows = matrix(part.column("vector"))
            if rows.shape[1] not in trees:
                continue
            tree = trees[rows.shape[1]]
            # A question is lifted by nothing: its distance then depends on the product alone.
            asked = np.column_stack([rows, np.zeros(len(rows))])
            square = (rows ** 2).sum(1) + tree.norm ** 2
            near, far = (np.sqrt(np.maximum(square - 2 * ends, 0)) for ends in (
                matrix(part.column("highs")).max(1), matrix(part.column("lows")).min(1)))
            meets = tree.meets(tree.distances(asked), near, far)
            own = part.column("leaf").to_numpy() - rows.shape[1] * ARITY ** 2
            meets[np.arange(len(rows)), own] = False
            row, leaf = np.nonzero(meets)
            visits = part.take(pa.array(row))
            yield visits.set_column(visits.schema.get_field_index("leaf"), "leaf",
                                    pa.array(rows.shape[1] * ARITY ** 2 + leaf))


def _visit(rows: DataFrame, asked: DataFrame, count: int, same: bool) -> DataFrame:
    """The best of each leaf for each window of the anchors that visit it, part by part."""
    def parts(side: DataFrame, name: str) -> DataFrame:
        length = F.greatest(F.floor(F.col("leaf") / ARITY ** 2), F.lit(32))
        return side.groupBy("leaf").agg(F.count("*").alias("rows")).select(
            "leaf", F.ceil(F.col("rows") * length / PART_NUMBERS).cast("int").alias(name))

    sizes = parts(rows, "parts").join(parts(asked, "turns"), "leaf")

    def dealt(side: DataFrame, own: str, other: str, *windows: str) -> DataFrame:
        return side.join(sizes, "leaf").select(
            "leaf", "id", "label", "vector", *windows, F.pmod(F.xxhash64("id"), own).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    met = dealt(asked, "turns", "parts", "slots", "lows", "highs").unionByName(
        dealt(rows, "parts", "turns"), allowMissingColumns=True)
    return in_groups(met.withColumn("group", F.xxhash64("leaf", "parts", "turns")).drop(
        "leaf", "parts", "turns")).mapInArrow(lambda batches: _best(batches, count, same), _FOUND)


def _best(batches: Iterable[pa.RecordBatch], count: int, same: bool) -> Iterator[pa.RecordBatch]:
    """The ``count`` highest scores within each window, of the anchor's label or of others."""
    for table, ends in whole_groups(batches):
        ids, labels = (table.column(name).to_numpy() for name in ("id", "label"))
        question = np.array(table.column("slots").is_valid())
        slots, lows, highs = (table.column(name).combine_chunks() for name in ("slots", "lows", "highs"))
        vectors = table.column("vector").combine_chunks()
        for start, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
            asks = start + np.flatnonzero(question[start:end])
            held = start + np.flatnonzero(~question[start:end])
            if not len(asks) or not len(held):
                continue
            candidates = matrix(vectors.take(pa.array(held)))
            step = max(SCORES // len(held), 1)
            for some in (asks[at:at + step] for at in range(0, len(asks), step)):
                scores = matrix(vectors.take(pa.array(some))) @ candidates.T
                scores[((labels[some][:, None] == labels[held]) != same)
                       | (ids[some][:, None] == ids[held])] = np.nan
                chosen = pa.array(some)
                windows = slots.take(chosen)
                owner = np.repeat(np.arange(len(some)), np.diff(windows.offsets.to_numpy()))
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                slot, low, high = (column.flatten().to_numpy() for column in (
                    windows, lows.take(chosen), highs.take(chosen)))
                for turn in range(place.max(initial=-1) + 1):
                    now = np.flatnonzero(place == turn)
                    ask, at, found = _highest(
                        scores if len(now) == len(some) else scores[owner[now]],
                        low[now], high[now], ids[held], count)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                        ids[some[owner[now[ask]]]], slot[now[ask]], ids[held[at]], found)],
                        ["anchor", "slot", "vec_id", "score"])


def _highest(scores: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray,
             count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``count`` best of each row from ``low`` to ``high``."""
    fits = (scores >= low[:, None]) & (scores <= high[:, None])
    full = np.flatnonzero(fits.sum(1) > 4 * count)
    if len(full):
        inside = np.where(fits[full], scores[full], -np.inf)
        least = np.partition(inside, -count, axis=1)[:, -count]
        fits[full] &= scores[full] >= least[:, None]
    row, at = np.nonzero(fits)
    found = scores[row, at]
    order = np.lexsort((ids[at], -found, row))
    row, at, found = row[order], at[order], found[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[keep], at[keep], found[keep]


def _search(rows: DataFrame, trees: dict[int, Tree], asked: DataFrame, count: int,
            same: bool) -> DataFrame:
    """``anchor``, ``slot``, ``rank``, ``vec_id`` and ``score`` of each window's best."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    nearby = stored(_visit(rows, asked, count, same), "own-leaves")
    enough = nearby.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") == count).groupBy(F.col("anchor").alias("id")).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("least"))
    narrowed = asked.join(enough, "id", "left").selectExpr(
        "id", "label", "vector", "leaf", "slots",
        "transform(slots, (slot, i) -> greatest(get(lows, i), least[slot])) AS lows", "highs")
    visits = stored(narrowed.mapInArrow(lambda batches: _other_leaves(batches, trees),
                                        narrowed.schema), "visits")
    found = nearby.unionByName(_visit(rows, visits, count, same))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least: tuple[int, int] = (3, 10), most: tuple[int, int] = (9, 10)) -> DataFrame:
    """Rows ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``id``, ``label`` and a ``vector`` of whole numbers as doubles, whose
    products stay below 2^53 and are exact. An anchor's positives are its best rows of
    the same label. For each, the best rows of other labels are returned whose score
    lies between the fractions ``least`` and ``most`` of the positive's. Ties go to the smaller id.
    Rows with the anchor's own id are no candidates, nor are vectors of another length.
    Rows with a null label take no part. Of rows that repeat an id, the one with the
    smallest label and vector counts. Fewer candidates are all returned.
    """
    single = stored(vectors.where("label IS NOT NULL").groupBy("id").agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select(
        "id", "row.*"), "vectors")
    trees = grow_trees(single)
    rows = stored(single.mapInArrow(
        lambda batches: _leaf_numbers(batches, trees),
        "id long, label long, vector array<double>, leaf long"), "leaves")
    anchors = rows.where(is_anchor)
    whole = anchors.selectExpr("*", "array(0L) AS slots", "array(double('-Infinity')) AS lows",
                               "array(double('Infinity')) AS highs")
    found = stored(_search(rows, trees, whole, positives, True), "positives")
    near = found.select(F.col("anchor").alias("id"), F.col("vec_id").alias("slot"),
                        F.col("score").cast("long").alias("positive_score"))
    # The whole numbers within the window; below a score of 0 there is none.
    low = f"(positive_score * {least[0]} + {least[1] - 1}) div {least[1]}"
    high = f"positive_score * {most[0]} div {most[1]}"
    windows = near.where("positive_score >= 0").selectExpr(
        "id", "slot", f"CAST({low} AS DOUBLE) AS low", f"CAST({high} AS DOUBLE) AS high",
    ).where("low <= high").groupBy("id").agg(
        F.collect_list(F.struct("slot", "low", "high")).alias("windows"))
    asked = stored(anchors.join(windows, "id").selectExpr(
        "id", "label", "vector", "leaf", "windows.slot AS slots", "windows.low AS lows",
        "windows.high AS highs"), "windows")
    best = _search(rows, trees, asked, negatives, False)
    return best.join(near, (best["anchor"] == near["id"]) & (best["slot"] == near["slot"])).select(
        F.col("anchor").alias("anchor_id"), best["slot"].alias("positive_id"), "rank",
        F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").cast("long").alias("negative_score"))
