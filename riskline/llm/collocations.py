"""Phrases whose words occur together far more often than apart, by language.

Texts are folded to lower case and cut into pieces at punctuation. A first pass
counts word pairs in a sketch of fixed size, whose counts can only be too high.
In the second, every word starts a suffix of up to five words that ends before a
rare pair. Equal suffixes of a block of text are counted before they travel, and
suffixes are routed through the cluster by their two leading words; very common
ones are cut further by the words that follow, so no task holds all of them.

Each task then orders its suffixes by a multikey quicksort: rows are compared with a
pivot one word at a time, into smaller, equal and larger parts. The size of an
equal part is the phrase's count, and parts too small to hold a frequent phrase
are given up. Only frequent phrases are compared with their parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.groups import whole_groups
from riskline.llm.words import (
    Words, blocks, mix, ranges, split_words, text_array, text_buffer)
from riskline.sources.tables import stored

#: Words in the longest phrase.
LONGEST = 5
#: Occurrences that a phrase needs.
LEAST = 100
#: Suffixes ordered at once; more only where one leading pair has more.
ROWS = 1 << 17
#: Cells of the sketch of word pairs, one bit each once counted, and of a slice of it.
CELL_BITS = 28
SLICE_BITS = 20
#: Pairs a task holds before it sends what it has counted.
HELD = 1 << 22

_UPPER = range(ord("A"), ord("Z") + 1)
#: Bytes as they are compared: lower case, and every mark that ends a piece as a line feed.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[list(_UPPER)] += 32
_FOLDED[list(b".,;:!?\n\x0b\x0c\r")] = 10
#: Words hold no tab, which leaves room below them for a separator that sorts first.
_RAISED = np.arange(256, dtype=np.uint8)
_RAISED[:9] += 1
_LOWERED = np.arange(256, dtype=np.uint8)
_LOWERED[1:10] -= 1
_LOWERED[0] = 32


def _pairs(block: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, what stands for each alone and with the next word, and where a piece goes on."""
    data, offsets = text_buffer(block.column("text"))
    words = split_words(text_array(_FOLDED[data], offsets))
    piece = np.cumsum(words.data == 10)[words.starts]
    document = words.document
    goes_on = np.append((piece[1:] == piece[:-1]) & (document[1:] == document[:-1]), False)
    language = block.column("language").to_numpy().view(np.uint64)[document]
    alone = mix(words.hashes ^ language, 1)
    return words, alone, mix(alone ^ np.roll(words.hashes, -1), 2), goes_on


def _partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each cell of the pair sketch is met, slice by slice."""
    def counted() -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(held), return_counts=True)
        cuts = np.flatnonzero(np.diff(cells >> SLICE_BITS, prepend=-1))
        parts = [[part.tobytes() for part in np.split(values, cuts[1:])][:len(cuts)] for values in (
            (cells & ((1 << SLICE_BITS) - 1)).astype(np.uint32),
            np.minimum(counts, 255).astype(np.uint8))]
        return pa.RecordBatch.from_arrays(
            [pa.array((cells[cuts] >> SLICE_BITS).astype(np.int32)),
             *(pa.array(part, pa.binary()) for part in parts)], ["slice", "cells", "counts"])

    held: list[np.ndarray] = []
    for block in blocks(batches, "text"):
        _, _, pairs, goes_on = _pairs(block)
        held.append((pairs[goes_on] >> np.uint64(64 - CELL_BITS)).astype(np.int64))
        if sum(map(len, held)) > HELD:
            yield counted()
            held = []
    if held:
        yield counted()


def _full_cells(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """A bit for each cell of a slice: whether all partial counts add up to ``least``."""
    at, total = None, np.zeros(1 << SLICE_BITS, np.int64)

    def full() -> pa.RecordBatch:
        bits = zlib.compress(np.packbits(total >= least).tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([bits], pa.binary())],
                                          ["slice", "bits"])

    for batch in batches:
        for number, cells, counts in zip(*(batch.column(name).to_pylist() for name in (
                "slice", "cells", "counts"))):
            if number != at:
                if at is not None:
                    yield full()
                at, total = number, np.zeros(1 << SLICE_BITS, np.int64)
            total[np.frombuffer(cells, np.uint32)] += np.frombuffer(counts, np.uint8)
    if at is not None:
        yield full()


def _common_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """The bits of all cells that may hold a pair of words met ``least`` times."""
    merged = (texts.mapInArrow(_partial_counts, "slice int, cells binary, counts binary")
              .repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(lambda batches: _full_cells(batches, min(least, 255)),
                          "slice int, bits binary"))
    bits = np.zeros((1 << (CELL_BITS - SLICE_BITS), 1 << (SLICE_BITS - 3)), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["slice"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return bits.ravel()


def _suffixes(batches: Iterable[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Suffixes of each block of texts with their counts, and words and texts as shorter rows.

    A row of two or more words is a suffix, up to the first rare pair. One of a
    single word counts that word wherever it stands, and one without words
    counts all words.
    """
    for block in blocks(batches, "text"):
        words, alone, pairs, goes_on = _pairs(block)
        count = len(words.starts)
        if not count:
            continue
        cell = pairs >> np.uint64(64 - CELL_BITS)
        goes_on &= (common[cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7)))) & 1 == 1
        final = np.flatnonzero(~goes_on)
        last = np.minimum(final[np.searchsorted(final, np.arange(count))],
                          np.arange(count) + LONGEST - 1)
        # All words in a row, a zero after each.
        sizes = words.ends - words.starts
        places = np.cumsum(sizes + 1) - sizes - 1
        joined = _RAISED[words.data[np.minimum(ranges(words.starts, sizes + 1),
                                               len(words.data) - 1)]]
        joined[places + sizes] = 0
        pair = np.flatnonzero(goes_on)
        _, one, times = np.unique(alone, return_index=True, return_counts=True)
        held = np.flatnonzero(np.diff(words.first))
        document = words.document
        start = np.concatenate([places[pair], places[one], np.zeros(len(held), np.int64)])
        size = np.concatenate([(places + sizes)[last[pair]] - places[pair], sizes[one],
                               np.zeros(len(held), np.int64)])
        of = pa.array(np.concatenate([document[pair], document[one], held]))
        route = np.concatenate([pairs[pair].view(np.int64), alone[one].view(np.int64),
                                block.column("language").to_numpy()[held]])
        counted = pa.table({
            "route": route, "lang": block.column("lang").take(of),
            "suffix": text_array(joined[ranges(start, size)], np.append(0, np.cumsum(size))),
            "rows": np.concatenate([np.ones(len(pair), np.int64), times, np.diff(words.first)[held]]),
        }).group_by(["route", "lang", "suffix"], use_threads=False).aggregate([("rows", "sum")])
        yield from counted.rename_columns(["route", "lang", "suffix", "rows"]).combine_chunks(
            ).to_batches()


def equal_parts(keys: np.ndarray, sizes: np.ndarray, weights: np.ndarray, starts: np.ndarray,
                least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of rows, a key at a time, without parts lighter than ``least``.

    ``keys`` has a row for each suffix, with -1 after its last word, and
    ``starts`` the first row of each part to begin with. Yields the number of
    equal keys, one row of each part that is equal in so many, and the sum of
    its ``sizes``. All parts are split at once, each round by a pivot of its own.
    """
    row = np.arange(len(keys))
    depth = np.zeros(len(starts), np.int64)
    while len(row):
        lengths = np.diff(np.append(starts, len(row)))
        part = np.repeat(np.arange(len(starts)), lengths)
        key = keys[row, depth[part]]
        pivot = key[starts + lengths // 2]
        side = part * 3 + (key > pivot[part]) + (key >= pivot[part])
        order = np.argsort(side, kind="stable")
        row, side = row[order], side[order]
        starts = np.flatnonzero(np.append(True, side[1:] != side[:-1]))
        heavy = np.add.reduceat(weights[row], starts) >= least
        equal = side[starts] % 3 == 1
        depth = depth[side[starts] // 3] + equal
        found = heavy & equal & (keys[row[starts], depth - equal] >= 0)
        counts = np.add.reduceat(sizes[row], starts)
        for level in np.unique(depth[found]).tolist():
            at = found & (depth == level)
            yield level, row[starts[at]], counts[at]
        go_on = np.where(equal, found & (depth < keys.shape[1]), heavy)
        kept = np.repeat(go_on, np.diff(np.append(starts, len(row))))
        row, depth = row[kept], depth[go_on]
        lengths = np.diff(np.append(starts, len(side)))[go_on]
        starts = np.cumsum(lengths) - lengths


def _frequent(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of one range of routed suffixes, and those that the next range may share."""
    for table, ends in whole_groups(batches, "route", ROWS):
        sizes = table.column("rows").to_numpy()
        weights = sizes.copy()
        suffixes = table.column("suffix").combine_chunks()
        starts = np.append(0, ends[:-1])
        # A range may end within a route: what its outermost suffixes begin with is never given up.
        for start, end in {(starts[0], ends[0]), (starts[-1], ends[-1])}:
            edge = suffixes.slice(start, end - start)
            for outer in pc.min_max(edge).values():
                weights[start + pc.index(edge, outer).as_py()] += least
        heavy = np.add.reduceat(weights, starts) >= least
        kept = np.flatnonzero(np.repeat(heavy, ends - starts))
        if not len(kept):
            continue
        lengths = (ends - starts)[heavy]
        table = table.take(pa.array(kept))
        suffixes = table.column("suffix").combine_chunks()
        words = pc.split_pattern(suffixes, "\0")
        of = words.offsets.to_numpy()
        codes = words.flatten().dictionary_encode().indices.to_numpy()
        inside = np.diff(of)
        blank = pc.binary_length(suffixes).to_numpy() == 0
        keys = np.full((len(kept), LONGEST + 2), -1, np.int64)
        keys[:, 0] = table.column("lang").combine_chunks().dictionary_encode().indices.to_numpy()
        keys[:, 1] = np.where(blank, 0, np.minimum(inside, 2))
        keys[np.repeat(np.arange(len(kept)), inside), 2 + ranges(np.zeros_like(inside), inside)] = codes
        text, offsets = text_buffer(suffixes)
        breaks = np.append(np.flatnonzero(text == 0), len(text))
        for level, row, counts in equal_parts(keys, sizes[kept], weights[kept],
                                              np.cumsum(lengths) - lengths, least):
            length = level - 2
            right = (length == keys[row, 1]) if length < 2 else (keys[row, 1] == 2)
            if length < 0 or not right.any():
                continue
            row, counts = row[right], counts[right]
            start = offsets[row]
            end = start if not length else np.minimum(
                breaks[np.minimum(np.searchsorted(breaks, start) + length - 1, len(breaks) - 1)],
                offsets[row + 1])
            size = end - start
            yield pa.RecordBatch.from_arrays(
                [table.column("lang").take(pa.array(row)).combine_chunks(),
                 text_array(_LOWERED[text[ranges(start, size)]], np.append(0, np.cumsum(size))),
                 pa.array(np.full(len(row), length, np.int32)), pa.array(counts)],
                ["lang", "phrase", "length", "count"])


def frequent_phrases(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``length`` and ``count`` of phrases that occur ``least`` times or more.

    Phrases have up to ``LONGEST`` words joined by one space. The phrase without words
    counts all words of its language. Null texts have none; a null ``lang`` is ``und``.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.where(F.length("text") > 0).select(
        "text", lang.alias("lang"), F.xxhash64(lang).alias("language"))
    common = documents.sparkSession.sparkContext.broadcast(_common_pairs(texts, least))
    suffixes = texts.mapInArrow(lambda batches: _suffixes(batches, common.value),
                                "route long, lang string, suffix string, rows long")
    return (suffixes.repartitionByRange("route", "suffix").sortWithinPartitions("route")
            .mapInArrow(lambda batches: _frequent(batches, least),
                        "lang string, phrase string, length int, count long")
            .groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | (F.col("length") == 0)))


def collocations(documents: DataFrame, count: int = 2000, least: int = LEAST) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of each language's best.

    ``a`` counts the phrase of two to five words, ``l`` and ``r`` its two parts at the
    cut that scores lowest (the earliest of equals), and ``n`` all words of the language.
    The score, ``floor(1000 * a * n / (l * r))``, tells how much more often the parts
    meet than by chance. Phrases that only occur inside a longer frequent one are left
    out. Ties go to the more frequent phrase, then by UTF-8 bytes. ``documents`` needs
    ``text`` and ``lang``; repeated rows count each time, and no text gives no rows.
    """
    phrases = stored(frequent_phrases(documents, least), "phrases")
    candidates = phrases.where("length > 1").withColumnRenamed("count", "a")
    words = F.split("phrase", " ")
    inner = candidates.where("length > 2").select("lang", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("length") - 1), " "),
        F.array_join(F.slice(words, F.lit(2), F.col("length") - 1), " "))).alias("phrase"), "a")
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = candidates.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    cuts = own.select("lang", "phrase", "a", F.explode(
        F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"), words.alias("words")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"))
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    total = phrases.where("length = 0").select("lang", F.col("count").alias("n"))
    exact = {name: f"CAST({name} AS DECIMAL(15,0))" for name in ("a", "l", "r", "n")}
    score = F.expr("CAST(1000 AS DECIMAL(4,0)) * ({a} * {n}) div ({l} * {r})".format(**exact))
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(
        total, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.select("lang", "phrase", "best.*").withColumn(
        "rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= count).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
