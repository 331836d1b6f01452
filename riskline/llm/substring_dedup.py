"""Remove passages that an earlier document already holds, to the word.

A window is ``length`` consecutive words of one document. Every word covered
by a window whose word sequence also starts in a document with a smaller id
is removed; windows are judged on the input, not on what is left of it.

Two passes over the texts:

1. *Count-min prefilter.* Each window is counted under its anchor, the run of
   ``ANCHOR`` words inside it with the least hash. Windows that repeat share
   their anchor, and neighbouring windows mostly have the same one, so about
   one entry for twenty words stands for all windows. Each partition sends a
   sparse count-min sketch of its anchors' documents; the sketches are added
   up slice by slice. Counts can only be too high, so no repeat is lost.
2. *Exact grouping.* Only windows estimated to be in two documents or more are
   grouped by a 96-bit hash of their words to find the first document of each.

The merged sketch is the only thing broadcast: one bit a cell, so
``cells / 8`` bytes whatever the input. It filters best with a few cells for
each anchor (a twentieth of the corpus' words); a fuller sketch lets more
windows through to the exact pass, which costs shuffle but changes no result.

A window common to very many documents is first settled inside each block of
about a megabyte of text: later documents of the block drop it there, and one
row for the block goes on. No key gathers a row for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.words import (
    Words, blocks, joined_words, mix, run_hashes, split_words)

WINDOW = 50
ANCHOR = 8
#: Cells of the sketch in each of its two rows; a bit each when merged.
CELLS = 1 << 28
ROWS = 2
SLICE = 1 << 20
#: Anchors a task holds before it sends what it has as one partial sketch.
HELD = 1 << 22


def remove_repeated_passages(documents: DataFrame, length: int = WINDOW, cells: int = CELLS,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: id, ``n_words``, ``n_removed``, ``kept_text``.

    ``kept_text`` holds the remaining words joined by one space. Null and
    empty texts have no words. A document with a null id is compared with
    nothing and stays whole. Rows that repeat an id are copies of one
    document and get equal results; they never remove each other's words.
    Only the two named columns are read, so others may have any names.
    """
    if length < ANCHOR:
        raise ValueError(f"A window has at least {ANCHOR} words.")
    texts = documents.select(F.col(id_column).cast("long").alias("id"),
                             F.col(text_column).alias("text"))
    known = texts.where("id IS NOT NULL AND text IS NOT NULL")
    sketch = documents.sparkSession.sparkContext.broadcast(_repeated_cells(known, length, cells))
    windows = known.mapInArrow(
        lambda batches: _candidates(batches, length, sketch.value, cells),
        "key long, key2 int, id long, start int, length int, removed boolean")
    owner = F.min("id").over(Window.partitionBy("key", "key2"))
    removed = (
        windows.withColumn("owner", owner)
        .where("removed OR owner < id")
        .groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
        .select("id", "spans.start", "spans.length")
    )
    return texts.join(removed, "id", "left").mapInArrow(
        lambda batches: _kept(batches, length),
        "id long, n_words long, n_removed long, kept_text string",
    ).withColumnRenamed("id", id_column)


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that fit their document, and the anchors of those windows."""
    low = run_hashes(words.hashes, ANCHOR)
    width = length - ANCHOR + 1
    size = 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if width > size:
        low = np.minimum(low[:size - width], low[width - size:])
    ends = np.repeat(words.first[1:], np.diff(words.first))[:len(low)]
    fits = np.flatnonzero(ends - np.arange(len(low)) >= length)
    return fits, low[fits]


def _cells(anchors: np.ndarray, row: int, cells: int) -> np.ndarray:
    return mix(anchors, row + 1) % np.uint64(cells)


def _repeated_cells(texts: DataFrame, length: int, cells: int) -> np.ndarray:
    """For each row of the sketch a bit map of the cells that count two documents or more."""
    partial = texts.mapInArrow(lambda batches: _partial_sketches(batches, length, cells),
                               "slice int, cells binary")
    merged = (partial.repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(_merged_slices, "slice int, bits binary"))
    bits = np.zeros((ROWS * -(-cells // SLICE), SLICE // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["slice"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return bits.reshape(ROWS, -1)


def _partial_sketches(batches: Iterable[pa.RecordBatch], length: int,
                      cells: int) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    for block in blocks(batches, "text"):
        words = split_words(block.column("text"))
        fits, anchors = _anchors(words, length)
        ids = block.column("id").to_numpy()[words.document[fits]]
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (ids[1:] != ids[:-1])
        pairs = np.unique(np.rec.fromarrays([anchors[new], ids[new]]))
        held.append(pairs["f0"])
        if sum(map(len, held)) > HELD:
            yield _sketch(np.concatenate(held), cells)
            held = []
    if held:
        yield _sketch(np.concatenate(held), cells)


def _sketch(anchors: np.ndarray, cells: int) -> pa.RecordBatch:
    """The touched cells by slice; a cell stands twice if it counts two or more."""
    slices, parts = [], []
    for row in range(ROWS):
        found, counts = np.unique(_cells(anchors, row, cells), return_counts=True)
        found = np.repeat(found, np.minimum(counts, 2))
        number = (found // np.uint64(SLICE)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(number, prepend=-1))
        offsets = (found % np.uint64(SLICE)).astype(np.uint32)
        slices += (number[cuts] + row * -(-cells // SLICE)).tolist()
        parts += [part.tobytes() for part in np.split(offsets, cuts[1:])][:len(cuts)]
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(parts, pa.binary())],
                                      ["slice", "cells"])


def _merged_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partial sketches of each slice, which come one after another."""
    at, counts = None, np.zeros(SLICE, np.uint8)

    def bits() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([at], pa.int32()),
             pa.array([zlib.compress(np.packbits(counts > 1).tobytes(), 1)], pa.binary())],
            ["slice", "bits"])

    for batch in batches:
        for number, cells in zip(batch.column("slice").to_pylist(), batch.column("cells")):
            if number != at:
                if at is not None:
                    yield bits()
                at, counts = number, np.zeros(SLICE, np.uint8)
            offsets, seen = np.unique(np.frombuffer(cells.as_buffer(), np.uint32),
                                      return_counts=True)
            counts[offsets] = np.minimum(counts[offsets] + seen, 2)
    if at is not None:
        yield bits()


def _runs(starts: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive places begin, and how long they are."""
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1] + 1) | (documents[1:] != documents[:-1])
    heads = np.flatnonzero(new)
    return heads, np.diff(heads, append=len(starts))


def _candidates(batches: Iterable[pa.RecordBatch], length: int, bits: np.ndarray,
                cells: int) -> Iterator[pa.RecordBatch]:
    """Windows that may repeat, once for each block and window; those settled here as runs."""
    for block in blocks(batches, "text"):
        words = split_words(block.column("text"))
        fits, anchors = _anchors(words, length)
        new = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])[:len(anchors)])
        likely = np.ones(len(new), bool)
        for row in range(ROWS):
            cell = _cells(anchors[new], row, cells)
            likely &= (bits[row][cell >> np.uint64(3)] >> (7 - (cell & np.uint64(7)))) & 1 == 1
        fits = fits[np.repeat(likely, np.diff(new, append=len(anchors)))]
        if not len(fits):
            continue
        document = words.document[fits]
        ids = block.column("id").to_numpy()[document]
        start = fits - words.first[document]
        keys = run_hashes(words.hashes, length)[fits]
        keys2 = run_hashes(mix(words.hashes, 7), length)[fits]
        order = np.lexsort((ids, keys))
        heads = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        first = np.empty(len(keys), np.int64)
        first[order] = np.repeat(ids[order][heads], np.diff(heads, append=len(keys)))
        lost = first < ids
        run, size = _runs(start[lost], document[lost])
        spread = mix(keys[lost][run], 11)
        columns = [
            np.concatenate([keys[~lost], spread]).view(np.int64),
            np.concatenate([(keys2[~lost] >> np.uint64(33)).astype(np.int32),
                            np.full(len(run), -1, np.int32)]),
            np.concatenate([ids[~lost], ids[lost][run]]),
            np.concatenate([start[~lost], start[lost][run]]).astype(np.int32),
            np.concatenate([np.ones((~lost).sum(), np.int32), size.astype(np.int32)]),
            np.arange(len(run) + (~lost).sum()) >= (~lost).sum(),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns],
                                         ["key", "key2", "id", "start", "length", "removed"])


def _kept(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The words outside all removed windows."""
    for block in blocks(batches, "text"):
        words = split_words(block.column("text"))
        starts, sizes = block.column("start"), block.column("length")
        spans = np.diff(starts.offsets.to_numpy()) if len(starts) else np.zeros(0, int)
        document = np.repeat(np.arange(len(starts)), spans)
        first = starts.flatten().to_numpy() + words.first[document]
        ends = words.first[document + 1]
        edges = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(edges, np.minimum(first, ends), 1)
        np.add.at(edges, np.minimum(first + sizes.flatten().to_numpy() + length - 1, ends), -1)
        keep = np.cumsum(edges[:-1]) == 0
        total = np.diff(words.first)
        kept = np.bincount(words.document[keep], minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [block.column("id"), pa.array(total), pa.array(total - kept),
             joined_words(words, keep)], ["id", "n_words", "n_removed", "kept_text"])
