"""Language identification by mixture inference over character n-grams.

Training counts the letter trigrams of every labelled text by language. A
document is then a mixture: each of its words comes from one language, with
the probability that its trigrams have there. Expectation-maximisation
estimates the share of each language. Sets of the leading languages compete
by penalised likelihood, so a further language is only reported if its words
need it. Sets grow until no larger one can win. The prediction is the language with the largest share of the chosen
set.

The model is ``BUCKETS`` floats for each language, whatever the corpus; it is
fitted from all labelled rows and is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.groups import in_groups, whole_groups
from riskline.llm.words import blocks, mix

BUCKETS = 1 << 16
SLICE = 1 << 10
SMOOTHING = 0.5
ROUNDS = 8
#: Log-likelihood that one more language must gain for each doubling of the words.
PENALTY = 1.0
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Log-probability of each hashed trigram in each language."""

    languages: list[str]
    weights: np.ndarray


def fit(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language; without any the model is empty."""
    texts = labelled.select(F.col(lang_column).cast("string").alias("lang"),
                            F.col(text_column).alias("text")).dropna()
    counts = in_groups(
        texts.mapInArrow(_counts, "lang string, slice int, counts binary")
        .withColumn("group", F.xxhash64("lang", "slice"))
    ).mapInArrow(_added, "lang string, slice int, counts binary").collect()
    languages = sorted({row["lang"] for row in counts})
    total = np.full((len(languages), BUCKETS), SMOOTHING)
    for row in counts:
        at = row["slice"] * SLICE
        total[languages.index(row["lang"]), at:at + SLICE] += np.frombuffer(row["counts"], np.int64)
    return LanguageModel(languages, np.log(total / total.sum(1, keepdims=True)).astype(np.float32))


def predict(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """``id_column``, ``lang_pred``, ``score``, ``languages`` and ``shares`` of each row.

    ``languages`` are the chosen set, largest share first; ``lang_pred`` is
    the first and ``score`` its share. Null texts, texts without letters and
    an empty model give ``und`` with score 0. Only the two named columns are
    read; ids may be null or repeat.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select(F.col(id_column).cast("long").alias("id"),
                             F.col(text_column).alias("text"))
    return texts.mapInArrow(
        lambda batches: _predict(batches, shared.value),
        "id long, lang_pred string, score double, languages array<string>, shares array<double>",
    ).withColumnRenamed("id", id_column)


def identified(documents: DataFrame, model: LanguageModel,
               text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose language can be told; null texts and those without letters go.

    Rows pass through unchanged, whatever their columns. An empty model can
    judge no row and keeps all.
    """
    if not model.languages:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def known(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_column):
            found, _ = infer(block.column(text_column).to_pylist(), shared.value)
            yield block.take(pa.array(found))

    return documents.mapInArrow(known, documents.schema)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter trigrams, the first of each word, and the document of each word."""
    lowered = [(text or "").lower() + " " for text in texts]
    ends = np.cumsum([len(text) for text in lowered])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    code = np.where(letter, codes, 0).astype(np.uint64)
    before = np.append(np.uint64(0), code[:-1])
    earlier = np.where(before > 0, np.append(np.uint64(0), before[:-1]), np.uint64(0))
    # A word's trigrams end at its letters and at the character after it.
    part = letter | (before > 0)
    grams = mix((earlier << np.uint64(42)) + (before << np.uint64(21)) + code) % np.uint64(BUCKETS)
    starts = letter & (before == 0)
    words = np.flatnonzero(starts)
    return (grams[part].astype(np.int64), (np.cumsum(part) - 1)[words],
            np.searchsorted(ends, words, "right"))


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of the partition's texts by language, in slices."""
    counts: dict[str, np.ndarray] = {}
    for block in blocks(batches, "text"):
        grams, words, document = _trigrams(block.column("text").to_pylist())
        names, code = np.unique(block.column("lang").to_numpy(zero_copy_only=False).astype(str),
                                return_inverse=True)
        of = np.repeat(code[document], np.diff(words, append=len(grams)))
        for i, name in enumerate(names.tolist()):
            found = np.bincount(grams[of == i], minlength=BUCKETS)
            counts[name] = counts[name] + found if name in counts else found
    for name, total in counts.items():
        parts = [part.tobytes() for part in total.astype(np.int64).reshape(-1, SLICE)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(parts)), pa.array(range(len(parts)), pa.int32()),
             pa.array(parts, pa.binary())], ["lang", "slice", "counts"])


def _added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the counts of each language and slice."""
    for table, ends in whole_groups(batches, rows=256):
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)
        starts = np.append(0, ends[:-1])
        sums = np.add.reduceat(counts.reshape(-1, SLICE), starts)
        yield pa.RecordBatch.from_arrays(
            [*(table.column(c).take(pa.array(starts)).combine_chunks() for c in ("lang", "slice")),
             pa.array([row.tobytes() for row in sums], pa.binary())], ["lang", "slice", "counts"])


def _mixture(odds: np.ndarray, starts: np.ndarray, shares: np.ndarray,
             rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each document after so many rounds, and the log-likelihood before the last."""
    sizes = np.diff(starts, append=len(odds))
    for _ in range(rounds):
        joint = odds * np.repeat(shares, sizes, axis=0)
        total = joint.sum(1)
        shares = np.add.reduceat(joint / total[:, None], starts) / sizes[:, None]
    return shares, np.add.reduceat(np.log(total), starts)


def infer(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have letters, and the share of each language in those."""
    grams, words, document = _trigrams(texts)
    found = np.unique(document)
    count = len(model.languages)
    if not len(found) or not count:
        return found[:0], np.zeros((0, count))
    logs = np.add.reduceat(model.weights.T[grams], words).astype(np.float64)
    odds = np.exp(np.maximum(logs - logs.max(1, keepdims=True), -60))
    starts = np.searchsorted(document, found)
    before, _ = _mixture(odds, starts, np.full((len(found), count), 1 / count), ROUNDS - 1)
    full, fit_ = _mixture(odds, starts, before, 1)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    sizes = np.diff(starts, append=len(document))
    # The likelihood is concave in the shares, so no mixture fits better than this.
    most = fit_ + sizes * np.log((full / before).max(1))
    best, chosen = np.full(len(found), -np.inf), full.copy()
    for languages in range(1, count + 1):
        penalty = PENALTY * (languages - 1) * np.log2(sizes + 1)
        undecided = most - penalty > best
        if not undecided.any():
            break
        at = np.flatnonzero(undecided)
        shares = np.where(rank[at] < languages, full[at] + 1e-9, 0)
        shares, fit_ = _mixture(odds[np.repeat(undecided, sizes)], np.cumsum(sizes[at]) - sizes[at],
                                shares / shares.sum(1, keepdims=True), 1 if languages == 1 else 3)
        fit_ -= penalty[at]
        better = fit_ > best[at]
        best[at[better]] = fit_[better]
        chosen[at[better]] = shares[better]
    return found, chosen


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        found, shares = infer(block.column("text").to_pylist(), model)
        names: list[list[str]] = [[] for _ in range(block.num_rows)]
        parts: list[list[float]] = [[] for _ in range(block.num_rows)]
        for at, row in zip(found.tolist(), shares):
            order = [i for i in np.argsort(-row, kind="stable").tolist() if row[i] > 0]
            names[at] = [model.languages[i] for i in order]
            parts[at] = [min(float(row[i]), 1.0) for i in order]
        yield pa.RecordBatch.from_arrays([
            block.column("id"), pa.array([n[0] if n else UNKNOWN for n in names]),
            pa.array([p[0] if p else 0.0 for p in parts], pa.float64()),
            pa.array(names, pa.list_(pa.string())), pa.array(parts, pa.list_(pa.float64())),
        ], ["id", "lang_pred", "score", "languages", "shares"])
