"""SentencePiece encoding with merge dropout, and decoding back to the same text.

A byte-pair vocabulary merges the best-scored neighbouring pieces of a text
until none can merge. Each candidate merge waits on an agenda; with dropout a
share of them is skipped when its turn comes, so one text has many
segmentations. Whether a merge is skipped is a keyed hash of the seed, the
document, its copy, the word's place in it, and the merge's place and piece. So
every occurrence of a word is varied on its own; the same seed always gives
the same pieces, and another seed other ones.

No piece of the vocabulary has a space after another character, so words are
merged on their own, each with the spaces before it. A block of text merges
its distinct words without dropout first. An occurrence that skips none of its
word's merges has the same pieces; all others are merged again with their own
skips. Words are merged together, one merge of every word at a time, in NumPy;
words longer than ``LONG`` use the agenda directly.

Decoding gives back every text exactly. Characters outside the vocabulary
become byte pieces, and so does the mark that stands for a space.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskline.llm.words import blocks, mix, powers, text_array

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
LONG = 60
_NONE = np.int64(1) << 62
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """What merging and decoding need of a vocabulary; a few megabytes whatever the input."""

    size: int
    characters: np.ndarray  # piece of each code point, or size + code point
    pairs: np.ndarray       # left * size + right, sorted
    merged: np.ndarray      # the piece that each pair makes
    ranks: np.ndarray       # of pieces by score, best first
    data: np.ndarray        # the pieces' bytes
    offsets: np.ndarray
    bytes: np.ndarray       # piece of each byte


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece BPE model with byte pieces; the default lies in ``TOKENIZER_DIR``."""
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    size = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
               for i in range(size)]
    normal = {name: i for i, name in enumerate(names) if not special[i] and not model.is_byte(i)}
    byte = np.array([model.piece_to_id(f"<0x{i:02X}>") for i in range(256)])
    characters = np.arange(0x110000, dtype=np.int64) + size
    characters[:128] = byte[:128]
    for name, i in normal.items():
        if len(name) == 1 and name != SPACE:
            characters[ord(name)] = i
    characters[ord(" ")] = normal[SPACE]
    pairs = {normal[name[:cut]] * size + normal[name[cut:]]: i for name, i in normal.items()
             for cut in range(1, len(name)) if name[:cut] in normal and name[cut:] in normal}
    keys = np.array(sorted(pairs), np.int64)
    ranks = np.empty(size, np.int64)
    ranks[np.argsort([-model.get_score(i) for i in range(size)], kind="stable")] = np.arange(size)
    raw = [b"" if special[i] else bytes([int(name[3:5], 16)]) if model.is_byte(i)
           else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    return Vocabulary(size, characters, keys, np.array([pairs[k] for k in keys.tolist()]), ranks,
                      np.frombuffer(b"".join(raw), np.uint8),
                      np.cumsum([0, *map(len, raw)]), byte)


def encode(documents: DataFrame, vocabulary: Vocabulary, seed: int = 0, dropout: float = DROPOUT,
           id_column: str = "doc_id", text_column: str = "text",
           copy_column: str | None = None) -> DataFrame:
    """``id_column`` and ``pieces array<int>`` of every row.

    A null text has null pieces, an empty text none. The id only varies the
    segmentation, so null and repeated ids are fine. ``copy_column`` numbers
    the copies of a document, which then differ in their pieces; without it
    equal rows get equal pieces. Only the named columns are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    texts = documents.select(F.col(id_column).cast("long").alias("id"),
                             F.col(text_column).alias("text"),
                             (F.col(copy_column) if copy_column else F.lit(0)).cast("long")
                             .alias("copy"))
    return texts.mapInArrow(lambda batches: _encode(batches, shared.value, seed, dropout),
                            "id long, pieces array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id") -> DataFrame:
    """``encoded`` rows with the ``text`` that their pieces came from; null pieces give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return encoded.select(F.col(id_column).alias("id"), "pieces").mapInArrow(
        lambda batches: _decode(batches, shared.value), "id long, pieces array<int>, text string",
    ).withColumnRenamed("id", id_column)


def _encode(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, seed: int,
            dropout: float) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        texts = block.column("text")
        ids, copies = (block.column(c).fill_null(0).to_numpy() for c in ("id", "copy"))
        pieces, ends = encode_texts(texts.fill_null("").to_pylist(), ids, vocabulary, seed, dropout,
                                    copies)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                         pa.array(pieces, pa.int32()), mask=texts.is_null())
        yield pa.RecordBatch.from_arrays([block.column("id"), lists], ["id", "pieces"])


def encode_texts(texts: list[str], ids: np.ndarray, vocabulary: Vocabulary, seed: int = 0,
                 dropout: float = DROPOUT,
                 copies: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts, one after another, and where each text's pieces end."""
    sizes = np.array([len(t) + 1 if t else 0 for t in texts])
    ends = np.cumsum(sizes)
    codes = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64), ends
    blank = codes == 32
    heads = blank.copy()
    heads[1:] &= ~blank[:-1]
    heads[(ends - sizes)[sizes > 0]] = True
    starts = np.flatnonzero(heads)
    lengths = np.diff(starts, append=len(codes))
    hashes = np.add.reduceat((codes + np.uint64(1)) * powers(_BASE, len(codes)), starts)
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    hashes = mix(hashes * powers(inverse, len(codes))[starts])
    _, once, word = np.unique(hashes, return_index=True, return_inverse=True)

    def merged(at: np.ndarray, keys: np.ndarray,
               share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``_merge_words`` of the words at these places of ``starts``."""
        own = lengths[at]
        places = np.repeat(starts[at] - np.cumsum(own) + own, own) + np.arange(own.sum())
        return _merge_words(vocabulary.characters[codes[places]], own, keys, vocabulary, share)

    if dropout:
        document = np.searchsorted(ends, starts, "right")
        place = np.arange(len(starts)) - np.searchsorted(starts, ends - sizes)[document]
        rows = mix(ids.astype(np.uint64))
        if copies is not None:
            rows = mix(rows + copies.astype(np.uint64))
        keys = mix(rows[document] + place.astype(np.uint64), seed)
        once = once[lengths[once] <= LONG]
        shared = np.full(word.max() + 1, -1)
        shared[word[once]] = np.arange(len(once))
        word = shared[word]
    pieces, counts, merges = merged(once, np.zeros(len(once), np.uint64), 0)
    if dropout:
        again = np.flatnonzero(_varied(word, keys, merges, len(once), dropout))
        more, more_counts, _ = merged(again, keys[again], dropout)
        word[again] = len(once) + np.arange(len(again))
        pieces, counts = np.append(pieces, more), np.append(counts, more_counts)
    begins = np.cumsum(counts) - counts
    counts = counts[word]
    total = np.cumsum(counts)
    pieces = pieces[np.repeat(begins[word] - total + counts, counts) + np.arange(counts.sum())]
    last = np.searchsorted(starts, ends)
    return _byte_pieces(pieces, np.append(0, total)[last], vocabulary)


def _byte_pieces(pieces: np.ndarray, ends: np.ndarray,
                 vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters outside the vocabulary by a piece for each of their bytes."""
    outside = np.flatnonzero(pieces >= vocabulary.size)
    if not len(outside):
        return pieces, ends
    raw = [chr(c).encode() for c in (pieces[outside] - vocabulary.size).tolist()]
    counts = np.ones(len(pieces), np.int64)
    counts[outside] = [len(r) for r in raw]
    total = np.append(0, np.cumsum(counts))
    out = np.repeat(pieces, counts)
    out[out >= vocabulary.size] = vocabulary.bytes[np.frombuffer(b"".join(raw), np.uint8)]
    return out, total[ends]


def _merge(left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The piece that each pair makes, or -1."""
    pair = left * vocabulary.size + right
    at = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
    fits = (vocabulary.pairs[at] == pair) & (left < vocabulary.size) & (right < vocabulary.size)
    return np.where(fits, vocabulary.merged[at], -1)


def _skipped(keys: np.ndarray, place: np.ndarray, piece: np.ndarray, dropout: float) -> np.ndarray:
    drawn = mix(keys + (place.astype(np.uint64) << np.uint64(32)) + piece.astype(np.uint64))
    return (drawn >> np.uint64(11)) < np.uint64(dropout * (1 << 53))


def _varied(word: np.ndarray, keys: np.ndarray, merges: np.ndarray, words: int,
            dropout: float) -> np.ndarray:
    """Which occurrences skip a merge of their word, or have no word merged in advance (-1)."""
    of, place, piece = merges[:, np.argsort(merges[0], kind="stable")]
    sizes = np.append(np.bincount(of, minlength=words), 0)
    begins = np.cumsum(sizes) - sizes
    counts = sizes[word]
    occurrence = np.repeat(np.arange(len(word)), counts)
    at = np.arange(len(occurrence)) + np.repeat(begins[word] - np.cumsum(counts) + counts, counts)
    varied = word < 0
    varied[occurrence[_skipped(keys[occurrence], place[at], piece[at], dropout)]] = True
    return varied


def _merge_words(symbols: np.ndarray, lengths: np.ndarray, keys: np.ndarray,
                 vocabulary: Vocabulary,
                 dropout: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Final pieces of every word, how many each has, and the merges of the short words.

    A merge is a column of word, place and merged piece.
    """
    merges = [np.zeros((3, 0), np.int64)]
    if not len(symbols):
        return symbols, np.zeros(len(lengths), np.int64), merges[0]
    word = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    long = np.flatnonzero(lengths > LONG)
    starts = np.cumsum(lengths) - lengths
    for w in long:
        places, pieces = merge_by_agenda(symbols[starts[w]:starts[w] + lengths[w]], keys[w],
                                         vocabulary, dropout)
        done.append((np.full(len(pieces), w), places, pieces))
    short = (lengths <= LONG)[word]
    symbols, word, place = symbols[short], word[short], place[short]

    def candidates(at: np.ndarray) -> np.ndarray:
        """Order of the merge at each place with the next, and the piece it makes, in one number."""
        after = np.minimum(at + 1, len(symbols) - 1)
        piece = _merge(symbols[at], symbols[after], vocabulary)
        real = (piece >= 0) & (word[at] == word[after]) & (after > at)
        if dropout:
            real &= ~_skipped(keys[word[at]], place[at], piece, dropout)
        return np.where(real, (vocabulary.ranks[piece] << 26) + (place[at] << 20), _NONE)

    by_rank = np.argsort(vocabulary.ranks)
    agenda = candidates(np.arange(len(symbols))) if len(symbols) else np.zeros(0, np.int64)
    while len(symbols):
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(heads, append=len(word))
        best = np.minimum.reduceat(agenda, heads)
        open_ = np.repeat(best < _NONE, sizes)
        if not open_.all():
            done.append((word[~open_], place[~open_], symbols[~open_]))
        chosen = (agenda == np.repeat(best, sizes)) & open_
        symbols[chosen] = by_rank[agenda[chosen] >> 26]
        merges.append(np.stack([word[chosen], place[chosen], symbols[chosen]]))
        gone = np.zeros(len(symbols), bool)
        gone[1:] = chosen[:-1]
        stay = open_ & ~gone
        symbols, word, place, agenda = symbols[stay], word[stay], place[stay], agenda[stay]
        changed = chosen[stay]
        changed[:-1] |= changed[1:].copy()
        new = np.flatnonzero(changed)
        if len(new):
            agenda[new] = candidates(new)
    word, place, symbols = (np.concatenate(x) for x in zip(*done))
    order = np.argsort((word << 32) + place)
    return symbols[order], np.bincount(word, minlength=len(lengths)), np.hstack(merges)


def merge_by_agenda(symbols: np.ndarray, key: np.uint64, vocabulary: Vocabulary,
                    dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and pieces of one word, merging the best candidate on a heap at a time."""
    pieces: list[int | None] = symbols.tolist()
    end = len(pieces)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    known = dict(zip(vocabulary.pairs.tolist(), vocabulary.merged.tolist())) if end > 10_000 else None
    ranks = vocabulary.ranks

    def made(left: int, right: int) -> int:
        if left >= vocabulary.size or right >= vocabulary.size:
            return -1
        pair = left * vocabulary.size + right
        if known is not None:
            return known.get(pair, -1)
        at = int(np.searchsorted(vocabulary.pairs, pair))
        found = at < len(vocabulary.pairs) and vocabulary.pairs[at] == pair
        return int(vocabulary.merged[at]) if found else -1

    def candidate(at: int) -> tuple[int, int, int, int, int] | None:
        if at < 0 or after[at] >= end:
            return None
        left, right = pieces[at], pieces[after[at]]
        piece = made(left, right)
        return (int(ranks[piece]), at, left, right, piece) if piece >= 0 else None

    agenda = [c for c in map(candidate, range(end)) if c]
    heapq.heapify(agenda)
    while agenda:
        _, at, left, right, piece = heapq.heappop(agenda)
        if pieces[at] != left or after[at] >= end or pieces[after[at]] != right:
            continue  # one side has merged meanwhile
        if dropout and _skipped(np.array([key]), np.array([at]), np.array([piece]), dropout)[0]:
            continue
        gone = after[at]
        pieces[at], pieces[gone] = piece, None
        after[at] = after[gone]
        if after[at] < end:
            before[after[at]] = at
        for c in (candidate(before[at]), candidate(at)):
            if c:
                heapq.heappush(agenda, c)
    left = np.array([i for i, piece in enumerate(pieces) if piece is not None])
    return left, np.array([pieces[i] for i in left.tolist()], np.int64)


def _decode(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(vocabulary.offsets)
    for batch in batches:
        step = 256
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            lists = part.column("pieces")
            counts = np.diff(lists.offsets.to_numpy())
            pieces = lists.flatten().to_numpy()
            sizes = lengths[pieces]
            total = np.append(0, np.cumsum(sizes))
            data = vocabulary.data[np.repeat(vocabulary.offsets[pieces] - total[:-1], sizes)
                                   + np.arange(total[-1])]
            ends = np.append(0, np.cumsum(counts))
            offsets = total[ends]
            first = np.zeros(len(data), bool)
            first[offsets[:-1][counts > 0]] = True  # the space that encoding put in front
            text = text_array(data[~first], offsets - np.append(0, np.cumsum(counts > 0)))
            if lists.null_count:
                text = pa.array(text.to_pylist(), mask=lists.is_null().to_numpy(False))
            yield pa.RecordBatch.from_arrays([part.column("id"), lists, text],
                                             ["id", "pieces", "text"])
