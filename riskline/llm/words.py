"""Words of whole texts as NumPy arrays, read straight from Arrow string buffers.

A word is a maximal run of characters other than space and the controls
0x09 to 0x0D, unchanged. Texts are UTF-8 and those separators are single
bytes, so words are found on bytes, a block of documents at a time. Null
texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once; only a single longer document makes a larger block.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_KEYS = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_KEYS[list(SEPARATORS)] = 0
_SOLID = _BYTE_KEYS != 0
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 .. count-1, modulo 2^64; the longest run so far is kept."""
    if len(_powers.get(base, ())) < count:
        run = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        run[0] = 1
        _powers[base] = np.cumprod(run, dtype=np.uint64)
    return _powers[base][:count]


def mix(values: np.ndarray, key: int = 0) -> np.ndarray:
    """Each 64-bit value scrambled by a bijection chosen by ``key``."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (key + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start .. start+size-1`` of each range, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Words(NamedTuple):
    """Words of a block of documents."""

    data: np.ndarray    # the texts' bytes
    starts: np.ndarray  # of each word in data
    ends: np.ndarray    # exclusive
    first: np.ndarray   # first word of each document, then the number of words
    hashes: np.ndarray  # 64 bits a word

    @property
    def document(self) -> np.ndarray:
        """Index of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold at most ``limit`` bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def split_words(column: pa.Array) -> Words:
    """The words of every text in ``column``."""
    data, offsets = text_buffer(column)
    solid = _SOLID[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    before[offsets] = False
    after[offsets] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _hashes(data, starts, ends))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word's bytes, in strips so that wide arrays stay short."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(int(np.searchsorted(ends, low + BLOCK_BYTES, "right")), at + 1)
        strip = _BYTE_KEYS[data[low:ends[to - 1]]]
        strip *= powers(_MULTIPLIER, len(strip))
        places = starts[at:to] - low
        out[at:to] = np.add.reduceat(strip, places)
        out[at:to] *= powers(_INVERSE, len(strip))[places]
        at = to
    return mix(out)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that start at each word; none near the end.

    Runs may cross documents; callers keep those that fit their document.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_MULTIPLIER, len(hashes)), out=total[1:])
    return mix((total[length:] - total[:-length]) * powers(_INVERSE, count))


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column over UTF-8 ``data`` cut at ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    ).cast(pa.string())


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each document's words under the mask ``keep``, joined by one space."""
    count = len(words.data)
    offsets = np.zeros(len(words.first), np.int64)
    if not keep.any():
        return text_array(np.zeros(0, np.uint8), offsets)
    at = np.flatnonzero(keep)
    document = words.document[at]
    follows = np.append(document[1:] == document[:-1], False)
    edges = np.zeros(count + 2, np.int8)
    edges[words.starts[at]] = 1
    edges[words.ends[at] + follows] -= 1
    data = words.data.copy()
    data[words.ends[at][follows]] = 32
    sizes = np.bincount(document, words.ends[at] - words.starts[at] + follows,
                        len(words.first) - 1).astype(np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return text_array(data[np.cumsum(edges[:count], dtype=np.int8).astype(bool)], offsets)
