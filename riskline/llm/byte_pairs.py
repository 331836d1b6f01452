"""Byte-pair encoding of whole texts, and decoding, with a tokenizer file of the user's.

A byte-level tokenizer never joins a visible ASCII character with white space
after it, so texts are cut there and each distinct piece is encoded once.

A text of more than ``PART`` characters is cut anywhere, and its parts are encoded
in parallel on the cluster. They are then joined pair by pair, as a tree. A cut may
have changed the tokens beside it: a window around the join is encoded again and
grows until it begins with the left side's token and ends with the right side's. Tokens that follow one
another correctly in pairs are the encoding of the whole, so the result is the
same as if the text had been encoded at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskline.llm.words import blocks, ranges, text_array, text_buffer

#: Characters of a text that are encoded as one part.
PART = 1 << 15
#: Bytes of text whose distinct pieces are encoded once.
BLOCK = 1 << 21
#: Pieces that are encoded as one text at most.
PIECES = 1024
#: Tokens of each side in the first window around a join; more bytes than any special token has.
WINDOW = 32


class BytePairs:
    """A byte-level tokenizer read from the text of its JSON file."""

    def __init__(self, definition: str, spelled: tuple[bytes, bytes] | None = None):
        self.definition = definition
        if spelled:
            self.spelled, self.sizes = np.frombuffer(spelled[0], np.uint8), np.frombuffer(spelled[1], int)
        else:
            self.spelled, self.sizes = self._spelled()
        self.starts = np.cumsum(self.sizes) - self.sizes

    def __reduce__(self):
        return _loaded, (self.definition, (self.spelled.tobytes(), self.sizes.tobytes()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        parts = json.loads(self.definition)
        before = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"]:
            raise ValueError("Only byte-level tokenizers that leave texts unchanged can be used.")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens by number, and how many each has; special tokens spell their text."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        byte = dict(zip(map(chr, [*shown, *range(256, 256 + len(hidden))]), shown + hidden))
        tokens = {number: bytes(byte[c] for c in token)
                  for token, number in self.tokenizer.get_vocab(False).items()}
        for token in json.loads(self.definition)["added_tokens"]:
            tokens[token["id"]] = token["content"].encode()
        parts = [tokens.get(number, b"") for number in range(max(tokens) + 1)]
        return np.frombuffer(b"".join(parts), np.uint8), np.array([len(part) for part in parts])

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that tokens stand for."""
        return self.spelled[ranges(self.starts[ids], self.sizes[ids])]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """Tokens of each text, with every distinct piece encoded once."""
        data, offsets = text_buffer(texts)
        visible = (data > 32) & (data < 127)
        space = (data == 32) | ((data > 8) & (data < 14))
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = visible[:-1] & space[1:]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        pieces = text_array(data, cuts).dictionary_encode()
        # Distinct pieces follow one another as in a text, wherever such a cut lies between.
        distinct, ends = text_buffer(pieces.dictionary)
        begins, closes = distinct[ends[1:-1]], distinct[ends[1:-1] - 1]
        follows = (((begins == 32) | ((begins > 8) & (begins < 14)))
                   & (closes > 32) & (closes < 127))
        follows[::PIECES] = False
        strings = np.concatenate([ends[:1], ends[1:-1][~follows], ends[-1:]]).tolist()
        found = [np.zeros(0, np.int32)]
        for at in range(0, len(strings) - 1, 32):  # a few at a time, since results are bulky
            some = strings[at:at + 33]
            found += [np.array(ids, np.int32) for ids in self.encode(
                [distinct[start:end].tobytes().decode() for start, end in zip(some, some[1:])])]
        ids = np.concatenate(found)
        first = np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")
        of = pieces.indices.to_numpy()
        sizes = np.diff(first)[of]
        total = np.append(0, np.cumsum(sizes))
        return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(cuts, offsets)].astype(np.int32)),
                                        pa.array(ids[ranges(first[:-1][of], sizes)]))

    def decode_column(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of tokens; null gives null."""
        numbers = ids.flatten().to_numpy()
        lengths = np.diff(ids.offsets.to_numpy()) if len(ids) else np.zeros(0, int)
        known = (numbers >= 0) & (numbers < len(self.sizes)) if not ids.flatten().null_count else False
        if not ids.null_count and np.all(known):
            ends = np.append(0, np.cumsum(self.sizes[numbers]))[np.append(0, np.cumsum(lengths))]
            texts = text_array(self.spell(numbers), ends)
            try:
                texts.validate(full=True)
                return texts
            except pa.ArrowInvalid:  # tokens that spell no whole characters
                pass
        texts = self.tokenizer.decode_batch(ids.fill_null([]).to_pylist(), skip_special_tokens=False)
        return pa.array(texts, pa.string(), mask=np.array(ids.is_null()))

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Tokens of two texts put together, from the tokens of each."""
        size = WINDOW
        while True:
            start = self._edge(left, max(len(left) - size, 0), -1)
            end = self._edge(right, min(size, len(right)), 1)
            window = np.concatenate([left[start:], right[:end]])
            text = self.spell(window).tobytes().decode()
            again = np.array(self.encode([text])[0], np.int32)
            # White space at the end is cut by what follows it, which the window does not hold.
            if ((not start or again[0] == left[start]) and (end == len(right) or (
                    again[-1] == right[end - 1] and not text[-1].isspace()))):
                return np.concatenate([left[:start], again, right[end:]])
            size *= 2

    def _edge(self, ids: np.ndarray, at: int, step: int) -> int:
        """The next place from ``at`` on where a token begins with a whole character."""
        while 0 < at < len(ids) and self.spelled[self.starts[ids[at]]] & 0xC0 == 0x80:
            at += step
        return at

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Tokens of all parts put together, neighbours first."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=4)
def _loaded(definition: str, spelled: tuple[bytes, bytes]) -> BytePairs:
    return BytePairs(definition, spelled)


def read_byte_pairs(path: str) -> BytePairs:
    """The tokenizer stored in the JSON file at ``path``, read on the driver."""
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())


def encode_texts(documents: DataFrame, tokenizer: BytePairs, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column`` and ``ids array<int>`` of each row's whole text.

    The tokens are those of the tokenizers library without added special tokens; a
    special token's own text in a document counts as that token. Null and empty texts have no
    tokens. Repeated rows and null ids give one row each. Only the two named columns are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    texts = documents.select(F.col(id_column).alias("id"),
                             F.coalesce(text_column, F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK):
            ids = shared.value.encode_column(block.column("text"))
            yield block.drop_columns("text").append_column("ids", ids)

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in _texts(batches):
            # Rows that repeat an id and its text have the same parts, each as often.
            copies = len(parts) // len({number for number, _ in parts})
            ids = shared.value.join_all([part for _, part in parts[::copies]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * copies), pa.array([ids] * copies, pa.list_(pa.int32()))],
                ["id", "ids"])

    short = texts.where(F.octet_length("text") <= PART).mapInArrow(encoded, f"id {kind}, ids array<int>")
    parts = texts.where(F.octet_length("text") > PART).select(
        "id", F.xxhash64("id", "text").alias("key"), "text").mapInArrow(
        _parts, f"id {kind}, key long, number int, text string")
    long = (parts.repartition("key", "number")
            .mapInArrow(encoded, f"id {kind}, key long, number int, ids array<int>")
            .repartition("key").sortWithinPartitions("key", "id", "number")
            .mapInArrow(joined, f"id {kind}, ids array<int>"))
    return short.unionByName(long).withColumnRenamed("id", id_column)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text cut into numbered parts, anywhere between two characters."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            text = row.column("text")[0].as_py()
            parts = [text[at:at + PART] for at in range(0, len(text), PART)]
            whole = row.take(pa.array(np.zeros(len(parts), np.int64)))
            yield pa.RecordBatch.from_arrays(
                [whole.column("id"), whole.column("key"),
                 pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                ["id", "key", "number", "text"])


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, list]]:
    """Id and numbered tokens of one text after the other; rows come in order."""
    at, parts = None, []
    for batch in batches:
        ids = batch.column("ids")
        for i, row in enumerate(zip(*(batch.column(name).to_pylist() for name in ("key", "id")))):
            if row != at:
                if parts:
                    yield at[1], parts
                at, parts = row, []
            parts.append((batch.column("number")[i].as_py(), ids[i].values.to_numpy()))
    if parts:
        yield at[1], parts


def decode_texts(encoded: DataFrame, tokenizer: BytePairs) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` spell, special tokens included; null gives null."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema]

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part.append_column("text", shared.value.decode_column(part.column("ids")))

    return encoded.mapInArrow(decoded, ", ".join([*fields, "text string"]))
