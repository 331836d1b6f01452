"""Find personal data: fixed formats first, then identifiers in the contexts those appear in.

Fixed formats (mail addresses, IP addresses, payment cards, phone numbers) are
precise but miss identifiers of unknown form. They are the first seeds, together with
random strings: long ones that mix letters and digits, as keys and tokens do. The
contexts of seeds, the two words before them, become lexical patterns. Patterns and the instances they
introduce form a graph: a pattern is trusted as far as its instances are
known, an instance as far as its patterns are trusted. Words with digits that
follow a trusted pattern are identifiers, and introduce further patterns,
until no new pattern has enough trusted instances. A random string that no trusted
pattern introduces, such as a checksum in passing, is not reported.

Texts are searched in one pass. Only the mentions found travel on; the graph
holds each pattern with each instance once, and is summed before it is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.words import blocks
from riskline.sources.tables import stored

KINDS = ("email", "ip", "card", "phone")
LEARNED = "identifier"
ROUNDS = 3
#: Trusted instances that a pattern needs, and the least trust of patterns and instances.
SUPPORT = 5
TRUST = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")
#: Quotes, brackets and marks that stand around an identifier.
_AROUND = "\"'`()[]{}<>,;:.!?"
_RANDOM = re.compile(r"(?=(?:[^0-9]*[0-9]){4})(?=(?:[^A-Za-z]*[A-Za-z]){4})[A-Za-z0-9+/_=-]{20,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards so that long words cost no more."""
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all fixed formats, by start and then kind, in code points."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p) < 4 and int(p or 0) < 256
                         for p in (part.lstrip("0") for part in m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fixed formats and words with digits, each with the two words before it."""
    for block in blocks(batches, "text"):
        rows = []
        for key, text in zip(block.column("id").to_pylist(), block.column("text").to_pylist()):
            known = fixed_spans(text)
            if not known and not _DIGIT.search(text):
                continue
            words = [word.span() for word in _WORD.finditer(text)]
            starts = [start for start, _ in words]

            def mention(kind: int, start: int, end: int, seed: bool) -> tuple:
                at = bisect_left(starts, start)
                before = [text[a:min(b, start)].lower() for a, b in words[max(at - 2, 0):at]]
                return (key, kind, start, end, text[start:end],
                        " ".join(before) if len(before) == 2 else None, seed)

            rows += [mention(kind, start, end, True) for start, kind, end in known]
            at = 0
            for start, end in words:
                if not _DIGIT.search(text, start, end):
                    continue
                while at < len(known) and known[at][2] <= start:
                    at += 1
                if any(k[0] < end and start < k[2] for k in known[at:at + len(KINDS)]):
                    continue
                word = text[start:end]
                start, word = end - len(word.lstrip(_AROUND)), word.strip(_AROUND)
                rows.append(mention(len(KINDS), start, start + len(word),
                                    _RANDOM.fullmatch(word) is not None))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_()))],
                ["id", "kind", "start", "end", "instance", "pattern", "seed"])


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern`` of every context that mostly introduces trusted identifiers.

    Trust of a pattern is the mean trust of its distinct instances, one
    unknown instance added; a seed is known, another instance
    has the trust of its best pattern. A pattern counts from ``SUPPORT``
    distinct trusted instances on, whether known or found by other patterns.
    Its trust is settled ``rounds`` rounds later, as patterns would otherwise
    go on raising their own unknown instances. The search ends when all are.
    """
    edges = stored(mentions.where("pattern IS NOT NULL").groupBy("pattern", "instance").agg(
        F.max("seed").alias("known")), "pattern-graph")
    known = edges.groupBy("instance").agg(F.max("known").alias("known")).where("known")
    edges = stored(edges.drop("known").join(known, "instance", "left").select(
        "pattern", "instance", F.coalesce("known", F.lit(False)).alias("known")), "known-graph")
    totals = stored(edges.groupBy("pattern").agg(
        F.count_if("known").alias("seeds"), F.count("*").alias("total")), "pattern-totals")
    unknown = edges.where(~F.col("known")).select("pattern", "instance")
    patterns = stored(totals.where(F.col("seeds") >= SUPPORT).select(
        "pattern", (F.col("seeds") / (F.col("total") + 1)).alias("score"), F.lit(1).alias("age")),
        "pattern-trust")
    while patterns.where(F.col("age") < rounds).head(1):
        trust = unknown.join(patterns, "pattern").groupBy("instance").agg(
            F.max("score").alias("trust"))
        gained = unknown.join(trust, "instance").groupBy("pattern").agg(
            F.sum("trust").alias("gain"), F.count_if(F.col("trust") >= TRUST).alias("found"))
        settled = F.col("age") >= rounds
        patterns = stored(
            totals.join(gained, "pattern", "left").join(patterns, "pattern", "left")
            .where(F.col("age").isNotNull()
                   | (F.col("seeds") + F.coalesce("found", F.lit(0)) >= SUPPORT))
            .select("pattern", F.when(settled, F.col("score")).otherwise(
                (F.col("seeds") + F.coalesce("gain", F.lit(0.0))) / (F.col("total") + 1))
                .alias("score"),
                F.when(settled, F.col("age")).otherwise(F.coalesce("age", F.lit(0)) + 1)
                .alias("age")), "pattern-trust")
    return patterns.where(F.col("score") >= TRUST).select("pattern")


def personal_data(documents: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id_column``, ``spans`` and ``learned`` of each row.

    Both are arrays of ``start, kind, end`` in code points, end exclusive, by
    start and kind: ``spans`` of the fixed formats, whose kinds are places in
    ``KINDS``, and ``learned`` of identifiers found by context. Null and empty
    texts have none, nor do rows with a null id. Rows that repeat an id are
    copies of one document. Only the two named columns are read.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"),
                             F.col(text_column).alias("text"))
    mentions = stored(texts.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        _mentions, "id long, kind int, start long, end long, instance string, "
        "pattern string, seed boolean"),
        "mentions").drop_duplicates(["id", "kind", "start", "end"])
    known = mentions.where(F.col("kind") < len(KINDS))
    learned = mentions.where(F.col("kind") == len(KINDS)).join(
        trusted_patterns(mentions), "pattern", "left_semi")
    span = F.struct("start", "kind", "end")
    found = known.select("id", "start", "kind", "end").unionByName(
        learned.select("id", "start", "kind", "end")).groupBy("id").agg(
        F.array_sort(F.collect_list(span)).alias("all"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return texts.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce(F.filter("all", lambda x: x["kind"] < len(KINDS)), none).alias("spans"),
        F.coalesce(F.filter("all", lambda x: x["kind"] >= len(KINDS)), none).alias("learned"))
