"""Passages, lines and near copies against brute force on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskline.llm import jaccard_join
from riskline.llm.jaccard_join import least_matches, similar_documents
from riskline.llm.line_dedup import drop_lines, keep_bitmaps
from riskline.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, key long, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, a passage and a line shared by many, and odd texts."""
    draw = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    passage = " ".join(draw.choices(words, k=70))
    base = draw.choices(words, k=120)
    out: dict[int, str | None] = {}
    for i in range(120):
        body = draw.choices(words, k=draw.randrange(3, 150))
        if i % 3 == 0:
            body.insert(len(body) // 2, passage)
        if i % 10 == 1:
            body = [*base]
            body[draw.randrange(120)] = "changed"
        out[i] = " ".join(body) + "\n  A line that MANY documents hold \nshort"
    out |= {200: None, 201: "", 202: " \n\t ", 203: "one", 204: "one", 205: out[1],
            206: passage + "\x0b" + passage, 207: "\n".join(["the very same line"] * 200)}
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns named like the operators' own, a repeated row and rows without an id."""
    rows = [(i, text, 1, "x") for i, text in texts.items()]
    rows += [rows[3], (None, texts[0], None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_passages_of_earlier_documents_go(documents, texts):
    seen, expected = {}, {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), i) < i:
                gone |= set(range(at, at + 50))
        kept = [w for at, w in enumerate(words) if at not in gone]
        expected[i] = (len(words), len(gone), " ".join(kept))
    for cells in (1 << 20, 8):  # a sketch that is full everywhere changes nothing
        rows = remove_repeated_passages(documents, cells=cells).collect()
        assert len(rows) == len(texts) + 3
        assert {r[0]: tuple(r[1:]) for r in rows if r[0] is not None} == expected
        assert all(r["n_removed"] == 0 for r in rows if r["doc_id"] is None)


def test_lines_stay_in_their_first_document(documents, texts):
    owner, expected = {}, {}
    for i, text in sorted(texts.items()):
        for line in (text or "").split("\n"):
            owner.setdefault(line.strip(" \t\n\x0b\f\r").lower(), i)
    for i, text in texts.items():
        kept = [line for line in (text or "").split("\n")
                if len(key := line.strip(" \t\n\x0b\f\r").lower()) < 10 or owner[key] == i]
        expected[i] = None if text is None else "\n".join(kept)
    result = drop_lines(documents, keep_bitmaps(documents))
    assert result.columns == documents.columns
    rows = result.collect()
    assert len(rows) == len(texts) + 3
    assert {r["doc_id"]: r["text"] for r in rows if r["doc_id"] is not None} == expected


@pytest.mark.parametrize("part", [1024, 7])
def test_similar_documents_match_all_pairs(documents, texts, part, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_ROWS", part)
    grams = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        grams[i] = {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    links, group = defaultdict(int), {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in texts:
        for b in texts:
            both = len(grams[a] & grams[b])
            if a != b and both and both / len(grams[a] | grams[b]) >= 0.8:
                links[a] += 1
                group[max(top(a), top(b))] = min(top(a), top(b))
    rows = similar_documents(documents).collect()
    assert len(rows) == len(texts) + 3
    assert {r[0]: (r[1], r[2]) for r in rows if r[0] is not None} == {
        i: (top(i), links[i]) for i in texts}
    assert max(links.values()) >= 11


def test_pruning_needs_more_matches_as_more_are_compared():
    least = least_matches(0.8)
    assert list(least) == [32, 64, 96, 128]
    assert all(equal < 0.8 * seen for seen, equal in least.items())
    assert sorted(least.values()) == list(least.values())


def test_empty_tables(spark, documents):
    none = documents.where(F.lit(False))
    assert remove_repeated_passages(none).count() == 0
    assert drop_lines(none, keep_bitmaps(none)).count() == 0
    assert similar_documents(none).count() == 0
