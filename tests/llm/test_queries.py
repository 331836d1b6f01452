"""The jobs over a folder of tables, and the pipeline, against plain Python on whole small tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from riskline.llm import queries
from riskline.llm.personal_data import passes_luhn


@pytest.fixture(scope="module")
def texts(spark, tiny):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_substring_dedup(spark, tiny, texts):
    words = {i: re.findall("[^ \\t-\\r]+", text) for i, text in texts.items()}
    first, expected = {}, {}
    for i in sorted(words):
        keep = [True] * len(words[i])
        for at in range(len(words[i]) - 49):
            if first.setdefault(tuple(words[i][at:at + 50]), i) < i:
                keep[at:at + 50] = [False] * 50
        kept = [word for word, stays in zip(words[i], keep) if stays]
        expected[i] = len(words[i]), len(words[i]) - len(kept), sha256(" ".join(kept))
    assert {tuple(r) for r in queries.substring_dedup(spark, tiny).collect()} == {
        (i, *row) for i, row in expected.items()}


def test_line_dedup(spark, tiny, texts):
    lower = {c: c + 32 for c in range(65, 91)}
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate(lower) for line in text.split("\n")]
            for i, text in texts.items()}
    holders = defaultdict(set)
    for i, lines in keys.items():
        for key in lines:
            holders[key].add(i)
    expected = set()
    for i, text in texts.items():
        kept = [line for line, key in zip(text.split("\n"), keys[i])
                if len(key) < 10 or min(holders[key]) == i]
        expected.add((i, len(keys[i]), len(keys[i]) - len(kept), sha256("\n".join(kept))))
    assert {tuple(r) for r in queries.line_dedup(spark, tiny).collect()} == expected


def test_personal_data(spark, tiny, texts):
    def digits(found):
        return re.sub("[^0-9]", "", found)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda found: all(int(part) < 256 for part in found.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+",
                 lambda found: 12 <= len(digits(found)) <= 19 and passes_luhn(digits(found))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: 9 <= len(digits(found)) <= 15),
    }
    for row in queries.found_personal_data(spark, tiny).collect():
        spans = sorted((m.start(), kind, m.end()) for kind, (name, (pattern, holds)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, texts[row["doc_id"]]) if holds(m[0]))
        counts = Counter(kind for _, kind, _ in spans)
        assert [row[f"n_{name}"] for name in kinds] == [counts[kind] for kind in range(4)]
        assert row["base_sha256"] == sha256(",".join(
            f"{list(kinds)[kind]}:{start}:{end}" for start, kind, end in spans))


def test_source_mix(spark, tiny, texts):
    rows = queries.source_mix(spark, tiny).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    taken, targets, longest = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(re.findall("[^ \\t-\\r]+", texts[r["doc_id"]]))
        assert r["taken"] <= 3 * r["size"]
        source = r["source_size"], r["target"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
        longest[source] = max(longest[source], r["size"])
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target) <= longest[s] for s, target in targets.items())


def test_language_identification(spark, tiny):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = queries.language_identification(spark, tiny).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in known}
    right = [r["lang_pred"] == known[r["doc_id"]] for r in rows if r["held_out"] and r["lang_pred"] != "und"]
    assert np.mean(right) > 0.9 and all(0 <= r["score"] <= 1 for r in rows)


def test_vector_searches(spark, tiny):
    table = {r["vec_id"]: np.array(r["embedding"], float) for r in
             spark.read.parquet(f"{tiny}/embeddings.parquet").collect()}

    def best(vectors):
        return {(q, rank, i, -score) for q in vectors if q % 20 == 0 for rank, (score, i) in enumerate(
            sorted((-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q)[:20], 1)}

    exact = {tuple(r) for r in queries.exact_top_k(spark, tiny).collect()}
    assert exact == best({i: np.floor(64 * v) for i, v in table.items()})
    near = {(r["query_id"], r["vec_id"]) for r in queries.approximate_neighbours(spark, tiny).collect()}
    expected = {(q, i) for q, _, i, _ in best(table)}
    assert len(near) == len(expected) and len(near & expected) >= 0.9 * len(expected)


def test_pipeline_keeps_one_of_each_group_whatever_the_other_columns(spark, tmp_path):
    # Made-up prose: a document, an exact copy, a near copy on one line, a text without letters.
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "field", "light") for b in
             ("ing", "ed", "er", "ly", "ness", "ful", "less", "ward", "wise", "some")]
    rng = np.random.default_rng(2)
    prose = [" ".join(rng.choice(words, 80)) for _ in range(30)]
    rows = [(i, text, "en", "web" if i % 3 else "books", i) for i, text in enumerate(prose)]
    rows += [(100, prose[0], "en", "web", 0), (101, prose[1] + " end", "en", "web", 0),
             (102, "12 34 56", "en", "web", 0), (103, None, "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix_copy int"
                          ).selectExpr("*", "mix_copy AS copy").write.parquet(f"{tmp_path}/documents.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).persist()
        seen.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    assert not seen[0] & {102, 103} and set(range(30)) <= seen[0]
    assert 101 not in seen[2] and set(range(30)) <= seen[2]
    assert docs.columns == ["doc_id", "pieces"] and docs.count() > 0
