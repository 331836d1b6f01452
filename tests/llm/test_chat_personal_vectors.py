"""Chat templates, personal data and vector searches. All chat turns and identifiers are made up."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from riskline.llm.chat import (
    conversation_digests, example_texts, formatted_texts, prefix_examples, unescaped)
from riskline.llm.nearest import nearest_products
from riskline.llm.personal_data import KINDS, fixed_spans, personal_data
from riskline.llm.top_k import top_products
from riskline.llm.vectors import finite_vectors


def test_each_reply_is_an_example_with_all_before_it(spark):
    said = [(1, 0, "user", "hi </turn> &lt; <turn assistant>"), (1, 1, "assistant", "yes & no"),
            (1, 2, "user", None), (1, 3, "assistant", "bye"), (2, 0, "user", "alone"),
            (None, None, None, None)]
    examples = prefix_examples(
        spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    assert examples.count() == len(said)
    full = example_texts(examples).orderBy("turn").collect()
    assert [unescaped(r["text"][r["loss_start"]:r["loss_end"]]) for r in full] == ["yes & no", "bye"]
    assert full[1]["text"].startswith(full[0]["text"])
    assert full[0]["text"].count("<turn ") == 2
    read = {r["conv_id"]: r for r in conversation_digests(formatted_texts(examples)).collect()}
    assert [read[i]["n_turns"] for i in (1, 2, None)] == [4, 1, 1]
    assert [read[i]["loss_chars"] for i in (1, 2, None)] == [11, 0, 0]
    assert read[1]["formatted_chars"] == len(full[0]["text"]) + len(full[1]["text"])
    turns = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in said if conv == 1)
    assert read[1]["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert read[1]["loss_sha256"] == hashlib.sha256(b"yes & nobye").hexdigest()


def test_fixed_formats():
    text = ("é a.b@c.de, x@y 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111-1111-1111-1112 "
            "+44 (20) 7946-0958 +12 " + "9" * 3000)
    assert [(KINDS[kind], text[start:end]) for start, kind, end in fixed_spans(text)] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("phone", "+44 (20) 7946-0958")]
    assert [k for _, k, _ in fixed_spans("card: 4111 1111 1111 1111.")] == [2]
    assert fixed_spans("0" * 5000 + ".1.1.1") == [(0, 1, 5006)]  # longer than int() reads


def test_contexts_of_known_identifiers_find_new_ones(spark):
    rows = [(i, f"please write to user{i}@example.com today") for i in range(30)]
    rows += [(100, "please write to member-20417 today"), (101, "there were only member-20417 left"),
             (102, None), (103, ""), (None, "please write to member-20417"), rows[0]]
    found = {r["doc_id"]: r for r in personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[0]["spans"]] == [(16, 0, 33)]
    assert [tuple(s) for s in found[100]["learned"]] == [(16, 4, 28)]
    assert all(not found[i]["spans"] and not found[i]["learned"] for i in (101, 102, 103, None))


def test_random_strings_teach_the_words_before_secrets(spark):
    # Made-up keys. A checksum elsewhere is a random string too, but in no context of its own.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    rows = [f'set {"x" * 300} token = "{key * 3}" here' for key in keys]
    rows += ['set the token = "k7" here', f"the file {keys[0][::-1]} is whole", "version 2.0 of it"]
    found = personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    learned = {r["doc_id"]: [rows[r["doc_id"]][s["start"]:s["end"]] for s in r["learned"]]
               for r in found.collect()}
    assert learned == {i: [key * 3] for i, key in enumerate(keys)} | {40: ["k7"], 41: [], 42: []}


def test_identifiers_of_any_length_are_found_after_words_of_any_length(spark):
    # Made-up numbers.
    before = f"customer {'number' * 40}"
    rows = [f"{before} user{i}@example.com today" for i in range(30)]
    rows += [f"{before} 7 today", f"{before} {'9a' * 500} today"]
    found = {r["doc_id"]: r["learned"] for r in personal_data(
        spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert [len(found[i]) for i in (0, 30, 31)] == [0, 1, 1]
    assert found[31][0]["end"] - found[31][0]["start"] == 1000


def test_found_identifiers_introduce_further_patterns(spark):
    # Made up: each context shares identifiers with the next one.
    contexts = ["write to", "customer number", "account reference", "policy holder"]
    rows = [f"please write to user{i}@example.com today" for i in range(900)]
    for at, shared in enumerate((240, 60, 15)):
        rows += [f"the {c} id-{at}{i:04} today" for c in contexts[at:at + 2] for i in range(shared)]
    rows += ["the badge of id-999999 today", "some other id-999999 today"]
    found = personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    learned = {r["doc_id"] for r in found.where("size(learned) > 0").collect()}
    assert learned == set(range(900, len(rows) - 2))


def vectors(spark):
    """Random vectors, many copies of one, and rows that take no part."""
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 400)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, []), (None, rows[0][1]),
           (904, [1.0]), (920, [float("inf")] * 8)]
    return dict(rows), finite_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))


def test_searches_find_the_largest_products(spark):
    _, table = vectors(spark)
    known = {r["id"]: np.array(r["vector"]) for r in table.collect()}
    assert len(known) == 401 and known.pop(904).tolist() == [1.0]
    expected = {q: sorted((-(known[q] * v).sum(), i) for i, v in known.items() if i != q)[:20]
                for q in known if q % 20 == 0}
    whole = table.withColumn("vector", F.transform("vector", lambda x: F.floor(64 * x).cast("double")))
    exact = {q: [] for q in expected}
    for r in top_products(whole, F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        exact[r["query_id"]].append((-r["score"], r["vec_id"]))
    ints = {i: np.floor(64 * v) for i, v in known.items()}
    assert exact == {q: sorted((-(ints[q] * v).sum(), i) for i, v in ints.items() if i != q)[:20]
                     for q in exact}
    near = nearest_products(table, F.col("id") % 20 == 0).collect()
    assert len(near) == 20 * len(expected)
    hits = sum(any(r["vec_id"] == i for _, i in expected[r["query_id"]]) for r in near)
    assert hits >= 0.9 * len(near)


def test_vectors_of_every_length_are_searched(spark):
    _, table = vectors(spark)
    longer = table.where("id < 30").selectExpr("id + 1000 AS id", "concat(vector, vector) AS vector")
    for search in (top_products, nearest_products):
        found = search(table.unionByName(longer), F.col("id").isin(0, 1000)).collect()
        assert sorted(r["query_id"] for r in found) == [0] * 20 + [1000] * 20
        assert all((r["query_id"] < 1000) == (r["vec_id"] < 1000) for r in found)


def test_small_and_empty_tables_return_all_candidates(spark):
    _, table = vectors(spark)
    few = table.where("id < 5")
    for search in (top_products, nearest_products):
        assert search(few, F.col("id") == 0).count() == 4
        assert search(few.where(F.lit(False)), F.col("id") == 0).count() == 0
