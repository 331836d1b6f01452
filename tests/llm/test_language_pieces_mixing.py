"""Language prediction, piece round trips and source mixes."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import language_id, pieces
from riskline.llm.mixing import copies, cyclic_weights, repeated, source_sizes, source_targets

ODD_TEXTS = ["", " ", "  two  spaces ", "\n\t\n", "plain words", "a▁b ▁", "日本語 😀 é",
             "x" * 300, "abcabc " * 30, "<s> </s> <0x41>"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


def cut(texts, vocabulary, **options):
    found, ends = pieces.encode_texts(texts, np.arange(len(texts)), vocabulary, **options)
    return [part.tolist() for part in np.split(found, ends[:-1])]


def test_without_dropout_pieces_are_those_of_the_library(vocabulary):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    texts = [text for text in ODD_TEXTS if "▁" not in text]  # the library loses that mark
    assert cut(texts, vocabulary, dropout=0) == [model.encode(text) for text in texts]


def test_dropout_varies_pieces_by_seed_and_agrees_with_the_agenda(vocabulary, monkeypatch):
    texts = ["some longer words to take apart differently " * 20, *ODD_TEXTS]
    first = cut(texts, vocabulary, seed=1, dropout=0.3)
    assert first == cut(texts, vocabulary, seed=1, dropout=0.3)
    assert first != cut(texts, vocabulary, seed=2, dropout=0.3)
    monkeypatch.setattr(pieces, "LONG", 0)
    assert first == cut(texts, vocabulary, seed=1, dropout=0.3)


def test_every_occurrence_and_copy_of_a_word_is_varied_on_its_own(spark, vocabulary):
    # Made up: one word in the same place of many documents, and many times in one.
    rows = [(i, 1, "international") for i in range(400)]
    rows += [(-1, copy, "international " * 400) for copy in (1, 2, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, copy long, text string").coalesce(1)
    found = pieces.encode(documents, vocabulary, dropout=0.3, copy_column="copy").collect()
    assert len({tuple(r["pieces"]) for r in found if r["doc_id"] >= 0}) > 20
    copies = [r["pieces"] for r in found if r["doc_id"] < 0]
    assert copies[0] != copies[1] != copies[2] != copies[0]
    text = "".join(vocabulary.data[vocabulary.offsets[p]:vocabulary.offsets[p + 1]].tobytes().decode()
                   + "|" for p in copies[0])
    assert len(set(text.replace("| ", "\n").split("\n"))) > 20


def test_every_text_comes_back(spark, vocabulary):
    rows = [(i, text) for i, text in enumerate([*ODD_TEXTS, None])] + [(None, "no id"), (1, " ")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    back = pieces.decode(pieces.encode(documents, vocabulary, dropout=0.5), vocabulary)
    assert sorted(map(str, back.select("doc_id", "text").collect())) == sorted(
        map(str, documents.collect()))


def test_language_is_right_on_held_out_documents(spark, tiny):
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    model = language_id.fit(documents.where(~held_out))
    found = language_id.predict(documents.where(held_out), model).join(documents, "doc_id")
    total = found.count()
    assert total > 20
    assert found.where("lang_pred = lang").count() >= 0.97 * total


def test_mixed_and_unreadable_texts(spark):
    # Made up: two "languages" with letters of their own.
    labelled = spark.createDataFrame([("aa", "abab baba abba " * 9), ("zz", "zyzy yzyz zyyz " * 9),
                                      (None, "abab"), ("aa", None)], "lang string, text string")
    model = language_id.fit(labelled)
    assert model.languages == ["aa", "zz"]
    rows = [(1, "abba baba"), (2, "abab " * 30 + "zyzy " * 10), (3, None), (4, "12 !?"), (None, "zy")]
    found = {r["doc_id"]: r for r in language_id.predict(
        spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert found[1]["lang_pred"] == "aa" and found[1]["languages"] == ["aa"]
    assert found[2]["languages"] == ["aa", "zz"] and found[2]["score"] == pytest.approx(0.75, abs=0.02)
    assert found[3]["lang_pred"] == found[4]["lang_pred"] == "und"
    assert found[None]["lang_pred"] == "zz"
    nothing = language_id.fit(labelled.where("lang = 'no'"))
    assert nothing.languages == [] and language_id.identified(labelled, nothing).count() == 4


def test_a_text_can_mix_any_number_of_languages(spark):
    # Made up: seven "languages" with letters of their own.
    words = {a + b: f"{a}{b}{a}{b} {b}{a}{b}{a} " for a, b in zip("acegikm", "bdfhjln")}
    model = language_id.fit(spark.createDataFrame(
        [(name, text * 9) for name, text in words.items()], "lang string, text string"))
    found, shares = language_id.infer(["".join(text * 15 for text in words.values()), "abab"], model)
    assert found.tolist() == [0, 1]
    assert shares[0] == pytest.approx([1 / 7] * 7, abs=0.01)
    assert (shares[1] > 0).sum() == 1


def test_sources_meet_their_targets(spark):
    rows = [(i, "word " * (1 + i * 7 % 90), ["big", "b", None][0 if i % 3 else i % 2 + 1])
            for i in range(3000)] + [(9000, None, "b"), (9001, "", "empty"), (None, "a b", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = source_sizes(documents)
    plan = copies(sizes, source_targets(cyclic_weights(sizes, [5, 2, 1])))
    found = plan.toPandas()
    assert len(found) == len(rows) and found["copies"].between(0, 3).all()
    by_source = found.assign(taken=found["size"] * found["copies"]).groupby(
        "source", dropna=False).agg({"size": "sum", "taken": "sum", "target": "first"})
    assert by_source["target"].sum() == pytest.approx(by_source["size"].sum())
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-6).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 90).all()
    again = copies(sizes, source_targets(cyclic_weights(sizes, [5, 2, 1]))).toPandas()
    assert sorted(map(str, again.values.tolist())) == sorted(map(str, found.values.tolist()))
    mixed = repeated(documents, plan)
    assert mixed.count() == mixed.distinct().count() == found["copies"].sum()
