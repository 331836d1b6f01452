"""Hard negatives, byte pairs and collocations against brute force, on rows made up here."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskline.llm import byte_pairs
from riskline.llm.byte_pairs import decode_texts, encode_texts, read_byte_pairs
from riskline.llm.collocations import collocations
from riskline.llm.hard_negatives import ARITY, grow_trees, hard_negatives

VECTORS = "id long, label int, vector array<double>"


def expected_negatives(rows):
    rows = sorted(rows)
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows
                        if i != anchor and len(v) == len(vector))
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            inside = [x for x in scored if x[2] != label and -30 * score <= -100 * x[0] <= -90 * score]
            found |= {(anchor, positive, rank, i, -score, -s)
                      for rank, (s, i, _) in enumerate(inside[:10], 1)}
    return found


def test_negatives_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, (12, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 12] + rng.integers(-9, 9, 6)).astype(float).tolist())
            for i in range(400)]
    rows += [(i, i % 3, centres[0].astype(float).tolist()) for i in range(400, 600)]  # equal vectors
    rows += [(600, 0, [1.0, 2.0]), (601, 0, [1.0, 1.0]), (602, 1, [1.0, 0.0]), (610, 1, [0.0] * 6)]
    table = spark.createDataFrame(rows + rows[:30] + [(700, None, [1.0] * 6)], VECTORS)
    found = hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected_negatives(rows)


def test_ranges_leave_out_most_leaves_of_clustered_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8)) * 1000
    rows = centres[np.arange(1200) % 40] + rng.normal(size=(1200, 8))
    table = spark.createDataFrame([(i, 0, row.tolist()) for i, row in enumerate(rows)], VECTORS)
    tree = grow_trees(table)[8]
    asked = np.column_stack([rows[:40], np.zeros(40)])
    square = (rows[:40] ** 2).sum(1) + tree.norm ** 2
    scores = rows[:40] @ rows.T
    near, far = np.sqrt(square - 2 * scores.max(1)), np.sqrt(square - 2 * (scores.max(1) - 10000))
    meets = tree.meets(tree.distances(asked), near, far)
    leaves = tree.leaves(tree.distances(tree.lifted(rows)))
    used = np.unique(leaves)
    assert meets[:, used].mean() < 0.5
    at, of = np.nonzero(scores >= (scores.max(1) - 10000)[:, None])
    assert meets[at, leaves[of]].all()
    assert meets.shape == (40, ARITY ** 2)


def test_negatives_of_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("id") >= 0).collect() == []


@pytest.fixture(scope="module")
def tokenizer():
    return read_byte_pairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_joined_halves_equal_the_whole(tokenizer):
    rng = random.Random(5)
    for letters in ("ab", "a", "a b", "''sllred t", "éß漢字a", "0123 4a.", "  \n\t x\xa0\x85y", "中文字没有空格"):
        units = [*letters, letters[:3], "<|endoftext|>"] if rng.random() < 0.5 else list(letters)
        for _ in range(60):
            text = "".join(rng.choice(units) for _ in range(rng.choice([3, 90, 600])))
            cut = rng.randrange(len(text) + 1)
            halves = [np.array(ids, np.int32) for ids in tokenizer.encode([text[:cut], text[cut:]])]
            assert tokenizer.join(*halves).tolist() == tokenizer.encode([text])[0]


def test_whole_texts_are_encoded_as_the_tokenizers_library_does(spark, tokenizer, monkeypatch):
    rng = random.Random(6)
    long = "".join(rng.choice(["the ", "x", "\n", "é", "don't", " <|endoftext|>", "漢字", "  "])
                   for _ in range(3 * byte_pairs.PART))
    texts = [None, "", " ", "one two", "one two", "a" * 50_000, long, long, "mixed é  \n text"]
    rows = [(None if i == 3 else i // 2 * 2, text, 7) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    decoded = decode_texts(encode_texts(table, tokenizer), tokenizer).collect()
    expected = [(i, tuple(tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids), text or "")
                for i, text, _ in rows]
    assert (collections.Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in decoded)
            == collections.Counter(expected))
    assert encode_texts(table.limit(0), tokenizer).collect() == []


def expected_collocations(rows, least, count):
    counts, total = collections.Counter(), collections.Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang, *words[i:i + size]] += 1
    frequent = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    inside = {(key[0], *key[i:j]) for key, a in frequent.items() for i in range(1, len(key))
              for j in range(i + 2, len(key) + 1) if j - i < len(key) - 1 and a >= counts[key[0], *key[i:j]]}
    found = collections.defaultdict(list)
    for key, a in frequent.items():
        if key not in inside:
            lang, *words = key
            score, _, left, right = min(
                (1000 * a * total[lang] // (left * right), cut, left, right)
                for cut in range(1, len(words))
                for left, right in [(counts[lang, *words[:cut]], counts[lang, *words[cut:]])])
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang in found
            for rank, (score, a, phrase, left, right) in enumerate(sorted(found[lang])[:count], 1)}


@pytest.mark.parametrize("partitions", [1, 7])
def test_collocations_equal_counts_of_all_phrases(spark, partitions):
    rng = random.Random(7)
    words = ["New", "york", "new", "city", "of", "the", "é", "\x01", "a\x08", "rare"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n"])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]))
            for _ in range(300)]
    rows += [("in the same old way", "en")] * 500 + [(None, "en"), ("", None), ("x" * 2_000_000, "de")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = collocations(spark.createDataFrame(rows, "text string, lang string"), 40, 20).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(map(tuple, found)) == expected_collocations(rows, 20, 40)
    assert len(found) == 120


def test_collocations_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_tokens_that_spell_no_characters_are_decoded_as_the_library_does(spark, tokenizer):
    broken = tokenizer.encode(["漢"])[0][:1]
    table = spark.createDataFrame([(1, broken), (2, None), (3, [])], "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["text"] for r in decode_texts(table, tokenizer).collect()}
    assert found == {1: tokenizer.tokenizer.decode(broken), 2: None, 3: ""}
