"""Jobs over a folder of tables, one for each operator: ``(spark, folder) -> DataFrame``.

Each applies an operator to its whole table and reduces texts to digests, so
that results can be compared without storing the corpus twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import language_id
from riskline.llm.byte_pairs import decode_texts, encode_texts, read_byte_pairs
from riskline.llm.collocations import collocations
from riskline.llm.hard_negatives import hard_negatives as mined_negatives
from riskline.llm.jaccard_join import similar_documents
from riskline.llm.line_dedup import drop_lines, keep_bitmaps
from riskline.llm.mixing import copies, cyclic_weights, source_sizes, source_targets
from riskline.llm.nearest import nearest_products
from riskline.llm.personal_data import KINDS, LEARNED, personal_data
from riskline.llm.pieces import decode, encode, load_vocabulary
from riskline.llm.substring_dedup import remove_repeated_passages
from riskline.llm.top_k import top_products
from riskline.llm.vectors import finite_vectors
from riskline.sources.tables import read_folder_table


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    kept = remove_repeated_passages(read_folder_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2("kept_text", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once lines of earlier documents are dropped."""
    documents = read_folder_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    kept = drop_lines(documents, keep_bitmaps(documents), count_column="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: Weights of the sources in sorted order, repeated as long as there are sources.
SOURCE_WEIGHTS = [5, 2, 1]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    sizes = source_sizes(read_folder_table(spark, folder, "documents"))
    plan = copies(sizes, source_targets(cyclic_weights(sizes, SOURCE_WEIGHTS)))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and how many documents it is alike to."""
    return similar_documents(read_folder_table(spark, folder, "documents"))


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_folder_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(documents.where(~held_out))
    return language_id.predict(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of each document under merge dropout, and the digest of the text they decode to."""
    vocabulary = load_vocabulary()
    pieces = encode(read_folder_table(spark, folder, "documents"), vocabulary, seed=1)
    return decode(pieces, vocabulary).select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
        F.sha2("text", 256).alias("text_sha256"))


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth vector with all others."""
    vectors = finite_vectors(read_folder_table(spark, folder, "embeddings")).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(64 * x).cast("double")))
    return top_products(vectors, F.col("id") % 20 == 0).withColumn(
        "score", F.col("score").cast("long"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors that hashing finds for every twentieth vector."""
    return nearest_products(finite_vectors(read_folder_table(spark, folder, "embeddings")),
                            F.col("id") % 20 == 0)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; a seventh of the labels are moved on by one."""
    vectors = finite_vectors(read_folder_table(spark, folder, "embeddings"), keep=["label"])
    moved = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("vector", lambda x: F.floor(256 * x).cast("double"))
    return mined_negatives(vectors.select("id", moved.alias("label"), whole.alias("vector")),
                           F.col("id") % 100 == 0)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's tokens and of the text they decode to.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = read_byte_pairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_texts(read_folder_table(spark, folder, "documents"), tokenizer)
    return decode_texts(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, out of all documents."""
    return collocations(read_folder_table(spark, folder, "documents"))


def found_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = personal_data(read_folder_table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS)]
    every = F.array_sort(F.concat("spans", "learned"))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
                        _listed(every).alias("spans"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(name) for name in (*KINDS, LEARNED)])
    return F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
