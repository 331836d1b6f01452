"""Prepare a corpus of documents for training a language model.

Five stages turn the table ``documents`` into token pieces. Each works on all
that the stage before kept, and is stored before the next one starts, so a
failed run loses one stage at most. All stages but the last return the
columns of their input; the source mix adds ``mix_copy``, the number of each copy.
``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import language_id
from riskline.llm.jaccard_join import similar_documents
from riskline.llm.line_dedup import drop_lines, keep_bitmaps
from riskline.llm.mixing import copies, cyclic_weights, repeated, source_sizes, source_targets
from riskline.llm.pieces import encode, load_vocabulary
from riskline.llm.queries import SOURCE_WEIGHTS
from riskline.sources.tables import read_folder_table, stored


#: Column that the source mix adds, in place of any earlier one of that name.
COPY_COLUMN = "mix_copy"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; texts without letters go."""
    return language_id.identified(docs, language_id.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document holds; ``n_chars``, if there, follows the text."""
    kept = drop_lines(docs, keep_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    later = similar_documents(docs).where("group_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or skip documents until each source holds its share of the words."""
    sizes = source_sizes(docs)
    plan = copies(sizes, source_targets(cyclic_weights(sizes, SOURCE_WEIGHTS)))
    return repeated(docs.drop(COPY_COLUMN), plan, copy_column=COPY_COLUMN)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the ``pieces`` of its text under merge dropout, other ones for each copy."""
    return encode(docs, load_vocabulary(), seed=1, copy_column=COPY_COLUMN)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of the folder; returns the last stage's stored rows."""
    docs = read_folder_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
