"""Drop lines that an earlier document already holds, keeping first occurrences.

A line's key is the line without the characters ``[ \\t-\\r]`` at both ends and
with A-Z in lower case. A key of at least ``MIN_KEY`` code points found in two
documents or more loses all its lines except those of the smallest id.

Every line becomes a 96-bit hash with its document and position. The hashes
are range-partitioned and sorted by document and position, so one pass over
each partition streams the first occurrence of every key. The answer for a
document is a bitmap of the lines it keeps, 64 to a word; no text is shuffled
to find it, and a document that keeps every line has no bitmap.

A key on more than about one line in ``HOT_SHARE`` would fill one partition.
A frequent-items sketch over all lines finds such keys; there are at most a
few hundred. Their first document comes from a pre-aggregated minimum and
reaches the lines by broadcast, so no task gathers a hot key.

All steps are DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.sources.tables import stored

MIN_KEY = 10
BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Keys tracked by the frequent-items sketch, and how many of them count as hot at most.
TRACKED = 8192
HOT_SHARE = 512


def keep_bitmaps(documents: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id_column``, ``keep array<bigint>`` and ``n_dropped`` of documents that lose lines.

    Bit ``i % 64`` of word ``i div 64`` is 1 if line ``i`` stays; lines beyond
    the last word stay. Null texts are one empty line. Documents with a null
    id are compared with nothing. Rows that repeat an id are copies of one
    document. Only the two named columns are read.
    """
    lines = stored(
        documents.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n"))
                         .alias("line", "text"))
        .where("id IS NOT NULL")
        .select("id", "line", F.translate(F.btrim("text", F.lit(BLANKS)), UPPER, UPPER.lower())
                .alias("text"))
        .where(F.char_length("text") >= MIN_KEY)
        .select("id", "line", F.xxhash64("text").alias("key"), F.hash("text").alias("key2")),
        "line-hashes")
    hot = lines.agg(F.expr(f"approx_top_k(key, {HOT_SHARE}, {TRACKED})").alias("items"),
                    F.count("*").alias("total")).first()
    keys = [item["item"] for item in hot["items"] or []
            if item["count"] * HOT_SHARE > hot["total"]]
    is_hot = F.col("key").isin(keys)
    owners = (lines.where(is_hot).groupBy("key", "key2").agg(F.min("id").alias("owner")))
    hot_lines = lines.where(is_hot).join(F.broadcast(owners), ["key", "key2"])
    in_order = Window.partitionBy("key", "key2").orderBy("id", "line")
    other_lines = (lines.where(~is_hot).repartitionByRange("key", "key2")
                   .withColumn("owner", F.first("id").over(in_order)))
    dropped = hot_lines.unionByName(other_lines).where("owner < id")
    words = dropped.groupBy("id", F.expr("line div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits"))
    return words.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"),
        F.max("word").alias("last"), F.sum(F.bit_count("bits")).alias("n_dropped"),
    ).select(F.col("id").alias(id_column), F.expr(
        "transform(sequence(0L, last), word -> ~coalesce(try_element_at(bits, word), 0L))"
    ).alias("keep"), "n_dropped")


def drop_lines(documents: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id",
               text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """``documents`` with ``text_column`` cut to the kept lines, joined by newlines.

    All columns stay, in order; ``count_column`` adds the number of lines
    dropped. A null text has no lines to lose and stays null.
    """
    bitmaps = bitmaps.select(F.col(id_column).alias("__id"), F.col("keep").alias("__keep"),
                             F.col("n_dropped").alias("__dropped"))
    lines = F.split(F.col(text_column), "\n")
    kept = F.array_join(F.filter(lines, lambda _, line: _bit("__keep", line)), "\n")
    text = F.when(F.col("__keep").isNull(), F.col(text_column)).otherwise(kept)
    joined = documents.join(bitmaps, F.col(id_column) == F.col("__id"), "left")
    columns = [text.alias(c) if c == text_column else F.col(f"`{c}`") for c in documents.columns]
    if count_column:
        columns.append(F.coalesce("__dropped", F.lit(0)).alias(count_column))
    return joined.select(columns)


def _bit(words: str, at: Column) -> Column:
    """Whether bit ``at`` is set; bits beyond the last word are."""
    word = F.coalesce(F.get(words, F.shiftright(at, 6)), F.lit(-1).cast("long"))
    return word.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), at % 64)) != 0
