"""Format conversations for training on replies: one example for each assistant turn.

An example is the conversation up to and including one assistant turn; all
turns before it are context and only that reply is trainable. Formatting has
two steps: ``prefix_examples`` writes each turn once, as a segment, and
``example_texts`` joins the segments up to each reply, so every example holds
its whole context.

A turn reads ``<turn ROLE>``, newline, text, newline, ``</turn>``, newline.
``&``, ``<`` and ``>`` inside texts and roles are escaped, so no text can open
or close a turn, and unescaping gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]
TRAINABLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without characters that the template uses; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    for plain, safe in reversed(ESCAPES):
        text = text.replace(safe, plain)
    return text


def _unescaped(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``segment``, ``start``, ``loss_start`` and ``loss_end`` of each turn.

    ``start`` is the segment's first character in the conversation's text.
    Assistant turns are the examples: characters ``loss_start`` to ``loss_end``
    of the conversation's text are trainable; both are null for other turns.
    Turns go by ``turn`` with nulls first, equal ones by role and text. Null
    texts and roles are empty; rows with a null ``conv_id`` are one conversation.
    """
    head = F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">\n"))
    text = escaped(F.col("text"))
    parts = conversations.select(
        "conv_id", "turn", "role", F.col("text").alias("said"), head.alias("head"),
        text.alias("body"), F.concat(head, text, F.lit("\n</turn>\n")).alias("segment"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "said").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("segment")).over(before), F.lit(0))
    loss = F.when(F.col("role") == TRAINABLE, F.col("start") + F.length("head"))
    return parts.withColumn("start", start).select(
        "conv_id", "turn", "segment", "start", loss.alias("loss_start"),
        (loss + F.length("body")).alias("loss_end"))


def formatted_texts(examples: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``text``, ``loss_start``, ``loss_end`` and ``whole`` of each example.

    Where turns follow the last reply, or none is a reply, one more row has the
    conversation's whole text and a null loss. ``whole`` marks the row of each
    conversation that holds all its turns.
    """
    turns = Window.partitionBy("conv_id").orderBy("start")
    so_far = turns.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return examples.select(
        "conv_id", "turn", "loss_start", "loss_end",
        F.lead("start").over(turns).isNull().alias("whole"),
        F.collect_list("segment").over(so_far).alias("segments"),
    ).where("loss_start IS NOT NULL OR whole").select(
        "conv_id", "turn", F.array_join("segments", "").alias("text"), "loss_start", "loss_end",
        "whole")


def example_texts(examples: DataFrame) -> DataFrame:
    """Every example in full: ``conv_id``, ``turn``, ``text``, ``loss_start``, ``loss_end``."""
    return formatted_texts(examples).where("loss_start IS NOT NULL").drop("whole")


def conversation_digests(texts: DataFrame) -> DataFrame:
    """Read ``formatted_texts`` back and digest each conversation's turns and trainable texts.

    Replies are cut from their own examples. ``formatted_chars`` counts all
    texts of the conversation, each with its whole context.
    """
    said = F.col("text")
    for template, plain in [("\n</turn>\n", "\n"), ("<turn ", ""), (">\n", "\n")]:
        said = F.replace(said, F.lit(template), F.lit(plain))
    opened = F.length("text") - F.length(F.replace("text", F.lit("<turn "), F.lit("")))
    reply = _unescaped(F.substring("text", F.col("loss_start") + 1,
                                   F.col("loss_end") - F.col("loss_start")))
    read = texts.select(
        "conv_id", F.length("text").alias("chars"),
        F.when(F.col("whole"), (opened / len("<turn ")).cast("long")).alias("n_turns"),
        F.when(F.col("whole"), F.sha2(_unescaped(said), 256)).alias("turns_sha256"),
        F.when(F.col("loss_start").isNotNull(), F.struct("loss_start", reply.alias("reply")))
        .alias("loss"))
    replies = F.array_join(F.array_sort(F.collect_list("loss"))["reply"], "")
    return read.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        replies.alias("replies"), F.sum("chars").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256",
             F.length("replies").cast("long").alias("loss_chars"),
             F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars")
