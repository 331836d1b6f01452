"""Groups of cards that share devices, and what each group did before a payment.

A device links every card that used it to the smallest of them, so a device used
by a million cards gives a million links and not all pairs. Connected
components of these links are the groups. Frauds are first summed for each group and
second; running totals over ranges of them spread a large group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.functions.columns import ref
from riskline.operators.components import components
from riskline.operators.totals import running_totals
from riskline.sources.tables import shuffled, stored


def card_groups(uses: DataFrame, card: str, device: Sequence[str]) -> DataFrame:
    """``card`` and ``group_id``, the smallest card linked to it, for cards that share a device.

    ``uses`` has a row for each use of a device by a card. The device is all
    ``device`` columns together, compared exactly; with a null in any of them there is none.
    """
    # One digest of fixed length stands for texts that can be long.
    known = uses.dropna(subset=[card, *device]).select(
        ref(card).alias("card"),
        F.sha2(F.to_json(F.struct(*map(ref, device))), 256).alias("device"))
    pairs = stored(known.distinct(), "card-devices")
    first = pairs.groupBy("device").agg(F.min("card").alias("b"))
    links = pairs.join(shuffled(first), "device").select(F.col("card").alias("a"), "b")
    return components(links).select(F.col("node").alias(card), F.col("component").alias("group_id"))


def linked_history(payments: DataFrame, groups: DataFrame, card: str = "card1",
                   at: str = "transaction_dt", fraud: str = "is_fraud") -> DataFrame:
    """``payments`` with ``group_id``, ``group_cards`` and ``earlier_frauds``.

    ``groups`` is the output of :func:`card_groups`; any other card is a group
    of its own. ``group_cards`` counts the distinct cards of the group in ``payments``.
    ``earlier_frauds`` counts the group's rows with ``fraud`` 1 and a smaller
    ``at``; repeated rows count. Rows without a card or a time have null features.
    """
    cards = payments.select(ref(card)).dropna().distinct().join(shuffled(groups), card, "left").select(
        ref(card), F.coalesce("group_id", ref(card)).alias("group_id"))
    cards = stored(cards, "card-groups")
    sizes = cards.groupBy("group_id").agg(F.count("*").alias("group_cards"))
    seconds = payments.dropna(subset=[card, at]).groupBy(ref(card), ref(at)).agg(
        F.count_if(ref(fraud) == 1).alias("frauds"))
    moments = seconds.join(shuffled(cards), card).groupBy("group_id", ref(at)).agg(
        F.sum("frauds").alias("frauds"))
    earlier = running_totals(moments, "group_id", at, ["frauds"]).select(
        "group_id", ref(at), (F.col("running_frauds") - F.col("frauds")).alias("earlier_frauds"))
    return (payments.join(shuffled(cards.join(shuffled(sizes), "group_id")), card, "left")
            .join(shuffled(earlier), ["group_id", at], "left")
            .select(*map(ref, payments.columns), "group_id", "group_cards", "earlier_frauds"))
