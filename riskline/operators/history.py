"""What a card did before each payment: count, amount and time since the last one.

Payments are first summed for each card and second, and each card's seconds are
then dealt into days, so one task never holds more than a day of a card, 86,400
rows at most, however busy it is. A second counts for later ones until a
day has passed: it enters its own day as an addition, and the next day as a
subtraction at the moment it expires. Plain running sums then give the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
#: Amounts are summed as decimals, so that what has expired leaves nothing behind.
AMOUNT = "decimal(38,8)"


def card_history(payments: DataFrame, card: str = "card1", at: str = "transaction_dt",
                 amount: str = "transaction_amt") -> DataFrame:
    """``card``, ``at``, ``count_24h``, ``amount_24h`` and ``seconds_since_last``.

    One row for each card and second with payments. Earlier payments have the
    same card and a smaller ``at``. The first two features look back 86,400
    seconds, the last one has no limit and is null for a card's first second.
    NaN, infinite and null amounts count as 0, refunds as negative. Rows without a card or a
    time have no history and are left out.
    """
    seconds = (
        payments.select(F.col(card).alias("card"), F.col(at).alias("at"),
                        F.expr(f"coalesce(try_cast(`{amount}` AS {AMOUNT}), 0)").alias("amount"))
        .dropna(subset=["card", "at"])
        .groupBy("card", "at").agg(F.count("*").alias("n"),
                                   F.sum("amount").cast(AMOUNT).alias("amount"))
        .withColumn("day", F.floor(F.col("at") / DAY))
    )
    changes = seconds.select("card", F.inline(F.array(
        F.struct("day", "at", "n", "amount", F.lit(True).alias("own")),
        F.struct((F.col("day") + 1).alias("day"), (F.col("at") + DAY).alias("at"),
                 (-F.col("n")).alias("n"), (-F.col("amount")).cast(AMOUNT).alias("amount"),
                 F.lit(False).alias("own")))))
    whole_day = Window.partitionBy("card", "day")
    earlier = whole_day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def last_24h(value: str):
        from_day_before = F.sum(F.when(~F.col("own"), -F.col(value))).over(whole_day)
        return (F.coalesce(from_day_before, F.lit(0))
                + F.coalesce(F.sum(value).over(earlier), F.lit(0)))

    days = seconds.groupBy("card", "day").agg(F.max("at").alias("last")).select(
        "card", "day", F.lag("last").over(Window.partitionBy("card").orderBy("day")).alias("last"))
    return (
        changes.withColumns({
            "count_24h": last_24h("n").cast("long"),
            "amount_24h": last_24h("amount").cast("double"),
            "same_day": F.max(F.when(F.col("own"), F.col("at"))).over(earlier)})
        .where("own").join(days, ["card", "day"])
        .select(F.col("card").alias(card), F.col("at").alias(at), "count_24h", "amount_24h",
                (F.col("at") - F.coalesce("same_day", "last")).alias("seconds_since_last"))
    )
