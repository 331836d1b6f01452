"""Running totals over rows in a global order, without gathering them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.columns import ref
from riskline.sources.tables import shuffled, stored


def running_totals(rows: DataFrame, group: str, order: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with ``running_<value>``: the sum of a value up to and including the row.

    Sums run inside each ``group`` by rising ``order``, which should not repeat
    in a group. Rows are range-partitioned, so a large group spreads over many
    tasks. Each partition sums its own rows and adds the totals of the
    partitions before it, of which there is one row for each partition and group.
    """
    placed = stored(rows.repartitionByRange(ref(group), ref(order))
                    .withColumn("__part", F.spark_partition_id()), "running-totals")
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = placed.groupBy("__part", group).agg(
        *[F.sum(ref(v)).alias(f"__{v}") for v in values]
    ).select("__part", group, *[F.coalesce(F.sum(f"__{v}").over(before), F.lit(0)).alias(f"__{v}")
                                for v in values])
    so_far = Window.partitionBy("__part", group).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return placed.join(shuffled(carried), ["__part", group]).select(
        *[ref(c) for c in rows.columns],
        *[(F.sum(ref(v)).over(so_far) + F.col(f"__{v}")).alias(f"running_{v}") for v in values])
