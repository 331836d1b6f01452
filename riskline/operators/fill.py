"""Numeric gap filling.

``fill_numeric`` replaces null and NaN by a constant in every numeric
column, keeping column types and order; non-numeric columns pass through
with their nulls. It touches the key and the label too unless they are
excluded, so a null numeric id becomes 0 and a null label becomes 0.

It is one projection, built as SQL expression text in a single call, so it
fuses with the scan or join below it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from riskline.functions import sql
from riskline.functions.columns import is_floating, is_numeric


def fill_numeric(df: DataFrame, value: float = 0, exclude: Iterable[str] = ()) -> DataFrame:
    """Null and NaN become ``value`` in each numeric column not in ``exclude``."""
    skip = set(exclude)
    columns = []
    for field in df.schema.fields:
        name = sql.ident(field.name)
        if field.name in skip or not is_numeric(field.dataType):
            columns.append(name)
        else:
            columns.append(f"{sql.filled(name, field.dataType, value)} AS {name}")
    return df.selectExpr(*columns)


def numeric_gap_counts(df: DataFrame) -> DataFrame:
    """Per numeric column, in column order, the nulls and NaNs a fill would replace.

    One aggregate over the input computes every count; map-side partial
    aggregation keeps the shuffle to one row per task. Columns:
    ``column_name, null_count, nan_count, filled_count, row_count``.
    """
    fields = [f for f in df.schema.fields if is_numeric(f.dataType)]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "column_name string, null_count bigint, nan_count bigint, "
                "filled_count bigint, row_count bigint")
    aggregates = ["count(1) AS row_count"]
    for i, field in enumerate(fields):
        name = sql.ident(field.name)
        aggregates.append(f"count_if({name} IS NULL) AS n{i}")
        nan = f"count_if(isnan({name}))" if is_floating(field.dataType) else "CAST(0 AS BIGINT)"
        aggregates.append(f"{nan} AS x{i}")
    cells = ", ".join(
        f"struct({sql.literal(field.name)} AS column_name, n{i} AS null_count, "
        f"x{i} AS nan_count, n{i} + x{i} AS filled_count, row_count)"
        for i, field in enumerate(fields))
    return df.selectExpr(*aggregates).selectExpr(f"inline(array({cells}))")
