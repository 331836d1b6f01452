"""The column rules as Spark SQL expression text, for wide projections.

Operators that touch every column of a wide table pass all expressions to
one ``selectExpr`` call: a single round trip from Python to the JVM, where
building the same projection from ``Column`` objects costs several calls
per column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampType,
)

INFINITY = "CAST('Infinity' AS DOUBLE)"


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def lenient_double(expr: str, data_type: DataType) -> str:
    """Double value, null for text that is no number and for types with no numeric reading.

    White space around numbers is ignored. Timestamps become seconds since the
    epoch. Dates, binary and nested types are null throughout, so a drifted column
    never fails the job.
    """
    if isinstance(data_type, (NumericType, StringType, BooleanType)):
        return f"try_cast({expr} AS DOUBLE)"
    if isinstance(data_type, TimestampType):
        return f"(unix_micros({expr}) / 1000000.0D)"
    return "CAST(NULL AS DOUBLE)"


def numeric_feature(expr: str, data_type: DataType) -> str:
    """Feature value: lenient double with null read as 0.0 (NaN kept)."""
    if isinstance(data_type, DoubleType):
        return f"coalesce({expr}, 0.0D)"
    return f"coalesce({lenient_double(expr, data_type)}, 0.0D)"


def filled(expr: str, data_type: DataType, value: float) -> str:
    """Null (and NaN for floating types) replaced by ``value``, type kept."""
    fill = f"CAST({value!r} AS {data_type.simpleString()})"
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"coalesce(nanvl({expr}, CAST(NULL AS {data_type.simpleString()})), {fill})"
    return f"coalesce({expr}, {fill})"


def unreadable_number(expr: str, data_type: DataType) -> str:
    """True for non-null values that give no number."""
    if isinstance(data_type, NumericType):
        return "false"
    return f"({expr} IS NOT NULL AND {lenient_double(expr, data_type)} IS NULL)"


def non_finite(expr: str) -> str:
    return f"(isnan({expr}) OR abs({expr}) = {INFINITY})"


def non_finite_text(expr: str) -> str:
    """'NaN', 'Infinity' or '-Infinity' for non-finite doubles, else null."""
    return (f"CASE WHEN isnan({expr}) THEN 'NaN' WHEN {expr} = {INFINITY} THEN 'Infinity' "
            f"WHEN {expr} = -{INFINITY} THEN '-Infinity' END")


def literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def balanced_sum(exprs: list[str]) -> str:
    """``a + b + ...`` as a balanced tree, so long sums stay shallow."""
    if not exprs:
        return "0.0D"
    layer = list(exprs)
    while len(layer) > 1:
        layer = [f"({layer[i]} + {layer[i + 1]})" if i + 1 < len(layer) else layer[i]
                 for i in range(0, len(layer), 2)]
    return layer[0]
