"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
the expressions stay inside whole-stage code generation and never call
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType


def ref(name: str) -> Column:
    """Reference a top-level column by its exact name.

    Names holding dots, spaces or other punctuation are quoted, so
    ``"a.b"`` means the column named ``a.b`` and not field ``b`` of ``a``.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def quoted(name: str) -> str:
    """The quoted form of a column name, for APIs that take name strings."""
    return "`" + name.replace("`", "``") + "`"


def is_numeric(data_type: DataType) -> bool:
    """Integer, floating point and decimal types: the types that become features."""
    return isinstance(data_type, NumericType)


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def bad_probability(column: Column) -> Column:
    """Null, NaN, below 0 or above 1. Zero and one are valid probabilities."""
    return column.isNull() | F.isnan(column) | (column < 0) | (column > 1)
