"""Profiling of landed raw delimited lines.

Input is a table of raw text lines, one row per line: the file it came
from, its 0-based line number and the text. Line 0 of each file is its
header. Fields are split at commas outside double quotes, and a quoted
field may hold commas and doubled quotes (RFC 4180).

The field count is a JVM regular expression: quoted sections are removed,
then commas counted. Data lines are first reduced to counts per
``(file, field count)``, so the join with the per-file header counts only
sees a handful of rows per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A double-quoted section: an opening quote, any run of non-quotes and
# doubled quotes, and a closing quote.
QUOTED_SECTION = '"[^"]*(?:""[^"]*)*"'


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside quoted sections."""
    bare = F.regexp_replace(line, QUOTED_SECTION, "")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + F.lit(1)


def ragged_line_counts(lines: DataFrame, file_column: str = "file_name",
                       number_column: str = "line_no", line_column: str = "line") -> DataFrame:
    """Per file: ``data_lines`` (non-empty lines after the header), ``short_lines``, ``long_lines``.

    Short and long lines have fewer or more fields than the header; repeated
    lines count each time. Files without ragged lines appear with zeros.
    """
    headers = lines.where(F.col(number_column) == 0).select(
        F.col(file_column).alias("file_name"),
        field_count(F.col(line_column)).alias("header_fields"),
    )
    per_width = (
        lines.where((F.col(number_column) > 0) & (F.col(line_column) != ""))
        .groupBy(F.col(file_column).alias("file_name"),
                 field_count(F.col(line_column)).alias("fields"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = headers.join(per_width, on="file_name", how="left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return joined.groupBy("file_name").agg(
        F.sum(n).cast("bigint").alias("data_lines"),
        F.sum(F.when(F.col("fields") < F.col("header_fields"), n).otherwise(0))
        .cast("bigint").alias("short_lines"),
        F.sum(F.when(F.col("fields") > F.col("header_fields"), n).otherwise(0))
        .cast("bigint").alias("long_lines"),
    )
