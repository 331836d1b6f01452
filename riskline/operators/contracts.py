"""Output contract of the published scored table.

Rules, checked in this order:

1. both required columns exist under their exact names;
2. no null transaction id;
3. no fraud probability that is null, NaN, below 0 or above 1.

Only the first failing rule is raised. Row rules are counted together in
one aggregate pass (map-side partial counts, one row per task shuffled),
and only when the columns exist. An empty table and repeated ids pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskline.functions.columns import bad_probability, ref

ID_COLUMN = "transaction_id"
PROBABILITY_COLUMN = "fraud_probability"
REQUIRED_COLUMNS = (ID_COLUMN, PROBABILITY_COLUMN)


class ContractError(ValueError):
    """Predictions break the output contract; nothing was published."""

    def __init__(self, rule: str, message: str, count: int | None = None,
                 columns: Sequence[str] = ()):
        self.rule = rule
        self.count = count
        self.columns = list(columns)
        super().__init__(message)


def missing_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``df`` under exactly that name (case counts), sorted."""
    present = set(df.columns)
    return sorted(name for name in required if name not in present)


@dataclass(frozen=True)
class AuditResult:
    row_count: int
    missing_columns: tuple[str, ...]
    null_ids: int
    bad_probabilities: int

    @property
    def passed(self) -> bool:
        return not self.missing_columns and self.null_ids == 0 and self.bad_probabilities == 0


def _named_counts(null_ids: Column, bad_probabilities: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("row_count"), null_ids.alias("null_ids"),
            bad_probabilities.alias("bad_probabilities")]


def rule_counts(id_column: str = ID_COLUMN,
                probability_column: str = PROBABILITY_COLUMN) -> list[Column]:
    """Aggregates that count all rows and those that break each row rule, named as in ``AuditResult``."""
    return _named_counts(
        F.count_if(ref(id_column).isNull()),
        F.count_if(bad_probability(ref(probability_column).cast(DoubleType()))))


def audit_frame(df: DataFrame, id_column: str = ID_COLUMN,
                probability_column: str = PROBABILITY_COLUMN) -> DataFrame:
    """One-row DataFrame: ``row_count, missing_columns, null_ids, bad_probabilities, passed``.

    With a required column missing, the row counts for that column are 0
    and ``passed`` is false.
    """
    missing = missing_columns(df, (id_column, probability_column))
    null_ids = (F.count_if(ref(id_column).isNull()) if id_column in df.columns
                else F.lit(0).cast("bigint"))
    bad = (F.count_if(bad_probability(ref(probability_column).cast(DoubleType())))
           if probability_column in df.columns else F.lit(0).cast("bigint"))
    missing_array = (F.array(*[F.lit(c) for c in missing]) if missing
                     else F.array().cast("array<string>"))
    counted = df.agg(*_named_counts(null_ids, bad))
    return counted.select(
        "row_count",
        missing_array.alias("missing_columns"),
        "null_ids",
        "bad_probabilities",
        ((F.size(missing_array) == 0) & (F.col("null_ids") == 0)
         & (F.col("bad_probabilities") == 0)).alias("passed"),
    )


def audit(df: DataFrame, id_column: str = ID_COLUMN,
          probability_column: str = PROBABILITY_COLUMN) -> AuditResult:
    """Count every rule in one pass; checks columns first without running a job."""
    missing = missing_columns(df, (id_column, probability_column))
    if missing:
        return AuditResult(0, tuple(missing), 0, 0)
    row = audit_frame(df, id_column, probability_column).first()
    return AuditResult(row["row_count"], (), row["null_ids"], row["bad_probabilities"])


def enforce(df: DataFrame, id_column: str = ID_COLUMN,
            probability_column: str = PROBABILITY_COLUMN) -> AuditResult:
    """Raise ``ContractError`` for the first broken rule, else return the counts."""
    missing = missing_columns(df, (id_column, probability_column))
    if missing:
        raise ContractError(
            "missing_columns", f"Missing required columns: {missing}", columns=missing)
    return accepted(audit(df, id_column, probability_column), id_column, probability_column)


def accepted(result: AuditResult, id_column: str = ID_COLUMN,
             probability_column: str = PROBABILITY_COLUMN) -> AuditResult:
    """Raise ``ContractError`` for the first row rule that ``result`` shows broken, else return it."""
    if result.null_ids:
        raise ContractError(
            "null_id",
            f"The output holds null {id_column} values: {result.null_ids}",
            count=result.null_ids)
    if result.bad_probabilities:
        raise ContractError(
            "bad_probability",
            f"The output holds invalid {probability_column} values: {result.bad_probabilities}",
            count=result.bad_probabilities)
    return result


def output_projection(df: DataFrame, id_column: str = ID_COLUMN,
                      probability_column: str = PROBABILITY_COLUMN) -> DataFrame:
    """Id with its type kept, probability as double; any other column dropped."""
    return df.select(ref(id_column), ref(probability_column).cast(DoubleType()).alias(
        probability_column))


def violations(df: DataFrame, id_column: str = ID_COLUMN,
               probability_column: str = PROBABILITY_COLUMN) -> DataFrame:
    """One row per input row and broken rule: id, probability, ``rule``.

    ``rule`` is 'null_id' or 'bad_probability'; a row breaking both appears
    twice. A filter on either rule precedes the unpivot, so valid rows cost
    one predicate each.
    """
    enforce_columns(df, id_column, probability_column)
    probability = ref(probability_column).cast(DoubleType())
    null_id = ref(id_column).isNull()
    bad = bad_probability(probability)
    rules = F.filter(
        F.array(
            F.when(null_id, F.lit("null_id")),
            F.when(bad, F.lit("bad_probability")),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        df.where(null_id | bad)
        .select(ref(id_column), probability.alias(probability_column),
                F.explode(rules).alias("rule"))
    )


def valid_rows(df: DataFrame, id_column: str = ID_COLUMN,
               probability_column: str = PROBABILITY_COLUMN) -> DataFrame:
    """Rows that break no row rule."""
    probability = ref(probability_column).cast(DoubleType())
    return df.where(ref(id_column).isNotNull() & ~bad_probability(probability))


def enforce_columns(df: DataFrame, id_column: str = ID_COLUMN,
                    probability_column: str = PROBABILITY_COLUMN) -> None:
    missing = missing_columns(df, (id_column, probability_column))
    if missing:
        raise ContractError(
            "missing_columns", f"Missing required columns: {missing}", columns=missing)


def missing_columns_frame(spark: SparkSession, df: DataFrame,
                          required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column absent from ``df``."""
    return spark.createDataFrame([(c,) for c in missing_columns(df, required)],
                                 "column_name string")
