"""Key and join profiling of transaction and identity tables.

These reports explain what the enrich join will do before it runs: which
keys repeat (and so multiply rows), which identity rows find no
transaction, how many rows the join yields, and which ids the published
table will hold more than once.

Each report aggregates per key *before* combining the two sides, so the
shuffles carry at most one row per distinct key and task (map-side partial
aggregation), never the joined rows. A key holding a large share of all
rows collapses to one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskline.functions.columns import ref


def key_counts(df: DataFrame, key: str, alias: str = "n") -> DataFrame:
    """Rows per non-null key value: ``key, <alias>``."""
    return (
        df.where(ref(key).isNotNull())
        .groupBy(ref(key).alias(key))
        .agg(F.count(F.lit(1)).alias(alias))
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys occurring two or more times: ``key, copies``."""
    return key_counts(df, key, "copies").where(F.col("copies") > 1)


def repeated_keys_with_versions(df: DataFrame, key: str) -> DataFrame:
    """Repeated non-null keys with their number of distinct rows: ``key, copies, versions``.

    Rows are compared on every column, a null equal to a null and NaN equal
    to NaN. Whole rows are grouped first, so identical re-deliveries
    collapse map-side and the versions of a hot key spread over reducers by
    the hash of the whole row; the second grouping counts versions per key
    from partial sums.

    Only rows of repeated keys can have versions. The repeated keys are
    found from the key column alone (a pruned scan) and filter the table
    through a semi join, whose strategy Spark picks from measured sizes.
    """
    repeated = repeated_keys(df, key).select(ref(key).alias(key))
    keyed = df.where(ref(key).isNotNull()).join(repeated, on=key, how="left_semi")
    per_version = keyed.groupBy(*[ref(c) for c in df.columns]).agg(
        F.count(F.lit(1)).alias("__copies"))
    return (
        per_version.groupBy(ref(key).alias(key))
        .agg(F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def orphan_side_rows(facts: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Side rows the enrich join loses: null key, or a key of no fact row.

    All columns unchanged, as often as they occur. The fact keys are
    de-duplicated with map-side aggregation before the anti join, so a hot
    fact key costs one row per task; side rows with a null key are lost in
    any case and stay out of the join.
    """
    fact_keys = facts.select(ref(key).alias(key)).where(F.col(key).isNotNull()).distinct()
    lost = side.where(ref(key).isNotNull()).join(fact_keys, on=key, how="left_anti")
    columns = [ref(c) for c in side.columns]
    return lost.select(*columns).union(side.where(ref(key).isNull()).select(*columns))


def fanout(facts: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """One row of join counts for a fact table and its side table.

    ``fact_rows``, ``side_rows``; ``matched_fact_rows`` (fact rows whose key
    equals some side key); ``orphan_side_rows`` (side rows with a null key or
    no fact row); ``joined_rows`` (rows of the left outer join: each fact row
    times its matches, at least once). Computed from per-key counts of each
    side joined on the key, never from the joined rows.
    """
    fact_keys = facts.groupBy(ref(key).alias("__k")).agg(F.count(F.lit(1)).alias("f"))
    side_keys = side.groupBy(ref(key).alias("__k")).agg(F.count(F.lit(1)).alias("s"))
    # Null keys never match: keep them apart from the equi-join on the key.
    combined = fact_keys.join(side_keys, on=[fact_keys["__k"] == side_keys["__k"]], how="full")
    k_null = fact_keys["__k"].isNull() & side_keys["__k"].isNull()
    f = F.coalesce(F.col("f"), F.lit(0))
    s = F.coalesce(F.col("s"), F.lit(0))
    matched = (f > 0) & (s > 0) & ~k_null
    return combined.agg(
        F.sum(f).cast("bigint").alias("fact_rows"),
        F.sum(s).cast("bigint").alias("side_rows"),
        F.sum(F.when(matched, f).otherwise(0)).cast("bigint").alias("matched_fact_rows"),
        F.sum(F.when(matched, 0).otherwise(s)).cast("bigint").alias("orphan_side_rows"),
        F.sum(F.when(matched, f * s).otherwise(f)).cast("bigint").alias("joined_rows"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in (
            "fact_rows", "side_rows", "matched_fact_rows", "orphan_side_rows", "joined_rows")]
    )


def duplicate_ids_after_join(facts: DataFrame, side: DataFrame, key: str,
                             null_id: int = 0) -> DataFrame:
    """Ids the enriched, filled table holds more than once: ``key, copies, from_identity``.

    A null fact key becomes ``null_id`` after the fill, as the numeric fill
    does. Copies per id are fact rows times side matches (at least one),
    computed from per-key counts. ``from_identity`` is true when the id's
    side key occurs more than once.
    """
    filled = F.coalesce(ref(key), F.lit(null_id).cast(facts.schema[key].dataType))
    fact_ids = facts.groupBy(filled.alias(key)).agg(
        F.count(F.lit(1)).alias("f"),
        F.count(ref(key)).alias("f_keyed"),
    )
    side_ids = key_counts(side, key, "s")
    joined = fact_ids.join(side_ids, on=key, how="left")
    s = F.coalesce(F.col("s"), F.lit(0))
    # Only fact rows that had a real key match side rows.
    copies = (F.col("f") - F.col("f_keyed")) + F.col("f_keyed") * F.greatest(s, F.lit(1))
    return (
        joined.select(ref(key), copies.cast("bigint").alias("copies"),
                      (s > 1).alias("from_identity"))
        .where(F.col("copies") > 1)
    )


def type_drift(train_schema: StructType, score_schema: StructType) -> list[tuple[str, str, str]]:
    """Columns both schemas carry under the exact same name but with different types."""
    score_types = {f.name: f.dataType.simpleString() for f in score_schema.fields}
    rows = []
    for field in train_schema.fields:
        other = score_types.get(field.name)
        if other is not None and other != field.dataType.simpleString():
            rows.append((field.name, field.dataType.simpleString(), other))
    return rows
