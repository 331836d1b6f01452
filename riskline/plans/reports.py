"""Reports over a folder of raw tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the raw tables as
``<name>.parquet`` (``txn_train``, ``ident_train``, ``txn_score``,
``ident_score``, ``feed_lines``), and returns a DataFrame. The jobs read only
the columns they need; Catalyst prunes the Parquet scans accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskline.operators.enrich import enrich, shared_columns
from riskline.operators.features import (
    FeatureSpec,
    align,
    cast_failures,
    drift_report,
    feature_columns_table,
    non_finite_values,
    training_table,
)
from riskline.operators.fill import numeric_gap_counts
from riskline.operators.history import card_history
from riskline.operators.linked import card_groups, linked_history
from riskline.operators.profiling import (
    duplicate_ids_after_join,
    fanout,
    orphan_side_rows,
    repeated_keys,
    repeated_keys_with_versions,
    type_drift,
)
from riskline.operators.rawlines import ragged_line_counts
from riskline.operators.versions import resolve_versions
from riskline.plans.layers import SPLITS, cleaned_split
from riskline.sources.tables import read_folder_table, shuffled, storage_root

KEY = "transaction_id"


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_folder_table(spark, folder, name)


def enrich_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Training transactions left-joined to their identity rows, before any fill."""
    return enrich(raw(spark, folder, "txn_train"), raw(spark, folder, "ident_train"), KEY)


def enrich_and_fill_train(spark: SparkSession, folder: str) -> DataFrame:
    """Training split enriched with identity rows, numeric gaps set to 0."""
    return cleaned_split(raw(spark, folder, "txn_train"), raw(spark, folder, "ident_train"))


def enrich_and_fill_score(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring split enriched with identity rows, numeric gaps set to 0."""
    return cleaned_split(raw(spark, folder, "txn_score"), raw(spark, folder, "ident_score"))


def card_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its card's earlier payments, over both splits together."""
    columns = ["transaction_id", "card1", "transaction_dt", "transaction_amt"]
    both = raw(spark, folder, "txn_train").select(F.lit("train").alias("split"), *columns).union(
        raw(spark, folder, "txn_score").select(F.lit("score"), *columns))
    return both.join(card_history(both), ["card1", "transaction_dt"], "left").select(
        "split", "transaction_id", "card1", "transaction_dt", "count_24h", "amount_24h",
        "seconds_since_last")


#: Identity columns that together tell one device from another.
DEVICE_COLUMNS = ("device_info", "id_30", "id_31", "id_33")


def linked_card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with the size and the earlier frauds of its group of linked cards.

    Cards are linked by the devices they were used on, over both splits together.
    """
    payments, uses = [], []
    for split, (facts, side) in SPLITS.items():
        txn = raw(spark, folder, facts)
        label = "is_fraud" if "is_fraud" in txn.columns else "CAST(NULL AS INT) AS is_fraud"
        payments.append(txn.selectExpr(
            f"'{split}' AS split", KEY, "card1", "transaction_dt", label))
        uses.append(txn.select(KEY, "card1").dropna().join(
            shuffled(raw(spark, folder, side).select(KEY, *DEVICE_COLUMNS).dropna()), KEY))
    groups = card_groups(uses[0].union(uses[1]), "card1", DEVICE_COLUMNS)
    return linked_history(payments[0].union(payments[1]), groups).drop("is_fraud")


LINKED_CARDS_SQL = """
    WITH RECURSIVE payments AS (
        SELECT 'train' AS split, transaction_id, card1, transaction_dt, is_fraud FROM txn_train
        UNION ALL
        SELECT 'score', transaction_id, card1, transaction_dt, NULL FROM txn_score),
    devices AS (
        SELECT 'train' AS split, transaction_id, device_info, id_30, id_31, id_33 FROM ident_train
        UNION ALL
        SELECT 'score', transaction_id, device_info, id_30, id_31, id_33 FROM ident_score),
    uses AS (
        SELECT DISTINCT card1, (device_info, id_30, id_31, id_33) AS device
        FROM payments JOIN devices USING (split, transaction_id)
        WHERE device_info IS NOT NULL AND id_30 IS NOT NULL AND id_31 IS NOT NULL
          AND id_33 IS NOT NULL),
    links AS (
        SELECT DISTINCT a.card1 AS a, b.card1 AS b FROM uses a JOIN uses b USING (device)),
    reached AS (
        SELECT DISTINCT card1 AS card, card1 AS first FROM payments
        UNION
        SELECT links.b, reached.first FROM reached JOIN links ON links.a = reached.card
        WHERE reached.first < links.b),
    groups AS (SELECT card AS card1, min(first) AS group_id FROM reached GROUP BY card),
    sizes AS (SELECT group_id, count(*) AS group_cards FROM groups GROUP BY group_id)
    SELECT split, transaction_id, card1, transaction_dt, group_id, group_cards,
           CAST(coalesce(sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) OVER (
               PARTITION BY group_id ORDER BY transaction_dt
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS earlier_frauds
    FROM payments JOIN groups USING (card1) JOIN sizes USING (group_id)
"""


CARD_HISTORY_SQL = """
    WITH payments AS (
        SELECT 'train' AS split, transaction_id, card1, transaction_dt, transaction_amt FROM txn_train
        UNION ALL
        SELECT 'score', transaction_id, card1, transaction_dt, transaction_amt FROM txn_score)
    SELECT split, transaction_id, card1, transaction_dt,
           count(*) OVER day AS count_24h,
           coalesce(sum(CASE WHEN isfinite(transaction_amt) THEN transaction_amt ELSE 0 END) OVER day,
                    0) AS amount_24h,
           transaction_dt - max(transaction_dt) OVER (
               PARTITION BY card1 ORDER BY transaction_dt
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_last
    FROM payments
    WINDOW day AS (PARTITION BY card1 ORDER BY transaction_dt
                   RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
"""


def resolve_repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every transaction id, and how many rows it supersedes."""
    root = storage_root(spark, "versions")
    train, score = [
        resolve_versions(raw(spark, folder, f"txn_{split}"), f"{root}/{split}").select(
            F.lit(split).alias("split"), KEY, "received_at", "transaction_amt", "superseded")
        for split in SPLITS]
    return train.union(score)


RESOLVED_TRANSACTIONS_SQL = """
    WITH payments AS (
        SELECT 'train' AS split, transaction_id, received_at, transaction_amt FROM txn_train
        UNION ALL
        SELECT 'score', transaction_id, received_at, transaction_amt FROM txn_score),
    ranked AS (
        SELECT *, count(*) OVER id - 1 AS superseded,
               row_number() OVER (PARTITION BY split, transaction_id
                                  ORDER BY received_at DESC, transaction_amt DESC) AS place
        FROM payments WHERE transaction_id IS NOT NULL
        WINDOW id AS (PARTITION BY split, transaction_id))
    SELECT split, transaction_id, received_at, transaction_amt, superseded FROM ranked WHERE place = 1
"""


def training_spec(spark: SparkSession, folder: str) -> FeatureSpec:
    return FeatureSpec.infer(enrich_and_fill_train(spark, folder))


def training_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Id, label and every feature as a non-null double, from the training split."""
    train = enrich_and_fill_train(spark, folder)
    return training_table(train, FeatureSpec.infer(train))


def align_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring split forced into the training split's feature list and order."""
    spec = training_spec(spark, folder)
    return align(enrich_and_fill_score(spark, folder), spec)


def numeric_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that become model features: position, name and input type."""
    train = enrich_and_fill_train(spark, folder)
    return feature_columns_table(spark, train.schema, FeatureSpec.infer(train))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Training features the scoring split lacks, retypes or spells differently."""
    return drift_report(spark, training_spec(spark, folder), enrich_and_fill_score(spark, folder))


SPLIT_DRIFT_SCHEMA = StructType([
    StructField("table_pair", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("train_type", StringType(), False),
    StructField("score_type", StringType(), False),
])


def split_type_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns both raw splits carry under one name but with different types."""
    rows = []
    for pair, (train_name, score_name) in (("txn", ("txn_train", "txn_score")),
                                           ("ident", ("ident_train", "ident_score"))):
        train = raw(spark, folder, train_name).schema
        scoring = raw(spark, folder, score_name).schema
        rows += [(pair, *row) for row in type_drift(train, scoring)]
    return spark.createDataFrame(rows, SPLIT_DRIFT_SCHEMA)


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per scoring feature, non-null values and those that are no number (and become 0.0)."""
    spec = training_spec(spark, folder)
    return cast_failures(enrich_and_fill_score(spark, folder), spec)


def non_finite_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training feature values that are NaN or infinite, which the fit rejects."""
    train = enrich_and_fill_train(spark, folder)
    spec = FeatureSpec.infer(train)
    return non_finite_values(training_table(train, spec), spec)


def published_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids the published table will hold more than once, and whether identity repeats cause it."""
    return duplicate_ids_after_join(
        raw(spark, folder, "txn_score"), raw(spark, folder, "ident_score"), KEY)


def identity_key_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Identity keys occurring more than once per split: split, id, copies."""
    parts = [
        repeated_keys(raw(spark, folder, SPLITS[split][1]), KEY)
        .select(F.lit(split).alias("split"), KEY, "copies")
        for split in SPLITS
    ]
    return parts[0].unionByName(parts[1])


def transaction_key_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids repeated per split, with copies and distinct versions."""
    parts = [
        repeated_keys_with_versions(raw(spark, folder, SPLITS[split][0]), KEY)
        .select(F.lit(split).alias("split"), KEY, "copies", "versions")
        for split in SPLITS
    ]
    return parts[0].unionByName(parts[1])


def join_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: fact, side, matched, orphan and joined row counts of the enrich join."""
    parts = [
        fanout(raw(spark, folder, facts), raw(spark, folder, side), KEY)
        .select(F.lit(split).alias("split"), "*")
        for split, (facts, side) in SPLITS.items()
    ]
    return parts[0].unionByName(parts[1])


def orphan_identity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Training identity rows the enrich join loses, unchanged."""
    return orphan_side_rows(raw(spark, folder, "txn_train"), raw(spark, folder, "ident_train"), KEY)


def fill_impact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column of the joined training split: nulls and NaNs the fill replaces."""
    return numeric_gap_counts(enrich_left_join(spark, folder))


def join_column_names(spark: SparkSession, facts: DataFrame, side: DataFrame) -> DataFrame:
    """Non-key names both enrich inputs carry; enriching them would fail."""
    return spark.createDataFrame([(c,) for c in shared_columns(facts, side, KEY)],
                                 "column_name string")


def join_column_conflict(spark: SparkSession, folder: str) -> DataFrame:
    """Non-key column names shared by training transactions and identity rows."""
    return join_column_names(spark, raw(spark, folder, "txn_train"),
                             raw(spark, folder, "ident_train"))


def csv_ragged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: data lines, and those with fewer or more fields than the header."""
    return ragged_line_counts(raw(spark, folder, "feed_lines"))


# DuckDB SQL stating what some of the reports return, over the raw tables
# registered as views under their names. Used by the tests as oracles.

_SPARK_TYPE = """CASE data_type
    WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'FLOAT' THEN 'float' WHEN 'SMALLINT' THEN 'smallint' WHEN 'TINYINT' THEN 'tinyint'
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    ELSE lower(data_type) END"""

_NUMERIC_TYPE = ("(data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT')"
                 " OR data_type LIKE 'DECIMAL%')")


def _split_columns(facts: str, side: str) -> str:
    return f"""
        SELECT column_name, data_type, ordinal_position AS pos, 0 AS part
        FROM information_schema.columns WHERE table_name = '{facts}'
        UNION ALL
        SELECT column_name, data_type, ordinal_position AS pos, 1 AS part
        FROM information_schema.columns
        WHERE table_name = '{side}' AND column_name <> 'transaction_id'"""


NUMERIC_FEATURE_COLUMNS_SQL = f"""
    WITH cols AS ({_split_columns('txn_train', 'ident_train')})
    SELECT CAST(row_number() OVER (ORDER BY part, pos) - 1 AS INTEGER) AS position,
           column_name, {_SPARK_TYPE} AS data_type
    FROM cols
    WHERE {_NUMERIC_TYPE} AND column_name NOT IN ('transaction_id', 'is_fraud')
"""

SCHEMA_DRIFT_SQL = f"""
    WITH train AS ({_split_columns('txn_train', 'ident_train')}),
    features AS (
        SELECT CAST(row_number() OVER (ORDER BY part, pos) - 1 AS INTEGER) AS position,
               column_name AS feature
        FROM train
        WHERE {_NUMERIC_TYPE} AND column_name NOT IN ('transaction_id', 'is_fraud')),
    scoring AS (
        SELECT column_name, {_SPARK_TYPE} AS scoring_type, part, pos
        FROM ({_split_columns('txn_score', 'ident_score')})),
    near AS (
        SELECT lower(replace(column_name, '-', '_')) AS normal,
               arg_min(column_name, part * 100000 + pos) AS similar_name
        FROM scoring GROUP BY 1)
    SELECT f.position, f.feature, s.scoring_type, s.column_name IS NULL AS defaulted,
           CASE WHEN s.column_name IS NULL THEN m.similar_name END AS similar_name
    FROM features f
    LEFT JOIN scoring s ON s.column_name = f.feature
    LEFT JOIN near m ON m.normal = lower(replace(f.feature, '-', '_'))
"""

SPLIT_TYPE_DRIFT_SQL = f"""
    WITH cols AS (
        SELECT table_name, column_name, {_SPARK_TYPE} AS spark_type
        FROM information_schema.columns
        WHERE table_name IN ('txn_train', 'txn_score', 'ident_train', 'ident_score'))
    SELECT pair.table_pair, a.column_name, a.spark_type AS train_type, b.spark_type AS score_type
    FROM (VALUES ('txn', 'txn_train', 'txn_score'),
                 ('ident', 'ident_train', 'ident_score')) AS pair(table_pair, train, score)
    JOIN cols a ON a.table_name = pair.train
    JOIN cols b ON b.table_name = pair.score AND b.column_name = a.column_name
    WHERE a.spark_type <> b.spark_type
"""

IDENTITY_KEY_REPEATS_SQL = """
    SELECT split, transaction_id, count(*) AS copies
    FROM (SELECT 'train' AS split, transaction_id FROM ident_train
          UNION ALL
          SELECT 'score' AS split, transaction_id FROM ident_score)
    WHERE transaction_id IS NOT NULL
    GROUP BY split, transaction_id
    HAVING count(*) > 1
"""

TRANSACTION_KEY_REPEATS_SQL = """
    WITH versions AS (
        SELECT 'train' AS split, transaction_id, n
        FROM (SELECT *, count(*) AS n FROM txn_train
              WHERE transaction_id IS NOT NULL GROUP BY ALL)
        UNION ALL
        SELECT 'score' AS split, transaction_id, n
        FROM (SELECT *, count(*) AS n FROM txn_score
              WHERE transaction_id IS NOT NULL GROUP BY ALL))
    SELECT split, transaction_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
    FROM versions
    GROUP BY split, transaction_id
    HAVING sum(n) > 1
"""


def _fanout_sql(split: str, facts: str, side: str) -> str:
    return f"""
        SELECT '{split}' AS split,
               (SELECT count(*) FROM {facts}) AS fact_rows,
               (SELECT count(*) FROM {side}) AS side_rows,
               (SELECT count(*) FROM {facts} t
                WHERE EXISTS (SELECT 1 FROM {side} i
                              WHERE i.transaction_id = t.transaction_id)) AS matched_fact_rows,
               (SELECT count(*) FROM {side} i
                WHERE NOT EXISTS (SELECT 1 FROM {facts} t
                                  WHERE t.transaction_id = i.transaction_id)) AS orphan_side_rows,
               (SELECT count(*) FROM {facts} t LEFT JOIN {side} i
                ON t.transaction_id = i.transaction_id) AS joined_rows"""


JOIN_FANOUT_SQL = (_fanout_sql("train", "txn_train", "ident_train") + "\nUNION ALL\n"
                   + _fanout_sql("score", "txn_score", "ident_score"))

ORPHAN_IDENTITY_ROWS_SQL = """
    SELECT i.* FROM ident_train i
    WHERE i.transaction_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM txn_train t WHERE t.transaction_id = i.transaction_id)
"""

PUBLISHED_DUPLICATE_IDS_SQL = """
    WITH joined AS (
        SELECT coalesce(t.transaction_id, 0) AS transaction_id
        FROM txn_score t LEFT JOIN ident_score i ON t.transaction_id = i.transaction_id),
    side AS (
        SELECT transaction_id, count(*) AS n FROM ident_score
        WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
    SELECT j.transaction_id, count(*) AS copies, coalesce(max(s.n), 0) > 1 AS from_identity
    FROM joined j LEFT JOIN side s ON s.transaction_id = j.transaction_id
    GROUP BY j.transaction_id
    HAVING count(*) > 1
"""

ENRICH_LEFT_JOIN_SQL = """
    SELECT t.* REPLACE (timezone('UTC', t.received_at) AS received_at),
           i.* EXCLUDE (transaction_id)
    FROM txn_train t LEFT JOIN ident_train i ON t.transaction_id = i.transaction_id
"""

_QUOTED = "'\"[^\"]*(\"\"[^\"]*)*\"'"

CSV_RAGGED_ROWS_SQL = f"""
    WITH widths AS (
        SELECT file_name, line_no, line,
               length(regexp_replace(line, {_QUOTED}, '', 'g'))
               - length(replace(regexp_replace(line, {_QUOTED}, '', 'g'), ',', '')) + 1
               AS fields
        FROM feed_lines),
    headers AS (SELECT file_name, fields AS header_fields FROM widths WHERE line_no = 0)
    SELECT h.file_name,
           count(w.line) AS data_lines,
           count(*) FILTER (WHERE w.fields < h.header_fields) AS short_lines,
           count(*) FILTER (WHERE w.fields > h.header_fields) AS long_lines
    FROM headers h
    LEFT JOIN widths w ON w.file_name = h.file_name AND w.line_no > 0 AND w.line <> ''
    GROUP BY h.file_name
"""

FILL_IMPACT_SQL = f"""
    WITH joined AS (
        SELECT t.*, i.* EXCLUDE (transaction_id)
        FROM txn_train t LEFT JOIN ident_train i ON t.transaction_id = i.transaction_id),
    numeric_cols AS (
        SELECT DISTINCT column_name FROM information_schema.columns
        WHERE table_name IN ('txn_train', 'ident_train') AND {_NUMERIC_TYPE}),
    as_double AS (SELECT TRY_CAST(COLUMNS(*) AS DOUBLE) FROM joined),
    cells AS (
        SELECT * FROM as_double
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
    SELECT column_name,
           count(*) FILTER (WHERE v IS NULL) AS null_count,
           count(*) FILTER (WHERE isnan(v)) AS nan_count,
           count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS filled_count,
           count(*) AS row_count
    FROM cells
    WHERE column_name IN (SELECT column_name FROM numeric_cols)
    GROUP BY column_name
"""

CAST_FAILURE_SQL = f"""
    WITH train AS ({_split_columns('txn_train', 'ident_train')}),
    features AS (
        SELECT column_name FROM train
        WHERE {_NUMERIC_TYPE} AND column_name NOT IN ('transaction_id', 'is_fraud')),
    scoring_cols AS (
        SELECT column_name, {_NUMERIC_TYPE} AS is_number
        FROM ({_split_columns('txn_score', 'ident_score')})),
    joined AS (
        SELECT t.*, i.* EXCLUDE (transaction_id)
        FROM txn_score t LEFT JOIN ident_score i ON t.transaction_id = i.transaction_id),
    as_text AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM joined),
    cells AS (
        SELECT * FROM as_text
        UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
    SELECT c.column_name AS feature,
           CASE WHEN s.is_number THEN count(*) ELSE count(c.v) END AS non_null,
           CASE WHEN s.is_number THEN 0
                ELSE count(*) FILTER (WHERE c.v IS NOT NULL AND TRY_CAST(c.v AS DOUBLE) IS NULL)
           END AS unreadable
    FROM cells c JOIN scoring_cols s ON s.column_name = c.column_name
    WHERE c.column_name IN (SELECT column_name FROM features)
    GROUP BY c.column_name, s.is_number
"""

NON_FINITE_FEATURE_ROWS_SQL = f"""
    WITH train AS ({_split_columns('txn_train', 'ident_train')}),
    features AS (
        SELECT column_name FROM train
        WHERE {_NUMERIC_TYPE} AND column_name NOT IN ('transaction_id', 'is_fraud')),
    joined AS (
        SELECT t.*, i.* EXCLUDE (transaction_id)
        FROM txn_train t LEFT JOIN ident_train i ON t.transaction_id = i.transaction_id),
    as_double AS (
        SELECT coalesce(transaction_id, 0) AS __id,
               TRY_CAST(COLUMNS(* EXCLUDE (transaction_id)) AS DOUBLE)
        FROM joined),
    cells AS (
        SELECT * FROM as_double
        UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (__id)))))
    SELECT __id AS transaction_id, feature,
           CASE WHEN v > 0 THEN 'Infinity' ELSE '-Infinity' END AS value
    FROM cells
    WHERE feature IN (SELECT column_name FROM features) AND isinf(v)
"""
