"""Scoring runs over a folder of raw tables.

Each job takes ``(spark, folder)`` like the reports, runs part or all of
the scoring flow and returns a DataFrame. Jobs that store tables put them
in a fresh folder under the session's ``spark.checkpoint.dir`` and keep it,
because the DataFrames they return read those stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from riskline.operators.calibration import CALIBRATED_COLUMN, calibrate
from riskline.operators.categories import fit_categories, score_categories, with_categories
from riskline.operators.contracts import ID_COLUMN
from riskline.operators.enrich import enrich
from riskline.operators.evaluation import feature_drift, ranking_quality
from riskline.operators.explain import explain, explain_trees
from riskline.operators.features import LABEL_COLUMN, FeatureSpec, align, training_table
from riskline.operators.fill import fill_numeric
from riskline.operators.model import (
    boosted_trees, coefficients, feature_arrays, fit, fraud_probability, score)
from riskline.operators.publish import read_published
from riskline.operators.renamed import renamed_features, with_features_renamed
from riskline.operators.tuning import STEPS, tuned_penalties
from riskline.plans.layers import (
    RAW_TABLES,
    Layout,
    Options,
    model_and_manifest,
    resume,
    run_layers,
    score_tables,
    score_with_stored_model,
    shape_rows,
)
from riskline.plans.reports import enrich_and_fill_score, enrich_and_fill_train, raw
from riskline.sources.manifest import load_manifest, save_manifest
from riskline.sources.models import save_model
from riskline.sources.tables import replace_table, scan_table, storage_root, stored


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: raw(spark, folder, name) for name in RAW_TABLES}


def new_layout(spark: SparkSession, purpose: str) -> Layout:
    return Layout(storage_root(spark, purpose))


def score_new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud probability of each scoring transaction, computed in one session."""
    tables = raw_tables(spark, folder)
    return score_tables(tables["txn_train"], tables["ident_train"],
                        tables["txn_score"], tables["ident_score"])


def score_transactions_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Every layer stored, from the raw tables to the published scored table."""
    layout = new_layout(spark, "end-to-end")
    run_layers(spark, raw_tables(spark, folder), layout)
    return read_published(spark, layout.published)


def train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the stored feature layer, store model and predictions; return the predictions."""
    layout = new_layout(spark, "train-and-score")
    run_layers(spark, raw_tables(spark, folder), layout, stop="scoring")
    return scan_table(spark, layout.predictions)


def checked_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions checked against the output contract, then published; the published rows."""
    layout = new_layout(spark, "checked-publish")
    run_layers(spark, raw_tables(spark, folder), layout, stop="publish")
    return read_published(spark, layout.published)


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored scoring features with the stored model and manifest, no refit."""
    layout = new_layout(spark, "saved-model")
    run_layers(spark, raw_tables(spark, folder), layout, stop="scoring")
    return score_with_stored_model(spark, scan_table(spark, layout.gold("score")), layout)


def explain_fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model's score of each scoring row, split into what every feature adds to it."""
    layout = new_layout(spark, "explained-scores")
    run_layers(spark, raw_tables(spark, folder), layout, stop="scoring")
    model, spec = model_and_manifest(spark, layout)
    return explain(model, scan_table(spark, layout.gold("score")),
                   scan_table(spark, layout.gold("train")), spec)


def restart_after_stop(spark: SparkSession, folder: str, stop: str = "features") -> DataFrame:
    """A run stopped after ``stop`` and resumed from its stored layers; the published table."""
    layout = new_layout(spark, "restart")
    tables = raw_tables(spark, folder)
    run_layers(spark, tables, layout, stop=stop)
    return resume(spark, tables, layout)


LAYER_SHAPE_SCHEMA = StructType([
    StructField("layer", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("row_count", LongType(), False),
    StructField("column_count", IntegerType(), False),
    StructField("feature_count", IntegerType(), True),
])


def layer_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and width of every table a full run stores, layer by layer."""
    layout = new_layout(spark, "layer-shapes")
    run_layers(spark, raw_tables(spark, folder), layout)
    return spark.createDataFrame(shape_rows(spark, layout), LAYER_SHAPE_SCHEMA)


#: Columns that hold codes, not amounts.
CODE_COLUMNS = ("card1", "card2", "card3", "card5", "addr1", "addr2")


def score_with_excluded_columns(spark: SparkSession, folder: str) -> DataFrame:
    """A full run that leaves id and label unfilled and codes out of the features.

    Training rows without a label are not fitted; scoring rows without an id
    are stored apart. Returns the published table.
    """
    layout = new_layout(spark, "excluded-columns")
    run_layers(spark, raw_tables(spark, folder), layout, options=Options(
        unfilled=(ID_COLUMN, LABEL_COLUMN), not_features=CODE_COLUMNS))
    return read_published(spark, layout.published)


MANIFEST_ROWS_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("feature", StringType(), False),
    StructField("id_column", StringType(), False),
    StructField("label_column", StringType(), False),
    StructField("feature_count", IntegerType(), False),
])


def feature_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the feature manifest of the training split, read it back, one row per feature."""
    layout = new_layout(spark, "manifest")
    spec = FeatureSpec.infer(enrich_and_fill_train(spark, folder))
    save_manifest(spark, spec, layout.manifest)
    manifest = load_manifest(spark, layout.manifest)
    rows = [(i, name, manifest.id_column, manifest.label_column, manifest.feature_count)
            for i, name in enumerate(manifest.features)]
    return spark.createDataFrame(rows, MANIFEST_ROWS_SCHEMA)


def assemble_feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's features packed in manifest order as ``array<double>``."""
    train = enrich_and_fill_train(spark, folder)
    spec = FeatureSpec.infer(train)
    return feature_arrays(training_table(train, spec), spec)


def logistic_fit_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training features, store the model; intercept and weights per feature."""
    layout = new_layout(spark, "coefficients")
    train = enrich_and_fill_train(spark, folder)
    spec = FeatureSpec.infer(train)
    model = fit(training_table(train, spec), spec)
    save_model(model, layout.model)
    return coefficients(spark, model, spec)


def feature_tables(spark: SparkSession, folder: str,
                   purpose: str) -> tuple[DataFrame, DataFrame, FeatureSpec]:
    """Training and scoring features as the feature layer stores them, and their manifest."""
    layout = new_layout(spark, purpose)
    run_layers(spark, raw_tables(spark, folder), layout, stop="features")
    return (scan_table(spark, layout.gold("train")), scan_table(spark, layout.gold("score")),
            load_manifest(spark, layout.manifest))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the scoring rows has moved from the training rows."""
    return feature_drift(*feature_tables(spark, folder, "feature-drift")).select(
        "position", "feature", "train_zero_share", "score_zero_share", "distance")


#: Transactions before this many seconds are fitted, later ones test the fit: 150 days.
TEST_FROM = 150 * 86_400


def evaluate_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking quality of a model on the rows it was fitted on and on later ones."""
    train = stored(training_features(spark, folder), "evaluated-features")
    spec = FeatureSpec.infer(train)
    is_test = F.col("transaction_dt") >= TEST_FROM
    model = fit(train.where(~is_test), spec)
    scored = model.transform(train).select(
        F.when(is_test, "test").otherwise("fit").alias("part"),
        F.col(LABEL_COLUMN).alias("label"), fraud_probability(model).alias("probability"))
    return ranking_quality(scored)


def calibrate_fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud probabilities before and after calibration on transactions the model never saw.

    The calibrated model is stored. Held-out training transactions and scoring
    transactions are returned as two parts.
    """
    train, scoring, spec = feature_tables(spark, folder, "calibration")
    is_held_out = F.col("transaction_dt") >= TEST_FROM
    held_out = train.where(is_held_out)
    model = fit(train.where(~is_held_out), spec)
    calibrated = calibrate(model, held_out, spec)
    save_model(calibrated, new_layout(spark, "calibration").model)

    def part(name: str, rows: DataFrame, label: str) -> DataFrame:
        return calibrated.transform(rows).select(
            F.lit(name).alias("part"), ID_COLUMN, F.expr(label).alias(LABEL_COLUMN),
            fraud_probability(model).alias("fraud_probability"), CALIBRATED_COLUMN)

    return part("held_out", held_out, LABEL_COLUMN).union(
        part("score", scoring, "CAST(NULL AS INT)"))


#: Penalties to choose from, and the days at which the windows of later transactions start.
PENALTIES = (0.0005, 0.005, 0.05, 0.5)
WINDOW_DAYS = (90, 120, 150)


def tune_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well each penalty's models rank later frauds; the best one's final model is stored."""
    train = stored(training_features(spark, folder), "tuned-features")
    spec = FeatureSpec.infer(train)
    starts = [day * 86_400 for day in WINDOW_DAYS]
    found = tuned_penalties(train, spec, PENALTIES, list(zip(starts, [*starts[1:], None])),
                            "transaction_dt")
    chosen = next(row[0] for row in found if row[-1])
    save_model(fit(train, spec, max_iter=STEPS, solver="lbfgs", penalty=chosen),
               new_layout(spark, "tuned").model)
    return spark.createDataFrame(
        [(penalty, start // 86_400, *rest) for penalty, start, *rest in found],
        "penalty double, first_day int, fit_rows bigint, test_rows bigint, pr_auc double, "
        "chosen boolean")


def repair_renamed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of lost features and new scoring columns, and how far their values differ.

    Scoring features with the matched columns in place are stored.
    """
    tables = raw_tables(spark, folder)
    train = enrich(tables["txn_train"], tables["ident_train"])
    scoring = enrich(tables["txn_score"], tables["ident_score"])
    spec = FeatureSpec.infer(train)
    pairs = renamed_features(train, scoring, spec)
    replace_table(align(fill_numeric(with_features_renamed(scoring, pairs)), spec),
                  new_layout(spark, "renamed-features").gold("score"))
    return spark.createDataFrame(
        pairs, "feature string, candidate string, distance double, matched boolean")


#: Weight of the squared weights in fits on category values.
CATEGORY_PENALTY = 0.05


def score_with_category_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud probabilities from numeric features and every value of cards and text columns."""
    train = enrich_and_fill_train(spark, folder)
    categories = ["card1", *[f.name for f in train.schema.fields
                             if isinstance(f.dataType, StringType)]]
    spec = FeatureSpec.infer(train, exclude=["card1"])
    path = new_layout(spark, "category-features").model
    fit_categories(stored(with_categories(train, spec, categories), "category-rows"),
                   spec, categories, CATEGORY_PENALTY, path)
    scoring = with_categories(enrich_and_fill_score(spark, folder), spec, categories)
    return score_categories(scoring, spec, path)


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud probabilities of new transactions from boosted trees, which are stored."""
    train, scoring, spec = feature_tables(spark, folder, "boosted-trees")
    model = boosted_trees(train, spec)
    save_model(model, new_layout(spark, "boosted-trees").model)
    return score(model, scoring, spec)


def explain_boosted_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The boosted trees' score of each scoring row, split into what every feature adds to it."""
    train, scoring, spec = feature_tables(spark, folder, "explained-trees")
    model, path = boosted_trees(train, spec), new_layout(spark, "explained-trees").model
    save_model(model, path)
    return explain_trees(model, path, scoring, spec)


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    train = enrich_and_fill_train(spark, folder)
    return training_table(train, FeatureSpec.infer(train))



# DuckDB SQL stating what two of the runs return, over the raw tables
# registered as views under their names. Used by the tests as oracles.

_FEATURES = """
    SELECT CAST(row_number() OVER (ORDER BY part, pos) - 1 AS INTEGER) AS position,
           column_name AS feature
    FROM (
        SELECT column_name, data_type, ordinal_position AS pos, 0 AS part
        FROM information_schema.columns WHERE table_name = 'txn_train'
        UNION ALL
        SELECT column_name, data_type, ordinal_position AS pos, 1 AS part
        FROM information_schema.columns
        WHERE table_name = 'ident_train' AND column_name <> 'transaction_id')
    WHERE (data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT')
           OR data_type LIKE 'DECIMAL%')
      AND column_name NOT IN ('transaction_id', 'is_fraud')
"""

FEATURE_MANIFEST_SQL = f"""
    WITH features AS ({_FEATURES})
    SELECT position, feature, 'transaction_id' AS id_column, 'is_fraud' AS label_column,
           CAST(count(*) OVER () AS INTEGER) AS feature_count
    FROM features
"""


def _width(table: str) -> str:
    return (f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns "
            f"WHERE table_name = '{table}')")


def _joined_rows(facts: str, side: str) -> str:
    return (f"(SELECT count(*) FROM {facts} t LEFT JOIN {side} i "
            f"ON t.transaction_id = i.transaction_id)")


LAYER_SHAPE_SQL = f"""
    WITH n AS (SELECT CAST(count(*) AS INTEGER) AS features FROM ({_FEATURES}))
    SELECT 'bronze' AS layer, 'txn_train' AS table_name, (SELECT count(*) FROM txn_train) AS row_count,
           {_width('txn_train')} AS column_count, CAST(NULL AS INTEGER) AS feature_count
    UNION ALL SELECT 'bronze', 'ident_train', (SELECT count(*) FROM ident_train),
           {_width('ident_train')}, NULL
    UNION ALL SELECT 'bronze', 'txn_score', (SELECT count(*) FROM txn_score),
           {_width('txn_score')}, NULL
    UNION ALL SELECT 'bronze', 'ident_score', (SELECT count(*) FROM ident_score),
           {_width('ident_score')}, NULL
    UNION ALL SELECT 'silver', 'train_joined', {_joined_rows('txn_train', 'ident_train')},
           {_width('txn_train')} + {_width('ident_train')} - 1, NULL
    UNION ALL SELECT 'silver', 'score_joined', {_joined_rows('txn_score', 'ident_score')},
           {_width('txn_score')} + {_width('ident_score')} - 1, NULL
    UNION ALL SELECT 'gold', 'train_features', {_joined_rows('txn_train', 'ident_train')},
           (SELECT features FROM n) + 2, (SELECT features FROM n)
    UNION ALL SELECT 'gold', 'score_features', {_joined_rows('txn_score', 'ident_score')},
           (SELECT features FROM n) + 1, (SELECT features FROM n)
    UNION ALL SELECT 'final', 'scored_transactions', {_joined_rows('txn_score', 'ident_score')},
           2, NULL
"""
