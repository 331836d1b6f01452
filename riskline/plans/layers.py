"""The scoring run as stored layers, and the same flow in one session.

Layers, each runnable alone from the previous layer's stored output:

``ingest``   raw transaction and identity tables stored as they are;
``clean``    each split's transactions enriched with identity rows, then
             numeric gaps zero-filled;
``features`` the feature list derived from the training split and stored
             as a manifest; training and scoring feature tables;
``scoring``  model fitted on the training features and stored; one
             probability per scoring feature row stored as predictions;
``publish``  predictions checked against the output contract, then
             published as the scored transactions table.

Every layer replaces its outputs whole, so a rerun never appends. After a
layer finishes, the run's progress record is rewritten with the finished
layers; :func:`resume` reads it and restarts at the first unfinished layer,
reading the stored layers below it instead of rebuilding them. A failing layer raises, so the
layers after it do not run.

:func:`score_tables` is the same flow with no stored layer: one plan per
split; the fit persists the training features while it reads them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskline.functions.columns import ref
from riskline.operators.contracts import ID_COLUMN, PROBABILITY_COLUMN, output_projection
from riskline.operators.enrich import enrich
from riskline.operators.features import LABEL_COLUMN, FeatureSpec, align, training_table
from riskline.operators.fill import fill_numeric
from riskline.operators.model import fit, score
from riskline.operators.publish import publish, read_published
from riskline.sources.manifest import load_manifest, save_manifest
from riskline.sources.models import load_model, save_model
from riskline.sources.tables import replace_table, scan_table

RAW_TABLES = ("txn_train", "ident_train", "txn_score", "ident_score")
SPLITS = {"train": ("txn_train", "ident_train"), "score": ("txn_score", "ident_score")}
LAYERS = ("ingest", "clean", "features", "scoring", "publish")


@dataclass(frozen=True)
class Layout:
    """Where each stored table of a run lives, under one root folder."""

    root: str

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def bronze(self, name: str) -> str:
        return self._at("bronze", name)

    def silver(self, split: str) -> str:
        return self._at("silver", f"{split}_joined")

    def gold(self, split: str) -> str:
        return self._at("gold", f"{split}_features")

    @property
    def manifest(self) -> str:
        return self._at("artifacts", "feature_manifest")

    @property
    def model(self) -> str:
        return self._at("artifacts", "model")

    @property
    def predictions(self) -> str:
        return self._at("artifacts", "predictions")

    @property
    def unidentified(self) -> str:
        return self._at("artifacts", "predictions_without_id")

    @property
    def published(self) -> str:
        return self._at("final", "scored_transactions")

    @property
    def progress(self) -> str:
        return self._at("_progress")


@dataclass(frozen=True)
class Options:
    """Keys and names of a run.

    Columns in ``unfilled`` keep their gaps in the cleaned tables; columns in
    ``not_features`` stay out of the feature list. ``solver`` and ``family`` are
    those of the fit. With the label in ``unfilled``, rows without one are not
    fitted; with the key in it, predictions without one are stored apart.
    """

    key: str = ID_COLUMN
    label: str = LABEL_COLUMN
    max_iter: int = 20
    unfilled: tuple[str, ...] = ()
    not_features: tuple[str, ...] = ()
    solver: str = "newton"
    family: str = "auto"


def write_progress(spark: SparkSession, layout: Layout, done: list[str]) -> None:
    """Record the finished layers; :func:`resume` starts after them."""
    spark.createDataFrame([(layer,) for layer in done], "layer string").coalesce(1).write.mode(
        "overwrite").json(layout.progress)


def completed_layers(spark: SparkSession, layout: Layout) -> list[str]:
    """Layers recorded as finished, in run order; none when no record exists."""
    try:
        done = {r.layer for r in spark.read.schema("layer string").json(layout.progress).collect()}
    except AnalysisException:
        return []
    return [layer for layer in LAYERS if layer in done]


def ingest_layer(spark: SparkSession, raw: Mapping[str, DataFrame], layout: Layout) -> None:
    """Store each raw table unchanged."""
    missing = [name for name in RAW_TABLES if name not in raw]
    if missing:
        raise FileNotFoundError(f"Missing raw input: {missing[0]}")
    for name in RAW_TABLES:
        replace_table(raw[name], layout.bronze(name))


def cleaned_split(facts: DataFrame, side: DataFrame, options: Options = Options()) -> DataFrame:
    """Transactions enriched with identity rows, then every numeric gap set to 0."""
    return fill_numeric(enrich(facts, side, key=options.key), exclude=options.unfilled)


def clean_layer(spark: SparkSession, layout: Layout, options: Options = Options()) -> None:
    for split, (facts, side) in SPLITS.items():
        joined = cleaned_split(scan_table(spark, layout.bronze(facts)),
                               scan_table(spark, layout.bronze(side)), options)
        replace_table(joined, layout.silver(split))


def feature_layer(spark: SparkSession, layout: Layout, options: Options = Options()) -> FeatureSpec:
    train = scan_table(spark, layout.silver("train"))
    scoring = scan_table(spark, layout.silver("score"))
    spec = FeatureSpec.infer(train, options.key, options.label, options.not_features)
    replace_table(training_table(train, spec), layout.gold("train"))
    replace_table(align(scoring, spec), layout.gold("score"))
    save_manifest(spark, spec, layout.manifest)
    return spec


def _fitted(training: DataFrame, spec: FeatureSpec, options: Options) -> PipelineModel:
    if options.label in options.unfilled:
        training = training.where(ref(options.label).isNotNull())
    return fit(training, spec, max_iter=options.max_iter, solver=options.solver,
               family=options.family)


def train_model(spark: SparkSession, layout: Layout, options: Options = Options()):
    """Fit on the stored training features and store the model; returns model and manifest."""
    spec = load_manifest(spark, layout.manifest)
    model = _fitted(scan_table(spark, layout.gold("train")), spec, options)
    save_model(model, layout.model)
    return model, spec


def scoring_layer(spark: SparkSession, layout: Layout, options: Options = Options()) -> None:
    model, spec = train_model(spark, layout, options)
    predictions = score(model, scan_table(spark, layout.gold("score")), spec)
    replace_table(predictions, layout.predictions)


def publish_layer(spark: SparkSession, layout: Layout, options: Options = Options()) -> int:
    predictions = scan_table(spark, layout.predictions)
    if options.key in options.unfilled:
        has_id = ref(ID_COLUMN).isNotNull()
        replace_table(predictions.where(~has_id), layout.unidentified)
        predictions = predictions.where(has_id)
    return publish(predictions, layout.published)


def run_layers(
    spark: SparkSession,
    raw: Mapping[str, DataFrame] | None,
    layout: Layout,
    start: str = "ingest",
    stop: str = "publish",
    options: Options = Options(),
) -> None:
    """Run the layers from ``start`` through ``stop``, recording progress after each.

    ``raw`` is needed only when the ingest layer runs.
    """
    first, last = LAYERS.index(start), LAYERS.index(stop)
    recorded = completed_layers(spark, layout)
    done = [layer for layer in recorded if LAYERS.index(layer) < first]
    if done != recorded:
        write_progress(spark, layout, done)
    for layer in LAYERS[first:last + 1]:
        if layer == "ingest":
            if raw is None:
                raise ValueError("The ingest layer needs the raw tables.")
            ingest_layer(spark, raw, layout)
        elif layer == "clean":
            clean_layer(spark, layout, options)
        elif layer == "features":
            feature_layer(spark, layout, options)
        elif layer == "scoring":
            scoring_layer(spark, layout, options)
        else:
            publish_layer(spark, layout, options)
        done.append(layer)
        write_progress(spark, layout, done)


def resume(spark: SparkSession, raw: Mapping[str, DataFrame] | None, layout: Layout,
           options: Options = Options()) -> DataFrame:
    """Restart a stopped run at the first layer with no progress record.

    Stored layers below it are read as they are; that layer and the later
    ones are rebuilt whole. Returns the published table.
    """
    done = completed_layers(spark, layout)
    next_layer = next((layer for layer in LAYERS if layer not in done), None)
    if next_layer is not None:
        run_layers(spark, raw, layout, start=next_layer, options=options)
    return read_published(spark, layout.published)


def score_tables(
    txn_train: DataFrame,
    ident_train: DataFrame,
    txn_score: DataFrame,
    ident_score: DataFrame,
    options: Options = Options(),
) -> DataFrame:
    """Fraud probability of each scoring transaction, with no stored layer.

    Both splits are joined and filled, features are derived from the
    training split and aligned on the scoring split, the model is fitted and
    the scoring rows are projected to ``(transaction_id, fraud_probability)``.
    """
    train = cleaned_split(txn_train, ident_train, options)
    scoring = cleaned_split(txn_score, ident_score, options)
    spec = FeatureSpec.infer(train, options.key, options.label, options.not_features)
    model = _fitted(training_table(train, spec), spec, options)
    predictions = score(model, align(scoring, spec), spec)
    return output_projection(predictions, ID_COLUMN, PROBABILITY_COLUMN)


def shape_rows(spark: SparkSession, layout: Layout) -> list[tuple]:
    """Row count and width of every stored table of a finished run.

    Counts of stored Parquet tables come from file footers, not data pages.
    """
    spec = load_manifest(spark, layout.manifest)
    rows = []
    for name in RAW_TABLES:
        df = scan_table(spark, layout.bronze(name))
        rows.append(("bronze", name, df.count(), len(df.columns), None))
    for split in SPLITS:
        df = scan_table(spark, layout.silver(split))
        rows.append(("silver", f"{split}_joined", df.count(), len(df.columns), None))
    for split in SPLITS:
        df = scan_table(spark, layout.gold(split))
        rows.append(("gold", f"{split}_features", df.count(), len(df.columns),
                     spec.feature_count))
    df = read_published(spark, layout.published)
    rows.append(("final", "scored_transactions", df.count(), len(df.columns), None))
    return rows


def model_and_manifest(spark: SparkSession, layout: Layout):
    """The stored model and manifest of a run; missing ones raise naming the path."""
    return load_model(layout.model), load_manifest(spark, layout.manifest)


def score_with_stored_model(spark: SparkSession, features: DataFrame, layout: Layout) -> DataFrame:
    """Score an aligned scoring table with the run's stored model, without refitting."""
    model, spec = model_and_manifest(spark, layout)
    return score(model, features, spec)


__all__ = [
    "LAYERS",
    "Layout",
    "Options",
    "RAW_TABLES",
    "SPLITS",
    "clean_layer",
    "cleaned_split",
    "completed_layers",
    "feature_layer",
    "ingest_layer",
    "publish_layer",
    "resume",
    "run_layers",
    "score_tables",
    "score_with_stored_model",
    "scoring_layer",
    "shape_rows",
    "train_model",
    "write_progress",
]
