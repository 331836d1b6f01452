"""The stored feature tables of a folder, value by value against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskline.plans import reports, runs

ID, LABEL = "transaction_id", "is_fraud"


def joined(folder: str, split: str) -> pd.DataFrame:
    """Transactions with their identity rows; a null id matches nothing."""
    facts, side = (pd.read_parquet(f"{folder}/{name}_{split}.parquet", dtype_backend="pyarrow")
                   for name in ("txn", "ident"))
    return facts.merge(side[side[ID].notna()], how="left", on=ID)


def is_number(column: pd.Series) -> bool:
    return pd.api.types.is_numeric_dtype(column.dtype)


def plain(column: pd.Series) -> np.ndarray:
    """Doubles, gaps as 0."""
    return np.nan_to_num(pd.to_numeric(column, errors="coerce").astype("float64").to_numpy(
        na_value=np.nan), nan=0.0, posinf=np.inf, neginf=-np.inf)


def same_rows(got: np.ndarray, want: np.ndarray) -> None:
    assert got.shape == want.shape
    got, want = (x[np.lexsort(x.T)] for x in (got + 0.0, want + 0.0))
    np.testing.assert_array_equal(got, want)


@pytest.mark.parametrize("job, split", [(reports.enrich_and_fill_train, "train"),
                                        (reports.enrich_and_fill_score, "score")])
def test_cleaned_splits_keep_every_row_and_fill_numbers_only(spark, tiny, job, split):
    want, got = joined(tiny, split), job(spark, tiny).toPandas()
    assert list(got.columns) == list(want.columns)
    numbers = [c for c in want if is_number(want[c])]
    same_rows(got[numbers].to_numpy("float64"), np.column_stack([plain(want[c]) for c in numbers]))
    for name in set(want) - set(numbers) - {"received_at"}:
        assert (got[name].value_counts().to_dict() == want[name].value_counts().to_dict()), name


def test_feature_tables_hold_the_training_features_in_order(spark, tiny):
    train, score = joined(tiny, "train"), joined(tiny, "score")
    features = [c for c in train if is_number(train[c]) and c not in (ID, LABEL)]
    got = reports.training_feature_table(spark, tiny).toPandas()
    assert list(got.columns) == [ID, LABEL, *features]
    same_rows(got.to_numpy("float64"), np.column_stack([plain(train[c]) for c in got]))
    got = reports.align_scoring_features(spark, tiny).toPandas()
    assert list(got.columns) == [ID, *features]
    same_rows(got.to_numpy("float64"), np.column_stack(
        [plain(score[c]) if c in score else np.zeros(len(score)) for c in got]))


def test_excluded_columns_leave_ids_as_they_are(spark, tiny):
    want = joined(tiny, "score")[ID].dropna().astype("int64")
    got = runs.score_with_excluded_columns(spark, tiny).toPandas()
    assert sorted(got[ID]) == sorted(want)
    assert got.fraud_probability.between(0, 1).all()
