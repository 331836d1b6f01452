"""Model storage: a fitted ``PipelineModel`` saved and loaded by path."""

from __future__ import annotations

from pyspark.ml import PipelineModel


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing any model stored at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a stored pipeline; a missing one raises ``FileNotFoundError`` naming the path."""
    try:
        return PipelineModel.load(path)
    except Exception as error:
        text = str(error)
        if ("does not exist" in text or "PATH_NOT_FOUND" in text
                or "InvalidInputException" in text or "FileNotFound" in text):
            raise FileNotFoundError(f"Missing model: {path}") from error
        raise
