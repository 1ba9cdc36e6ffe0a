"""Versioned model registry. Each save adds a new version, so models are never overwritten."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketspark.models.forecasting import ReturnModel
from marketspark.models.linear import LinearModel
from marketspark.models.networks import NetworkModel
from marketspark.models.trees import TreeModel
from marketspark.sources.files import VersionLog

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (LinearModel, TreeModel, NetworkModel)
}


def save_model(
    spark: SparkSession, model: ReturnModel, path: str, candidates: Sequence[dict] = ()
) -> None:
    """Save `model` as the latest version at `path`, with the `candidates` it was selected from."""
    document = {
        "kind": type(model).__name__,
        "model": model.save(),
        "candidates": list(candidates),
    }
    version_log = VersionLog(spark, path)
    while not version_log.add(version_log.newest()[0] + 1, document):
        continue


def load_model(spark: SparkSession, path: str) -> ReturnModel:
    """Load the latest model version saved at `path`."""
    document = _load_latest_document(spark, path)
    return _MODEL_CLASSES[document["kind"]].load(document["model"])


def load_candidates(spark: SparkSession, path: str) -> list[dict]:
    """Return the name, settings and error of each candidate the latest model was selected from."""
    return _load_latest_document(spark, path)["candidates"]


def _load_latest_document(spark: SparkSession, path: str) -> dict:
    _, document = VersionLog(spark, path).newest()
    if document is None:
        raise FileNotFoundError(f"no model is saved at {path}")
    return document
