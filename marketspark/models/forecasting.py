"""The common interface for next-close models, and model-agnostic prediction and evaluation."""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, sqrt


class ReturnModel(Protocol):
    """A trained model that predicts a sample's `next_return`."""

    name: str

    @property
    def settings(self) -> dict:
        """The training settings, as a JSON-serializable dict."""

    def predict(self, samples: DataFrame, column: str) -> DataFrame:
        """Return `samples` with the predicted return added as `column`."""

    def save(self) -> dict:
        """Serialize the model to a dict that `load` can restore."""


class Evaluation(NamedTuple):
    """Train and test row counts, and each model's RMSE on the test split."""

    train_rows: int
    test_rows: int
    rmse: dict[str, float | None]


def add_predicted_close(model: ReturnModel, samples: DataFrame) -> DataFrame:
    """Add `predicted_close` by applying the predicted return to each sample's close."""
    predicted = col("close_price") * (1 + col("forecast"))
    return model.predict(samples, "forecast").withColumn("predicted_close", predicted)


def evaluate(models: Sequence[ReturnModel], samples: DataFrame) -> Evaluation:
    """Evaluate all `models` on the 'test' samples in a single pass."""
    is_test = col("split") == "test"
    forecasts = samples.filter(is_test)
    for model in models:
        forecasts = model.predict(forecasts, model.name)
    metrics = [
        sqrt(avg((col(model.name) - col("next_return")) ** 2)) for model in models
    ]
    test_rows, *rmse = forecasts.agg(count("*"), *metrics).first()
    train_rows = samples.filter(col("split") == "train").count()
    return Evaluation(
        train_rows, test_rows, {m.name: error for m, error in zip(models, rmse)}
    )
