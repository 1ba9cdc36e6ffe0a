"""Training and inference for neural networks over each stock's recent prices and news sentiment.

Training is synchronous and data-parallel. Each sample is assigned to one of a fixed number of
mini-batches by a hash of its key. At each step, every task sums the gradients of its samples in
that mini-batch, so the trained network does not depend on the number of tasks or cores. Only
gradients leave the executors, and a failed task is simply retried.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    element_at,
    exp,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from marketspark.models.attention import Transformer
from marketspark.models.features import SENTIMENT_FEATURES, SEQUENCE_DAYS
from marketspark.models.layers import Network, Shapes, Weights
from marketspark.models.recurrent import GRU, SimpleRNN
from marketspark.session import tallied

NETWORKS = {
    network_cls.name: network_cls for network_cls in (SimpleRNN, GRU, Transformer)
}

EPOCHS = 4
BATCHES = 6
LEARNING_RATE = 0.04

# Huber loss threshold, in units of the return scale. The loss is quadratic up to this error and
# linear beyond it, so a single bad price cannot dominate training.
MAX_ERROR = 10

# The decay rates of Adam's two moving averages (Kingma and Ba, 2015).
_ADAM_BETAS = np.array([[0.7], [0.99]])
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class Forecaster:
    """A sequence encoder (`network`) with a fixed input shape and a linear readout layer."""

    network: Network
    steps: int = SEQUENCE_DAYS
    features: int = len(SENTIMENT_FEATURES)

    def shapes(self) -> Shapes:
        readout = {"readout": (self.network.width + 1, 1)}
        return {**self.network.shapes(self.steps, self.features), **readout}

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights with a zero readout, so an untrained network predicts no change."""
        weights = Weights(self.shapes())
        rng = np.random.default_rng(seed)
        for name in self.network.shapes(self.steps, self.features):
            matrix = weights.values[name]
            matrix[:] = rng.normal(scale=0.5 / np.sqrt(len(matrix)), size=matrix.shape)
            matrix[-1] = self.network.biases().get(name, 0)
        return weights.vector

    def forecasts(
        self, params: np.ndarray, inputs: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the forecast for each sequence and the network's attention weights, if any."""
        weights = Weights(self.shapes(), params)
        encoded, _, attention = self.network.encode(weights, inputs, mask)
        return weights.dense("readout", encoded)[0][:, 0], attention

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        mask: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of half the sum of squared errors, clipping errors at `MAX_ERROR`."""
        weights = Weights(self.shapes(), params)
        encoded, backward, _ = self.network.encode(weights, inputs, mask)
        forecasts, readout_backward = weights.dense("readout", encoded)
        backward(
            readout_backward(np.clip(forecasts[:, 0] - targets, -MAX_ERROR, MAX_ERROR))
        )
        return weights.gradient


@dataclass(frozen=True)
class NetworkModel:
    """A trained network. Its input features and target returns are normalized by `scales`."""

    network: Network
    training: dict
    scales: dict[str, float]
    weights: list[float]

    @property
    def name(self) -> str:
        return self.network.name

    @property
    def settings(self) -> dict:
        return asdict(self.network) | self.training

    def predict(self, samples: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted return to `samples`, plus the `attention` weights for a transformer."""
        scored_df = samples.withColumn("outputs", self._outputs())
        if isinstance(self.network, Transformer):
            scored_df = scored_df.withColumn("attention", col("outputs.attention"))
        return scored_df.withColumn(output_col, col("outputs.forecast")).drop("outputs")

    def save(self) -> dict:
        return asdict(self) | {"name": self.name}

    @classmethod
    def load(cls, document: dict) -> "NetworkModel":
        network = NETWORKS[document["name"]](**document["network"])
        return cls(
            network, document["training"], document["scales"], document["weights"]
        )

    def _outputs(self) -> Column:
        forecaster = Forecaster(self.network)
        params = np.array(self.weights)
        scales = self.scales

        def predict_chunk(sequences: pa.Array) -> pa.Array:
            inputs, mask = _pad_sequences(sequences, scales)
            forecasts, attention = forecaster.forecasts(params, inputs, mask)
            padded_attention = np.zeros(mask.shape) if attention is None else attention
            offsets = np.cumulative_sum(
                mask.sum(axis=1), include_initial=True, dtype=np.int32
            )
            attention_lists = pa.ListArray.from_arrays(offsets, padded_attention[mask])
            columns = [forecasts * scales["next_return"], attention_lists]
            return pa.StructArray.from_arrays(columns, ["forecast", "attention"])

        @arrow_udf("forecast double, attention array<double>")
        def predict_udf(sequences: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [predict_chunk(chunk) for chunk in _split_into_chunks(sequences)]
            )

        return predict_udf("sequence")


def fit_network(
    samples: DataFrame,
    network: Network,
    epochs: int = EPOCHS,
    batches: int = BATCHES,
    learning_rate: float = LEARNING_RATE,
    seed: int = 7,
) -> NetworkModel:
    """Fit `network` to predict `next_return` from `sequence`. More samples allow more `batches`."""
    forecaster = Forecaster(network)
    batch_no = pmod(xxhash64("stock_id", "date_id", lit(seed)), lit(batches))
    # Sort by batch so that each step can use the cache's statistics to skip the other batches.
    batched_df = samples.select(batch_no.alias("batch_no"), "sequence", "next_return")
    batched_df = batched_df.sortWithinPartitions("batch_no")

    latest_indices = enumerate(SENTIMENT_FEATURES, -len(SENTIMENT_FEATURES))
    latest_values = {
        name: element_at("sequence", index) for index, name in latest_indices
    }
    scale_exprs = {name: _robust_scale(value) for name, value in latest_values.items()}
    with tallied(
        batched_df, **scale_exprs, next_return=_robust_scale(col("next_return"))
    ) as (train_df, stats):
        scales = {name: scale or 1.0 for name, scale in stats.items()}

        def compute_batch_gradient(step: int, params: np.ndarray) -> np.ndarray:
            batch_df = train_df.filter(col("batch_no") == step % batches)
            return _compute_mean_gradient(batch_df, forecaster, params, scales)

        num_steps = epochs * batches if stats["next_return"] else 0
        weights = optimize_with_adam(
            compute_batch_gradient,
            forecaster.initial_weights(seed),
            num_steps,
            learning_rate,
        )
    hyperparams = {
        "epochs": epochs,
        "batches": batches,
        "learning_rate": learning_rate,
        "seed": seed,
    }
    return NetworkModel(network, hyperparams, scales, weights.tolist())


def optimize_with_adam(
    gradient_fn: Callable[[int, np.ndarray], np.ndarray],
    params: np.ndarray,
    num_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Return `params` after `num_steps` of Adam, decaying the learning rate linearly to zero."""
    moments = np.zeros((2, len(params)))
    for step, rate in enumerate(
        np.linspace(learning_rate, 0, num_steps, endpoint=False)
    ):
        grad = gradient_fn(step, params)
        moments = _ADAM_BETAS * moments + (1 - _ADAM_BETAS) * [grad, grad**2]
        first_moment, second_moment = moments / (1 - _ADAM_BETAS ** (step + 1))
        params = params - rate * first_moment / (np.sqrt(second_moment) + 1e-3)
    return params


def _robust_scale(value: Column) -> Column:
    """Return an outlier-robust scale: twice the geometric mean of the non-zero absolute values."""
    return 2 * exp(avg(when(F.abs(value) > 1e-9, log(F.abs(value)))))


def _compute_mean_gradient(
    samples: DataFrame,
    forecaster: Forecaster,
    params: np.ndarray,
    scales: dict[str, float],
) -> np.ndarray:
    """Return the mean gradient over all partitions of `samples`, or zeros if it is empty."""

    def sum_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grad_sum, row_count = np.zeros((2, len(params)))
        for chunk in (part for batch in batches for part in _split_into_chunks(batch)):
            targets = chunk["next_return"].to_numpy() / scales["next_return"]
            grad_sum += forecaster.gradient(
                params, *_pad_sequences(chunk["sequence"], scales), targets
            )
            row_count += len(chunk)
        yield pa.record_batch(
            {"index": np.arange(len(params)), "slope": grad_sum, "rows": row_count}
        )

    sums_df = samples.mapInArrow(
        sum_partition_gradients, "index long, slope double, rows double"
    )
    means = dict(
        sums_df.groupBy("index")
        .agg(try_divide(F.sum("slope"), F.sum("rows")))
        .collect()
    )
    return np.array([means.get(index) or 0.0 for index in range(len(params))])


def _split_into_chunks[T: (pa.Array, pa.RecordBatch)](rows: T) -> list[T]:
    return [
        rows.slice(offset, _CHUNK_SIZE) for offset in range(0, len(rows), _CHUNK_SIZE)
    ]


def _pad_sequences(
    sequences: pa.Array, scales: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled, left-padded inputs shaped (sample, step, feature) and a valid-step mask."""
    values = sequences.flatten().to_numpy().reshape(-1, len(SENTIMENT_FEATURES))
    lengths = sequences.value_lengths().to_numpy() // len(SENTIMENT_FEATURES)
    mask = np.arange(SEQUENCE_DAYS) >= SEQUENCE_DAYS - lengths[:, None]
    inputs = np.zeros((*mask.shape, len(SENTIMENT_FEATURES)))
    inputs[mask] = np.arcsinh(values / [scales[name] for name in SENTIMENT_FEATURES])
    return inputs, mask
