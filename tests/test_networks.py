import numpy as np
import pytest
from pyspark.sql.functions import col

from marketspark.models import features
from marketspark.models.attention import Transformer
from marketspark.models.layers import Weights
from marketspark.models.networks import Forecaster, optimize_with_adam, fit_network
from marketspark.models.recurrent import GRU, SimpleRNN
from marketspark.queries.market_data import MarketData
from marketspark.sources.warehouse import FACT_DAILY_PRICES, FACT_NEWS
from tests.support import assert_unpickles_without_package, assert_same_rows, values

NETWORKS = [SimpleRNN(4), GRU(4), Transformer(width=4)]


def make_random_case(network):
    rng = np.random.default_rng(0)
    forecaster = Forecaster(network, steps=5, features=3)
    params = rng.normal(scale=0.4, size=len(forecaster.initial_weights(0)))
    mask = np.arange(5) >= np.arange(11)[:, None] % 5
    return forecaster, params, rng.normal(size=(11, 5, 3)), mask


@pytest.mark.parametrize("network", NETWORKS, ids=lambda network: network.name)
def test_backpropagation_matches_finite_differences(network):
    forecaster, params, *inputs = make_random_case(network)
    targets = np.linspace(-1, 1, 11)

    def loss(perturbed_params):
        return (
            np.mean((forecaster.forecasts(perturbed_params, *inputs)[0] - targets) ** 2)
            / 2
        )

    deltas = np.eye(len(params)) * 1e-6
    numeric_grad = [
        (loss(params + delta) - loss(params - delta)) / 2e-6 for delta in deltas
    ]
    assert forecaster.gradient(params, *inputs, targets) / 11 == pytest.approx(
        numeric_grad, abs=1e-7
    )


@pytest.mark.parametrize("network", NETWORKS, ids=lambda network: network.name)
def test_sequence_padding_is_masked(network):
    forecaster, params, sequences, mask = make_random_case(network)
    repadded = np.where(mask[..., None], sequences, 9)
    expected, actual = (
        forecaster.forecasts(params, batch, mask) for batch in (sequences, repadded)
    )
    assert expected[0] == pytest.approx(actual[0])


def test_transformer_attention_is_causal():
    forecaster, params, sequences, mask = make_random_case(Transformer(width=4))
    weights = Weights(forecaster.shapes(), params)
    perturbed = sequences + (np.arange(5) == 3)[:, None]
    before, after = (
        forecaster.network.states(weights, batch, mask)[0]
        for batch in (sequences, perturbed)
    )
    assert (before[0] != after[0]).any(axis=1).tolist() == [
        False,
        False,
        False,
        True,
        True,
    ]


def train_on_lag_task(network, seq_len: int, num_steps: int):
    """Train a network to recall the first of `seq_len` inputs and return its RMSE and attention."""
    rng = np.random.default_rng(1)
    forecaster = Forecaster(network, seq_len, features=1)

    def make_batch(batch_size: int):
        sequences = rng.normal(size=(batch_size, seq_len, 1))
        return sequences, np.ones((batch_size, seq_len), bool), sequences[:, 0, 0]

    def compute_gradient(_, params):
        return forecaster.gradient(params, *make_batch(64)) / 64

    params = optimize_with_adam(
        compute_gradient, forecaster.initial_weights(7), num_steps, learning_rate=0.04
    )
    *inputs, targets = make_batch(1000)
    forecasts, attention = forecaster.forecasts(params, *inputs)
    return np.sqrt(np.mean((forecasts - targets) ** 2)), attention


def test_gru_learns_long_range_dependency_that_simple_rnn_misses():
    gru_rmse, rnn_rmse = (
        train_on_lag_task(n, 50, 300)[0] for n in (GRU(), SimpleRNN())
    )
    assert gru_rmse < 0.2 and rnn_rmse > 0.9


def test_attention_peaks_at_target_lag():
    rmse, attention = train_on_lag_task(Transformer(heads=1, layers=1), 8, 300)
    assert rmse < 0.3 and attention.mean(axis=0).argmax() == 0


def test_forecast_and_attention_have_no_lookahead(spark, awkward_market):
    data = MarketData(spark, awkward_market)
    daily_df = data[FACT_DAILY_PRICES]
    news_df = data[FACT_NEWS]
    samples_df = features.build_all_features(daily_df, news_df)
    before_cutoff = col("date_id") < 20250110
    model = fit_network(
        features.filter_splits(samples_df, "train"), Transformer(), epochs=1, batches=2
    )

    forecasts_df = model.predict(samples_df, "forecast").filter(before_cutoff)
    truncated_df = features.build_all_features(
        daily_df.filter(before_cutoff), news_df.filter(before_cutoff)
    )
    columns = ["stock_id", "date_id", "forecast"]
    assert_same_rows(
        forecasts_df.select(*columns),
        model.predict(truncated_df, "forecast").select(*columns),
    )

    day_counts = {}
    for stock_id, _, attention in values(forecasts_df, "stock_id date_id attention"):
        day_counts[stock_id] = day_counts.get(stock_id, 0) + 1
        assert len(attention) == min(day_counts[stock_id], features.SEQUENCE_DAYS)
        assert min(attention) >= 0 and sum(attention) == pytest.approx(1)


def test_networks_unpickle_without_package_installed():
    assert_unpickles_without_package(*map(Forecaster, NETWORKS))
