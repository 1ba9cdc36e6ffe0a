"""Check linear models against NumPy least squares and other models by their held-out accuracy."""

import re
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from marketspark.models import features, linear, registry, trees
from marketspark.models.histograms import Node
from marketspark.plans import training
from marketspark.queries import models as queries
from marketspark.queries.market_data import MarketData
from marketspark.session import checkpoint_to_shared_dir, create_small_df
from marketspark.sources.warehouse import FACT_DAILY_PRICES, FACT_NEWS
from tests.support import assert_same_rows, run_sql, values

FEATURES = list(features.PRICE_FEATURES)
KEY = ["stock_id", "date_id"]


def load_samples(data_dir: str) -> pd.DataFrame:
    sql = f"""
    SELECT *, CAST(close_price AS DOUBLE) AS price, coalesce(tone, 0) AS sentiment,
        lead(close_price) OVER (PARTITION BY stock_id ORDER BY date_id) AS actual_close,
        stock_id IN (SELECT stock_id FROM dim_stock) AS is_listed
    FROM ({queries.PRICE_FEATURES_SQL})
    LEFT JOIN (SELECT stock_id, date_id, avg(sentiment_score) AS tone FROM fact_news GROUP BY ALL)
        USING (stock_id, date_id)
    """
    return run_sql(data_dir, sql).to_pandas(integer_object_nulls=True)


def least_squares(
    train: pd.DataFrame, test: pd.DataFrame, feature_cols=FEATURES
) -> pd.Series:
    weights, *_ = np.linalg.lstsq(
        train[feature_cols].assign(one=1.0), train.next_return
    )
    return test[feature_cols].assign(one=1.0) @ weights


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(errors**2)))


def load_train_test_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    samples = load_samples(data_dir)
    return samples.query("split == 'train'"), samples.query("split == 'test'")


@pytest.mark.parametrize(
    "query, extra",
    [(queries.linear_close_model, []), (queries.sentiment_close_model, ["sentiment"])],
)
def test_linear_forecasts_match_least_squares(spark, awkward_market, query, extra):
    train, test = load_train_test_split(awkward_market)
    expected = test[[*KEY, *extra, "next_date_id", "actual_close"]].assign(
        predicted_close=test.price * (1 + least_squares(train, test, FEATURES + extra))
    )
    assert_same_rows(query(spark, awkward_market), expected.to_dict("records"))


def test_batch_scoring(spark, awkward_market):
    samples = load_samples(awkward_market)
    labeled = samples.query("split != 'score'")
    unlabeled = samples.query("split == 'score' & is_listed")
    expected = unlabeled[["stock_id"]].assign(
        prediction_date=date(2025, 3, 3),
        target_date=date(2025, 3, 4),
        model_name="linear_regression",
        model_version="v1",
        predicted_close=unlabeled.price * (1 + least_squares(labeled, unlabeled)),
    )
    forecasts_df = queries.model_batch_scoring(spark, awkward_market)
    assert_same_rows(forecasts_df, expected.to_dict("records"))


def test_walk_forward(spark, awkward_market):
    labeled = load_samples(awkward_market).query("split != 'score'")
    months, expected = labeled.next_date_id // 100, []
    for month in sorted(set(months))[1:]:
        train = labeled[months < month]
        test = labeled[months == month]
        expected.append(
            {
                "month_start": date(month // 100, month % 100, 1),
                "train_rows": len(train),
                "test_rows": len(test),
                "model_rmse": rmse(least_squares(train, test) - test.next_return),
                "baseline_rmse": rmse(test.ma_gap - test.next_return),
            }
        )
    assert_same_rows(queries.walk_forward_retraining(spark, awkward_market), expected)


@pytest.mark.parametrize(
    "rows, mean",
    [
        ([], 0),
        ([(0.1, 0.7, 1.0), (0.2, 0.1, 2.0)], 1.5),
        ([(x / 10, 0.3, float(x)) for x in range(9)], 4),
        ([(x / 10, 0.3 * x + 0.1, float(x)) for x in range(9)], 4),
    ],
    ids=["no samples", "too few samples", "constant feature", "dependent features"],
)
def test_rank_deficient_fit_falls_back_to_mean(spark, rows, mean):
    samples_df = create_small_df(spark, rows, "a double, b double, next_return double")
    model = linear.fit_linear(samples_df, ["a", "b"])
    assert (model.intercept, model.weights) == (mean, {})


@pytest.mark.parametrize(
    "query",
    [
        queries.forest_close_model,
        queries.boosted_close_model,
        queries.sequence_close_model,
        queries.gated_close_model,
        queries.attention_close_model,
    ],
)
def test_held_out_rmse_is_close_to_linear_model(spark, sample_market, query):
    train, test = load_train_test_split(sample_market)
    forecasts = (
        query(spark, sample_market)
        .toArrow()
        .to_pandas()
        .merge(test, on=KEY, how="outer")
    )
    assert len(forecasts) == len(test) >= 1000
    assert forecasts.actual_close_x.equals(forecasts.actual_close_y)
    errors = (
        forecasts.predicted_close / forecasts.price - 1 - forecasts.next_return
    ).to_numpy()
    assert rmse(errors) <= 1.05 * rmse(least_squares(train, test) - test.next_return)


@pytest.fixture
def fit(request):
    """Return the requested trainer, limited to one epoch for neural networks."""
    is_network = request.param in ("recurrent", "gated", "attention")
    return partial(
        training.TRAINERS[request.param], **({"epochs": 1} if is_network else {})
    )


@pytest.mark.parametrize("fit", training.TRAINERS, indirect=True)
def test_loaded_model_reproduces_forecasts_from_full_history(
    spark, awkward_market, tmp_path, fit
):
    data = MarketData(spark, awkward_market)
    daily_df = data[FACT_DAILY_PRICES]
    news_df = data[FACT_NEWS]
    forecasts_df = training.train_and_forecast(daily_df, fit, str(tmp_path), news_df)

    test_df = features.filter_splits(
        features.build_all_features(daily_df, news_df), "test"
    )
    rescored_df = registry.load_model(spark, str(tmp_path)).predict(test_df, "forecast")
    assert_same_rows(
        rescored_df.select(*KEY, "forecast"), forecasts_df.select(*KEY, "forecast")
    )


def test_model_is_fit_on_training_split_only(spark, awkward_market, tmp_path):
    mock_fit = Mock(return_value=linear.BASELINE_MODEL)
    daily_df = MarketData(spark, awkward_market)[FACT_DAILY_PRICES]
    training.train_and_forecast(daily_df, mock_fit, str(tmp_path))

    expected = run_sql(
        awkward_market, f"FROM ({queries.PRICE_FEATURES_SQL}) WHERE split = 'train'"
    )
    assert_same_rows(
        mock_fit.call_args.args[0].select(*expected.column_names), expected
    )


@pytest.mark.parametrize(
    "fit", ["forest", "boosted", "recurrent", "attention"], indirect=True
)
def test_empty_training_set_forecasts_zero_return(spark, awkward_market, tmp_path, fit):
    data = MarketData(spark, awkward_market)
    forecasts_df = training.train_and_forecast(
        data[FACT_DAILY_PRICES],
        fit,
        str(tmp_path),
        data[FACT_NEWS],
        split_date=date(2000, 1, 1),
    )
    assert set(values(forecasts_df, "forecast")) == {(0.0,)}


def test_training_saves_best_model_and_records_all_candidates(
    spark, sample_market, tmp_path
):
    train, test = load_train_test_split(sample_market)
    registry.save_model(spark, linear.BASELINE_MODEL, str(tmp_path))
    daily_df = MarketData(spark, sample_market)[FACT_DAILY_PRICES]
    report = training.train_best_model(daily_df, str(tmp_path)).collect()

    rmse_by_model = {row.model_name: row.rmse for row in report}
    linear_rmse = rmse(least_squares(train, test) - test.next_return)
    assert {(row.train_rows, row.test_rows) for row in report} == {
        (len(train), len(test))
    }
    assert rmse_by_model["linear_regression"] == pytest.approx(linear_rmse)
    assert rmse_by_model["moving_average_baseline"] == pytest.approx(
        rmse(test.ma_gap - test.next_return)
    )
    assert (
        max(rmse_by_model["random_forest"], rmse_by_model["boosted_trees"])
        <= 1.05 * linear_rmse
    )

    best_name = min(rmse_by_model, key=rmse_by_model.get)
    assert [row.model_name for row in report if row.is_best] == [best_name]
    assert registry.load_model(spark, str(tmp_path)).name == best_name
    candidates = registry.load_candidates(spark, str(tmp_path))
    assert {
        entry["name"]: entry["rmse"] for entry in candidates if entry["settings"]
    } == rmse_by_model
    assert len(list(Path(tmp_path).glob("*xxx/*.json"))) == 2


@pytest.mark.parametrize("fit", ["forest", "recurrent", "attention"], indirect=True)
def test_model_is_independent_of_partition_count(spark, awkward_market, fit):
    data = MarketData(spark, awkward_market)
    samples_df = features.build_all_features(data[FACT_DAILY_PRICES], data[FACT_NEWS])
    samples_df = checkpoint_to_shared_dir(features.filter_splits(samples_df, "train"))
    single_partition_df, multi_partition_df = (
        fit(samples_df.repartition(num_partitions))
        .predict(samples_df, "forecast")
        .select(*KEY, "forecast")
        for num_partitions in (1, 5)
    )
    assert_same_rows(single_partition_df, multi_partition_df)


def test_forest_codegen_stays_within_jit_method_size_limit(spark, capsys):
    split_nodes = {node_id: Node(0, 0, 0, "x", 0.5, 1) for node_id in range(1, 16)}
    forest = [
        split_nodes | {n: Node(0, 0, n * tree_id / 4) for n in range(16, 32)}
        for tree_id in range(32)
    ]
    samples_df = spark.range(2).selectExpr("double(id) AS x")
    forecasts_df = trees.TreeModel(trees.FOREST_NAME, {}, forest).predict(
        samples_df, "forecast"
    )
    assert values(forecasts_df) == [
        (0, 16 * sum(range(32)) / 4),
        (1, 31 * sum(range(32)) / 4),
    ]

    forecasts_df.explain("codegen")
    method_bytes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_bytes and all(0 < int(size) <= 8000 for size in method_bytes)
