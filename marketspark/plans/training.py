"""Build features, then train and save models that predict the next close."""

import math
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, sqrt

from marketspark.models.attention import Transformer
from marketspark.models.features import (
    SPLIT_DATE,
    build_all_features,
    filter_splits,
    build_price_samples,
    split_closes,
)
from marketspark.models.forecasting import ReturnModel, evaluate, add_predicted_close
from marketspark.models.linear import BASELINE_MODEL, fit_linear, fit_per_stock
from marketspark.models.networks import fit_network
from marketspark.models.recurrent import GRU, SimpleRNN
from marketspark.models.registry import save_model
from marketspark.models.trees import BOOSTED_NAME, TreeModel, fit_boosted, fit_forest
from marketspark.session import (
    ObservedMetrics,
    cached,
    run_in_parallel,
    create_small_df,
)
from marketspark.sources.store import Replace, TableStore
from marketspark.sources.table import Table
from marketspark.sources.warehouse import FACT_DAILY_PRICES, FACT_NEWS

type Fit = Callable[[DataFrame], ReturnModel]

# Training functions, keyed by the model type that jobs use to select one.
TRAINERS: dict[str, Fit] = {
    "linear": fit_linear,
    "forest": fit_forest,
    "boosted": fit_boosted,
    "recurrent": partial(fit_network, network=SimpleRNN()),
    "gated": partial(fit_network, network=GRU()),
    "attention": partial(fit_network, network=Transformer()),
}

PRICE_FEATURE_TABLE = Table(
    "price_features",
    """stock_id bigint, date_id int, close_price decimal(18,4), return_1 double, return_2 double,
    return_5 double, ma_gap double, volatility double, next_date_id int, next_return double,
    split string""",
    key=("stock_id", "date_id"),
)

STOCK_COEFFICIENTS = Table(
    "stock_coefficients",
    "stock_id bigint, pair_count bigint, intercept double, slope double, predicted_close double",
    key=("stock_id",),
)

BOOSTED_NODES = Table(
    "boosted_nodes",
    """tree_no int, node_no bigint, feature string, threshold double, gain double,
    gradient_sum double, hessian_sum double, weight double, learning_rate double, penalty double""",
    key=("tree_no", "node_no"),
)


def get_holdout_tables(model_type: str) -> tuple[Table, Table]:
    """Return the holdout forecast table and error table for a model type in TRAINERS."""
    forecast_schema = """stock_id bigint, date_id int, next_date_id int, actual_close decimal(18,4),
        predicted_close double"""
    error_schema = "model_name string, test_rows bigint, rmse double"
    return Table(f"{model_type}_forecasts", forecast_schema), Table(
        f"{model_type}_error", error_schema
    )


def build_feature_table(store: TableStore, split_date: date = SPLIT_DATE) -> None:
    """Rebuild the feature table from the daily price fact table."""
    samples = build_price_samples(store.read(FACT_DAILY_PRICES), split_date)
    store.publish(Replace(PRICE_FEATURE_TABLE, samples))


def fit_stock_models(store: TableStore) -> None:
    """Fit one linear model per stock and overwrite the coefficients table."""
    store.publish(
        Replace(STOCK_COEFFICIENTS, fit_per_stock(store.read(FACT_DAILY_PRICES)))
    )


def train_and_forecast(
    daily_prices: DataFrame,
    trainer: Fit,
    model_location: str,
    news: DataFrame | None = None,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Train on the closes before `split_date`, save the model, and forecast the holdout set.

    `news` is required for models that use sentiment features.
    """
    return _train_and_save(daily_prices, trainer, model_location, news, split_date)[1]


def train_and_publish(
    store: TableStore,
    model_type: str,
    model_location: str,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Train and save a model from TRAINERS, publish its holdout tables, and return its error.

    RMSE is computed while the forecasts are written. Boosted trees also publish all their nodes.
    """
    daily_prices = store.read(FACT_DAILY_PRICES)
    news = store.read(FACT_NEWS)
    model, forecasts = _train_and_save(
        daily_prices, TRAINERS[model_type], model_location, news, split_date
    )
    (forecast_table, error_table), metrics = (
        get_holdout_tables(model_type),
        ObservedMetrics(),
    )
    rmse = sqrt(avg((col("forecast") - col("next_return")) ** 2))
    changes = [
        Replace(
            forecast_table, metrics.taken_from(forecasts, size=count("*"), rmse=rmse)
        )
    ]
    if model.name == BOOSTED_NAME:
        changes.append(Replace(BOOSTED_NODES, _build_tree_nodes_df(store.spark, model)))

    def plan_error_overwrite() -> Replace:
        row = model.name, metrics["size"], metrics["rmse"]
        return Replace(
            error_table, create_small_df(store.spark, [row], error_table.columns)
        )

    store.publish(*changes, last=plan_error_overwrite)
    return store.read(error_table)


def _train_and_save(
    daily_prices: DataFrame,
    trainer: Fit,
    model_location: str,
    news: DataFrame | None,
    split_date: date,
) -> tuple[ReturnModel, DataFrame]:
    train_df, holdout_df = (
        build_all_features(df, news, split_date)
        for df in split_closes(daily_prices, split_date)
    )
    model = trainer(filter_splits(train_df, "train"))
    save_model(daily_prices.sparkSession, model, model_location)
    return model, add_predicted_close(model, filter_splits(holdout_df, "test"))


def _build_tree_nodes_df(spark: SparkSession, model: TreeModel) -> DataFrame:
    nodes = [
        model.settings | {"tree_no": tree_no, "node_no": node_no} | node._asdict()
        for tree_no, tree in enumerate(model.trees, 1)
        for node_no, node in tree.items()
    ]
    rows = [[node[name] for name in BOOSTED_NODES.schema.names] for node in nodes]
    return create_small_df(spark, rows, BOOSTED_NODES.columns).coalesce(1)


def train_best_model(
    daily_prices: DataFrame, model_location: str, split_date: date = SPLIT_DATE
) -> DataFrame:
    """Train every candidate on the same split and save the one with the lowest holdout RMSE.

    The settings and errors of all candidates are saved with it. Returns one row per candidate.
    """
    spark = daily_prices.sparkSession
    labeled_df = filter_splits(
        build_price_samples(daily_prices, split_date), "train", "test"
    )
    with cached(
        labeled_df.drop("close_price", "next_date_id", "actual_close")
    ) as samples:
        train_df = filter_splits(samples, "train")
        tasks = [
            partial(trainer, train_df)
            for trainer in (fit_linear, fit_forest, fit_boosted)
        ]
        models = [BASELINE_MODEL, *run_in_parallel(spark, tasks)]
        train_rows, test_rows, rmse = evaluate(models, samples)

    best_model = min(
        models,
        key=lambda model: (rmse[model.name] if test_rows else math.inf, model.name),
    )
    candidates = [
        {"name": m.name, "settings": m.settings, "rmse": rmse[m.name]} for m in models
    ]
    save_model(spark, best_model, model_location, candidates)
    return create_small_df(
        spark,
        [
            (m.name, train_rows, test_rows, rmse[m.name], m is best_model)
            for m in models
        ],
        "model_name string, train_rows bigint, test_rows bigint, rmse double, is_best boolean",
    )
