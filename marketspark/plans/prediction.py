"""Forecast next closing prices and upsert the forecasts into the warehouse."""

from collections.abc import Collection
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from marketspark.functions.prices import to_warehouse_price
from marketspark.functions.symbols import optional_isin, optional_symbol_filter
from marketspark.functions.times import (
    date_key_value,
    from_date_key,
    utc_timestamp_lit,
    utc_time,
)
from marketspark.models.features import (
    build_all_features,
    select_scoring_closes,
    filter_splits,
)
from marketspark.models.forecasting import add_predicted_close
from marketspark.models.registry import load_model
from marketspark.operators.forecasts import (
    BASELINE_NAME,
    FORECAST_CLOSES,
    compute_moving_average_forecasts,
)
from marketspark.plans.facts import upserted_partitions
from marketspark.session import checkpoint_to_shared_dir
from marketspark.sources.store import Replace, TableStore
from marketspark.sources.warehouse import (
    DIM_STOCK,
    FACT_DAILY_PRICES,
    FACT_NEWS,
    FACT_PREDICTIONS,
)

MODEL_VERSION = "v1"

# `run_time` defaults to this time of day on the latest date in the daily fact table.
DEFAULT_RUN_TIME_OF_DAY = time(23, 0)


class NoPrices(LookupError):
    """Raised when a forecast is requested for a symbol with no closing prices."""


def run_predictions(
    store: TableStore,
    symbols: Collection[str] | None = None,
    run_time: datetime | None = None,
    closes: int = FORECAST_CLOSES,
) -> DataFrame:
    """Store and return moving-average forecasts for `symbols` (default: all listed stocks).

    Stocks without closes are skipped, but `NoPrices` is raised if the only requested symbol
    has none. A backdated run uses only the closes up to the date of `run_time`.
    """
    run_time = _resolve_run_time(store, run_time)
    stocks = (
        store.read(DIM_STOCK)
        .filter(optional_symbol_filter(symbols))
        .select("stock_id", "symbol")
    )
    moving_averages = compute_moving_average_forecasts(
        read_daily_prices(store, symbols, run_time), closes
    )
    forecasts = _add_run_metadata(
        moving_averages.join(stocks, "stock_id"), run_time, BASELINE_NAME, MODEL_VERSION
    )
    if symbols is not None and len(symbols) == 1 and forecasts.isEmpty():
        raise NoPrices(f"{next(iter(symbols))} has no daily closes to forecast from")
    _store_forecasts(store, forecasts, run_time)
    return forecasts


def score_with_saved_model(
    store: TableStore,
    model_location: str,
    run_time: datetime | None = None,
    version: str = MODEL_VERSION,
) -> DataFrame:
    """Store and return a saved model's forecast for every listed stock with enough history."""
    model = load_model(store.spark, model_location)
    run_time = _resolve_run_time(store, run_time)
    closes = select_scoring_closes(read_daily_prices(store, None, run_time))
    features = build_all_features(closes, store.read(FACT_NEWS))
    features = filter_splits(features, "score").join(
        store.read(DIM_STOCK), "stock_id", "left_semi"
    )
    scored = add_predicted_close(model, features).select("stock_id", "predicted_close")
    forecasts = _add_run_metadata(scored, run_time, model.name, version)
    warehouse_cols = {
        "predicted_close": to_warehouse_price("predicted_close"),
        "confidence": lit(None).cast("decimal(5,4)"),
    }
    _store_forecasts(store, forecasts.withColumns(warehouse_cols), run_time)
    return forecasts


def read_daily_prices(
    store: TableStore, symbols: Collection[str] | None, run_time: datetime
) -> DataFrame:
    """Read daily prices up to the run date for `symbols` (None for all), using predicate pushdown."""
    daily_prices = store.read(FACT_DAILY_PRICES).filter(
        col("date_id") <= date_key_value(run_time)
    )
    if symbols is None:
        return daily_prices
    stocks = (
        store.read(DIM_STOCK)
        .filter(optional_symbol_filter(symbols))
        .select("stock_id")
        .collect()
    )
    return daily_prices.filter(
        optional_isin("stock_id", [stock.stock_id for stock in stocks])
    )


def _resolve_run_time(store: TableStore, run_time: datetime | None) -> datetime:
    if run_time is None:
        latest_date = (
            store.read(FACT_DAILY_PRICES)
            .agg(from_date_key(F.max("date_id")))
            .first()[0]
        )
        run_time = latest_date and datetime.combine(
            latest_date, DEFAULT_RUN_TIME_OF_DAY
        )
    return utc_time(run_time)


def _add_run_metadata(
    forecasts: DataFrame, run_time: datetime, model_name: str, version: str
) -> DataFrame:
    """Add the remaining key columns and checkpoint, so the write and the caller share one computation."""
    metadata_cols = {
        "prediction_date": lit(run_time.date()),
        "target_date": date_add(lit(run_time.date()), 1),
        "model_name": lit(model_name),
        "model_version": lit(version),
    }
    return checkpoint_to_shared_dir(forecasts.withColumns(metadata_cols))


def _store_forecasts(
    store: TableStore, forecasts: DataFrame, run_time: datetime
) -> None:
    rows = forecasts.withColumn("created_at", utc_timestamp_lit(run_time))
    upserted = upserted_partitions(store, FACT_PREDICTIONS, rows, [run_time.date()])
    store.publish(Replace(FACT_PREDICTIONS, upserted))
