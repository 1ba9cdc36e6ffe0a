"""Command-line interface: `python -m marketspark <job> ...`, with one subcommand per job."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketspark.functions.symbols import parse_names, parse_symbols
from marketspark.functions.text import MARKET_LEXICON, Lexicon
from marketspark.models.features import SPLIT_DATE
from marketspark.monitoring import run_monitored
from marketspark.operators.forecasts import FORECAST_CLOSES
from marketspark.operators.messages import parse_distinct_ticks
from marketspark.operators.news import enrich_articles
from marketspark.operators.rankings import BOARDS
from marketspark.plans import (
    backfill,
    chains,
    dashboard,
    dimension_load,
    news_load,
    prediction,
    price_load,
    questions,
    scheduled,
    symbol_pages,
    training,
    upkeep,
)
from marketspark.queries.catalog import get_all_queries
from marketspark.serving import MarketViews
from marketspark.session import build_session, create_small_df
from marketspark.sources import feeds, online, warehouse
from marketspark.sources.readers import read_files, stream_files, stream_tick_topic
from marketspark.sources.store import TableStore
from marketspark.sources.table import Table
from marketspark.streaming import (
    alerts,
    daily,
    feed,
    ingest,
    outbox,
    prices,
    timed_feed,
    watermark,
)
from marketspark.streaming.target import StreamTarget

type Arguments = argparse.Namespace
type Command = Callable[[SparkSession, Arguments], object]

KAFKA_PREFIX = "kafka://"
MAX_DISPLAY_ROWS = 500
LOAD_INTERVAL_SECONDS = 300
PAGE_LIST_FIELDS = ("bars", "days", "forecasts", "headlines")

# Maps each streaming job name to its entry point and source feed.
STREAMS = {
    "ingest": (ingest.ingest_ticks, feeds.TICK_MESSAGES),
    "on-time-bars": (ingest.keep_on_time_bars, feeds.TICK_MESSAGES),
    "watermarked-bars": (watermark.keep_watermarked_bars, feeds.TICK_MESSAGES),
    "timed-feed": (timed_feed.keep_timed_feed, feeds.TICK_MESSAGES),
    "outbox": (outbox.keep_outbox, feeds.TICK_MESSAGES),
    "live-feed": (feed.keep_live_feed, feeds.TICK_MESSAGES),
    "message-rates": (feed.keep_message_rates, feeds.TICK_MESSAGES),
    "latest-prices": (prices.keep_latest_prices, feeds.TICKS),
    "tick-archive": (prices.archive_ticks, feeds.TICKS),
    "price-histories": (prices.keep_price_histories, feeds.TICKS),
    "moving-indicators": (prices.keep_moving_indicators, feeds.TICKS),
    "daily-prices": (daily.keep_daily_prices, feeds.MINUTE_BARS),
    "news-alerts": (alerts.raise_news_alerts, feeds.RAW_NEWS),
    "price-alerts": (alerts.watch_price_limits, feeds.TICKS),
}

# Maps each feed to the online table to read when the source is a store. Ticks are excluded because
# the raw tick table is deduplicated at millisecond granularity.
ONLINE_TABLES = {feeds.MINUTE_BARS: online.BARS, feeds.RAW_NEWS: online.ARTICLES}


def _dates(setting: str) -> list[date]:
    return [date.fromisoformat(day) for day in parse_names(setting)]


OPTIONS = {
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": STREAMS},
    "view": {
        "choices": [name for name in vars(MarketViews) if not name.startswith("_")]
    },
    "question": {"nargs": "+"},
    "--data": {"required": True, "help": "a folder of <table>.parquet"},
    "--store": {"required": True, "help": "the table store to work on"},
    "--source": {
        "required": True,
        "help": "the input's location, or kafka://servers/topic",
    },
    "--format": {
        "default": "parquet",
        "choices": ["parquet", "orc", "json", "csv", "store"],
    },
    "--output": {
        "help": "a new folder for the whole result, whose start is otherwise shown"
    },
    "--progress": {"required": True, "help": "the stream's checkpoint folder"},
    "--every": {
        "help": "keep running, with this much time between batches, such as '1 minute'"
    },
    "--warehouse": {
        "help": "the store to look stocks and closes up in, by default --store"
    },
    "--online": {
        "help": "the store of ticks, bars and latest prices, by default --store"
    },
    "--enrich": {
        "action": "store_true",
        "help": "clean the text and tag the symbols it names",
    },
    "--messages": {
        "action": "store_true",
        "help": "the source holds tick messages, not ticks",
    },
    "--companies": {
        "required": True,
        "help": "a Parquet folder of crawled company records",
    },
    "--panels": {"required": True, "help": "a new folder for the dashboard's panels"},
    "--interval": {
        "type": float,
        "default": LOAD_INTERVAL_SECONDS,
        "help": "seconds per load",
    },
    "--model": {"required": True, "help": "where models are saved"},
    "--dates": {
        "type": _dates,
        "help": "comma-separated days to work on, by default all",
    },
    "--since": {"type": date.fromisoformat, "help": "the first day to work on"},
    "--split-date": {"type": date.fromisoformat, "default": SPLIT_DATE},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the UTC time to record for the run",
    },
    "--symbols": {
        "type": parse_symbols,
        "help": "comma-separated symbols, by default all",
    },
    "--outlets": {
        "type": parse_names,
        "help": "comma-separated outlets, by default all",
    },
    "--positive": {"type": parse_names, "default": MARKET_LEXICON.positive},
    "--negative": {"type": parse_names, "default": MARKET_LEXICON.negative},
    "--closes": {"type": int, "default": FORECAST_CLOSES},
    "--length": {"type": int, "help": "how many rows to list"},
    "--symbol": {"help": "the symbol to look up, in any case"},
    "--day": {"type": date.fromisoformat, "help": "the sender date to look at"},
    "--text": {"help": "what to search for"},
    "--sector": {"help": "the only sector to list"},
    "--by": {"choices": BOARDS, "help": "what to rank by"},
    "--after": {
        "type": datetime.fromisoformat,
        "help": "the UTC time of the last push seen",
    },
    "--delay-minutes": {"type": int, "help": "how far the watermark stays behind"},
    "--state-partitions": {
        "type": int,
        "help": "how many tasks share a stream's state",
    },
    "--push-seconds": {
        "type": float,
        "help": "the time between the timed feed's pushes",
    },
    "--wait-seconds": {
        "type": float,
        "help": "how long the outbox waits for lagging messages",
    },
    "--wall-clock": {
        "action": "store_true",
        "help": "keep pushing while the topic is silent",
    },
    "--by-name": {
        "action": "store_true",
        "help": "also tag the companies that an article names",
    },
    "--kind": {"choices": training.TRAINERS, "help": "the one model to train"},
    "--pages": {"required": True, "help": "the store of serving tables"},
    **{
        f"--{name}": {"type": int, "help": f"how many {name} to list"}
        for name in PAGE_LIST_FIELDS
    },
}

COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def command(options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given OPTIONS. Its return value is printed."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options.split()
        return handler

    return register


def _read_source(spark: SparkSession, args: Arguments, table: Table) -> DataFrame:
    if args.format != "store":
        return read_files(spark, table, args.source, args.format)
    if table not in ONLINE_TABLES:
        raise SystemExit(
            f"a store does not hold all {table.name}; read them from their files"
        )
    store = TableStore(spark, args.source)
    online_table = ONLINE_TABLES[table]
    dates = getattr(args, "dates", None)
    df = (
        store.read(online_table)
        if dates is None
        else store.read_days(online_table, dates)
    )
    return df.select(*table.schema.names)


def _open_stores(spark: SparkSession, args: Arguments) -> tuple[TableStore, TableStore]:
    """Return the warehouse store and the online store."""
    return TableStore(spark, args.store), TableStore(spark, args.online or args.store)


def _get_kwargs_for(args: Arguments, func: Callable, label: str) -> dict:
    """Build keyword arguments from the CLI options that match the parameter names of `func`."""
    kwargs = {}
    for name, parameter in inspect.signature(func).parameters.items():
        if (value := getattr(args, name, None)) is not None:
            kwargs[name] = value
        elif parameter.default is parameter.empty:
            raise SystemExit(f"{label} needs --{name}")
    return kwargs


def _run_once_or_periodically[T](
    args: Arguments, load_fn: Callable[[datetime | None], T]
) -> T:
    """Run the load once if a run time is given, otherwise at a fixed interval until stopped."""
    while args.run_time is None:
        next_run_at = time.monotonic() + args.interval
        load_fn(None)
        time.sleep(max(next_run_at - time.monotonic(), 0))
    return load_fn(args.run_time)


@command("name --data --output")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    return get_all_queries()[args.name](spark, args.data)


@command(
    "view --store --online --symbol --day --text --sector --by --after --length --output"
)
def show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query a serving view over the warehouse and online stores."""
    view = getattr(MarketViews(*_open_stores(spark, args)), args.view)
    return view(**_get_kwargs_for(args, view, args.view))


@command("--store --online --panels")
def write_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the full price board, market breadth, leaders, widget histories and charts."""
    dashboard.write_dashboard(MarketViews(*_open_stores(spark, args)), args.panels)


@command("--store --online --pages --dates")
def publish_pages(spark: SparkSession, args: Arguments) -> None:
    """Write serving tables optimized for single-symbol page lookups."""
    warehouse_store, online_store = _open_stores(spark, args)
    latest_prices, bars = map(online_store.read, (online.LATEST_PRICES, online.BARS))
    symbol_pages.publish_pages(
        TableStore(spark, args.pages), warehouse_store, latest_prices, bars, args.dates
    )


@command("--store --online --pages")
def refresh_pages(spark: SparkSession, args: Arguments) -> symbol_pages.PageRefresh:
    """Incrementally refresh the serving tables from changes in the stores."""
    return symbol_pages.refresh_pages(
        TableStore(spark, args.pages), *_open_stores(spark, args)
    )


@command("--pages --day --bars --days --forecasts --headlines --output")
def all_pages(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the pages of all symbols for one day."""
    get_pages = symbol_pages.SymbolPages(TableStore(spark, args.pages)).all_pages
    return get_pages(**_get_kwargs_for(args, get_pages, "a page"))


@command("--pages --symbol --day --bars --days --forecasts --headlines --output")
def page(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show one symbol's company, price, bars, closing prices, forecasts and headlines."""
    get_page = symbol_pages.SymbolPages(TableStore(spark, args.pages)).page
    return get_page(**_get_kwargs_for(args, get_page, "a page"))


@command(
    """job --source --format --store --progress --every --warehouse --symbols --delay-minutes
    --state-partitions --push-seconds --wall-clock --after --wait-seconds --run-time"""
)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    job, source = STREAMS[args.job]
    if args.format == "store":
        raise SystemExit("a stream reads files or Kafka, not a store; see load-changes")
    if not args.source.startswith(KAFKA_PREFIX):
        stream_df = stream_files(spark, source, args.source, args.format)
    elif source is feeds.TICK_MESSAGES:
        stream_df = stream_tick_topic(
            spark, *args.source.removeprefix(KAFKA_PREFIX).split("/", 1)
        )
    else:
        raise SystemExit(f"{args.job} reads {source.name}, which Kafka does not carry")
    target = StreamTarget(args.store, args.progress, args.every)
    if job is ingest.ingest_ticks:
        scheduled.run_tick_ingest(stream_df, target, args.run_time)
        return
    args.warehouse = TableStore(spark, args.warehouse or args.store)
    start_query = partial(job, stream_df, target)
    start_query = partial(start_query, **_get_kwargs_for(args, start_query, args.job))
    run_monitored(TableStore(spark, args.store), job.__name__, start_query)


@command("--store --data")
def import_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Initialize a store from exported warehouse tables, read in place and never modified."""
    TableStore(spark, args.store).import_tables(args.data, warehouse.IMPORTED_TABLES)


@command("--store --source --format --run-time")
def seed(spark: SparkSession, args: Arguments) -> str:
    """Seed the sector, company and stock dimensions from a company list."""
    records = _read_source(spark, args, feeds.RAW_COMPANY_INFO)
    skipped_count = dimension_load.seed_dimensions(
        TableStore(spark, args.store), records, args.run_time
    )
    return f"skipped {skipped_count} records"


@command("--store --source --format")
def refresh_companies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update stored companies from crawled records and show the changed rows."""
    records = _read_source(spark, args, feeds.RAW_COMPANY_INFO)
    companies = dimension_load.refresh_companies(TableStore(spark, args.store), records)
    return companies.filter("is_changed")


@command("--store --source --format --dates")
def compact_ticks(spark: SparkSession, args: Arguments) -> None:
    """Upsert parsed ticks into the raw tick table."""
    ticks = _read_source(spark, args, feeds.TICKS)
    backfill.compact_ticks(TableStore(spark, args.store), ticks, args.dates)


@command("--store --source --format --messages --dates")
def rebuild_bars(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one-minute bars from files of parsed ticks or tick messages."""
    if args.messages:
        ticks = parse_distinct_ticks(_read_source(spark, args, feeds.TICK_MESSAGES))
    else:
        ticks = _read_source(spark, args, feeds.TICKS)
    backfill.rebuild_bars(TableStore(spark, args.store), ticks, args.dates)


@command("--store --source --format --dates --symbols --run-time")
def load_prices(spark: SparkSession, args: Arguments) -> price_load.PriceLoad:
    """Load one-minute bars into the intraday and daily fact tables."""
    store = TableStore(spark, args.store)
    bars = _read_source(spark, args, feeds.MINUTE_BARS)
    return price_load.load_prices(store, bars, args.dates, args.symbols, args.run_time)


@command("--store --online --run-time --interval")
def load_changes(spark: SparkSession, args: Arguments) -> price_load.PriceLoad | None:
    """Load dates with changed online bars: once if --run-time is set, otherwise periodically."""
    return _run_once_or_periodically(
        args, partial(scheduled.run_price_load, *_open_stores(spark, args))
    )


@command("--store --companies --source --format --dates --run-time")
def refresh_star(spark: SparkSession, args: Arguments) -> chains.StarRefresh:
    """Add new stocks, load bars for all stocks, refresh indicators and run data quality checks."""
    store = TableStore(spark, args.store)
    bars = _read_source(spark, args, feeds.MINUTE_BARS)
    records = read_files(spark, feeds.RAW_COMPANY_INFO, args.companies)
    return chains.refresh_star_schema(store, records, bars, args.dates, args.run_time)


@command("--store --online --source --format --dates --run-time")
def crawl_to_facts(spark: SparkSession, args: Arguments) -> chains.NewsChain:
    """Clean, tag and store crawled articles, and load the new ones into the news fact table."""
    articles = _read_source(spark, args, feeds.RAW_NEWS)
    return chains.run_news_pipeline(
        *_open_stores(spark, args), articles, args.dates, args.run_time
    )


@command("--store --online --source --format --by-name --run-time")
def store_crawl(spark: SparkSession, args: Arguments) -> str:
    """Clean, tag and store the articles from one crawl, and log the run."""
    articles = _read_source(spark, args, feeds.RAW_NEWS)
    written_count = scheduled.run_news_crawl(
        *_open_stores(spark, args), articles, args.run_time, args.by_name
    )
    return f"stored {written_count} articles"


@command("--store --online --run-time --interval")
def load_news_changes(
    spark: SparkSession, args: Arguments
) -> news_load.NewsLoad | None:
    """Load dates with changed articles: once if --run-time is set, otherwise periodically."""
    return _run_once_or_periodically(
        args, partial(scheduled.run_news_load, *_open_stores(spark, args))
    )


@command("--store --source --format --dates --enrich --warehouse")
def store_news(spark: SparkSession, args: Arguments) -> str:
    """Upsert crawled articles into the online store."""
    store = TableStore(spark, args.store)
    articles = _read_source(spark, args, feeds.RAW_NEWS)
    if args.enrich:
        stocks = TableStore(spark, args.warehouse or args.store).read(
            warehouse.DIM_STOCK
        )
        articles = enrich_articles(articles, stocks)
    return f"stored {news_load.store_articles(store, articles, args.dates)} articles"


@command("--store --source --format --dates --outlets --positive --negative --run-time")
def load_news(spark: SparkSession, args: Arguments) -> news_load.NewsLoad:
    """Score article sentiment and insert new articles into the news fact table."""
    store = TableStore(spark, args.store)
    articles = _read_source(spark, args, feeds.RAW_NEWS)
    lexicon = Lexicon(args.positive, args.negative)
    return news_load.load_news(
        store, articles, args.dates, args.outlets, lexicon, args.run_time
    )


@command("--store --symbols --run-time --closes")
def predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute and store moving-average forecasts of the next closing price."""
    store = TableStore(spark, args.store)
    try:
        return prediction.run_predictions(
            store, args.symbols, args.run_time, args.closes
        )
    except prediction.NoPrices as error:
        raise SystemExit(str(error)) from error


@command("--store --model --kind --split-date")
def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the candidate models and save the best, or train and save only the --kind model."""
    store = TableStore(spark, args.store)
    if args.kind:
        return training.train_and_publish(store, args.kind, args.model, args.split_date)
    daily_prices = store.read(warehouse.FACT_DAILY_PRICES)
    return training.train_best_model(daily_prices, args.model, args.split_date)


@command("--store --model --run-time")
def score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Generate and store forecasts using the latest saved model."""
    store = TableStore(spark, args.store)
    return prediction.score_with_saved_model(store, args.model, args.run_time)


@command("--store --since")
def indicators(spark: SparkSession, args: Arguments) -> None:
    """Refresh the technical indicator fact table."""
    upkeep.refresh_indicators(TableStore(spark, args.store), args.since)


@command("--store")
def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh and show the warehouse's data quality report."""
    store = TableStore(spark, args.store)
    upkeep.check_warehouse(store)
    return store.read(warehouse.QUALITY_REPORT)


@command("--store --source --format --run-time")
def end_of_day(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load bars, validate the daily fact table and generate forecasts from it."""
    store = TableStore(spark, args.store)
    bars = _read_source(spark, args, feeds.MINUTE_BARS)
    return chains.run_end_of_day(store, bars, args.run_time)


@command("--store --source --format --length --run-time")
def movers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the day's top gainers and losers from tick messages."""
    store = TableStore(spark, args.store)
    messages = _read_source(spark, args, feeds.TICK_MESSAGES)
    return chains.run_top_movers_pipeline(store, messages, args.length, args.run_time)


@command("question --store")
def ask(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer questions about the warehouse, and log them."""
    question_rows = [
        (question_id, None, None, text)
        for question_id, text in enumerate(args.question, 1)
    ]
    questions_df = create_small_df(spark, question_rows, feeds.USER_QUESTIONS.columns)
    log_entries = questions.answer_questions(
        TableStore(spark, args.store), questions_df
    )
    return log_entries.select("user_question", "status", "answer")


@command("--store")
def tidy(spark: SparkSession, args: Arguments) -> str:
    """Compact incrementally written tables and list unused directories."""
    store = TableStore(spark, args.store)
    upserted_tables = (
        online.RAW_TICKS,
        online.BARS,
        online.REJECTED_MESSAGES,
        online.ARTICLES,
    )
    for table in (warehouse.FACT_NEWS, questions.QUESTION_LOG, *upserted_tables):
        upkeep.compact(store, table)
    return "\n".join(store.unused_folders())


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. The selected handler is stored in `args.run`."""
    parser = argparse.ArgumentParser(
        prog="marketspark", description="Market-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified by `argv` and print its result, or write it to `--output`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("marketspark").setLevel(logging.INFO)
    result = args.run(spark or build_session(), args)
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)
