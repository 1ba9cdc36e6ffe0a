"""Star schema definitions: dimension tables and date-partitioned fact tables."""

from marketspark.sources.table import Table

DIM_SECTOR = Table(
    "dim_sector", "sector_id bigint, sector_name string", key=("sector_name",)
)

DIM_COMPANY = Table(
    "dim_company",
    """company_id bigint, company_name string, exchange string, industry string,
    sector_id bigint, created_at timestamp_ntz""",
    key=("company_name", "exchange"),
)

DIM_STOCK = Table(
    "dim_stock",
    "stock_id bigint, symbol string, company_id bigint, created_at timestamp_ntz",
    key=("symbol",),
)

DIM_NEWS_SOURCE = Table(
    "dim_news_source",
    "source_id bigint, source_name string, source_url string",
    key=("source_name",),
)

DIM_DATE = Table(
    "dim_date",
    "date_id int, full_date date, day int, month int, quarter int, year int, day_of_week int",
    key=("date_id",),
)

FACT_DAILY_PRICES = Table(
    "fact_daily_prices",
    """id bigint, stock_id bigint, date_id int, open_price decimal(18,4),
    high_price decimal(18,4), low_price decimal(18,4), close_price decimal(18,4), volume bigint,
    created_at timestamp_ntz""",
    key=("stock_id", "date_id"),
    day="date_id",
    cluster=("stock_id",),
)

FACT_INTRADAY_PRICES = Table(
    "fact_intraday_prices",
    """id bigint, stock_id bigint, event_time timestamp_ntz, open_price decimal(18,4),
    high_price decimal(18,4), low_price decimal(18,4), close_price decimal(18,4), volume bigint,
    first_load_date date, created_at timestamp_ntz, utc_date date""",
    key=("stock_id", "event_time"),
    day="utc_date",
)

# crawl_seq and crawl_date reference the crawled article; they are null in imported history.
FACT_NEWS = Table(
    "fact_news",
    """id bigint, stock_id bigint, source_id bigint, date_id int, published_at timestamp_ntz,
    title string, content string, url string, sentiment_score decimal(4,3),
    created_at timestamp_ntz, crawl_seq bigint, crawl_date date""",
    key=("stock_id", "url"),
    day="crawl_date",
    cluster=("stock_id",),
)

FACT_PREDICTIONS = Table(
    "fact_predictions",
    """id bigint, stock_id bigint, prediction_date date, target_date date,
    predicted_close decimal(18,4), confidence decimal(5,4), model_name string,
    model_version string, created_at timestamp_ntz""",
    key=("stock_id", "prediction_date", "target_date", "model_name", "model_version"),
    day="prediction_date",
    cluster=("stock_id",),
)

FACT_TECHNICAL_INDICATORS = Table(
    "fact_technical_indicators",
    """id bigint, stock_id bigint, date_id int, indicator_name string, indicator_value double,
    created_at timestamp_ntz, month_id int""",
    key=("stock_id", "date_id", "indicator_name"),
    day="month_id",
)

QUALITY_REPORT = Table(
    "quality_report",
    "table_name string, rule string, checked_rows bigint, failed_rows bigint",
    key=("table_name", "rule"),
)

# Tables imported from an export of an existing warehouse.
IMPORTED_TABLES = (
    DIM_SECTOR,
    DIM_COMPANY,
    DIM_STOCK,
    DIM_NEWS_SOURCE,
    FACT_DAILY_PRICES,
    FACT_NEWS,
    FACT_PREDICTIONS,
)
