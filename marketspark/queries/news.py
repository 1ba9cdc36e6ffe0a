"""Queries on crawled articles and on the warehouse's news tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketspark.functions.text import MARKET_LEXICON
from marketspark.operators import coverage, history, news, news_impact
from marketspark.operators.comentions import find_comention_groups
from marketspark.operators.company_names import company_links
from marketspark.plans import news_load
from marketspark.queries.market_data import MarketData
from marketspark.sources.feeds import RAW_NEWS, TICKS
from marketspark.sources.online import ARTICLES
from marketspark.sources.warehouse import (
    DIM_COMPANY,
    DIM_NEWS_SOURCE,
    DIM_STOCK,
    FACT_DAILY_PRICES,
    FACT_NEWS,
)

SCORED_ARTICLES_SQL = f"""
SELECT DISTINCT *, lower(concat(title, ' ', content)) AS text,
    CAST(len([term FOR term IN {list(MARKET_LEXICON.positive)} IF contains(text, term)]) AS INT)
        AS positive_terms,
    CAST(len([term FOR term IN {list(MARKET_LEXICON.negative)} IF contains(text, term)]) AS INT)
        AS negative_terms,
    CAST(greatest(-5, least(5, positive_terms - negative_terms)) * 0.2 AS DECIMAL(4, 3))
        AS sentiment_score
FROM raw_news
"""

TAGGED_STOCKS_SQL = """
SELECT DISTINCT seq, symbol, stock_id
FROM (SELECT seq, upper(unnest(symbols)) AS symbol FROM raw_news) JOIN dim_stock USING (symbol)
"""


def raw_news_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert crawled articles, keeping the latest record per key, and return the article table."""
    data = MarketData(spark, data_dir)
    store = data.empty_store()
    news_load.store_articles(store, data[RAW_NEWS])
    return store.read(ARTICLES).drop("seq")


RAW_NEWS_STORE_SQL = """
SELECT * EXCLUDE (seq)
FROM (SELECT * REPLACE (date_trunc('millisecond', published_at) AS published_at) FROM raw_news)
WHERE published_at IS NOT NULL AND url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, crawl_date, published_at, url ORDER BY seq DESC) = 1
"""


def raw_news_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 articles per news source and crawl date."""
    return news.get_latest_articles(MarketData(spark, data_dir)[RAW_NEWS])


RAW_NEWS_NEWEST_SQL = """
SELECT source, crawl_date,
    CAST(row_number() OVER (PARTITION BY source, crawl_date ORDER BY published_at DESC, url) AS INT)
        AS position,
    seq, published_at, url, title, coalesce(symbols, []) AS symbols
FROM (SELECT DISTINCT ON (source, crawl_date, published_at, url) * FROM raw_news ORDER BY seq DESC)
WHERE published_at IS NOT NULL AND url IS NOT NULL
QUALIFY position <= 500
"""


def news_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML and normalize whitespace in each article's title and content."""
    return news.clean_articles(MarketData(spark, data_dir)[RAW_NEWS])


NEWS_CLEAN_SQL = r"""
SELECT DISTINCT seq, nullif(trim(regexp_replace(
    regexp_replace(COLUMNS(['title', 'content']), '<[A-Za-z/][^>]*>', ' ', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
        .replace('&nbsp;', ' ').replace('&amp;', '&'),
    '[ \t\r\n\x{A0}]+', ' ', 'g'), ' '), '')
FROM raw_news
"""


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's positive and negative term counts and its sentiment score."""
    scored_df = news.add_sentiment(MarketData(spark, data_dir)[RAW_NEWS])
    return scored_df.select(
        "seq", "positive_terms", "negative_terms", "sentiment_score"
    ).distinct()


NEWS_SENTIMENT_SQL = f"""
SELECT seq, positive_terms, negative_terms, sentiment_score FROM ({SCORED_ARTICLES_SQL})
"""


def news_symbol_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve article tags to stocks, keeping unmatched tags and flagging duplicates."""
    data = MarketData(spark, data_dir)
    return news.resolve_tags(data[RAW_NEWS], data[DIM_STOCK])


NEWS_SYMBOL_LINKS_SQL = """
SELECT seq, position, url, symbol, stock_id,
    symbol IS NOT NULL AND position > min(position) OVER (PARTITION BY seq, symbol) AS is_repeat
FROM (
    SELECT DISTINCT seq, CAST(generate_subscripts(symbols, 1) AS INT) AS position, url,
        upper(unnest(symbols)) AS symbol
    FROM raw_news
) LEFT JOIN dim_stock USING (symbol)
"""


def news_extract_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listed symbols from each article's text and report those missing from its tags."""
    data = MarketData(spark, data_dir)
    return news.extract_mentioned_symbols(data[RAW_NEWS], data[DIM_STOCK])


NEWS_EXTRACT_SYMBOLS_SQL = f"""
WITH words AS (
    SELECT DISTINCT seq,
        unnest(regexp_extract_all(concat(title, ' ', content), '[A-Za-z0-9]+')) AS symbol
    FROM raw_news
), found AS (
    SELECT seq, list(symbol ORDER BY symbol) AS named,
        list(symbol ORDER BY symbol) FILTER (stock_id IS NULL) AS untagged
    FROM words SEMI JOIN dim_stock USING (symbol)
    LEFT JOIN ({TAGGED_STOCKS_SQL}) USING (seq, symbol)
    GROUP BY seq
)
SELECT DISTINCT seq, coalesce(named, []) AS found_symbols,
    coalesce(untagged, []) AS untagged_symbols
FROM raw_news LEFT JOIN found USING (seq)
"""


def news_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link articles to stocks by matching company names in the article text."""
    data = MarketData(spark, data_dir)
    return company_links(data[RAW_NEWS], data[DIM_COMPANY], data[DIM_STOCK])


NEWS_COMPANY_LINKS_SQL = rf"""
WITH RECURSIVE bearers AS MATERIALIZED (
    WITH raw_news AS (
        SELECT company_id AS seq, company_name AS title, '' AS content FROM dim_company)
    SELECT seq AS company_id, nfc_normalize(lower(title)) AS name,
        count(*) OVER (PARTITION BY name) > 1 AS is_shared
    FROM ({NEWS_CLEAN_SQL})
), texts AS (
    SELECT seq, unnest([1, 2]) AS field, nfc_normalize(lower(unnest([title, content]))) AS body
    FROM ({NEWS_CLEAN_SQL})
), places AS (
    SELECT seq, field, name, split(' ' || body || ' ', '') AS letters, length(name) AS size
    FROM texts JOIN (SELECT DISTINCT name FROM bearers) ON contains(body, name)
), found AS MATERIALIZED (
    SELECT seq, field, name, size, unnest([
        i FOR i IN range(2, len(letters))
        IF array_to_string(letters[i:i + size - 1], '') = name
            AND NOT regexp_matches(letters[i - 1] || letters[i + size], '[\pL\p{{Nd}}]')]) AS start
    FROM places
), taken AS (
    SELECT DISTINCT seq, field, CAST(0 AS BIGINT) AS free_from, NULL::VARCHAR AS name FROM found
    UNION ALL
    SELECT seq, field, start + size, found.name
    FROM taken JOIN found USING (seq, field)
    WHERE start >= free_from
    QUALIFY row_number() OVER (PARTITION BY seq, field ORDER BY start, size DESC) = 1
), known AS (
    SELECT seq, symbol, true AS is_known FROM ({TAGGED_STOCKS_SQL})
    UNION SELECT seq, unnest(found_symbols), true FROM ({NEWS_EXTRACT_SYMBOLS_SQL})
)
SELECT seq, stock_id, symbol, company_name, mention_count, is_shared,
    is_known IS NULL AS is_name_only
FROM (SELECT seq, name, count(*) AS mention_count FROM taken GROUP BY ALL)
JOIN bearers USING (name) JOIN dim_company USING (company_id) JOIN dim_stock USING (company_id)
LEFT JOIN known USING (seq, symbol)
"""


def news_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare articles for storage: clean the text and tag every listed symbol it mentions."""
    data = MarketData(spark, data_dir)
    return news.enrich_articles(data[RAW_NEWS], data[DIM_STOCK])


NEWS_ENRICH_SQL = f"""
WITH cleaned AS (
    SELECT DISTINCT raw.* REPLACE (clean.title AS title, clean.content AS content)
    FROM raw_news raw JOIN ({NEWS_CLEAN_SQL}) clean USING (seq)
)
SELECT cleaned.* REPLACE (list_concat(symbols, untagged_symbols) AS symbols)
FROM cleaned JOIN (WITH raw_news AS (FROM cleaned) FROM ({NEWS_EXTRACT_SYMBOLS_SQL})) USING (seq)
"""


def news_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crawled articles into a copy of the warehouse and return the inserted fact rows."""
    data = MarketData(spark, data_dir)
    store = data.warehouse_copy()
    load_result = news_load.load_news(store, data[RAW_NEWS])
    return load_result.facts.join(store.read(DIM_NEWS_SOURCE), "source_id").select(
        col("crawl_seq").alias("seq"),
        "stock_id",
        col("source_name").alias("source"),
        "date_id",
        "published_at",
        "title",
        "url",
        "sentiment_score",
    )


NEWS_WAREHOUSE_LOAD_SQL = f"""
SELECT seq, stock_id, source,
    CAST(strftime(coalesce(published_at, crawl_date), '%Y%m%d') AS INT) AS date_id,
    published_at, title, url, sentiment_score
FROM ({SCORED_ARTICLES_SQL})
JOIN ({TAGGED_STOCKS_SQL}) USING (seq)
ANTI JOIN fact_news USING (stock_id, url)
WHERE title IS NOT NULL
QUALIFY url IS NULL OR row_number() OVER (
    PARTITION BY stock_id, url
    ORDER BY crawl_date, source, published_at DESC NULLS LAST, seq DESC) = 1
"""


def news_by_symbol(
    spark: SparkSession, data_dir: str, length: int | None = None
) -> DataFrame:
    """Return each stock's latest `length` articles (default 50, max 200) with source and score."""
    data = MarketData(spark, data_dir)
    return history.get_latest_news(
        data[FACT_NEWS], data[DIM_STOCK], data[DIM_NEWS_SOURCE], length
    )


NEWS_BY_SYMBOL_SQL = """
SELECT symbol,
    CAST(row_number() OVER (
        PARTITION BY symbol
        ORDER BY published_at DESC NULLS LAST, fact_news.created_at DESC NULLS FIRST, id DESC
    ) AS INT) AS position,
    source_name AS source, published_at, title, content, url, sentiment_score
FROM fact_news JOIN dim_stock USING (stock_id) LEFT JOIN dim_news_source USING (source_id)
QUALIFY position <= 50
"""


def news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's warehouse article count, source count and latest publication time."""
    data = MarketData(spark, data_dir)
    return coverage.summarize_news_coverage(data[FACT_NEWS], data[DIM_STOCK])


NEWS_COVERAGE_SQL = """
SELECT symbol, count(id) AS article_count, CAST(least(article_count, 8) AS INT) AS shown_count,
    count(DISTINCT source_id) AS source_count, max(published_at) AS last_published_at
FROM dim_stock LEFT JOIN fact_news USING (stock_id)
GROUP BY symbol
"""


def daily_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stock's average daily news sentiment to its next close-to-close return."""
    data = MarketData(spark, data_dir)
    return news_impact.join_sentiment_to_next_move(
        data[FACT_NEWS], data[FACT_DAILY_PRICES]
    )


DAILY_NEWS_SENTIMENT_SQL = """
WITH tone AS (
    SELECT stock_id, date_id, count(*) AS article_count, avg(sentiment_score) AS average_sentiment
    FROM fact_news
    WHERE stock_id IS NOT NULL AND date_id IS NOT NULL
    GROUP BY stock_id, date_id
), closes AS (SELECT * FROM fact_daily_prices WHERE close_price > 0)
SELECT tone.*, base.close_price AS base_close, following.date_id AS next_date_id,
    following.close_price AS next_close, next_close / base_close - 1 AS next_return
FROM tone
ASOF LEFT JOIN closes base ON tone.stock_id = base.stock_id AND tone.date_id >= base.date_id
ASOF LEFT JOIN closes following
    ON tone.stock_id = following.stock_id AND tone.date_id < following.date_id
"""


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tagged stock's price change and volume in the 30 minutes after an article."""
    data = MarketData(spark, data_dir)
    return news_impact.compute_price_reactions(
        data[RAW_NEWS], data[TICKS], data[DIM_STOCK]
    )


NEWS_PRICE_REACTION_SQL = f"""
WITH mentions AS (
    SELECT DISTINCT seq, symbol, published_at
    FROM raw_news JOIN ({TAGGED_STOCKS_SQL}) USING (seq)
    WHERE published_at IS NOT NULL
), trades AS (
    SELECT * RENAME (seq AS arrival) FROM ticks WHERE isfinite(price) AND price > 0
), paired AS (
    SELECT *,
        event_time > published_at AND event_time <= published_at + INTERVAL 30 MINUTE AS is_reaction
    FROM mentions LEFT JOIN trades USING (symbol)
)
SELECT seq, symbol,
    arg_max(price, (event_time, arrival)) FILTER (event_time <= published_at) AS price_before,
    arg_max(price, (event_time, arrival)) FILTER (is_reaction) AS price_after,
    count(*) FILTER (is_reaction) AS tick_count,
    CAST(coalesce(sum(volume) FILTER (is_reaction), 0) AS BIGINT) AS volume,
    (price_after - price_before) / price_before * 100 AS change_percent
FROM paired
GROUP BY seq, symbol
"""


def news_comention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stocks that are repeatedly co-mentioned in articles."""
    data = MarketData(spark, data_dir)
    return find_comention_groups(data[RAW_NEWS], data[DIM_STOCK])


NEWS_COMENTION_GROUPS_SQL = f"""
WITH RECURSIVE stories AS (
    SELECT DISTINCT url, symbol FROM raw_news JOIN ({TAGGED_STOCKS_SQL}) USING (seq)
), links AS (
    SELECT one.symbol, other.symbol AS partner
    FROM stories one JOIN stories other ON one.url = other.url AND one.symbol <> other.symbol
    GROUP BY ALL
    HAVING count(*) >= 2
), reached AS (
    SELECT symbol AS origin, symbol FROM dim_stock
    UNION
    SELECT origin, partner FROM reached JOIN links USING (symbol) WHERE origin < partner
)
SELECT symbol, min(origin) AS group_symbol, count(*) OVER (PARTITION BY min(origin)) AS group_size,
    count(DISTINCT partner) AS link_count
FROM reached LEFT JOIN links USING (symbol)
GROUP BY symbol
"""
