"""Deduplicate, clean and score crawled articles, and link them to stocks.

Where only the result is needed, text is scored or searched before any shuffle to avoid shuffling
article bodies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    format_string,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    upper,
    when,
    xxhash64,
)

from marketspark.functions.symbols import extract_tag_symbols
from marketspark.functions.text import (
    MARKET_LEXICON,
    Lexicon,
    clean_text,
    scored_text,
    sentiment_score,
    terms_found,
)
from marketspark.functions.times import tumbling_window_start
from marketspark.operators.keyed import best_per_key, last_per_key, top_n_per_key
from marketspark.operators.merge import find_new_rows
from marketspark.operators.skew import lookup_join
from marketspark.session import broadcast_if_small, checkpoint_to_shared_dir

ARTICLE_KEY = ("published_at", "source", "crawl_date", "url")
MAX_ARTICLES_PER_OUTLET = 500


def has_article_key() -> Column:
    """Check that the key columns `published_at` and `url` are not null."""
    return isnotnull("published_at") & isnotnull("url")


def publication_date() -> Column:
    """Return the article's UTC publication date, falling back to its crawl date."""
    return coalesce(col("published_at").cast("date"), "crawl_date")


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    """Keep the latest crawl per article key, with `published_at` truncated to milliseconds."""
    keyed_articles = articles.filter(has_article_key())
    published_at = tumbling_window_start("published_at", "1 millisecond")
    return last_per_key(
        keyed_articles.withColumn("published_at", published_at), ARTICLE_KEY
    )


def get_latest_articles(
    articles: DataFrame, limit: int = MAX_ARTICLES_PER_OUTLET
) -> DataFrame:
    """Return the latest `limit` articles per outlet and crawl date, skipping incomplete keys."""
    headlines = last_per_key(
        articles.filter(has_article_key()).drop("content"), ARTICLE_KEY
    )
    group_key = ["source", "crawl_date"]
    symbols = coalesce("symbols", array()).alias("symbols")
    latest = top_n_per_key(headlines, group_key, [desc("published_at"), "url"], limit)
    return latest.select(
        *group_key, "position", "seq", "published_at", "url", "title", symbols
    )


def clean_articles(articles: DataFrame) -> DataFrame:
    """Return each article's title and content cleaned of markup, entities and extra whitespace."""
    return _clean_text_columns(articles.select("seq", "title", "content").distinct())


def _clean_text_columns(articles: DataFrame) -> DataFrame:
    return articles.withColumns(
        {name: clean_text(name) for name in ("title", "content")}
    )


def add_sentiment(articles: DataFrame, lexicon: Lexicon = MARKET_LEXICON) -> DataFrame:
    """Add `positive_terms`, `negative_terms` and the resulting `sentiment_score`."""
    text = col("scored_text")
    score = sentiment_score(col("positive_terms"), col("negative_terms"))
    return (
        articles.withColumn("scored_text", scored_text())
        .withColumns(
            {
                "positive_terms": terms_found(text, lexicon.positive),
                "negative_terms": terms_found(text, lexicon.negative),
            }
        )
        .withColumn("sentiment_score", score)
        .drop("scored_text")
    )


def explode_tagged_symbols(articles: DataFrame) -> DataFrame:
    """Explode each article into one row per distinct `symbol` in its tag list."""
    return articles.withColumn("symbol", explode(extract_tag_symbols())).drop("symbols")


def resolve_tags(articles: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return one row per article and tag, with the matching `stock_id` and a duplicate-tag flag."""
    tags = (
        articles.select("seq", "url", "symbols")
        .dropDuplicates(["seq"])
        .select("seq", "url", posexplode("symbols").alias("index", "tag"))
        .withColumns({"position": col("index") + 1, "symbol": upper("tag")})
    )
    occurrence = row_number().over(
        Window.partitionBy("seq", "symbol").orderBy("position")
    )
    tags = tags.withColumn("is_repeat", isnotnull("symbol") & (occurrence > 1))
    resolved = lookup_join(
        tags, stocks.select("symbol", "stock_id"), "symbol", "seq", "left"
    )
    return resolved.select("seq", "position", "url", "symbol", "stock_id", "is_repeat")


def extract_mentioned_symbols(articles: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the listed symbols found in each article's text, and the subset missing from its tags.

    Matching is case-sensitive and on whole words, meaning maximal runs of ASCII letters and digits.
    """
    text = concat_ws(" ", "title", "content")
    words = array_distinct(regexp_extract_all(text, _build_symbol_pattern(stocks), 0))
    candidates = articles.select(
        "seq", extract_tag_symbols().alias("tags"), words.alias("words")
    ).select("seq", "tags", explode_outer("words").alias("word"))
    candidates = candidates.select(
        "seq", "word", array_contains("tags", col("word")).alias("is_tagged")
    )
    untagged_symbol = when(~col("is_tagged"), col("symbol"))
    symbol_lookup = stocks.select(col("symbol").alias("word"), "symbol")
    return (
        lookup_join(candidates, symbol_lookup, "word", "seq", "left")
        .groupBy("seq")
        .agg(
            sort_array(collect_set("symbol")).alias("found_symbols"),
            sort_array(collect_set(untagged_symbol)).alias("untagged_symbols"),
        )
    )


def enrich_articles(articles: DataFrame, stocks: DataFrame) -> DataFrame:
    """Clean each article and append any untagged listed symbols in its text to its tags."""
    cleaned = checkpoint_to_shared_dir(_clean_text_columns(articles))
    symbols = concat(coalesce("symbols", array()), "untagged_symbols")
    return (
        cleaned.dropDuplicates(["seq"])
        .join(extract_mentioned_symbols(cleaned, stocks), "seq")
        .withColumn("symbols", symbols)
        .select(*articles.columns)
    )


def _build_symbol_pattern(stocks: DataFrame) -> Column:
    """Build a regex matching whole words made only of characters used in listed symbols.

    No other word can be a symbol, so this filters out ordinary prose before the join.
    """
    characters = stocks.select(
        explode(regexp_extract_all("symbol", lit("[A-Za-z0-9]"), 0)).alias("character")
    )
    alphabet = array_join(collect_set("character"), "")
    # The literal 0 keeps the character class valid when `stocks` is empty.
    pattern = format_string("(?<![A-Za-z0-9])[0%s]++(?![A-Za-z0-9])", alphabet)
    return characters.agg(pattern).scalar()


def find_first_new_mentions(mentions: DataFrame, news: DataFrame) -> DataFrame:
    """Return (seq, source, stock_id) for the first mention of each (stock_id, url) not in `news`.

    Mentions are ranked in load order: by crawl date and outlet, then newest first. A mention with
    a null URL matches no other article, so it is new unless that same crawl was already loaded.
    """
    load_order = ["crawl_date", "source", desc_nulls_last("published_at"), desc("seq")]
    key = ["stock_id", "url"]
    first_mentions = best_per_key(mentions.filter(isnotnull("url")), key, load_order)

    # Prefilter the stored facts to possible matches to avoid shuffling the full history.
    def article_hash(seq_column: str) -> Column:
        return xxhash64(coalesce("url", col(seq_column).cast("string"))).alias("story")

    mention_hashes = broadcast_if_small(mentions.select(article_hash("seq")).distinct())
    news = news.select("*", article_hash("crawl_seq")).join(
        mention_hashes, "story", "left_semi"
    )
    new_with_url = find_new_rows(first_mentions, news.select(*key).distinct(), key)

    # Match rows with a null URL on their originating crawl to keep reruns idempotent.
    existing = news.filter(isnull("url")).withColumnRenamed("crawl_seq", "seq")
    new_without_url = find_new_rows(
        mentions.filter(isnull("url")), existing, ["seq", "crawl_date", "stock_id"]
    )
    output_columns = ["seq", "source", "stock_id"]
    return new_with_url.select(*output_columns).unionByName(
        new_without_url.select(*output_columns).distinct()
    )
