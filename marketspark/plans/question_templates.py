"""Templates that map supported natural-language questions to warehouse SQL.

A pattern must match the entire question, so a question with extra conditions is left unmatched
rather than answered incorrectly. Extracted parameters are passed as data, never interpolated into
the SQL: each statement answers all rows of the `requests` view (stock_id, date_id) in one batch.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    when,
)

RANKING_ROWS = 5

_PREFIX_PATTERN = (
    r"(?:(?:what|who) (?:is|are|was|were) |(?:show|give|list)(?: me)? |any )?(?:the )?"
)
_SYMBOL_PATTERN = r" (?:of|for|about) (?<symbol>[a-z0-9][a-z0-9.-]*)"
_DAY_PATTERN = r" on (?<day>\d{4}-\d\d-\d\d)"
_TOP_N_PATTERN = r"top (?:(?<count>\d+) )?"

_PRICE_COLUMNS_SQL = (
    "date_id AS price_date_id, open_price, high_price, low_price, close_price, volume"
)
_DAILY_CHANGES_SQL = """(
    SELECT date_id, date_id AS price_date_id, symbol, close_price, volume,
        round(try_divide(close_price - open_price, open_price) * 100, 4) AS change_percent
    FROM fact_daily_prices JOIN dim_stock USING (stock_id) SEMI JOIN requests USING (date_id))"""


class QuestionTemplate(NamedTuple):
    """The regex and SQL fragments for one question intent.

    Attributes:
        wording: a regex whose named groups `symbol`, `day` and `count` capture the request parameters.
        key: the columns of `requests` that the result is partitioned by.
        columns, source, order: the SELECT, FROM and ORDER BY fragments of the statement.
        rows: the default row limit when the question specifies no count; None for all rows.
    """

    wording: str
    key: tuple[str, ...]
    columns: str
    source: str
    order: str
    rows: int | None = None

    def statement(self, max_rows: int) -> str:
        """Build the SQL that returns the top `max_rows` rows per request, numbered by `place`."""
        partition_key = ", ".join(self.key) or "0"
        return f"""SELECT * FROM (
SELECT {partition_key}, struct({self.columns}) AS answer_row,
    row_number() OVER (PARTITION BY {partition_key} ORDER BY {self.order}) AS place
FROM {self.source})
WHERE place <= {max_rows}"""

    def request(self, intent: str, text: Column) -> Column:
        """Parse `text` into a struct of `intent`, `symbol`, `day` and `count`; null if no match."""
        pattern = f"^{_PREFIX_PATTERN}(?:{self.wording})$"
        group_names = [part.partition(">")[0] for part in pattern.split("(?<")[1:]]

        def extract_group(name: str) -> Column:
            if name not in group_names:
                return lit(None).cast("string").alias(name)
            extracted = regexp_extract(text, pattern, group_names.index(name) + 1)
            return nullif(extracted, lit("")).alias(name)

        fields = lit(intent).alias("intent"), *map(
            extract_group, ("symbol", "day", "count")
        )
        return when(text.rlike(pattern), struct(*fields))


def _of_stock(table_name: str) -> str:
    return f"{table_name} SEMI JOIN requests USING (stock_id)"


def _build_ranking_template(pattern: str, order: str) -> QuestionTemplate:
    columns = "symbol, price_date_id, close_price, change_percent, volume"
    order = f"{order} NULLS LAST, symbol"
    pattern = f"(?:{pattern})(?:{_DAY_PATTERN})?"
    return QuestionTemplate(
        pattern, ("date_id",), columns, _DAILY_CHANGES_SQL, order, RANKING_ROWS
    )


TEMPLATES = {
    "profile": QuestionTemplate(
        f"profile{_SYMBOL_PATTERN}",
        ("stock_id",),
        "symbol, company_name, exchange, industry, sector_name",
        f"""{_of_stock("dim_stock")}
    LEFT JOIN dim_company USING (company_id) LEFT JOIN dim_sector USING (sector_id)""",
        "symbol",
    ),
    "price": QuestionTemplate(
        f"price{_SYMBOL_PATTERN}",
        ("stock_id",),
        _PRICE_COLUMNS_SQL,
        _of_stock("fact_daily_prices"),
        "date_id DESC, id DESC",
        rows=1,
    ),
    "price_on_day": QuestionTemplate(
        f"price{_SYMBOL_PATTERN}{_DAY_PATTERN}",
        ("stock_id", "date_id"),
        _PRICE_COLUMNS_SQL,
        "fact_daily_prices SEMI JOIN requests USING (stock_id, date_id)",
        "id DESC",
        rows=1,
    ),
    "history": QuestionTemplate(
        f"(?:prices|(?:price )?history){_SYMBOL_PATTERN}",
        ("stock_id",),
        _PRICE_COLUMNS_SQL,
        _of_stock("fact_daily_prices"),
        "date_id DESC, id DESC",
    ),
    "forecast": QuestionTemplate(
        f"(?:forecast|prediction)s?{_SYMBOL_PATTERN}",
        ("stock_id",),
        "prediction_date, target_date, predicted_close, confidence, model_name",
        _of_stock("fact_predictions"),
        "prediction_date DESC, target_date DESC, id DESC",
    ),
    "news": QuestionTemplate(
        f"(?:news|headlines){_SYMBOL_PATTERN}",
        ("stock_id",),
        "published_at, title, sentiment_score",
        _of_stock("fact_news"),
        "published_at DESC, id DESC",
    ),
    "gainers": _build_ranking_template(
        f"(?:{_TOP_N_PATTERN})?gainers|(?:what|which stocks) rose (?:the )?most",
        "change_percent DESC",
    ),
    "losers": _build_ranking_template(
        f"(?:{_TOP_N_PATTERN})?losers|(?:what|which stocks) fell (?:the )?most",
        "change_percent",
    ),
    "volume": _build_ranking_template(
        f"{_TOP_N_PATTERN}volume|most traded(?: stocks)?", "volume DESC"
    ),
    "sectors": QuestionTemplate(
        "how busy are the sectors|volume by sector",
        (),
        "sector_name, volume",
        """(
    SELECT sector_name, try_sum(volume) AS volume
    FROM (SELECT stock_id, sum(volume :: DECIMAL(19)) AS volume FROM fact_daily_prices GROUP BY 1)
    JOIN dim_stock USING (stock_id) JOIN dim_company USING (company_id)
    JOIN dim_sector USING (sector_id) GROUP BY sector_name)""",
        "volume DESC, sector_name",
    ),
    "outlets": QuestionTemplate(
        "which outlets (?:write|publish) (?:the )?most|articles by outlet",
        (),
        "source_name, articles, average_sentiment",
        """(
    SELECT source_id, count(*) AS articles, avg(sentiment_score) AS average_sentiment
    FROM fact_news GROUP BY source_id) JOIN dim_news_source USING (source_id)""",
        "articles DESC, source_name",
    ),
}


def normalize_question(col_name: str) -> Column:
    """Lowercase a question, collapse and trim whitespace, and strip trailing punctuation."""
    collapsed = regexp_replace(lower(col_name), r"\s+", " ")
    return ltrim(rtrim(collapsed, lit(" ?.!")))


def parse_question(text: Column) -> Column:
    """Parse a normalized question into `intent`, `symbol`, `day` and `count`; null if no template matches."""
    return coalesce(
        *(template.request(intent, text) for intent, template in TEMPLATES.items())
    )
