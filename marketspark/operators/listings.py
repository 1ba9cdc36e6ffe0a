"""Stock listings: profiles, price board display order, search and sectors."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    lower,
    row_number,
    struct,
    when,
)

from marketspark.operators.keyed import top_n_per_key
from marketspark.operators.numbering import add_running_counts

HOME_EXCHANGE = "HOSE"
ALL_SECTORS = "All Sectors"
WIDGET_COUNT = 5
CHIP_COUNT = 6

PROFILE_COLUMNS = ("symbol", "name", "exchange", "sector", "industry")


class SearchRequest(NamedTuple):
    """A user's search text and sector filter."""

    text: str = ""
    sector: str = ALL_SECTORS

    def matches(self) -> Column:
        """Return a predicate for profiles in the sector that contain the text in any field."""
        text = self.text.strip().lower()
        has_text = reduce(or_, (lower(name).contains(text) for name in PROFILE_COLUMNS))
        if self.sector == ALL_SECTORS:
            return has_text
        return has_text & (col("sector") == self.sector)


def join_company_details(stocks: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join stocks to their company details, which are null for unmatched stocks."""
    return stocks.join(companies, "company_id", "left").select(
        "stock_id",
        "symbol",
        col("company_name").alias("name"),
        "exchange",
        "industry",
        "sector_id",
    )


def profiles(stocks: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each stock's `stock_id` and PROFILE_COLUMNS, null for a missing company or sector."""
    return (
        join_company_details(stocks, companies)
        .join(sectors.withColumnRenamed("sector_name", "sector"), "sector_id", "left")
        .select("stock_id", *PROFILE_COLUMNS)
    )


def is_home_exchange() -> Column:
    """Return whether a stock trades on the home exchange."""
    return col("exchange").eqNullSafe(HOME_EXCHANGE)


def display_order() -> list[Column]:
    """Return the price board's sort order: the home exchange first, then by symbol."""
    return [~is_home_exchange(), col("symbol")]


def rank_profiles(stock_profiles: DataFrame) -> DataFrame:
    """Add each profile's 1-based position in symbol order and in display order."""
    running_counts, totals = add_running_counts(
        stock_profiles.select(*PROFILE_COLUMNS),
        ["symbol"],
        {"home": is_home_exchange(), "abroad": ~is_home_exchange()},
    )
    home_count = col("home")
    other_count = col("abroad")
    return running_counts.select(
        *PROFILE_COLUMNS,
        (home_count + other_count).alias("list_position"),
        when(is_home_exchange(), home_count)
        .otherwise(other_count + totals["home"])
        .alias("display_position"),
    )


def search_profiles(
    stock_profiles: DataFrame, searches: Sequence[SearchRequest]
) -> DataFrame:
    """Run `searches`, numbered from 1, in one pass and flag the top hits of each as widgets."""
    search_numbers = [
        when(search.matches(), number) for number, search in enumerate(searches, 1)
    ]
    matched_searches = array_compact(array(*search_numbers).cast("array<int>"))
    hits = stock_profiles.select(
        explode(matched_searches).alias("search_no"), *PROFILE_COLUMNS
    )
    # Ranking all hits would send a broad search to a single task, so rank only the top hits.
    widgets = top_n_per_key(hits, ["search_no"], display_order(), WIDGET_COUNT)
    join_key = ["search_no", "symbol"]
    return (
        hits.join(widgets.select(*join_key, "position"), join_key, "left")
        .withColumn("is_widget", isnotnull("position"))
        .drop("position")
    )


def get_active_sectors(stock_profiles: DataFrame) -> DataFrame:
    """Return the named sectors that have stocks, ranked by first appearance in display order."""
    sectors = (
        stock_profiles.filter(col("sector") != "")
        .groupBy("sector")
        .agg(
            F.min(struct(*display_order())).alias("first"),
            count("*").alias("stock_count"),
        )
    )
    # An unpartitioned window is safe: there is one row per sector, and the set of sectors is fixed.
    position = row_number().over(Window.orderBy("first"))
    return sectors.select(
        "sector",
        position.alias("position"),
        col("first.symbol").alias("first_symbol"),
        (position <= CHIP_COUNT).alias("is_chip"),
        "stock_count",
    )
