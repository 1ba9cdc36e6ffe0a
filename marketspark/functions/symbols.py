"""Parsing, normalization and filtering of stock symbols in settings, requests and article tags."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    lit,
    transform,
    trim,
    upper,
)


def parse_names(setting: str) -> list[str]:
    """Split a comma-separated setting into distinct, trimmed, non-empty entries, keeping order."""
    return list(dict.fromkeys(filter(None, map(str.strip, setting.split(",")))))


def parse_symbols(setting: str) -> list[str]:
    """Parse a comma-separated setting like `parse_names`, converting symbols to uppercase."""
    return parse_names(setting.upper())


def normalize_symbol(col_name: str = "symbol") -> Column:
    """Trim and uppercase a user-entered or crawled symbol to match its listed form."""
    return upper(trim(col_name))


def extract_tag_symbols(col_name: str = "symbols") -> Column:
    """Return the distinct symbols in an article's tags: uppercased, untrimmed and never null."""
    tags = array_compact(coalesce(col_name, array()))
    return array_distinct(transform(tags, lambda tag: upper(tag)))


def optional_isin(col_name: str, values: Collection | None) -> Column:
    """Build an `isin` filter for an optional job argument. `None` matches all rows."""
    return lit(True) if values is None else col(col_name).isin(list(values))


def optional_symbol_filter(symbols: Collection[str] | None) -> Column:
    """Apply `optional_isin` to the symbol column after trimming and uppercasing `symbols`."""
    return optional_isin(
        "symbol", None if symbols is None else [s.strip().upper() for s in symbols]
    )
