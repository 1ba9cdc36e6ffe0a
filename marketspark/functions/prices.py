"""Price expressions: value validation, warehouse decimal conversion and percentage changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    try_sum,
    when,
)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

# Warehouse prices have 14 integer digits and 4 decimal places.
WAREHOUSE_PRICE_TYPE = "decimal(18,4)"
WAREHOUSE_PRICE_BOUND = 1e14
UNITS_PER_PRICE = 10_000

# The exchange's daily price limits, as multiples of the reference price.
CEILING_FACTOR = 1.07
FLOOR_FACTOR = 0.93


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(col_name) < float("inf"), col(col_name))


def storable_price_or_null(col_name: str) -> Column:
    """Replace doubles outside the warehouse price range with null, without rounding."""
    return when(F.abs(col_name) < WAREHOUSE_PRICE_BOUND, col(col_name))


def to_warehouse_price(col_name: str) -> Column:
    """Cast a double column to the warehouse price type, rounding half away from zero."""
    return storable_price_or_null(col_name).cast(WAREHOUSE_PRICE_TYPE)


def to_price_units(col_name: str) -> Column:
    """Convert a warehouse price to an integer number of ten-thousandths, stored as a double.

    Sums and differences are exact for any traded price, as with decimals, but are much cheaper
    to compute.
    """
    return (col(col_name) * UNITS_PER_PRICE).cast("bigint").cast("double")


def day_change_percent() -> Column:
    """Compute the daily open-to-close percentage change as a decimal with four decimal places.

    Returns null if either price is null or the open price is 0.
    """
    scaled_change = ((col("close_price") - col("open_price")) * 100).cast(
        "decimal(21,4)"
    )
    return try_divide(scaled_change, col("open_price")).cast("decimal(28,4)")


def percent_change(before: Column, after: Column) -> Column:
    """Return the unrounded percentage change between two doubles, or null if `before` is 0."""
    return try_divide(after - before, before) * 100


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum `value` over a group, returning 0 if there are no non-null values.

    A 64-bit integer overflow returns null instead of failing the job.
    """
    return when(count(value) > 0, try_sum(value)).otherwise(0)


def sum_partial_totals(col_name: str) -> Column:
    """Sum partial totals over a group, returning null if the sum or any input overflowed."""
    return when(count(col_name) == count("*"), try_sum(col_name))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]. `value` must not be null."""
    return greatest(lit(low), least(lit(high), value))
