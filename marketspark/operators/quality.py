"""Data quality rules for the warehouse, and checks that count the rows violating them."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from marketspark.functions.prices import total


class ForeignKeyRule(NamedTuple):
    """A rule that `column` references a row in `parent`. Nulls fail only if `required` is set."""

    rule: str
    column: str
    parent: str
    required: bool = False


@dataclass(frozen=True)
class TableRules:
    """Data quality rules for one table.

    Attributes:
        conditions: SQL failure conditions by rule name. A null result is not a failure.
        unique: the unique key for the 'duplicate_key' rule. It must include the `link` column.
        link: the foreign key from the table to its dimension.
    """

    conditions: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    link: ForeignKeyRule | None = None


_STOCK_FOREIGN_KEY = ForeignKeyRule("unknown_stock", "stock_id", "dim_stock")

WAREHOUSE_RULES = {
    "fact_daily_prices": TableRules(
        {
            "null_price": """open_price IS NULL OR high_price IS NULL OR low_price IS NULL
                OR close_price IS NULL""",
            "high_below_low": "high_price < low_price",
            "outside_range": """greatest(open_price, close_price) > high_price
                OR least(open_price, close_price) < low_price""",
            "negative_volume": "volume < 0",
        },
        unique=("stock_id", "date_id"),
        link=_STOCK_FOREIGN_KEY,
    ),
    "fact_news": TableRules(
        {
            "null_key": "stock_id IS NULL OR date_id IS NULL OR url IS NULL",
            "score_range": "sentiment_score NOT BETWEEN -1 AND 1",
        },
        unique=("stock_id", "url"),
        link=_STOCK_FOREIGN_KEY,
    ),
    "fact_predictions": TableRules(
        {"confidence_range": "confidence NOT BETWEEN 0.5 AND 0.95"},
        link=_STOCK_FOREIGN_KEY,
    ),
    "dim_stock": TableRules(
        {"long_symbol": "length(symbol) > 20"},
        link=ForeignKeyRule("no_company", "company_id", "dim_company", required=True),
    ),
    "dim_company": TableRules(unique=("company_name", "exchange")),
}


def check_tables(
    tables: Mapping[str, DataFrame], rules: Mapping[str, TableRules] = WAREHOUSE_RULES
) -> DataFrame:
    """Return the checked and failed row counts for each table and rule."""
    reports = [
        _check_table(name, tables, table_rules) for name, table_rules in rules.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def add_failed_rules(df: DataFrame, rules: TableRules) -> DataFrame:
    """Add `failed_rules`: the sorted names of the condition and uniqueness rules a row violates."""
    failures = {rule: expr(condition) for rule, condition in rules.conditions.items()}
    if rules.unique:
        is_duplicate = count("*").over(Window.partitionBy(*rules.unique)) > 1
        failures["duplicate_key"] = reduce(
            and_, map(isnotnull, rules.unique), is_duplicate
        )
    failed_names = (when(failures[rule], rule) for rule in sorted(failures))
    return df.withColumn("failed_rules", array_compact(array(*failed_names)))


def _check_table(
    table_name: str, tables: Mapping[str, DataFrame], rules: TableRules
) -> DataFrame:
    """Count the violations of all of a table's rules in a single scan.

    Counts are aggregated by unique key, then by foreign key, then globally. Each grouping evaluates
    one more rule, and hot keys are reduced to a single row before the join.
    """
    failures = {
        rule: expr(condition).cast("int")
        for rule, condition in rules.conditions.items()
    }
    counts = tables[table_name].withColumns({"checked_rows": lit(1), **failures})
    checked_rows = col("checked_rows")
    rule_names = list(failures)

    def sum_counts(*group_key: str) -> DataFrame:
        return counts.groupBy(*group_key).agg(
            *(total(c).alias(c) for c in ["checked_rows", *rule_names])
        )

    if rules.unique:
        is_duplicate = reduce(and_, map(isnotnull, rules.unique), checked_rows > 1)
        counts = sum_counts(*rules.unique).withColumn(
            "duplicate_key", when(is_duplicate, checked_rows)
        )
        rule_names.append("duplicate_key")
    if foreign_key := rules.link:
        parent_keys = tables[foreign_key.parent].select(
            foreign_key.column, lit(True).alias("has_parent")
        )
        is_orphan = isnull("has_parent") & (
            isnotnull(foreign_key.column) | lit(foreign_key.required)
        )
        counts = sum_counts(foreign_key.column).join(
            parent_keys, foreign_key.column, "left"
        )
        counts = counts.withColumn(foreign_key.rule, when(is_orphan, checked_rows))
        rule_names.append(foreign_key.rule)

    report = sum_counts().unpivot("checked_rows", rule_names, "rule", "failed_rows")
    return report.select(
        lit(table_name).alias("table_name"), "rule", "checked_rows", "failed_rows"
    )
