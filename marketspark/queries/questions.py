"""Queries that answer user questions against a copy of the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from marketspark.plans.questions import answer_questions
from marketspark.queries.market_data import MarketData
from marketspark.sources.feeds import USER_QUESTIONS


def guarded_warehouse_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query log entry for each question, with its SQL statement, status and answer."""
    data = MarketData(spark, data_dir)
    query_log_df = answer_questions(data.warehouse_copy(), data[USER_QUESTIONS])
    return query_log_df.drop("created_at", "answered_date")
