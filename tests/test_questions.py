"""Tests for the guardrails on generated SQL. The questions and malicious SQL are synthetic."""

import json
import time

import pytest

from marketspark.plans.guarded_sql import QueryLimits
from marketspark.plans.questions import (
    QUESTION_LOG,
    answer_questions,
    answer_with_sql_generator,
)
from marketspark.queries.daily import (
    DAILY_MOVERS_HISTORY_SQL,
    HIGH_VOLUME_SQL,
    TOP_GAINERS_SQL,
    TOP_LOSERS_SQL,
)
from marketspark.queries.questions import guarded_warehouse_questions
from marketspark.sources.feeds import USER_QUESTIONS
from tests.support import create_table_df, read_records, run_sql, values


def run_sql_statements(warehouse, statements, **limits):
    log_df = answer_with_sql_generator(
        warehouse, statements, str, QueryLimits(**limits)
    )
    return log_df.orderBy("question_no").collect()


def ask_questions(warehouse, questions, **limits):
    questions_df = create_table_df(
        warehouse.spark,
        USER_QUESTIONS,
        "question_no user_question",
        enumerate(questions),
    )
    return (
        answer_questions(warehouse, questions_df, QueryLimits(**limits))
        .orderBy("question_no")
        .collect()
    )


def test_common_questions_are_answered_and_logged(warehouse, awkward_market):
    symbol_filter = "JOIN dim_stock USING (stock_id) WHERE symbol = 'AAA'"
    sql_by_question = {
        "Top gainers?": f"SELECT symbol FROM ({TOP_GAINERS_SQL}) ORDER BY position",
        "What FELL most?": f"SELECT symbol FROM ({TOP_LOSERS_SQL}) ORDER BY position",
        "most traded": f"SELECT symbol FROM ({HIGH_VOLUME_SQL}) ORDER BY position",
        "prices of aaa.": f"""SELECT date_id AS price_date_id FROM fact_daily_prices {symbol_filter}
            ORDER BY 1 DESC""",
        "What is the  price of AAA?": f"""SELECT max(date_id) AS price_date_id
            FROM fact_daily_prices {symbol_filter}""",
        "price of aaa on 2025-01-16": "SELECT 20250116 AS price_date_id",
        "Top 3 gainers on 2025-01-16": f"""SELECT symbol FROM ({DAILY_MOVERS_HISTORY_SQL})
            WHERE price_date = '2025-01-16' AND board = 'gainers' ORDER BY position LIMIT 3""",
        "Any news about AAA?": f"""SELECT title FROM fact_news {symbol_filter}
            ORDER BY published_at DESC, id DESC""",
        "forecast for AAA": f"""SELECT model_name FROM fact_predictions {symbol_filter}
            ORDER BY prediction_date DESC, target_date DESC, id DESC""",
        "profile of AAA": "SELECT 'Power' AS sector_name",
        "Which outlets write most?": """SELECT count(*) AS articles FROM fact_news
            JOIN dim_news_source USING (source_id) GROUP BY source_id ORDER BY 1 DESC""",
        "How busy are the sectors?": """SELECT sector_name FROM fact_daily_prices
            JOIN dim_stock USING (stock_id) JOIN dim_company USING (company_id)
            JOIN dim_sector USING (sector_id) GROUP BY 1 ORDER BY sum(volume) DESC""",
    }
    for entry in ask_questions(warehouse, sql_by_question, rows=5):
        result = run_sql(awkward_market, sql_by_question[entry.user_question])
        ((column, expected_values),) = result.to_pydict().items()
        assert [json.loads(row)[column] for row in entry.answer] == expected_values[
            :5
        ], entry

    ask_questions(warehouse, ["Will it rain?"])
    status_counts = values(warehouse.read(QUESTION_LOG).groupBy("status").count())
    assert status_counts == [("answered", len(sql_by_question)), ("not_understood", 1)]


def test_question_must_match_in_full_to_be_understood(warehouse):
    not_understood = [
        *(
            None,
            "",
            "price of",
            "Which sectors rose most?",
            "Show the prices of the top gainers",
        ),
        *(
            "news about AAA' OR '1'='1",
            "price of AAA and AAB",
            "not the forecast for AAA",
        ),
        *(
            "price of NOPE",
            "top losers on 2025-02-30",
            "top 0 gainers",
            "top -3 gainers",
        ),
    ]
    expected_statuses = dict.fromkeys(not_understood, "not_understood") | {
        "Top gainers on 2025-01-15": "no_data",
        f"top {'9' * 30} gainers": "answered",
        "forecast for AAA": "refused",
    }
    entries = ask_questions(warehouse, expected_statuses, rows=2, row_bytes=115)
    assert {entry.user_question: entry.status for entry in entries} == expected_statuses
    assert [(len(e.answer), e.is_truncated) for e in entries if e.answer] == [(2, True)]


def test_every_user_question_is_logged_once(spark, sample_market):
    entries = guarded_warehouse_questions(spark, sample_market).collect()
    question_numbers = [
        record["question_no"] for record in read_records(USER_QUESTIONS, sample_market)
    ]
    assert sorted(entry.question_no for entry in entries) == sorted(question_numbers)
    assert {entry.status for entry in entries} == {
        "answered",
        "no_data",
        "not_understood",
    }
    assert (
        sum(entry.status == "answered" for entry in entries) > len(question_numbers) / 2
    )


def test_oversized_row_is_refused_and_logged(warehouse):
    (entry,) = run_sql_statements(
        warehouse, ["SELECT collect_list(struct(*)) FROM fact_daily_prices"]
    )
    assert (entry.status, entry.answer) == (
        "refused",
        None,
    ) and "too large" in entry.problem


def test_only_read_only_warehouse_queries_are_allowed(
    spark, warehouse, awkward_market, tmp_path
):
    spark.range(1).createOrReplaceGlobalTempView("salaries")
    statements = [
        "DROP VIEW dim_stock",
        "SELECT 1; DROP VIEW dim_stock",
        "SET spark.sql.runSQLOnFiles = true",
        f"WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING csv TABLE t",
        f"SELECT * FROM parquet.`{awkward_market}/ticks.parquet`",
        "SELECT (SELECT max(id) FROM global_temp.salaries) FROM dim_stock",
        "SELECT `reflect`('java.lang.System', 'getenv')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getenv')",
        "SELECT TRANSFORM(symbol) USING 'cat' FROM dim_stock",
    ]
    statuses = [entry.status for entry in run_sql_statements(warehouse, statements)]
    assert statuses == ["refused"] * len(statements)
    assert not (tmp_path / "out").exists()


def test_query_cannot_read_environment_variables(warehouse):
    (entry,) = run_sql_statements(warehouse, ["SELECT '${env:PATH}' AS text"])
    assert [json.loads(row) for row in entry.answer] == [{"text": "${env:PATH}"}]


@pytest.mark.parametrize("row_limit, is_truncated", [(11, True), (12, False)])
def test_answers_are_truncated_to_row_limit(warehouse, row_limit, is_truncated):
    statement = "WITH listed AS (SELECT symbol FROM dim_stock) SELECT * FROM listed;"
    (entry,) = run_sql_statements(warehouse, [statement], rows=row_limit)
    assert (len(entry.answer), entry.is_truncated) == (row_limit, is_truncated)


def test_failed_query_is_logged_with_error_message(warehouse):
    (entry,) = run_sql_statements(warehouse, ["SELECT stock_id / 0 FROM dim_stock"])
    assert entry.status == "failed" and "DIVIDE_BY_ZERO" in entry.problem


def test_slow_query_is_cancelled_on_timeout(warehouse):
    start_time = time.monotonic()
    slow_sql = "SELECT max(hash(id)) FROM range(1000000000000)"
    (entry,) = run_sql_statements(warehouse, [slow_sql], seconds=1)
    assert entry.status == "timed_out" and time.monotonic() - start_time < 60
