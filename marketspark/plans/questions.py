"""Answer user questions about the warehouse with generated SQL and log each one.

A question's final status is 'answered', 'no_data', 'not_understood', 'refused', 'timed_out' or
'failed'. An answer is a list of JSON rows.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    to_json,
    upper,
    when,
)

from marketspark.functions.times import to_date_key, utc_timestamp_lit
from marketspark.operators.skew import lookup_join
from marketspark.plans.guarded_sql import (
    ROW_TOO_LARGE_MESSAGE,
    QueryLimits,
    QueryOutcome,
    first_rows,
    run_guarded,
    create_warehouse_session,
)
from marketspark.plans.question_templates import (
    TEMPLATES,
    parse_question,
    normalize_question,
)
from marketspark.session import (
    checkpoint_to_shared_dir,
    run_in_parallel,
    new_run_dir,
    create_small_df,
)
from marketspark.sources.feeds import USER_QUESTIONS
from marketspark.sources.store import Append, TableStore
from marketspark.sources.table import Table
from marketspark.sources.warehouse import DIM_STOCK, FACT_DAILY_PRICES

_LOG_ENTRY_SCHEMA = f"""{USER_QUESTIONS.columns}, generated_sql string, status string, answer array<string>,
    is_truncated boolean, problem string"""

QUESTION_LOG = Table(
    "question_log",
    f"{_LOG_ENTRY_SCHEMA}, created_at timestamp_ntz, answered_date date",
    day="answered_date",
)


def answer_questions(
    store: TableStore,
    questions: DataFrame,
    limits: QueryLimits = QueryLimits(),
    run_time: datetime | None = None,
) -> DataFrame:
    """Answer a DataFrame of `questions` and return their log entries.

    Questions are parsed on the executors. One guarded query per intent then answers all distinct
    requests with that intent, regardless of how many users made them.
    """
    # The queries run in separate sessions, which can only access the requests through files.
    staging_dir = new_run_dir(store.spark, "questions")
    _parse_questions(store, questions).write.parquet(staging_dir)
    parsed_df = store.spark.read.parquet(staging_dir)
    intents = sorted(parsed_df.agg(collect_set("intent")).first()[0])

    def run_query(intent: str) -> tuple[str, QueryOutcome[DataFrame]]:
        session = create_warehouse_session(store)
        sql = TEMPLATES[intent].statement(limits.rows + 1)
        session.read.parquet(staging_dir).filter(
            col("intent") == intent
        ).createTempView("requests")
        return sql, run_guarded(
            session, sql, partial(_collect_answers, intent), limits.seconds
        )

    runs = dict(
        zip(
            intents,
            run_in_parallel(
                store.spark, [partial(run_query, name) for name in intents]
            ),
        )
    )
    statuses = [
        (intent, sql, outcome.status, outcome.problem)
        for intent, (sql, outcome) in runs.items()
    ]
    schema = "intent string, generated_sql string, ending string, fault string"
    empty_df = create_small_df(store.spark, [], "request string, found array<string>")
    answers_df = reduce(
        DataFrame.union,
        (outcome.result for _, outcome in runs.values() if outcome.result is not None),
        empty_df,
    )
    # There is only one status row per intent, so the table is small enough to broadcast.
    with_status_df = parsed_df.join(
        broadcast(create_small_df(store.spark, statuses, schema)), "intent", "left"
    )
    answered_df = lookup_join(
        with_status_df, answers_df, "request", "question_no", "left"
    )
    return _write_question_log(
        store, _add_outcome_columns(answered_df, limits), run_time
    )


def answer_with_sql_generator(
    store: TableStore,
    questions: Sequence[str],
    generate_sql: Callable[[str], str | None],
    limits: QueryLimits = QueryLimits(),
    run_time: datetime | None = None,
) -> DataFrame:
    """Answer and log a small batch of `questions` with a SQL generator, such as a language model.

    `generate_sql` returns the SQL for a question, or None if it cannot translate the question.
    """
    session = create_warehouse_session(store)

    def answer_question(question_no: int, question: str) -> tuple:
        outcome = QueryOutcome("not_understood")
        if (sql := generate_sql(question)) is not None:
            outcome = run_guarded(
                session, sql, partial(first_rows, limits=limits), limits.seconds
            )
        rows = outcome.result or []
        status = "no_data" if outcome.result == [] else outcome.status
        answer = rows[: limits.rows] or None
        is_truncated = len(rows) > limits.rows
        return (
            question_no,
            None,
            None,
            question,
            sql,
            status,
            answer,
            is_truncated,
            outcome.problem,
        )

    tasks = [partial(answer_question, *args) for args in enumerate(questions, 1)]
    entries_df = create_small_df(
        store.spark, run_in_parallel(store.spark, tasks), _LOG_ENTRY_SCHEMA
    )
    return _write_question_log(store, entries_df, run_time)


def _parse_questions(store: TableStore, questions: DataFrame) -> DataFrame:
    """Parse each question into an `intent`, `request` key and `wanted` row count, or a `problem`."""
    input_columns = USER_QUESTIONS.schema.names
    parsed_df = (
        questions.select(
            *input_columns, normalize_question("user_question").alias("text")
        )
        .select(*input_columns, inline_outer(array(parse_question(col("text")))))
        .withColumn("symbol", upper("symbol"))
    )
    stocks_df = (
        store.read(DIM_STOCK).groupBy("symbol").agg(F.min("stock_id").alias("stock_id"))
    )
    latest_date_id = store.read(FACT_DAILY_PRICES).agg(F.max("date_id")).scalar()
    intent = col("intent")
    day = col("day").try_cast("date")
    needs_date = intent.isin(
        [name for name, template in TEMPLATES.items() if "date_id" in template.key]
    )
    default_counts = (
        when(intent == name, template.rows)
        for name, template in TEMPLATES.items()
        if template.rows
    )
    problem = (
        when(intent.isNull(), "no known wording")
        .when(isnotnull("symbol") & isnull("stock_id"), "no such stock")
        .when(isnotnull("day") & day.isNull(), "no such date")
        .when(col("count").cast("double") == 0, "no rows asked for")
    )
    resolved_df = lookup_join(
        parsed_df, stocks_df, "symbol", "question_no", "left"
    ).withColumns(
        {
            "problem": problem,
            "date_id": when(needs_date, coalesce(to_date_key(day), latest_date_id)),
            "wanted": coalesce(
                col("count").cast("double"), *default_counts, lit(float("inf"))
            ),
        }
    )
    validated_df = resolved_df.withColumn("intent", when(isnull("problem"), intent))
    return validated_df.withColumn(
        "request", concat_ws(" ", intent, "stock_id", "date_id")
    )


def _collect_answers(intent: str, rows: DataFrame) -> DataFrame:
    """Collect each `request`'s rows into a `found` array. The query already limits the row count."""
    request_key = concat_ws(" ", lit(intent), *TEMPLATES[intent].key).alias("request")
    sorted_rows = sort_array(
        collect_list(struct("place", to_json("answer_row").alias("row")))
    )
    return checkpoint_to_shared_dir(
        rows.groupBy(request_key).agg(sorted_rows["row"].alias("found"))
    )


def _add_outcome_columns(answered_df: DataFrame, limits: QueryLimits) -> DataFrame:
    def is_too_large(row: Column) -> Column:
        return octet_length(row) > limits.row_bytes

    answer = F.slice("found", 1, least("wanted", lit(limits.rows)).cast("int"))
    problem = coalesce(
        "problem", "fault", when(exists(answer, is_too_large), ROW_TOO_LARGE_MESSAGE)
    )
    status = (
        when(isnull("intent"), "not_understood")
        .when(col("ending") != "answered", col("ending"))
        .when(isnull("found"), "no_data")
        .when(isnotnull("problem"), "refused")
        .otherwise("answered")
    )
    is_answered = col("status") == "answered"
    exceeds_limit = least("wanted", array_size("found")) > limits.rows
    return (
        answered_df.withColumn("problem", problem)
        .withColumn("status", status)
        .withColumns(
            {
                "answer": when(is_answered, answer),
                "is_truncated": is_answered & exceeds_limit,
            }
        )
    )


def _write_question_log(
    store: TableStore, entries_df: DataFrame, run_time: datetime | None
) -> DataFrame:
    created_at = utc_timestamp_lit(run_time)
    audit_columns = {"created_at": created_at, "answered_date": created_at.cast("date")}
    store.publish(Append(QUESTION_LOG, entries_df.withColumns(audit_columns)))
    return store.read_last_written(QUESTION_LOG)
