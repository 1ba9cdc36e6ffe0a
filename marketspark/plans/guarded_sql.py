"""Guarded execution of untrusted, generated SQL against the warehouse.

Regardless of its origin, a statement runs only if it is a single query over warehouse tables.
It is cancelled on timeout, and the size of the collected result is bounded.
"""

import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, struct, to_json, when

from marketspark.sources.store import TableStore
from marketspark.sources.warehouse import DIM_DATE, IMPORTED_TABLES

ROW_TOO_LARGE_MESSAGE = "a row of the answer is too large"

# Matches JVM reflection functions, and the IDENTIFIER clause, which could obfuscate their names.
_CODE_EXECUTION_PATTERN = re.compile(
    r"\b(?:(?:try_)?reflect|java_method|identifier)\b", re.IGNORECASE
)

# Matches an external script or a catalog table (which has a qualified name) in an analyzed plan.
_EXTERNAL_ACCESS_PATTERN = re.compile(r"ScriptTransformation|SubqueryAlias \S+\.")


class QueryRejectedError(ValueError):
    """Raised when a statement is not a plain warehouse query, or its result is too large."""


@dataclass(frozen=True)
class QueryLimits:
    """Limits on result row count, JSON size per row in bytes, and statement runtime in seconds."""

    rows: int = 20
    row_bytes: int = 16 * 1024
    seconds: float = 600


class QueryOutcome[T](NamedTuple):
    """Outcome of a statement. `status` is 'answered', 'refused', 'timed_out' or 'failed'."""

    status: str
    result: T | None = None
    problem: str | None = None


def create_warehouse_session(store: TableStore) -> SparkSession:
    """Create an isolated session over the warehouse tables, with no file or environment access."""
    session = store.spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    session.conf.set("spark.sql.variable.substitute", "false")
    warehouse = TableStore(session, store.root)
    for table in (*IMPORTED_TABLES, DIM_DATE):
        warehouse.read(table).createTempView(table.name)
    return session


def run_guarded[T](
    session: SparkSession,
    sql: str,
    action: Callable[[DataFrame], T],
    timeout_seconds: float,
) -> QueryOutcome[T]:
    """Validate `sql` and apply `action` to the resulting DataFrame, with a timeout."""
    try:
        return QueryOutcome(
            "answered",
            _run_with_timeout(
                timeout_seconds, action, _build_validated_query(session, sql)
            ),
        )
    except QueryRejectedError as error:
        return QueryOutcome("refused", problem=str(error))
    except TimeoutError:
        return QueryOutcome("timed_out")
    except (PySparkException, Py4JJavaError) as error:
        return QueryOutcome("failed", problem=_first_line(error))


def first_rows(rows: DataFrame, limits: QueryLimits) -> list[str]:
    """Collect up to `limits.rows + 1` rows as JSON. An oversized row raises and never reaches the driver."""
    json_df = rows.limit(limits.rows + 1).select(to_json(struct("*")).alias("row"))
    bounded_df = json_df.select(
        when(octet_length("row") <= limits.row_bytes, col("row"))
    )
    json_rows = [row for (row,) in bounded_df.collect()]
    if None in json_rows:
        raise QueryRejectedError(ROW_TOO_LARGE_MESSAGE)
    return json_rows


def _build_validated_query(session: SparkSession, sql: str) -> DataFrame:
    if _CODE_EXECUTION_PATTERN.search(sql):
        raise QueryRejectedError("the query calls code")
    try:
        # Wrap the statement in a subquery so that Spark's parser rejects anything but a query.
        query = session.sql(f"SELECT * FROM (\n{sql.strip().removesuffix(';')}\n)")
    except AnalysisException as error:
        raise QueryRejectedError(_first_line(error)) from error
    if _EXTERNAL_ACCESS_PATTERN.search(
        query._jdf.queryExecution().analyzed().toString()
    ):
        raise QueryRejectedError("the query reaches beyond the warehouse")
    return query


def _run_with_timeout[T](
    timeout_seconds: float, action: Callable[[DataFrame], T], rows: DataFrame
) -> T:
    spark_context = rows.sparkSession.sparkContext
    job_tag = f"question-{uuid.uuid4().hex}"

    def run_with_job_tag() -> T:
        spark_context.addJobTag(job_tag)
        return action(rows)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inheritable_thread_target(rows.sparkSession)(run_with_job_tag)
        )
        try:
            return future.result(timeout_seconds)
        finally:
            # Cancel repeatedly: a query runs several jobs, and one cancellation can land between them.
            while not future.done():
                spark_context.cancelJobsWithTag(job_tag)
                wait([future], timeout=0.1)


def _first_line(error: Exception) -> str:
    return str(error).strip().partition("\n")[0]
