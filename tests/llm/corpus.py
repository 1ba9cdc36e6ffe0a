"""Helpers for building small test corpora. All languages and texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketspark.session import create_small_df

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at ly wh ing ble".split(),
    "bb": "sch ung ein ach keit pf tz ü ö ä ver ge lich zu ber".split(),
    "cc": "ción ñ ll rr ado ez ja que ó í os bo ci mente ue".split(),
}
EDGE_CASE_TEXTS = [None, "", " \t\n", "12 345 !?", "x", "é\u00a0😀\u2028漢字", "\x00"]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row content digest score found block group label votes ids piece _salt host".split()


def words(random: Random, count: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int, language: str = "aa") -> str:
    return " ".join(words(random, count, language))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns under conflicting names."""
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def evaluate_on_texts(
    spark: SparkSession, expression, texts: Iterable[str | None]
) -> list:
    """Evaluate `expression` over the `text` column and return the results in input order."""
    rows = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]
