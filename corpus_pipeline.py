"""Preprocessing pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <input directory> <output directory>

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other tables. Every stage except the last preserves its input columns, and all stages accept an
empty DataFrame. The first stage drops null texts and texts with no letters, and the second drops
duplicate rows, but later stages also tolerate such rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketspark.llm.decontamination import decontaminate
from marketspark.llm.jaccard_join import deduplicate_by_component
from marketspark.llm.language_id import (
    LanguageModel,
    fit_language_model,
    filter_identified_languages,
)
from marketspark.llm.packing import pack_documents
from marketspark.llm.queries import END_OF_DOCUMENT_ID, default_tokenizer, read_table
from marketspark.llm.secret_scan import (
    fit_secret_model,
    redact_secrets,
    label_findings_by_rules,
)
from marketspark.session import build_session, new_run_dir


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents whose primary language is not supported by `model`.

    By default, the model is fitted on the languages in the `lang` column. If there are no language
    labels, the stage warns and drops only texts that contain no letters.
    """
    return filter_identified_languages(docs, model or fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return deduplicate_by_component(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update `n_chars` if present. No rows are dropped."""
    model = fit_secret_model(label_findings_by_rules(docs))
    redacted_df = docs.withColumn("text", redact_secrets("text", model))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each with its position in a 4096-token sequence."""
    return pack_documents(docs, default_tokenizer(), END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory."""
    run_dir = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{run_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{run_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
