from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketspark.llm.queries import default_tokenizer
from marketspark.session import create_small_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import values

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, documents: list[tuple], benchmark_text: str) -> None:
    rows = [
        (doc_id, text, "aa", None, text and len(text) or 0)
        for doc_id, text in documents
    ]
    corpus_df = with_conflicting_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA))
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean = [(doc_id, prose(rng, 100)) for doc_id in range(20)] + [
        (20, prose(rng, 9_000))
    ]
    benchmark_text = prose(rng, 25)
    prefix = prose(rng, 50)
    rejected = [(30, None), (31, ""), (32, "1234 ...")]
    duplicates = [(40, clean[0][1]), (41, f"{clean[1][1]} one more"), clean[2]]
    contaminated = (
        50,
        f"{prose(rng, 60)} {benchmark_text.replace(benchmark_text.split()[12], 'swap')}",
    )
    # This is a dummy password used only for testing.
    with_secret = (60, f"{prefix} password=MadeUp12345678")
    write_tables(
        spark,
        tmp_path,
        [*clean, *rejected, *duplicates, contaminated, with_secret],
        benchmark_text,
    )

    ids_by_doc = {}
    for doc_id, _, ids in values(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id piece ids"
    ):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in [*clean, (60, f"{prefix} password=[SECRET]")]
    }


@pytest.mark.filterwarnings("ignore:the language model has no language")
def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], "an item of a few words")
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes and result_df.isEmpty()
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_corpus_without_language_labels_is_kept_with_warning(spark):
    rows = [
        (1, "some words", None, None, 10),
        (2, "12 34", None, None, 5),
        (3, *[None] * 4),
    ]
    with pytest.warns(UserWarning, match="no language"):
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, create_small_df(spark, rows, DOCUMENT_SCHEMA), ""
        )
    assert values(filtered_df, "doc_id") == [(1,)]
