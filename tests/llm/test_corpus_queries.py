import hashlib
import html
import re
import struct
import zlib

import pytest
from pyspark.sql.functions import avg, expr

from marketspark.llm import queries, token_alignment
from marketspark.llm.html_extraction import extract
from marketspark.llm.queries import read_table
from marketspark.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpus import create_documents_df
from tests.support import (
    assert_unpickles_without_package,
    assert_same_rows,
    run_sql,
    values,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.filter_interactions, queries.FILTER_INTERACTIONS_SQL),
    ],
    ids=["jaccard_components", "url_verdicts", "filter_interactions"],
)
def test_query_matches_reference_sql(spark, sample_market, query, statement):
    assert_same_rows(query(spark, sample_market), run_sql(sample_market, statement))


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.95),
        (queries.quality_selection, "labels", "selected = (quality = 1)", 0.95),
    ],
)
def test_held_out_accuracy(spark, sample_market, query, table, is_right, least):
    labels_df = read_table(spark, sample_market, table).filter(queries.is_held_out())
    predictions_df = query(spark, sample_market).join(labels_df, "doc_id")
    assert predictions_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


def test_detects_all_verbatim_benchmark_items(spark, sample_market):
    reference_sql = """SELECT DISTINCT doc_id FROM documents d, benchmark b
        WHERE contains(lower(d.text), lower(b.text))"""
    contaminated_df = queries.benchmark_overlaps(spark, sample_market).filter(
        "contaminated"
    )
    assert_same_rows(
        contaminated_df.select("doc_id"), run_sql(sample_market, reference_sql)
    )


def test_page_texts_match_article_content(spark, sample_market):
    def extract_article(page: str) -> str:
        inner_html = page.partition("<article>")[2].rpartition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = values(read_table(spark, sample_market, "pages"), "page_id html")
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert (
        values(queries.page_texts(spark, sample_market), "page_id text n_chars")
        == expected
    )


def test_digests_are_derived_from_operator_output(spark, tmp_path):
    # Dummy token, not a real credential.
    rows = [(1, None), (2, "token=0123456789abcdef")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    spans = "assign:6:22,hex:6:22"
    assert values(queries.secret_findings(spark, str(tmp_path))) == [
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (2, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
    ]
    empty_doc, non_empty_doc = (
        queries.packed_sequences(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert (empty_doc.ids_crc32, empty_doc.offset) == (
        zlib.crc32(struct.pack("<I", 1)),
        non_empty_doc.length,
    )
    assert (
        len(
            set(
                values(
                    queries.document_fingerprints(spark, str(tmp_path)), "fingerprint"
                )
            )
        )
        == 2
    )


def test_operators_unpickle_without_package():
    steps = (
        token_alignment._split_into_chunks,
        token_alignment._tokenize_chunks,
        token_alignment._merge_fragments,
    )
    assert_unpickles_without_package(
        *steps, token_alignment.AlignedGroups, TokenizerPair, extract
    )
