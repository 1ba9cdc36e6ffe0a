from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketspark.llm import filter_audit
from marketspark.llm.filter_audit import audit_filters, compute_filter_failures
from marketspark.llm.queries import AUDITED_RULES
from marketspark.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import assert_same_rows, values


def create_corpus_df(spark, rows):
    df = create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    conflicting_columns = dict.fromkeys(
        ["part", "words", "failed", "salt", "n_rows"], lit("extra")
    )
    return with_conflicting_columns(df).withColumns(conflicting_columns)


def get_failed_filters(row, rows) -> set[str]:
    doc_id, text = row[0], row[1] or ""
    words = text.encode().split()
    earlier_texts = [
        other_text or ""
        for n, other_text, _ in rows
        if None not in (n, doc_id) and n < doc_id
    ]
    failed_by_filter = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= character <= "Z" for character in text) > 3 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in earlier_texts,
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def brute_force_filter_audit(rows, good_ids) -> list[dict]:
    results = [
        (row[2] or "", get_failed_filters(row, rows), row[0] in good_ids)
        for row in rows
    ]
    report, shapley = [], Counter()
    for part in {part for part, _, _ in results}:
        members = [
            (failures, is_good)
            for row_part, failures, is_good in results
            if row_part == part
        ]
        for order in permutations("ABCDE"):
            remaining = members
            for step, name in enumerate(order, 1):
                removed = [
                    is_good for failures, is_good in remaining if name in failures
                ]
                remaining = [member for member in remaining if name not in member[0]]
                shapley[part, name] += len(removed)
                report.append(
                    {
                        "part": part,
                        "filter_order": "".join(order),
                        "step": step,
                        "kept": len(remaining),
                        "removed": len(removed),
                        "redundant": sum(name in failures for failures, _ in members)
                        - len(removed),
                        "unique_fails": sum(
                            failures == {name} for failures, _ in members
                        ),
                        "good_lost": sum(removed),
                    }
                )
    return [
        r | {"shapley": shapley[r["part"], r["filter_order"][r["step"] - 1]]}
        for r in report
    ]


def test_report_matches_brute_force_over_all_filter_orders(spark):
    random = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(random, length) for length in (199, 200, 300, 300, 60_000)),
        "ABC" + "😀" * 97,
        "ABC" + "😀" * 96,
        "a b a b",
        "a A a a a",
        "same " * 300,
        prose(random, 250).upper(),
        prose(random, 250) + "|",
    ]
    rows = [
        (n, random.choice(texts), random.choice(["aa", "bb", "", None]))
        for n in range(90)
    ]
    rows += [
        *rows[:5],
        (None, texts[9], "aa"),
        (None, texts[10], "alone"),
        (-4, texts[9], "bb"),
    ]
    good_ids = set(range(0, 90, 3))
    good_df = create_small_df(
        spark, [(n,) for n in [*good_ids, 3, 3, None, 404]], "doc_id bigint"
    )

    report_df = audit_filters(
        create_corpus_df(spark, rows), AUDITED_RULES, "E", "lang", {"good": good_df}
    )
    assert_same_rows(report_df, brute_force_filter_audit(rows, good_ids))


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "_digest", F.length)
    rows = [
        (1, "ab", None),
        (2, "cd", None),
        (3, "cd", None),
        (4, "ab", None),
        (5, "ef", None),
    ]
    failures_df = compute_filter_failures(create_corpus_df(spark, rows), [], "lang")
    assert values(failures_df, "doc_id failed") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 0),
    ]


def test_salted_duplicate_group_keeps_only_lowest_id(spark):
    rows = [(doc_id, "the same text", "aa") for doc_id in range(7, 500)]
    failures_df = compute_filter_failures(create_corpus_df(spark, rows), [], "lang")
    assert values(failures_df.filter("failed = 0"), "doc_id") == [(7,)]


def test_empty_input_returns_empty_report(spark):
    assert audit_filters(
        create_corpus_df(spark, []), AUDITED_RULES, "E", "lang", {}
    ).isEmpty()


def test_rejects_duplicate_filter_names(spark):
    with pytest.raises(ValueError, match="different names"):
        audit_filters(create_corpus_df(spark, []), AUDITED_RULES, "A", "lang", {})
