import re
import string
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from marketspark.llm.batches import select_id_and_text
from marketspark.llm.jaccard_join import (
    TEXT_OVERHEAD_WEIGHT,
    jaccard_join,
    deduplicate_by_component,
    spanning_links,
)
from marketspark.llm.prefix_filter import choose_min_matches
from marketspark.llm.shingle_sets import build_shingle_sets
from marketspark.session import checkpoint_to_shared_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose, words
from tests.support import assert_same_rows, values

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_join(
    rows: list[tuple], threshold: Fraction, width: int
) -> list[dict]:
    def extract_shingles(text: str | None) -> set:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        return {
            tuple(tokens[pos : pos + width])
            for pos in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    def meets_threshold(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    shingle_sets = [extract_shingles(text) for _, text in rows]
    neighbors = [
        {j for j, other in enumerate(shingle_sets) if meets_threshold(shingles, other)}
        for shingles in shingle_sets
    ]
    expected = []
    for index, (doc_id, _) in enumerate(rows):
        component = {index}
        while (
            frontier := set().union(*(neighbors[member] for member in component))
            - component
        ):
            component |= frontier
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        expected.append(
            {
                "doc_id": doc_id,
                "n_shingles": len(shingle_sets[index]),
                "component_id": min(ids, default=None),
                "n_links": len(neighbors[index] - {index}),
            }
        )
    return expected


def generate_near_duplicates() -> list[tuple]:
    """Generate edit chains around the threshold, a skewed cluster, a shared passage and edge cases."""
    random, texts = Random(1), []
    passage = words(random, 30)
    for size in (3, 6, 9, 20, 40, 80, 160):
        tokens = words(random, size)
        for _ in range(14):
            pos = random.randrange(len(tokens) + 1)
            tokens[pos : pos + random.randint(0, 2)] = words(
                random, random.randint(0, 3)
            )
            texts += [" ".join(tokens), " ".join(tokens + passage)][
                : random.randint(1, 2)
            ]
    hot_tokens = words(random, 70)
    texts += [
        " ".join([*hot_tokens[:pos], "changed", *hot_tokens[pos + 1 :]])
        for pos in range(70)
    ]
    texts += [" ".join(hot_tokens)] * 40 + ["\t ".join(hot_tokens).upper()]
    long_doc = words(random, 20_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[3_000:]),
        " ".join(long_doc[:9_000]),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.shuffle(texts)
    rows = [(7 * index - 100, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        (rows[1][0], "same id"),
        (None, " ".join(hot_tokens)),
        (None, "no id at all"),
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "texts_per_cell"), [(0.75, 5, 9), (0.4, 2, 500)]
)
def test_join_matches_brute_force(spark, threshold, width, texts_per_cell):
    rows = generate_near_duplicates()
    joined_df = jaccard_join(
        create_documents_df(spark, rows),
        threshold,
        width,
        texts_per_cell * TEXT_OVERHEAD_WEIGHT,
    )
    assert_same_rows(
        joined_df.drop("digest"),
        brute_force_jaccard_join(rows, Fraction(str(threshold)), width),
    )


def test_components_are_unchanged_without_link_counts(spark):
    # Two near-duplicate clusters, connected only by a chain of sliding windows over one long text.
    long_doc = words(Random(3), 160)
    clusters = [
        [*long_doc[pos : pos + 100], f"copy{n}"] for pos in (0, 60) for n in range(60)
    ]
    chain = [long_doc[pos : pos + 100] for pos in range(10, 60, 10)]
    rows = [
        *generate_near_duplicates(),
        *enumerate(map(" ".join, clusters + chain), 10_000),
    ]
    joined_df = jaccard_join(
        create_documents_df(spark, rows),
        cell_capacity=9 * TEXT_OVERHEAD_WEIGHT,
        count_links=False,
    )
    expected = brute_force_jaccard_join(rows, Fraction(3, 4), 5)
    for row in expected:
        del row["n_links"]
    assert {row["component_id"] for row in expected[-len(clusters + chain) :]} == {
        10_000
    }
    assert_same_rows(joined_df.drop("digest"), expected)


def test_near_duplicate_cluster_is_linked_with_few_comparisons(spark):
    text = prose(Random(4), 60)
    cluster_size = 1_000
    texts_per_cell = 10
    documents_df = select_id_and_text(
        create_documents_df(
            spark, ((n, f"{text} copy{n}") for n in range(cluster_size))
        )
    )
    shingle_sets_df = checkpoint_to_shared_dir(
        build_shingle_sets(documents_df, Fraction(3, 4), 5, n_blocks=4)
    )
    link_counts = values(
        spanning_links(
            shingle_sets_df, Fraction(3, 4), texts_per_cell * TEXT_OVERHEAD_WEIGHT
        ),
        "node links",
    )
    assert len({node for node, _ in link_counts}) == cluster_size
    assert sum(links for _, links in link_counts) < 4 * texts_per_cell * cluster_size


def test_shingle_order_is_independent_of_shuffle_stage_count(spark):
    documents_df = select_id_and_text(
        create_documents_df(spark, generate_near_duplicates())
    )
    single_stage_df, *multi_stage_dfs = (
        build_shingle_sets(documents_df, Fraction(3, 4), 5, 16, fan_out)
        for fan_out in (16, 4, 2)
    )
    expected = sorted(single_stage_df.collect())
    assert [sorted(df.collect()) for df in multi_stage_dfs] == [expected, expected]


def test_deduplicate_keeps_one_row_per_component_with_all_columns(spark):
    # The first two texts have 3 and 4 shingles, so their similarity is exactly the threshold.
    boundary_texts = ["a b c d e f g", "a b c d e f g h"]
    unrelated_text = prose(Random(2), 50)
    rows = [
        (5, boundary_texts[0]),
        (3, boundary_texts[1]),
        *[(8, unrelated_text)] * 2,
        (9, None),
        (10, None),
        (3, "other"),
    ]
    input_df = create_documents_df(spark, rows)
    deduplicated_df = deduplicate_by_component(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [
        (3, boundary_texts[1]),
        (3, "other"),
        (8, unrelated_text),
        (9, None),
        (10, None),
    ]
    assert values(deduplicated_df, "doc_id text") == expected


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).isEmpty()


def test_prefix_is_extended_only_while_cost_is_low():
    assert choose_min_matches(np.full(100, 50), slack=20) == 16
    assert choose_min_matches(np.array([50] * 24 + [10**6] * 76), slack=20) == 4
    assert choose_min_matches(np.array([2] * 21 + [10**6] * 79), slack=20) == 1
