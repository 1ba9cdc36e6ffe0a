import re
from itertools import combinations
from random import Random

import pytest

from marketspark import session
from marketspark.llm import decontamination
from marketspark.llm.decontamination import SeedScheme, decontaminate, find_overlaps
from marketspark.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose, words
from tests.support import values


def create_benchmark_df(spark, texts):
    return create_small_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def brute_force_overlaps(texts: list, items: list) -> list[tuple]:
    """Compare every window of every item with every window of every text."""
    matches = {}
    for item_id, item in enumerate(
        re.findall(r"\w+", (item or "").lower()) for item in items
    ):
        width = min(len(item), 13) or 1
        max_substitutions = width * 3 // 13
        for doc_id, text in enumerate(
            re.findall(r"\w+", (text or "").lower()) for text in texts
        ):
            for start in range(len(text) - width + 1):
                for item_start in range(len(item) - width + 1):
                    pairs = zip(text[start : start + width], item[item_start:])
                    if (
                        substitutions := sum(a != b for a, b in pairs)
                    ) <= max_substitutions:
                        windows = matches.setdefault(
                            (doc_id, item_id, start - item_start), []
                        )
                        windows.append(
                            (
                                start,
                                start + width,
                                item_start,
                                substitutions,
                                width >= 6,
                            )
                        )
    return sorted(
        (
            doc_id,
            item_id,
            group[0][0],
            group[-1][1],
            group[0][2],
            *min(window[3:] for window in group),
        )
        for (doc_id, item_id, _), group in matches.items()
    )


@pytest.mark.parametrize(
    "broadcast_bytes, plain_uses", [(session.MAX_BROADCAST_BYTES, 8), (0, 0)]
)
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_bytes, plain_uses):
    monkeypatch.setattr(decontamination, "MAX_PLAIN_SEED_USES", plain_uses)
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", broadcast_bytes)
    random = Random(1)
    items = [words(random, size) for size in (1, 3, 5, 6, 9, 12, 13, 20, 30)]
    texts = []
    for item in items * 12:
        passage = list(item[random.choice([0, 0, 1, 5]) :])
        for _ in range(random.randint(0, len(passage) // 2)):
            passage[random.randrange(len(passage))] = "swapped"
        prefix, suffix = (words(random, random.choice([0, 1, 9])) for _ in range(2))
        texts.append(
            random.choice([" ", ",\n"]).join(prefix + passage + suffix).title()
        )
    texts = texts + EDGE_CASE_TEXTS
    items = [*map(" ".join, items), None, ""]

    expected = brute_force_overlaps(texts, items)
    assert {overlap[-2] for overlap in expected} == {0, 1, 2, 3}
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark, items)
    )
    assert values(overlaps_df) == expected


def test_removes_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    random = Random(2)
    item = prose(random, 20)
    clean_text = prose(random, 40)
    head = " ".join(item.split()[:9])
    tail = " ".join(item.split()[11:])
    contaminated_rows = [
        (1, f"{prose(random, 200_000)} {item}"),
        (2, item),
        (2, item),
        (None, item),
    ]
    clean_rows = [(None, clean_text), (2, clean_text), (3, None), (4, head), (5, tail)]
    input_df = create_documents_df(spark, contaminated_rows + clean_rows)
    clean_df = decontaminate(
        input_df, create_benchmark_df(spark, [item, item, clean_text.split()[0]])
    )
    assert clean_df.columns == input_df.columns
    assert values(clean_df, "doc_id text") == clean_rows


def test_empty_inputs_have_no_overlaps(spark):
    text = prose(Random(3), 20)
    assert (
        decontaminate(
            create_documents_df(spark, [(1, text)]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert find_overlaps(
        create_documents_df(spark, []), create_benchmark_df(spark, [text])
    ).isEmpty()


def test_rejects_lossy_seed_masks():
    with pytest.raises(ValueError, match="no mask survives"):
        SeedScheme(substitutions=4)


@pytest.mark.parametrize("width", range(1, 13))
def test_short_item_masks_are_lossless(width):
    placements = [
        {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SeedScheme().masks_for(width)
        for shift in range(width - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(width), width * 3 // 13):
        assert any(
            placement.isdisjoint(substituted_positions) for placement in placements
        )


def test_common_phrase_does_not_explode_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    seed_hits = decontamination.seed_hits

    def seed_hits_spy(*args):
        pair_counts.append(
            seed_hits(*args).select("doc_id", "item_id").distinct().count()
        )
        return seed_hits(*args)

    def make_question(number: int) -> str:
        subject = " ".join(f"{letter}{number}" for letter in "abcdefgh")
        return f"which of the following best describes the {subject}"

    monkeypatch.setattr(decontamination, "seed_hits", seed_hits_spy)
    texts = map(make_question, range(299, 600))
    items = map(make_question, range(300))
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark, items)
    )
    assert values(overlaps_df, "doc_id item_id") == [(0, 299)] and pair_counts == [1]
