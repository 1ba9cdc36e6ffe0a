import random
from collections import Counter, defaultdict
from itertools import count, permutations

import pytest

from marketspark.operators import comentions, components
from marketspark.operators.comentions import find_comention_groups
from marketspark.operators.components import connected_components
from marketspark.session import create_small_df
from marketspark.sources.feeds import RAW_NEWS
from marketspark.sources.warehouse import DIM_STOCK
from tests.support import create_table_df, values


def compute_comention_groups(spark, articles, symbols, **options):
    articles_df = create_table_df(
        spark, RAW_NEWS, "url symbols", ((str(n), s) for n, s in enumerate(articles))
    )
    stocks_df = create_table_df(
        spark, DIM_STOCK, "stock_id symbol", zip(count(-(2**62), 2**47 + 1), symbols)
    )
    return values(find_comention_groups(articles_df, stocks_df, **options))


def brute_force_groups(articles, symbols):
    pair_counts = Counter(
        pair for article in articles for pair in permutations(article, 2)
    )
    neighbours = {a: {b for b in symbols if pair_counts[a, b] >= 2} for a in symbols}
    for symbol in symbols:
        group = {symbol}
        while frontier := set().union(*map(neighbours.get, group)) - group:
            group |= frontier
        yield symbol, min(group), len(group), len(neighbours[symbol])


@pytest.mark.parametrize("narrow_width", [0, 2, 4, 100])
def test_groups_match_brute_force_for_any_narrow_width(spark, narrow_width):
    rng = random.Random(5)
    symbols = [f"S{n:02}" for n in range(60)]
    articles = [
        rng.sample(symbols[start : start + 10], width)
        for start in range(0, 60, 10)
        for width in (1, 2, 2, 2, 3, 4, 5, 5)
    ]
    articles += [symbols[5:25], symbols[15:35]]
    actual = compute_comention_groups(
        spark, articles, symbols, narrow_width=narrow_width
    )
    assert actual == list(brute_force_groups(articles, symbols))


def test_groups_match_brute_force_for_overlapping_wide_articles(spark, monkeypatch):
    monkeypatch.setattr(comentions, "SQUARE_STOCKS", 32)
    rng = random.Random(8)
    symbols = [f"S{n:04}" for n in range(1_600)]
    articles = [rng.sample(subset, 70) for subset in [symbols[::2], symbols[1::2]] * 20]
    assert compute_comention_groups(spark, articles, symbols) == list(
        brute_force_groups(articles, symbols)
    )


def test_market_wide_articles_are_counted_without_pair_explosion(spark):
    symbols = [f"S{n:05}" for n in range(30_000)]
    *connected, isolated = compute_comention_groups(
        spark, [symbols, symbols[:-1]], symbols
    )
    assert {row[1:] for row in connected} == {("S00000", 29_999, 29_998)}
    assert isolated == ("S29999", "S29999", 1, 0)


def test_connected_components_handles_long_chain_star_and_self_loop(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_SLICE", 50)
    chain = set(range(300))
    star = set(range(1000, 1100))
    edges = [
        *((n, n + 1) for n in range(299)),
        *((n, 1000) for n in star),
        (5000, 5000),
    ]
    nodes_by_label = defaultdict(set)
    for node, label in values(
        connected_components(create_small_df(spark, edges, "a long, b long"))
    ):
        nodes_by_label[label].add(node)
    assert sorted(nodes_by_label.values(), key=min) == [chain, star]
    assert all(label in nodes for label, nodes in nodes_by_label.items())
