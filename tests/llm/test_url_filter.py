from random import Random

import pytest
from pyspark.sql.functions import col

from marketspark.llm.bloom import build_cascade
from marketspark.llm.url_filter import (
    KEYS_PER_CASCADE,
    find_domains_by_keyword,
    classify_urls,
)
from marketspark.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import values


def pages(spark, urls):
    df = create_small_df(spark, list(enumerate(urls)), "page_id bigint, url string")
    return with_conflicting_columns(df)


def run_url_filter(spark, urls, rules=(), domains=(), **options):
    rules = create_small_df(spark, rules, "host string, path string, verdict string")
    domains = create_small_df(spark, [(domain,) for domain in domains], "domain string")
    return classify_urls(pages(spark, urls), rules, domains, **options)


def test_bloom_cascade_is_compact_and_exact_on_its_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    is_listed = col("id") % 20 == 0
    cascade = build_cascade(
        universe_df.filter(is_listed).select("key"), universe_df.select("key")
    )
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 3_000
    assert universe_df.filter(cascade.holds(col("key")) != is_listed).isEmpty()


@pytest.mark.parametrize("keys_per_cascade", [KEYS_PER_CASCADE, 40])
def test_verdicts_match_brute_force_rule_evaluation(spark, keys_per_cascade, capsys):
    rng = Random(1)

    def generate_host(min_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 4))
        )

    def generate_path() -> str:
        return "".join(rng.choices(["/", "/x", "/xy", "/z/"], k=rng.randint(0, 2)))

    rules = [
        (generate_host(2), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    domains = [generate_host(3) for _ in range(30)]
    url_parts = [(generate_host(1), generate_path()) for _ in range(800)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        is_blocked = any(f".{host}".endswith(f".{domain}") for domain in domains)
        *_, verdict, rule = max(
            matching_rules, default=("block" if is_blocked else "allow", None)
        )
        expected.append((page_id, rule, verdict))

    urls = [f"https://{host}{path}?q=/x" for host, path in url_parts]
    result_df = run_url_filter(
        spark, urls, rules, domains, keys_per_cascade=keys_per_cascade
    )
    assert values(result_df, "page_id rule verdict") == expected
    result_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_handles_edge_case_urls_and_rules_without_joins_or_shuffles(spark, capsys):
    long_host = "a." * 20_000 + "com"
    cases = {
        None: ("", "", None, "allow"),
        "x.com/en": ("", "", None, "allow"),
        "HTTP://WWW.ÉX.Com/En/#a?b": ("www.Éx.com", "/En/", "com/", "block"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.com:80/": ("x.com:80", "/", None, "allow"),
        "a://xcom/?next=http://x.com/": ("xcom", "/", None, "allow"),
        "http://x.org#/": ("x.org", "", "org", "block"),
        f"http://{long_host}/": (long_host, "/", "com/", "block"),
    }
    rules = [("COM", "/", "block"), ("com", "/", "allow"), ("org", None, "block")]
    rules += [(None, "", "block"), ("", "", "block"), ("xcom", "/", None)]
    result_df = run_url_filter(spark, cases, rules * 2, [None, ""])
    assert [row[1:5] for row in values(result_df)] == list(cases.values())
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Join", "Exchange", "Python"))


def test_handles_empty_tables(spark):
    assert values(run_url_filter(spark, ["http://x.com/"]), "rule verdict") == [
        (None, "allow")
    ]
    assert run_url_filter(spark, [], [("com", "/", "block")]).isEmpty()


def test_blocklist_keywords_match_whole_words_in_domain(spark):
    urls = [
        "x://m.free-bets.test/",
        "x://free-bets.test",
        "x://alphabets.test/bets.x",
        None,
    ]
    assert values(find_domains_by_keyword(pages(spark, urls), ["bets"])) == [
        ("free-bets.test",)
    ]
