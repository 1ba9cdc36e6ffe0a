import math
from random import Random

import pytest

from marketspark.llm import html_extraction
from marketspark.llm.html_extraction import (
    composite_density,
    extract,
    extract_main_text,
)
from tests.llm.corpus import evaluate_on_texts, prose

_random = Random(1)
FIRST, SECOND, NOISE = (prose(_random, size) for size in (60, 45, 150))
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in prose(_random, 12).split()
)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"Title {FIRST} Short. {SECOND}"
REPLY = '<div><a href="/u">someone</a> <p>Well put, and thanks.</p><a href="#r">Reply</a></div>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}
        </article><section id="comments"><article><p>{NOISE}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>""",
    "classes": f"""<div class="cookie-notice">{NOISE}</div><div class="page has-sidebar">
        <div class="post">{BODY}<div class="ad">Buy now</div></div>
        <div class="sidebar"><p>{NOISE}</p></div></div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div>We use cookies. <a href="/c">Agree</a></div>
        <div><div>{BODY}</div><div>{REPLY * 4}</div></div><div>© Some site, all rights</div>""",
    "site name": f"<div><h1>Site</h1><p>A motto</p><div>{BODY}</div><p>Small print</p></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Small print</table>",
    "form around all": f"<form><ul>{LINKS}</ul><main>{BODY}<form>Sign up</form></main></form>",
    "heading apart": f"""<ul>{LINKS}</ul><div><h1>Title</h1>
        <div><p>{FIRST}<p>Short.<p>{SECOND}</div></div>""",
    "sections": f"""<article><header><h1>Title</h1></header><section><p>{FIRST}</p></section>
        <section><p>Short.</p></section><ul>{LINKS}</ul><section>{SECOND}</section></article>""",
    "split": f"""<ul>{LINKS}</ul><div class="t"><h1>Title</h1><p>{FIRST}</p><p>Short.</p></div>
        <div><a href="/x">Offer</a></div><div class="t"><p>{SECOND}</p></div><div>Imprint</div>""",
    "line breaks": f"<ul>{LINKS}</ul><div>Title<br>{FIRST}<br/>Short.<br>{SECOND}</div>",
    "unclosed": f"<ul>{LINKS}</ul><article><h1>Title</h1><p><b>{FIRST}<br><p>Short.<p>{SECOND}",
    "hidden": f"""<head><title>Other</title><style>p {{}}</style><script>a = "</p><p>x"</script>
        </head><div>{BODY}<!-- <p>old</p> --><p style="display: none">{NOISE}</p></div>""",
    "named wrapper": f"""<div class="layout sidebar-right"><div>{BODY}</div>
        <div class="sidebar"><p>{NOISE}</p></div></div><div>© Some site, all rights</div>""",
    "paragraphs in a wrapper": f"""<ul>{LINKS}</ul>
        <div class="sidebar-right">{BODY.replace("h1", "p")}</div>""",
    "paragraphs in the body": f"<header><h1>Site</h1></header>{BODY}<footer>Imprint</footer>",
    "compound names": f"""<div class="cookie-message"><p>{NOISE}</p></div><div>
        <div class="header"><h1>Title</h1></div><p>{FIRST}</p><p>Short.</p>
        <div class="inline-ad"><p>Buy</p></div><p>{SECOND}</p>
        <div class="user-comments"><p>{NOISE}</p></div></div>""",
    "named story": f"""<ul>{LINKS}</ul><article class="post comments-open">
        {BODY.replace("h1", "h2")}</article>""",
    "form without a main part": f"<form><ul>{LINKS}</ul><div>{BODY}</div><input></form>",
    "named sections": f"""<article><h2 id="social-impact">Title</h2><p>{FIRST}</p>
        <section id="related-work"><h2 id="notice">Short.</h2><p>{SECOND}</p></section>
        <div class="share-this">Tell a friend</div></article>""",
    "lesser title": f"""<article><header><h2>Title</h2></header><p>{FIRST}</p>
        <p><span class="share-price">Short.</span></p><p>{SECOND}</p></article>""",
    "unmarked comments": f"<article>{BODY}<div>{REPLY * 3}</div></article>",
    "announced comments": f"<article>{BODY}<h3>2 Comments</h3><p>First!</p><p>No.</p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


def test_handles_inline_markup_entities_and_whitespace():
    page = """<div><p title="a > b"> Fish &amp;amp;\n<i>ch</i>ips&nbsp;&#8364;3 &lt;b&gt; 1 < 2</p>
        <p><a href="/x">A paragraph that is one link</a></p><ul><li>one<li>two</ul></div>"""
    assert (
        extract(page)
        == "Fish &amp; chips €3 <b> 1 < 2 A paragraph that is one link one two"
    )


def test_composite_density_matches_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 20, 4, 2, 0.25) == pytest.approx(
        25 * math.log(5 * 2, base)
    )
    assert composite_density(50, 50, 5, 5, 0.25) == 0


@pytest.mark.parametrize(
    "junk",
    [
        "<div>" * 20_000,
        "</b>" * 20_000,
        "<b><p>" * 10_000,
        "<![x]>",
        '<a b="c" ' * 20_000 + ">",
    ],
    ids=["deep", "stray ends", "misnested", "declaration", "attributes"],
)
def test_handles_malformed_markup(junk):
    assert extract(f"{junk}<p>{FIRST}</p><!-- never closed") == FIRST


def test_handles_edge_case_pages(spark):
    long_text = " ".join([FIRST] * 5_000)
    pages = [
        None,
        "",
        f"<ul>{LINKS}</ul>",
        "bare",
        f"&#{'9' * 5_000};",
        f"<p>{FIRST}" * 5_000,
    ]
    assert evaluate_on_texts(spark, extract_main_text("text"), pages) == [
        "",
        "",
        "",
        "bare",
        "\ufffd",
        long_text,
    ]
    assert evaluate_on_texts(spark, extract_main_text("text"), []) == []


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract(
            '<div class="ad">Buy now</div><article></article><footer>Imprint</footer>'
        )
        == ""
    )
    assert extract(f"<aside><div><h2>About us</h2><p>{NOISE}</p></div></aside>") == ""


def counts_of(node: tuple) -> tuple[int, int, int, int]:
    """Count the characters, link characters, tags and link tags within a (tag, content) tree."""
    tag, content = node
    if isinstance(content, str):
        return len(content), len(content) * (tag == "a"), 0, 0
    chars, link_chars, tags, link_tags = map(sum, zip(*map(counts_of, content)))
    return (
        chars,
        link_chars,
        tags + len(content),
        link_tags + sum(child[0] == "a" for child in content),
    )


def collect_subtrees(node: tuple) -> list[tuple]:
    return [
        node,
        *(
            subtree
            for child in node[1]
            if type(child) is tuple
            for subtree in collect_subtrees(child)
        ),
    ]


def markup_of(node: tuple) -> str:
    tag, content = node
    inner_html = (
        content if isinstance(content, str) else "".join(map(markup_of, content))
    )
    return f"<{tag}{' href=/' * (tag == 'a')}>{inner_html}</{tag}>"


@pytest.mark.parametrize("seed", range(10))
def test_selects_container_with_highest_density_sum_without_hints(seed, monkeypatch):
    random = Random(seed)

    def make_container(*sizes: int) -> tuple:
        return "div", [("p", prose(random, size)) for size in sizes]

    menu = "div", [("a", word) for word in prose(random, 8).split()]
    containers = [
        menu,
        make_container(6),
        make_container(4, 5),
        make_container(*random.choices(range(30, 90), k=4)),
    ]
    columns = [("div", [container]) for container in random.sample(containers, 4)]
    chars, link_chars, _, _ = counts_of(("body", columns))

    def density_sum(node: tuple) -> float:
        return sum(
            composite_density(*counts_of(child), link_chars / chars)
            for child in node[1]
        )

    densest = max(
        (
            subtree
            for subtree in collect_subtrees(("body", columns))
            if subtree[0] == "div"
        ),
        key=density_sum,
    )
    page = markup_of(("body", columns))
    expected = " ".join(text for _, text in densest[1])
    assert extract(page) == expected
    monkeypatch.setattr(html_extraction, "composite_density", lambda *counts: 0.0)
    assert extract(page) != expected
