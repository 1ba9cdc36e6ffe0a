"""A lenient, single-pass, non-recursive HTML parser that extracts elements and text."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Block-level tags start a new text block. Paragraph tags are the subset that contains prose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr li main menu nav ol section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Void elements have no content. Raw text content is neither parsed as markup nor shown as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noscript noframes".split()
}
# The open blocks that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*) ((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+) >?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. `block` is its nearest block-level ancestor, or itself if it is block-level."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(default=None, repr=False)
    block: "Element | None" = field(default=None, repr=False)


class Page:
    """A parsed HTML page.

    `elements` is in document order, starting with the body. `runs` holds (containing element,
    decoded text) pairs. Block boundaries and line breaks each add a single-space run.
    """

    def __init__(self, markup: str) -> None:
        self.body = self._current = Element("body", {})
        self.body.block = self.body
        self.elements = [self.body]
        self.runs: list[tuple[Element, str]] = []
        self._open = Counter()

        position = 0
        while match := _MARKUP.search(markup, position):
            self._text(markup[position : match.start()])
            is_end_tag, tag, attributes = match.groups("")
            tag, position = tag.lower(), match.end()
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).start()
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._text(markup[position:])

    def _text(self, text: str) -> None:
        if text:
            self.runs.append(
                (self._current, html.unescape(_OVERLONG_REFERENCE.sub("�", text)))
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                block_tag := self._current.block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block_tag)
        elif tag == "a" == self._current.tag:
            self._end(tag)
        if tag in BLOCK_TAGS or tag == "br":
            self._text(" ")

        pairs = _ATTRIBUTE.findall(attributes.lower())
        element = Element(
            tag, {name: value.strip("\"'") for name, value in pairs}, self._current
        )
        element.block = element if tag in BLOCK_TAGS else self._current.block
        self.elements.append(element)
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._current = element
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
        if tag in BLOCK_TAGS or tag == "br":
            self._text(" ")
