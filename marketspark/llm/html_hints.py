"""Markup heuristics for classifying HTML elements as main content or boilerplate."""

import re
from enum import IntEnum, auto

from marketspark.llm.html_tree import Element

# Tags, roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav object select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe widget""".split()
)
# Boilerplate keywords that also appear in article content, such as "related work" or "share price".
AMBIGUOUS_WORDS = frozenset("header menu notice related share social".split())
# Keywords that only describe position or presentation.
LAYOUT_WORDS = frozenset(
    """area bar block bottom box container inner item left links list page panel posts right section
    site slot top unit wrap wrapper""".split()
)

# Matches a comment section heading, such as "Comments (3)" or "12 responses".
COMMENT_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader|user)s?'? )?(?:comments|replies)[\W\d]*"
    r"|(?:\d+|leave a) (?:comment|reply|responses?)",
    re.IGNORECASE,
)

# Modifier classes such as has-sidebar describe an element's context, not the element itself.
_MODIFIER_PREFIX = re.compile(r"(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class BoilerplateHint(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = auto()
    # An ambiguous name such as related-work. Ids often derive from headings and may contain any word.
    VAGUE = auto()
    # A name such as cookie-notice, or a form or header tag. These sometimes wrap an entire page.
    CLEAR = auto()
    # A dedicated boilerplate tag or role, or hidden content.
    DECLARED = auto()


def get_boilerplate_hint(element: Element) -> BoilerplateHint:
    """Return the boilerplate hint for an element, ignoring its ancestors.

    Classes and ids of inline elements are ignored because they are only used for styling.
    """
    attributes = element.attributes
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    if (
        is_hidden
        or element.tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        return BoilerplateHint.DECLARED
    if element.tag in ("form", "header"):
        return BoilerplateHint.CLEAR
    if not attributes or element.block is not element:
        return BoilerplateHint.NONE
    hints = {
        _get_name_hint(name, AMBIGUOUS_WORDS)
        for name in attributes.get("class", "").split()
    }
    hints.add(_get_name_hint(attributes.get("id", ""), BOILERPLATE_WORDS))
    return max(hints)


def _get_name_hint(name: str, ambiguous_words: frozenset[str]) -> BoilerplateHint:
    words = set(re.findall("[a-z]+", name))
    if not (matched_words := words & BOILERPLATE_WORDS) or _MODIFIER_PREFIX.match(name):
        return BoilerplateHint.NONE
    is_ambiguous = (
        matched_words <= ambiguous_words and words - matched_words - LAYOUT_WORDS
    )
    return BoilerplateHint.VAGUE if is_ambiguous else BoilerplateHint.CLEAR


def is_article(element: Element) -> bool:
    """Return whether the element is marked up as an article."""
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articlebody"
    )


def is_main_content(element: Element) -> bool:
    """Return whether the element is marked up as an article or as the page's main content."""
    return (
        is_article(element)
        or element.tag == "main"
        or element.attributes.get("role") == "main"
    )
