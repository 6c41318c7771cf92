"""Classify HTML elements as article content or boilerplate by their tag, role, classes and id."""

from __future__ import annotations

import re
from enum import IntEnum

# Tags and ARIA roles that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
# Keywords in classes and ids that suggest boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot advert advertisement advertising adverts alert announcement aside banner "
    "breadcrumb breadcrumbs comment commentlist comments consent cookie cookiebar cookies copyright discussion disqus "
    "foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification overlay "
    "pager pagination paywall popup promo rail recommended related replies reply respond share sharing side sidebar "
    "sidenav signup social sponsor sponsored subnav subscribe toast toolbar topbar topnav widget".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# A class or id with one of these prefixes, such as "has-sidebar" or "tag-social", does not identify the element type.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Heading ids are ignored because they are anchors derived from the heading text, such as "side-effects".
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Hint(IntEnum):
    """Element classification, ordered from definite boilerplate to explicitly marked article.

    Elements ranked below ``NONE`` are excluded from the surrounding text.
    """

    # Definite boilerplate. Never contains an article.
    FURNITURE = 0
    # A class or id consists only of boilerplate keywords. Not an article itself, but a template may nest one inside.
    NAMED_FURNITURE = 1
    # A form, or a class or id with some boilerplate keywords. Either sometimes wraps a whole page.
    SUSPECT = 2
    NONE = 3
    NAMED_ARTICLE = 4
    ARTICLE = 5


def get_classes_and_id(attributes: dict[str, str]) -> list[str]:
    """Return an element's class names and id."""
    return f"{attributes.get('class', '')} {attributes.get('id', '')}".split()


def classify_element(
    tag: str, attributes: dict[str, str], in_listing: bool = False
) -> Hint:
    """Return the strongest hint for an element.

    Inside a code block (``in_listing``), classes such as "comment" are only syntax highlighting and are ignored.
    """
    role = attributes.get("role")
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or _is_hidden(attributes):
        return Hint.FURNITURE
    if tag == "form":
        return Hint.SUSPECT
    if "main" in (tag, role):
        return Hint.NAMED_ARTICLE
    if in_listing or tag == "th":
        return Hint.NONE
    names = (
        attributes.get("class", "").split()
        if tag in _HEADING_TAGS
        else get_classes_and_id(attributes)
    )
    tokenized_names = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    ]
    word_sets = [
        set(words) for words in tokenized_names if words and words[0] not in _QUALIFIERS
    ]
    if any(words <= _BOILERPLATE_WORDS for words in word_sets):
        return Hint.NAMED_FURNITURE
    if any(words & _BOILERPLATE_WORDS for words in word_sets) and not any(
        words <= _ARTICLE_WORDS for words in word_sets
    ):
        return Hint.SUSPECT
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return Hint.ARTICLE
    return (
        Hint.NAMED_ARTICLE
        if any(words & _ARTICLE_WORDS for words in word_sets)
        else Hint.NONE
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = (
        "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]) is not None
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
