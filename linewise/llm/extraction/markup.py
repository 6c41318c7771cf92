"""Parse HTML, including malformed markup, into a tree of elements and their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from linewise.llm.extraction.hints import Hint, classify_element, get_classes_and_id

# Container tags may hold an article; paragraph tags only structure the text within one.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table th tr ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _PARAGRAPH_TAGS
_LINE_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# End tag patterns for raw text elements, whose content is neither parsed as markup nor extracted as text.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_ENDS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Numeric character references this long are out of range or zero-padded, and can exceed Python's int parsing limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element. ``number`` is its index in document order, so its descendants directly follow it."""

    tag: str
    names: list[str]
    hint: Hint
    parent: Element | None
    number: int


@dataclass
class Block:
    """Text between two block boundaries, with its link count and the number of characters inside links."""

    text: str
    element: Element
    links: int
    link_chars: int


@dataclass
class Page:
    """A page's elements and text blocks, in document order. The first element represents the body."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", [], Hint.NONE, None, 0)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse an HTML page, dropping the text of inline elements classified as boilerplate."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            builder.add_text(markup[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _RAW_TEXT_ENDS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(markup, position).end()
    builder.add_text(markup[position:])
    builder.end_block()
    return builder.page


def _parse_attributes(source: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(source)}
        if source
        else {}
    )


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self.current = self.page.elements[0]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.in_link = False
        self.links = 0
        self.link_chars = 0
        # Text in an inline boilerplate element is skipped until its end tag or the end of the enclosing block element.
        self.muted_tag, self.muted_depth, self.muted_within = "", 0, self.current

    def add_text(self, source: str) -> None:
        if not self.muted_depth:
            text = html.unescape(
                _LONG_CHAR_REFERENCE.sub(r"&#\1", source) if "&#" in source else source
            )
            self.parts.append(text)
            if self.in_link:
                self.link_chars += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self.current.tag == "p"
                or self.current.tag in _IMPLIED_ENDS.get(tag, "").split()
            ):
                self.close_current()
            parsed = _parse_attributes(attributes)
            self.current = Element(
                tag,
                get_classes_and_id(parsed),
                classify_element(tag, parsed),
                self.current,
                len(self.page.elements),
            )
            self.page.elements.append(self.current)
            self.open_tags[tag] += 1
        elif tag in _LINE_BREAK_TAGS:
            self.end_block()
        elif (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        elif self.muted_depth:
            self.muted_depth += tag == self.muted_tag
        elif (
            classify_element(
                tag,
                parsed := _parse_attributes(attributes),
                in_listing=self.open_tags["pre"] > 0,
            )
            < Hint.NONE
        ):
            self.muted_tag, self.muted_depth, self.muted_within = tag, 1, self.current
        elif tag == "a":
            self.in_link = "href" in parsed
            self.links += self.in_link

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self.end_block()
            target_depth = self.open_tags[tag] - 1
            while self.open_tags[tag] > target_depth >= 0:
                self.close_current()
        elif self.muted_depth:
            self.muted_depth -= tag == self.muted_tag
        elif tag == "a":
            self.in_link = False

    def close_current(self) -> None:
        if self.current is self.muted_within:
            self.muted_depth = 0
        if self.current.tag in CONTAINER_TAGS:
            self.in_link = False
        self.open_tags[self.current.tag] -= 1
        self.current = self.current.parent

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.page.blocks.append(
                Block(text, self.current, self.links, min(self.link_chars, len(text)))
            )
            self.links = 0
        self.parts, self.link_chars = [], 0
