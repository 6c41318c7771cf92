"""Score a page's containers by how likely they are to hold the article, and extract their text."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

from linewise.llm.extraction.hints import Hint
from linewise.llm.extraction.markup import CONTAINER_TAGS, Element, parse_page

BODY_PATH_ID = 0

# A container inherits this fraction of its children's prose weight, so it outscores them only if several have prose.
CHILD_SHARE = 0.6
# Weight multiplier for paragraphs that are siblings of an h1.
HEADING_BONUS = 1.5
HINT_BONUS = {Hint.ARTICLE: 2.0, Hint.NAMED_ARTICLE: 1.3}
# Score multiplier for containers that are, or are in, suspected boilerplate. They need enough prose or an article hint.
BOILERPLATE_SHARE = 0.05
BOILERPLATE_MIN_CHARS = 300
# A list or container with multiple links and at least this link density is treated as a menu.
MENU_LINK_SHARE = 0.75

_MENU_TAGS = CONTAINER_TAGS | {"dl", "ol", "ul"}
_DIGITS = re.compile(r"\d+")


class Outline:
    """The scored containers of one page, identified by paths that are stable across a site."""

    def __init__(self, markup: str | None) -> None:
        page = parse_page(markup or "")
        self._elements = page.elements
        self._blocks = page.blocks
        self._path_ids = [BODY_PATH_ID]
        for element in page.elements[1:]:
            self._path_ids.append(
                zlib.crc32(
                    f">{_path_segment(element)}".encode(),
                    self._path_ids[element.parent.number],
                )
            )
        self._left_out, prose_weights = self._weigh()
        self._scores = self._score(prose_weights)

    def own_choice(self) -> list[Element]:
        """Return the top-scoring container (the first on a tie), or an empty list if no container has prose."""
        return self._best(self._elements)

    def ballot(self) -> tuple[int | None, list[int]]:
        """Return the path id this page votes for, and the path ids of the body and all eligible containers."""
        eligible_ids = {
            path_id for path_id, score in zip(self._path_ids, self._scores) if score > 0
        }
        selected_ids = [self._path_ids[element.number] for element in self.own_choice()]
        return min(selected_ids, default=None), sorted({BODY_PATH_ID, *eligible_ids})

    def candidates(self) -> list[int]:
        """Return the ids of paths that have prose or an article hint. Only winners among these affect ``along``."""
        scored = zip(self._path_ids, self._scores, self._elements)
        return sorted(
            {
                path_id
                for path_id, score, element in scored
                if score or element.hint > Hint.NONE
            }
        )

    def along(self, winners: Sequence[int]) -> list[Element]:
        """Return the containers at the first winning path that applies to this page, or an empty list.

        A path is assumed to belong to another site template if it has neither prose nor an article hint here,
        or if the page's top-scoring container meets at least two of three conditions: its path also won, it
        has a stronger article hint, or it is nested inside the path's containers.
        """
        page_best = self.own_choice()
        for path_id in winners:
            matches = [
                element
                for element, other_id in zip(self._elements, self._path_ids)
                if other_id == path_id
            ]
            # Matches without a class or id may be unrelated. Those with one, and sections, are parts of one article.
            is_multipart = matches and (
                matches[0].tag == "section"
                or (matches[0].names and matches[0].tag != "article")
            )
            selected = (
                [element for element in matches if self._scores[element.number]]
                if is_multipart
                else self._best(matches)
            )
            selected = selected or [
                element for element in matches[:1] if element.hint > Hint.NONE
            ]
            if selected and not any(
                self._outranks(element, selected, winners) for element in page_best
            ):
                return selected
        return []

    def text_of(self, containers: Sequence[Element]) -> str:
        """Join the text blocks inside ``containers`` with newlines, excluding nested boilerplate."""
        selected, included = set(containers), []
        for element in self._elements:
            inherited = (
                element.parent
                and included[element.parent.number]
                and not self._left_out[element.number]
            )
            included.append(inherited or element in selected)
        return "\n".join(
            block.text for block in self._blocks if included[block.element.number]
        )

    def _best(self, elements: Sequence[Element]) -> list[Element]:
        best = max(
            elements, key=lambda element: self._scores[element.number], default=None
        )
        return [best] if best and self._scores[best.number] > 0 else []

    def _outranks(
        self, page_best: Element, consensus: Sequence[Element], winners: Sequence[int]
    ) -> bool:
        has_stronger_hint = page_best.hint > max(consensus[0].hint, Hint.NONE)
        is_winner = self._path_ids[page_best.number] in winners
        is_nested = not set(consensus).isdisjoint(_self_and_ancestors(page_best.parent))
        return has_stronger_hint + is_winner + is_nested >= 2

    def _weigh(self) -> tuple[list[bool], list[float]]:
        """Compute, bottom-up, whether each element is excluded from its parent's text, and its prose weight."""
        elements = self._elements
        excluded = [element.hint < Hint.NONE for element in elements]
        chars, links, link_chars, direct_prose, child_prose = (
            [0] * len(elements) for _ in range(5)
        )
        for block in self._blocks:
            index = block.element.number
            chars[index] += len(block.text)
            links[index] += block.links
            link_chars[index] += block.link_chars
            direct_prose[index] += len(block.text) - block.link_chars

        h1_parents = {element.parent for element in elements if element.tag == "h1"}
        for element in reversed(elements[1:]):
            index = element.number
            parent_index = element.parent.number
            direct_prose[index] *= HEADING_BONUS if element in h1_parents else 1
            is_link_dense = (
                links[index] > 1 and link_chars[index] >= MENU_LINK_SHARE * chars[index]
            )
            if (
                is_link_dense
                and element.tag in _MENU_TAGS
                and element.hint < Hint.ARTICLE
            ):
                excluded[index], direct_prose[index], child_prose[index] = True, 0, 0
            if excluded[index]:
                continue
            is_container = element.tag in CONTAINER_TAGS
            for totals in (
                chars,
                links,
                link_chars,
                *(() if is_container else (direct_prose, child_prose)),
            ):
                totals[parent_index] += totals[index]
            if is_container:
                child_prose[parent_index] += CHILD_SHARE * (
                    direct_prose[index] + child_prose[index]
                )
        return excluded, [
            direct + inherited for direct, inherited in zip(direct_prose, child_prose)
        ]

    def _score(self, prose_weights: Sequence[float]) -> list[float]:
        """Score elements top-down, since a container is penalized by the lowest hint among its ancestors."""
        scores = [prose_weights[0]]
        min_hints = [Hint.NONE]
        for element in self._elements[1:]:
            min_hints.append(
                min_hint := min(element.hint, min_hints[element.parent.number])
            )
            score = prose_weights[element.number] * HINT_BONUS.get(element.hint, 1)
            if (
                element.tag not in CONTAINER_TAGS
                or min_hint == Hint.FURNITURE
                or element.hint == Hint.NAMED_FURNITURE
            ):
                score = 0
            elif min_hint < Hint.NONE:
                score *= BOILERPLATE_SHARE * (
                    element.hint > Hint.NONE or score >= BOILERPLATE_MIN_CHARS
                )
            scores.append(score)
        return scores


def element_path(element: Element | None) -> str:
    """Return the path of tags, classes and ids from the body to ``element``, with numbers replaced by ``#``."""
    return ">".join(
        reversed([_path_segment(ancestor) for ancestor in _self_and_ancestors(element)])
    )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _path_segment(element: Element) -> str:
    return ".".join(
        [
            element.tag,
            *sorted({_DIGITS.sub("#", name.lower()) for name in element.names}),
        ]
    )
