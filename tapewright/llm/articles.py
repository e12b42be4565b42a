"""Classify template slots as article content or boilerplate such as ads, links and comments."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

from tapewright.llm.html_blocks import Block, Element, ElementEnd
from tapewright.llm.templates import MIN_SUPPORT, Template

# Tags that contain paragraphs, followed by the tags and class keywords that indicate
# boilerplate.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
_LABEL_WORD = re.compile(r"[a-z0-9]+")

# Minimum weight of text repeated on every page, relative to text unique to one page.
_MIN_NOVELTY = 0.05
# Fraction of the best container's score that a sibling needs to be included in the article.
_SIBLING_SHARE = 0.35
# If more than this fraction of an article is static text, the pages are treated as duplicates.
_COPIED_SHARE = 0.8
_SHORT_CHARS = 300


class _ElementContext(NamedTuple):
    """An element's context in the DOM tree.

    `container` is the enclosing container, which occurs once per page. `record` is the enclosing
    repeated element, such as a comment, if any. `furniture` is the boilerplate depth: the number
    of boilerplate elements among the element and its ancestors.
    """

    container: Element
    record: Element | None
    furniture: int


class SiteProfile:
    """Content statistics for a template's slots, aggregated over all of its pages."""

    def __init__(self, pages: Sequence[list], template: Template):
        self._roles, self._repeating, self._slots = template
        self._places: dict[Element, _ElementContext] = {}
        self._occurrences: Counter[int] = Counter()
        blocks_by_slot: dict[tuple | None, list[Block]] = defaultdict(list)
        for event in chain.from_iterable(pages):
            if isinstance(event, Element):
                self._places[event] = self._place(event)
                self._occurrences[self._roles[event]] += 1
            elif isinstance(event, Block):
                blocks_by_slot[self._slots.get(event)].append(event)

        self._posts = self._find_posts(chain.from_iterable(blocks_by_slot.values()))
        self._merits = Counter()
        self._chars = Counter()
        self._fixed_chars = Counter()
        self._slot_chars = {
            slot: _total_text_length(blocks) for slot, blocks in blocks_by_slot.items()
        }
        self._stock_slots, self._link_slots = set(), set()
        for slot, blocks in blocks_by_slot.items():
            self._measure(slot, blocks)

    def article(self, page: list) -> list[str]:
        """Extract the headline and the text of the container with the most unique prose site-wide."""
        elements = [event for event in page if isinstance(event, Element)]
        containers = [
            element
            for element in elements
            if self._places[element].container is element
        ]
        body = max(containers, key=self._merit)
        min_score = _SIBLING_SHARE * self._merit(body)
        sections = {
            element
            for element in containers
            if element.parent is body.parent and self._merit(element) >= min_score
        }
        article_element = next(
            (node for node in _iter_self_and_ancestors(body) if node.tag == "article"),
            None,
        )
        preceding, candidates = _split_blocks_by_scope(
            page, {article_element, *sections}
        )
        candidates = [
            block
            for block in candidates
            if _is_title(block) or not self._is_marked(block, body)
        ]
        if _is_boilerplate(body) and _total_text_length(candidates) < _SHORT_CHARS:
            return []

        role = self._roles[body]
        if self._fixed_chars[role] <= _COPIED_SHARE * self._chars[role]:
            candidates = [
                block for block in candidates if self._is_content(block, sections)
            ]
        article_blocks = self._without_comments(candidates, sections)
        if not any(map(_is_title, article_blocks)):
            article_blocks = [
                block for block in preceding if self._is_headline(block, body)
            ][-1:] + article_blocks
        return [block.text for block in article_blocks]

    def _place(self, element: Element) -> _ElementContext:
        container, record, boilerplate_depth = self._places.get(
            element.parent, (element, None, 0)
        )
        if self._roles[element] in self._repeating:
            record = record or (
                element if element.tag in ("article", "div", "li") else None
            )
        elif element.tag in _CONTAINER_TAGS and not record:
            container = element
        return _ElementContext(
            container, record, boilerplate_depth + _is_boilerplate(element)
        )

    def _find_posts(self, blocks: Iterable[Block]) -> set[Block]:
        """Return the blocks of records with multiple fields (e.g. name, message) but no heading."""
        blocks_by_role = defaultdict(list)
        for block in blocks:
            if record := self._places[block.element].record:
                blocks_by_role[self._roles[record]].append(block)
        return {
            block
            for group in blocks_by_role.values()
            if len({self._roles[block.element] for block in group}) > 1
            if not any(
                block.element.tag in ("h2", "h3") and not block.link_chars
                for block in group
            )
            for block in group
        }

    def _measure(self, slot: tuple | None, blocks: list[Block]) -> None:
        """Add a slot's text to container scores and classify the slot; None means static text."""
        text_counts = Counter(block.text for block in blocks)
        for block in blocks:
            container, record, boilerplate_depth = self._places[block.element]
            role = self._roles[container]
            chars = len(block.text) - block.link_chars
            novelty = max(1 / text_counts[block.text] if slot else 0, _MIN_NOVELTY)
            weight = 0.1 if block in self._posts else 0.5 if record else 1
            self._merits[role] += chars * novelty * weight * 0.1**boilerplate_depth
            self._chars[role] += chars
            self._fixed_chars[role] += 0 if slot else chars
        if len(blocks) >= 2 * len(text_counts):
            self._stock_slots.add(slot)
        if 3 * sum(block.link_chars for block in blocks) > 2 * self._slot_chars[slot]:
            self._link_slots.add(slot)

    def _merit(self, container: Element) -> float:
        role = self._roles[container]
        in_content_tag = any(
            node.tag in ("article", "main")
            for node in _iter_self_and_ancestors(container, 3)
        )
        return (
            self._merits[role]
            / (self._occurrences[role] + 1)
            * (4 if in_content_tag else 1)
        )

    def _is_marked(self, block: Block, body: Element) -> bool:
        return self._places[block.element].furniture > self._places[body].furniture

    def _is_content(self, block: Block, sections: set[Element]) -> bool:
        """Reject static text, and reject link lists and repeated text outside plain paragraphs."""
        element = block.element
        slot = self._slots.get(block)
        is_plain = not element.label and self._places[element].container in sections
        if (
            not slot
            or element in sections
            or _is_title(block)
            or is_plain
            and element.parent in sections
        ):
            return bool(slot)
        if slot in self._link_slots:
            return False
        is_dominant = any(
            2 * self._slot_chars[slot] > self._chars[self._roles[section]]
            for section in sections
        )
        return is_plain or is_dominant or slot not in self._stock_slots

    def _is_headline(self, block: Block, body: Element) -> bool:
        """Check for a headline. One in the header counts only if other pages show that it varies."""
        has_min_support = self._occurrences[self._roles[body]] >= MIN_SUPPORT
        is_page_specific = block in self._slots and (
            has_min_support or not self._is_marked(block, body)
        )
        return _is_title(block) and is_page_specific

    def _without_comments(
        self, blocks: list[Block], sections: set[Element]
    ) -> list[Block]:
        """Drop comment threads that follow the last prose block."""
        containers = [self._places[block.element].container for block in blocks]
        prose_indices = [
            i
            for i, block in enumerate(blocks)
            if containers[i] in sections and block not in self._posts
            if block.element.tag in ("p", "div") or block.element in sections
        ]
        trailing = range(
            prose_indices[-1] + 1 if prose_indices else len(blocks), len(blocks)
        )
        comment_containers = {
            containers[i] for i in trailing if blocks[i] in self._posts
        }
        return blocks[: trailing.start] + [
            blocks[i] for i in trailing if containers[i] not in comment_containers
        ]


def _split_blocks_by_scope(
    page: list, scopes: set[Element | None]
) -> tuple[list[Block], list[Block]]:
    """Return the blocks before the first element in `scopes`, and the blocks inside any of them."""
    before = []
    inside = []
    depth = 0
    seen_scope = False
    for event in page:
        if isinstance(event, Block):
            if depth or not seen_scope:
                (inside if depth else before).append(event)
        elif isinstance(event, ElementEnd):
            depth -= event.element in scopes
        elif event in scopes:
            depth, seen_scope = depth + 1, True
    return before, inside


def _is_boilerplate(element: Element) -> bool:
    words = _LABEL_WORD.findall(element.label) if element.tag != "body" else ()
    return element.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words)


def _is_title(block: Block) -> bool:
    return block.element.tag == "h1"


def _iter_self_and_ancestors(
    element: Element | None, levels: int = 8
) -> Iterator[Element]:
    while element and levels:
        yield element
        element, levels = element.parent, levels - 1


def _total_text_length(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)
