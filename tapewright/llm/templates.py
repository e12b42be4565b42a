"""Infer a site's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token is a start tag, end tag or text block, paired with its role: the path of its ancestor
elements. Tokens generated by the same part of a template occur equally often on every page, so they
share an occurrence vector and form an equivalence class. A class is valid if its tags always appear
in the same order and nest properly with the other classes. The valid classes make up the template,
and the gaps between their tags are its slots.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from tapewright.llm.html_blocks import Block, Element, ElementEnd

# Minimum number of pages a text must appear on to count as part of the template.
MIN_SUPPORT = 5

_START, _END = 0, 1
_LAYOUT_TAGS = ("div", "section", "table", "td", "tr")
_DIGITS = re.compile(r"\d+")


class Template(NamedTuple):
    """The structure shared by a set of pages.

    `roles` maps each element to a role ID based on its path. `repeating` holds the roles that occur
    more than once on at least one page. `slots` maps each non-template block to the preceding tag
    of its innermost enclosing class.
    """

    roles: dict[Element, int]
    repeating: set[int]
    slots: dict[Block, tuple]


def infer_template(pages: Sequence[list]) -> Template:
    roles = _roles(pages, set())
    role_vectors = _build_occurrence_vectors(
        [[roles[event] for event in page if event in roles] for page in pages]
    )
    fixed_count_roles = {
        role
        for role, vector in role_vectors.items()
        if len(vector) >= MIN_SUPPORT
        and {count for _, count in vector} == {vector[0][1]} != {1}
    }
    if any(
        role in fixed_count_roles and element.tag in _LAYOUT_TAGS
        for element, role in roles.items()
    ):
        roles = _roles(pages, fixed_count_roles)

    tokens = [[_event_to_token(event, roles) for event in page] for page in pages]
    vectors = _build_occurrence_vectors(tokens)
    classes, template_texts = _equivalence_classes(vectors)
    slots = {}
    for page, page_tokens, gaps in zip(
        pages,
        tokens,
        _enforce_class_nesting(tokens, _enforce_class_order(tokens, classes), vectors),
    ):
        slots.update(
            (page[position], gap)
            for position, gap in gaps
            if page_tokens[position] not in template_texts
        )
    repeating_roles = {
        role
        for (role, kind), vector in vectors.items()
        if kind == _START and any(count > 1 for _, count in vector)
    }
    return Template(roles, repeating_roles, slots)


def _roles(pages: Sequence[list], fixed_count_roles: set[int]) -> dict[Element, int]:
    """Assign each element a role ID based on its path.

    Unlabelled layout elements in `fixed_count_roles` are also distinguished by sibling position.
    """
    path_ids: dict[tuple, int] = {}
    role_ids: dict[tuple, int] = {}
    paths: dict[Element | None, int] = {None: -1}
    roles: dict[Element | None, int] = {None: -1}
    sibling_counts: Counter[tuple] = Counter()
    for element in (
        event for page in pages for event in page if isinstance(event, Element)
    ):
        label = (
            _DIGITS.sub("", element.label.partition(" ")[0])
            if element.tag != "body"
            else ""
        )
        path_id = path_ids.setdefault(
            (paths[element.parent], element.tag, label), len(path_ids)
        )
        if path_id in fixed_count_roles and element.tag in _LAYOUT_TAGS and not label:
            sibling_counts[element.parent, path_id] += 1
        role_key = (
            roles[element.parent],
            path_id,
            sibling_counts.get((element.parent, path_id)),
        )
        paths[element], roles[element] = path_id, role_ids.setdefault(
            role_key, len(role_ids)
        )
    del roles[None]
    return roles


def _event_to_token(
    event: Element | ElementEnd | Block, roles: dict[Element, int]
) -> tuple:
    if isinstance(event, Element):
        return roles[event], _START
    return roles[event.element], _END if isinstance(event, ElementEnd) else event.text


def _build_occurrence_vectors(pages: Sequence[list]) -> dict:
    """Map each token to (page index, count) pairs for the pages that contain it."""
    vectors = defaultdict(list)
    for page_index, tokens in enumerate(pages):
        for token, count in Counter(tokens).items():
            vectors[token].append((page_index, count))
    return vectors


def _equivalence_classes(vectors: dict) -> tuple[list[tuple], set[tuple]]:
    """Return each class's tags in first-occurrence order, and the text tokens of all classes.

    Text whose occurrence vector matches no tag's is duplicated content, not part of the template.
    """
    tags_by_vector = defaultdict(list)
    texts_by_vector = defaultdict(list)
    for token, vector in vectors.items():
        if token[1] in (_START, _END):
            tags_by_vector[tuple(vector)].append(token)
        elif len(vector) >= MIN_SUPPORT:
            texts_by_vector[tuple(vector)].append(token)
    return [*map(tuple, tags_by_vector.values())], {
        text for vector in tags_by_vector for text in texts_by_vector[vector]
    }


def _enforce_class_order(
    pages: Sequence[list], classes: list[tuple]
) -> dict[tuple, tuple]:
    """Split classes with inconsistent tag order and return a mapping from tag to class."""
    class_by_tag = {token: tag_class for tag_class in classes for token in tag_class}
    for page in pages:
        seen_counts: Counter[int] = Counter()
        for token in page:
            if len(tag_class := class_by_tag.get(token, ())) > 2:
                if tag_class[seen_counts[id(tag_class)] % len(tag_class)] != token:
                    _split_class(tag_class, class_by_tag)
                seen_counts[id(tag_class)] += 1
    return class_by_tag


def _split_class(tag_class: tuple, class_by_tag: dict[tuple, tuple]) -> None:
    """Split an invalid class into start/end tag pairs, which are always valid classes."""
    for role in {role for role, _ in tag_class}:
        tag_pair = (role, _START), (role, _END)
        class_by_tag.update(dict.fromkeys(tag_pair, tag_pair))


def _enforce_class_nesting(
    pages: Sequence[list], class_by_tag: dict[tuple, tuple], vectors: dict
) -> list[list]:
    """Split the less frequent of any two overlapping classes, then return each page's gaps."""
    while True:
        gaps, converged = [], True
        for page in pages:
            page_gaps, conflicts = _assign_texts_to_gaps(page, class_by_tag)
            gaps.append(page_gaps)
            if conflicts := [
                tag_class for tag_class in conflicts if len(tag_class) > 2
            ]:
                _split_class(
                    min(conflicts, key=lambda tag_class: len(vectors[tag_class[0]])),
                    class_by_tag,
                )
                converged = False
        if converged:
            return gaps


def _assign_texts_to_gaps(
    page: list, class_by_tag: dict[tuple, tuple]
) -> tuple[list, list[tuple]]:
    """Return (position, gap) pairs for the page's texts, and two conflicting classes, if any."""
    gaps, tag_stack = [], []
    for position, token in enumerate(page):
        tag_class = class_by_tag.get(token)
        if tag_class is None:
            gaps.append((position, tag_stack[-1]))
        elif token == tag_class[0]:
            tag_stack.append(token)
        elif class_by_tag[tag_stack[-1]] is not tag_class:
            return gaps, [tag_class, class_by_tag[tag_stack[-1]]]
        elif token == tag_class[-1]:
            tag_stack.pop()
        else:
            tag_stack[-1] = token
    return gaps, []
