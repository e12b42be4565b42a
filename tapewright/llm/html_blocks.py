"""A lenient HTML parser that emits block elements and text blocks in document order."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Tag categories, based on the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TAGS = frozenset(("script", "style"))
INVISIBLE_TAGS = RAW_TAGS | frozenset(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `label` holds its space-separated class, id and role values."""

    tag: str
    label: str
    parent: "Element | None"
    hidden: bool = False


@dataclass(slots=True, eq=False)
class ElementEnd:
    element: Element


@dataclass(slots=True, eq=False)
class Block:
    """Unescaped text with collapsed whitespace. `link_chars` counts the characters inside links."""

    text: str
    element: Element
    link_chars: int


def parse_page(source: str | None) -> list[Element | ElementEnd | Block]:
    """Parse HTML into well-nested block element start and end events, and visible text blocks.

    Inline tags are stripped, and `<br>` and `<hr>` end a block.
    """
    parser = _PageParser()
    source = source or ""
    position = 0
    unclosed_tags: set[str] = set()
    while match := _MARKUP.search(source, position):
        parser.text(source[position : match.start()])
        position = match.end()
        closing_slash, tag, raw_attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag not in INVISIBLE_TAGS:
            parser.start(tag, raw_attributes)
        elif tag not in unclosed_tags and not raw_attributes.endswith("/"):
            if end_match := re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                source, position
            ):
                position = end_match.end()
            elif tag in RAW_TAGS:
                position = len(source)
            else:
                unclosed_tags.add(tag)
    parser.text(source[position:])
    parser.close_down_to(0)
    return parser.events


class _PageParser:
    def __init__(self) -> None:
        self._open = [Element("html", "", None)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = 0
        self.events: list[Element | ElementEnd | Block] = [self._open[0]]

    def text(self, chunk: str) -> None:
        if chunk and not self._open[-1].hidden:
            if "&" in chunk:
                chunk = html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", chunk))
            self._pieces.append(chunk)
            self._link_chars += len(chunk) if self._link_depth else 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        elif tag == "a":
            self._link_depth = len(self._open)
        is_block = tag in BLOCK_TAGS
        if not is_block and (
            tag in VOID_TAGS
            or "hidden" not in raw_attributes
            and "none" not in raw_attributes
        ):
            return
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if is_block:
            self._end_implied(tag)
            self._end_block()
        if is_block or is_hidden:
            parent = self._open[-1]
            label = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            ).strip()
            self._open.append(Element(tag, label, parent, is_hidden or parent.hidden))
            self._open_tags[tag] += 1
            self.events.append(self._open[-1])

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            self._close_nearest({tag}, set())
        elif tag in BLOCK_TAGS:
            self._end_block()

    def close_down_to(self, depth: int) -> None:
        if not depth or any(
            element.tag in BLOCK_TAGS for element in self._open[depth:]
        ):
            self._end_block()
        while len(self._open) > depth:
            self._open_tags[self._open[-1].tag] -= 1
            self.events.append(ElementEnd(self._open.pop()))
        if depth < self._link_depth:
            self._link_depth = 0

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._close_nearest({"p"}, set())
        tags_to_close, boundary_tags = _IMPLIED_ENDS.get(tag, (set(), set()))
        if any(self._open_tags[name] for name in tags_to_close):
            self._close_nearest(tags_to_close, boundary_tags)

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return self.close_down_to(depth)
            if self._open[depth].tag in boundary_tags:
                return

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.events.append(
                    Block(text, self._open[-1], min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0
