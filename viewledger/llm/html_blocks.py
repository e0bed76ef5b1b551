"""Split an HTML page into blocks of visible text, each with its path of ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose text is never rendered. As in a browser,
# all other elements are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html
    label legend li listing main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul xmp""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    """annotation annotation-xml audio canvas datalist iframe noscript object script select style
    svg template textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, since end tags may be omitted.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Modifier classes such as "has-sidebar", "tag-cookies" or "ads-enabled" describe an element's
# features rather than its role, so they are kept whole. All other names are split into words.
_MODIFIER_NAME = re.compile(
    r"(category|has|no|tag|with|without)[-_].+|.+[-_](disabled|enabled|loaded|ready)"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. ``names`` holds its tag and dot-prefixed tokens from its class, id, etc.

    ``chars`` is the length of its visible text, and ``article_chars`` that of the longest article
    it contains. Both ``article_chars`` and ``holds_title`` consider the element itself as well as
    its descendants.
    """

    tag: str
    names: list[str]
    parent: Element | None = None
    depth: int = 0
    chars: int = 0
    article_chars: int = 0
    holds_title: bool = False

    @property
    def holds_article(self) -> bool:
        return self.article_chars > 0

    def outwards(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A block of text and the innermost ``element`` that contains all of it."""

    text: str
    element: Element
    link_share: float

    @property
    def path(self) -> frozenset[str]:
        return frozenset(
            name for element in self.element.outwards() for name in element.names
        )


class _OpenElement(NamedTuple):
    element: Element
    unseen: bool
    linked: bool
    # Tag of the nearest non-inline element.
    container: str


def extract_blocks(html: str | None) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed.

    Inline markup does not split blocks, and ``<br>`` counts as whitespace. Malformed HTML is
    tolerated.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
    parser.feed((html or "").removeprefix("\ufeff").replace("<![", "<! ["))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_OpenElement(Element("", []), False, False, "")]
        self._open: Counter[str] = Counter()
        self._leaves: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        raw_names = [tag] if "-" in tag else []
        is_hidden = tag in NON_TEXT_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                raw_names += (value or "").split()
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE.search(value or "")
            ):
                is_hidden = True
        if tag in BLOCK_TAGS:
            while self._stack[-1].container in (
                "p",
                "head",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop()
            if not self._stack[-1].unseen:
                self._end_block()
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._push(tag, raw_names, is_hidden)

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._leaves.append((data, self._stack[-1]))
            self._stack[-1].element.chars += len(data.strip())

    def close(self) -> None:
        super().close()
        while len(self._stack) > 1:
            self._pop()
        self._end_block()

    def _push(self, tag: str, raw_names: list[str], is_hidden: bool) -> None:
        parent, names = self._stack[-1], []
        # Skip names on top-level elements: they describe the whole page rather than a section.
        if tag not in ("html", "head", "body"):
            names = [
                tag,
                *(
                    f".{part.lower()}"
                    for name in raw_names
                    for part in _split_name(name)
                ),
            ]
        element = Element(tag, names, parent.element, len(self._stack))
        container = (
            tag if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS else parent.container
        )
        in_link = parent.linked or tag == "a"
        self._stack.append(
            _OpenElement(element, parent.unseen or is_hidden, in_link, container)
        )
        self._open[tag] += 1

    def _pop(self) -> str:
        element, is_hidden, *_ = self._stack.pop()
        self._open[element.tag] -= 1
        if element.chars:
            element.holds_title |= element.tag == "h1"
            if element.tag == "article":
                element.article_chars = element.chars
            parent = element.parent
            parent.chars += element.chars
            parent.holds_title |= element.holds_title
            parent.article_chars = max(parent.article_chars, element.article_chars)
        if element.tag in BLOCK_TAGS and not is_hidden:
            self._end_block()
        return element.tag

    def _end_block(self) -> None:
        text_nodes, self._leaves = self._leaves, []
        if text_nodes and (
            text := " ".join("".join(data for data, _ in text_nodes).split())
        ):
            parents = [
                parent.element for data, parent in text_nodes if not data.isspace()
            ]
            element = _lowest_common_ancestor(parents[0], parents[-1])
            link_chars = sum(
                len(data.strip()) for data, parent in text_nodes if parent.linked
            )
            self.blocks.append(Block(text, element, min(link_chars / len(text), 1)))


def _split_name(name: str) -> list[str]:
    return [name] if _MODIFIER_NAME.fullmatch(name) else _NAME_PART.findall(name)


def _lowest_common_ancestor(left: Element, right: Element) -> Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
    return left
