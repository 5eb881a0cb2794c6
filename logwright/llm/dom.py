"""A lenient HTML parser that builds a lightweight tree of block elements and their text."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how the parser handles them.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd tr td th caption figcaption address".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol section "
    "summary table tbody tfoot thead ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe".split()
)

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

_MAX_DEPTH = 100
_LIST_LENGTH = 8
_MAX_CHILDREN = 64


class Block(NamedTuple):
    """The text between two block boundaries, with its position in the page and its link text character count."""

    position: int
    text: str
    linked: int


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Its `label` (the tag plus the words of its first class) is the key for tree alignment."""

    tag: str
    label: str
    looks_like_furniture: bool = False
    blocks: list[Block] = field(default_factory=list)
    children: list["Element"] = field(default_factory=list)

    def walk(self) -> Iterator["Element"]:
        """Yield this element and its descendants in pre-order."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack += reversed(element.children)

    def holds(self, *tags: str) -> bool:
        """Return whether this element or any descendant has one of the given tags."""
        return any(element.tag in tags for element in self.walk())


class _OpenTag(NamedTuple):
    tag: str
    element: Element | None
    is_block: bool
    depth: int
    block_index: int


class _TreeBuilder(HTMLParser):
    """Keeps a stack of open tags, each with the element that receives its text, or None if the text is ignored."""

    def __init__(self):
        super().__init__()
        self.root = Element("body", "body")
        self._stack = [_OpenTag("body", self.root, True, 0, 0)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._position = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        is_block = tag in PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self.end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                open_block := self._stack[self._stack[-1].block_index].tag
            ) in tags_to_close:
                self._close(open_block)
        parent = self._stack[-1]
        element = self._element_for(tag, dict(attrs), parent, is_block)
        block_index = (
            len(self._stack) if is_block or tag in _IGNORED_TAGS else parent.block_index
        )
        self._stack.append(
            _OpenTag(tag, element, is_block, parent.depth + is_block, block_index)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
        elif tag in PARAGRAPH_TAGS or tag in _CONTAINER_TAGS or tag in _IGNORED_TAGS:
            self._close(tag)
        else:
            self._close_inline(tag)

    def handle_data(self, data: str) -> None:
        if self._stack[-1].element is not None:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._linked += len(data.strip())

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Parse `<![...>` as a bogus comment, following the HTML spec."""
        return self.parse_bogus_comment(position, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary to the innermost element that is not ignored."""
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                parent = next(
                    entry.element
                    for entry in reversed(self._stack)
                    if entry.element is not None
                )
                parent.blocks.append(
                    Block(self._position, text, min(self._linked, len(text)))
                )
                self._position += 1
            self._pieces, self._linked = [], 0

    def _close(self, tag: str) -> None:
        while True:
            if self._stack[-1].is_block:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _close_inline(self, tag: str) -> None:
        """Close an inline element without closing any block elements still open inside it."""
        search_range = range(
            len(self._stack) - 1, max(len(self._stack) - _MAX_DEPTH, 0), -1
        )
        index = next(
            (index for index in search_range if self._stack[index].tag == tag), None
        )
        if index is None:
            return
        if index > self._stack[-1].block_index:
            self._close(tag)
        else:
            self._stack[index] = self._stack[index]._replace(tag="")
            self._open_tags[tag] -= 1

    def _element_for(
        self, tag: str, attrs: dict[str, str | None], parent: _OpenTag, is_block: bool
    ) -> Element | None:
        in_article = self._open_tags["article"] > 0
        if (
            parent.element is None
            or tag in _IGNORED_TAGS
            or (tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article))
        ):
            return None
        label, is_boilerplate = tag, tag == "form"
        if attrs:
            is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
                attrs.get("style") or ""
            )
            if is_hidden or attrs.get("role") in _BOILERPLATE_ROLES:
                return None
            classes = (attrs.get("class") or "").split()
            words = [
                word.lower()
                for word in _NAME_WORDS.findall(
                    " ".join([*classes, attrs.get("id") or ""])
                )
            ]
            is_boilerplate |= not _BOILERPLATE_KEYWORDS.isdisjoint(words) or (
                "header" in words and not in_article
            )
            tag = "main" if attrs.get("role") == "main" else tag
            label = ".".join([tag, *_NAME_WORDS.findall("".join(classes[:1]))])
        if not is_block or parent.depth >= _MAX_DEPTH:
            return None if is_boilerplate else parent.element
        parent.element.children.append(Element(tag, label, is_boilerplate))
        return parent.element.children[-1]


def parse_page(html: str | None) -> Element:
    """Parse a page into a tree of elements with readable text, dropping those whose markup indicates boilerplate.

    Character references are decoded and whitespace is collapsed. Any string is accepted as input. Text nested more
    than 100 blocks deep is attached to the ancestor at that depth.
    """
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html or ""))
    builder.close()
    builder.end_block()
    tree = _prune_boilerplate(
        builder.root, _definitely_contains_article
    ) or _prune_boilerplate(builder.root, _may_contain_article)
    return tree or Element("body", "body")


def _definitely_contains_article(element: Element) -> bool:
    return element.holds("main") or (element.holds("article") and element.holds("h1"))


def _may_contain_article(element: Element) -> bool:
    return element.holds("main", "article", "h1")


def _prune_boilerplate(
    element: Element, is_protected: Callable[[Element], bool]
) -> Element | None:
    """Drop empty elements and unprotected boilerplate.

    `is_protected` is needed because a form or a class like `has-sidebar` can also wrap the article itself.
    """
    if element.looks_like_furniture and not is_protected(element):
        return None
    children = [
        pruned
        for child in element.children
        if (pruned := _prune_boilerplate(child, is_protected))
    ]
    return (
        Element(element.tag, element.label, False, element.blocks, children)
        if children or element.blocks
        else None
    )


def merge_repeated_siblings(element: Element) -> Element:
    """Merge repeated siblings, such as paragraphs and list items, so tree structure does not depend on page length."""
    if len(element.children) > 1:
        label_counts = Counter(child.label for child in element.children)
        keys = [
            (
                child.label
                if child.tag in PARAGRAPH_TAGS
                or label_counts[child.label] >= _LIST_LENGTH
                else index
            )
            for index, child in enumerate(element.children)
        ]
        if len(set(keys)) > _MAX_CHILDREN:
            keys = [child.tag for child in element.children]
        merged: dict[str | int, Element] = {}
        for key, child in zip(keys, element.children, strict=True):
            if (first := merged.setdefault(key, child)) is not child:
                first.blocks += child.blocks
                first.children += child.children
        element.children = list(merged.values())
    for child in element.children:
        merge_repeated_siblings(child)
    return element
