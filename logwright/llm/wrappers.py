"""Extract the main text of web pages by wrapper induction.

Pages from the same host are aligned by simple tree matching (Yang, 1991) and merged into a wrapper by partial alignment
(Zhai and Liu, 2005). Text that recurs in a wrapper slot is treated as boilerplate. The article is the remaining text in
the region where that text is concentrated.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, xxhash64

from logwright.llm.batches import (
    Columns,
    chunks_of,
    map_arrow_partitions,
    get_shuffle_partitions,
)
from logwright.llm.dom import (
    PARAGRAPH_TAGS,
    Block,
    Element,
    merge_repeated_siblings,
    parse_page,
)
from logwright.llm.urls import url_host
from logwright.operators.lookup import Lookup
from logwright.sources.scratch import materialize

PAGES_PER_WRAPPER = 64

_CONSTANT_SHARE = 0.8
_WITNESSES, _WITNESSES_IN_ARTICLE = 2, 4
_NOVEL_SHARE = 0.3
_REGION_SHARE = 0.6
_MENU_LINK_SHARE = 0.8


@dataclass(eq=False, slots=True)
class Slot:
    """A wrapper node, with the number of distinct pages aligned to it and the frequency of each text seen there."""

    label: str
    pages: int = 0
    texts: Counter = field(default_factory=Counter)
    children: list["Slot"] = field(default_factory=list)

    def is_constant(self, text: str, min_support: int) -> bool:
        """Return whether `text` appears in this slot on nearly all pages, and on at least `min_support` of them."""
        return self.texts[text] >= max(min_support, _CONSTANT_SHARE * self.pages)


Alignment = dict[Element, Slot]


def match_trees(element: Element, slot: Slot) -> list[tuple[Element, Slot]]:
    """Find a maximum matching of same-label nodes that preserves parents and sibling order (simple tree matching)."""
    if element.label != slot.label:
        return []
    child_matches = [
        [match_trees(child, child_slot) for child_slot in slot.children]
        for child in element.children
    ]
    scores = [[0] * (len(slot.children) + 1)]
    for row_matches in child_matches:
        prev_row, row = scores[-1], [0]
        for column, pairs in enumerate(row_matches):
            row.append(
                max(row[column], prev_row[column + 1], prev_row[column] + len(pairs))
            )
        scores.append(row)

    pairs = [(element, slot)]
    row = len(element.children)
    column = len(slot.children)
    while scores[row][column]:
        if scores[row][column] == scores[row][column - 1]:
            column -= 1
        elif scores[row][column] == scores[row - 1][column]:
            row -= 1
        else:
            row, column = row - 1, column - 1
            pairs += child_matches[row][column]
    return pairs


class Wrapper:
    """A site template learned from the pages added so far."""

    def __init__(self):
        self._root = Slot("body")
        self._seen_texts: set[str] = set()
        self._seen_word_pairs: set[int] = set()

    def add(self, page: Element) -> Alignment:
        """Align a page, create slots for its unmatched elements, and count its texts unless it is a near-duplicate."""
        alignment = dict(match_trees(page, self._root))
        is_new = self._is_new(page)
        for element in page.walk():
            slot, position = alignment[element], 0
            for child in element.children:
                if child in alignment:
                    position = slot.children.index(alignment[child], position)
                else:
                    alignment[child] = Slot(child.label)
                    slot.children.insert(position, alignment[child])
                position += 1
            if is_new:
                slot.pages += 1
                slot.texts.update({block.text for block in element.blocks})
        return alignment

    def _is_new(self, page: Element) -> bool:
        """Return whether the article has substantially new text. Near-duplicates would make it look like boilerplate."""
        article = next(
            (element for element in page.walk() if element.tag == "article"), page
        )
        unseen_texts = {
            block.text for element in article.walk() for block in element.blocks
        } - self._seen_texts
        bigrams = {
            hash(pair)
            for text in unseen_texts
            for pair in itertools.pairwise(["", *text.split()])
        }
        is_new = len(bigrams - self._seen_word_pairs) > _NOVEL_SHARE * len(bigrams)
        self._seen_texts |= unseen_texts
        self._seen_word_pairs |= bigrams
        return is_new


@dataclass(frozen=True)
class _Content:
    """The non-boilerplate text of a subtree. `prose` counts characters outside links and `linked` those inside."""

    element: Element
    blocks: list[Block]
    children: list["_Content"]
    prose: int
    linked: int

    @classmethod
    def of(
        cls, element: Element, alignment: Alignment, min_support: int = _WITNESSES
    ) -> "_Content":
        min_support = _WITNESSES_IN_ARTICLE if element.tag == "article" else min_support
        blocks = [
            block
            for block in element.blocks
            if not alignment[element].is_constant(block.text, min_support)
        ]
        children = [cls.of(child, alignment, min_support) for child in element.children]
        children = [
            child
            for child in children
            if child.prose + child.linked and not child.is_menu
        ]
        prose_chars = sum(len(block.text) - block.linked for block in blocks) + sum(
            child.prose for child in children
        )
        return cls(
            element,
            blocks,
            children,
            prose_chars,
            sum(part.linked for part in [*blocks, *children]),
        )

    @property
    def is_menu(self) -> bool:
        mostly_links = self.linked >= _MENU_LINK_SHARE * (self.linked + self.prose)
        return (
            mostly_links
            and self.element.tag not in PARAGRAPH_TAGS
            and not self.element.holds("article", "main", "h1")
        )

    def walk(self) -> Iterator["_Content"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def richest(self, tag: str) -> "_Content | None":
        return max(
            (node for node in self.walk() if node.element.tag == tag),
            key=lambda node: node.prose,
            default=None,
        )

    def article(self) -> "_Content":
        """Return the `<article>` with the most prose, else the innermost container with most of the prose and any title."""
        if article_node := self.richest("article"):
            return article_node
        region = self.richest("main") or self
        while region.children and not region.blocks:
            candidate = max(region.children, key=lambda child: child.prose)
            siblings = [
                child.element for child in region.children if child is not candidate
            ]
            continues_text = any(
                sibling.tag in PARAGRAPH_TAGS
                or sibling.label == candidate.element.label != "div"
                for sibling in siblings
            )
            loses_title = region.richest("h1") and not candidate.richest("h1")
            if (
                continues_text
                or loses_title
                or candidate.prose < _REGION_SHARE * region.prose
            ):
                break
            region = candidate
        return region


def extract_site_texts(pages: Sequence[str | None]) -> list[str]:
    """Induce one wrapper from pages of the same site and use it to extract the main text of each page."""
    wrapper = Wrapper()
    trees = [merge_repeated_siblings(parse_page(html)) for html in pages]
    alignments = [wrapper.add(tree) for tree in trees]
    articles = (
        _Content.of(tree, alignment).article()
        for tree, alignment in zip(trees, alignments, strict=True)
    )
    sorted_blocks = (
        sorted(block for node in article.walk() for block in node.blocks)
        for article in articles
    )
    return [" ".join(block.text for block in blocks) for blocks in sorted_blocks]


def extract_main_text(
    pages: DataFrame, pages_per_wrapper: int = PAGES_PER_WRAPPER
) -> DataFrame:
    """Return `page_id, url, text` for each `page_id, url, html` row, joining the article's blocks with single spaces.

    Each host's pages are hashed into groups of about `pages_per_wrapper`, and each group induces its own wrapper. Every
    page therefore contributes to a wrapper, and large hosts are spread across tasks to avoid skew. A host's only page
    is cleaned using its markup alone. Null or empty HTML yields empty text, pages without a host are treated as one
    host, duplicate rows are preserved, and other columns are ignored.
    """
    with_host = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    group_counts = with_host.groupBy("host").agg(
        ceil(count("*") / pages_per_wrapper).alias("groups")
    )
    large_hosts = Lookup(
        materialize(group_counts.where(col("groups") > 1), "large-hosts"), "host"
    )
    salt = pmod(xxhash64("page_id", "url"), coalesce("groups", lit(1)))
    grouped = large_hosts.attach(with_host).select(
        xxhash64("host", salt).alias("group"), "page_id", "url", "html"
    )

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[chunk_slice].to_pydict().values()
            for batch in batches
            for chunk_slice in chunks_of(batch["html"])
        )
        for _, rows in itertools.groupby(
            (row for chunk in chunks for row in zip(*chunk)), key=lambda row: row[0]
        ):
            while wrapper_rows := list(itertools.islice(rows, 4 * pages_per_wrapper)):
                _, page_ids, urls, htmls = zip(*wrapper_rows, strict=True)
                yield [page_ids, urls, extract_site_texts(htmls)]

    sorted_pages = grouped.repartition(
        get_shuffle_partitions(pages.sparkSession), "group"
    ).sortWithinPartitions("group", "page_id")
    return map_arrow_partitions(
        sorted_pages, extract_partition, "page_id long, url string, text string"
    )
