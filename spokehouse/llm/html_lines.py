"""Parse HTML into lines of visible text with boilerplate removed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from itertools import pairwise
from typing import NamedTuple

BLANKS_PER_EDGE = 2

# Text shorter than this may be just a byline or slogan.
_MIN_ARTICLE_CHARS = 300

# HTML tags grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = set(
    "button iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header label menu nav".split())
_CONTAINER_TAGS = set(
    "article aside center div footer form header main nav section td".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "address blockquote body br caption dd details dialog dl dt fieldset figcaption figure hr li"
        " menu ol p pre summary table th tr ul".split()
    )
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|copyright|dialog|footer|header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share"
    r"|sidebar|social|sponsor[a-z]*|subscribe|topbar|widget)(?![a-z])"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)[\W\d]*+(?:reader |leave a )?(?:comments?|replies)[\W\d]*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display:\s*none|visibility:\s*hidden", re.I)


class Element:
    """An HTML element with references to its nearest enclosing block, container and article.

    Elements are numbered in preorder, so a subtree spans ``number`` through ``last``.
    """

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: Element | None,
        number: int,
    ) -> None:
        self.number = self.last = number
        self.tag = tag
        self.parent = parent
        self.names = attributes.get("class") or ""
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        self.container = (
            self if tag in _CONTAINER_TAGS or not parent else parent.container
        )
        self.depth = parent.depth + (tag in _CONTAINER_TAGS) if parent else 0
        self.article = self if tag == "article" else parent and parent.article
        self.in_main = tag in ("article", "main") or bool(parent and parent.in_main)
        self.in_link = (tag == "a" and "href" in attributes) or bool(
            parent and parent.in_link
        )
        self.furniture = tag in _BOILERPLATE_TAGS or (
            tag not in ("html", "body") and _has_boilerplate_name(attributes)
        )
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_inline_boilerplate = self.furniture and tag not in _BLOCK_TAGS
        self.unseen = (
            tag in _SKIPPED_TAGS
            or is_inline_boilerplate
            or bool(hidden or parent and parent.unseen)
        )
        self.weight = 0
        self.article_chars = 0
        self.has_headline = tag in ("h1", "main")

    def lies_in(self, container: Element) -> bool:
        return container.number <= self.number <= container.last

    def is_like(self, other: Element) -> bool:
        """Return whether both elements have the same parent, tag and class."""
        return (self.parent, self.tag, self.names) == (
            other.parent,
            other.tag,
            other.names,
        )


class Line(NamedTuple):
    """The text of a block element. ``weight`` is its non-link character count, at least 1."""

    text: str
    weight: int
    block: Element
    blanks_before: int = 0


def strip_markup(html: str) -> list[Line]:
    """Return candidate content lines, limited to the main content if the page marks it up."""
    parser = _VisibleTextParser()
    # HTMLParser raises on unknown marked sections, but skips any other declaration.
    parser.feed(html.replace("<![", "<!-["))
    # Skip close() if the page ends in a truncated tag, which would be emitted as text.
    if not re.match("<[!/a-zA-Z]", parser.rawdata):
        parser.close()
    parser.end_block()
    _aggregate_subtree_metrics(parser.elements)
    _mark_boilerplate(parser.elements)
    lines = [line for line in parser.lines if not line.block.furniture]
    main_lines = [line for line in lines if line.block.in_main]
    if 3 * total_weight(main_lines) > total_weight(lines) or any(
        line.block.tag == "h1" for line in main_lines
    ):
        lines = main_lines
    return _insert_blank_lines(lines)


def total_weight(lines: Sequence[Line]) -> int:
    return sum(line.weight for line in lines)


def find_common_container(lines: Sequence[Line]) -> Element:
    """Return the innermost container enclosing all the given consecutive lines."""
    containers = [line.block.container for line in lines]
    return min(
        map(_lowest_common_ancestor, containers, containers[1:]),
        key=lambda c: c.depth,
        default=containers[0],
    )


def _lowest_common_ancestor(one: Element, other: Element) -> Element:
    while one is not other:
        one, other = (one, other) if one.depth >= other.depth else (other, one)
        one = one.parent.container
    return one


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return bool(
        names
        and _BOILERPLATE_NAME_PATTERN.search(
            re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower()
        )
    )


def _aggregate_subtree_metrics(elements: list[Element]) -> None:
    """Roll up metrics so that each element's values cover its entire subtree."""
    for element in reversed(elements[1:]):
        element.parent.weight += element.weight
        element.parent.has_headline |= element.has_headline
        element.parent.last = max(element.parent.last, element.last)


def _mark_boilerplate(elements: list[Element]) -> None:
    """Propagate boilerplate flags to descendants, correcting for misleading tags and names.

    An element containing the headline and most of the page's text is treated as a wrapper, and a
    headline in an article's own header is kept. An article nested in an otherwise complete article
    is treated as a user comment.
    """
    root, *descendants = elements
    wrapper_threshold = min(
        root.weight / 2, max(_non_boilerplate_weight(elements), _MIN_ARTICLE_CHARS)
    )
    for element in descendants:
        if element.tag == "h1" and element.article:
            element.furniture = element.article.furniture
        else:
            wraps_headline = element.has_headline and element.tag != "header"
            element.furniture &= not (
                wraps_headline and element.weight > wrapper_threshold
            )
            element.furniture |= _is_comment(element) or element.parent.furniture


def _non_boilerplate_weight(elements: list[Element]) -> int:
    weight, last_excluded = elements[0].weight, 0
    for element in elements:
        if element.furniture and element.number > last_excluded:
            weight = weight - element.weight
            last_excluded = element.last
    return weight


def _is_comment(element: Element) -> bool:
    outer_article = (
        element.tag == "article" and not element.has_headline and element.parent.article
    )
    return bool(
        outer_article
        and outer_article.has_headline
        and outer_article.article_chars >= _MIN_ARTICLE_CHARS
    )


def _insert_blank_lines(lines: list[Line]) -> list[Line]:
    """Add blank lines at container boundaries, except between matching paragraph-like siblings."""
    line_counts = Counter(line.block.container for line in lines)

    def count_blank_lines(one: Element, other: Element) -> int:
        if one.is_like(other) and line_counts[one] == line_counts[other] == 1:
            return 0
        return BLANKS_PER_EDGE * (
            one.depth + other.depth - 2 * _lowest_common_ancestor(one, other).depth
        )

    return lines[:1] + [
        line._replace(
            blanks_before=count_blank_lines(
                previous.block.container, line.block.container
            )
        )
        for previous, line in pairwise(lines)
    ]


class _VisibleTextParser(HTMLParser):
    """Collects a page's ``elements`` and its ``lines`` of visible text, skipping link lists."""

    def __init__(self) -> None:
        super().__init__()
        self._current = Element("", {}, None, 0)
        self.elements = [self._current]
        self.lines: list[Line] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._comments_follow: Element | None = None

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS and (
            (block_tag := self._current.block.tag) == "p" or block_tag == tag == "li"
        ):
            self.handle_endtag(block_tag)
        parent = self._current
        self._current = Element(tag, dict(attributes), parent, len(self.elements))
        self._current.furniture |= parent is self._comments_follow
        self.elements.append(self._current)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or (self._open[tag] and self._current.tag in _BLOCK_TAGS):
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._current.in_link else 0

    def end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        block = self._current.block
        weight = max(len(text) - self._link_chars, 1)
        self._pieces, self._link_chars = [], 0
        if (
            block.tag in HEADING_TAGS
            and block.tag != "h1"
            and _COMMENTS_HEADING_PATTERN.fullmatch(text)
        ):
            self._comments_follow = block.parent
        elif text and (
            3 * weight > len(text) or block.tag == "p" or block.tag in HEADING_TAGS
        ):
            block.weight += weight
            if block.article:
                block.article.article_chars += weight
            self.lines.append(Line(text, weight, block))
