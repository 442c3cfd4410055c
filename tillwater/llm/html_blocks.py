"""Split a web page into text blocks and extract numeric features for each block.

The main features are the word count and link density of a block and of its two neighbours
(Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features", 2010).
These cannot distinguish a one-word paragraph from a label, or a reader's comment from the article,
so additional structural features describe the block's location in the page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_title",
    "is_paragraph",
    "in_furniture",
    "in_article",
    "in_core",
)

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary "
    "ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div fieldset main section table tbody td tfoot th thead "
    "tr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class names, IDs and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"ads?|ad(box|slot|unit|vert.*)|adsby.*|alert.*|aside|banner|breadcrumbs?|comments?(list)?|"
    r"complementary|consent|contentinfo|cookie.*|copyright|crumbs?|dialog|disclaimer|discussion|"
    r"disqus|foot(er)?|gdpr|header|legal|login|masthead|.*menu(bar)?|modal|(top|side|sub)?nav|"
    r"navbar|navigation|newsletter|notices?|pager|pagination|popup|promo.*|rail|recommended|"
    r"related|repl(y|ies)|search|shar(e|ing)|side(bar)?|signup|social|sponsor.*|subscribe|toolbar|"
    r"topbar|widgets?"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Score bonus, in words, for a container that holds the title or directly follows it.
_TITLE_WORDS = 150
_BYLINE_WORDS = 12


@dataclass(slots=True, eq=False)
class _Element:
    """A block-level element. ``words`` and ``has_title`` include all descendants."""

    tag: str
    parent: _Element | None
    furniture: bool = False
    article: bool = False
    style_class: str | None = None
    words: int = 0
    has_title: bool = False
    prose: float = 0.0
    in_core: bool = False
    container: _Element | None = None


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


def page_blocks(html: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return a page's visible text blocks in document order, and the ``FEATURES`` of each."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    _mark_boilerplate(parser.elements)
    _mark_main_content(parser.elements, blocks)
    text_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    features = [
        (*text_stats[i + 1], *text_stats[i], *text_stats[i + 2], *_place(block.element))
        for i, block in enumerate(blocks)
    ]
    return [block.text for block in blocks], features


class _BlockParser(HTMLParser):
    """Splits text at block-level tags. Tolerates malformed markup and runs in linear time."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.elements = [_Element("", None)]
        self._element = self.elements[0].container = self.elements[0]
        self._linked = self._unseen = False
        # Stack of open tags, each with the parser state to restore when it closes.
        self._open: list[tuple[str, _Element, bool, bool]] = []
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_words = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._unseen:
                self._end_block()
            return
        attributes = dict(attrs)
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag not in ("html", "body") and _has_boilerplate_name(attributes)
        )
        if tag in _BLOCK_TAGS:
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.handle_endtag(self._element.tag)
        self._open.append((tag, self._element, self._linked, self._unseen))
        self._open_counts[tag] += 1
        self._linked |= tag == "a" and "href" in attributes
        self._unseen |= tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS or is_boilerplate and not self._unseen:
            self._end_block()
            is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
            element = _Element(
                tag, self._element, is_boilerplate, is_article, attributes.get("class")
            )
            element.container = (
                self._element.container if tag in _PARAGRAPH_TAGS else element
            )
            self.elements.append(element)
            self._element = element

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag, parent, self._linked, self._unseen = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if parent is not self._element:
                self._end_block()
                self._element = parent

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._linked_words += len(data.split()) if self._linked else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            link_density = min(self._linked_words / len(words), 1.0)
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, self._element)
            )
            self._element.words += len(words)
            self._element.has_title |= self._element.tag == "h1"
        self._pieces, self._linked_words = [], 0


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return any(
        _BOILERPLATE_NAME_PATTERN.fullmatch(word.lower())
        for word in _NAME_WORD_PATTERN.findall(names)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _place(element: _Element) -> tuple[bool, ...]:
    tag_flags = element.tag == "h1", element.tag == "p"
    return *tag_flags, element.furniture, element.article, element.in_core


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Propagate boilerplate and article flags to descendants.

    Whole-page wrappers, such as a "with-sidebar" container, are not treated as boilerplate.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.has_title |= element.has_title
    for element in descendants:
        wraps_page = element.words >= root.words * (0.6 if element.has_title else 1)
        element.furniture = (
            element.parent.furniture or element.furniture and not wraps_page
        )
        element.article |= element.parent.article


def _mark_main_content(elements: list[_Element], blocks: list[_Block]) -> None:
    """Mark the title, the container with the most prose, and its siblings of the same class."""
    candidates = [block for block in blocks if not block.element.furniture]
    title_indices = [
        i for i, block in enumerate(candidates) if block.element.tag == "h1"
    ]
    title_index = min(
        title_indices, key=lambda i: _title_rank(candidates[i]), default=None
    )
    for block in candidates:
        container = block.element.container
        prose_words = block.words * (1 - block.link_density)
        # Treat a div that contains only this text as a paragraph.
        if block.element.tag == "div" and block.element.words == block.words:
            container = container.parent.container
        container.prose += prose_words
    if title_index is not None:
        _find_body_container(candidates[title_index:]).prose += _TITLE_WORDS
    has_article = any(
        block.element.article and block.link_density < 1 for block in candidates
    )
    content = max(
        (node for node in elements if node.article == has_article),
        key=lambda node: node.prose,
    )
    content = _expand_main_content(
        content,
        None if title_index is None else candidates[title_index].element.container,
    )
    for element in elements:
        is_matching_sibling = (
            element.parent is content.parent
            and element.style_class == content.style_class
        )
        element.in_core = element is content or bool(
            is_matching_sibling and content.style_class
        )
    for element in elements[1:]:
        element.in_core |= element.parent.in_core
    if title_index is not None:
        candidates[title_index].element.in_core = True


def _expand_main_content(
    content: _Element, title_container: _Element | None
) -> _Element:
    """Expand ``content`` to its enclosing article, or to a nearby ancestor holding the title."""
    while content.parent and (content.parent.article or content.tag == "section"):
        content = content.parent
    ancestors = content.parent, content.parent and content.parent.parent
    return (
        title_container
        if title_container
        and title_container.tag not in ("", "body")
        and title_container in ancestors
        else content
    )


def _title_rank(block: _Block) -> tuple[bool, float]:
    return not block.element.article, block.link_density


def _find_body_container(blocks: list[_Block]) -> _Element:
    """Return the container of the article body, given blocks that start with the title.

    Defaults to the title's container. If that holds only the title and at most a byline, use the
    first prose block's container instead, provided the two are siblings.
    """
    title, *rest = blocks
    title_container = title.element.container
    prose_blocks = (
        block
        for block in rest
        if block.words > _BYLINE_WORDS and block.link_density < 0.5
    )
    if (
        title_container.words > title.words + _BYLINE_WORDS
        or (first := next(prose_blocks, None)) is None
    ):
        return title_container
    return (
        first.element.container
        if first.element.container.parent is title_container.parent
        else title_container
    )
