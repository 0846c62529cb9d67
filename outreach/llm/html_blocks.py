"""Parse HTML into text blocks annotated with their structural context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser

# Page zones, in increasing precedence. FURNITURE is boilerplate, and so is LAYOUT unless it wraps
# the article.
PLAIN, MAIN, ARTICLE, LAYOUT, FURNITURE = range(5)

# HTML tags, grouped by how they affect text flow.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PAGE_TAGS = ("", "html", "body")

# Keywords from tags, ARIA roles, class names and ids, grouped by the zone they usually indicate.
# The last line of each of the first two sets covers German, French and Spanish.
_BOILERPLATE_WORDS = frozenset("""
    aside breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disqus footer gdpr newsletter pagination popup recommended related replies
    reply respond subscribe
    kommentar kommentare commentaire commentaires comentario comentarios
    """.split())
_LAYOUT_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner discussion foot form
    header login masthead menu modal nav navbar navigation notice promo search share sharing side
    sidebar signup social sponsor sponsored toolbar topbar widget
    anzeige werbung publicite anuncio publicidad
    """.split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
_MASTHEAD_WORDS = frozenset("banner header masthead".split())
# Class names such as "has-sidebar" or "tag-social" describe page state, not the element's role.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Prefixes and suffixes commonly attached to a keyword, as in "mainmenu" or "cookiebar".
_AFFIX = re.compile(
    r"^(?:main|page|reader|site|top|user)|(?:area|bar|box|links|list|slot|wrap)$"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects very long integer strings, so long numeric character references are truncated.
# Eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]+)")


@dataclass(eq=False)
class Element:
    """An HTML element in the parsed tree.

    `zone` is the highest-precedence zone of the element and its ancestors, and `owner` is the
    element that set it. Elements are numbered in document order, and `last` is the highest number
    in the element's subtree.
    """

    tag: str
    parent: Element | None
    zone: int = PLAIN
    classes: str | None = None
    names: frozenset[str] = frozenset()
    number: int = 0
    last: int = 0
    owner: Element | None = None
    container: Element | None = None
    is_unseen: bool = False
    in_link: bool = False
    wraps_article: bool = False
    children: list[Element] = field(default_factory=list)

    @property
    def is_furniture(self) -> bool:
        return self.zone == FURNITURE or (
            self.zone == LAYOUT and not self.wraps_article
        )


@dataclass
class Block:
    text: str
    link_density: float
    element: Element

    @cached_property
    def box(self) -> Element:
        """Return the outermost single-child wrapper within three levels, or the element itself."""
        box = self.element
        for _ in range(3):
            if (
                box.parent
                and box.parent.tag not in PAGE_TAGS
                and len(box.parent.children) == 1
            ):
                box = box.parent
        return box


def parse_blocks(html: str) -> list[Block]:
    """Split visible text at block-level tags, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub(lambda match: f"&#{match[1][:8]}", html))
    return parser.finish()


class _BlockParser(HTMLParser):
    """HTML parser that tracks element nesting and tolerates unmatched start and end tags."""

    def __init__(self) -> None:
        super().__init__()
        self._current = Element("", None)
        self._current.container = self._current
        self._elements: list[Element] = []
        self._open: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._parts: list[str] = []
        self._link_chars = 0

    def finish(self) -> list[Block]:
        # If the page is truncated inside a tag or comment, discard the incomplete markup.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_block()
        self._clear_misnamed_wrappers()
        for element in reversed(self._elements):
            element.parent.last = max(element.parent.last, element.last)
        for element in self._elements:
            parent = element.parent
            if element.zone <= parent.zone or (
                element.zone == LAYOUT and element.wraps_article
            ):
                element.zone, element.owner = parent.zone, parent.owner
            else:
                element.owner = element
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            container_tag = self._current.container.tag
            if container_tag == "p" or (
                container_tag == tag and tag in _OPTIONAL_END_TAGS
            ):
                self.handle_endtag(container_tag)
        if tag in _VOID_TAGS:
            if tag == "br":
                self._parts.append(" ")
            return
        parent, attributes = self._current, dict(attrs)
        # Inside code blocks, class names such as "comment" are only syntax highlighting.
        in_code = not is_block and (self._open["pre"] or self._open["code"])
        keywords = frozenset() if in_code else _element_keywords(tag, attributes)
        element = Element(
            tag, parent, _classify_zone(keywords), attributes.get("class"), keywords
        )
        element.number = element.last = len(self._elements) + 1
        element.container = element if is_block else parent.container
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.is_unseen = (
            parent.is_unseen
            or _is_hidden(tag, attributes)
            or (not is_block and element.zone >= LAYOUT)
        )
        parent.children.append(element)
        self._elements.append(element)
        self._open[tag] += 1
        self._current = element
        if tag in ("main", "h1"):
            self._mark_wrappers(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            closed = self._current
            if closed.container is closed:
                self._end_block()
            self._open[closed.tag] -= 1
            self._current = closed.parent
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._parts.append(data)
            if self._current.in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse any `<![...>` section as a comment, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                link_density = self._link_chars / len(text)
                self._blocks.append(Block(text, link_density, self._current.container))
            self._parts, self._link_chars = [], 0

    def _clear_misnamed_wrappers(self) -> None:
        """Reclassify boilerplate wrappers that contain the title and nearly all of the text.

        This handles page wrappers with misleading class names such as "sticky-footer".
        """
        wrapper_of: dict[Element, Element | None] = {}
        for elem in self._elements:
            wrapper_of[elem] = (
                elem if elem.is_furniture else wrapper_of.get(elem.parent)
            )
        h1_wrappers = [
            wrapper_of[e] for e in self._elements if e.tag == "h1" and not e.is_unseen
        ]
        article_wrappers = [wrapper_of[e] for e in self._elements if e.tag == "article"]
        if not h1_wrappers or None in h1_wrappers + article_wrappers:
            return
        char_counts = Counter()
        for block in self._blocks:
            char_counts[wrapper_of.get(block.element)] += len(block.text) * (
                1 - block.link_density
            )
        wrapper = max(h1_wrappers, key=char_counts.__getitem__)
        if (
            char_counts[wrapper] > 4 * char_counts[None]
            and not wrapper.names & _MASTHEAD_WORDS
        ):
            while wrapper:
                wrapper.zone = _classify_zone(
                    wrapper.names & (_ARTICLE_WORDS | _MAIN_WORDS)
                )
                wrapper = wrapper.parent

    @staticmethod
    def _mark_wrappers(element: Element) -> None:
        """Flag ancestors of the main content or a titled article, and any form around a title."""
        wraps_content = False
        while element and not element.wraps_article:
            element.wraps_article = wraps_content or element.tag == "form"
            wraps_content = wraps_content or element.zone in (MAIN, ARTICLE)
            element = element.parent


def _element_keywords(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    """Extract keywords from an element's tag and attributes.

    Heading ids and multi-word ARIA labels are skipped because they only repeat the element's text.
    """
    if not attributes or tag in ("html", "body", "main"):
        return frozenset([tag])
    attr_values = [attributes.get(name) for name in ("class", "role", "itemprop")]
    if tag not in HEADING_TAGS:
        attr_values.append(attributes.get("id"))
    if (label := attributes.get("aria-label")) and label.isalpha():
        attr_values.append(label)
    attr_text = _STATE_CLASS.sub("", " ".join(filter(None, attr_values)))
    words = [word.lower() for word in _NAME_WORD.findall(attr_text)]
    return frozenset([tag, *words, *(_AFFIX.sub("", word) for word in words)])


def _classify_zone(keywords: frozenset[str]) -> int:
    if keywords & _BOILERPLATE_WORDS:
        return FURNITURE
    if keywords & _LAYOUT_WORDS:
        return LAYOUT
    if keywords & _ARTICLE_WORDS:
        return ARTICLE
    return MAIN if keywords & _MAIN_WORDS else PLAIN


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(style and _HIDDEN_STYLE.search(style))
    )
