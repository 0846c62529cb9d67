"""Extract the main text of web pages with two-pass block rules (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length, stop-word density and
whether the markup places it in boilerplate or outside the article. The second pass labels each
undecided block from its nearest GOOD or BAD neighbours.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.documents import STOP_WORDS
from outreach.llm.html_blocks import (
    ARTICLE,
    HEADING_TAGS,
    LAYOUT,
    MAIN,
    PAGE_TAGS,
    Block,
    Element,
    parse_blocks,
)
from outreach.llm.tasks import Columns, map_blocks

BAD, SHORT, NEAR_GOOD, GOOD = range(4)

# Headings of comment and teaser sections, and ad labels, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*(?:(?:readers?'?|user|recent) )?"
    r"(?:comments?|replies|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|you m(?:ay|ight) also like|kommentare?|commentaires?|comentarios?)[\d\W]*",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    "advertisement|sponsored|anzeige|publicité|publicidad", re.IGNORECASE
)
# A paragraph next to the title counts as the article's lead if it is longer than a byline.
_MAX_BYLINE_LENGTH = 120


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; stop words must be lowercase."""

    max_link_density: float = 0.5
    low_link_density: float = 0.25
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


DEFAULT_RULES = BlockRules()


def extract_main_text(pages: DataFrame, rules: BlockRules = DEFAULT_RULES) -> DataFrame:
    """Return page_id, url, the extracted `text` and n_chars for each (page_id, url, html) row.

    The text is the good blocks in document order, joined by single spaces. It is empty if the HTML
    is null, empty or has no main content. Malformed markup is parsed on a best-effort basis. Rows
    are processed independently regardless of id, and other columns are ignored. No shuffle occurs.
    """

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = [main_text(html or "", rules) for html in batch["html"].to_pylist()]
        yield batch["page_id"], batch["url"], texts

    input_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), "html"
    )
    extracted = map_blocks(
        input_df, extract_batch, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, rules: BlockRules = DEFAULT_RULES) -> str:
    # Drop boilerplate before classifying so that an ad does not separate adjacent paragraphs.
    all_blocks = parse_blocks(html)
    blocks = list(_remove_boilerplate(all_blocks))
    labels = [classify_block(block, rules) for block in blocks]
    content_zone = _find_content_zone(blocks, labels)
    if content_zone:
        indices = [
            i
            for i, block in enumerate(blocks)
            if _zone_element(block).zone == content_zone
        ]
        blocks, labels = [blocks[i] for i in indices], [labels[i] for i in indices]
    for index in (
        _find_secondary_article_blocks(blocks)
        if content_zone == ARTICLE
        else _find_blocks_outside_content(blocks, labels)
    ):
        labels[index] = BAD
    if GOOD not in labels:
        labels = _promote_best_block(
            blocks, labels, SHORT if content_zone else NEAR_GOOD
        )
    content = list(compress(blocks, classify_by_context(blocks, labels)))
    intro = (
        _find_title_and_lead(all_blocks, content, rules)
        if content_zone and content
        else []
    )
    return " ".join(block.text for block in intro + content)


def classify_block(block: Block, rules: BlockRules) -> int:
    """Classify a block independently of its neighbours (first pass).

    Low stop-word density alone never makes a block BAD, since the language may be unsupported.
    """
    in_article = _zone_element(block).zone == ARTICLE
    is_title = in_article and block.element.tag == "h1"
    if block.link_density > rules.max_link_density and not is_title:
        return BAD
    has_many_links = block.link_density > rules.low_link_density
    if len(block.text) < rules.short_length:
        return (
            BAD if (has_many_links or "©" in block.text) and not in_article else SHORT
        )
    words = block.text.lower().split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    is_long = len(block.text) >= rules.long_length and not has_many_links
    if stop_density < rules.low_stop_density and not is_long:
        return BAD if has_many_links and not in_article else SHORT
    return GOOD if is_long and stop_density >= rules.high_stop_density else NEAR_GOOD


def classify_by_context(blocks: list[Block], labels: list[int]) -> list[bool]:
    """Return whether each block is good, given its nearest GOOD or BAD neighbours (second pass).

    An undecided block is good if it lies between two good blocks or shares a container with a good
    neighbour. A heading only needs a good neighbour after it. Undecided blocks in an ARTICLE zone
    are always good.
    """
    prev_decided = _nearest_decided(labels, range(len(labels)))
    next_decided = _nearest_decided(labels, reversed(range(len(labels))))

    def is_good(i: int) -> bool:
        if labels[i] in (GOOD, BAD):
            return labels[i] == GOOD
        good = [
            j
            for j in (prev_decided[i], next_decided[i])
            if j is not None and labels[j] == GOOD
        ]
        return (
            len(good) == 2
            or _zone_element(blocks[i]).zone == ARTICLE
            or (blocks[i].element.tag in HEADING_TAGS and next_decided[i] in good)
            or any(_shares_container(blocks[i], labels[i], blocks[j]) for j in good)
        )

    return [is_good(i) for i in range(len(blocks))]


def _remove_boilerplate(blocks: list[Block]) -> Iterator[Block]:
    """Yield the blocks that are not identified as boilerplate by their markup or text.

    A heading such as "3 comments" also excludes the rest of its container, up to the next heading
    of the same or a higher level.
    """
    heading_tag, skip_until = "", -1
    for block in blocks:
        elem = block.element
        if _zone_element(block).zone >= LAYOUT or _ADVERT_LABEL.fullmatch(block.text):
            continue
        if elem.number > skip_until or (
            elem.tag in HEADING_TAGS and elem.tag <= heading_tag
        ):
            skip_until = -1
        if skip_until >= 0:
            continue
        if elem.tag in HEADING_TAGS - {"h1"} and _BOILERPLATE_HEADING.fullmatch(
            block.text
        ):
            heading_tag = elem.tag
            skip_until = block.box.parent.last
        elif not (
            block is blocks[-1] and block.text.startswith("©") and elem.zone != ARTICLE
        ):
            yield block


def _find_title_and_lead(
    blocks: list[Block], content: list[Block], rules: BlockRules
) -> list[Block]:
    """Return the title and lead that directly precede content with no title of its own."""
    if content[0].element.tag in HEADING_TAGS or any(
        b.element.tag == "h1" for b in content
    ):
        return []
    lead_blocks = []
    for block in reversed(
        list(takewhile(lambda block: block is not content[0], blocks))
    ):
        label = classify_block(block, rules)
        if label == BAD or _zone_element(block).zone >= LAYOUT:
            break
        if block.element.tag == "h1":
            return [block, *reversed(lead_blocks)]
        if label >= NEAR_GOOD and _is_lead(block):
            lead_blocks.append(block)
    return []


def _is_lead(block: Block) -> bool:
    return block.element.tag == "p" and len(block.text) > _MAX_BYLINE_LENGTH


def _zone_element(block: Block) -> Element:
    """Return the element that determines the block's zone.

    A heading or lead in an article's header counts as part of the article.
    """
    element = block.element
    if element.zone == LAYOUT and (element.tag in HEADING_TAGS or _is_lead(block)):
        owner = element.owner
        zones = (ARTICLE, MAIN) if element.tag in HEADING_TAGS else (ARTICLE,)
        if "header" in f"{owner.tag} {owner.classes}" and owner.parent.zone in zones:
            return owner.parent
    return element


def _find_content_zone(blocks: list[Block], labels: list[int]) -> int | None:
    """Return the content zone (ARTICLE or MAIN), or None if the prose clearly lies outside both."""
    usable_chars, good_chars = Counter(), Counter()
    for block, label in zip(blocks, labels, strict=True):
        usable_chars[_zone_element(block).zone] += len(block.text) * (label != BAD)
        good_chars[_zone_element(block).zone] += len(block.text) * (label == GOOD)
    if _are_teasers(blocks, good_chars.total() - good_chars[ARTICLE]):
        usable_chars[ARTICLE] = good_chars[ARTICLE] = 0
    return next(
        (
            z
            for z in (ARTICLE, MAIN)
            if 4 * usable_chars[z] > good_chars.total() - good_chars[z]
        ),
        None,
    )


def _are_teasers(blocks: list[Block], non_article_chars: int) -> bool:
    """Return whether the ARTICLE zones are multiple teasers, each shorter than the other prose.

    If exactly one has a title, it is the main article regardless of its length.
    """
    articles = defaultdict(list)
    for block in blocks:
        if _zone_element(block).zone == ARTICLE:
            articles[_zone_element(block).owner].append(block)

    def is_teaser(owner: Element, article: list[Block]) -> bool:
        is_linked = (
            article[0].element.tag in HEADING_TAGS and article[0].link_density > 0.5
        )
        is_short = sum(len(block.text) for block in article) < non_article_chars
        return is_short and (owner.tag == "article" or is_linked)

    n_titled = sum(
        any(b.element.tag == "h1" for b in article) for article in articles.values()
    )
    return (
        len(articles) > 1
        and n_titled != 1
        and all(is_teaser(*item) for item in articles.items())
    )


def _promote_best_block(
    blocks: list[Block], labels: list[int], min_label: int
) -> list[int]:
    """Promote the best candidate block to GOOD, as a fallback for pages with no GOOD block."""
    ranked = [
        (label, len(blocks[i].text), i)
        for i, label in enumerate(labels)
        if label >= min_label
    ]
    best_index = max(ranked)[2] if ranked else None
    return [GOOD if i == best_index else label for i, label in enumerate(labels)]


def _find_secondary_article_blocks(blocks: list[Block]) -> list[int]:
    """Return the indices of teaser and comment blocks that are also marked up as articles.

    These are untitled `article` elements when another one has the title, and articles that start
    with a linked heading when another has a title or an unlinked heading.
    """
    owners = [_zone_element(block).owner for block in blocks]
    with_title = {
        owner for owner, b in zip(owners, blocks, strict=True) if b.element.tag == "h1"
    }
    first_blocks = dict(zip(reversed(owners), reversed(blocks), strict=True))
    with_heading = {
        owner for owner, b in first_blocks.items() if b.element.tag in HEADING_TAGS
    }
    teasers = {
        owner
        for owner in with_heading - with_title
        if first_blocks[owner].link_density > 0.5
    }
    secondary = teasers if with_title or with_heading - teasers else set()
    if any(owner.tag == "article" for owner in with_title):
        secondary |= {
            owner for owner in first_blocks if owner.tag == "article"
        } - with_title
    return [i for i, owner in enumerate(owners) if owner in secondary]


def _find_blocks_outside_content(blocks: list[Block], labels: list[int]) -> list[int]:
    """Return the indices of blocks outside the content root, for pages with no marked article.

    The root is the smallest element that holds at least a third of the prose and contains the title
    or, failing that, the longest run of sibling paragraphs. Siblings with the same class also count
    as content, as do those that resume the paragraphs after a gap and contain no BAD block.
    """
    prose = [
        block for block, label in zip(blocks, labels, strict=True) if label >= NEAR_GOOD
    ]
    if not prose:
        return []
    prose.sort(key=lambda block: block.element.number)
    prose_ids = [block.element.number for block in prose]
    prefix_sums = [0, *accumulate(len(block.text) for block in prose)]
    chars_by_parent = Counter()
    for block in prose:
        chars_by_parent[block.box.parent or block.box] += len(block.text)

    def count_prose_chars(elem: Element) -> int:
        return (
            prefix_sums[bisect_right(prose_ids, elem.last)]
            - prefix_sums[bisect_left(prose_ids, elem.number)]
        )

    # An h1 with no prose nearby is the site name, not the article title.
    h1_parents = [
        block.box.parent or block.box for block in blocks if block.element.tag == "h1"
    ]
    candidates = [
        *h1_parents,
        *(e.parent for e in h1_parents if e.parent and e.parent.tag not in PAGE_TAGS),
    ]
    root = next(
        filter(count_prose_chars, candidates),
        max(chars_by_parent, key=chars_by_parent.get),
    )
    while 3 * count_prose_chars(root) < prefix_sums[-1]:
        root = root.parent
    bad_ids = sorted(
        b.element.number
        for b, label in zip(blocks, labels, strict=True)
        if label == BAD
    )

    def is_continuation(sibling: Element) -> bool:
        if sibling.classes == root.classes and (root.classes or root.tag == "section"):
            return True
        is_clean = bisect_left(bad_ids, sibling.number) == bisect_right(
            bad_ids, sibling.last
        )
        resumes_prose = sibling.number > root.last + 1 and sibling in chars_by_parent
        return resumes_prose and is_clean and root.parent.tag not in PAGE_TAGS

    siblings = root.parent.children if root.parent else []
    roots = [
        root,
        *(elem for elem in siblings if elem.tag == root.tag and is_continuation(elem)),
    ]
    content_ids = {
        number for elem in roots for number in range(elem.number, elem.last + 1)
    }
    return [
        i for i, block in enumerate(blocks) if block.element.number not in content_ids
    ]


def _nearest_decided(
    labels: list[int], indices: Iterable[int]
) -> dict[int, int | None]:
    nearest, last_decided = {}, None
    for index in indices:
        nearest[index] = last_decided
        if labels[index] in (GOOD, BAD):
            last_decided = index
    return nearest


def _shares_container(block: Block, label: int, good_block: Block) -> bool:
    """Return whether `block` is nested at most four levels deep in the container of `good_block`.

    Sharing the page body is a weak signal, so top-level blocks must also have the same tag.
    """
    element = block.box
    container = good_block.box.parent
    if element is good_block.box:
        return True
    if container is None or container.tag in PAGE_TAGS:
        is_matching_sibling = (
            element.parent is container and element.tag == good_block.box.tag
        )
        return is_matching_sibling and (element.tag == "p" or label == NEAR_GOOD)
    for _ in range(4):
        element = element and element.parent
        if element is container:
            return True
    return False
