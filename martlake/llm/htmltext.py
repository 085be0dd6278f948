"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  Each block has its number of words,
the share of them inside links, the same two of the blocks around it, and the
kind of page region that its elements and class names speak of.  A decision
tree trained on a small labelled table tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import read_table, slices, text_or_empty

MARKUP = re.compile(
    r"<!--.*?-->"
    r"|<(?P<code>script|style)\b[^>]*>.*?(?:</(?P=code)\s*>|\Z)"  # goes on to the end of the page if nothing ends it
    r"|<(?P<raw>noscript|template|title|svg|annotation|select|textarea|button|iframe|object)\b[^>]*>.*?</(?P=raw)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^'\">]++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
# Elements within a line; all others end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr"
    " math menclose mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder"
    " munderover semantics".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one ends if nothing else did, and those that they can't reach out of.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}
ASIDE_ELEMENTS = set("nav footer aside menu dialog head".split())
MAIN_ELEMENTS = set("article main".split())
# An element that only its names, or its being a form, set aside counts as a wrapper of the page if it holds more than
# this share of the page's unlinked words.  Comments can well be longer than the story.
MOST_HELD = 0.5
MOST_COMMENTS = 0.95
COMMENT_NAMES = set("comment comments discussion disqus replies respond".split())
# Words that make a name tell of the page's state, not of what the element is, as in "has-sidebar" or "comments-open".
STATE_NAMES = set("has with without no not is open opened closed enabled disabled hidden left right".split())
# Words in class names, ids and roles of menus, adverts, notices, forms and comments.
ASIDE_NAMES = set(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies copyright discussion disqus footer form gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice pagination pager popup promo promotion related replies respond search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# words, link share, words before, link share before, words after, link share after, region (1 main, 0 unknown,
# -1 aside), whether it is main text
LABELLED = [
    (6, 0.0, 0, 0.0, 80, 0.0, 1, True),
    (120, 0.0, 6, 0.0, 45, 0.0, 1, True),
    (3, 0.0, 90, 0.0, 60, 0.0, 1, True),
    (1, 0.0, 40, 0.0, 0, 0.0, 1, True),
    (8, 1.0, 70, 0.0, 55, 0.1, 1, True),
    (35, 0.4, 2, 1.0, 5, 0.0, 1, True),
    (2, 1.0, 3, 1.0, 2, 1.0, 1, True),
    (15, 0.0, 1, 1.0, 9, 0.0, 1, True),
    (1, 1.0, 0, 0.0, 1, 1.0, -1, False),
    (2, 1.0, 1, 1.0, 1, 1.0, -1, False),
    (9, 0.0, 1, 1.0, 7, 0.0, -1, False),
    (40, 0.0, 1, 1.0, 12, 0.0, -1, False),
    (130, 0.0, 90, 0.0, 60, 0.0, -1, False),
    (25, 0.2, 110, 0.0, 0, 0.0, -1, False),
    (5, 0.0, 60, 0.0, 70, 0.0, -1, False),
    (12, 0.5, 30, 0.0, 0, 0.0, -1, False),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, False),
    (3, 1.0, 0, 0.0, 2, 1.0, 0, False),
    (4, 0.8, 2, 1.0, 60, 0.0, 0, False),
    (20, 0.9, 50, 0.0, 3, 1.0, 0, False),
    (5, 0.0, 0, 0.0, 2, 1.0, 0, False),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, False),
    (6, 0.0, 2, 1.0, 1, 0.0, 0, False),
    (7, 0.0, 2, 1.0, 70, 0.0, 0, True),
    (60, 0.0, 7, 0.0, 90, 0.1, 0, True),
    (25, 0.1, 60, 0.0, 2, 1.0, 0, True),
    (200, 0.05, 1, 1.0, 1, 1.0, 0, True),
    (4, 0.0, 80, 0.0, 50, 0.0, 0, True),
    (9, 0.0, 45, 0.0, 38, 0.2, 0, True),
    (18, 0.2, 30, 0.1, 22, 0.0, 0, True),
    (30, 0.0, 3, 1.0, 28, 0.0, 0, True),
    (28, 0.0, 30, 0.0, 4, 1.0, 0, True),
    (3, 1.0, 28, 0.0, 2, 1.0, 0, False),
    (1, 0.0, 0, 0.0, 20, 0.0, 0, True),
    (2, 0.0, 3, 1.0, 18, 0.0, 0, True),
    (16, 0.0, 18, 0.0, 0, 0.0, 0, True),
    (18, 0.0, 1, 0.0, 16, 0.0, 0, True),
]


def train_tree(rows: list[tuple]) -> tuple | bool:
    """A decision tree from rows of numbers and a final label: a label, or (column, limit, tree up to it, tree above)."""
    good = sum(r[-1] for r in rows)
    if good in (0, len(rows)):
        return good > 0

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for column in range(len(rows[0]) - 1):
        values = sorted({r[column] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            limit = (low + high) / 2
            parts = [r for r in rows if r[column] <= limit], [r for r in rows if r[column] > limit]
            loss = sum(map(impurity, parts))
            if best is None or loss < best[0] - 1e-9:
                best = loss, column, limit, parts
    if best is None:  # equal rows with different labels
        return 2 * good >= len(rows)
    return best[1], best[2], train_tree(best[3][0]), train_tree(best[3][1])


def decide(tree: tuple | bool, row: tuple) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def most_held(tag: str, attributes: str) -> float:
    """The share of the page's unlinked words up to which an element is set aside by what it's called; 0 if it isn't."""
    if tag in MAIN_ELEMENTS or tag in ("html", "body"):
        return 0.0
    names = " ".join("".join(value) for value in NAMES.findall(attributes)).split()
    said = [set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) for name in names]
    said = [words for words in said if words & ASIDE_NAMES and not words & STATE_NAMES]
    if any(words & COMMENT_NAMES for words in said):
        return MOST_COMMENTS
    return MOST_HELD if said or tag == "form" else 0.0


def block_regions(elements: list[tuple[str, float, int]], blocks: list[tuple[str, int, float, int]]) -> list[int]:
    """The region of each block, whose last value is its element: 1 main text, -1 aside, 0 unknown.

    Elements are (tag, the share of the page's words up to which they are set aside, outer element).
    """
    inside = [0.0] * len(elements)
    for _, words, links, element in blocks:
        inside[element] += words * (1 - links)
    for i in range(len(elements) - 1, 0, -1):
        inside[elements[i][2]] += inside[i]
    regions = [0]
    for (tag, most, outer), held in zip(elements[1:], inside[1:], strict=True):
        around = regions[outer]
        if around == -1 or tag in ASIDE_ELEMENTS or most and held <= most * inside[0]:
            regions.append(-1)
        elif tag in MAIN_ELEMENTS:
            regions.append(1)
        else:  # an article's own header holds its title
            regions.append(-1 if tag == "header" and around != 1 else around)
    # Next to an article that holds most of the words, text outside it is none of it.
    held = sum(words * (1 - links) for _, words, links, element in blocks if regions[element] == 1)
    outside = -1 if held > MOST_HELD * inside[0] else 0
    return [regions[element] or outside for *_, element in blocks]


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """The text blocks of a page in order: text, words, share of words inside links, region."""
    blocks: list[tuple[str, int, float, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    elements = [("", 0.0, 0)]  # tag, share of the page's words up to which it is set aside, outer element
    opened = [0]
    in_link, at = False, 0

    def leave(tags: set[str], within: set[str]) -> None:
        """End the innermost open element of these tags, unless it lies outside an open one of ``within``."""
        for depth in range(len(opened) - 1, 0, -1):
            tag = elements[opened[depth]][0]
            if tag in tags:
                del opened[depth:]
                return
            if tag in within:
                return

    def end_block() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            links = len(html.unescape(" ".join(linked)).split())
            blocks.append((" ".join(words), len(words), min(1.0, links / len(words)), opened[-1]))
        parts.clear()
        linked.clear()

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            parts.append(page[at : mark.start()])
            if in_link:
                linked.append(parts[-1])
        at = mark.end()
        if mark["tag"] is None:
            continue
        tag, closes = mark["tag"].lower(), bool(mark["end"])
        if tag == "a":
            in_link = not closes
        if tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            end_block()
            if closes:
                leave({tag}, set())
            elif tag not in VOID:
                if elements[opened[-1]][0] == "p":  # no other block can stand in a paragraph
                    opened.pop()
                leave(*ENDED_BY.get(tag, (set(), set())))
                elements.append((tag, most_held(tag, mark["attributes"]), opened[-1]))
                opened.append(len(elements) - 1)
    parts.append(page[at:])
    end_block()
    return [(*block[:3], region) for block, region in zip(blocks, block_regions(elements, blocks), strict=True)]


def main_text(page: str, tree: tuple | bool) -> str:
    """The main text of a page: its blocks joined by spaces; empty if it has none."""
    blocks = text_blocks(page)
    around = [(0, 0.0), *((words, links) for _, words, links, _ in blocks), (0, 0.0)]
    return " ".join(
        text
        for i, (text, words, links, region) in enumerate(blocks)
        if decide(tree, (words, links, *around[i], *around[i + 2], region))
    )


def extract_text(pages: DataFrame, labelled: list[tuple] = LABELLED) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of the whole page, and its length in characters.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Null and empty html, and pages without main text, give an empty
    text.  What is no tag is text.  Paragraphs, list items and table cells without an
    end tag end where the next one begins, scripts and styles at the end of the page.
    """
    tree = train_tree(labelled)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(page, tree) for page in batch[2].to_pylist()]
            yield pa.record_batch(
                [batch[0], batch[1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    chosen = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    return chosen.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, source_dir, "pages"))
