"""Main text of web pages: blocks labelled as content or boilerplate by a minimum cut."""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.mincut import minimum_cut

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
HINTS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is no text of the page, up to their end tag.
SILENT = frozenset("script style title textarea noscript template iframe object svg select button".split())
#: Elements without an end tag, and those that leave a block's text together.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold one block each; its neighbours are those of the element around them.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
#: Elements, and words of class, id and role attributes, that speak for boilerplate or for content.
BOILERPLATE = frozenset("nav footer aside header dialog menu".split())
CONTENT = frozenset("article main".split())
BOILERPLATE_HINTS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar aside footer header cookie cookies consent gdpr notice notices alert comment comments disqus respond reply replies "
    "share sharing social related recommended newsletter subscribe signup login search widget popup modal overlay copyright "
    "pagination pager toolbar contentinfo complementary masthead".split())
#: Hints that, as a part of a longer class name such as has-sidebar or elementor-widget, may only describe a wrapper of the page.
WRAPPER_HINTS = frozenset("ad ads aside banner comments footer header login menu modal nav navbar navigation overlay search sidebar toolbar widget".split())
CONTENT_HINTS = frozenset("article content post entry story main".split())
#: Weights of edges: neighbouring blocks of one parent, other neighbours, and the next block of the same parent further on.
NEXT_SIBLING, NEXT, SAME_PARENT = 1.0, 0.3, 0.5
#: What log-odds of being content lose within boilerplate, and within what may only be a wrapper.  Long text of an article outweighs
#: the first, long text anywhere the second, and both leave short blocks to their neighbours.
BOILERPLATE_COST, WRAPPER_COST = 6.2, 1.5


class Block:
    """A run of text between block elements, and what its place in the page says about it."""

    __slots__ = ("text", "linked", "parent", "boilerplate", "content")

    def __init__(self, text: str, linked: int, parent: int, boilerplate: float, content: bool):
        self.text, self.linked, self.parent, self.boilerplate, self.content = text, linked, parent, boilerplate, content

    def odds(self) -> float:
        """Log-odds of being content, a linear classifier over place, length and share of linked text."""
        links = self.linked / len(self.text)
        words = min(self.text.count(" ") + 1, 40)
        return (4.0 + 0.1 * words - 3.0 * links if self.content else -0.5 + 0.15 * words - 5.0 * links) - self.boilerplate


def _evidence(name: str, attributes: str, inside: bool) -> tuple[float, bool]:
    """What an element costs as boilerplate, and whether it speaks for content; an article's own header is part of it."""
    names = {n for found in HINTS.findall(attributes) for n in "".join(found).lower().split()} if "=" in attributes else set()
    hints = {w for n in names for w in re.split(r"[^a-z0-9]+", n)}
    if name in CONTENT and "comment" not in hints:  # readers' comments are often articles of their own
        return 0.0, True
    if name in ("html", "body"):
        return 0.0, False
    if not (name == "header" and inside):
        if name in BOILERPLATE or names & BOILERPLATE_HINTS or hints & BOILERPLATE_HINTS - WRAPPER_HINTS:
            return BOILERPLATE_COST, False
        if name == "form" or hints & WRAPPER_HINTS:  # a form can span the page
            return WRAPPER_COST, False
    return 0.0, bool(hints & CONTENT_HINTS)


def blocks_of(html: str) -> list[Block]:
    """Text blocks of a page in order.  Markup that doesn't parse is read as far as it goes."""
    blocks: list[Block] = []
    stack = [("", 0, 0.0, False)]  # open elements: name, number, boilerplate, content
    text: list[str] = []
    linked = links = number = at = 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            _, parent, boilerplate, content = stack[-1]
            blocks.append(Block(joined, min(linked, len(joined)), parent, boilerplate, content))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        piece = unescape(piece) if "&" in piece else piece
        text.append(piece)
        if links:
            linked += len(piece)

    while found := TAG.search(html, at):
        if found.start() > at:
            add(html[at:found.start()])
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        name = name.lower()
        if name in SILENT:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{name}\\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        flush()
        if name in VOID:
            continue
        if name == "p" or name == "li":  # a new one ends the one that is still open
            if stack[-1][0] == name and not closing:
                stack.pop()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        else:
            number += 1
            boilerplate, content = _evidence(name, attributes, stack[-1][3])
            stack.append((name, stack[-1][1] if name in PARAGRAPHS else number, max(boilerplate, stack[-1][2]), content or (stack[-1][3] and not boilerplate)))
    if at < len(html):
        add(html[at:])
    flush()
    return blocks


def main_text(html: str) -> str:
    """Content blocks of a page, joined by an empty line."""
    blocks = blocks_of(html)
    costs, edges, latest = [], {}, {}
    for i, block in enumerate(blocks):
        odds = block.odds()
        costs.append((max(odds, 0.0), max(-odds, 0.0)))
        parent = block.parent
        if i:
            edges[i - 1, i] = NEXT_SIBLING if blocks[i - 1].parent == parent else NEXT
        if latest.get(parent, i - 1) != i - 1:
            edges[latest[parent], i] = SAME_PARENT
        latest[parent] = i
    return "\n\n".join(b.text for b, kept in zip(blocks, minimum_cut(costs, edges)) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (empty if there is none) and n_chars.

    ``pages`` needs ``page_id``, ``url`` and ``html``; null html counts as empty, other columns are ignored.
    Character references are decoded and white space within a block becomes one space.
    """
    def extract(batches):
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column("html")]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
