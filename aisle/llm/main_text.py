"""Extracts the main text of web pages by minimum-cut labelling.

A page is a row of text blocks.  What a block looks like, and the regions it
lies in, give it a gain for being content (positive) or boilerplate
(negative): its capacity to one terminal of a flow network.  Blocks next to
each other are joined by edges that are stronger the nearer they are in the
document tree.  The minimum cut is the labelling that loses least, so a short
paragraph goes with the article around it.

Names such as "sidebar" and form tags are only evidence.  They weigh more the
more text the page has elsewhere: around the whole page they say nothing.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.text import read_table, text_or_empty

# Whatever is left open reaches to the end of the page, so each character is read once.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title|object|canvas|annotation(?:-xml)?)\b[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)""", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr "
             # Formulas are part of their sentence.
             "math semantics mi mn mo ms mtext mrow mfrac msqrt mroot msup msub msubsup munder mover munderover "
             "mstyle mspace mpadded menclose mtable mtr mtd mmultiscripts".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first ends an open element of the second.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = set("nav header footer aside menu dialog button select head".split())
FORM_TAGS = {"form", "fieldset"}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_NAMES = set(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs footer contentinfo complementary cookie cookies consent gdpr notice "
    "notices alert newsletter subscribe subscription signup login search comment comments commentlist disqus reply "
    "replies respond related recommended share sharing social widget popup modal overlay toolbar pagination pager "
    "masthead copyright disclaimer header".split())
COMMENT_NAMES = set("comment comments commentlist disqus reply replies respond".split())
CONTENT_NAMES = set("article articlebody main post story entry".split())

CERTAIN = 1000
# What a named region or form costs a block inside, at most and for all text being elsewhere.
REGION_COST, ELSEWHERE_COST = 60, 100
# Readers may write more than the author: with this much text elsewhere, comments cost as much as a region can.
ARTICLE_CHARS = 140
NEAR = 6
# Deeper elements count as parts of the one around them, so that a page that closes nothing stays cheap.
DEEPEST = 100


@dataclass
class Element:
    """An open element: its tag and what it says about the text inside."""

    tag: str
    content: bool
    boilerplate: bool
    region: bool
    comments: bool


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    linked: int
    path: list[Element]


def is_hidden(attributes: str) -> bool:
    """Whether attributes, not the words in them, keep an element from being shown."""
    lower = attributes.lower()
    if "hidden" not in lower and "display" not in lower:
        return False
    found = {match[1]: match[2] or match[3] or match[4] or "" for match in ATTRIBUTE.finditer(lower)}
    return ("hidden" in found or found.get("aria-hidden", "").strip() == "true"
            or "display:none" in "".join(found.get("style", "").split()))


def _open(tag: str, attributes: str, parent: Element | None) -> Element:
    names = {part for match in NAMES.finditer(attributes) for value in match.groups() if value
             for part in re.split(r"[\s_-]+", value.lower())} if attributes and tag not in ("html", "body") else set()
    inside = bool(parent and parent.content)
    # Inside an article, a header holds its title.
    region = tag in FORM_TAGS or bool(names & BOILERPLATE_NAMES - ({"header"} if inside else set()))
    certain = tag in BOILERPLATE_TAGS and not (tag == "header" and inside)
    boilerplate = bool(parent and parent.boilerplate) or certain or is_hidden(attributes)
    content = tag in CONTENT_TAGS or not region and (inside or bool(names & CONTENT_NAMES))
    return Element(tag, content, boilerplate, region, bool(names & COMMENT_NAMES))


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without markup, scripts and styles."""
    found: list[Block] = []
    stack: list[Element] = []
    parts: list[str] = []
    linked = links = deeper = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked, [element for element in stack if element.tag not in INLINE]))
        parts.clear()
        linked = 0

    at = 0
    for match in MARKUP.finditer(html):
        text = html[at:match.start()]
        at = match.end()
        if text:
            parts.append(text)
            linked += len(text) * (links > 0)
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag in INLINE:
            if tag == "a":
                links = max(0, links + (-1 if match[2] else 1))
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        if match[2] and deeper:
            deeper -= 1
        elif match[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if stack and (stack[-1].tag == "p" or stack[-1].tag in CLOSED_BY.get(tag, ())):
                stack.pop()
            if len(stack) == DEEPEST:
                deeper += 1
            else:
                stack.append(_open(tag, match[4], stack[-1] if stack else None))
    parts.append(html[at:])
    end_block()
    return found


def in_boilerplate(block: Block) -> bool:
    return bool(block.path and block.path[-1].boilerplate)


def is_link(block: Block) -> bool:
    return 2 * block.linked > len(block.text)


def region_costs(found: list[Block]) -> dict[int, int]:
    """What each named region or form, by its ``id()``, speaks against the blocks inside.

    It grows with the share of the page's text, links left out, that stands elsewhere.
    """
    total, inside, comments = 0, {}, set()
    for block in found:
        size = 0 if in_boilerplate(block) else len(block.text) - min(block.linked, len(block.text))
        total += size
        for element in block.path:
            if element.region:
                inside[id(element)] = inside.get(id(element), 0) + size
                if element.comments:
                    comments.add(id(element))
    return {key: REGION_COST if key in comments and total - size >= ARTICLE_CHARS else
            min(REGION_COST, ELSEWHERE_COST * (total - size) // max(1, total)) for key, size in inside.items()}


def gain(block: Block, costs: dict[int, int]) -> int:
    """How much better the block is as content than as boilerplate, given the ``costs`` of regions."""
    nearest = block.path[-1] if block.path else None
    if in_boilerplate(block):
        return -CERTAIN
    words = len(block.text.split())
    score = min(words, 40) // 4 + 3 * (block.text[-1] in ".!?:;\"'”»…") - 2
    score -= 16 * block.linked // max(1, len(block.text))
    if nearest and nearest.tag in ("p", "h1", "h2", "h3", "blockquote", "pre"):
        score += 3
    score -= sum(costs[id(element)] for element in block.path if element.region)
    return score + 30 * bool(nearest and nearest.content)


def tie(a: Block, b: Block) -> int:
    """The strength of the edge between neighbours: less with every step between them in the tree.

    A region that is boilerplate as a whole says nothing about what is around
    it, and a mere link little about the paragraph beside it.
    """
    if in_boilerplate(a) or in_boilerplate(b):
        return 0
    shared = sum(1 for x, y in zip(a.path, b.path) if x is y)
    strength = max(0, NEAR - (len(a.path) + len(b.path) - 2 * shared))
    return min(strength, 1) if is_link(a) != is_link(b) else strength


def minimum_cut(gains: list[int], edges: list[tuple[int, int, int]]) -> set[int]:
    """The nodes on the source's side of a minimum cut.

    Positive gains are capacities from the source, negative ones to the sink;
    an edge ``(a, b, capacity)`` runs both ways.
    """
    left = list(gains)
    open_to: list[dict[int, int]] = [{} for _ in gains]
    for a, b, capacity in edges:
        open_to[a][b] = open_to[a].get(b, 0) + capacity
        open_to[b][a] = open_to[b].get(a, 0) + capacity
    kept: set[int] = set()
    for start in range(len(gains)):
        while left[start] > 0 and start not in kept:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in open_to[node].items():
                    if capacity > 0 and other not in came and other not in kept:
                        came[other] = node
                        if left[other] < 0:
                            end = other
                            break
                        queue.append(other)
            if end is None:  # no way to the sink is left, nor will there be one
                kept.update(came)
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(open_to[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                open_to[b][a] -= flow
                open_to[a][b] = open_to[a].get(b, 0) + flow
            left[start] -= flow
            left[end] += flow
    return kept


def main_text(html: str) -> str:
    """The content blocks of a page, one a line; empty if it has none."""
    found = blocks(html)
    edges = [(i, i + 1, strength) for i in range(len(found) - 1) if (strength := tie(found[i], found[i + 1]))]
    last: dict[int, int] = {}
    for i, block in enumerate(found):  # blocks of one parent, with others between them
        if in_boilerplate(block):
            continue
        parent = id(block.path[-2]) if len(block.path) > 1 else 0
        if parent in last and last[parent] < i - 1:
            edges.append((last[parent], i, NEAR // 2))
        last[parent] = i
    costs = region_costs(found)
    kept = minimum_cut([gain(block, costs) for block in found], edges)
    return "\n".join(found[i].text for i in sorted(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its length.

    Null and empty pages have an empty text; repeated rows stay; columns of
    ``pages`` with these names are replaced.
    """

    @F.pandas_udf("string")
    def extracted(texts: pd.Series) -> pd.Series:
        return texts.map(main_text)

    return (pages.withColumn("text", extracted(text_or_empty(pages["html"])))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
