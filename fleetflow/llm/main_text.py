"""Main text of web pages, found by scoring the elements of their tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

# A comment, a self-closed drawing or formula, an element whose content is not markup, another declaration, or a tag.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^<>"'/]++|/(?!>)|"[^"]*+"|'[^']*+')*+/>"""
    r"|<(script|style|template|noscript|iframe|textarea|title|svg|math|object)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset("head nav footer aside button select dialog menu".split())
ENDED_BY_SAME = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
BESIDE_TEXT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|pagination|pager|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar"
    r"|widget|contentinfo|complementary)(?=$|[\s_\d-])",
    re.IGNORECASE,
)
# Whole class names of what holds an article; beside them, compound names such as category-advertising say what it is about.
HOLDERS = frozenset("article content entry main page post single story".split())
TEXT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|story|text)(?=$|[\s_\d-])", re.IGNORECASE)
# A class that tells of a state or of something elsewhere, such as has-sidebar or menu-open.
STATE = re.compile(
    r"(?:^|(?<=[\s_-]))(?:has|is|no|with|without|hide|show)[_-]\S*|(?:^|(?<=\s))\S*[_-](?:active|closed|collapsed|disabled|enabled|hidden|open|opened|visible)(?=$|\s)",
    re.IGNORECASE,
)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
BONUS = 25


@dataclass
class Element:
    """An element of the tree; ``out``: it or one around it holds no main text; ``beside``: its own name says so.

    ``holder`` is the nearest block-level element; ``links`` and ``articles`` count these kinds from the root to here.
    """

    tag: str
    parent: int
    out: bool
    score: float = 0.0
    beside: bool = False
    chars: int = 0
    link_chars: int = 0
    holder: int = 0
    links: int = 0
    articles: int = 0

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


@dataclass
class Block:
    """A run of text inside one block-level element."""

    element: int
    text: str
    link_chars: int


def _named_beside(names: str, in_article: bool) -> bool:
    """True if a class, id or role says that an element stands beside the text."""
    found = BESIDE_TEXT.findall(STATE.sub("", names))
    if in_article:
        found = [name for name in found if name.strip(" _-").lower() != "header"]
    whole = {name.lower() for name in names.split()}
    return bool(found) and (whole.isdisjoint(HOLDERS) or any(BESIDE_TEXT.fullmatch(name) for name in whole))


def _open(tag: str, attributes: str, parent: int, elements: list[Element]) -> Element:
    in_article = elements[parent].articles > 0
    out = elements[parent].out or tag in LEFT_OUT or (tag == "header" and not in_article)
    score = BONUS if tag in ("article", "main") else 0
    beside = tag == "form"
    if attributes and tag not in ("html", "body"):
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name in ("class", "id", "role"):
                beside = beside or _named_beside(value, in_article)
                score = score or (BONUS if TEXT_NAMES.search(value) else 0)
            else:
                out = out or name == "hidden" or (name == "aria-hidden" and value == "true") or bool(name == "style" and HIDDEN.search(value))
    around = elements[parent]
    holder = around.holder if tag in INLINE else len(elements)
    counts = around.links + (tag == "a"), around.articles + (tag in ("article", "main"))
    return Element(tag, parent, out or (beside and tag in INLINE), score, beside, 0, 0, holder, *counts)


def _leave_out_beside(elements: list[Element], blocks: list[Block]) -> None:
    """Mark what is inside forms and elements named as beside the text, but for those that hold an article or main element.

    Articles inside another article, or named as beside the text themselves, are comments or teasers and do not count.
    A form around most of the page's text is no form to fill in, but a wrapper.
    """
    chars = [0] * len(elements)
    for block in blocks:
        chars[block.element] += len(block.text)
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
    inside = [False] * len(elements)
    holds = [False] * len(elements)
    for i, element in enumerate(elements[1:], 1):
        inside[i] = inside[element.parent] or elements[element.parent].tag == "article"
        article = element.tag == "article" and not inside[i] and not element.beside
        holds[i] = element.tag == "main" or article or (element.tag == "form" and 2 * chars[i] > chars[0])
    for i in range(len(elements) - 1, 0, -1):
        holds[elements[i].parent] |= holds[i]
    for i, element in enumerate(elements[1:], 1):
        named = element.beside and not holds[i] and element.tag not in ("article", "main")
        element.out = element.out or named or elements[element.parent].out


def read_tree(html: str) -> tuple[list[Element], list[Block]]:
    """Elements and text blocks of a page in order; unclosed and stray tags are forgiven."""
    elements, blocks = [Element("", -1, False)], []
    stack, pieces, open_tags = [0], [], Counter()

    def end_block() -> None:
        text = " ".join("".join(p for p, _ in pieces).split())
        if text:
            holder = elements[stack[-1]].holder
            if not elements[holder].out:
                blocks.append(Block(holder, text, sum(len(p.strip()) for p, linked in pieces if linked)))
        pieces.clear()

    def close_until(tag: str, within: tuple[str, ...] = ()) -> None:
        if not open_tags[tag]:
            return
        for depth in range(len(stack) - 1, 0, -1):
            if elements[stack[depth]].tag == tag:
                open_tags.subtract(elements[i].tag for i in stack[depth:])
                del stack[depth:]
                return
            if elements[stack[depth]].tag in within:
                return

    place = 0
    for token in TOKEN.finditer(html):
        if token.start() > place and not elements[stack[-1]].out:
            pieces.append((unescape(html[place : token.start()]), elements[stack[-1]].links > 0))
        place = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag not in INLINE:
            if tag == "br":
                pieces.append((" ", False))
                continue
            end_block()
        if token[2]:
            close_until(tag)
        elif tag not in VOID:
            if tag in ENDED_BY_SAME:
                close_until(tag, ENDED_BY_SAME[tag])
            if tag not in INLINE:
                close_until("p", ("table", "article", "div", "section", "blockquote", "li", "td"))
            elements.append(_open(tag, token[4], stack[-1], elements))
            stack.append(len(elements) - 1)
            open_tags[tag] += 1
    if not elements[stack[-1]].out:
        pieces.append((unescape(html[place:]), elements[stack[-1]].links > 0))
    end_block()
    _leave_out_beside(elements, blocks)
    return elements, [b for b in blocks if not elements[b.element].out]


def main_text(html: str) -> str:
    """Text of the best-scored element, or the whole article around it, and of its siblings that read like it."""
    elements, blocks = read_tree(html)
    for block in blocks:
        size = len(block.text)
        points = (1 + sum(map(block.text.count, ",،、，")) + min(size / 100, 3)) * (1 - min(block.link_chars / size, 1))
        at, share = elements[block.element].parent if elements[block.element].tag not in ("article", "main") else block.element, 1.0
        while at >= 0:
            elements[at].score += points * share
            at, share = elements[at].parent, share / 2 if share == 1 else share / 3
        at = block.element
        while at >= 0:
            elements[at].chars += size
            elements[at].link_chars += block.link_chars
            at = elements[at].parent
    full = [i for i, e in enumerate(elements) if e.chars]
    if not full:
        return ""
    worth = lambda e: e.score * (1 - e.link_density())
    best = max(full, key=lambda i: (worth(elements[i]), -i))
    least = max(10, worth(elements[best]) / 5)
    around = [best]
    while elements[around[-1]].parent >= 0:
        around.append(elements[around[-1]].parent)
    whole = [i for tag in ("main", "article") for i in around if elements[i].tag == tag]
    best = whole[-1] if whole else best
    # Without an article or main element, its parts may lie side by side under the heading's own parent.
    title = next((i for i in full if elements[i].tag == "h1"), None)
    if not whole and title in range(best) and elements[title].parent in around:
        best = around[max(around.index(elements[title].parent) - 1, 0)]
    kept = {best}
    for i in full:
        near = elements[i]
        if near.parent == elements[best].parent and near.parent >= 0 and i != best:
            alike = worth(near) >= least
            reads = near.link_density() < 0.25 and (not whole or near.tag == "p" and near.chars > 80)
            if alike or reads or near.tag == "h1":
                kept.add(i)
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = i in kept or (element.parent >= 0 and inside[element.parent])
    return " ".join(b.text for b in blocks if inside[b.element])


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; all other columns but the page's source are kept.

    Menus, headers, footers, side columns, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Character references are decoded, white
    space in a block becomes one blank, and blocks are joined by one.  A null or
    empty page has an empty text; an existing column ``text`` is replaced.
    """
    rows = pages.select(F.col(html_column).cast("string").alias("_html"), *[c for c in pages.columns if c not in (html_column, "text")])
    schema = StructType([*rows.schema.fields[1:], StructField("text", StringType())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [main_text(html or "") for html in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(extract, schema)
