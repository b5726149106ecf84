"""Main text of web pages from flat text blocks, chosen by a small decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.batches import pieces

# Elements whose content is never text of the page.
_RAW = {"script", "style"}
_HIDDEN = {"title", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
_CHROME = {"nav", "aside", "footer", "menu", "dialog"}
_MAIN = {"article", "main"}
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# A class, id or role names furniture if all its parts are known and one of them is furniture: site-footer
# and comment-list do, no-sidebar and elementor-widget-container don't.
_CHROME_NAMES = re.compile(
    r"ads?|advert\w*|breadcrumbs?|comments?|cookies?|disqus|footer|nav(?!y)\w*|newsletter|promo\w*|related|replies|share|sharing|social|"
    r"sponsor\w*|subscribe")
_LAYOUT_NAMES = re.compile(r"banner|header|masthead|menu|modal|notices?|popup|sidebar|toolbar|widget")
_PLACE_NAMES = re.compile(
    r"(?!no|is|on)[a-z]{1,2}|\d*|area|articles?|bar|block|body|bottom|box|buttons?|consent|container|content|entry|first|form|global|icons?|inner|"
    r"items?|left|links?|list|main|media|meta|mobile|page|posts?|primary|readers?|respond|right|secondary|section|signup|site|slot|sticky|thread|top|"
    r"unit|widgets|wrap|wrapper")
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-]|-?body)", re.I)
# A quote begins a value only after an equals sign: elsewhere, as in title=it's, it is a character.
_ATTRIBUTES = r"""((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)"""
_TAG = re.compile(rf"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*){_ATTRIBUTES}(?:>|$)", re.S)
_HIDDEN_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(/?)({'|'.join(sorted(_HIDDEN))})(?=[\s/>]){_ATTRIBUTES}>", re.S | re.I)
_BLOCK_TAG = re.compile(
    r"</?(?:address|article|aside|blockquote|body|center|dd|details|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|li|main|menu|nav|"
    r"ol|p|pre|section|table|tbody|td|tfoot|th|thead|tr|ul)(?=[\s/>])", re.I)
_UNSEEN = re.compile(r"display\s*:\s*none|(?:^|\s)hidden(?=[\s=/]|$)", re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Element(NamedTuple):
    """A block-level element: its parent's number, whether it or one around it is furniture, whether it
    looks like furniture but may be a wrapper of the whole page, whether it or one around it
    is for the main text (2 in an article, else 1 or 0), how surely it holds the page's main text itself (2, 1 or 0), and
    whether it is a form."""

    parent: int
    chrome: bool
    layout: bool
    main: int
    rank: int
    form: bool


class Block(NamedTuple):
    """Text between two block-level tags: its words, those of them in links, and whether it
    stands in an element for page furniture or for the main text."""

    text: str
    words: int
    linked: int
    chrome: bool
    main: int


@lru_cache(maxsize=10_000)
def _named_furniture(names: str) -> tuple[bool, bool]:
    """Whether one of the class names stands for furniture, and whether one stands for
    furniture that can also be the layout around a page's main text."""
    chrome = layout = False
    for name in names.lower().split():
        parts = re.split(r"[_-]+", name)
        if name in {"entry-header", "post-header", "article-header"}:
            continue
        sure, maybe = ([bool(known.fullmatch(p)) for p in parts] for known in (_CHROME_NAMES, _LAYOUT_NAMES))
        if all(a or b or _PLACE_NAMES.fullmatch(p) for a, b, p in zip(sure, maybe, parts, strict=True)):
            chrome |= any(sure)
            layout |= any(maybe)
    return chrome, layout


def _wrappers(elements: list[Element], words: list[int]) -> set[int]:
    """The elements around the page's main element, which is the article or main element with the most `words`
    outside links; without one, the element named so; without that, a form with most of the page's words."""

    def around(i: int) -> Iterator[int]:
        while i:
            yield i
            i = elements[i].parent

    words = words.copy()
    for i in range(len(elements) - 1, 0, -1):
        words[elements[i].parent] += words[i]
    for rank in (2, 1):
        inside = [i for i, e in enumerate(elements) if e.rank == rank and not e.chrome]
        if inside:
            break
    else:
        inside = [i for i, e in enumerate(elements) if e.form and not e.chrome and 2 * words[i] > words[0]]
    if not inside:
        return set()
    at = max(inside, key=words.__getitem__)
    # A main element can hold the article in a wrapper of its own.
    for i in inside:
        if i > at and 2 * words[i] > words[at] and at in around(i):
            at = i
    return set(around(at))


def _hidden_ends(page: str) -> dict[int, int]:
    """Where each hidden element that has a closing tag ends, by its start."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for tag in _HIDDEN_TAG.finditer(page):
        if tag[3]:
            starts = opened.setdefault(tag[3].lower(), [])
            if not tag[2]:
                if not (tag[3].lower() == "svg" and tag[4].endswith("/")):
                    starts.append(tag.start())
            elif starts:
                ends[starts.pop()] = tag.end()
    return ends


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order. Unclosed and stray tags are tolerated: a
    hidden element without its closing tag ends at the next block-level tag."""
    blocks: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    elements, stack = [Element(0, False, False, 0, 0, False)], [("", 0)]
    link, end, hidden_ends = False, 0, None

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((text, len(text.split()), len(html.unescape("".join(linked)).split()), stack[-1][1]))
        parts.clear()
        linked.clear()

    while tag := _TAG.search(page, end):
        text = page[end:tag.start()]
        parts.append(text)
        if link:
            linked.append(text + " ")
        end = tag.end()
        name = (tag[2] or "").lower()
        if name in _RAW and not tag[1]:
            closing = re.compile(rf"</{name}\s*>", re.I).search(page, end)
            end = closing.end() if closing else len(page)
        elif name in _HIDDEN:
            if not tag[1] and not (name == "svg" and tag[3].endswith("/")):
                if hidden_ends is None:
                    hidden_ends = _hidden_ends(page)
                following = None if tag.start() in hidden_ends else _BLOCK_TAG.search(page, end)
                end = hidden_ends.get(tag.start(), following.start() if following else len(page))
        elif name == "a":
            link = not tag[1]
        elif name == "br":
            parts.append(" ")
        elif name and name not in _INLINE:
            close()
            link = False
            if tag[1]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
                if at is not None:
                    del stack[at:]
                continue
            # The next block ends a paragraph, the next item of the same list an item.
            if stack[-1][0] == "p":
                stack.pop()
            if name == "li":
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in {"li", "ul", "ol", "menu"}), 0)
                if stack[at][0] == "li":
                    del stack[at:]
            if name not in _VOID and (name not in {"p", "li"} or "=" in tag[3] or "hidden" in tag[3]):
                around = elements[stack[-1][1]]
                named = " ".join(filter(None, (v for m in _NAMED.findall(tag[3]) for v in m)))
                chrome, layout = _named_furniture(named) if name not in {"body", "head", "html", *_MAIN} else (False, False)
                chrome |= name in _CHROME or bool(_UNSEEN.search(tag[3]))
                layout |= name == "form" or (name == "header" and not around.main)
                own = name not in {"p", "li"} and bool(_MAIN_NAMES.search(named))
                rank = 0 if layout else 2 if name in _MAIN else int(own)
                elements.append(Element(stack[-1][1], around.chrome or chrome, layout, max(around.main, 2 if name == "article" else int(own or name in _MAIN)), rank, name == "form"))
                stack.append((name, len(elements) - 1))
    parts.append(page[end:])
    close()
    furniture = [e.chrome for e in elements]
    if any(e.layout for e in elements):
        own_words = [0] * len(elements)
        for _, words, links, at in blocks:
            own_words[at] += max(words - links, 0)
        wrappers = _wrappers(elements, own_words)
        for i, e in enumerate(elements):
            furniture[i] |= furniture[e.parent] or (e.layout and i not in wrappers)
    return [Block(text, words, links, furniture[at], elements[at].main) for text, words, links, at in blocks]


# Labelled blocks: words and per cent of them in links, for the block before, the block itself
# and the one after; whether it stands in page furniture; 2 in an article, 1 in another main element; 1 for main text.
LABELLED = np.array([
    [0, 0, 1, 100, 1, 100, 1, 0, 0], [1, 100, 1, 100, 1, 100, 1, 0, 0], [1, 100, 2, 100, 8, 0, 1, 0, 0], [2, 100, 8, 0, 7, 0, 1, 0, 0],
    [60, 0, 9, 0, 0, 0, 1, 0, 0], [45, 0, 12, 0, 4, 50, 1, 1, 0], [80, 0, 30, 0, 25, 0, 1, 1, 0], [12, 0, 40, 5, 3, 0, 1, 1, 0],
    [3, 0, 55, 0, 60, 0, 1, 0, 0], [8, 0, 7, 0, 50, 0, 0, 1, 1], [7, 0, 50, 0, 70, 0, 0, 1, 1], [50, 0, 1, 0, 1, 0, 0, 1, 1],
    [1, 0, 1, 0, 40, 2, 0, 1, 1], [40, 0, 90, 3, 9, 0, 0, 1, 1], [70, 0, 20, 30, 60, 0, 0, 1, 1], [90, 0, 4, 0, 0, 0, 0, 1, 1],
    [50, 0, 5, 100, 4, 100, 0, 1, 0], [5, 100, 4, 100, 6, 100, 0, 1, 0], [4, 100, 6, 100, 10, 0, 0, 1, 0], [30, 0, 3, 100, 45, 0, 0, 1, 1],
    [0, 0, 2, 100, 3, 100, 0, 0, 0], [3, 100, 2, 0, 4, 100, 0, 0, 0], [4, 100, 6, 0, 3, 100, 0, 0, 0], [2, 100, 3, 100, 40, 0, 0, 0, 0],
    [3, 100, 45, 0, 60, 0, 0, 0, 1], [45, 0, 60, 5, 8, 0, 0, 0, 1], [60, 0, 8, 0, 35, 0, 0, 0, 1], [9, 0, 25, 0, 30, 10, 0, 0, 1],
    [35, 0, 5, 0, 0, 0, 0, 0, 0], [60, 0, 4, 100, 3, 100, 0, 0, 0], [0, 0, 6, 0, 50, 0, 0, 0, 1], [40, 0, 20, 80, 12, 90, 0, 0, 0],
    [2, 100, 3, 0, 2, 0, 0, 0, 0], [3, 0, 2, 0, 5, 0, 0, 0, 0], [0, 0, 30, 0, 0, 0, 0, 0, 1], [5, 0, 18, 0, 22, 0, 0, 0, 1],
    [1, 100, 9, 0, 8, 0, 1, 0, 0], [1, 100, 3, 0, 12, 0, 1, 0, 0], [2, 100, 25, 0, 2, 0, 1, 0, 0], [90, 0, 14, 0, 0, 0, 1, 0, 0],
    [2, 0, 20, 0, 0, 0, 1, 0, 0], [1, 0, 6, 0, 0, 0, 1, 0, 0], [30, 0, 70, 0, 80, 0, 1, 1, 0], [70, 0, 80, 0, 30, 0, 1, 1, 0],
    [9, 0, 8, 0, 1, 0, 0, 1, 1], [9, 0, 12, 0, 2, 0, 0, 1, 1], [12, 0, 2, 0, 7, 0, 0, 1, 1], [7, 0, 1, 0, 1, 0, 0, 1, 1],
    [1, 0, 1, 0, 9, 0, 0, 1, 1], [1, 0, 30, 0, 20, 0, 0, 1, 1], [20, 0, 3, 0, 12, 0, 0, 1, 1], [8, 0, 70, 0, 10, 0, 0, 1, 1],
    [80, 0, 120, 0, 200, 0, 0, 1, 1], [200, 0, 80, 0, 14, 0, 0, 1, 1], [3, 0, 2, 0, 2, 0, 0, 1, 1], [0, 0, 9, 0, 40, 0, 0, 1, 1],
    [25, 0, 40, 0, 5, 100, 0, 1, 1], [5, 100, 30, 0, 25, 0, 0, 1, 1], [9, 0, 1, 0, 12, 0, 0, 1, 1], [0, 0, 4, 0, 3, 0, 0, 1, 1]])
# In an article, the same blocks are all text but for furniture, lists of links included.
_IN_MAIN = LABELLED[LABELLED[:, 7] == 1]
LABELLED = np.vstack([LABELLED, np.column_stack([_IN_MAIN[:, :7], np.full(len(_IN_MAIN), 2), _IN_MAIN[:, 6] == 0])])


def grow_tree(rows: np.ndarray, depth: int = 6) -> tuple | int:
    """A decision tree (column, border, tree up to it, tree above) by Gini impurity; the last column
    is the label."""
    label = rows[:, -1]
    if depth == 0 or label.min() == label.max():
        return int(2 * label.sum() > len(label))
    best = None
    for column in range(rows.shape[1] - 1):
        for border in np.unique(rows[:, column])[:-1]:
            low = rows[:, column] <= border
            impurity = sum(p.sum() * (1 - p.mean()) for p in (label[low], label[~low]))
            if best is None or impurity < best[0]:
                best = (impurity, column, border)
    if best is None:
        return int(2 * label.sum() > len(label))
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow_tree(rows[low], depth - 1), grow_tree(rows[~low], depth - 1)


@lru_cache(maxsize=1)
def _tree() -> tuple | int:
    return grow_tree(LABELLED)


def main_text(page: str) -> str:
    """The blocks that the tree takes for main text, joined by an empty line."""
    blocks, kept = text_blocks(page), []
    shape = [(0, 0), *((b.words, 100 * b.linked // b.words) for b in blocks), (0, 0)]
    for i, block in enumerate(blocks):
        features = (*shape[i], *shape[i + 1], *shape[i + 2], block.chrome, block.main)
        node = _tree()
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (html) with text, the article without menus, notices, adverts, comments and markup,
    and n_chars, its length. Null and empty pages give an empty text, an empty table gives none. The column html is
    dropped; columns named text or n_chars are replaced."""
    pages = pages.drop("text", "n_chars").withColumn("html", F.col("html").cast("string"))
    names = [c for c in pages.columns if c != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = [main_text(p) for p in pc.fill_null(batch.column("html"), "").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*names, "text", "n_chars"])

    schema = pages.drop("html").withColumns({"text": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("bigint")}).schema
    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
