"""Main text of web pages by tag-path ratios.

The text nodes of a page are grouped by their path of tags from the root.
Paragraphs of an article share a path that carries much text and punctuation
per node; menus and notices do not.  The ratios are smoothed over the page,
fused and compared with their own spread to choose the content paths.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, declarations and tags.  What the page does not close reaches to its end.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟।]")

#: Elements whose content is no text of the page.
_RAW = {"script", "style", "textarea", "title", "iframe", "noframes", "xmp"}
_HIDDEN = _RAW | {"head", "template", "noscript", "svg", "math", "object", "select", "button", "canvas", "audio", "video"}
#: Elements, and words in class, id or role, that mark page furniture.
_FURNITURE = _HIDDEN | {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
_FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "consent", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "replies", "reply", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run within a line; all others part blocks.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: An opening tag ends these open elements (their end tags are optional).
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Block elements on a path; those nested deeper count as part of the last one.
DEPTH = 100
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class Block(NamedTuple):
    """One block of text: tag names of the block elements around it, which
    elements of the page those are, whether page furniture holds it, and which
    elements around it have names that suggest furniture."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    furniture: bool
    named: tuple[int, ...]
    text: str


class _Open(NamedTuple):
    """An open element, with what it and the elements around it mean for a block."""

    name: str
    path: tuple[str, ...] = ()
    elements: tuple[int, ...] = ()
    furniture: bool = False
    named: tuple[int, ...] = ()
    in_article: bool = False
    nearest: int = 0  # place of the innermost block element on the stack


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in page order, with character references decoded.

    The page is read once from start to end, however its tags are nested.
    """
    blocks: list[Block] = []
    stack = [_Open("")]  # the page itself, which no tag closes
    opened: Counter[str] = Counter()
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            top = stack[-1]
            blocks.append(Block(top.path, top.elements, top.furniture, top.named, text))

    def close(upto: int) -> None:
        if stack[-1].nearest >= upto:
            end_block()
        opened.subtract(element.name for element in stack[upto:])
        del stack[upto:]

    at = 0
    while at < len(page):
        tag = _MARKUP.search(page, at)
        if tag is None:
            parts.append(page[at:])
            break
        parts.append(page[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            if opened[name] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name))
            continue
        if name == "br" or name == "hr":
            parts.append(" ")
        if name in _VOID:
            continue
        inline = name in _INLINE
        if not inline:
            ends = _ENDS.get(name, set()) | {"p"}
            i = stack[-1].nearest
            while i and stack[i].name not in ends and stack[i].name in _ENDS:
                i = stack[i - 1].nearest
            if i and stack[i].name in ends:
                close(i)
            end_block()
        if name in _RAW:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        names = {w for m in _NAMES.finditer(tag[3]) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
        top = stack[-1]
        own = {"header"} if top.in_article else set()  # an article's header holds its headline
        root = name in ("html", "body", "main", "article")
        named = not root and not names.isdisjoint(_FURNITURE_NAMES - own)
        on_path = not inline and len(top.path) < DEPTH
        stack.append(
            _Open(
                name,
                (*top.path, name) if on_path else top.path,
                (*top.elements, at) if on_path else top.elements,
                top.furniture or name in _FURNITURE - own,
                (*top.named, at) if named and len(top.named) < DEPTH else top.named,
                top.in_article or name in ("article", "main"),
                top.nearest if inline else len(stack),
            )
        )
        opened[name] += 1
    end_block()
    return blocks


def path_ratios(blocks: list[Block]) -> np.ndarray:
    """Fused ratio of each block: text per node and punctuation per node of its
    path, each smoothed over the neighbouring blocks."""
    length, marks, nodes = {}, {}, {}
    for path, *_, text in blocks:
        length[path] = length.get(path, 0) + len(text)
        marks[path] = marks.get(path, 0) + len(_PUNCTUATION.findall(text))
        nodes[path] = nodes.get(path, 0) + 1
    text_ratio = np.array([length[p] / nodes[p] for p, *_ in blocks])
    mark_ratio = np.array([marks[p] / nodes[p] for p, *_ in blocks])
    kernel = np.array([1.0, 2.0, 1.0])
    weight = np.convolve(np.ones(len(blocks)), kernel)[1:-1]
    smooth = lambda x: np.convolve(x, kernel)[1:-1] / weight
    return smooth(text_ratio) * (1 + smooth(mark_ratio))


def _without_furniture(blocks: list[Block], ratios: np.ndarray) -> list[bool]:
    """Whether each block is free of page furniture.

    A name marks an element as furniture only if the page has content without it:
    text of high ratio, and at least a tenth as much as the element holds.
    """
    held: dict[int, int] = {}
    for b in blocks:
        for element in () if b.furniture else b.named:
            held[element] = held.get(element, 0) + len(b.text)
    bar, kept = min(ratios.std(), ratios.max()) if len(blocks) else 0.0, set()
    free = lambda: [not b.furniture and kept.issuperset(b.named) for b in blocks]
    content = lambda: sum(len(b.text) for b, f, r in zip(blocks, free(), ratios, strict=True) if f and r >= bar)
    left = content()
    for element in sorted(held):  # outer elements first
        if left * 10 < held[element]:
            kept.add(element)
            left = content()
    return free()


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by line feeds.

    Paths whose fused ratio exceeds the spread of the page's ratios are
    content.  The innermost element that holds them all is the article, and
    its headings and short paragraphs belong to it as well.  Page furniture
    never does.  Null, empty and text-free pages give an empty string.
    """
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    open_to = _without_furniture(blocks, ratios)
    free = [b for b, is_free in zip(blocks, open_to, strict=True) if is_free]
    if not free:
        return ""
    best: dict[tuple[str, ...], float] = {}
    for block, ratio, is_free in zip(blocks, ratios, open_to, strict=True):
        if is_free:
            best[block.path] = max(best.get(block.path, 0.0), float(ratio))
    bar = min(float(ratios.std()), max(best.values()))
    chosen = {path for path, ratio in best.items() if ratio >= bar and not _HEADINGS & set(path)} or set(best)
    # Of equal paths in different elements, those with the most text lead.
    content = [b for b in free if b.path in chosen]
    top = max(content, key=lambda b: len(b.text))
    near = [b for b in content if len(b.text) * 4 >= len(top.text)]
    depth = 0
    while all(len(b.elements) > depth + 1 and b.elements[depth] == top.elements[depth] for b in near):
        depth += 1
    # One long paragraph must not shut out the others: an enclosing article counts
    # whole, and so does an element below the body with further content.
    marked = [i for i, name in enumerate(top.path[:depth], 1) if name in ("article", "main")]
    if marked:
        depth = marked[-1]
    else:
        branch = next((i for i, name in enumerate(top.path[:depth], 1) if name not in ("html", "body")), depth)
        inside = [b for b in content if b.elements[:branch] == top.elements[:branch]]
        while depth > branch and any(b.elements[:depth] != top.elements[:depth] for b in inside):
            depth -= 1
    article = top.elements[:depth]
    if set(top.path[:depth]) <= {"html", "body"}:  # no element of its own
        free = [b for b in free if b.path in chosen or b.path[-1:] == ("p",) or _HEADINGS & set(b.path)]
    return "\n".join(b.text for b in free if b.elements[:depth] == article)


def extract_text(pages: DataFrame, page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with ``out``: the main text of each whole page, empty if none."""

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(main_text, na_action=None).astype(str)

    return pages.withColumn(out, extract(F.col(page)))
