"""Main text of web pages, by comparing each page with the nearest one of its site.

Pages of a site share their frame: menus, notices, footers.  Pages are sorted by
host and path, and each is compared with the neighbour of the same host whose path
has more in common with its own.  Lines that both show in the same order (their
longest common subsequence) belong to the frame and go.  Elements that say what
they are (``nav``, ``footer``, a class named ``ad``) go in any case, and the text of
an ``article`` or ``main`` element stays, so that a copied article isn't taken for
a frame.  Text outside such elements stays unless the neighbour shares it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from callgrid.llm.ordered import in_order, plan_blocks, with_neighbours

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b.*?(?:</\1\s*>|\Z)"
    r"|<(title|textarea|noscript|template|iframe|svg|select|object)\b.*?</\2\s*>"
    r"""|<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?(?P<odd>[a-z][\w:-]*)[^>]*>|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements that are never part of an article.
FRAME = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head"}
# Elements that hold the article, and those that names don't disqualify.
ARTICLE = {"article", "main"}
WHOLE_PAGE = {"html", "body", "main"}
# Class, id and role names of elements that hold something else.
# Names such as has-sidebar or no-ads tell what stands beside an element, not what is in it.
FRAME_NAME = re.compile(
    r"(?!(?:.*[-_])?(?:has|no|with|without)[-_])(?:.*[-_])?(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|"
    r"alert|sidebar|complementary|menu|navigation|nav|navbar|breadcrumbs?|masthead|footer|contentinfo|"
    r"comments?|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|"
    r"subscribe|signup|login|popup|modal|overlay|pagination|pager)(?:[-_].*)?", re.IGNORECASE)
# Inline elements: everything else begins and ends a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn",
    "em", "font", "i", "img", "input", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var",
    "wbr"}
SPACED = {"br", "td", "th", "img", "input"}


def is_frame(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article, by its own account."""
    if name in FRAME or name == "header" and not in_article:
        return True
    if name in WHOLE_PAGE or not attributes:
        return False
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).split()
    if name == "article":
        return any(n.lower() in ("comment", "reply", "teaser", "ad") for n in names)
    return any(map(FRAME_NAME.fullmatch, names))


def text_blocks(html: str | None) -> list[tuple[str, bool]]:
    """The page's blocks of text outside frame elements, and whether each stands in
    an article element."""
    html, blocks, parts = html or "", [], []
    articles, skipping, depth, at = 0, None, 0, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, articles > 0))
        parts.clear()

    for token in TOKEN.finditer(html):
        if skipping is None:
            parts.append(html[at:token.start()])
        at = token.end()
        name = (token["name"] or token["odd"] or "").lower()
        if not name:
            continue
        ends = bool(token["end"]) or html.startswith("</", token.start())
        attributes = token["attributes"] or ""
        if skipping is not None:
            if name == skipping:
                depth += -1 if ends else 1
            # An element that was never closed ends with what holds the article.
            lost = name in ARTICLE and (articles > 0 if ends else not articles and not any(
                in_article for _, in_article in blocks) and not is_frame(name, attributes, False)
                and skipping not in ("section", "ul", "ol"))
            if depth > 0 and not lost and name != "body":
                continue
            skipping = None
            if not lost:
                continue
        if name in INLINE and not (not ends and is_frame(name, attributes, articles > 0)):
            if name in SPACED:
                parts.append(" ")
            continue
        close_block()
        if not ends and not attributes.endswith("/") and is_frame(name, attributes, articles > 0):
            skipping, depth = name, 1
        elif name in ARTICLE:
            articles = max(0, articles + (-1 if ends else 1))
    if skipping is None:
        parts.append(html[at:])
    close_block()
    return blocks


def common_lines(left: list[str], right: list[str]) -> set[int]:
    """Places in ``left`` of a longest common subsequence with ``right``.

    Equal lines at both ends are matched first.  For the rest, a number for each line of
    ``left`` has a bit for each line of ``right``, which is 0 where the subsequence of all
    lines so far grows; so repeated lines cost no more than others.
    """
    most = min(len(left), len(right))
    first = next((i for i in range(most) if left[i] != right[i]), most)
    last = next((i for i in range(most - first) if left[-1 - i] != right[-1 - i]), most - first)
    found = {*range(first), *range(len(left) - last, len(left))}
    middle, other = left[first:len(left) - last], right[first:len(right) - last]
    places = dict.fromkeys(middle, 0)
    for place, line in enumerate(other):
        if line in places:
            places[line] |= 1 << place
    every = (1 << len(other)) - 1
    same, states = every, [every]
    for line in middle:
        met = same & places[line]
        same = (same + met | same - met) & every
        states.append(same)
    row, column = len(middle), len(other)
    while row and column:
        if states[row] >> column - 1 & 1:
            column -= 1
        else:
            row -= 1
            if states[row] >> column - 1 & 1:
                found.add(first + row)
                column -= 1
    return found


def main_text(blocks: list[tuple[str, bool]], near: list[tuple[str, bool]] | None) -> str:
    """What is left of a page without the frame it shares with the ``near`` page."""
    lines = [line for line, _ in blocks]
    shared = common_lines(lines, [line for line, _ in near or []])
    own = [line for i, (line, in_article) in enumerate(blocks) if in_article or i not in shared]
    return "\n\n".join(own or lines)  # all shared: a copy of the page, not a frame


class Page:
    """A page with its blocks of text, for comparing it with its neighbours."""

    def __init__(self, row: tuple):
        self.block, self.own, self.host, self.path = row.block, row.own, row.host, row.path
        self.id, self.url, self.blocks = row.id, row.url, text_blocks(row.html)


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """Per page: the key, ``url`` and its main ``text``, with two newlines between blocks.

    White space in a block becomes one space, and character references are
    decoded.  Pages without text, null ones included, have an empty text.  A page
    that is alone on its host, or has no URL, keeps all lines outside frame
    elements.  Repeated rows stay.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://)?([^/?#]*)(.*)$"
    placed = pages.select(
        F.lower(F.regexp_extract(address, parts, 1)).alias("host"),
        F.regexp_extract(address, parts, 2).alias("path"),
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("page"),
        F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    keys = ["host", "path", "page"]
    sorted_pages = in_order(placed, keys, ["html"], plan_blocks(placed.select(*keys)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pages = (Page(row) for batch in batches for row in batch.itertuples(index=False))
        found = []
        for before, page, after in with_neighbours(pages):
            near = [n for n in (before, after) if n is not None and page.host and n.host == page.host]
            near = max(near, key=lambda n: len(commonprefix((n.path, page.path))), default=None)
            found.append((page.id, page.url, main_text(page.blocks, near and near.blocks)))
            if len(found) == 1000:
                yield pd.DataFrame(found, columns=["id", "url", "text"])
                found = []
        yield pd.DataFrame(found, columns=["id", "url", "text"])

    id_type = placed.schema["id"].dataType.simpleString()
    texts = sorted_pages.mapInPandas(compare, f"id {id_type}, url string, text string")
    return texts.select(F.col("id").alias(key), "url", "text")
