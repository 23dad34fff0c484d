"""The main text of web pages, by the best-scoring stretch of a page.

A page is a row of words and tags.  Words score above zero and tags below; one pass
finds the contiguous stretch with the largest sum, which is where the running text
is.  The main text is all of the element that holds this stretch, so that headings,
lists and tables around the running text belong to it.  How much a tag costs, and what words are worth inside which element, is learned
from pages that mark their main text themselves with an article or main element.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never part of the main text.
ALWAYS_FURNITURE = frozenset(
    "script style noscript template head title nav button select option textarea iframe object svg canvas audio video "
    "dialog menu".split())
#: Elements that aren't part of it either, unless they hold it all.
FURNITURE = frozenset("header footer aside form".split())
#: Names that mark furniture of any element, as a whole class, id or role.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising promo promos promotion sponsor sponsored sponsors cookie cookies "
    "consent notice notices banner alert popup modal overlay newsletter subscribe subscription sidebar widget widgets "
    "share sharing social related recommended recommendations menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination pager footer header masthead toolbar search login hidden contentinfo complementary".split())
#: The same for what readers have written.
COMMENT_NAMES = frozenset("comment comments respond replies disqus".split())
#: Words that come with the names above, as in ``site-header`` or ``related-posts``.
COMPANIONS = frozenset(
    "site page main top bottom left right global primary secondary list box area bar wrapper wrap container block inner "
    "slot unit item items link links post posts articles stories form thread section".split())
#: Elements that stand within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that are parts of a text and don't hold a whole one.
TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption colgroup thead tbody tfoot tr td th pre blockquote "
    "figure figcaption address details summary center".split())
#: Elements by which a page marks its own main text.
MARKED = frozenset(("article", "main"))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.IGNORECASE)
_HIDDEN_BY_VALUE = re.compile(
    r"""(?:^|\s)(?:style\s*=\s*(?:"[^"]*|'[^']*)display\s*:\s*none|aria-hidden\s*=\s*["']?true)""", re.IGNORECASE)
_VALUES = re.compile(r""""[^"]*"|'[^']*'""")


@dataclass(frozen=True)
class Item:
    """A tag, or a run of text with the element around it.  Elements are numbered in order."""

    name: str
    text: str | None = None
    furniture: bool = False
    marked: bool = False
    element: int = 0
    parent: int = -1


def _named(attributes: str, names: frozenset[str]) -> bool:
    """Whether a class, id or role is one of ``names``, perhaps with companions."""
    for value in _NAMES.findall(attributes):
        for name in "".join(value).lower().split():
            parts = set(name.replace("_", "-").split("-"))
            # ``section-header`` heads a part of the text
            if parts & names and parts <= names | COMPANIONS and parts != {"section", "header"}:
                return True
    return False


def _furniture(name: str, attributes: str, marked: bool) -> str:
    """Why an element isn't part of the main text: ``always``, ``mostly`` (unless it holds one), or not at all."""
    if name in ALWAYS_FURNITURE or attributes and (
            _HIDDEN.search(_VALUES.sub("", attributes)) or _HIDDEN_BY_VALUE.search(attributes)
            or name not in MARKED and _named(attributes, COMMENT_NAMES)):
        return "always"
    if name == "header" and marked:
        return ""
    return "mostly" if name in FURNITURE or attributes and name not in ("body", "html", *MARKED) \
        and _named(attributes, FURNITURE_NAMES) else ""


def read_page(html: str) -> list[Item]:
    """The tags and texts of a page in order.  Closing tags close what was left open inside.

    An element that only looks like furniture isn't if it holds an article or main element.
    """
    read: list[tuple[str, str | None, int]] = []
    why, marks, parents = [""], [False], [-1]
    stack = [("body", 0)]
    done = 0
    for match in _TOKEN.finditer(html):
        if match.start() > done:
            read.append((stack[-1][0], html[done:match.start()], stack[-1][1]))
        done = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if match[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            read.append((name, None, stack[at or -1][1]))
            if at:
                del stack[at:]
            continue
        parent, element = stack[-1][1], len(parents)
        why.append(_furniture(name, match[4], marks[parent]))
        marks.append(marks[parent] or name in MARKED)
        parents.append(parent)
        read.append((name, None, element))
        if name in MARKED and not why[element]:
            around = [parent]
            while around[-1]:
                around.append(parents[around[-1]])
            if all(why[e] != "always" for e in around):
                why = ["" if e in around else reason for e, reason in enumerate(why)]
        if name not in VOID and not match[4].endswith("/"):
            stack.append((name, element))
    if done < len(html):
        read.append((stack[-1][0], html[done:], stack[-1][1]))
    left_out = [False]
    for element in range(1, len(parents)):
        left_out.append(bool(why[element]) or left_out[parents[element]])
    return [Item(name, text, left_out[e], marks[e], e, parents[e]) for name, text, e in read]


@dataclass(frozen=True)
class Weights:
    """What a word is worth by the element around it, and a tag by its name."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def score(self, item: Item) -> float:
        if item.furniture:  # left out anyway, so it doesn't part what is around it
            return 0.0
        if item.text is None:
            return self.tags.get(item.name, -1.0) if item.name not in INLINE else 0.0
        return len(item.text.split()) * self.words.get(item.name, 1.0)


def _whole_element(items: list[Item], first: Item, last: Item) -> Iterator[Item]:
    """The items of the element that holds the text from ``first`` to ``last``.

    That is the outermost element that marks main text, if they are in one, or else the
    nearest common one that isn't just a part of a text.  Elements of the same name beside
    that one belong to the text too if most of their words aren't links.
    """
    around = {0: ("body", False, -1)}
    for item in items:
        if item.text is None:
            around.setdefault(item.element, (item.name, item.marked, item.parent))
    above, at = set(), first.element
    while at >= 0:
        above.add(at)
        at = around[at][2]
    at = last.element
    while at not in above or at and (around[at][0] in TEXT_BLOCKS or around[at][0] in INLINE):
        at = around[at][2]
    while around[at][1]:
        outer = around[at][2]
        if not around[outer][1]:
            break
        at = outer
    inside = {at}
    if at and not around[at][1]:
        inside |= _like_sections(items, around, at)
    for item in items:
        if item.parent in inside:
            inside.add(item.element)
        if item.element in inside:
            yield item


def _like_sections(items: list[Item], around: dict[int, tuple[str, bool, int]], chosen: int) -> set[int]:
    """Elements beside ``chosen`` with its name that hold text rather than links."""
    beside = {e for e, (name, _, parent) in around.items() if (name, parent) == (around[chosen][0], around[chosen][2])}
    holder, words = {}, dict.fromkeys(beside, 0)
    for item in items:
        if item.element not in holder:
            holder[item.element] = item.element if item.element in beside else holder.get(item.parent)
        if item.text is not None and not item.furniture and holder[item.element] is not None:
            words[holder[item.element]] += len(item.text.split()) * (-1 if item.name == "a" else 1)
    return {e for e, count in words.items() if count > 0}


def main_text(html: str | None, weights: Weights) -> str:
    """The blocks of the element with the best stretch, joined by two line feeds; empty if there is none.

    Character references are decoded, and white space within a block is one space.
    """
    items = read_page(html or "")
    best = total = 0.0
    begin, stretch = 0, (0, 0)
    for i, item in enumerate(items):
        total += weights.score(item)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, stretch = total, (begin, i + 1)
    blocks, block = [], []
    for item in _whole_element(items, items[stretch[0]], items[stretch[1] - 1]) if best else ():
        if item.text is not None:
            if not item.furniture:
                block.append(item.text)
        elif item.name == "br":
            block.append(" ")
        elif item.name not in INLINE:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    return "\n\n".join(b for b in (" ".join(unescape(x).split()) for x in blocks) if b)


def _count_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for html in batch["html"]:
            for item in read_page(html):
                if not item.furniture and len(item.name) < 20:
                    words = item.text is not None
                    # the marking tags themselves bound the main text, so they count as outside
                    inside = item.marked and (words or item.name not in MARKED)
                    rows.append((item.name, words, inside, len(item.text.split()) if words else 1))
        yield pd.DataFrame(rows, columns=["name", "words", "inside", "n"]) \
            .groupby(["name", "words", "inside"], as_index=False)["n"].sum()


def learn_weights(pages: DataFrame, max_pages: int = 5000) -> Weights:
    """Weights from the pages that mark their main text, about ``max_pages`` of them, chosen by a hash.

    A weight is the logarithm of how much more often a word or tag lies inside the
    marked text than outside.  Words are worth 0.2 to 1, so that prose counts
    wherever it is; a tag costs 0.1 to 25.  Without a marked page, each word is
    worth 1 and each tag costs 1.
    """
    marked = pages.select("html").filter(F.col("html").rlike(r"(?i)<(?:article|main)[\s>]"))
    share = max_pages / max(1, marked.count())
    counts = marked.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000) \
        .mapInPandas(_count_pages, "name string, words boolean, inside boolean, n long") \
        .groupBy("name", "words").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
                                      F.sum("n").alias("n")) \
        .orderBy(F.desc("n")).limit(1000).collect()
    odds = {(r["name"], r["words"]): float(np.log((r["inside"] + 1) / (r["n"] - r["inside"] + 1))) for r in counts}
    return Weights({name: min(1.0, max(0.2, x)) for (name, words), x in odds.items() if words},
                   {name: min(-0.1, max(-25.0, x - 1)) for (name, words), x in odds.items() if not words})


def extract_text(html: Column, weights: Weights) -> Column:
    """The main text of each whole page; empty for a null page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    # Not to be run again for a filter on its result.
    return extract.asNondeterministic()(html)
