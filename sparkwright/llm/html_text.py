"""Main text of web pages from parser events and text-to-tag ratios."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.storage import bound_batches
from sparkwright.session import read_table

# Elements that hold no article text.
SKIPPED = frozenset("head script style noscript template nav footer aside form menu dialog button select "
                    "textarea iframe object svg canvas audio video".split())
# A class, id or role with one of these words marks something other than the article.
MARKS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies "
                  "consent notice alert popup modal overlay comment comments reply replies discussion sidebar menu nav "
                  "navbar navigation breadcrumb breadcrumbs footer masthead contentinfo complementary search share "
                  "sharing social related recommended newsletter subscribe signup login pagination".split())
# Names with these beginnings tell what an element has or lacks, not what it is.
NOT_NAMES = ("has-", "no-", "with-", "without-")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("body article main section div td header".split())
BLOCKS = CONTAINERS | frozenset("address blockquote br dd details dl dt fieldset figcaption figure footer form h1 h2 h3 "
                                "h4 h5 h6 hr li nav ol p pre summary table tbody tfoot th thead tr ul aside".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
# How much denser text in an article or main element counts.
DECLARED_WEIGHT = 2.0
SPREAD = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class Block(NamedTuple):
    """Visible text between two block tags.

    ``inside`` lists the containers around it from the outermost; ``outer`` and
    ``inner`` are the article or main elements around it, or 0.
    """

    text: str
    tags: int
    linked: int
    inside: tuple[int, ...]
    outer: int
    inner: int
    marks: tuple[int, ...]


@dataclass
class Mark:
    """An open element whose class, id or role names something other than the article."""

    number: int
    tag: str
    depth: int
    tags: int


class PageBlocks(HTMLParser):
    """Collects the blocks of visible text with their containers, marks and number of tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.tags = 0
        self.links = self.linked = 0  # open links, and characters in links of this block
        self.open: list[tuple[str, tuple[int, ...], int, int]] = [("", (), 0, 0)]
        self.containers = self.articles = self.marked = 0
        self.marks: list[Mark] = []
        self.around: list[set[int]] = []  # the marks open at each article or main element
        self.skipping, self.depth = "", 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(text, self.tags, self.linked, *self.open[-1][1:], tuple(m.number for m in self.marks)))
            self.tags = 0
        self.text.clear()
        self.linked = 0

    def end_mark(self, at: int) -> None:
        self.end_block()
        self.tags = self.marks[at].tags
        del self.marks[at:]

    def is_marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag not in ("html", "body", "article", "main") and any(
            not x.startswith(NOT_NAMES) and not MARKS.isdisjoint(x.replace("_", "-").split("-"))
            for name, value in attrs if name in ("class", "id", "role") for x in (value or "").lower().split())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipping:
            if tag != self.skipping and not (self.skipping == "head" and tag == "body"):
                return
            if tag == self.skipping and tag not in CLOSED_BY_NEXT:
                self.depth += 1
                return
            self.skipping = ""
        if self.marks and self.marks[-1].tag == tag and tag in CLOSED_BY_NEXT:
            self.end_mark(-1)
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID:
            return
        self.links += tag == "a"
        for mark in self.marks:
            mark.depth += mark.tag == tag
        if tag in SKIPPED or tag == "header" and not self.open[-1][2] or any(name == "hidden" for name, _ in attrs):
            self.end_block()
            self.skipping, self.depth = tag, 1
            for mark in self.marks:
                mark.depth -= mark.tag == tag
            return
        if self.is_marked(tag, attrs):
            self.end_block()
            self.marked += 1
            self.marks.append(Mark(self.marked, tag, 1, self.tags))
        if tag in CONTAINERS:
            self.containers += 1
            self.articles += tag == "article"
            _, inside, outer, inner = self.open[-1]
            if tag in ("article", "main"):
                outer, inner = outer or self.containers, self.containers
                self.around.append({m.number for m in self.marks})
            self.open.append((tag, (*inside, self.containers), outer, inner))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            self.depth -= tag == self.skipping
            if not self.depth:
                self.skipping = ""
            return
        self.tags += 1
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self.links = max(0, self.links - 1)
        for mark in self.marks:
            mark.depth -= mark.tag == tag
        ended = next((i for i, mark in enumerate(self.marks) if not mark.depth), None)
        if ended is not None:
            self.end_mark(ended)
        if tag in CONTAINERS:
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
            if at:
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)
            self.linked += len(data.strip()) if self.links else 0


def article_candidates(blocks: list[Block], around: list[set[int]]) -> list[Block]:
    """The blocks outside marked elements.

    A marked element that holds most of the page's text is its wrapper and
    counts as unmarked, as does one with all article and main elements inside
    (``around`` holds the marks around each).  A
    single block is no wrapper where other text lies in an article: an advert
    can be longer than a short article.
    """
    sizes, members, wrappers = Counter(), Counter(), set()
    for block in blocks:
        for mark in block.marks:
            sizes[mark] += len(block.text)
            members[mark] += 1
    inside_all = set.intersection(*around) if around else set()
    total = sum(len(block.text) for block in blocks)
    for mark, size in sizes.items():
        if mark in inside_all or 2 * size > total and (members[mark] > 1 or not around):
            wrappers.add(mark)
    return [block for block in blocks if wrappers.issuperset(block.marks)]


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one per line.

    White space inside a block becomes one space.  Elements that are not
    article text by name or by their class, id or role are left out.  Each
    block is a line with a text-to-tag ratio, which counts more in an article
    or main element.  The ratios are smoothed with a Gaussian and split into
    two clusters by an iterated threshold.  The article or main elements that
    hold a block of the dense cluster are kept whole.  Elsewhere, the innermost
    container around all dense blocks is kept whole, and so is what lies beside
    it, such as a title or a short last section, but for lists of links.
    """
    parser = PageBlocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = article_candidates(parser.blocks, parser.around)
    if not blocks:
        return ""
    ratio = np.log1p([len(b.text) / max(1, b.tags) * (DECLARED_WEIGHT if b.inner else 1) for b in blocks])
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), SPREAD / SPREAD.sum(), mode="valid")
    limit = smooth.mean()
    for _ in range(20):
        low, high = smooth[smooth < limit], smooth[smooth >= limit]
        limit = (low.mean() + high.mean()) / 2 if len(low) and len(high) else smooth.min()
    dense = smooth >= limit
    if (dense & (ratio >= limit)).any():  # a sparse block beside dense ones is dense only by the smoothing
        dense &= ratio >= limit
    # Several articles on a page are separate texts; a single one belongs with the main element around it.
    articles = [b.inner if parser.articles > 1 else b.outer for b in blocks]
    chosen = {article for article, x in zip(articles, dense) if x and article}
    inside = [b.inside for b, article, x in zip(blocks, articles, dense) if x and not article]
    common = commonprefix(inside) if inside else None

    def kept(block: Block, article: int) -> bool:
        if article or common is None:
            return article in chosen
        around = block.inside[:len(common)] == common
        return around or block.inside[:len(common) - 1] == common[:-1] and 2 * block.linked < len(block.text)

    return "\n".join(b.text for b, article in zip(blocks, articles) if kept(b, article))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to each page.

    ``pages`` holds page_id, url and html; other columns are dropped.  A null,
    empty or text-free page gives an empty text, repeated rows repeat, and
    broken markup is read as far as a browser would show it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first:first + 200]
                yield part[["page_id", "url"]].assign(text=[main_text(x) for x in part["html"]])

    pages = bound_batches(pages).select(F.col("page_id").cast("long"), "url", "html")
    return pages.mapInPandas(run, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length in characters for every row of the pages table."""
    return extract_main_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
