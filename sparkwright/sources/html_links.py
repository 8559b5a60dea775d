"""Links of landed HTML pages.

Each page is parsed by Python's standard HTML parser inside ``mapInPandas``:
text in comments, ``<script>`` or ``<style>`` is not markup, attribute names
ignore case and entities in values are decoded.  The output is one row per
``<a>`` element, so all later filtering and reshaping runs in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR_SCHEMA = "page_id bigint, pos int, href string"


class _AnchorParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str | None] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            href = next((v for k, v in attrs if k == "href"), None)
            self.hrefs.append(href)


def anchors_of(html: str | None) -> list[str | None]:
    """The href of every <a> element of one page in document order (None if absent)."""
    if not html:
        return []
    parser = _AnchorParser()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def _anchor_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, pos, hrefs = [], [], []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for i, href in enumerate(anchors_of(html), start=1):
                ids.append(page_id)
                pos.append(i)
                hrefs.append(href)
        yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"), "pos": pd.Series(pos, dtype="int32"),
                            "href": pd.Series(hrefs, dtype="object")})


def extract_links(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(page_id, pos, href): one row per <a> element; pos is 1-based among all
    anchors of the page, with or without href."""
    return pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(html_col).alias("html")) \
        .mapInPandas(_anchor_batches, ANCHOR_SCHEMA)


def extract_link_ids(links: DataFrame, prefix: str, id_col: str = "replay_id") -> DataFrame:
    """Anchors whose href starts with ``prefix`` (case-sensitive), with the id
    that follows it, cut before any '?' or '#'."""
    rest = F.substring(F.col("href"), len(prefix) + 1, 1 << 30)
    return links.filter(F.col("href").startswith(prefix)).select(
        "page_id", "pos", F.regexp_extract(rest, r"^([^?#]*)", 1).alias(id_col))
