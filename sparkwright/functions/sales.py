"""Typed views of the text fields of a sales extract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwright.functions.text import strip_ws

SALES_DECIMAL = "decimal(18,2)"

# Region codes a report accepts, mapped to the sales column they read.
REGION_COLUMNS = {"NA": "na_sales", "EU": "eu_sales", "JP": "jp_sales", "OTHER": "other_sales"}
WORLD = "WD"
SALES_COLUMNS = ["na_sales", "eu_sales", "jp_sales", "other_sales"]


def parse_year(col: Column | str) -> Column:
    """Four-digit year text to 1 January of that year; 'N/A' or other text is null."""
    t = strip_ws(col)
    return F.when(t.rlike(r"^[0-9]{4}$"), F.make_date(t.cast("int"), F.lit(1), F.lit(1)))


def sales_decimal(col: Column | str) -> Column:
    """Sales text to an exact decimal with two places; empty or null is null."""
    t = strip_ws(col)
    return F.when(t != "", t.try_cast(SALES_DECIMAL))


def normalize_region(region: str) -> str:
    """Validate a region code (any case) before any data is read."""
    if not isinstance(region, str):
        raise ValueError(f"region must be text, got {region!r}")
    code = region.strip().upper()
    if code != WORLD and code not in REGION_COLUMNS:
        raise ValueError(f"unknown region {region!r}; expected NA, EU, JP, Other or WD")
    return code


def region_measure(region: str, prefix: str = "") -> Column:
    """A release's sales in one region; for WD the sum of all four, null if any is."""
    code = normalize_region(region)
    if code == WORLD:
        total = None
        for name in SALES_COLUMNS:
            c = F.col(prefix + name)
            total = c if total is None else total + c
        return total.cast(SALES_DECIMAL)
    return F.col(prefix + REGION_COLUMNS[code])
