"""String helpers shared by the warehouse and document jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation under which warehouse names compare: case and accents ignored.
FOLD_COLLATION = "UNICODE_CI_AI"


# Characters trimmed from warehouse values: space, tab, line feed, carriage
# return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def fold_key(col: Column | str) -> Column:
    """Comparison key of a warehouse value: trimmed, compared ignoring case
    and accents.  Grouping or joining on it uses the collation, so
    'Étoile Ludique ' equals 'etoile ludique'."""
    return F.collate(strip_ws(col), FOLD_COLLATION)


def binary(col: Column | str) -> Column:
    """The value under plain code-point comparison (drops any collation)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, "UTF8_BINARY")
