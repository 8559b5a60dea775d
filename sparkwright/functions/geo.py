"""Planar geometry on point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """sqrt((x1 - x2)^2 + (y1 - y2)^2)."""
    return F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2))


def grid_cell(coord: Column | str, size: float) -> Column:
    """Index of the grid cell holding a coordinate; rounds down for negatives too."""
    c = F.col(coord) if isinstance(coord, str) else coord
    return F.floor(c / F.lit(float(size))).cast("bigint")


def is_finite(col: Column | str) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def neighbour_offsets(ring: int = 1) -> Column:
    """Array of (dx, dy) offsets of the (2*ring+1)^2 block around a cell."""
    r = F.sequence(F.lit(-ring), F.lit(ring))
    return F.flatten(F.transform(r, lambda dx: F.transform(r, lambda dy: F.struct(dx.alias("dx"), dy.alias("dy")))))
