"""Proximity joins on planar points.

``close_pairs`` finds every unordered pair of points within a radius without
comparing all pairs: points are keyed by grid cell, and an equi-join on the cell
meets each point only with its neighbours.  Two points of different cells meet
in the lesser of the two, so a point is copied only to the lesser cells that its
radius reaches; a residual filter keeps pairs within the radius, lesser id
first.  The join needs no Python worker and no per-cell lists.

Skew: a cell holding very many points would put all of its comparisons in
one task.  Cells above ``hot_cell_rows`` points are split: their points on
the probe side are spread over ``salt_buckets`` sub-keys and the copied side
is repeated for each sub-key, so the quadratic work of a dense cell runs in
``salt_buckets`` tasks.  Adaptive skew-join splitting still applies on top.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.geo import grid_cell, is_finite, neighbour_offsets
from sparkwright.operators.graph import connected_components
from sparkwright.session import written


def split_valid_points(raw: DataFrame, id_col: str = "point_id") -> tuple[DataFrame, DataFrame]:
    """(points, quarantine): points with finite x and y, each id once (its
    copies are identical); rows with a null, NaN or infinite coordinate."""
    ok = is_finite("x") & is_finite("y")
    points = raw.filter(ok).dropDuplicates([id_col]).select(id_col, "x", "y")
    quarantine = raw.filter(~ok)
    return points, quarantine


def with_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Adds the home grid cell (cx, cy) of every point."""
    if not (cell_size > 0 and math.isfinite(cell_size)):
        raise ValueError("cell_size must be a positive finite number")
    return points.withColumn("cx", grid_cell("x", cell_size)).withColumn("cy", grid_cell("y", cell_size))


def _distance(ax, ay, bx, by):
    dx, dy = ax - bx, ay - by
    return F.sqrt(dx * dx + dy * dy)


def close_pairs(points: DataFrame, radius: float, cell_size: float | None = None, id_col: str = "point_id",
                hot_cell_rows: int | None = 50_000, salt_buckets: int = 32) -> DataFrame:
    """(id_a, id_b, distance) for every unordered pair at distance <= radius;
    id_a < id_b.  ``points`` needs unique ids and finite x, y."""
    if not (radius >= 0 and math.isfinite(radius)):
        raise ValueError("radius must be a finite number >= 0")
    # Wider cells need fewer copies of points but compare more of them: at 1.75 radii a point has 2.8 copies on average.
    size = float(cell_size or radius * 1.75 or 1.0)
    # Distances are rounded to doubles, so a pair at the radius can lie a little further apart than it says.
    reach = radius * 1.0000001 + 1e-150
    here = with_cells(points.select(F.col(id_col).alias("id"), "x", "y"), size)
    probe = here.select(F.col("id").alias("p_id"), F.col("x").alias("px"), F.col("y").alias("py"), "cx", "cy")
    last_y = F.when(F.col("cx") == F.col("home_x"), F.col("home_y")).otherwise(grid_cell(F.col("qy") + reach, size))
    copied = (here.select(F.col("id").alias("q_id"), F.col("x").alias("qx"), F.col("y").alias("qy"),
                          F.col("cx").alias("home_x"), F.col("cy").alias("home_y"))
              .withColumn("cx", F.explode(F.sequence(grid_cell(F.col("qx") - reach, size), "home_x")))
              .withColumn("cy", F.explode(F.sequence(grid_cell(F.col("qy") - reach, size), last_y)))
              .drop("home_x", "home_y"))
    keys = ["cx", "cy"]
    if hot_cell_rows is not None:
        # Written first: Spark then knows how few these cells are, and marks points without moving them.
        hot = written(here.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("_n"))
                      .filter(F.col("_n") > hot_cell_rows).select("cx", "cy", F.lit(True).alias("_hot")), "pairs", "hot")
        probe = probe.join(hot, keys, "left").withColumn(
            "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64("p_id"), F.lit(salt_buckets))).otherwise(0)
        ).drop("_hot")
        copied = copied.join(hot, keys, "left").withColumn(
            "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                               .otherwise(F.array(F.lit(0))))).drop("_hot")
        keys = keys + ["_salt"]
    # Points of one cell meet twice, once from each side.
    same_cell = (grid_cell("qx", size) == F.col("cx")) & (grid_cell("qy", size) == F.col("cy"))
    once = F.when(same_cell, F.col("p_id") < F.col("q_id")).otherwise(F.col("p_id") != F.col("q_id"))
    distance = _distance(F.col("px"), F.col("py"), F.col("qx"), F.col("qy"))
    return probe.join(copied, keys).filter((distance <= F.lit(float(radius))) & once).select(
        F.least("p_id", "q_id").alias("id_a"), F.greatest("p_id", "q_id").alias("id_b"), distance.alias("distance"))


def neighbour_counts(points: DataFrame, pairs: DataFrame, id_col: str = "point_id") -> DataFrame:
    """Per point, the number of other points within the radius (0 included)."""
    ends = pairs.select(F.explode(F.array("id_a", "id_b")).alias(id_col))
    counts = ends.groupBy(id_col).agg(F.count(F.lit(1)).alias("neighbours"))
    return points.select(id_col).join(counts, id_col, "left").select(
        id_col, F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"))


def points_by_cell(points: DataFrame, cell_size: float, id_col: str = "point_id", ring: int = 1) -> DataFrame:
    """Per grid cell, the sorted ids of points lying in it or in a neighbouring cell."""
    cells = with_cells(points.select(id_col, "x", "y"), cell_size)
    spread = cells.select(id_col, F.inline(neighbour_offsets(ring)), "cx", "cy").select(
        id_col, (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"))
    return spread.groupBy("cx", "cy").agg(
        F.sort_array(F.collect_list(id_col)).alias("point_ids"), F.count(F.lit(1)).alias("n_points"))


def _box_distance(least: bool):
    """Least or greatest distance between any points of two boxes a and b.

    It is rounded like the distance of two points, so it bounds theirs exactly.
    """
    def span(axis: str):
        up, down = (F.col(f"b_min_{axis}") - F.col(f"a_max_{axis}"), F.col(f"a_min_{axis}") - F.col(f"b_max_{axis}"))
        return F.greatest(up, down, F.lit(0.0)) if least else F.greatest(F.abs(
            F.col(f"b_max_{axis}") - F.col(f"a_min_{axis}")), F.abs(F.col(f"a_max_{axis}") - F.col(f"b_min_{axis}")))

    dx, dy = span("x"), span("y")
    return F.sqrt(dx * dx + dy * dy)


def point_clusters(points: DataFrame, radius: float, id_col: str = "point_id") -> DataFrame:
    """(id, cluster_id, n_points): points linked by a chain of pairs at distance <= radius share a cluster.

    ``points`` needs unique ids and finite x, y.  A cluster is named by its least id.

    Cells are so narrow that all points of one are linked, so cells are
    clustered, not points.  Each cell is described by the bounds of its sixteen
    parts; these alone link nearly all neighbouring cells, however many points
    they hold.  Points are compared only where the bounds leave it open and
    their cells aren't in one cluster anyway.
    """
    if not (radius > 0 and math.isfinite(radius)):
        raise ValueError("radius must be a positive finite number")
    parts = 4
    here = points.select(F.col(id_col).alias("id"), "x", "y", *(
        grid_cell(c, 0.7 * radius / parts).alias(f"s{c}") for c in "xy")).withColumns(
        {f"c{c}": F.floor(F.col(f"s{c}") / parts).cast("bigint") for c in "xy"})
    bounds = [f(c).alias(f"{n}_{c}") for c in "xy" for n, f in (("min", F.min), ("max", F.max))]
    boxes = written(here.groupBy("cx", "cy", "sx", "sy").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), *bounds),
                    "clusters", "boxes")
    cells = written(boxes.groupBy("cx", "cy").agg(F.min("id").alias("cell"), F.sum("n").alias("n")), "clusters", "cells")
    known = boxes.join(cells.select("cx", "cy", "cell"), ["cx", "cy"])
    extents = [f"{n}_{c}" for c in "xy" for n in ("min", "max")]

    def side(name: str) -> DataFrame:
        return known.select(*(F.col(c).alias(f"{name}_{c}") for c in ["cx", "cy", "cell", "sx", "sy", *extents]))

    # Two cells at most lie between linked points; each pair of cells is met from one side only.  Cells meet in
    # tiles of four by four, so that a part is copied to the few tiles around it, not to each cell.
    def tile(cell):
        return F.shiftright(cell, 2)

    a_side = side("a").withColumns({"tx": tile(F.col("a_cx")), "ty": tile(F.col("a_cy"))})
    around = side("b").withColumn("tx", F.explode(F.sequence(tile(F.col("b_cx")), tile(F.col("b_cx") + 2)))).withColumn(
        "ty", F.explode(F.sequence(tile(F.col("b_cy") - 2), tile(F.col("b_cy") + 2))))
    dx, dy = F.col("a_cx") - F.col("b_cx"), F.col("a_cy") - F.col("b_cy")
    met = written(a_side.join(around, ["tx", "ty"])
                  .filter(dx.between(0, 2) & dy.between(-2, 2) & ((dx > 0) | (dy > 0)) & (_box_distance(True) <= radius))
                  .drop("tx", "ty", "a_cx", "a_cy", "b_cx", "b_cy")
                  .withColumn("linked", _box_distance(False) <= radius), "clusters", "met")
    sure = connected_components(met.filter("linked").select("a_cell", "b_cell"))
    found = written(cells.select("cell").join(sure, F.col("cell") == F.col("node"), "left")
                    .select("cell", F.coalesce("component", "cell").alias("component")), "clusters", "sure")
    a, b = (found.select(F.col("cell").alias(f"{x}_cell"), F.col("component").alias(f"{x}_component")) for x in "ab")
    unsure = met.filter("not linked").join(a, "a_cell").join(b, "b_cell").filter("a_component != b_component")

    def points_of(name: str) -> DataFrame:
        return here.select(*(F.col(c).alias(f"{name}_{c}") for c in ["sx", "sy", "x", "y"]))

    # Only points that are near the other box can be near one of its points.
    compared = unsure.join(points_of("a"), ["a_sx", "a_sy"]).filter(_near("a", "b", radius))
    compared = compared.join(points_of("b"), ["b_sx", "b_sy"]).filter(_near("b", "a", radius)).filter(
        _distance(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y")) <= radius)
    merged = connected_components(compared.select("a_component", "b_component").distinct()).toDF("component", "merged")
    final = written(found.join(merged, "component", "left").select(
        "cell", F.coalesce("merged", "component").alias("cluster_id")).join(cells, "cell"), "clusters", "cells")
    sizes = final.groupBy("cluster_id").agg(F.sum("n").alias("n_points"))
    named = final.join(sizes, "cluster_id").select("cx", "cy", "cluster_id", "n_points")
    return here.join(named, ["cx", "cy"]).select(F.col("id").alias(id_col), "cluster_id", "n_points")


def _near(point: str, box: str, radius: float):
    """Whether a point lies within the radius of another box."""
    dx, dy = (F.greatest(F.col(f"{box}_min_{c}") - F.col(f"{point}_{c}"), F.col(f"{point}_{c}") - F.col(f"{box}_max_{c}"),
                         F.lit(0.0)) for c in "xy")
    return F.sqrt(dx * dx + dy * dy) <= radius
