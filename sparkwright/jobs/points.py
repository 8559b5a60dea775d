"""Runnable point jobs: load and check points, close pairs, neighbour counts
and grid cells.  Radius and cell size are both 0.75."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.operators import spatial
from sparkwright.session import (
    apply_session_defaults, current_version, input_version, new_version_dir, publish, read_table, source_tag)

RADIUS = 0.75
CELL_SIZE = 0.75


def _load(spark: SparkSession, root: str) -> str:
    """Write the valid points (each once) and the quarantine to a new folder."""
    apply_session_defaults(spark)
    version = input_version(spark, root, "geo_points")
    points, quarantine = spatial.split_valid_points(read_table(spark, root, "geo_points"))
    out = new_version_dir(spark, version, "points", source_tag(root))
    points.write.parquet(f"{out}/points")
    quarantine.write.parquet(f"{out}/quarantine")
    publish(spark, out)
    return out


def _valid(spark: SparkSession, root: str) -> DataFrame:
    """The loaded points as written, so every branch of a plan scans them
    instead of repeating the deduplication."""
    version = input_version(spark, root, "geo_points")
    out = current_version(spark, "points", source_tag(root), version=version) or _load(spark, root)
    return spark.read.parquet(f"{out}/points")


def load_geo_points(spark: SparkSession, root: str) -> DataFrame:
    """Valid points, each once; rows with a bad coordinate go to a quarantine
    table (with their file name) beside them."""
    return spark.read.parquet(f"{_load(spark, root)}/points")


def close_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every unordered pair of valid points within RADIUS, by the grid join."""
    return spatial.close_pairs(_valid(spark, root), RADIUS)


def close_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each valid point, the number of other points within RADIUS (0 included)."""
    points = _valid(spark, root)
    return spatial.neighbour_counts(points, spatial.close_pairs(points, RADIUS))


def point_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each valid point: points linked by a chain of pairs within RADIUS belong together."""
    return spatial.point_clusters(_valid(spark, root), RADIUS)


def points_by_cell(spark: SparkSession, root: str) -> DataFrame:
    """Per grid cell, the sorted ids of points in it or a neighbouring cell."""
    return spatial.points_by_cell(_valid(spark, root), CELL_SIZE)


# ---------------------------------------------------------------- SQL statements of the same results

_VALID = """
WITH v AS (SELECT DISTINCT point_id, x, y FROM geo_points
           WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y))
"""
LOAD_GEO_POINTS_SQL = _VALID + "SELECT * FROM v"
_PAIRS = _VALID + """
, p AS (SELECT a.point_id AS id_a, b.point_id AS id_b,
          sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
        FROM v a JOIN v b ON a.point_id < b.point_id
          AND abs(a.x - b.x) <= 0.75 AND abs(a.y - b.y) <= 0.75)
"""
CLOSE_PAIRS_SQL = _PAIRS + "SELECT id_a, id_b, distance FROM p WHERE distance <= 0.75"
CLOSE_PAIR_COUNTS_SQL = _PAIRS + """
, e AS (SELECT id_a AS id FROM p WHERE distance <= 0.75 UNION ALL SELECT id_b FROM p WHERE distance <= 0.75)
SELECT v.point_id, CAST(count(e.id) AS BIGINT) AS neighbours FROM v LEFT JOIN e ON e.id = v.point_id
GROUP BY v.point_id"""
POINTS_BY_CELL_SQL = _VALID + """
, c AS (SELECT point_id, CAST(floor(x / 0.75) AS BIGINT) AS hx, CAST(floor(y / 0.75) AS BIGINT) AS hy FROM v)
, s AS (SELECT point_id, hx + dx AS cx, hy + dy AS cy FROM c,
          (VALUES (-1), (0), (1)) a(dx), (VALUES (-1), (0), (1)) b(dy))
SELECT cx, cy, list_sort(list(point_id)) AS point_ids, CAST(count(*) AS BIGINT) AS n_points FROM s GROUP BY cx, cy"""

POINT_CLUSTERS_SQL = _PAIRS.replace("WITH v", "WITH RECURSIVE v") + """
, l AS (SELECT id_a AS a, id_b AS b FROM p WHERE distance <= 0.75 UNION ALL SELECT id_b, id_a FROM p WHERE distance <= 0.75)
, r AS (SELECT point_id, point_id AS other FROM v UNION SELECT r.point_id, l.b FROM r JOIN l ON l.a = r.other)
, c AS (SELECT point_id, min(other) AS cluster_id FROM r GROUP BY point_id)
SELECT point_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_points FROM c"""
