"""The grid proximity join equals comparing all pairs, on border cases,
negative coordinates, shared places and a dense cell split by salting."""

from __future__ import annotations

import math
import random

import pytest

from sparkwright.operators import spatial


def brute_force(points, radius):
    out = set()
    for i, (a, ax, ay) in enumerate(points):
        for b, bx, by in points[i + 1:]:
            d = math.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))
            if d <= radius:
                out.add((min(a, b), max(a, b)))
    return out


def sample_points():
    rng = random.Random(11)
    pts = [(f"p{i:03d}", round(rng.uniform(-6, 6), 4), round(rng.uniform(-6, 6), 4)) for i in range(300)]
    pts += [("e1", 0.0, 0.0), ("e2", 0.75, 0.0), ("e3", 0.75, 0.0), ("e4", -0.75, -0.75), ("e5", -1.5, -0.75),
            ("e6", 1.4999, 1.4999), ("e7", 2.0302, 2.0302)]
    return pts


@pytest.mark.parametrize("cell,hot", [(0.75, None), (0.5, None), (2.0, None), (0.75, 3)])
def test_grid_equals_all_pairs(spark, cell, hot):
    pts = sample_points()
    df = spark.createDataFrame(pts, "point_id string, x double, y double")
    got = spatial.close_pairs(df, 0.75, cell, hot_cell_rows=hot, salt_buckets=4).collect()
    pairs = [(r.id_a, r.id_b) for r in got]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == brute_force(pts, 0.75)
    assert all(r.id_a < r.id_b for r in got)


def test_dense_cell(spark):
    pts = [(f"d{i:03d}", 0.1 + (i % 10) * 0.01, 0.1 + (i // 10) * 0.01) for i in range(120)] + [("far", 9.0, 9.0)]
    df = spark.createDataFrame(pts, "point_id string, x double, y double")
    got = spatial.close_pairs(df, 0.75, hot_cell_rows=10, salt_buckets=8)
    assert got.count() == 120 * 119 // 2
    counts = {r.point_id: r.neighbours for r in spatial.neighbour_counts(df, got).collect()}
    assert counts["far"] == 0 and counts["d000"] == 119


def test_invalid_points_are_set_aside(spark):
    raw = spark.createDataFrame([("a", 1.0, 2.0, "f1"), ("a", 1.0, 2.0, "f2"), ("b", float("nan"), 1.0, "f1"),
                                 ("c", 1.0, None, "f1"), ("d", float("inf"), 0.0, "f2")],
                                "point_id string, x double, y double, src_file string")
    points, quarantine = spatial.split_valid_points(raw)
    assert [r.point_id for r in points.collect()] == ["a"]
    assert sorted(r.point_id for r in quarantine.collect()) == ["b", "c", "d"]


def test_plan_has_no_pairwise_join(spark):
    df = spark.createDataFrame(sample_points(), "point_id string, x double, y double")
    plan = spatial.close_pairs(df, 0.75)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_points_move_once_and_only_to_meet(spark):
    df = spark.createDataFrame(sample_points(), "point_id string, x double, y double")
    plan = spatial.close_pairs(df, 0.75)._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 2 and all("_salt" in line for line in moves)


def test_counting_neighbours_moves_points_once_to_meet_and_once_to_be_counted(spark):
    df = spark.createDataFrame(sample_points(), "point_id string, x double, y double")
    plan = spatial.neighbour_counts(df, spatial.close_pairs(df, 0.75))._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moves) == 4 and sum("_salt" in line for line in moves) == 2


def test_repeated_and_null_ids_and_distances_rounded_to_zero(spark):
    pts = [("a", 0.0, 0.0), ("a", -0.1, 0.0), ("b", 0.1, 0.1), (None, 0.0, 0.1), ("c", None, 0.0)]
    df = spark.createDataFrame(pts, "point_id string, x double, y double")
    assert [(r.id_a, r.id_b) for r in spatial.close_pairs(df, 0.75).collect()] == [("a", "b")] * 2
    tiny = spark.createDataFrame([("a", 1e-200, 0.0), ("b", -1e-200, -0.0)], "point_id string, x double, y double")
    assert [tuple(r) for r in spatial.close_pairs(tiny, 0.0).collect()] == [("a", "b", 0.0)]


def test_points_by_cell(spark):
    pts = [("a", 0.1, 0.1), ("b", 0.8, 0.1), ("c", -0.1, 5.0)]
    df = spark.createDataFrame(pts, "point_id string, x double, y double")
    cells = {(r.cx, r.cy): r.point_ids for r in spatial.points_by_cell(df, 0.75).collect()}
    assert cells[(0, 0)] == ["a", "b"] and cells[(-1, 0)] == ["a"] and cells[(2, 1)] == ["b"]
    assert cells[(-1, 6)] == ["c"] and len(cells) == 9 + 3 + 9
