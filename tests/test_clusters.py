"""Clusters of close points against a plain search; a chain, a dense cell and rounded distances included."""

from __future__ import annotations

import math
import random

import pytest

from sparkwright.operators import graph, spatial


def _plain(points: dict, radius: float) -> dict:
    group = {k: k for k in points}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, (ax, ay) in points.items():
        for b, (bx, by) in points.items():
            if a < b and math.sqrt((ax - bx) ** 2 + (ay - by) ** 2) <= radius:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {k: root(k) for k in points}


def _table(spark, points: dict):
    return spark.createDataFrame([(k, float(x), float(y)) for k, (x, y) in points.items()], "point_id string, x double, y double")


def test_clusters_equal_plain_search(spark):
    draw, points = random.Random(4), {}
    for i in range(260):
        points[f"p{i}"] = (draw.uniform(-9, 9), draw.uniform(-9, 9))
    for i in range(150):
        points[f"d{i}"] = (20 + draw.uniform(0, 0.4), draw.uniform(0, 0.4))
        points[f"e{i}"] = (20.4 + 0.75 + draw.uniform(-0.01, 0.3), draw.uniform(0, 0.4))
    for i in range(70):
        points[f"chain{i}"] = (-30 + i * 0.75, 40.0)
        points[f"apart{i}"] = (-30 + i * 0.7501, 50.0)
    points |= {"A": (-1e-17, 80.0), "B": (0.75, 80.0), "same": (3.0, 90.0), "Same": (3.0, 90.0)}
    found = {r.point_id: (r.cluster_id, r.n_points) for r in spatial.point_clusters(_table(spark, points), 0.75).collect()}
    expected = _plain(points, 0.75)
    sizes = list(expected.values())
    assert found == {k: (v, sizes.count(v)) for k, v in expected.items()}


def test_a_pair_whose_distance_is_rounded_to_the_radius_is_found(spark):
    points = _table(spark, {"A": (-1e-17, 0), "B": (0.75, 0)})
    for cell_size in (None, 0.75, 0.3, 5.0):
        assert spatial.close_pairs(points, 0.75, cell_size).count() == 1


@pytest.mark.parametrize("split_from", [0, graph.SPLIT_FROM])
def test_components_with_a_node_that_most_links_share(spark, monkeypatch, split_from):
    monkeypatch.setattr(graph, "SPLIT_FROM", split_from)
    links = [(0, i) for i in range(1, 3_000)] + [(i, i + 1) for i in range(5_000, 5_200)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(3_000)} | {i: 5_000 for i in range(5_000, 5_201)}


def test_no_points(spark):
    assert spatial.point_clusters(_table(spark, {}), 0.75).count() == 0


def _generated_rows(plan) -> list[int]:
    """Output rows of each step of an executed plan that copies rows."""
    rows = [plan.metrics().apply("numOutputRows").value()] if plan.nodeName().startswith("Generate") else []
    children = plan.children()
    return rows + [n for i in range(children.size()) for n in _generated_rows(children.apply(i))]


def test_each_part_of_a_cell_is_copied_to_few_tiles(spark, monkeypatch):
    points = spark.range(400).selectExpr("concat('p', id) AS point_id", "(id % 20) * 0.7D AS x", "floor(id / 20) * 0.7D AS y")
    copies, usual = [], spatial.written

    def noted(df, *parts):
        if parts[-1] == "met":
            adaptive = spark.conf.get("spark.sql.adaptive.enabled")
            spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then stays as it is while it runs
            try:
                df.collect()
            finally:
                spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            copies.extend(_generated_rows(df._jdf.queryExecution().executedPlan()))
        return usual(df, *parts)

    monkeypatch.setattr(spatial, "written", noted)
    assert spatial.point_clusters(points, 0.75).select("cluster_id").distinct().count() == 1
    assert 400 <= max(copies) <= 4 * 400


def test_points_are_copied_to_few_cells_to_find_pairs(spark):
    points = spark.range(2_500).selectExpr("concat('p', id) AS point_id", "(id % 50) * 0.7D AS x", "floor(id / 50) * 0.7D AS y")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then stays as it is while it runs
    try:
        pairs = spatial.close_pairs(points, 0.75)
        assert len(pairs.collect()) == 2 * 50 * 49
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert 2_500 <= max(_generated_rows(pairs._jdf.queryExecution().executedPlan())) <= 3.5 * 2_500
