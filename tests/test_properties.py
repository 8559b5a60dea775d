"""Property checks with generated inputs: the grid join equals all pairs for
any radius and cell size, and surrogate keys stay dense and unique."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparkwright.operators import spatial
from sparkwright.operators.keys import assign_surrogate_keys

coord = st.floats(min_value=-4, max_value=4, allow_nan=False, allow_infinity=False).map(lambda v: round(v, 2))
points = st.lists(st.tuples(coord, coord), min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pts=points, radius=st.sampled_from([0.0, 0.3, 0.75, 1.5]), cell=st.sampled_from([0.25, 0.75, 2.0]),
       hot=st.sampled_from([None, 2]))
def test_grid_join_equals_all_pairs(spark, pts, radius, cell, hot):
    rows = [(f"p{i:02d}", x, y) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "point_id string, x double, y double")
    got = {(r.id_a, r.id_b) for r in spatial.close_pairs(df, radius, cell, hot_cell_rows=hot, salt_buckets=3)
           .collect()}
    expected = set()
    for i, (a, ax, ay) in enumerate(rows):
        for b, bx, by in rows[i + 1:]:
            if math.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by)) <= radius:
                expected.add((a, b))
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.sets(st.text(min_size=1, max_size=6), max_size=60), buckets=st.integers(1, 9),
       start=st.integers(1, 1000))
def test_surrogate_keys_dense(spark, keys, buckets, start):
    df = spark.createDataFrame([(k,) for k in sorted(keys)], "k string")
    ids = [r.id for r in assign_surrogate_keys(df, ["k"], "id", start=start, buckets=buckets).collect()]
    assert sorted(ids) == list(range(start, start + len(keys)))
