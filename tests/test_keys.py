"""Surrogate keys and global positions: unique, dense, stable, and right
whatever the partitioning, including a value shared by a third of the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sparkwright.operators.keys import assign_surrogate_keys, global_position


def test_surrogate_keys_are_dense_unique_and_stable(spark):
    names = [f"v{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    a = {r.v: r.id for r in assign_surrogate_keys(df, ["v"], "id", start=10, buckets=7).collect()}
    b = {r.v: r.id for r in assign_surrogate_keys(df.repartition(13), ["v"], "id", start=10, buckets=7).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(10, 510))


def test_global_position_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(i, None if i % 17 == 0 else (5000 if i % 3 == 0 else rng.randint(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "pid bigint, salary int").repartition(9)
    got = global_position(df, [F.col("salary").asc_nulls_first(), F.col("pid").asc()]).collect()
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, 3001))
    assert [(r.pid, r.salary) for r in by_pos] == expected
