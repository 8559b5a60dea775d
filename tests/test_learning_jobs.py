"""Jobs that learn from the tables, held to the quality they promise."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sparkwright.jobs import customers, matches
from sparkwright.plans import customers as customer_plan
from sparkwright.plans import mvp
from tests.sqlcheck import duckdb_rows


def test_mvp_is_learned_from_train_matches(spark, data_dir):
    players = matches.players_long(spark, f"{data_dir}/sf0.01").cache()
    found = mvp.predict_mvp(players).cache()
    assert found.count() == players.count()
    assert found.groupBy("replay_id").agg(F.count_distinct("split").alias("n")).filter("n > 1").count() == 0
    train = found.filter("split = 'train'").agg(F.avg("probability"), F.avg(F.col("mvp").cast("int"))).first()
    assert abs(train[0] - train[1]) <= 0.02
    # A rule that the statistics do hold: the upper half by score.
    median = players.agg(F.median("score")).first()[0]
    ruled = mvp.predict_mvp(players.withColumn("mvp", F.coalesce(F.col("score") > median, F.lit(False))))
    assert ruled.filter("split = 'test'").agg(F.avg((F.col("mvp") == F.col("prediction")).cast("int"))).first()[0] >= 0.9


def test_mvp_of_rows_that_are_all_alike(spark, data_dir):
    players = matches.players_long(spark, f"{data_dir}/sf0.001")
    assert {tuple(r) for r in mvp.predict_mvp(players.withColumn("mvp", F.lit(False))).select(
        "probability", "prediction").collect()} == {(0.0, False)}
    assert mvp.predict_mvp(players.limit(0)).count() == 0


def _least_cost(points: np.ndarray, runs: int = 20) -> float:
    draw, costs = np.random.default_rng(0), []
    for _ in range(runs):
        centres = points[draw.choice(len(points), 3, replace=False)]
        for _ in range(100):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.stack([points[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(3)])
        costs.append(((points - centres[own]) ** 2).sum())
    return min(costs)


def test_segments_are_as_close_as_the_best_of_many_runs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = customers.segment_customers(spark, root).collect()
    _, expected = duckdb_rows(root, customers.CUSTOMER_SPENDING_SQL)
    spent = {r[0]: np.array(r[1:], float) for r in expected}
    assert len(rows) == len(spent) and all(np.allclose(tuple(r)[1:7], spent[r.c_custkey]) for r in rows)
    points, segment = np.array([tuple(r)[1:7] for r in rows]), np.array([r.segment for r in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segment) <= {0, 1, 2}
    cost = sum(((points[segment == k] - points[segment == k].mean(axis=0)) ** 2).sum() for k in set(segment))
    assert cost <= 1.05 * _least_cost(points)


def test_no_customers(spark):
    empty = spark.createDataFrame([], "c_custkey long, " + ", ".join(f"{g} double" for g in customer_plan.GROUPS))
    assert customer_plan.segment_customers(empty).count() == 0
