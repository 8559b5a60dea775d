"""Plan checks: filters and column pruning reach the Parquet scan, and only the
parsing steps use Python workers."""

from __future__ import annotations

import pytest

from sparkwright.jobs import matches as mj
from sparkwright.jobs import people as pj
from sparkwright.jobs import points as gj
from sparkwright.jobs import warehouse as wj
from sparkwright.plans import matches as mp
from sparkwright.plans import warehouse as wp

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, data_dir):
    plan = plan_of(pj.ca_six_children(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(state), IsNotNull(numChildren), EqualTo(state,CA), EqualTo(numChildren,6)]" in plan
    plan = plan_of(pj.find_person_by_pid(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<pid:bigint,firstName:string,lastName:string,state:string,salary:int>" in plan


@pytest.mark.parametrize("job", [wj.genre_rank, wj.release_detail_view, wj.typed_sales, pj.salary_by_state,
                                 pj.people_by_salary, gj.close_pairs, mj.players_long, mj.player_stat_correlation])
def test_no_python_workers(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_python_only_for_parsing(spark, data_dir):
    links_plan = plan_of(mj.extract_replay_links(spark, f"{data_dir}/sf0.001"))
    assert "MapInPandas" in links_plan or "PythonMapInArrow" in links_plan


def test_surrogate_key_windows_are_partitioned(spark):
    from sparkwright.operators.keys import assign_surrogate_keys

    df = spark.range(1000).selectExpr("CAST(id AS STRING) AS k")
    plan = plan_of(assign_surrogate_keys(df, ["k"], "id", buckets=16))
    row_windows = [line for line in plan.splitlines() if "row_number()" in line]
    assert row_windows and all("_bucket" in line for line in row_windows)


def test_releases_move_only_to_be_numbered(spark, data_dir):
    wh = wj.warehouse(spark, f"{data_dir}/sf0.001")
    typed = wp.accepted(spark.read.parquet(f"{wh.root}/_classified"))
    plan = plan_of(wp.build_releases(typed, wh.genres, wh.platforms, wh.publishers, wh.games))
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moves and all("hashpartitioning(_bucket" in line for line in moves)


def test_releases_find_their_games_by_plain_text_and_are_joined_once(spark, data_dir, monkeypatch):
    wh = wj.warehouse(spark, f"{data_dir}/sf0.001")
    typed = wp.accepted(spark.read.parquet(f"{wh.root}/_classified"))
    titles, plans, usual = wp.title_spellings(typed), [], wp.written
    monkeypatch.setattr(wp, "written", lambda df, *parts: plans.append(plan_of(df)) or usual(df, *parts))
    releases = wp.build_releases(typed, wh.genres, wh.platforms, wh.publishers, wh.games, titles=titles)
    assert any("trim(genre" in plan for plan in plans) and not any("trim(name" in plan for plan in plans)
    assert "_classified" not in plan_of(releases) and releases.count() == typed.count()


def test_only_distinct_spellings_are_collated(spark, data_dir):
    wh = wj.warehouse(spark, f"{data_dir}/sf0.001")
    typed = wp.accepted(spark.read.parquet(f"{wh.root}/_classified"))
    for plan in (plan_of(wp.build_dimensions(typed)), plan_of(wp.build_games(typed, wh.genres))):
        assert "collat" in plan.lower() and "spellings" in plan and "_classified" not in plan


def test_extract_rows_are_dealt_before_copies_are_looked_for(spark):
    rows = spark.createDataFrame([["1"] * 11] * 2, ", ".join(f"{c} string" for c in wp.STAGING_COLUMNS))
    classified = wp.classify_staging(rows)
    before_dealing = plan_of(classified).split("Exchange hashpartitioning(ranking")[1]
    assert "Aggregate" not in before_dealing and classified.count() == 1


def test_python_workers_get_few_bodies_at_a_time(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        bodies = spark.createDataFrame([('{"a": {"b": 1}}',)], "body_json string")
        assert mp.present_paths(bodies) == {"*": {"a.b"}}
        assert spark.conf.get(key) == "1000"
    finally:
        spark.conf.set(key, usual)
