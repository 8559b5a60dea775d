"""Answers follow changed inputs, and unusual but valid rows survive.  All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sparkwright.jobs import points, warehouse
from sparkwright.operators import documents as docs
from sparkwright.plans import matches as mp
from sparkwright.plans import specimens as sp
from sparkwright.sources.files import nested_as_json, read_csv, write_csv
from sparkwright.sources.payloads import decode_fetches

SALES = "ranking name platform year genre publisher na_sales eu_sales jp_sales other_sales global_sales".split()


def test_reports_follow_a_changed_extract(spark, tmp_path):
    for genre in ["Racing", "Puzzle"]:
        spark.createDataFrame([("1", "A", "PC", "2001", genre, "P", "1", "1", "1", "1", "4")], SALES) \
            .write.mode("overwrite").parquet(str(tmp_path / "game_sales_raw.parquet"))
        assert {r.genre for r in warehouse.genre_rank(spark, str(tmp_path)).collect()} == {genre}


def test_reports_find_the_published_tables_without_building_again(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("1", "A", "PC", "2001", "Racing", "P", "1", "1", "1", "1", "4")], SALES) \
        .write.parquet(f"{root}/game_sales_raw.parquet")
    built = warehouse.build_warehouse(spark, root)
    assert warehouse.warehouse(spark, root).root == built.root
    half_written = warehouse.new_version_dir(spark, warehouse.input_version(spark, root, "game_sales_raw"),
                                             "warehouse", warehouse.source_tag(root))
    built.genres.write.parquet(f"{half_written}/genres")
    assert warehouse.warehouse(spark, root).root == built.root


def test_requests_apply_once_and_show_in_reports_of_the_grown_warehouse(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("1", "A", "PC", "2001", "Racing", "P", "1", "1", "1", "1", "4")], SALES) \
        .write.parquet(f"{root}/game_sales_raw.parquet")
    spark.createDataFrame([(1, "a", "Nova", "racing", "New Co", 1)],
                          "request_id long, name string, platform string, genre string, publisher string, requested_at long") \
        .write.parquet(f"{root}/release_requests.parquet")
    for _ in range(2):
        assert [tuple(r)[:2] for r in warehouse.add_releases(spark, root).collect()] == [(1, 1)]
    grown = warehouse.grown_warehouse(spark, root)
    found = {(r.platform, r.year): r.releases for r in warehouse.wh_plan.platform_year_sales(grown).collect()}
    assert found == {("PC", 2001): 1, ("Nova", None): 1}
    assert warehouse.release_detail_view(spark, root).count() == 1


def test_changes_write_their_counts_beside_the_collection(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (3, "y")], "doc_id long, a string")
    remaining, deleted = docs.delete_many(df, F.col("a") == "y")
    docs.write_collection(remaining, str(tmp_path / "left"), docs.deleted_count(deleted))
    assert spark.read.parquet(str(tmp_path / "left-counts")).first().deleted == 2


def test_pairs_follow_changed_points(spark, tmp_path):
    for y, pairs in [(0.5, 1), (5.0, 0)]:
        spark.createDataFrame([("a", 0.0, 0.0, "f"), ("b", 0.0, y, "f")], "point_id string, x double, y double, src_file string") \
            .write.mode("overwrite").parquet(str(tmp_path / "geo_points.parquet"))
        assert points.close_pairs(spark, str(tmp_path)).count() == pairs


def test_share_of_a_region_without_sales_is_null(spark, tmp_path):
    spark.createDataFrame([("1", "A", "PC", "2001", "Racing", "P", "1", "0", "0", "0", "1")], SALES) \
        .write.parquet(str(tmp_path / "game_sales_raw.parquet"))
    shares = {r.region: r.share for r in warehouse.publisher_share_by_region(spark, str(tmp_path)).collect()}
    assert shares["NA"] == 1.0 and shares["JP"] is None


def test_inserted_documents_are_numbered_in_order(spark):
    base = spark.createDataFrame([(7, "x")], "doc_id long, a string")
    new = spark.createDataFrame([(i, str(i)) for i in range(20)], "seq long, a string").repartition(5)
    out = docs.insert_documents(base, new, "doc_id", ["seq"]).filter("doc_id > 7").orderBy("doc_id").collect()
    assert [(r.doc_id, r.a) for r in out] == [(8 + i, str(i)) for i in range(20)]


def test_bodies_may_start_with_a_line_break_and_lack_declared_fields(spark):
    df = spark.createDataFrame([(1, '\n {"birth": "1900"}')], "doc_id long, body string")
    row = docs.parse_documents(df, declared={"name": "string", "birth": "string"}).first()
    assert (row.name, row.birth) == (None, "1900")
    fetch = spark.createDataFrame([("r", 200, "json", '\n{"id": "r"}')], "replay_id string, http_status int, codec string, body string")
    assert decode_fetches(fetch).first().usable


def test_no_matches_clean_to_an_empty_table(spark):
    empty = spark.createDataFrame([], "replay_id string, fetched_at timestamp, body_json string").withColumn(
        "match", F.from_json("body_json", mp.MATCH_TYPE))
    assert mp.clean_match_batches(empty).count() == 0


def test_one_class_keeps_its_label(spark):
    rows = spark.createDataFrame([(1, "p", "x", "y")], "specimen_id long, mushroom_class string, cap_shape string, cap_surface string")
    assert sp.training_rows(rows).first().mushroom_classification == 1.0


def test_snapshot_keeps_edge_spaces_line_breaks_and_null_fields(spark, tmp_path):
    rows = [(" a\t", "x\ny ", [(None, 1)]), ("", None, [])]
    df = spark.createDataFrame(rows, "a string, b string, c array<struct<k: string, n: int>>")
    write_csv(nested_as_json(df), str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), "a string, b string, c string").collect()
    assert sorted((r.a, r.b) for r in back) == [("", None), (" a\t", "x\ny ")]
    assert [{"k": None, "n": 1}] in [json.loads(r.c) for r in back]
