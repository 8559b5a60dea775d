"""The whole warehouse run: extract, requests and reports, over changing inputs.  All rows are made up for the tests."""

from __future__ import annotations

from sparkwright.jobs import warehouse
from sparkwright.plans import warehouse as plan

SALES = "ranking name platform year genre publisher na_sales eu_sales jp_sales other_sales global_sales".split()
REQUEST = "request_id long, requested_at long, name string, platform string, genre string, publisher string"


def _extract(spark, root, *names):
    rows = [(str(i), name, "PC", "2001", "Racing", "P", "1", "1", "1", "1", "4") for i, name in enumerate(names)]
    spark.createDataFrame(rows, SALES).write.mode("overwrite").parquet(f"{root}/game_sales_raw.parquet")


def _requests(spark, root, *rows):
    spark.createDataFrame([(i, i, *r) for i, r in enumerate(rows)], REQUEST).write.mode("overwrite").parquet(
        f"{root}/release_requests.parquet")


def _names(table):
    return sorted((r.ranking or "", r.request_id if r.request_id is not None else -1, r.name, r.game_genre, r.genre,
                   r.platform, r.publisher) for r in table.collect())


def test_run_resumes_and_follows_changed_inputs(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    _extract(spark, root, "Ärcade", "Other")
    _requests(spark, root, ("arcade ", "Nova", "PUZZLE", "p"), ("Unknown", "Nova", "Racing", "P"))
    added = ("", 0, "Ärcade", "Racing", "PUZZLE", "Nova", "P")
    own = [("0", -1, "Ärcade", "Racing", "Racing", "PC", "P"), ("1", -1, "Other", "Racing", "Racing", "PC", "P")]
    # The first run stops after it has applied the requests.
    with monkeypatch.context() as stopped:
        stopped.setattr(plan, "write_warehouse", lambda *_: 1 / 0)
        try:
            warehouse.grow_sales_warehouse(spark, root)
        except ZeroDivisionError:
            pass
    assert _names(warehouse.grow_sales_warehouse(spark, root)) == [added, *own]
    first = warehouse.run_warehouse(spark, root)
    assert warehouse.run_warehouse(spark, root).root == first.root
    assert {(r.platform, r.year): r.releases for r in plan.platform_year_sales(first).collect()} == {
        ("PC", 2001): 2, ("Nova", None): 1}
    _requests(spark, root, ("arcade ", "Nova", "PUZZLE", "p"), ("Unknown", "Nova", "Racing", "P"), ("other", "pc", "racing", "New"))
    assert _names(warehouse.grow_sales_warehouse(spark, root)) == [
        added, ("", 2, "Other", "Racing", "Racing", "PC", "New"), *own]
    _extract(spark, root, "Third")
    assert {r.name for r in warehouse.grow_sales_warehouse(spark, root).collect()} == {"Third"}


def test_extract_rows_equal_the_release_view_and_added_rows_the_log(spark, data_dir):
    root = f"{data_dir}/odd"
    grown = warehouse.grow_sales_warehouse(spark, root).cache()
    columns = ["ranking", "name", "genre", "platform", "publisher", "year", "world_sales"]
    view = warehouse.release_detail_view(spark, root).select(columns)
    own = grown.filter("request_id is null").select(columns)
    assert own.exceptAll(view).count() == view.exceptAll(own).count() == 0
    log = {r.request_id: r.releases_added for r in warehouse.add_releases(spark, root).collect() if r.releases_added}
    assert {r.request_id: r["count"] for r in grown.filter("ranking is null").groupBy("request_id").count().collect()} == log
