"""Warehouse rules on small hand-made extracts: rejection reasons, name
folding, one release per row, stable ids, report edge cases, idempotent loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import warehouse as wh

COLS = wh.STAGING_COLUMNS


def extract(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS))


def row(ranking, name, platform="Helix", year="2001", genre="Action", publisher="Acme",
        na="1.00", eu="0.50", jp="0", other="0.10", total="1.60"):
    return (ranking, name, platform, year, genre, publisher, na, eu, jp, other, total)


@pytest.fixture()
def sample(spark):
    rows = [
        row("1", "Star Quest", genre="Action"),
        row("1", "Star Quest", genre="Action"),                      # exported twice
        row("2", "star quest ", platform="Quasar", genre="action "),  # same game, other platform
        row("3", "Star Quest", platform="Lumen", genre="ACTION", publisher="Étoile Ludique"),
        row("4", "Star Quest", genre="Puzzle", publisher="Etoile Ludique"),  # second genre: second game
        row("5", "Tide, \"Deep\" Run", year="N/A", na="", publisher="N/A"),
        row("6", "  ", genre="Action"),                              # missing_key
        row("7", "Bad Year", year="19x5"),                           # bad_year
        row("8", "Bad Sales", eu="0,35"),                            # bad_sales
        row("9", "X" * 1001),                                        # too_long
        row("10", "Long Genre", genre="G" * 31),                     # too_long
        row("11", "Big Seller", na="40.00", eu="12.00", jp="10.00", other="1.00"),
    ]
    return extract(spark, rows)


def test_quarantine_reasons(sample):
    got = {r.ranking: r.reason for r in wh.quarantine(sample).collect()}
    assert got == {"6": "missing_key", "7": "bad_year", "8": "bad_sales", "9": "too_long", "10": "too_long"}


def test_typed_rows(sample):
    typed = {r.ranking: r for r in wh.typed_sales(sample).collect()}
    assert set(typed) == {"1", "2", "3", "4", "5", "11"}
    assert typed["2"].name == "star quest" and typed["2"].genre == "action"
    assert typed["5"].year is None and typed["5"].na_sales is None and typed["5"].world_sales is None
    assert str(typed["1"].world_sales) == "1.60"


def test_normalize_folds_names_and_keeps_one_release_per_row(spark, sample, tmp_path):
    w = wh.normalize_sales(sample, str(tmp_path / "wh"))
    genres = {r.genre for r in w.genres.collect()}
    assert genres == {"ACTION", "Puzzle"}
    pubs = {r.publisher for r in w.publishers.collect()}
    assert "Etoile Ludique" in pubs and "Étoile Ludique" not in pubs and "N/A" in pubs
    games = w.games.join(w.genres, "genre_id").collect()
    star = sorted((g.name, g.genre) for g in games if g.name.lower().startswith("star"))
    assert star == [("Star Quest", "ACTION"), ("Star Quest", "Puzzle")]
    assert w.releases.count() == 6
    assert w.releases.select("release_id").distinct().count() == 6
    assert all(v == 0 for v in [r.violations for r in wh.validate_constraints(w).collect()])
    again = wh.normalize_sales(sample, str(tmp_path / "wh2"))
    for table in ["genres", "platforms", "publishers", "games"]:
        assert sorted(map(tuple, getattr(again, table).collect())) == sorted(map(tuple, getattr(w, table).collect()))


def test_reports(spark, sample, tmp_path):
    w = wh.normalize_sales(sample, str(tmp_path / "wh"))
    with pytest.raises(ValueError):
        wh.profit_by_region(w, [(1, "XX")])
    hits = wh.profit_by_region(w, [(40, "na"), (39, "NA"), (10, "JP")]).collect()
    assert [(h.region, h.min_profit, h.ranking) for h in hits] == [("NA", 39, "11")]
    prof = {r.genre_arg: r for r in wh.genre_profit(w, [("action", "WD"), ("Nope", "WD")]).collect()}
    assert set(prof) == {"action"} and prof["action"].genre == "ACTION"
    ranks = {(r.region, r.genre): r.genre_rank for r in wh.genre_rank(w).collect()}
    assert ranks[("WD", "ACTION")] == 1 and ranks[("WD", "Puzzle")] == 2
    pub = {(r.publisher_arg, r.genre_arg): r for r in
           wh.published_releases(w, [("etoile ludique", "Puzzle"), ("Nobody", "Action")]).collect()}
    assert pub[("etoile ludique", "Puzzle")].num_releases == 1
    assert pub[("Nobody", "Action")].publisher is None and pub[("Nobody", "Action")].num_releases == 0


def test_upserts_are_idempotent_and_requests_apply_once(spark, sample, tmp_path):
    w = wh.normalize_sales(sample, str(tmp_path / "wh"))
    requests = spark.createDataFrame(
        [(1, "Star Quest", "Nova", "Rhythm", "acme", 2), (2, "Unknown", "nova ", "Action", "New Co", 3),
         (3, "Star Quest", "Nova", "Rhythm", "acme", 1)],
        "request_id bigint, name string, platform string, genre string, publisher string, requested_at long")
    grown = wh.upsert_dimensions(w, requests)
    new = {(d, r.platform if d == "platform" else r.genre if d == "genre" else r.publisher)
           for d, df in grown.items() for r in df.filter("is_new").collect()}
    assert new == {("platform", "Nova"), ("genre", "Rhythm"), ("publisher", "New Co")}
    grown_platforms = grown["platform"].drop("is_new")
    again = wh.upsert_dimension(grown_platforms, requests.select("platform"), "platform", "platform_id")
    assert again.filter("is_new").count() == 0
    assert sorted(map(tuple, again.drop("is_new").collect())) == sorted(map(tuple, grown_platforms.collect()))
    top = w.platforms.agg(F.max("platform_id")).first()[0]
    assert grown["platform"].filter("is_new").first().platform_id > top
    state = str(tmp_path / "requests")
    log = {r.request_id: r for r in wh.add_releases(w, requests, state).collect()}
    assert log[1].releases_added == 2 and log[2].releases_added == 0 and log[3].releases_added == 2
    assert log[2].message == "New release added: Unknown on platform nova  in genre Action by publisher New Co"
    added = spark.read.parquet(f"{state}/applied").filter("release_id is not null").orderBy("release_id").collect()
    assert [r.request_id for r in added] == [3, 3, 1, 1]
    again = wh.add_releases(w, requests, state)
    assert again.count() == 3
    assert wh.all_releases(w, state).count() == w.releases.count() + 4
