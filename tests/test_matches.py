"""Match ingest and reshaping on hand-made pages and payloads, checked
against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from pyspark.sql import functions as F

from sparkwright.plans import matches as mp
from sparkwright.sources.html_links import anchors_of

# A made-up listing page with links the parser must skip or keep.
PAGE = """<html><head><script>var s = '<a href="/replay/in-script">';</script>
<style>a[href="/replay/in-style"] {}</style></head><body>
<A HREF="/replay/r1">one</A> <a>no href</a> <a href="/replays?page=2">next</a>
<!-- <a href="/replay/in-comment"> -->
<a class="x" href="/replay/r2?t=1">two</a><a href="https://site.example/replay/abs">abs</a>
<a href="/replay/r&#49;#frag">entity</a><a href="/player/p1">player</a><a href="/replay/r1"/>
</body></html>"""


def player(name, car="Falcon", goals=1, mvp=None, old=False):
    core = {"shots": 2, "shots_against": 1, "goals": goals, "goals_against": 0, "saves": 1, "assists": 0,
            "score": 100 * goals}
    if mvp:
        core["mvp"] = True
    pos = {s: float(i) for i, s in enumerate(mp.POSITIONING_STATS)}
    if old:
        for s in ["goals_against_while_last_defender", "time_most_forward", "percent_most_forward"]:
            pos.pop(s)
    return {"start_time": 0.0, "end_time": 300.0, "name": name, "car_id": 7, "car_name": car,
            "stats": {"core": core, "positioning": pos}}


def body(rid, created, blue, orange, old=False, **extra):
    b = {"id": rid, "created": created, "playlist_id": "ranked", "duration": 300,
         "blue": {"stats": {"ball": {"possession_time": 10.0, "time_in_side": 20.0}}, "players": blue},
         "orange": {"stats": {"ball": {"possession_time": 5.0}}, "players": orange}}
    if not old:
        b["min_rank"] = {"name": "Gold"}
    b.update(extra)
    return b


def test_anchor_parser():
    hrefs = anchors_of(PAGE)
    assert hrefs == ["/replay/r1", None, "/replays?page=2", "/replay/r2?t=1", "https://site.example/replay/abs",
                     "/replay/r1#frag", "/player/p1", "/replay/r1"]


def test_replay_links(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no links</p>")], "page_id bigint, html string")
    got = sorted(tuple(r) for r in mp.replay_links(pages).collect())
    assert got == [(1, 1, "r1"), (1, 4, "r2"), (1, 6, "r1"), (1, 8, "r1")]


def fixtures(spark):
    t = dt.datetime
    new = body("m1", "2026-04-01T10:00:00Z", [player("A", mvp=True), player("B", goals=2)], [player("C")],
               overtime_seconds=None)
    newer = body("m1", "2026-04-01T10:00:00Z", [player("A", mvp=True), player("B", goals=3)], [player("C")])
    old = body("m2", "2026-02-01T10:00:00Z", [player("D", old=True)], [player("E", old=True), player("F", old=True),
                                                                       player("G", old=True), player("H", old=True)],
               old=True, overtime_seconds=12.5)
    pyrepr = repr(body("m3", "2026-05-01T00:00:00Z", [player("A", car=None)], [], blue_extra=True))
    payloads = [("m1", t(2026, 4, 2), 200, "json", json.dumps(new)),
                ("m1", t(2026, 4, 3), 200, "json", json.dumps(newer)),
                ("m1", t(2026, 4, 4), 200, "json", json.dumps(newer)[:50]),     # cut short
                ("m2", t(2026, 2, 2), 200, "json", json.dumps(old)),
                ("m3", t(2026, 5, 2), 200, "pyrepr", pyrepr),
                ("m4", t(2026, 5, 2), 429, "json", None),
                ("m5", t(2026, 5, 2), 200, "pyrepr", "{'id': 'm5', 'x': Tru"),
                ("zz", t(2026, 5, 2), 200, "json", json.dumps(new))]                # not listed
    links = spark.createDataFrame([(1, i + 1, r) for i, r in enumerate(["m1", "m2", "m3", "m4", "m5", "m6", "m1"])],
                                  "page_id bigint, pos int, replay_id string")
    pay = spark.createDataFrame(payloads, "replay_id string, fetched_at timestamp, http_status int, codec string, "
                                          "body string")
    return links, pay


def test_compile_and_reject(spark):
    links, pay = fixtures(spark)
    matches, rejects = mp.compile_matches(links, pay)
    summary = {r.replay_id: r for r in mp.match_summary(matches).collect()}
    assert set(summary) == {"m1", "m2", "m3"}
    assert summary["m1"].fetched_at == dt.datetime(2026, 4, 3)
    assert summary["m2"].overtime_seconds == 12.5 and summary["m2"].min_rank is None
    assert summary["m2"].orange_players == 4 and summary["m3"].orange_players == 0
    assert {r.replay_id: r.reason for r in rejects.collect()} == {"m4": "http_error", "m5": "unparsable",
                                                                 "m6": "no_fetch"}
    merged, _ = mp.compile_matches(links, pay.filter("replay_id = 'm2'"), earlier=matches)
    assert merged.count() == 3
    # Incremental: the first compile saw all but the newest m1 fetch; the second
    # decodes only that one and ends equal to compiling everything at once.
    older = pay.filter("NOT (replay_id = 'm1' AND fetched_at > '2026-04-02 12:00:00')")
    first, _ = mp.compile_matches(links, older)
    assert {r.replay_id: r.fetched_at for r in first.collect()}["m1"] == dt.datetime(2026, 4, 2)
    second, rej2 = mp.compile_matches(links, pay, earlier=first, seen=mp.fetch_keys(older))
    whole = sorted((r.replay_id, r.fetched_at, r.body_json) for r in matches.collect())
    assert sorted((r.replay_id, r.fetched_at, r.body_json) for r in second.collect()) == whole
    assert {r.replay_id: r.reason for r in rej2.collect()} == {"m4": "http_error", "m5": "unparsable",
                                                              "m6": "no_fetch"}


def test_reshaping(spark):
    links, pay = fixtures(spark)
    matches, _ = mp.compile_matches(links, pay)
    sides = {(r.replay_id, r.side): r for r in mp.split_sides(matches).collect()}
    assert len(sides) == 6 and sides[("m1", "orange")].time_in_side is None and sides[("m2", "orange")].n_players == 4
    cmp = {(r.replay_id, r.metric): r for r in mp.compare_sides(matches).collect()}
    assert cmp[("m1", "goals")].blue == 4.0 and cmp[("m1", "goals")].diff == 3.0
    assert cmp[("m1", "time_in_side")].diff is None and cmp[("m3", "goals")].orange == 0.0
    wide = {(r.replay_id, r.side): r for r in mp.players_wide(matches).collect()}
    assert wide[("m1", "blue")].p2_goals == 3 and wide[("m1", "blue")].p3_name is None
    long = mp.players_long(matches)
    rows = {(r.replay_id, r.side, r.slot): r for r in long.collect()}
    assert ("m2", "orange", 4) not in rows and ("m2", "orange", 3) in rows
    assert rows[("m1", "blue", 1)].mvp is True and rows[("m1", "blue", 2)].mvp is False
    assert rows[("m2", "blue", 1)].time_most_forward is None
    cars = {r.car_name: tuple(r)[1:] for r in mp.counts_by_slot(long, "car_name").collect()}
    assert None not in cars and cars["Falcon"] == (4, 2, 1, 7)
    top = mp.top_by_total(mp.counts_by_slot(long, "name"), "name", 3).collect()
    assert [(r.position, r.name, r.total) for r in top] == [(1, "A", 2), (2, "B", 1), (3, "C", 1)]


def test_flatten_by_present_fields(spark):
    links, pay = fixtures(spark)
    matches, _ = mp.compile_matches(links, pay)
    flat = mp.flatten_matches(matches)
    assert flat.columns[:6] == ["replay_id", "created", "playlist_id", "duration", "overtime_seconds",
                                "min_rank_name"]
    assert flat.columns[-2:] == ["blue_players", "orange_players"] and "blue_name" not in flat.columns
    diff = {r.path: r.only_in for r in mp.schema_diff(matches).collect()}
    assert diff["min_rank.name"] == "late" and diff["blue.players[].stats.positioning.time_most_forward"] == "late"
    cleaned = {r.replay_id: r for r in mp.clean_match_batches(matches).collect()}
    assert cleaned["m2"].batch == "early" and cleaned["m2"].min_rank_name is None
    assert cleaned["m1"].overtime_seconds is None and cleaned["m2"].overtime_seconds == 12.5
    nulls = {r.column_name: r.missing for r in mp.null_profile(mp.flatten_matches(matches, scalars_only=True))
             .collect()}
    assert nulls["min_rank_name"] == 1 and "replay_id" not in nulls
    prof = {r.column_name: r for r in mp.table_profile(flat).collect()}
    assert prof["created"].data_type == "timestamp" and prof["duration"].rows == 3


def test_correlation_matches_plain_python(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(200):
        a = rng.gauss(0, 1)
        rows.append((a, 2 * a + rng.gauss(0, 0.1), None if rng.random() < 0.2 else rng.gauss(0, 1), 1.0,
                     float("nan") if rng.random() < 0.1 else rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, "a double, b double, c double, k double, n double")
    got = {(r.a, r.b): (r.r, r.n) for r in mp.correlation_pairs(df, [(c, F.col(c)) for c in "abckn"]).collect()}
    assert len(got) == 10

    def pearson(i, j):
        pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None
                 and not math.isnan(r[i]) and not math.isnan(r[j])]
        n = len(pairs)
        mx = sum(p[0] for p in pairs) / n
        my = sum(p[1] for p in pairs) / n
        sxy = sum((x - mx) * (y - my) for x, y in pairs)
        sxx = sum((x - mx) ** 2 for x, _ in pairs)
        syy = sum((y - my) ** 2 for _, y in pairs)
        return (sxy / math.sqrt(sxx * syy) if sxx > 0 and syy > 0 else None), n

    names = "abckn"
    for i in range(5):
        for j in range(i + 1, 5):
            r, n = got[(names[i], names[j])]
            er, en = pearson(i, j)
            assert n == en
            assert (r is None and er is None) or abs(r - er) < 1e-9


def test_a_null_beside_an_object_keeps_its_path(spark):
    bodies = [("2026-01-01", '{"rank": null, "a": 1.25, "items": []}'), ("2026-01-02", '{"rank": {"name": "x"}, "items": [{"b": 1}]}'),
              ("2026-04-01", '{"rank": {"name": "y"}, "a": 2, "items": [{"b": null}]}')]
    matches = spark.createDataFrame(bodies, "created string, body_json string").select(
        F.struct("created").alias("match"), "body_json")
    assert [tuple(r) for r in mp.schema_diff(matches).collect()] == [("rank", "early")]


def test_fields_of_array_items_keep_their_own_paths(spark):
    bodies = [("2026-01-01", '{"a": [{"r": null}, {"r": {"n": 1}}], "e": [], "o": {}}'), ("2026-04-01", '{"a": [{"r": {"n": 2}}, 3], "o": {"x": [[1]]}}')]
    matches = spark.createDataFrame(bodies, "created string, body_json string").withColumn("match", F.struct("created"))
    assert mp.present_paths(matches, mp.batch_of(matches)) == {
        "early": {"a[].r", "a[].r.n", "e[]", "o"}, "late": {"a[].r.n", "a[]", "o.x[][]"}}
