"""The match jobs equal a plain-Python reading of the same landed pages and
payloads (standard HTML parser, json and ast), on the small and odd tables."""

from __future__ import annotations

import ast
import json
import re
from html.parser import HTMLParser

import pandas as pd
import pytest

from sparkwright.jobs import matches as mj


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs.append(next((v for k, v in attrs if k == "href"), None))


def _decode(row):
    if row.http_status != 200 or row.body is None:
        return None
    try:
        value = json.loads(row.body) if row.codec == "json" else ast.literal_eval(row.body)
    except (ValueError, SyntaxError):
        return None
    return value if isinstance(value, dict) else None


def _expected(root):
    pages = pd.read_parquet(f"{root}/listing_pages.parquet")
    payloads = pd.read_parquet(f"{root}/match_payloads.parquet")
    links = []
    for page_id, html in zip(pages.page_id, pages.html):
        parser = _Anchors()
        parser.feed(html)
        parser.close()
        for pos, href in enumerate(parser.hrefs, 1):
            if href is not None and href.startswith("/replay/"):
                links.append((int(page_id), pos, re.split(r"[?#]", href[len("/replay/"):])[0]))
    listed = {link[2] for link in links}
    best, reasons = {}, {}
    for row in payloads.itertuples():
        if row.replay_id in listed:
            value = _decode(row)
            if value is not None and (row.replay_id not in best or row.fetched_at > best[row.replay_id][0]):
                best[row.replay_id] = (row.fetched_at, value)
    for rid in listed - set(best):
        rows = payloads[payloads.replay_id == rid]
        reasons[rid] = ("no_fetch" if len(rows) == 0 else
                        "http_error" if not (rows.http_status == 200).any() else "unparsable")
    return sorted(links), best, reasons


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_match_jobs_equal_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    links, best, reasons = _expected(root)
    assert sorted(tuple(r) for r in mj.extract_replay_links(spark, root).collect()) == links
    summary = {r.replay_id: r for r in mj.compile_match_payloads(spark, root).collect()}
    assert set(summary) == set(best)
    for rid, (fetched_at, v) in best.items():
        s = summary[rid]
        assert (s.fetched_at, s.playlist_id, s.duration, s.overtime_seconds, s.min_rank,
                s.blue_players, s.orange_players) == (
            pd.Timestamp(fetched_at).to_pydatetime(), v.get("playlist_id"), v.get("duration"),
            v.get("overtime_seconds"), (v.get("min_rank") or {}).get("name"),
            len(v["blue"]["players"]), len(v["orange"]["players"]))
    assert {r.replay_id: r.reason for r in mj.payload_rejects(spark, root).collect()} == reasons
    expected_players = {}
    for rid, (_, v) in best.items():
        for side in ("blue", "orange"):
            for slot, p in enumerate(v[side]["players"][:3], 1):
                core = (p.get("stats") or {}).get("core") or {}
                expected_players[(rid, side, slot)] = (p.get("name"), p.get("car_name"), core.get("goals"),
                                                       bool(core.get("mvp", False)))
    got = {(r.replay_id, r.side, r.slot): (r.name, r.car_name, r.goals, r.mvp)
           for r in mj.players_long(spark, root).collect()}
    assert got == expected_players
