"""CSV round trips, point folders and the scoring stream (equal to batch
scoring; a restart from the checkpoint neither repeats nor skips a file)."""

from __future__ import annotations

import os
import time

from sparkwright.plans import specimens as sp
from sparkwright.sources.files import (nested_as_json, read_csv, read_inferred_csv, read_json_documents,
                                      read_text_csv, read_typed_csv, scan_point_directory, write_csv)
from sparkwright.streaming import scoring


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    rows = [("a,b", 'say "hi"', "line\nbreak", ""), (None, "x", None, "y")]
    schema = "c1 string, c2 string, c3 string, c4 string"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "snap"))
    back = read_csv(spark, str(tmp_path / "snap"), schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_nested_columns_as_json(spark):
    df = spark.createDataFrame([(1, [{"a": 1, "b": "x"}])], "id int, items array<struct<a:int,b:string>>")
    assert nested_as_json(df).first().items == '[{"a":1,"b":"x"}]'


def test_text_extract_and_point_folder(spark, tmp_path):
    ext = tmp_path / "extract.csv"
    ext.write_text('ranking,name\n1,"Tide, ""Deep"" Run"\n2,Plain\n', encoding="utf-8")
    got = read_text_csv(spark, str(ext), ["ranking", "name"]).collect()
    assert [tuple(r) for r in got] == [("1", 'Tide, "Deep" Run'), ("2", "Plain")]
    folder = tmp_path / "points"
    folder.mkdir()
    (folder / "a.csv").write_text("Pt1,0.5,1.5\nPt2,-1,2\n")
    (folder / "b.csv").write_text("Pt3,3,4\n")
    pts = {r.point_id: (r.x, r.y, r.src_file) for r in scan_point_directory(spark, str(folder)).collect()}
    assert pts == {"Pt1": (0.5, 1.5, "a.csv"), "Pt2": (-1.0, 2.0, "a.csv"), "Pt3": (3.0, 4.0, "b.csv")}


def test_inferred_csv_and_json_documents(spark, tmp_path):
    (tmp_path / "nohead.csv").write_text("p,x,1\ne,f,2\n")
    df = read_inferred_csv(spark, str(tmp_path / "nohead.csv"), header=False, names=["cls", "shape", "n"])
    assert df.count() == 2 and dict(df.dtypes)["n"] == "int"
    # Made-up documents whose fields differ from line to line.
    (tmp_path / "docs.jsonl").write_text('{"name": "A", "birth": "1901"}\n{"name": "B", "knownFor": ["x"]}\n')
    docs = read_json_documents(spark, str(tmp_path / "docs.jsonl"))
    assert sorted(docs.columns) == ["birth", "knownFor", "name"]
    assert {r.name: r.birth for r in docs.collect()} == {"A": "1901", "B": None}


def test_typed_csv_binds_by_position(spark, tmp_path):
    (tmp_path / "typed.csv").write_text("class,shape,n\np,x,1\ne,,2\n")
    df = read_typed_csv(spark, str(tmp_path / "typed.csv"), "cls string, cap_shape string, n int")
    assert [tuple(r) for r in df.collect()] == [("p", "x", 1), ("e", None, 2)]


def _feed_files(folder, rows_per_file):
    folder.mkdir()
    header = "specimen_id,file_name,arrived_at,collected_at,cap_shape,cap_surface,mushroom_classification\n"
    sid = 0
    for n, shapes in enumerate(rows_per_file):
        name = f"feed-{n:03d}.csv"
        lines = [header]
        for shape in shapes:
            cls = "" if sid % 13 == 0 else ("1.0" if shape in "xf" else "0.0")
            lines.append(f"{sid},{name},2026-04-01T00:00:00.000Z,2026-03-30T00:00:00.000Z,{shape},y,{cls}\n")
            sid += 1
        lines.append(lines[-1])  # a row delivered twice
        (folder / name).write_text("".join(lines))
        os.utime(folder / name, (time.time() - 100 + n, time.time() - 100 + n))


def test_stream_equals_batch_and_resumes(spark, tmp_path):
    train_rows = [(i, "p" if s in "xf" else "e", s, "y") for i, s in enumerate("xfkbsc" * 30)]
    training = sp.training_rows(spark.createDataFrame(
        train_rows, "specimen_id bigint, mushroom_class string, cap_shape string, cap_surface string"))
    model = sp.fit_model(training, sp.random_forest())
    inbox = tmp_path / "inbox"
    _feed_files(inbox, ["xfkbs", "cwxfk", "bscxf", "kbw"])

    def scored():
        return scoring.score(scoring.drop_incomplete_rows(scoring.csv_file_stream(spark, str(inbox))), model)

    full = scoring.run_to_files(scored(), scoring.SinkRun(str(tmp_path / "o1"), str(tmp_path / "c1")))
    batch = scoring.score(scoring.drop_incomplete_rows(
        spark.read.schema(scoring.FEED_SCHEMA).option("header", True).csv(str(inbox))), model)

    def key(df):
        return sorted(map(tuple, df.select(*scoring.SCORED_COLUMNS).collect()), key=repr)

    assert key(full) == key(batch)
    assert full.filter("cap_shape = 'w'").count() == 3
    run = scoring.SinkRun(str(tmp_path / "o2"), str(tmp_path / "c2"))
    scoring.run_part_way(scored(), run, batches=2)
    resumed = scoring.run_to_files(scored(), run)
    assert key(resumed) == key(full)


def test_settings_hold_until_the_source_is_open(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    _feed_files(inbox, ["xf"])
    seen = []
    unset = type(spark.conf).unset

    def noted(conf, key):
        seen.extend(q.status["message"] for q in spark.streams.active)
        unset(conf, key)

    monkeypatch.setattr(type(spark.conf), "unset", noted)
    rows = scoring.run_to_files(scoring.csv_file_stream(spark, str(inbox)),
                                scoring.SinkRun(str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    assert rows.count() == 3 and seen and not any(message.startswith("Initializing") for message in seen)
