"""Document operators on hand-made collections: exact field matching, first
match by key, null conditions, varying fields and the person generator."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sparkwright.operators import documents as docs
from sparkwright.sources.generate import STATES, generate_people


def people(spark):
    rows = [(1, "WI", 50000, ["Ann B Cole", '{"name": "Bo C Cole"}']),
            (2, "WI", None, []),
            (3, "CO", 70000, None),
            (4, None, 60000, ['{"name": 5}', '["x"]', "plain"]),
            (5, "wi", 80000, ["Hugo A Berg"])]
    return spark.createDataFrame(rows, "pid bigint, state string, salary int, children array<string>")


def test_normalize_array_items(spark):
    out = {r.pid: r.c for r in people(spark).select("pid", docs.normalize_array_items("children").alias("c"))
           .collect()}
    assert out[1] == ["Ann B Cole", "Bo C Cole"]
    assert out[2] == [] and out[3] is None
    assert out[4] == ['{"name": 5}', '["x"]', "plain"]


def test_update_one_changes_only_the_first_match(spark):
    df = people(spark)
    change = docs.update_one(df, F.col("state") == "WI", {"state": F.lit("CO")}, "pid")
    states = {r.pid: r.state for r in change.collection.collect()}
    assert states == {1: "CO", 2: "WI", 3: "CO", 4: None, 5: "wi"}
    assert tuple(change.counts.first()) == (1, 1)
    same = docs.update_many(df, F.col("state") == "CO", {"state": F.lit("CO")})
    assert tuple(same.counts.first()) == (1, 0)


def test_null_condition_never_deletes(spark):
    remaining, deleted = docs.delete_many(people(spark), F.col("state") != "WI")
    assert sorted(r.pid for r in deleted.collect()) == [3, 5]
    assert sorted(r.pid for r in remaining.collect()) == [1, 2, 4]
    rest, first = docs.delete_one(people(spark), F.col("state") == "WI", "pid")
    assert [r.pid for r in first.collect()] == [1] and rest.count() == 4


def test_group_stats_having(spark):
    stats = docs.group_stats(people(spark), "state", "salary", ("avg", "min", "max", "count"), min_avg=50000)
    got = {r.state: (r["avg"], r["count"]) for r in stats.collect()}
    assert got == {"CO": (70000.0, 1), None: (60000.0, 1), "wi": (80000.0, 1), "WI": (50000.0, 2)}


def test_parse_documents_unions_fields(spark):
    # Made-up documents with varying key order, spacing, escapes and nulls.
    bodies = [(1, '{"name": "Hugo Novak", "birth": "1949"}'),
              (2, '{ "birth":"10-10-1965" ,"name":"S\\u00f8ren Ibarra","knownFor":[] }'),
              (3, json.dumps({"name": " Ines ", "gender": None, "knownFor": ["a", "b"], "notes": "x\ny"})),
              (4, '{"name": "Hugo Novak", "birth": "1949"}')]
    df = spark.createDataFrame(bodies, "doc_id bigint, body string")
    parsed = docs.parse_documents(df, "body", ("doc_id",), {"name": "string", "birth": "string", "knownFor": "array<string>"})
    assert parsed.columns[:4] == ["doc_id", "name", "birth", "knownFor"]
    rows = {r.doc_id: r for r in parsed.collect()}
    assert rows[2].name == "Søren Ibarra" and rows[2].knownFor == [] and rows[2].gender is None
    assert rows[3].name == " Ines " and rows[3].notes == "x\ny" and rows[1].knownFor is None
    profile = {(r.field, r.json_type): r.documents for r in docs.field_profile(df).collect()}
    assert profile[("*", "object")] == 4 and profile[("gender", "null")] == 1
    assert profile[("knownFor", "array")] == 2 and profile[("name", "string")] == 4


def test_generator_is_seeded_and_split_independent(spark):
    a = generate_people(spark, 3000, seed=3, partitions=3)
    b = generate_people(spark, 3000, seed=3, partitions=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = generate_people(spark, 20000, seed=3).collect()
    assert [r.pid for r in rows] == list(range(20000))
    ages = [r.age for r in rows]
    assert min(ages) >= 18 and max(ages) <= 117
    mean_age = sum(ages) / len(ages)
    assert abs(mean_age - 67.5) < 3 * 28.87 / len(ages) ** 0.5
    assert all(r.birth == 2019 - r.age for r in rows)
    assert all(r.numChildren == 0 for r in rows if r.age <= 20)
    assert all(len(r.children) == r.numChildren and all(c.endswith(" " + r.lastName) for c in r.children)
               for r in rows)
    az = sum(r.state == "AZ" for r in rows) / len(rows)
    assert abs(az - 2 / len(STATES)) < 3 * ((2 / 50) * (48 / 50) / len(rows)) ** 0.5
    kids = [r.numChildren for r in rows if r.age > 20]
    assert abs(sum(kids) / len(kids) - 3.2) < 3 * (8 * 0.4 * 0.6 / len(kids)) ** 0.5


def test_insert_documents_adds_ids_and_fields(spark):
    base = spark.createDataFrame([(1, "Hugo Novak"), (2, "Hugo Novak")], "doc_id bigint, name string")
    # Made-up documents: one repeats existing content, one brings a new field.
    new = spark.createDataFrame([(0, "Hugo Novak", None), (1, "Ines Szabo", "f")],
                                "seq int, name string, gender string")
    out = {r.doc_id: r for r in docs.insert_documents(base, new, "doc_id", ["seq"]).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[3].name == "Hugo Novak" and out[4].gender == "f" and out[1].gender is None


def test_bodies_that_are_not_objects(spark):
    # Made-up bodies: an object, an array and one cut short.
    df = spark.createDataFrame([(1, '{"a": 1}'), (2, "[1, 2]"), (3, '{"a":')], "doc_id bigint, body string")
    profile = sorted(tuple(r) for r in docs.field_profile(df).collect())
    assert profile == [("*", "object", 3), ("a", "number", 1)]
    parsed = {r.doc_id: r.a for r in docs.parse_documents(df).collect()}
    assert parsed == {1: 1, 2: None, 3: None}
