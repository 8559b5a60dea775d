"""Importance resampling against a plain-Python version that writes out every run of words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np

from sparkwright.llm import target_sampling


def _features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(x.encode()) % 10_000 for x in runs]


def _expected(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    s, t = (np.bincount([b for x in texts for b in _features(x)], minlength=10_000)
            for texts in ([x for _, x in docs], target))
    total = (s.sum(), t.sum())
    rows = []
    for key, text in docs:
        found = _features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total[0] + 10_000) / ((s[b] + 1) * (total[1] + 10_000))))
                     for b in found)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(found), weight, score))
    able = sorted((r for r in rows if r[1] >= 57), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {id(r): i + 1 for i, r in enumerate(able[:5 * len(able) // 100])}
    return sorted(((*r, ranks.get(id(r))) for r in rows), key=repr)


def test_long_texts_are_cut_between_words(monkeypatch):
    texts = ["One two-three " * 50, None, "", "w" * 900, "four"]
    whole = target_sampling.run_buckets([x and x.encode() for x in texts], 10_000)
    monkeypatch.setattr(target_sampling, "WINDOW_BYTES", 10)
    cut = target_sampling.run_buckets([x and x.encode() for x in texts], 10_000)
    assert whole[1].tolist() == cut[1].tolist() == [150, 0, 0, 1, 1]
    for (a, at), (b, also_at) in zip(whole[0], cut[0]):
        assert a.tolist() == b.tolist() and at.tolist() == also_at.tolist()
    assert sorted(np.concatenate([a for a, _ in cut[0]]).tolist()) == sorted(b for x in texts for b in _features(x))


def test_sample_equals_written_out_runs(spark):
    words = "the Cat,sat on-a mat 42 été ÉTÉ Straße naïve x y z_ zebra  space 日本語".split(" ")
    docs = [(i, " ".join(words[(i * j + j) % len(words)] for j in range(i % 60))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, "?!\n"), (903, "w" * 9_000 + " tail"), (904, "long text " * 5_000),
             (None, "no id " * 12), (5, docs[5][1]), (59, docs[59][1])]
    target = ["the cat sat on a mat", None, "", "ZEBRA zebra"]
    table = spark.createDataFrame([(k, v, 1, 2.0) for k, v in docs], "doc_id long, text string, weight int, n double")
    found = target_sampling.sample_toward_target(
        table.repartition(5), spark.createDataFrame([(x,) for x in target], "text string"))
    assert sorted((tuple(r)[:5] for r in found.collect()), key=repr) == _expected(docs, target)


def test_given_tables_equal_written_out_runs(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    found = target_sampling.document_target_sample(spark, root).collect()
    assert sorted((tuple(r)[:4] for r in found), key=repr) == sorted((r[:4] for r in _expected(docs, target)), key=repr)
    ranks = sorted(r["rank"] for r in found if r["rank"])
    assert ranks == list(range(1, sum(r.n_words >= 20 for r in found) * 5 // 100 + 1))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    assert target_sampling.sample_toward_target(docs, target).count() == 0
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert target_sampling.sample_toward_target(one, target).first()["rank"] is None
    assert target_sampling.sample_toward_target(one, target, percent=100).first()["rank"] == 1


def test_checksums_of_joined_texts():
    parts = [b"", b"a", b"word", b"x" * 63, b"y" * 64, b"z" * 5_000, bytes(range(128, 256)) * 600]
    for left in parts:
        joined = target_sampling.append_checksums(
            np.full(len(parts), zlib.crc32(left), np.uint32), np.array([zlib.crc32(x) for x in parts], np.uint32),
            np.array([len(x) for x in parts]))
        assert joined.tolist() == [zlib.crc32(left + x) for x in parts]
