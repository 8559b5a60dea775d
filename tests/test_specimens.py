"""Specimen encoding, split and models on hand-made rows."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from sparkwright.plans import specimens as sp


def specimens(spark, n=400):
    rows = []
    for i in range(n):
        shape = "xfkbsc"[i % 6] if i % 37 else None
        surface = "ysfg"[(i // 3) % 4]
        cls = "p" if (shape in ("x", "f") and surface != "g") or i % 11 == 0 else "e"
        rows.append((i, None if i % 53 == 0 else cls, shape, surface))
    return spark.createDataFrame(rows, "specimen_id bigint, mushroom_class string, cap_shape string, cap_surface string")


def test_training_rows_and_labels(spark):
    raw = specimens(spark)
    train = sp.training_rows(raw)
    assert train.filter(F.col("cap_shape").isNull() | F.col("mushroom_classification").isNull()).count() == 0
    labels = {r.mushroom_class: r.label for r in sp.class_labels(raw).collect()}
    assert labels == {"e": 0.0, "p": 1.0}
    got = {r.specimen_id: r.mushroom_classification for r in train.collect()}
    exp = {r.specimen_id: (1.0 if r.mushroom_class == "p" else 0.0) for r in raw.dropna().collect()}
    assert got == exp


def test_category_index_matches_the_pipeline_indexer(spark):
    train = sp.training_rows(specimens(spark))
    idx = sp.category_index(train)
    for f in sp.FEATURES:
        labels = StringIndexer(inputCol=f, outputCol="i", stringOrderType="frequencyDesc").fit(train).labels
        ours = [r.category for r in idx.filter(F.col("feature") == f).orderBy("idx").collect()]
        assert ours == list(labels)


def test_split_depends_only_on_the_id(spark):
    train = sp.training_rows(specimens(spark, 3000))
    a = {r.specimen_id: r.split for r in sp.split_rows(train).collect()}
    b = {r.specimen_id: r.split for r in sp.split_rows(train.repartition(7).filter("specimen_id % 2 = 0")).collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) < 0.03


def test_unseen_category_encodes_as_zeros(spark):
    train = sp.training_rows(specimens(spark))
    enc = sp.fit_encoders(train)
    k_shape = train.select("cap_shape").distinct().count()
    k_surface = train.select("cap_surface").distinct().count()
    rows = spark.createDataFrame([(1, "w", "y"), (2, "x", "zz")], "specimen_id bigint, cap_shape string, cap_surface string")
    feats = {r.specimen_id: r.features for r in sp.feature_arrays(enc, rows).collect()}
    assert len(feats[1]) == k_shape + k_surface
    assert sum(feats[1][:k_shape]) == 0 and sum(feats[1][k_shape:]) == 1
    assert sum(feats[2][:k_shape]) == 1 and sum(feats[2][k_shape:]) == 0


def test_tree_and_forest_laws(spark):
    split = sp.split_rows(sp.training_rows(specimens(spark, 2000))).cache()
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    tree = sp.fit_model(train, sp.decision_tree())
    preds = tree.transform(test)
    assert preds.select("prediction").distinct().count() <= 2
    root = tree.stages[-1]
    assert root.depth <= 1
    forest = sp.fit_model(train, sp.random_forest())
    p1 = sorted(map(tuple, sp.predictions(forest, test).collect()))
    p2 = sorted(map(tuple, sp.predictions(sp.fit_model(train, sp.random_forest()), test).collect()))
    assert p1 == p2
    acc = sp.accuracy("random_forest", "test", sp.predictions(forest, test)).first().accuracy
    majority = max(test.filter(F.col("mushroom_classification") == v).count() for v in (0.0, 1.0)) / test.count()
    assert acc >= majority - 0.01


def test_stream_files(spark, tmp_path):
    import glob

    rows = sp.split_rows(sp.training_rows(specimens(spark, 600))).filter("split = 'test'")
    out = str(tmp_path / "files")
    assigned = {r.specimen_id: r.file_no for r in sp.write_stream_files(rows, out).collect()}
    assert assigned == {r.specimen_id: r.specimen_id % 10 for r in rows.collect()}
    for n in range(10):
        files = glob.glob(f"{out}/file_no={n}/*.csv")
        assert len(files) == 1
        with open(files[0]) as fh:
            assert fh.readline().strip() == "cap_shape,cap_surface,mushroom_classification"
    back = spark.read.option("header", True).csv(out)
    assert back.count() == len(assigned)
