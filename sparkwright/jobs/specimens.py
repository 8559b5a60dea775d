"""Runnable specimen-classification jobs: training rows, encoders, split,
tree and forest models, accuracy and stream files.

Fitted models are saved below the work root as ``PipelineModel`` folders so
the scoring streams load exactly what was trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans import specimens as sp
from sparkwright.session import (
    apply_session_defaults, fresh_dir, input_version, new_version_dir, publish, read_table, source_tag)


def _training(spark: SparkSession, root: str) -> DataFrame:
    apply_session_defaults(spark)
    return sp.training_rows(read_table(spark, root, "specimens"))


def _split(spark: SparkSession, root: str) -> DataFrame:
    return sp.split_rows(_training(spark, root))


def prepare_specimen_training(spark: SparkSession, root: str) -> DataFrame:
    """Complete specimens with the encoded label."""
    return _training(spark, root)


def label_encode_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each class letter with its label, in sorted order."""
    apply_session_defaults(spark)
    return sp.class_labels(read_table(spark, root, "specimens"))


def index_specimen_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each feature value's index by falling frequency and its count."""
    return sp.category_index(_training(spark, root))


def specimen_features(spark: SparkSession, root: str) -> DataFrame:
    """Arriving specimens (each once) encoded with indexes fitted on all training rows."""
    encoders = sp.fit_encoders(_training(spark, root))
    feed = read_table(spark, root, "specimen_feed").dropDuplicates(["specimen_id"]).dropna(subset=sp.FEATURES)
    return sp.feature_arrays(encoders, feed).select("specimen_id", "features")


def split_specimens(spark: SparkSession, root: str) -> DataFrame:
    """The train or test side of every training row (hash of seed and id)."""
    return _split(spark, root).select("specimen_id", "split")


def model_dir(spark: SparkSession, root: str, name: str) -> str:
    """A new folder for one fitted model; every fit is kept under its own name."""
    return fresh_dir(spark, "models", source_tag(root), name)


def _fit_and_save(spark: SparkSession, root: str, name: str, classifier, rows: DataFrame):
    model = sp.fit_model(rows, classifier)
    model.write().save(model_dir(spark, root, name))
    return model


def train_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the encoders and depth-1 tree on the train rows; predict the test rows."""
    split = _split(spark, root).cache()
    model = _fit_and_save(spark, root, "decision_tree", sp.decision_tree(), split.filter("split = 'train'"))
    return sp.predictions(model, split.filter("split = 'test'"))


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the encoders and seeded forest on the train rows; predict the test rows."""
    split = _split(spark, root).cache()
    model = _fit_and_save(spark, root, "random_forest", sp.random_forest(), split.filter("split = 'train'"))
    return sp.predictions(model, split.filter("split = 'test'"))


def evaluate_specimen_models(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of both models on the train and the test rows."""
    split = _split(spark, root).cache()
    train = split.filter("split = 'train'")
    out = None
    for name, clf in [("decision_tree", sp.decision_tree()), ("random_forest", sp.random_forest())]:
        model = _fit_and_save(spark, root, name, clf, train)
        for part in ["train", "test"]:
            acc = sp.accuracy(name, part, sp.predictions(model, split.filter(F.col("split") == part)))
            out = acc if out is None else out.unionByName(acc)
    return out


def write_stream_batches(spark: SparkSession, root: str) -> DataFrame:
    """Write the test rows as ten CSV file groups for a stream, which replace the earlier ones; returns each row's file."""
    test = _split(spark, root).filter("split = 'test'")
    folder = new_version_dir(spark, input_version(spark, root, "specimens"), "stream-batches", source_tag(root))
    rows = sp.write_stream_files(test, f"{folder}/files")
    publish(spark, folder)
    return rows


# ---------------------------------------------------------------- SQL statements of the same results

_TRAINING = """
WITH t AS (SELECT specimen_id, cap_shape, cap_surface, mushroom_class FROM specimens
           WHERE mushroom_class IS NOT NULL AND cap_shape IS NOT NULL AND cap_surface IS NOT NULL),
c AS (SELECT mushroom_class, CAST(row_number() OVER (ORDER BY mushroom_class) - 1 AS DOUBLE) AS label
      FROM (SELECT DISTINCT mushroom_class FROM t))
"""
PREPARE_SPECIMEN_TRAINING_SQL = _TRAINING + """
SELECT specimen_id, cap_shape, cap_surface, label AS mushroom_classification FROM t JOIN c USING (mushroom_class)"""
LABEL_ENCODE_CLASSES_SQL = """
SELECT mushroom_class, CAST(row_number() OVER (ORDER BY mushroom_class) - 1 AS DOUBLE) AS label
FROM (SELECT DISTINCT mushroom_class FROM specimens WHERE mushroom_class IS NOT NULL)"""
INDEX_SPECIMEN_CATEGORIES_SQL = _TRAINING + """
, f AS (SELECT 'cap_shape' AS feature, cap_shape AS category FROM t
        UNION ALL SELECT 'cap_surface', cap_surface FROM t)
, n AS (SELECT feature, category, count(*) AS frequency FROM f GROUP BY 1, 2)
SELECT feature, category,
  CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, category) - 1 AS INTEGER) AS idx,
  CAST(frequency AS BIGINT) AS frequency FROM n"""
_SPLIT = _TRAINING + """
, s AS (SELECT specimen_id, CASE WHEN ('0x' || substr(md5('42:' || CAST(specimen_id AS VARCHAR)), 1, 8))::UBIGINT
          / 4294967296.0 < 0.3 THEN 'test' ELSE 'train' END AS split FROM t)
"""
SPLIT_SPECIMENS_SQL = _SPLIT + "SELECT specimen_id, split FROM s"
WRITE_STREAM_BATCHES_SQL = _SPLIT + """
SELECT specimen_id, CAST(specimen_id % 10 AS INTEGER) AS file_no FROM s WHERE split = 'test'"""
# The depth-1 tree: the indicator (feature = value) with the least weighted
# Gini impurity on the train rows; each side predicts its majority label.
TRAIN_DECISION_TREE_SQL = _SPLIT + """
, lab AS (SELECT t.specimen_id, t.cap_shape, t.cap_surface, c.label, s.split
          FROM t JOIN c USING (mushroom_class) JOIN s USING (specimen_id))
, tr AS (SELECT * FROM lab WHERE split = 'train')
, cand AS (SELECT DISTINCT 0 AS f, cap_shape AS v FROM tr UNION SELECT DISTINCT 1, cap_surface FROM tr)
, side AS (
  SELECT cand.f, cand.v,
    count(*) FILTER (WHERE CASE cand.f WHEN 0 THEN tr.cap_shape ELSE tr.cap_surface END = cand.v) AS nl,
    count(*) FILTER (WHERE CASE cand.f WHEN 0 THEN tr.cap_shape ELSE tr.cap_surface END = cand.v
                       AND tr.label = 1) AS pl,
    count(*) AS n, count(*) FILTER (WHERE tr.label = 1) AS p
  FROM cand, tr GROUP BY cand.f, cand.v)
, scored AS (
  SELECT f, v, nl, pl, n - nl AS nr, p - pl AS pr,
    (CASE WHEN nl = 0 THEN 0 ELSE nl * (1 - (pl * pl + (nl - pl) * (nl - pl)) / (nl * nl)) END
     + CASE WHEN n - nl = 0 THEN 0 ELSE (n - nl) * (1 - ((p - pl) * (p - pl) + (n - nl - p + pl) * (n - nl - p + pl))
       / ((n - nl) * (n - nl))) END) / n AS impurity
  FROM side)
, best AS (SELECT * FROM scored ORDER BY impurity, f, v LIMIT 1)
SELECT lab.specimen_id, lab.label,
  CAST(CASE WHEN CASE best.f WHEN 0 THEN lab.cap_shape ELSE lab.cap_surface END = best.v
       THEN CASE WHEN best.pl * 2 > best.nl THEN 1.0 ELSE 0.0 END
       ELSE CASE WHEN best.pr * 2 > best.nr THEN 1.0 ELSE 0.0 END END AS DOUBLE) AS prediction
FROM lab, best WHERE lab.split = 'test'"""
