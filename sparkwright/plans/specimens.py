"""Classify specimens from two categorical features with shallow trees.

Training rows are specimens with a class and both features.  Features are
indexed by falling frequency (an unseen or missing value gets one extra
index), one-hot encoded (the extra index encodes as all zeros) and assembled
into one vector; the label is the class's position in sorted order.  The
encoders and the classifier are fitted as one ``Pipeline``, so the saved
model scores batches and streams alike.

The train/test split is a hash of (seed, specimen_id), so a row's side never
depends on partitioning, order or the other rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["cap_shape", "cap_surface"]
CLASS_COL = "mushroom_class"
LABEL = "mushroom_classification"
# Edible is 0.0 and poisonous 1.0, also where the training rows hold only one of them.
CLASSES = ["e", "p"]
SPLIT_SEED = 42
TEST_SHARE = 0.3
FOREST_SEED = 42


def label_encoder(training: DataFrame):
    """Classes to 0..k-1 in sorted (code-point) order."""
    return StringIndexer(inputCol=CLASS_COL, outputCol=LABEL, stringOrderType="alphabetAsc",
                         handleInvalid="skip").fit(training.filter(F.col(CLASS_COL).isNotNull()))


def class_labels(specimens: DataFrame) -> DataFrame:
    """(mushroom_class, label) for every distinct non-null class."""
    model = label_encoder(specimens)
    # The fitted label list is model metadata: one entry per class.
    rows = [(c, float(i)) for i, c in enumerate(model.labels)]
    return specimens.sparkSession.createDataFrame(rows, f"{CLASS_COL} string, label double")


def training_rows(specimens: DataFrame) -> DataFrame:
    """Specimens with class and both features present, with the encoded label."""
    complete = specimens.dropna(subset=[CLASS_COL] + FEATURES)
    model = label_encoder(complete)
    if set(model.labels) < set(CLASSES):
        model = StringIndexerModel.from_labels(CLASSES, CLASS_COL, LABEL, handleInvalid="skip")
    return model.transform(complete).select("specimen_id", *FEATURES, LABEL)


def category_index(training: DataFrame) -> DataFrame:
    """(feature, category, idx, frequency): values by falling frequency, ties
    by value; the same order the pipeline's indexers use."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("category")) for f in FEATURES])
    counts = training.select(F.inline(entries)).groupBy("feature", "category").agg(
        F.count(F.lit(1)).alias("frequency"))
    # One window partition per feature, over its distinct values only.
    w = Window.partitionBy("feature").orderBy(F.col("frequency").desc(), F.col("category").asc())
    return counts.select("feature", "category", (F.row_number().over(w) - 1).cast("int").alias("idx"),
                         "frequency")


def split_fraction(key: Column, seed: int = SPLIT_SEED) -> Column:
    """A number in [0, 1) from the MD5 of 'seed:key'."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(1 << 32))


def split_rows(training: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Adds ``split``: 'test' for about ``test_share`` of the rows, else 'train'."""
    return training.withColumn(
        "split", F.when(split_fraction(F.col("specimen_id"), seed) < F.lit(test_share), "test").otherwise("train"))


def encoder_stages() -> list:
    """Indexers (unseen values get one extra index), one-hot encoders and the assembler."""
    idx = [f"{f}_idx" for f in FEATURES]
    vec = [f"{f}_vec" for f in FEATURES]
    return [
        StringIndexer(inputCols=FEATURES, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
        VectorAssembler(inputCols=vec, outputCol="features"),
    ]


def fit_encoders(training: DataFrame) -> PipelineModel:
    """The encoder stages fitted on ``training``."""
    return Pipeline(stages=encoder_stages()).fit(training)


def feature_arrays(encoders: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``features`` as an array of doubles."""
    return encoders.transform(rows).withColumn("features", vector_to_array("features"))


def decision_tree() -> DecisionTreeClassifier:
    """One classification tree of depth 1 by Gini impurity."""
    return DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, maxDepth=1, maxBins=4,
                                  impurity="gini", seed=FOREST_SEED)


def random_forest() -> RandomForestClassifier:
    """Twenty seeded depth-1 trees on bootstrap samples, four candidate features per split."""
    return RandomForestClassifier(featuresCol="features", labelCol=LABEL, maxDepth=1, maxBins=4, numTrees=20,
                                  featureSubsetStrategy="4", bootstrap=True, impurity="gini", seed=FOREST_SEED)


def fit_model(training: DataFrame, classifier) -> PipelineModel:
    """Encoders and classifier fitted together as one reusable model."""
    return Pipeline(stages=encoder_stages() + [classifier]).fit(training)


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(specimen_id, label, prediction) for ``rows``."""
    return model.transform(rows).select("specimen_id", F.col(LABEL).alias("label"), "prediction")


def accuracy(model_name: str, split_name: str, scored: DataFrame) -> DataFrame:
    """One row: the number of scored rows and the share predicted right."""
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).select(
        F.lit(model_name).alias("model"), F.lit(split_name).alias("split"), "rows", "accuracy")


def file_numbers(rows: DataFrame, files: int = 10) -> Column:
    """The stream file a row goes to: its specimen_id modulo ``files``."""
    return F.pmod(F.col("specimen_id"), F.lit(files)).cast("int")


def write_stream_files(rows: DataFrame, path: str, files: int = 10) -> DataFrame:
    """Write test rows as CSV files with a header (cap_shape, cap_surface,
    mushroom_classification) into the new folder ``path``, one subfolder per
    file number; returns (specimen_id, file_no)."""
    numbered = rows.withColumn("file_no", file_numbers(rows, files))
    (numbered.select("file_no", *FEATURES, LABEL).repartition(files, "file_no")
     .write.partitionBy("file_no").option("header", True).csv(path))
    return numbered.select("specimen_id", "file_no")
