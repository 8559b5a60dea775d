"""Quality filter by importance resampling of hashed n-grams.

Two generative models are counted over hashed text features: one of the target
text (rows labelled good and not toxic) and one of raw text (all documents).
The log ratio of the two, by length, is a document's importance weight, and the
documents with the largest Gumbel-perturbed weights are sampled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.hashing import byte_kinds, hash_windows, hash_word_starts, hash_words, text_slices
from sparkwright.llm.storage import bound_batches
from sparkwright.session import read_table

# Single words, pairs of words and beginnings of words are hashed into so many features each.
KIND_BITS = 19
FEATURES = 3 * 2**KIND_BITS
# Bytes of a word's beginnings: they tell inflected forms of a word that are each too rare to judge.
BEGINNINGS = (5, 6, 7)
SLICE = 2**14
# Rows of the target read to fit its model, drawn by hash; their ids are broadcast (16 bytes each).
MOST_LABELLED = 500_000
# Added to both counts, so that few sightings say little.
PSEUDO_COUNT = 4.0
# Log ratios above this are within chance and count as 0.
LEAST_EVIDENCE = -1.5
# A document of the target is expected to weigh at least this much for every hundred words.
LEAST_WEIGHT = -4.0
# Scale of the Gumbel noise: 1 samples in proportion to the weights, 0 takes the heaviest.
TEMPERATURE = 0.25


def document_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """The hashed features of each text, one for each occurrence, and its number of words.

    They are its lower-cased words and signs, its pairs of neighbouring words
    and the beginnings of its longer words.  Where a tenth or more of the words repeat the word before, each
    repetition is a feature of that tenth instead of a pair.
    """
    kinds = byte_kinds(split_signs=True)
    shift, kind = np.uint64(64 - KIND_BITS), np.uint64(2**KIND_BITS)
    for _, _, data, offsets in text_slices(texts):
        words = hash_words(data, offsets, lower=True, kinds=kinds)
        pairs, at = hash_windows(words, 2)
        again = words.hashes[at] == words.hashes[at + 1]
        singles, pairs, first = words.hashes >> shift, (pairs >> shift) + kind, np.searchsorted(at, words.first)
        begun = [((hash_word_starts(data, words, size, lower=True) >> shift) + kind + kind, words.end - words.start > size)
                 for size in BEGINNINGS]
        for i in range(len(offsets) - 1):
            a, b = words.first[i:i + 2]
            own = slice(first[i], first[i + 1])
            features, repeated = pairs[own], again[own]
            tenth = 10 * int(repeated.sum()) // max(1, b - a)
            if tenth:
                features = np.where(repeated, np.uint64(tenth), features)
            begun_here = [hashes[a:b][longer[a:b]] for hashes, longer in begun]
            yield np.concatenate([singles[a:b], features, *begun_here]).astype(np.int32), int(b - a)


def count_features(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """How often each feature occurs in all text (first row) and in the labelled target text (second row)."""
    sample = (labels.filter("doc_id is not null").groupBy("doc_id")
              .agg(F.min((F.coalesce("quality", F.lit(0)) == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))
              .filter("good").orderBy(F.xxhash64("doc_id")).limit(MOST_LABELLED))
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left").select("text", "good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, FEATURES), dtype=np.int64)
        for batch in batches:
            for (features, _), good in zip(document_features(batch["text"]), batch["good"].to_pylist()):
                found, times = np.unique(features, return_counts=True)
                raw[found] += times
                if good:
                    target[found] += times
        for first in range(0, len(raw), SLICE):
            part = slice(first, first + SLICE)
            if raw[part].any():
                yield pa.record_batch({"first": pa.array([first], pa.int32()), "raw": pa.array([raw[part].tobytes()]),
                                       "target": pa.array([target[part].tobytes()])})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                counts = sums.setdefault(row["first"], np.zeros((2, SLICE), dtype=np.int64))
                counts += [np.frombuffer(row[k], dtype=np.int64) for k in ("raw", "target")]
        for first, counts in sums.items():
            yield pa.record_batch({"first": pa.array([first], pa.int32()), "counts": pa.array([counts.tobytes()])})

    merged = (marked.mapInArrow(count, "first int, raw binary, target binary").repartition("first")
              .mapInArrow(merge, "first int, counts binary"))
    counts = np.zeros((2, FEATURES), dtype=np.int64)
    for row in merged.collect():  # 16 bytes for each of the FEATURES features
        counts[:, row["first"]:row["first"] + SLICE] = np.frombuffer(row["counts"], dtype=np.int64).reshape(2, SLICE)
    return counts


def weigh_documents(docs: DataFrame, counts: np.ndarray, seed: int = 17) -> DataFrame:
    """Add ``log_weight`` and ``sample_key``, the weight with Gumbel noise fixed by the row's content.

    The weight is the sum of the log ratios of target to raw text over all
    occurrences of features, for every hundred words.  A text's own features
    are taken off the raw counts, so that it is no evidence against itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    share = counts[1].sum() / max(1, counts[0].sum())

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        raw, target = shared.value
        weights = []
        for features, words in document_features(texts):
            found, times = np.unique(features, return_counts=True)
            expected = share * np.maximum(raw[found] - times, 0)
            ratios = np.log((target[found] + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))
            weights.append(100 * float((times * ratios)[ratios < LEAST_EVIDENCE].sum()) / max(1, words))
        return pa.array(weights, pa.float64())

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**40)) + 0.5) / 2.0**40
    return (docs.withColumn("log_weight", log_weight("text"))
            .withColumn("sample_key", F.col("log_weight") - TEMPERATURE * F.log(-F.log(uniform))))


def sample_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` and ``kept`` to each document.

    ``docs`` holds doc_id and text and any other columns; ``labels`` doc_id,
    quality and toxic (a null counts as not good, a repeated doc_id as its worst
    label).  As many documents are kept as weigh at least LEAST_WEIGHT: those
    with the largest keys, and all that tie with the last in two decimals.
    A null or empty text weighs 0 and is kept; without labels everything is.
    """
    weighed = weigh_documents(docs, count_features(bound_batches(docs), labels))
    level = F.greatest(F.floor(F.col("sample_key") * 100), F.lit(-10_000)).alias("level")
    levels = (weighed.groupBy(level).agg(F.count(F.lit(1)).alias("n"),
                                         F.count_if(F.col("log_weight") >= LEAST_WEIGHT).alias("wanted"))
              .orderBy(F.desc("level")).collect())  # at most about 11,000 levels
    wanted, taken, cut = sum(r["wanted"] for r in levels), 0, 0
    for row in levels:
        if taken >= wanted:
            break
        cut, taken = row["level"], taken + row["n"]
    return weighed.withColumn("kept", F.floor(F.col("sample_key") * 100) >= cut)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of each row of the documents table and whether the sample keeps it."""
    return sample_documents(read_table(spark, root, "documents").select("doc_id", "text"),
                            read_table(spark, root, "labels")).drop("text")
