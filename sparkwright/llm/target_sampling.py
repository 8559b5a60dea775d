"""Importance resampling of documents toward a target text collection.

Runs of one to three words are hashed by CRC-32 into buckets.  A bucket's gain
says how much more common it is in the target than in the documents; a
document's weight is the sum of the gains of all its runs, and the documents
with the largest Gumbel-perturbed weights are drawn.

Words are looked up by an Aho-Corasick automaton whose entries are the distinct
words between two delimiters, each carrying its checksum and its length.  The
checksum of a run of words follows from those of its words, so no run is ever
written out as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.storage import bound_batches, stored
from sparkwright.operators.keys import global_position
from sparkwright.session import read_table

BUCKETS = 10_000
# Bytes of text whose distinct words share one automaton.
WINDOW_BYTES = 2_000_000
# A-Z in lower case, digits, a-z and all bytes beyond ASCII as they are, every other byte a space.
_WORD_BYTES = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else i if i >= 128 else 0x20 for i in range(256))


def _shift_tables() -> np.ndarray:
    """``tables[j, d]`` moves a checksum over ``d * 64**j`` more bytes: four lookups, one for each of its bytes."""
    value = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None]))
    one_byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one_byte = np.where(one_byte & 1, (one_byte >> 1) ^ np.uint32(0xEDB88320), one_byte >> 1)
    step = (value >> 8) ^ one_byte[value & 255]
    tables = np.empty((5, 64, 4, 256), dtype=np.uint32)
    for level in tables:
        level[0] = value
        for d in range(1, 64):
            level[d] = _apply(step, level[d - 1])
        step = _apply(step, level[63])
    return tables


def _apply(table: np.ndarray, checksum: np.ndarray) -> np.ndarray:
    return (table[0][checksum & 255] ^ table[1][(checksum >> 8) & 255]
            ^ table[2][(checksum >> 16) & 255] ^ table[3][checksum >> 24])


_SHIFTS = _shift_tables()
_BLANK = np.uint32(zlib.crc32(b" "))


def append_checksums(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each text made of a left part and a right part of ``length`` bytes, from the parts' own CRC-32."""
    for level in _SHIFTS:
        digit = (length & 63).astype(np.intp)
        left = (level[digit, 0, left & 255] ^ level[digit, 1, (left >> 8) & 255]
                ^ level[digit, 2, (left >> 16) & 255] ^ level[digit, 3, left >> 24])
        length = length >> 6
        if not length.any():
            return left ^ right
    raise ValueError("a word is longer than 1 GB")


def _windows(texts: list[bytes | None]) -> Iterator[list[tuple[int, bytes]]]:
    """Texts as words between spaces, in portions of about WINDOW_BYTES; longer texts are cut between words."""
    held, size = [], 0
    for row, text in enumerate(texts):
        text = (text or b"").translate(_WORD_BYTES)
        start = 0
        while start < len(text):
            stop = text.find(b" ", start + WINDOW_BYTES) if len(text) - start > WINDOW_BYTES else -1
            stop = len(text) if stop < 0 else stop
            held.append((row, text[start:stop]))
            size += stop - start
            start = stop
            if size >= WINDOW_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def word_payloads(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Checksum and length (as ``length << 32 | checksum``) of every word in order, and each text's number of words."""
    found, n = [np.zeros(0, dtype=np.uint64)], np.zeros(len(texts), dtype=np.int64)
    for window in _windows(texts):
        automaton = ahocorasick.Automaton()
        for word in set(b" ".join(text for _, text in window).split()):
            automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
        if not len(automaton):
            continue
        automaton.make_automaton()
        for row, text in window:
            matches = automaton.iter(f" {text.decode('latin-1')} ")
            found.append(np.fromiter(map(itemgetter(1), matches), dtype=np.uint64))
            n[row] += len(found[-1])
    return np.concatenate(found), n


def run_buckets(texts: list[bytes | None], buckets: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Buckets of all runs of one, two and three words, each with the place of its last word, and the word counts."""
    payloads, n = word_payloads(texts)
    checksum, length = payloads.astype(np.uint32), (payloads >> np.uint64(32)).astype(np.int64)
    place = np.arange(len(payloads)) - np.repeat(np.cumsum(n) - n, n)
    runs, last = [(checksum % buckets, np.arange(len(payloads)))], checksum
    one = np.ones(1, dtype=np.int64)
    for before in (1, 2):
        # The run that ends one word earlier, a space, and this word.
        at = np.flatnonzero(place >= before)
        longer = np.zeros_like(checksum)
        longer[at] = append_checksums(append_checksums(last[at - 1], _BLANK, one), checksum[at], length[at])
        runs.append((longer[at] % buckets, at))
        last = longer
    return runs, n


def count_buckets(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of one to three words of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for found, _ in run_buckets(batch["text"].cast(pa.binary()).to_pylist(), buckets)[0]:
                counts += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(seen, pa.int32()), "n": pa.array(counts[seen], pa.int64())})

    merged = texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, dtype=np.int64)
    for row in merged.collect():  # one row for each bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share of the target to its share of the documents, in thousandths, rounded down.

    One is added to every count, so that a bucket seen in neither has a small gain only.
    """
    n, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            runs, n = run_buckets(batch["text"].cast(pa.binary()).to_pylist(), len(gains))
            sums = np.zeros(int(n.sum()) + 1, dtype=np.int64)
            for found, at in runs:
                sums[at + 1] += gains[found]
            ends = np.cumsum(n)
            sums = np.cumsum(sums)
            features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(n), "n_features": pa.array(features),
                                   "weight": pa.array(sums[ends] - sums[ends - n])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def sample_toward_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
                         seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents, those that read most like the target being the likeliest.

    ``docs`` holds doc_id and text, ``target`` holds text; other columns are
    ignored.  Returns doc_id, n_features, weight, score, rank and n_words for
    every row, repeated rows included.  Only texts of ``least_words`` words or
    more can be drawn; the rank counts the drawn ones from the highest score, ties going to
    the smaller doc_id, and is null for the rest.  A null, empty or wordless
    text has no features and weight 0.  Without target text common runs weigh
    less than rare ones; an empty documents table gives an empty result.

    The noise depends on the seed and doc_id alone, so the draw is repeatable.
    """
    bound_batches(docs)
    gains = bucket_gains(count_buckets(docs, buckets), count_buckets(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = stored(weigh_documents(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "target-scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.filter(long_enough).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("weight"), F.asc("n_words")]
    ranked = global_position(scored.filter(long_enough), order, "rank").withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~long_enough), allowMissingColumns=True).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")


def document_target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Draw a twentieth of the documents table toward the texts of the benchmark table."""
    return sample_toward_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
