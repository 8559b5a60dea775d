"""Removal of passages that an earlier document already holds.

A count-min sketch first sorts out the windows that no other document can
share; only the rest is grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.hashing import WINDOW_BASES, Words, hash_windows, hash_words, mix, text_slices
from sparkwright.llm.storage import bound_batches, stored
from sparkwright.session import read_table

# Sketch rows, and cells in each as a power of two.  Merged, a cell is one bit,
# so the broadcast sketch has ROWS * 2**CELL_BITS / 8 bytes (25 MB) at any input size.
ROWS, CELL_BITS = 3, 26
SLICE_BITS = 20


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor of each window, start word of each window, text of each window).

    The anchor is the least hash among the half-length runs inside the window.
    Equal windows have equal anchors, and neighbours mostly share one, so the
    sketch needs to count only about one entry for every 13 words.
    """
    half = (window + 1) // 2
    runs, _ = hash_windows(words, half)
    n = np.diff(words.first)
    run_first = np.concatenate([[0], np.cumsum(np.maximum(n - half + 1, 0))])
    counts = np.maximum(n - window + 1, 0)
    text = np.repeat(np.arange(len(n)), counts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    width, least, reach = window - half + 1, runs, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:]) if len(least) > reach else least[:0]
        reach *= 2
    at = run_first[text] + offset
    anchors = np.minimum(least[at], least[at + width - reach]) if len(at) else runs[:0]
    return anchors, words.first[text] + offset, text


def _cells(anchors: np.ndarray, row: int) -> np.ndarray:
    return mix(anchors ^ np.uint64((row + 1) << 48)) >> np.uint64(64 - CELL_BITS)


def sketch_windows(docs: DataFrame, window: int) -> DataFrame:
    """(slice, once, more): count-min cells of each partition, in slices.

    ``once`` and ``more`` list the cells that one and that several documents of
    the partition fall into.  A document counts once for each anchor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((ROWS, 2**CELL_BITS), dtype=np.uint8)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                anchors, _, text = _anchors(hash_words(data, offsets, lower=False), window)
                order = np.lexsort((anchors, text))
                anchors, text = anchors[order], text[order]
                new = np.ones(len(anchors), dtype=bool)
                new[1:] = (np.diff(anchors) != 0) | (np.diff(text) != 0)
                for row in range(ROWS):
                    cells, times = np.unique(_cells(anchors[new], row), return_counts=True)
                    counts[row, cells] = np.minimum(counts[row, cells] + np.minimum(times, 2), 2)
        for row in range(ROWS):
            for part in range(2 ** (CELL_BITS - SLICE_BITS)):
                cut = counts[row, part << SLICE_BITS:(part + 1) << SLICE_BITS]
                if cut.any():
                    once, more = (np.flatnonzero(cut == k).astype(np.uint32).tobytes() for k in (1, 2))
                    yield pa.record_batch({"slice": pa.array([(row << 16) + part], pa.int32()),
                                           "once": pa.array([once], pa.binary()), "more": pa.array([more], pa.binary())})

    return docs.select("text").mapInArrow(run, "slice int, once binary, more binary")


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """(slice, cells): one bit for each cell that at least two documents fall into.

    A task adds up one dense slice after the other, so it holds a megabyte for
    each slice however many partitions there were.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                counts = merged.setdefault(row["slice"], np.zeros(2**SLICE_BITS, dtype=np.uint8))
                once = np.frombuffer(row["once"], dtype=np.uint32)
                counts[once] = np.minimum(counts[once] + 1, 2)
                counts[np.frombuffer(row["more"], dtype=np.uint32)] = 2
        for part, counts in merged.items():
            yield pa.record_batch({"slice": pa.array([part], pa.int32()),
                                   "cells": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    return sketches.repartition("slice").mapInArrow(run, "slice int, cells binary")


def candidate_windows(docs: DataFrame, window: int, sketch: DataFrame) -> DataFrame:
    """(h1, h2, doc_id, at) of every window that the sketch takes for repeated."""
    bits = np.zeros((ROWS, 2**CELL_BITS // 8), dtype=np.uint8)
    size = 2**SLICE_BITS // 8
    for part in sketch.toLocalIterator():
        row, number = part["slice"] >> 16, part["slice"] & 0xFFFF
        bits[row, number * size:(number + 1) * size] = np.frombuffer(part["cells"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = shared.value
        for batch in batches:
            for first, _, data, offsets in text_slices(batch["text"]):
                words = hash_words(data, offsets, lower=False)
                anchors, at, text = _anchors(words, window)
                keep = np.ones(len(anchors), dtype=bool)
                for row in range(ROWS):
                    cells = _cells(anchors, row)
                    keep &= (seen[row, cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 > 0
                h1, h2 = (hash_windows(words, window, base)[0][keep] for base in WINDOW_BASES)
                ids = batch["doc_id"].take(pa.array(first + text[keep]))
                yield pa.record_batch({"h1": h1.view(np.int64), "h2": (h2 >> np.uint64(32)).astype(np.uint32).view(np.int32),
                                       "doc_id": ids, "at": (at[keep] - words.first[text[keep]]).astype(np.int32)})

    return docs.select("doc_id", "text").mapInArrow(run, "h1 long, h2 int, doc_id long, at int")


def _kept_words(docs: DataFrame, window: int) -> DataFrame:
    """Drop the words covered by the windows that start at the words ``starts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, offsets in text_slices(batch["text"]):
                words = hash_words(data, offsets, lower=False)
                data, n, removed, kept, digests = data.tobytes(), [], [], [], []
                for i, starts in enumerate(batch["starts"].slice(first, stop - first)):
                    low, high = words.first[i], words.first[i + 1]
                    edges = np.zeros(high - low + 1, dtype=np.int64)
                    if starts.is_valid:
                        at = np.unique(starts.values.to_numpy())
                        edges[at] += 1
                        edges[at + window] -= 1
                    stay = low + np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                    text = b" ".join(data[a:b] for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist()))
                    n.append(high - low)
                    removed.append(high - low - len(stay))
                    kept.append(text.decode())
                    digests.append(hashlib.sha256(text).hexdigest())
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, stop - first),
                                       "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                       "text": pa.array(kept), "kept_sha256": pa.array(digests)})

    return docs.select("doc_id", "text", "starts").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each text the passages that a document with a smaller doc_id holds too.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored.  A word,
    a run of characters other than white space, goes if it lies in a run of
    ``window`` words that also starts in a document with a smaller doc_id,
    judged on the input as it is.  Returns one row per input row: doc_id,
    n_words, n_removed, text (the words kept, joined by one space) and its
    kept_sha256.  A null text has no words; a row without doc_id is compared
    with nothing and stays whole; rows that share a doc_id are taken for the
    same row repeated.
    """
    docs = bound_batches(docs).select(F.col("doc_id").cast("long"), "text")
    named = docs.filter("doc_id is not null")
    sketch = stored(merge_sketches(sketch_windows(named, window)), "window-sketch")
    windows = candidate_windows(named, window, sketch)
    first = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Dealt anew, in another column order than the grouping, the join has a plain shuffle on both sides;
    # only then can adaptive execution split a passage that very many documents share.
    shared = first.filter("last > first").repartition("h2", "h1")
    repeated = (windows.join(shared, ["h1", "h2"]).filter("doc_id > first")
                .groupBy("doc_id").agg(F.collect_list("at").alias("starts")))
    return _kept_words(docs.join(repeated, "doc_id", "left"), window)


def document_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each text of the documents table without 50-word passages of earlier documents."""
    return remove_repeated_passages(read_table(spark, root, "documents")).drop("text")
