"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

Every distinct shingle set is hashed into 256 buckets.  A bucket keeps the
least hash that fell into it as one byte: its leading-zero count (modulo 8) and
five mantissa bits.  Bands of registers propose pairs, a Jaccard estimate
corrected for chance register matches sorts most false pairs out, and the full
shingle sets of the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.blocks import deal_blocks, links_in_blocks
from sparkwright.llm.hashing import hash_windows, hash_words, mix, text_slices
from sparkwright.llm.storage import bound_batches, stored
from sparkwright.operators.graph import connected_components
from sparkwright.session import read_table

REGISTERS = 256
# Chance that a pair exactly at the wanted similarity shares no band.
MISSED = 1e-5
# Two unrelated least hashes agree in their leading-zero count once in three, and in five mantissa bits once in 32.
CHANCE_MATCH = 1 / 96
# The estimate may lie this many standard deviations below the wanted similarity.
MARGIN = 4.5
REGISTER_BLOCK, SET_BLOCK = 1000, 200


def rows_per_band(similarity: float) -> int:
    """The longest band that still proposes all but ``MISSED`` of the pairs sought."""
    fits = [r for r in range(1, 17) if (1 - similarity**r) ** (REGISTERS // r) <= MISSED]
    return max(fits, default=1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each lower-cased text.

    A text with fewer words is one shingle; one without words has none.
    """
    for _, _, data, offsets in text_slices(texts):
        found = hash_words(data, offsets, lower=True)
        hashes, at = hash_windows(found, words)
        cut = np.searchsorted(at, found.first)
        for i in range(len(offsets) - 1):
            if cut[i] < cut[i + 1]:
                yield np.unique(hashes[cut[i]:cut[i + 1]])
            else:
                short = found.hashes[found.first[i]:found.first[i + 1]]
                code = np.uint64(len(short))
                for word in short:
                    code = mix(np.array([code * np.uint64(31) + word]))[0]
                yield np.array([code] if len(short) else [], dtype=np.uint64)


def _buckets(size: float) -> int:
    """Buckets that a set of this size fills well; smaller sets are hashed several times."""
    return int(min(REGISTERS, max(8, 1 << (int(size).bit_length() - 2 if size >= 2 else 0))))


def sketch(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """The 256 one-byte registers of a set, ``buckets`` for each of 256 / buckets hash functions; 0 is an empty one."""
    bits = np.uint64(buckets.bit_length() - 1)
    salts = np.arange(REGISTERS // buckets, dtype=np.uint64)
    hashes = shingles[None, :] if len(salts) == 1 else mix(shingles[None, :] + salts[:, None] * np.uint64(0x9E3779B97F4A7C15))
    bucket = (hashes >> (np.uint64(64) - bits)) + salts[:, None] * np.uint64(buckets)
    keyed = np.sort(((bucket << np.uint64(53)) | ((hashes << bits) >> np.uint64(11))).ravel())
    at = (keyed >> np.uint64(53)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    least = (keyed[first] & np.uint64(2**53 - 1)).astype(np.float64).view(np.uint64)
    out = np.zeros(REGISTERS, dtype=np.uint8)
    out[at[first]] = 1 + (least >> np.uint64(47)) % np.uint64(255)
    return out


def sketch_documents(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """(doc_id, n_shingles, d1, d2, sketches): set size, set digest, and one
    sketch for each bucket count that a similar set could also have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, d1, d2, sketches = [], [], [], []
            for s in shingle_sets(batch["text"], words):
                n.append(len(s))
                d1.append(int(np.sum(mix(s), dtype=np.uint64).view(np.int64)))
                d2.append(int(np.sum(mix(s ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64).view(np.int64)))
                levels = sorted({_buckets(len(s)), _buckets(len(s) * similarity)}) if len(s) else []
                sketches.append([bytes([k.bit_length() - 1]) + sketch(s, k).tobytes() for k in levels])
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()),
                                   "d1": pa.array(d1, pa.int64()), "d2": pa.array(d2, pa.int64()),
                                   "sketches": pa.array(sketches, pa.list_(pa.binary()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, d1 long, d2 long, sketches array<binary>")


def band_keys(sketches: DataFrame, rows: int) -> DataFrame:
    """(grp, node, sketch): one row for each band of each sketch that is not empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, rows + 1, dtype=np.uint64))
        bands = REGISTERS // rows
        for batch in batches:
            for part in range(0, len(batch), 2000):
                cut = batch.slice(part, 2000)
                if not len(cut):
                    continue
                raw = np.frombuffer(b"".join(cut["payload"].to_pylist()), dtype=np.uint8).reshape(len(cut), -1)
                regs = raw[:, 1:1 + bands * rows].reshape(len(cut), bands, rows).astype(np.uint64)
                names = np.arange(bands, dtype=np.uint64)[None, :] + raw[:, :1].astype(np.uint64) * np.uint64(1000)
                keys = mix((regs * weights).sum(axis=2, dtype=np.uint64) + mix(names))
                full = regs.any(axis=2)
                node, number = (np.broadcast_to(cut[c].to_numpy()[:, None], full.shape) for c in ("node", "sketch"))
                yield pa.record_batch({"grp": keys[full].view(np.int64), "node": node[full], "sketch": number[full]})

    return sketches.select("node", "sketch", "payload").mapInArrow(run, "grp long, node long, sketch int")


def with_shingles(docs: DataFrame, words: int) -> DataFrame:
    """Replace ``text`` by ``payload``, the hashes of its distinct shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sets = pa.array([s.tobytes() for s in shingle_sets(part["text"], words)], pa.binary())
                yield pa.record_batch({"grp": part["grp"], "node": part["node"], "n": part["n"], "payload": sets})

    return docs.select("grp", "node", "n", "text").mapInArrow(run, "grp long, node long, n long, payload binary")


def estimate_similar(similarity: float):
    """A comparison of two blocks of sketches by their estimated Jaccard similarity."""
    def similar(x: list, y: list) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(z), dtype=np.uint8).reshape(len(z), -1)[:, 1:] for z in (x, y))
        out = np.zeros((len(a), len(b)), dtype=bool)
        for i, row in enumerate(a):
            used = np.maximum(((b > 0) | (row > 0)).sum(axis=1), 1)
            same = ((b == row) & (row > 0)).sum(axis=1) / used
            estimate = (same - CHANCE_MATCH) / (1 - CHANCE_MATCH)
            out[i] = estimate >= similarity - MARGIN * np.sqrt(similarity * (1 - similarity) / used)
        return out

    return similar


def exactly_similar(similarity: float):
    """A comparison of two blocks of shingle sets by their Jaccard similarity.

    The threshold is compared in whole hundredths of a per cent, so a pair
    exactly at it counts.
    """
    wanted = round(similarity * 10_000)

    def similar(x: list, y: list) -> np.ndarray:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in (*x, *y)]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        column = np.cumsum(np.diff(values, prepend=values[:1]) != 0)
        shared = np.bincount(column)[column] > 1
        column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
        common = np.zeros((len(x), len(y)), dtype=np.float32)
        width = 4096
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [first, first + width])
            held = np.zeros((len(sets), width), dtype=np.float32)
            held[owner[a:b], column[a:b] - first] = 1
            common += held[:len(x)] @ held[len(x):].T
        common = common.astype(np.int64)
        union = sizes[:len(x), None] + sizes[None, len(x):] - common
        return common * 10_000 >= wanted * union

    return similar


def near_duplicate_components(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: doc_id, n_shingles, component_id (the least doc_id
    reachable over links) and kept (doc_id = component_id).  Texts are
    lower-cased (A-Z) and split at white space.  A text that is null or has no
    words is linked with nothing.  Rows that share a doc_id count as one
    document; a row without doc_id is linked with nothing and kept, its
    component_id is null.

    Documents with equal sets are merged before anything is compared, so large
    groups of copies cost one comparison.
    """
    sketches = stored(sketch_documents(bound_batches(docs), words, similarity), "sketches")
    named = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = stored(named.groupBy("d1", "d2").agg(
        F.min("doc_id").alias("node"), F.min_by("sketches", "doc_id").alias("sketches")), "classes")
    each = classes.select("node", F.posexplode("sketches").alias("sketch", "payload"))
    keys = band_keys(each, rows_per_band(similarity))
    shared = keys.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    proposed = stored(deal_blocks(keys.join(shared, "grp"), REGISTER_BLOCK), "proposed")
    likely = links_in_blocks(proposed.join(each, ["node", "sketch"]), proposed.count() // 2000,
                             estimate_similar(similarity))
    groups = connected_components(likely).withColumnRenamed("component", "grp")
    groups = stored(groups.join(groups.groupBy("grp").agg(F.count(F.lit(1)).alias("n")), "grp"), "groups")
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(groups, "node")
    links = links_in_blocks(deal_blocks(with_shingles(texts, words), SET_BLOCK), groups.count() // 100,
                            exactly_similar(similarity))
    found = connected_components(links)
    return (sketches.select("doc_id", "n_shingles", "d1", "d2")
            .join(classes.select("d1", "d2", "node"), ["d1", "d2"], "left")
            .join(found, "node", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, Jaccard similarity 0.85 or more."""
    return near_duplicate_components(read_table(spark, root, "documents"), words=3, similarity=0.85)
