"""Packing of tokenized documents into training sequences of a fixed length.

What fits together depends on lengths only, so the plan is made from the
histogram of lengths, whose size is fixed however many documents there are:

* patterns of two to four lengths that fill a sequence exactly are enumerated;
* non-negative least squares finds how often to repeat each one so that
  together they use up the histogram;
* the counts are rounded, and what they leave over is packed best fit first,
  longest first.

Spark then numbers the pieces in order of length, and each looks up its place in
the plan by its number.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations_with_replacement, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.storage import bound_batches, stored
from sparkwright.operators.keys import global_position
from sparkwright.session import read_table

SEQUENCE_TOKENS = 4096
# Id written after each document.
END_ID = 1
# Lengths, at even steps of the histogram, that may join two others in a pattern.
FILLERS = 8
SOLVER_STEPS = 300
# Words whose ids a Python worker remembers before it starts afresh (about 200 MB), and bytes of text it encodes at a time.
MOST_WORDS = 1_000_000
WINDOW_BYTES = 4_000_000
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# New words are encoded this many at a time, each followed by a sign that texts hardly ever hold.
WORDS_TOGETHER = 64
WORD_MARK = "\x1e"
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts, looking up each distinct word once where the tokenizer drops white space."""

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        first, second, both = self._encode(["ab", "cd,", " ab\t\n\x0b\x0c\r  cd, "])
        self.by_word = first + second == both
        mark, marked = self._encode([WORD_MARK, f"ab {WORD_MARK} cd, {WORD_MARK} "])
        self.mark = mark[0] if len(mark) == 1 and marked == first + mark + second + mark else None
        self._forget()

    def _forget(self) -> None:
        # A word that is looked up for the first time gets the next number.
        self.known: dict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.size = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids that the tokenizer gives for each whole text."""
        if not self.by_word:
            return [np.array(x, dtype=np.uint32) for x in self._encode([x.decode() for x in texts])]
        if len(self.known) > MOST_WORDS:
            self._forget()
        words = [x.split() for x in texts]
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), dtype=np.int64)
        self._learn()
        n = self.size[at]
        place = np.concatenate([[0], np.cumsum(n)])
        ids = self.ids[np.repeat(self.first[at] - place[:-1], n) + np.arange(place[-1])]
        return np.split(ids, place[np.cumsum([len(x) for x in words], dtype=np.int64)[:-1]])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, size): the ids of all words one after another, and how many each word has."""
        ids, size = [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
        groups = [words[i:i + WORDS_TOGETHER] for i in range(0, len(words), WORDS_TOGETHER)]
        joined = self._encode([f" {WORD_MARK} ".join([*x, ""]) for x in groups]) if self.mark is not None else [[]] * len(groups)
        for group, found in zip(groups, joined):
            found = np.array(found, dtype=np.uint32)
            ends = np.flatnonzero(found == self.mark) if self.mark is not None else []
            if len(ends) == len(group):
                ids.append(found[found != self.mark])
                size.append(np.diff(ends, prepend=-1) - 1)
            else:  # a word holds the sign itself
                alone = self._encode(group)
                ids.append(np.fromiter(chain.from_iterable(alone), dtype=np.uint32))
                size.append(np.fromiter(map(len, alone), dtype=np.int64))
        return np.concatenate(ids), np.concatenate(size)

    def _learn(self) -> None:
        """Encode the words numbered since the last call."""
        new = [x.decode() for x in islice(reversed(self.known), len(self.known) - len(self.size))]
        ids, size = self._encode_words(new[::-1])
        self.ids, self.size = np.concatenate([self.ids, ids]), np.concatenate([self.size, size])
        self.first = np.cumsum(self.size) - self.size


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder, loaded once per Python worker."""
    return WordEncoder(model)


def _portions(texts: list[bytes]) -> Iterator[list[tuple[int, bytes]]]:
    """(row, text) in portions of about WINDOW_BYTES; longer texts are cut at white space."""
    held, size = [], 0
    for row, text in enumerate(texts):
        start = 0
        while not start or start < len(text):
            stop = min(start + WINDOW_BYTES, len(text))
            while stop < len(text) and text[stop] not in WHITE_SPACE:
                stop += 1
            held.append((row, text[start:stop]))
            size += stop - start
            start = max(stop, 1)
            if size >= WINDOW_BYTES:
                yield held
                held, size = [], 0
    yield held


def _encoded(batch: pa.RecordBatch, model: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids with the end id) of each row."""
    encoder, row, parts = word_encoder(model), 0, []
    keys, texts = batch["doc_id"].to_pylist(), [x or b"" for x in batch["text"].cast(pa.binary()).to_pylist()]
    for portion in _portions(texts) if encoder.by_word else ([x] for x in enumerate(texts)):
        for (at, _), ids in zip(portion, encoder.encode([text for _, text in portion])):
            if at != row:
                yield keys[row], np.append(np.concatenate(parts), np.uint32(END_ID))
                row, parts = at, []
            parts.append(ids)
    if parts:
        yield keys[row], np.append(np.concatenate(parts), np.uint32(END_ID))


def _read_model(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def cut_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode each text and list its pieces of at most ``size`` tokens: doc_id, piece, start, length and ids_crc32."""
    model = _read_model(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, piece, start, min(size, len(ids) - start),
                     zlib.crc32(ids[start:start + size].astype("<u4").tobytes()))
                    for key, ids in _encoded(batch, model) for piece, start in enumerate(range(0, len(ids), size))]
            key, piece, *rest = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(key, pa.int64()), pa.array(piece, pa.int32()),
                                   *(pa.array(x, pa.int64()) for x in rest)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return bound_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def enumerate_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of four lengths (0 for none) that add up to the sequence length, from lengths that occur.

    Two of them are free; the others come from a few lengths at even steps of the histogram.
    """
    size = len(counts) - 1
    lengths = np.flatnonzero(counts)
    share = np.cumsum(counts[lengths]) / max(1, counts.sum())
    steps = (np.arange(FILLERS) + 0.5) / FILLERS
    fillers = np.unique(lengths[np.searchsorted(share, steps).clip(max=len(lengths) - 1)]) if len(lengths) else []
    found = []
    for pair in [(0, 0), *((0, x) for x in fillers), *combinations_with_replacement(fillers, 2)]:
        rest = size - sum(pair)
        a = lengths[lengths <= rest // 2]
        a = a[counts[rest - a] > 0] if rest > 1 else a[:0]
        found.append(np.stack([a, rest - a, np.full_like(a, pair[0]), np.full_like(a, pair[1])], axis=1))
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern so that their lengths come closest to the counts: non-negative least squares.

    Accelerated projected gradient steps; each is one pass over the patterns.
    """
    wanted = counts.astype(float)
    wanted[0] = 0

    def used(repeats: np.ndarray) -> np.ndarray:
        sums = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), minlength=len(counts))
        sums[0] = 0
        return sums

    # The largest row sum of A'A bounds its largest eigenvalue.
    bound = used(np.ones(len(patterns)))[patterns].sum(axis=1).max()
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(SOLVER_STEPS):
        new = np.maximum(ahead + (wanted - used(ahead))[patterns].sum(axis=1) / bound, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - repeats)
        repeats, momentum = new, faster
    return repeats


def plan_sequences(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Place ``counts[n]`` pieces of each length n in sequences of ``len(counts) - 1`` tokens.

    Returns the plan and the number of sequences.  A row of the plan (length, n,
    sequence, offset) puts one piece of that length at that offset in each of n
    sequences from the given one on.  The work depends on the number of
    lengths, not on the counts.
    """
    size, left, rows, n_sequences = len(counts) - 1, counts.astype(np.int64), [], 0
    patterns = enumerate_patterns(counts)
    repeats = np.rint(fit_repeats(patterns, counts)).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
    for i in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        n = min(int(repeats[i]), int((left[lengths] // times).min()))
        if n:
            offset = 0
            for length in np.repeat(lengths, times).tolist():
                rows.append((length, n, n_sequences, offset))
                offset += length
            left[lengths] -= n * times
            n_sequences += n
    # Sequences with room: runs of them by free tokens, and the bits of the free tokens that occur.
    room: dict[int, list[tuple[int, int]]] = {}
    occurs = 0
    for length in range(size, 0, -1):
        todo = int(left[length])
        while todo:
            fitting = occurs >> length
            if fitting:
                free = length + (fitting & -fitting).bit_length() - 1
                first, n = room[free].pop()
                if not room[free]:
                    occurs ^= 1 << free
            else:
                free, first, n = size, n_sequences, max(1, todo // (size // length))
                n_sequences += n
            each = min(free // length, todo)
            taken = min(n, todo // each)
            if taken < n:
                room.setdefault(free, []).append((first + taken, n - taken))
                occurs |= 1 << free
            rows += [(length, taken, first, size - free + i * length) for i in range(each)]
            todo -= each * taken
            free -= each * length
            if free:
                room.setdefault(free, []).append((first, taken))
                occurs |= 1 << free
    return np.array(rows, dtype=np.int64).reshape(-1, 4), n_sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece of each document its place in a sequence of at most ``size`` tokens.

    ``docs`` holds doc_id and text; other columns are ignored.  A document is its
    token ids, without special tokens, and the end id.  Only longer documents
    are cut.  Returns doc_id, piece, start, length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), sequence_id and offset; sequences have no
    gaps.  A null or empty text is its end id alone, repeated rows are packed
    each, and an empty table gives an empty result.
    """
    pieces = stored(cut_pieces(docs, tokenizer_file, size), "pieces-to-pack")
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row for each length up to ``size``
        counts[row["length"]] = row["count"]
    plan, _ = plan_sequences(counts)
    plan = plan[np.argsort(plan[:, 0], kind="stable")]
    # Pieces are numbered by length, so each row of the plan takes the next n of them.
    plan = np.column_stack([np.cumsum(plan[:, 1]) - plan[:, 1], plan[:, 2:]])
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(position: pa.Array) -> pa.Array:
        first, sequence, offset = shared.value.T
        number = position.to_numpy() - 1
        row = np.searchsorted(first, number, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[row] + number - first[row]), pa.array(offset[row])],
                                          names=["sequence_id", "offset"])

    numbered = global_position(pieces, [F.asc("length"), F.asc("doc_id"), F.asc("piece"), F.asc("ids_crc32")])
    return numbered.withColumn("place", place("position")).select(*pieces.columns, "place.*")


def packed_sequences(docs: DataFrame, places: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(sequence_id, ids, doc_ids, lengths): the sequences written out, each at most ``size`` ids.

    ``places`` comes from ``pack_documents`` over the same documents, whose doc_id must be unique and not null.
    """
    model = _read_model(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, ids in _encoded(batch, model):
                parts = [ids[at:at + size].astype(np.int32) for at in range(0, len(ids), size)]
                yield pa.record_batch({"doc_id": pa.array([key] * len(parts), pa.int64()),
                                       "piece": pa.array(range(len(parts)), pa.int32()),
                                       "ids": pa.array(parts, pa.list_(pa.int32()))})

    ids = bound_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, ids array<int>")
    held = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))  # at most ``size`` tokens
    return ids.join(places, ["doc_id", "piece"]).groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id", F.flatten("held.ids").alias("ids"), F.col("held.doc_id").alias("doc_ids"),
        F.col("held.length").alias("lengths"))


def document_packing(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the documents table into sequences of 4,096 tokens.

    The tokenizer defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file)
