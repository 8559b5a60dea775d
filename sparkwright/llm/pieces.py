"""SentencePiece ids of whole texts, their likeliest other segmentations, and decoding.

The ids are those that the library gives.  A BPE model knows in which order
pieces merge but not how likely they are, so the probability of each piece is
counted over all documents first; by these, the n best segmentations are found.

No piece of the supported models crosses the start of a word, so the library
encodes each distinct word once, and the piece lattice of a text is a chain of
word lattices.  What was found for a word is kept for the texts that follow.  Forward Viterbi scores of all
distinct words of a batch are computed together with numpy.  Backward A-star
search, which takes those scores as its exact heuristic, lists the next best
segmentations of just the words where leaving the best path costs least.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkwright.llm.hashing import byte_kinds, hash_ranges, hash_words, text_slices
from sparkwright.llm.storage import bound_batches
from sparkwright.session import read_table

SPACE = "▁"
# Longer words are searched one by one.
LONGEST_TOGETHER = 32
# Words that a Python worker remembers before it starts afresh (about 30 MB).
MOST_WORDS = 300_000
# Sightings added to each piece, so that unseen ones are unlikely but possible.
PSEUDO_COUNT = 0.5
PIECE_SCHEMA = """doc_id long, text string, ids array<int>, likeliest array<int>, score double,
    alternatives array<struct<score: double, changes: array<struct<at: int, n: int, ids: array<int>>>>>"""


class PieceModel:
    """The pieces of a model, their log probabilities by ``counts``, and the single-byte pieces for all else."""

    def __init__(self, model: bytes, counts: np.ndarray | None = None) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.bytes = [processor.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.blank = processor.piece_to_id(SPACE)
        counts = (np.zeros(processor.get_piece_size()) if counts is None else counts) + PSEUDO_COUNT
        # All bytes are equally likely, since they spell what has no piece.
        counts[self.bytes] = counts[self.bytes].mean()
        logs = np.log(counts / counts.sum()).tolist()
        self.byte_score = logs[self.bytes[0]]
        special = set(self.bytes)
        self.ids, self.scores = {}, {}
        # The bytes that each piece stands for.
        self.decoded: list[bytes] = []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if i in special and processor.is_byte(i):
                self.decoded.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.decoded.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                if " " in text.lstrip(" ") or not processor.is_byte(self.bytes[0]):
                    raise ValueError("only models with byte pieces and without pieces across words are supported")
                self.decoded.append(text.encode())
                self.ids[text], self.scores[i] = i, logs[i]
        self.longest = max(map(len, self.ids))
        for i in range(128):
            if chr(i) not in self.ids:
                self.ids[chr(i)] = self.bytes[i]
                self.scores[self.bytes[i]] = self.byte_score
        names = sorted(self.ids)
        codes = np.array([self._code([ord(c) for c in x]) for x in names], dtype=np.uint64)
        order = np.argsort(codes)
        self.codes, self.code_ids = codes[order], np.array([self.ids[x] for x in names], dtype=np.int32)[order]
        self.code_scores = np.array([self.scores[i] for i in self.code_ids.tolist()])
        # Codes that share their first 20 bits lie side by side, from ``first_code``.
        sharing = np.bincount((self.codes >> np.uint64(44)).astype(np.int64), minlength=2**20)
        self.maybe, self.most_sharing = sharing > 0, int(sharing.max())
        self.first_code = (np.cumsum(sharing) - sharing).astype(np.int32)
        self.characters = {x for x in self.ids if len(x) == 1}
        self.search = lru_cache(100_000)(self._search)
        self.own, self.likeliest = KnownWords(self.library_ids), KnownWords(self.best)

    @staticmethod
    def _code(points: list[int]) -> int:
        code = 0
        for point in points:
            code = ((code + point + 1) * 0x9E3779B97F4A7C15) % 2**64
        return code

    def edges(self, word: str, end: int) -> Iterator[tuple[int, tuple[int, ...], float]]:
        """(start, ids, score) of each way to end a piece at ``end``."""
        for start in range(max(0, end - self.longest), end):
            piece = self.ids.get(word[start:end])
            if piece is not None:
                yield start, (piece,), self.scores[piece]
        if word[end - 1] not in self.ids:
            raw = tuple(self.bytes[b] for b in word[end - 1].encode())
            yield end - 1, raw, self.byte_score * len(raw)

    def _search(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first."""
        forward, edges = [0.0], [[]]
        for end in range(1, len(word) + 1):
            edges.append(list(self.edges(word, end)))
            forward.append(max(forward[start] + score for start, _, score in edges[end]))
        found: list[tuple[float, tuple[int, ...]]] = []
        # What lies behind is exact: the best score up to a position is its heuristic.
        agenda = [(-forward[-1], len(word), 0.0, ())]
        while agenda and len(found) < n:
            total, at, behind, ids = heapq.heappop(agenda)
            if not at:
                found.append((-total, _unlinked(ids)))
                continue
            for start, piece, score in edges[at]:
                heapq.heappush(agenda, (-(forward[start] + score + behind), start, score + behind, (piece, ids)))
        return found

    def best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids, begin, size, score, loss): the best ids of word i are ``ids[begin[i]:begin[i] + size[i]]``,
        and ``loss`` is how much less the second best segmentation scores."""
        size, score, loss = np.zeros(len(words), dtype=np.int64), np.zeros(len(words)), np.full(len(words), np.inf)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        together = lengths <= LONGEST_TOGETHER
        for i, word in enumerate(words):
            if not word.isascii() and not self.characters.issuperset(word):
                together[i] = False
        parts, order = [np.zeros(0, dtype=np.int32)], []
        for low, high in ((0, 6), (6, 9), (9, 12), (12, 18), (18, LONGEST_TOGETHER)):
            rows = np.flatnonzero(together & (lengths > low) & (lengths <= high))
            if len(rows):
                found, size[rows], score[rows], loss[rows] = self._best_together(
                    [words[i] for i in rows], lengths[rows], high)
                parts.append(found)
                order.append(rows)
        for i in np.flatnonzero(~together):
            found = self.search(words[i], 2)
            score[i], size[i] = found[0][0], len(found[0][1])
            loss[i] = found[0][0] - found[1][0] if len(found) > 1 else np.inf
            parts.append(np.array(found[0][1], dtype=np.int32))
            order.append([i])
        begin = np.zeros(len(words), dtype=np.int64)
        if order:
            order = np.concatenate(order)
            begin[order] = np.cumsum(size[order]) - size[order]
        return np.concatenate(parts), begin, size, score, loss

    def _best_together(self, words: list[str], lengths: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        n = len(words)
        points = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), dtype=np.uint32)
        points = np.ascontiguousarray(points.reshape(n, width).T).astype(np.uint64) + np.uint64(1)
        first, second = np.full((2, width + 1, n), -np.inf)
        first[0] = 0
        piece, start = np.zeros((2, width + 1, n), dtype=np.int32)
        for a in range(width):
            code = np.zeros(n, dtype=np.uint64)
            for b in range(a + 1, min(width, a + self.longest) + 1):
                code = (code + points[b - 1]) * np.uint64(0x9E3779B97F4A7C15)
                hit = np.flatnonzero(self.maybe[code >> np.uint64(44)])
                wanted = code[hit]
                at = self.first_code[wanted >> np.uint64(44)]
                for _ in range(self.most_sharing - 1):
                    at = np.minimum(at + (self.codes[at] < wanted), len(self.codes) - 1)
                same = self.codes[at] == wanted
                hit, at = hit[same], at[same]
                new, runner = first[a, hit] + self.code_scores[at], second[a, hit] + self.code_scores[at]
                old = first[b, hit]
                better = new > old
                second[b, hit] = np.maximum(np.maximum(second[b, hit], runner), np.minimum(old, new))
                first[b, hit] = np.maximum(old, new)
                piece[b, hit[better]], start[b, hit[better]] = self.code_ids[at[better]], a
        every = np.arange(n)
        back, at = [], lengths.copy()
        while at.any():
            back.append(np.where(at > 0, piece[at, every], -1))
            at = np.where(at > 0, start[at, every], 0)
        path = np.stack(back[::-1], axis=1)
        used = path >= 0
        best = first[lengths, every]
        return path[used], used.sum(axis=1), best, best - second[lengths, every]

    def library_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, begin, size) of the library's own segmentation of each word, which begins with its spaces."""
        # The library puts a space before each text; one alone is the space piece.
        found = [x or [self.blank] for x in self.processor.encode([w[1:] for w in words], num_threads=1)]
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.int32), np.cumsum(size) - size, size


def _unlinked(ids: tuple) -> tuple[int, ...]:
    out: list[int] = []
    while ids:
        out += ids[0]
        ids = ids[1]
    return tuple(out)


@lru_cache(maxsize=1)
def piece_model(model: bytes, counts: bytes | None = None) -> PieceModel:
    """The model, loaded once per Python worker; ``counts`` holds doubles."""
    return PieceModel(model, np.frombuffer(counts) if counts else None)


@dataclass
class Units:
    """The distinct words of some texts, each with the spaces before it, and the words of text i: ``first[i]:first[i + 1]``.

    Spaces at the end of a text are a word of their own.  Distinct words are in
    the order of their hashes; word i is ``raw[start[i]:end[i]]``.
    """

    hashes: np.ndarray
    raw: bytes
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    first: np.ndarray

    def words(self, at: np.ndarray) -> list[str]:
        return [self.raw[a:b].decode() for a, b in zip(self.start[at].tolist(), self.end[at].tolist())]


class KnownWords:
    """Segmentations of distinct words, found once and kept for later texts.

    ``find`` gives (ids, begin, size) of some words, and any further numbers of
    each.  Word i has the ids ``ids[begin[i]:begin[i] + size[i]]``, where
    ``begin`` and ``size`` are the first two ``columns``.
    """

    def __init__(self, find: Callable[[list[str]], tuple[np.ndarray, ...]]) -> None:
        self.find = find
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.ids, *self.columns = self.find([])

    def places(self, units: Units) -> np.ndarray:
        """Where each distinct word of the texts stands in ``columns``, until the next call."""
        if len(self.hashes) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, units.hashes)
        new = np.ones(len(at), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != units.hashes[inside]
        if new.any():
            ids, begin, *others = self.find(units.words(new))
            self.columns = [np.insert(old, at[new], more)
                            for old, more in zip(self.columns, [begin + len(self.ids), *others])]
            self.ids = np.concatenate([self.ids, ids])
            self.hashes = np.insert(self.hashes, at[new], units.hashes[new])
            at = np.searchsorted(self.hashes, units.hashes)
        return at

    def in_order(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, place, size): the ids of the words at these places one after another, where each word's begin, and how many it has."""
        begin, size = self.columns[0][at], self.columns[1][at]
        place = np.cumsum(size) - size
        return self.ids[np.repeat(begin - place, size) + np.arange(size.sum())], place, size


def _text_units(texts: pa.Array) -> Iterator[tuple[int, int, Units]]:
    """(first row, row after the last, words) of a text column, a bounded number of bytes at a time."""
    kinds = byte_kinds()
    kinds[:] = 1
    kinds[0x20] = 0
    # To the library, the sign that it writes for a space is one.
    for start, stop, data, offsets in text_slices(pc.replace_substring(texts, SPACE, " ")):
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        found = hash_words(data, offsets, lower=False, kinds=kinds)
        is_end = np.zeros(len(data) + 1, dtype=bool)
        is_end[found.end] = is_end[offsets[1:][filled]] = True
        ends = np.flatnonzero(is_end)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        hashes, example, word = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        yield start, stop, Units(hashes, data.tobytes(), starts[example], ends[example], word,
                                 np.searchsorted(starts, offsets))


def count_pieces(docs: DataFrame, model_file: str) -> np.ndarray:
    """How often each piece occurs in the library's encoding of all texts."""
    with open(model_file, "rb") as file:
        proto = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(proto)
        counts = np.zeros(len(model.decoded), dtype=np.int64)
        for batch in batches:
            for _, _, units in _text_units(batch["text"]):
                ids, _, size = model.own.in_order(model.own.places(units))
                times = np.bincount(units.word, minlength=len(units.hashes))
                counts += np.bincount(ids, np.repeat(times, size), minlength=len(counts)).astype(np.int64)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(seen, pa.int32()), "n": pa.array(counts[seen])})

    counts = np.zeros(len(piece_model(proto).decoded))
    found = bound_batches(docs).select("text").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for row in found.collect():  # one row for each piece of the model at most
        counts[row["id"]] = row["n"]
    return counts


def _alternatives(model: PieceModel, at: list[tuple[str, tuple[int, ...], int]], score: float, n: int) -> list[dict]:
    """The next ``n`` best segmentations of a text, as changes to its best one.

    ``at`` gives the words, as (word, best ids, first piece), whose second best
    segmentation loses least: any of the next n leaves the best path only there.
    """
    sums: list[tuple[float, list]] = [(0.0, [])]
    for word, own, first in at:
        ways = model.search(word, n + 2)
        top = ways[0][0]
        more = [(s - top, {"at": first, "n": len(own), "ids": list(ids)}) for s, ids in ways if ids != own][:n]
        sums = heapq.nlargest(n + 1, sums + [(a + b, [*changes, change]) for a, changes in sums for b, change in more],
                              key=lambda x: x[0])
    return [{"score": score + lost, "changes": changes} for lost, changes in sums if changes][:n]


def encode_pieces(docs: DataFrame, model_file: str, alternatives: int = 2) -> DataFrame:
    """Encode each text as the library does, and list its likeliest segmentations.

    ``docs`` holds doc_id and text; other columns are dropped.  Returns doc_id,
    text, ids (the library's), likeliest (the segmentation with the highest sum
    of log probabilities), its score, and alternatives, the next best ones: each
    has its score and the changes that turn ``likeliest`` into it (from piece
    ``at``, ``n`` pieces become others).  A null or empty text has no ids.  Ties
    are broken the same way every time.
    """
    with open(model_file, "rb") as file:
        proto = file.read()
    counts = count_pieces(docs, model_file).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(proto, counts)
        for batch in batches:
            for start, stop, units in _text_units(batch["text"]):
                yield _encode_slice(model, batch.slice(start, stop - start), units, alternatives)

    return bound_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def _encode_slice(model: PieceModel, rows: pa.RecordBatch, units: Units, alternatives: int) -> pa.RecordBatch:
    def limits_of(ids: np.ndarray, place: np.ndarray) -> np.ndarray:
        return np.concatenate([place, [len(ids)]])[units.first]

    own, own_place, _ = model.own.in_order(model.own.places(units)[units.word])
    at_words = model.likeliest.places(units)[units.word]
    ids, place, n = model.likeliest.in_order(at_words)
    score, loss = (x[at_words] for x in model.likeliest.columns[2:])
    own_limits, limits, word = limits_of(own, own_place), limits_of(ids, place), units.word
    total = np.concatenate([[0], np.cumsum(score)])[units.first]
    scores, others = np.diff(total), []
    for i, (a, b) in enumerate(zip(units.first[:-1].tolist(), units.first[1:].tolist())):
        lost = loss[a:b]
        least = np.arange(b - a) if b - a <= alternatives else np.sort(
            np.argpartition(lost, alternatives - 1)[:alternatives])
        least = a + least[np.isfinite(lost[least])]
        at = [(text, tuple(ids[place[j]:place[j] + n[j]].tolist()), int(place[j] - limits[i]))
              for j, text in zip(least.tolist(), units.words(word[least]))]
        others.append(_alternatives(model, at, float(scores[i]), alternatives))
    return pa.record_batch({
        "doc_id": rows["doc_id"], "text": rows["text"],
        "ids": pa.ListArray.from_arrays(own_limits.astype(np.int32), own),
        "likeliest": pa.ListArray.from_arrays(limits.astype(np.int32), ids),
        "score": pa.array(scores), "alternatives": pa.array(others, pa.list_(pa.struct([
            ("score", pa.float64()), ("changes", pa.list_(pa.struct([
                ("at", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])))])))})


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for: the text itself, but for a ``▁`` in it, which becomes a space.

    Spark looks the pieces up itself: a second Python worker for each task, next to the
    one that encodes, would hold as much memory again.
    """
    with open(model_file, "rb") as file:
        pieces = piece_model(file.read()).decoded
    # In hexadecimal digits, since a piece can be a part of a character.
    digits = F.split(F.lit(",".join(piece.hex() for piece in pieces)), ",")
    spelt = F.array_join(F.transform("ids", lambda i: F.element_at(digits, i + 1)), "")
    # The first byte is the space that the library puts before each text.
    return encoded.withColumn("decoded", F.make_valid_utf8(F.unhex(F.substr(spelt, F.lit(3))).cast("string")))


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of each row of the documents table, its next best segmentations, and whether decoding restores it.

    The model defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    return encoded_documents(read_table(spark, root, "documents"), model_file)


def encoded_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, ids, n_pieces, likeliest, score, alternatives, restored) for each document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, model_file), model_file).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), "likeliest", "score", "alternatives",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
