"""Packing: ids against the tokenizer's own, sequences without gaps, and as few of them as the lengths allow."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkwright.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _pieces(docs: list[tuple], tokenizer_file: str, size: int) -> Counter:
    tokenizer, found = Tokenizer.from_file(tokenizer_file), Counter()
    for key, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), size)):
            part = ids[start:start + size]
            found[key, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    return found


def _check(rows: list, expected: Counter, size: int) -> int:
    """Every piece is there once, and each sequence is filled from 0 without gaps; returns their number."""
    assert Counter(tuple(r)[:5] for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


# Made-up texts: white space of every kind, special strings, joined signs, letters that change in lower case.
ODD_TEXTS = [None, "", "   \n", "one  two\tthree\n\x0bfour\x0c\r\nfive", "a b c\u0085d ́e", "don't I'LL we've",
             "x<|endoftext|>y <|startoftext|>", "ÉCOLE İstanbul ΣΑΣ ß ﬁ é 日本 語", "123 4.5,6 -- ... (a).", "\x1c\x1d a \x00 b",
             "tail " * 3_000, "w" * 700]


def test_packed_ids_are_the_tokenizers(spark, tokenizer_file):
    docs = [*enumerate(ODD_TEXTS), (3, ODD_TEXTS[3]), (None, "no id"), *((100 + i, "word " * (i % 40)) for i in range(300))]
    table = spark.createDataFrame([(k, v, 5) for k, v in docs], "doc_id long, text string, length int").repartition(4)
    rows = packing.pack_documents(table, tokenizer_file, 64).collect()
    expected = _pieces(docs, tokenizer_file, 64)
    n = _check(rows, expected, 64)
    assert n <= 1 + -(-sum(k[3] * v for k, v in expected.items()) // 64)


def test_long_texts_are_encoded_in_portions(monkeypatch, tokenizer_file):
    monkeypatch.setattr(packing, "WINDOW_BYTES", 20)
    monkeypatch.setattr(packing, "MOST_WORDS", 5)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    batch = pa.record_batch({"doc_id": pa.array(range(len(ODD_TEXTS))), "text": pa.array(ODD_TEXTS)})
    found = list(packing._encoded(batch, packing._read_model(tokenizer_file)))
    assert [key for key, _ in found] == list(range(len(ODD_TEXTS)))
    for (_, ids), text in zip(found, ODD_TEXTS):
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_given_documents_fill_their_sequences(spark, data_dir, tokenizer_file):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    rows = packing.document_packing(spark, f"{data_dir}/odd").collect()
    n = _check(rows, _pieces([tuple(r) for r in docs], tokenizer_file, 4096), 4096)
    assert n <= 1.01 * sum(r.length for r in rows) / 4096 + 1


def test_sequences_hold_the_documents(spark, tokenizer_file):
    docs = spark.createDataFrame([(i, "some words here " * i) for i in range(30)], "doc_id long, text string")
    places = packing.pack_documents(docs, tokenizer_file, 32).cache()
    by_place = {(r.sequence_id, r.offset): r for r in places.collect()}
    for row in packing.packed_sequences(docs, places, tokenizer_file, 32).collect():
        offset = 0
        for key, length in zip(row.doc_ids, row.lengths):
            piece, ids = by_place.pop((row.sequence_id, offset)), np.array(row.ids[offset:offset + length], "<u4")
            assert (piece.doc_id, piece.length, piece.ids_crc32) == (key, length, zlib.crc32(ids.tobytes()))
            offset += length
        assert offset == len(row.ids)
    assert not by_place


def test_words_of_tokenizers_that_keep_white_space_are_not_split():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    text = "Two  words\n\nand more"
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert not encoder.by_word and encoder.encode([text.encode()])[0].tolist() == whole


@pytest.mark.parametrize("times", [1, 50_000])
def test_plan_needs_few_sequences_at_any_scale(times):
    draw = np.random.default_rng(3)
    counts = np.bincount(np.minimum(draw.lognormal(5, 1, 20_000).astype(int) + 1, 1024), minlength=1025) * times
    plan, n = packing.plan_sequences(counts)
    placed = np.bincount(plan[:, 0], plan[:, 1], minlength=1025)
    assert (placed == counts).all() and len(plan) < 60_000
    assert n <= 1.001 * (counts * np.arange(1025)).sum() / 1024 + 1


def test_fitted_patterns_use_up_lengths_that_match():
    counts = np.zeros(101, dtype=np.int64)
    counts[[30, 70, 20, 80, 100]] = [500, 500, 40, 40, 7]
    patterns = packing.enumerate_patterns(counts)
    repeats = packing.fit_repeats(patterns, counts)
    assert (patterns.sum(axis=1) == 100).all() and packing.plan_sequences(counts)[1] == 547
    used = np.bincount(patterns.ravel(), np.repeat(repeats, 4), minlength=101)
    assert np.allclose(used[[30, 70, 20, 80]], [500, 500, 40, 40], atol=1)


def test_empty_table(spark, tokenizer_file):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0


def test_new_words_are_encoded_together(monkeypatch, tokenizer_file):
    encoder, handed = packing.WordEncoder(packing._read_model(tokenizer_file)), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: handed.extend(texts) or encode(texts))
    # Made-up words; one holds the sign that is put between words, and so does one text as a word of its own.
    texts = [" ".join(f"word{i}, x" for i in range(500)), "a\x1eb plain", "\x1e word7, again"]
    found = encoder.encode([x.encode() for x in texts])
    assert len(handed) < 500 / 4
    whole = Tokenizer.from_file(tokenizer_file)
    assert [x.tolist() for x in found] == [whole.encode(x, add_special_tokens=False).ids for x in texts]
