"""Token counts with a digest cache: each distinct text is encoded once."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.hashing import text_slices
from sparkwright.llm.storage import bound_batches
from sparkwright.session import job_dir, path_exists, read_table, source_tag

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


@lru_cache(maxsize=2)
def _counter(model: bytes, is_json: bool):
    """A function from texts to token counts, loaded once per Python worker."""
    if is_json:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(x) for x in tokenizer.encode(texts, num_threads=1)]


def _encode(texts: DataFrame, model: bytes, is_json: bool, version: str) -> DataFrame:
    """Count the tokens of every row of (content, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(model, is_json)
        for batch in batches:
            for first, stop, _, _ in text_slices(batch["text"]):
                part = batch.slice(first, stop - first)
                counts = count([x or "" for x in part["text"].to_pylist()])
                yield pa.record_batch({"content": part["content"], "tokenizer": pa.array([version] * len(part)),
                                       "n_tokens": pa.array(counts, pa.int64())})

    return texts.select("content", "text").mapInArrow(run, CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """Count the tokens of each text as the library of the tokenizer file gives them.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, n_bytes (UTF-8) and n_tokens for every input row, repeated rows
    included; a null text counts as an empty one.  No begin, end or padding
    tokens are added and nothing is cut.

    ``cache`` is a folder on shared storage: a table of the counts known by the
    digest of the text (null becomes empty, nothing else changes, since white
    space and letter case change the tokens) and the digest of the tokenizer
    file.  Texts that it lacks are encoded once each (once more for a repeated
    row) and appended.  A run that
    stops half-way leaves the cache readable; rows that two runs append at once
    are merged on reading.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    docs = bound_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content", F.unhex(F.sha2("text", 256)))
    light = docs.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))

    def known() -> DataFrame:
        if not path_exists(spark, cache):
            return spark.createDataFrame([], "content binary, n_tokens long")
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
                .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))

    missing = (light.groupBy("content").agg(F.min("doc_id").alias("first_id"))
               .join(known(), "content", "left_anti").withColumnRenamed("content", "wanted"))
    texts = docs.join(missing, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("content") == F.col("wanted")))
    _encode(texts, model, tokenizer_file.endswith(".json"), version).write.mode("append").parquet(cache)
    return light.join(known(), "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str, tokenizer_file: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Token counts of the documents table, and which exceed ``limit`` tokens.

    The tokenizer defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    Each input folder has a cache of its own.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, root, "documents"), tokenizer_file,
                          job_dir(spark, "llm", "token-cache", source_tag(root)))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
