"""Benchmark contamination: test-set word windows found in training texts.

Everything here is Spark SQL.  A training text is scanned in blocks of half a
window, one hash per seven words, against a hash set of the benchmark's blocks;
whole windows are compared only around the blocks that hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.storage import stored
from sparkwright.session import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters a-z, digits and every character beyond ASCII make words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The hash set is broadcast up to this many rows (about 100 MB), and shuffled beyond.
BROADCAST_ROWS = 2_000_000
# Identify a row where the doc_id may be null or repeated.
KEYS = ["id_key", "text_key"]


def words_of(text: Column) -> Column:
    """The lower-cased (A-Z) words of a text; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _starts(words: Column, size: int, step: int = 1) -> Column:
    """Positions 0, step, ... at which ``size`` words still follow."""
    last = F.size(words) - size
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _blocks(words: Column, n: int) -> Column:
    """Hashes of consecutive blocks, such that any window of n words holds one whole."""
    size = (n + 1) // 2
    return F.transform(_starts(words, size, size), lambda i: F.struct(
        F.lit(n).alias("len"), i.cast("int").alias("at"), F.xxhash64(F.slice(words, i + 1, F.lit(size))).alias("block")))


def _bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Which words of each text lie in a word window of a benchmark item.

    ``docs`` holds doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  An item shorter than ``window`` words is one window of
    its own length; one without words or item_id is skipped.  Returns doc_id, text,
    n_words, hit_words (sorted positions, from 0) and item_ids (sorted as
    strings) for each different (doc_id, text) row: repeated rows count once.
    A null text has no words.
    """
    items = stored(benchmark.filter("item_id is not null").select("item_id", words_of(F.col("text")).alias("words"))
                   .filter(F.size("words") > 0).withColumn("len", F.least(F.size("words"), F.lit(window)))
                   .distinct(), "benchmark-words")
    lengths = sorted(r["len"] for r in items.select("len").distinct().collect())  # at most ``window`` values
    windows = items.select("item_id", "len", F.explode(F.expr(
        "transform(sequence(0, size(words) - len), i -> slice(words, i + 1, len))")).alias("gram"))
    windows = stored(windows.groupBy("gram").agg(F.collect_set("item_id").alias("items"))
                     .withColumn("key", F.xxhash64("gram")), "benchmark-windows")
    blocks = stored(windows.select(F.size("gram").alias("len"), F.explode(F.expr(
        "transform(sequence(0, size(gram) div 2), i -> xxhash64(slice(gram, i + 1, (size(gram) + 1) div 2)))"))
        .alias("block")).distinct().withColumn("hit", F.lit(True)), "benchmark-blocks")

    # A window of n words contains a whole block of (n + 1) // 2 words that starts at a multiple of that.
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id_key"),
                       F.xxhash64("doc_id", "text").alias("text_key"), "text")
    scanned = F.concat(F.array().cast("array<struct<len:int,at:int,block:bigint>>"),
                       *[_blocks(F.col("words"), n) for n in lengths])
    found = stored(docs.withColumn("words", words_of(F.col("text")))
                   .select("doc_id", *KEYS, F.size("words").cast("long").alias("n_words"),
                           F.explode_outer(scanned).alias("b"))
                   .select("doc_id", *KEYS, "n_words", "b.*")
                   .join(_bounded_broadcast(blocks, blocks.count()), ["len", "block"], "left")
                   .groupBy("doc_id", *KEYS, "n_words")
                   .agg(F.collect_list(F.when(F.col("hit"), F.struct("len", "at"))).alias("near")), "contamination-scan")

    suspects = (docs.drop("doc_id").join(found.filter(F.size("near") > 0).select(*KEYS, "n_words", "near"), KEYS)
                .withColumn("words", words_of(F.col("text"))))
    around = F.expr("""array_distinct(flatten(transform(near, b -> transform(
        filter(sequence(b.at - (b.len + 1) div 2 + 1, b.at), i -> i >= 0 and i + b.len <= n_words),
        i -> struct(i as at, b.len as len, slice(words, i + 1, b.len) as gram)))))""")
    compared = (suspects.select(*KEYS, F.explode(around).alias("w")).select(*KEYS, "w.*")
                .withColumn("key", F.xxhash64("gram")))
    hits = (compared.join(_bounded_broadcast(windows, windows.count()), ["key", "gram"])
            .groupBy(*KEYS).agg(F.collect_set(F.struct("at", "len")).alias("at"),
                                F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select(*KEYS, F.expr("array_sort(array_distinct(flatten(transform(at, w -> "
                                  "sequence(w.at, w.at + w.len - 1)))))").alias("hit_words"),
                    F.array_sort(F.col("items").cast("array<string>")).alias("item_ids")))
    return found.join(hits, KEYS, "left").select(
        "doc_id", "n_words", F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def judge_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """Contamination figures per document; ``contaminated`` where at least one word in ``share`` is hit."""
    found = find_contamination(docs, benchmark, window)
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"))


def remove_contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns; a row without doc_id stays."""
    bad = judge_contamination(docs, benchmark).filter("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text) with the hit words, and what separates them from the next word, cut out."""
    found = find_contamination(docs, benchmark).filter(F.size("hit_words") > 0).groupBy("doc_id").agg(
        F.first("hit_words").alias("hit_words"))
    pieces = F.expr(r"regexp_extract_all(text, '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
                    r"[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*', 0)")
    before = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    stay = F.expr("array_join(transform(array_except(sequence(0, size(pieces) - 1), hit_words), i -> pieces[i]), '')")
    return (docs.select("doc_id", "text").join(found, "doc_id", "left").withColumn("pieces", pieces)
            .select("doc_id", F.when(F.col("hit_words").isNull(), F.col("text"))
                    .otherwise(F.concat(before, stay)).alias("text")))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of each row of the documents table by the benchmark table, in 13-word windows."""
    return judge_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
