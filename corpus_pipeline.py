"""Training-text pipeline: from raw documents to piece ids, one Parquet table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.llm.contamination import remove_contaminated_documents
from sparkwright.llm.near_duplicates import near_duplicate_components
from sparkwright.llm.pieces import encoded_documents
from sparkwright.llm.quality import sample_documents
from sparkwright.llm.secret_scan import redact_secrets
from sparkwright.llm.storage import stored
from sparkwright.session import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike the text labelled good: junk and toxic ones."""
    judged = sample_documents(docs, read_table(spark, sf_dir, "labels"))
    return judged.filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies."""
    copies = near_duplicate_components(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return encoded_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
