"""Intermediate tables of the text operators, kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkwright.session import fresh_dir

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def bound_batches(docs: DataFrame) -> DataFrame:
    """Let the session hand Python workers at most 1,000 rows at a time, since whole texts are large.

    A lower setting stays as it is.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_CONF)) <= TEXTS_PER_BATCH:
        conf.set(BATCH_CONF, str(TEXTS_PER_BATCH))
    return docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below the work folder and read it back.

    It cuts the lineage: a lost executor costs no more than reading the files
    again, and later steps scan only the columns they need.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
