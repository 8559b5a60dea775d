"""Score specimens that arrive as CSV files with a fitted pipeline model.

The source reads one file per micro-batch (files are taken oldest first);
rows with a missing feature or label are dropped; the model's own encoders
turn features into the vector it was trained on, so a shape never seen in
training is scored (as all zeros), not dropped.

Results go to a Parquet file sink.  Its commit log and the query checkpoint
make the output exactly-once: a restart from the checkpoint neither repeats
nor skips a file, and a batch replayed after a failure is ignored.  Runs use
``availableNow`` so a job reads what has arrived and stops; a long-running
deployment uses a processing-time trigger with the same plan.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwright.session import path_exists

FEED_SCHEMA = ("specimen_id bigint, file_name string, arrived_at timestamp, collected_at timestamp, "
               "cap_shape string, cap_surface string, mushroom_classification double")
REQUIRED = ["cap_shape", "cap_surface", "mushroom_classification"]
SCORED_COLUMNS = ["specimen_id", "file_name", "cap_shape", "cap_surface", "mushroom_classification", "prediction"]


def csv_file_stream(spark: SparkSession, path: str, schema: str = FEED_SCHEMA, files_per_trigger: int = 1) -> DataFrame:
    """Stream the CSV files (with a header) landing in ``path``."""
    return (spark.readStream.schema(schema).option("header", True).option("maxFilesPerTrigger", files_per_trigger)
            .option("quote", '"').option("escape", '"').csv(path))


def csv_lane_streams(spark: SparkSession, path: str, schema: str = FEED_SCHEMA) -> dict[str, DataFrame]:
    """A stream of its own for each subfolder ``lane=...`` of ``path``, by the subfolder's name.

    Most of the time that a small file takes is the bookkeeping of its
    micro-batch.  Streams that run side by side still read one file per trigger,
    each from its own checkpoint, but share that time.  Without subfolders there
    is one stream, of ``path`` itself."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    lanes = sorted(f.getPath().getName() for f in found if f.getPath().getName().startswith("lane="))
    return {lane: csv_file_stream(spark, f"{path}/{lane}", schema) for lane in lanes} or {
        "all": csv_file_stream(spark, path, schema)}


def drop_incomplete_rows(stream: DataFrame, columns: list[str] = REQUIRED) -> DataFrame:
    """Drop arriving rows with a missing feature or label."""
    return stream.na.drop(how="any", subset=columns)


def score(stream: DataFrame, model: PipelineModel, columns: list[str] = SCORED_COLUMNS) -> DataFrame:
    """The model's predictions for each arriving row."""
    return model.transform(stream).select(*columns)


@dataclass
class SinkRun:
    """Where a scoring query writes and keeps its progress."""

    output: str
    checkpoint: str


@contextmanager
def start_settings(spark: SparkSession, checkpoint: str, settings: dict[str, str] | None = None) -> Iterator[None]:
    """Session settings for the streams started inside; a stream keeps those that hold when it starts.
    Its source reads them a little later, so wait for that inside too (``wait_for_source``).

    On a local or mounted disk, progress is committed by plain renames.  The usual
    way starts several processes for every small file it commits there, which
    takes longer than counting or scoring a file's rows."""
    wanted = dict(settings or {})
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file":
        wanted["spark.sql.streaming.checkpointFileManagerClass"] = (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    usual = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in usual.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def wait_for_source(query: StreamingQuery) -> StreamingQuery:
    """Return once the stream has opened its source, or ended."""
    while query.isActive and query.status["message"].startswith("Initializing"):
        time.sleep(0.01)
    return query


def start_to_files(scored: DataFrame, run: SinkRun, name: str | None = None) -> StreamingQuery:
    """Start appending ``scored`` to Parquet files, reading what is available."""
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", run.checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    with start_settings(scored.sparkSession, run.checkpoint):
        return wait_for_source(writer.start(run.output))


def _finish(query: StreamingQuery, timeout_s: float | None) -> None:
    finished = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"scoring stream did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()


def run_to_files(scored: DataFrame, run: SinkRun, timeout_s: float | None = None) -> DataFrame:
    """Run until every available file is read and return the sink table.

    The run ends by itself; it is stopped early only if the caller sets a limit."""
    _finish(start_to_files(scored, run), timeout_s)
    return scored.sparkSession.read.parquet(run.output)


def run_together(runs: list[tuple[DataFrame, SinkRun]], timeout_s: float | None = None) -> list[DataFrame]:
    """Start several independent scoring queries at once (each with its own
    checkpoint and progress) and wait for all; returns their sink tables."""
    queries = [start_to_files(scored, run) for scored, run in runs]
    try:
        for query in queries:
            _finish(query, timeout_s)
    finally:
        for query in queries:
            query.stop()
    return [scored.sparkSession.read.parquet(run.output) for scored, run in runs]


def run_part_way(scored: DataFrame, run: SinkRun, batches: int) -> None:
    """Start the stream and stop it once the checkpoint holds ``batches``
    committed micro-batches, or it ends first."""
    query = start_to_files(scored, run)
    last = f"{run.checkpoint}/commits/{batches - 1}"
    while query.isActive and not path_exists(scored.sparkSession, last):
        time.sleep(0.05)
    query.stop()


def accuracy_by_file(scored: DataFrame) -> DataFrame:
    """Per arriving file: rows scored, correct predictions and their share.

    Reads the exactly-once sink table of a scoring stream, so a replayed
    micro-batch is never counted twice; the rollup is a partial aggregate."""
    return scored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("mushroom_classification")).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("rows"))
