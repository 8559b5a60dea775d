"""Session settings and shared-storage helpers.

Every job reads its inputs from paths it is given and writes what it keeps
below a work folder taken from the session: ``spark.sparkwright.work.dir`` if
set, else the cluster's ``spark.checkpoint.dir``.  On a cluster that folder is
shared storage every executor can reach.  Only a local session with neither
setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.sparkwright.work.dir"

# Settings the library relies on: UTC session time, ANSI semantics, adaptive
# execution (partition coalescing to ~128 MiB, skew-join splitting of
# partitions 5x the median and over 256 MiB) and a broadcast threshold that
# adaptive execution checks against measured sizes.  Scan splits of 128 MiB
# keep input partitions within executor memory at any table size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Landed pages and payload bodies are large: hand Python workers at most
    # 1,000 of them per Arrow batch.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def build_session(master: str = "local[*]", app_name: str = "sparkwright",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings whose results depend on them (time zone)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_body_batches(spark: SparkSession) -> None:
    """Hand Python workers at most 1,000 rows at a time, since landed bodies are large; a lower setting stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= int(RECOMMENDED_CONF[key]):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a scratch one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    scratch = tempfile.mkdtemp(prefix="sparkwright-ckpt-")
    sc.setCheckpointDir(scratch)
    spark.conf.set("spark.checkpoint.dir", scratch)
    return sc.getCheckpointDir() or scratch


def work_dir(spark: SparkSession) -> str:
    """Root folder for the tables that jobs write (warehouse, snapshots, logs)."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    root = f"{base}/sparkwright-work"
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the work root, named by its parts."""
    return "/".join([work_dir(spark)] + [p.strip("/") for p in parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder below the work root (one per call)."""
    return job_dir(spark, *parts, uuid.uuid4().hex[:12])


def source_tag(path: str) -> str:
    """A short folder-safe tag naming an input folder, so outputs of
    different inputs never overwrite each other."""
    clean = os.path.normpath(path)
    return os.path.basename(clean) + "-" + hashlib.sha1(clean.encode()).hexdigest()[:8]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def input_version(spark: SparkSession, root: str, *names: str) -> tuple:
    """Names, sizes and times of the files of some input tables: it changes when they do."""
    found = []
    for name in names:
        table = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        files = table.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(table, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().getName(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def _version_digest(version: tuple) -> str:
    return hashlib.sha256(repr(version).encode()).hexdigest()[:16]


def new_version_dir(spark: SparkSession, version: tuple, *parts: str) -> str:
    """A new folder below ``parts`` for tables built from the inputs of ``version`` (see ``input_version``)."""
    return job_dir(spark, *parts, f"{_version_digest(version)}-{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, folder: str) -> None:
    """Mark a version folder as fully written, which makes it the current one for every session."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_COMPLETE")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()


def current_version(spark: SparkSession, *parts: str, version: tuple | None = None) -> str | None:
    """The folder below ``parts`` that was published last, of the given input version if there is one.

    A build that stopped half-way was never published, so it is never found.
    """
    root = job_dir(spark, *parts)
    if not path_exists(spark, root):
        return None
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    published = []
    for folder in store.listStatus(path(root)):
        name = folder.getPath().getName()
        if version is None or name.startswith(_version_digest(version)):
            mark = path(f"{root}/{name}/_COMPLETE")
            if store.exists(mark):
                published.append((store.getFileStatus(mark).getModificationTime(), name))
    return f"{root}/{max(published)[1]}" if published else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever store the path names."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def written(df: DataFrame, *parts: str) -> DataFrame:
    """Write a table to a new folder below the work root and read it back, so that later steps don't compute it again."""
    path = fresh_dir(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
