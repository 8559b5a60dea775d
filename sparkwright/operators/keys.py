"""Surrogate keys and positions without a single-partition window.

``assign_surrogate_keys`` numbers the rows of a table whose ordering columns
form a unique key.  Rows are spread over a fixed number of hash buckets; each
bucket is numbered by its own window and shifted by the row count of the
buckets before it.  The bucket-count table has at most ``buckets`` rows, so
joining it by broadcast is safe at any data size, and the ids depend only on
the key values: rerunning on the same input gives the same ids.

``global_position`` gives 1..n positions in a total order.  It sorts with a
range-partitioned global sort (sampled bounds over the whole order key, so a
hot leading value is split), fixes the sorted partitions with a reliable
checkpoint, and adds per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import checkpoint_dir

DEFAULT_BUCKETS = 256


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[str], id_col: str,
                          start: int | Column = 1, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``id_col``: unique bigint ids from ``start`` upward.

    ``order_by`` must be a unique key of ``df``.  Ids are stable for the same
    key set and bucket count; they are dense (no gaps) but not in key order.
    """
    if not order_by:
        raise ValueError("order_by needs at least one column")
    keys = [F.col(c) for c in order_by]
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most `buckets` rows: a proven bound, so the window and broadcast are cheap.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    return (
        bucketed.withColumn("_rn", rn)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )


def global_position(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1..n in the total order ``order_by`` (which must break all ties)."""
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id())
    starts = tagged.groupBy("_part").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per partition of the checkpoint: bounded by the partition count.
    offsets = starts.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_mono", "_first", "_offset")
    )
