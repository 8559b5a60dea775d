"""Runnable customer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.plans import customers as plan
from sparkwright.session import input_version, new_version_dir, publish, read_table, source_tag

INPUTS = ("customer", "orders", "lineitem", "part")


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    """Segment the customers by what they spend in six product groups.

    Writes the spending, the segments and a description of each (customers and
    mean spending) to one folder, the current one once it is complete.
    """
    folder = new_version_dir(spark, input_version(spark, root, *INPUTS), "customer-segments", source_tag(root))
    plan.customer_spending(*(read_table(spark, root, t) for t in INPUTS)).write.parquet(f"{folder}/spending")
    plan.segment_customers(spark.read.parquet(f"{folder}/spending")).write.parquet(f"{folder}/customers")
    segmented = spark.read.parquet(f"{folder}/customers")
    plan.describe_segments(segmented).write.parquet(f"{folder}/segments")
    publish(spark, folder)
    return segmented


# ---------------------------------------------------------------- SQL statement of the spending

CUSTOMER_SPENDING_SQL = f"""
WITH a AS (SELECT o_custkey, p_type, CAST(l_extendedprice * (1 - l_discount) AS DOUBLE) AS amount
           FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey)
SELECT c_custkey, {", ".join(f"coalesce(sum(amount) FILTER (p_type = '{g.upper()}'), 0) AS {g}" for g in plan.GROUPS)}
FROM customer LEFT JOIN a ON o_custkey = c_custkey AND amount IS NOT NULL AND isfinite(amount) GROUP BY c_custkey"""
