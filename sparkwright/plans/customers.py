"""Customer segments by spending per product group."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.geo import is_finite

GROUPS = ["economy", "large", "medium", "promo", "small", "standard"]


def customer_spending(customers: DataFrame, orders: DataFrame, items: DataFrame, parts: DataFrame) -> DataFrame:
    """(c_custkey, one column per product group): what each customer spent, 0 where nothing.

    Items are summed per order and group before they meet the orders, so the
    largest table is reduced first.  Amounts that are null or not finite are ignored.
    """
    amount = (F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double")
    kinds = parts.select("p_partkey", F.lower("p_type").alias("kind")).filter(F.col("p_type").isin([g.upper() for g in GROUPS]))
    sold = items.select("l_orderkey", F.col("l_partkey").alias("p_partkey"), amount.alias("amount")).filter(is_finite("amount"))
    per_order = sold.join(kinds, "p_partkey").groupBy("l_orderkey").agg(
        *[F.sum(F.when(F.col("kind") == g, F.col("amount"))).alias(g) for g in GROUPS])
    spent = per_order.join(orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("c_custkey")),
                           "l_orderkey").groupBy("c_custkey").agg(*[F.sum(g).alias(g) for g in GROUPS])
    return customers.select("c_custkey").join(spent, "c_custkey", "left").fillna(0.0, subset=GROUPS)


def segment_customers(spending: DataFrame, segments: int = 3, starts: int = 8) -> DataFrame:
    """Add ``segment``, from 0: customers whose spending is alike share one.

    Each product group is scaled to mean 0 and deviation 1.  k-means can end in
    a poor grouping, so it starts several times and the closest one is taken.
    ``spending`` should be a stored table, since every step reads it.
    """
    if not spending.limit(1).count():
        return spending.withColumn("segment", F.lit(0))
    scaling = Pipeline(stages=[VectorAssembler(inputCols=GROUPS, outputCol="spent"),
                               StandardScaler(inputCol="spent", outputCol="features", withMean=True)])
    scaled = scaling.fit(spending).transform(spending).cache()
    models = [KMeans(k=segments, seed=seed, maxIter=50, predictionCol="segment").fit(scaled) for seed in range(starts)]
    best = reduce(lambda a, b: a if a.summary.trainingCost <= b.summary.trainingCost else b, models)
    scaled.unpersist()
    return best.transform(scaled).select(*spending.columns, F.col("segment").cast("int").alias("segment"))


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Customers and mean spending per product group of each segment."""
    return segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(g).alias(g) for g in GROUPS])
