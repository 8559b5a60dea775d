"""Connected components of a graph given as links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import written

# Beyond so many links, a node with more than a thousandth of them is looked up apart from the rest.
# There are few such nodes; below, all links of one fit into a task.
SPLIT_FROM = 200_000
HOT_SHARE = 1 / 1000


def _toward_least(links: DataFrame, keep_larger: bool, hot_links: int | None) -> DataFrame:
    """One star step: link the neighbours of each node to its least neighbour.

    ``links`` holds (a, b) with a > b.  The large step moves larger neighbours
    only, the small step moves smaller ones and the node itself.
    """
    around = (links.union(links.select("b", "a")) if keep_larger else links).toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least"), F.count(F.lit(1)).alias("n")).select(
        "node", F.least("node", "least").alias("least"), "n")
    columns = ["node", "other", "least"]
    if hot_links is None:
        moved = around.join(least, "node").select(columns)
    else:
        # At most 2 / HOT_SHARE nodes, so their links never meet in one task.
        hot = F.broadcast(least.filter(F.col("n") > hot_links).select("node", F.col("least").alias("hot_least")))
        tagged = around.join(hot, "node", "left")
        moved = tagged.filter("hot_least is not null").toDF(*columns).union(
            tagged.filter("hot_least is null").join(least.filter(F.col("n") <= hot_links), "node").select(columns))
    if keep_larger:
        moved = moved.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is its least node.

    ``links`` holds two columns of one orderable type.  Rows with a null or with
    equal ends are ignored; an empty table gives an empty result.  Alternating
    large and small star steps end after a number of rounds that grows with the
    logarithm of the longest chain.
    """
    a, b = links.columns
    links = written(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, hot_links = now, int(now[0] * HOT_SHARE) if now[0] > SPLIT_FROM else None
        links = written(_toward_least(_toward_least(links, True, hot_links), False, hot_links), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
