"""Filter captured URLs by dated lists: what counts is the list as it stood when a page was fetched.

Everything here is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL without a dot at its end; empty if there is none."""
    return F.rtrim(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1)), F.lit("."))


def listed_intervals(changes: DataFrame) -> DataFrame:
    """(domain, listed_from, listed_to): when each domain was on the list; an open interval ends with null.

    ``changes`` holds domain, changed_at and listed (true when added, false when
    removed).  Repeated changes count once, and an addition wins over a removal
    at the same time.  Rows with a null are ignored.
    """
    at = Window.partitionBy("domain").orderBy("changed_at")
    changes = (changes.select(F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
               .groupBy("domain", "changed_at").agg(F.max("listed").alias("listed")))
    return (changes.withColumn("listed_to", F.lead("changed_at").over(at)).filter("listed")
            .select("domain", F.col("changed_at").alias("listed_from"), "listed_to"))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each capture was on the list when it was fetched.

    ``captures`` holds page_id, url and fetched_at.  A listed domain covers its
    subdomains.  Returns page_id, url, fetched_at, blocked and listed_as, the
    longest domain that covers the URL (null if none does).  Captures without
    host or time are not blocked; repeated rows repeat.

    Captures and intervals meet on domain and month, so a domain with a long
    history or very many captures is spread over its months.
    """
    month = F.trunc("fetched_at", "month").alias("month")
    captures = captures.select("page_id", "url", "fetched_at", F.xxhash64("page_id", "url", "fetched_at").alias("key"))
    last = F.broadcast(captures.agg(F.max("fetched_at").alias("last")))  # one row
    intervals = (listed_intervals(changes).join(last, F.col("listed_from") <= F.col("last"))
                 .withColumn("month", F.explode(F.sequence(
                     F.trunc("listed_from", "month"), F.trunc(F.least("last", "listed_to"), "month"),
                     F.expr("interval 1 month")))).drop("last"))
    labels = F.split(host_of(F.col("url")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hits = (captures.select("key", "fetched_at", month, F.explode(domains).alias("domain"))
            .join(intervals, ["domain", "month"])
            .filter("fetched_at >= listed_from and (listed_to is null or fetched_at < listed_to)")
            .groupBy("key").agg(F.max_by("domain", F.length("domain")).alias("listed_as")))
    return captures.join(hits, "key", "left").select(
        "page_id", "url", "fetched_at", F.col("listed_as").isNotNull().alias("blocked"), "listed_as")
