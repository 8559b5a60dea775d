"""Landed API responses: decode, pick the latest usable fetch, reject the rest.

A fetch is usable when its HTTP status is 200 and its body decodes to an
object: as JSON, or as a Python literal (single quotes, True/False/None) for
bodies landed in that form.  JSON is checked in the JVM; only Python-literal
bodies pass through a vectorised pandas UDF that rewrites them as JSON.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal_to_json(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
        return None
    if not isinstance(value, dict):
        return None
    try:
        return json.dumps(value, ensure_ascii=False, allow_nan=False)
    except (TypeError, ValueError):
        return None


@F.pandas_udf(T.StringType())
def python_literal_to_json(bodies: pd.Series) -> pd.Series:
    """A Python literal as JSON text; null when it does not parse to a dict."""
    return bodies.map(_literal_to_json)


def decode_fetches(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``body_json`` (JSON text of the decoded object, null
    when the fetch is not usable) and a ``usable`` flag.

    Only successful Python-literal bodies go through the Python worker; all
    other rows are checked in the JVM."""
    ok = F.col("http_status") == 200
    literal = ok & (F.col("codec") == "pyrepr")
    in_jvm = payloads.filter(~F.coalesce(literal, F.lit(False))).withColumn(
        "_j", F.when(ok & (F.col("codec") == "json"), F.col("body")))
    in_python = payloads.filter(F.coalesce(literal, F.lit(False))).withColumn(
        "_j", python_literal_to_json(F.col("body")))
    is_obj = F.col("_j").rlike(r"^\s*\{") & F.try_parse_json(F.col("_j")).isNotNull()
    return (in_jvm.unionByName(in_python)
            .withColumn("usable", F.coalesce(is_obj, F.lit(False)))
            .withColumn("body_json", F.when(F.col("usable"), F.col("_j"))).drop("_j"))


def latest_usable(decoded: DataFrame, key: str = "replay_id") -> DataFrame:
    """Per key, the usable fetch with the greatest fetched_at (ties by body
    text): (key, fetched_at, body_json).  A partial aggregate, so each key's
    fetches are combined before any shuffle."""
    best = decoded.filter("usable").groupBy(key).agg(
        F.max(F.struct("fetched_at", "body_json")).alias("_best"))
    return best.select(key, "_best.fetched_at", "_best.body_json")


def reject_reasons(listed_ids: DataFrame, payloads: DataFrame, usable_ids: DataFrame,
                   key: str = "replay_id") -> DataFrame:
    """Listed ids without a usable fetch, with the reason: no_fetch, http_error
    (no 200 response) or unparsable (a 200 response that did not decode).

    Needs only the ids that have a usable fetch and the status codes, so no
    body is decoded a second time."""
    per_id = payloads.groupBy(key).agg(F.max((F.col("http_status") == 200).cast("int")).alias("_ok"))
    missing = listed_ids.join(usable_ids.select(key), key, "left_anti").join(per_id, key, "left")
    reason = F.when(F.col("_ok").isNull(), "no_fetch").when(F.col("_ok") == 0, "http_error").otherwise("unparsable")
    return missing.select(key, reason.alias("reason"))
