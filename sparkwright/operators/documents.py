"""Document-collection operators: varying fields, group statistics and changes.

A collection is a DataFrame with one row per document and a unique order key
(``pid``, ``doc_id``) that stands for storage order, so "the first match" is
the match with the least key.  Conditions are Spark Columns; a condition that
evaluates to null never selects a document for update or delete.  Changes
return the new collection (to be written to a new location, never over the
input) together with the matched / modified / deleted counts as a one-row
DataFrame, so the counts come from the same plan as the change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.functions.variant_schema import json_type_name, variant_schema_to_ddl
from sparkwright.operators.keys import global_position


# ---------------------------------------------------------------- reading


def infer_document_schema(df: DataFrame, body_col: str = "body") -> str:
    """Union of the fields of every JSON body in the collection, as a Spark DDL
    struct.  The whole collection is scanned (a distributed aggregate of the
    per-document schemas), never a sample."""
    objects = df.filter(F.col(body_col).rlike(r"^\s*\{"))
    merged = objects.select(F.expr(f"schema_of_variant_agg(try_parse_json(`{body_col}`))").alias("s")).first()[0]
    return variant_schema_to_ddl(merged or "OBJECT<>")


def parse_documents(df: DataFrame, body_col: str = "body", keep: Sequence[str] = ("doc_id",),
                    declared: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """One column per top-level field found in any body; absent or JSON null is
    null.  The fields of ``declared`` (name to type) come first and
    are there even if no body holds them; the rest follow by name."""
    ddl = infer_document_schema(df, body_col)
    parsed = df.select(*keep, F.from_json(F.col(body_col), ddl).alias("_doc"))
    fields = [f.name for f in parsed.schema["_doc"].dataType.fields]
    held = {f: F.col("_doc").getField(f) for f in fields}
    absent = {f: F.lit(None).cast(kind) for f, kind in declared.items() if f not in held}
    columns = held | absent
    ordered = [f for f in declared if f in columns] + sorted(f for f in fields if f not in declared)
    return parsed.select(*keep, *[columns[f].alias(f) for f in ordered])


def field_profile(df: DataFrame, body_col: str = "body") -> DataFrame:
    """(field, json_type, documents): how many documents hold each top-level
    field with each JSON type, plus a ('*', 'object') row counting them all."""
    v = F.expr(f"try_parse_json(`{body_col}`)")
    entries = df.select(F.explode(v.try_cast("map<string,variant>")).alias("field", "value"))
    per_field = entries.groupBy("field", json_type_name(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("documents"))
    total = df.agg(F.count(F.lit(1)).alias("documents")).select(
        F.lit("*").alias("field"), F.lit("object").alias("json_type"), "documents")
    return per_field.unionByName(total)


def normalize_array_items(col: Column | str, field: str = "name") -> Column:
    """Replace each array item that is JSON object text with a string ``field``
    by that field's value; keep every other item as stored."""
    c = F.col(col) if isinstance(col, str) else col

    def fix(item: Column) -> Column:
        v = F.try_parse_json(item)
        name = F.try_variant_get(v, f"$.{field}", "variant")
        is_obj = F.schema_of_variant(v).startswith("OBJECT")
        is_text = F.schema_of_variant(name) == "STRING"
        return F.when(v.isNotNull() & is_obj & F.coalesce(is_text, F.lit(False)),
                      F.try_variant_get(v, f"$.{field}", "string")).otherwise(item)

    return F.transform(c, fix)


# ---------------------------------------------------------------- aggregation


def group_stats(df: DataFrame, key: str, value: str, stats: Sequence[str] = ("avg", "count"),
                where: Column | None = None, min_avg: float | None = None,
                names: Mapping[str, str] | None = None) -> DataFrame:
    """``$match`` -> ``$group`` -> ``$match`` on the mean: per key the mean,
    minimum and maximum of the non-null values and the head count."""
    names = dict({"avg": "avg", "min": "min", "max": "max", "count": "count"}, **(names or {}))
    src = df if where is None else df.filter(where)
    aggs = {"avg": F.avg(value).cast("double"), "min": F.min(value), "max": F.max(value),
            "count": F.count(F.lit(1))}
    out = src.groupBy(key).agg(*[aggs[s].alias(names[s]) for s in stats])
    if min_avg is not None:
        out = out.filter(F.col(names["avg"]) >= F.lit(min_avg))
    return out


# ---------------------------------------------------------------- changes


@dataclass
class Change:
    """A changed collection and its counts (one row: matched, modified, deleted)."""

    collection: DataFrame
    counts: DataFrame


def _holds(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _first_key(df: DataFrame, cond: Column, key: str) -> DataFrame:
    """One-row table with the least key among the matches (empty if none)."""
    return df.filter(_holds(cond)).agg(F.min(key).alias(key)).filter(F.col(key).isNotNull()).withColumn(
        "_first", F.lit(True))


def update_many(df: DataFrame, cond: Column, values: Mapping[str, Column]) -> Change:
    """``$set`` on every match.  A field of a non-matching document is untouched."""
    hit = _holds(cond)
    marked = df.withColumn("_hit", hit)
    changed = marked.withColumns({k: F.when(F.col("_hit"), v).otherwise(F.col(k)) for k, v in values.items()})
    counts = _update_counts(marked, values)
    return Change(changed.drop("_hit"), counts)


def _update_counts(marked: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    modified = F.lit(False)
    for k, v in values.items():
        modified = modified | ~F.col(k).eqNullSafe(v)
    return marked.agg(F.count_if("_hit").alias("matched"),
                      F.count_if(F.col("_hit") & modified).alias("modified"))


def update_one(df: DataFrame, cond: Column, values: Mapping[str, Column], key: str) -> Change:
    """``$set`` on the first match only (least ``key``)."""
    first = _first_key(df, cond, key)
    # `first` has at most one row: a proven bound for the broadcast.
    marked = df.join(F.broadcast(first), key, "left").withColumn("_hit", F.coalesce("_first", F.lit(False)))
    counts = _update_counts(marked, values)
    changed = marked.withColumns({k: F.when(F.col("_hit"), v).otherwise(F.col(k)) for k, v in values.items()})
    return Change(changed.drop("_hit", "_first").select(*df.columns), counts)


def delete_many(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Remove every match; returns (remaining, deleted)."""
    hit = _holds(cond)
    return df.filter(~hit), df.filter(hit)


def deleted_count(deleted: DataFrame) -> DataFrame:
    """One row with the number of deleted documents."""
    return deleted.agg(F.count(F.lit(1)).alias("deleted"))


def delete_one(df: DataFrame, cond: Column, key: str) -> tuple[DataFrame, DataFrame]:
    """Remove the first match only; returns (remaining, deleted)."""
    first = _first_key(df, cond, key).select(key)
    # At most one row: broadcast is bounded.
    return df.join(F.broadcast(first), key, "left_anti"), df.join(F.broadcast(first), key, "left_semi")


def insert_documents(df: DataFrame, new: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Append ``new`` documents with ids above every existing ``key``, numbered
    in ``order_by`` order (a unique key of ``new``).  Documents may repeat
    existing content and may bring fields the collection lacks; a field one
    side lacks is null in its rows."""
    top = int(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])
    numbered = global_position(new.drop(key) if key in new.columns else new, [F.col(c) for c in order_by], key)
    numbered = numbered.withColumn(key, F.col(key) + top)
    return df.unionByName(numbered.drop(*[c for c in order_by if c not in df.columns]), allowMissingColumns=True)


def write_collection(df: DataFrame, path: str, counts: DataFrame | None = None) -> DataFrame:
    """Write a collection to the new folder ``path`` and read it back.

    ``counts``, the one row that says how many documents a change matched,
    modified or deleted, goes to ``<path>-counts`` beside it."""
    df.write.parquet(path)
    if counts is not None:
        counts.write.parquet(f"{path}-counts")
    return df.sparkSession.read.parquet(path)
