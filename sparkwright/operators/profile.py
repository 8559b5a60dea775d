"""Exact column profiles of whole tables in one shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Longer values are compared by their SHA-256.
LONGEST_VALUE = 64


def _as_text(field: T.StructField) -> Column:
    """Text that is the same for equal values only; -0.0 equals 0.0 and NaN equals itself."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        column = column + F.lit(0.0)
    text = column.cast("string")
    return F.when(F.octet_length(text) > LONGEST_VALUE, F.sha2(text, 256)).otherwise(text)


def column_profile(table: DataFrame) -> DataFrame:
    """(column_name, data_type, rows, non_null, distinct_values) for each column of simple type.

    Every row becomes (column, value) pairs, which are counted before the
    shuffle, so a value that fills a third of a column travels once per task.
    An empty table has all counts 0.
    """
    fields = table.schema.fields
    names = {"timestamp_ntz": "timestamp"}
    kinds = [(f.name, names.get(f.dataType.simpleString(), f.dataType.simpleString())) for f in fields]
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields])
    values = table.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
        F.count("value").alias("distinct_values"))
    columns = table.sparkSession.createDataFrame(kinds, "column_name string, data_type string")
    return columns.join(counts, "column_name", "left").fillna(0).select(
        "column_name", "data_type", "rows", "non_null", "distinct_values")
