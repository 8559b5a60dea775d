"""File sources and sinks: text extracts, point folders, CSV snapshots.

CSV is read and written with RFC 4180 quoting (a quote inside a field is
doubled), so commas, quotes and line breaks inside values survive a round
trip.  A null field is written empty and an empty string as "", so the two
stay distinct when read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps in CSV snapshots keep microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _reader(spark: SparkSession, header: bool):
    r = spark.read.option("header", header).option("quote", '"').option("escape", '"').option("multiLine", True)
    return r.option("mode", "FAILFAST")


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str], header: bool = True) -> DataFrame:
    """Read a CSV extract keeping every field as text (quoted commas kept)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return _reader(spark, header).schema(schema).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """Read a CSV with a declared schema, fields bound by position."""
    return _reader(spark, header).schema(schema).csv(path)


def read_inferred_csv(spark: SparkSession, path: str, header: bool, names: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV and infer column types from every row.  The caller states
    whether the first line is a header, so no record is taken for one; for a
    headerless file ``names`` gives the column names."""
    df = _reader(spark, header).option("inferSchema", True).option("samplingRatio", 1.0).csv(path)
    return df.toDF(*names) if names else df


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines documents whose fields vary; the schema is the union of
    the fields of every document (not a sample), absent fields are null."""
    return spark.read.option("samplingRatio", 1.0).option("mode", "PERMISSIVE").json(path)


POINT_SCHEMA = "point_id string, x double, y double"


def scan_point_directory(spark: SparkSession, path: str) -> DataFrame:
    """Every headerless ``id,x,y`` file of a folder as one table, with the file
    each row came from.  A malformed line fails the read."""
    df = _reader(spark, False).schema(POINT_SCHEMA).csv(path)
    return df.select("point_id", "x", "y", F.col("_metadata.file_name").alias("src_file"))


def write_csv(df: DataFrame, path: str, header: bool = True, rows_per_file: int = 0) -> None:
    """Write ``df`` as CSV files into the new folder ``path``, each with at most
    ``rows_per_file`` rows (0 for any number).  Nested columns must be turned
    into text first (see ``nested_as_json``)."""
    (df.write.option("header", header).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("timestampFormat", TIMESTAMP_FORMAT)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("maxRecordsPerFile", rows_per_file).csv(path))


# Stand-in the reader gives a quoted empty field, so that "" and a missing
# (unquoted empty) field stay apart; it is turned back into "" at once.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def infer_number_types(spark: SparkSession, path: str, names: Sequence[str], header: bool = False) -> T.StructType:
    """A schema for CSV files whose types are not declared, judged by every row:
    bigint or double where all values are such numbers, else string."""
    found = (_reader(spark, header).option("emptyValue", _EMPTY_MARK).option("inferSchema", True)
             .option("samplingRatio", 1.0).csv(path))
    kinds = {T.IntegerType: T.LongType(), T.LongType: T.LongType(), T.DoubleType: T.DoubleType(),
             T.DecimalType: T.DoubleType()}
    types = [kinds.get(type(f.dataType), T.StringType()) for f in found.schema.fields] or [T.StringType()] * len(names)
    return T.StructType([T.StructField(name, kind) for name, kind in zip(names, types)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """Read all CSV files that ``write_csv`` wrote to a folder as one table: an
    unquoted empty field is null, a quoted empty field ("") is the empty string."""
    df = (_reader(spark, header).option("emptyValue", _EMPTY_MARK).schema(schema)
          .option("timestampFormat", TIMESTAMP_FORMAT).option("timestampNTZFormat", TIMESTAMP_FORMAT).csv(path))
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Turn every struct, array or map column into JSON text, null fields included."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f"`{f.name}`"), {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)
