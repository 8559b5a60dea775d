"""Tables landed as CSV files, read back in the form each feed uses, and profiled.

Feeds differ: with or without a header, one file or many, types declared or
left to be inferred.  The profile of what was read shows that no row, null,
empty text or first line was lost on the way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.operators.profile import column_profile
from sparkwright.session import apply_session_defaults, new_version_dir, input_version, publish, read_table, source_tag
from sparkwright.sources.files import infer_number_types, read_csv, write_csv

# Rows of each landed file.
ROWS_PER_FILE = 100_000
# Whether the files of a table have a header, and whether its types are all text, declared or inferred.
FORMS = {
    "game_sales_raw": (True, "text"),
    "specimen_feed": (True, "declared"),
    "geo_points": (False, "declared"),
    "specimens": (False, "inferred"),
}


def land_table(spark: SparkSession, root: str, table: str) -> str:
    """Write a table as CSV files in the form of its feed; returns their folder, the current one of that table."""
    rows = read_table(spark, root, table)
    folder = new_version_dir(spark, input_version(spark, root, table), "landed", source_tag(root), table)
    write_csv(rows, f"{folder}/files", FORMS[table][0], ROWS_PER_FILE)
    publish(spark, folder)
    return f"{folder}/files"


def read_landed(spark: SparkSession, folder: str, table: str, declared: T.StructType) -> DataFrame:
    """Read all landed files of a table; ``declared`` gives its column names and the types that a feed declares."""
    header, types = FORMS[table]
    if types == "text":
        declared = T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields])
    elif types == "inferred":
        declared = infer_number_types(spark, folder, declared.names, header)
    return read_csv(spark, folder, declared, header)


def profile_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Type, rows, filled and different values of every column of the landed tables."""
    apply_session_defaults(spark)

    def profile(table: str) -> DataFrame:
        declared = read_table(spark, root, table).schema
        landed = read_landed(spark, land_table(spark, root, table), table, declared)
        return column_profile(landed).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(profile, FORMS))


# ---------------------------------------------------------------- SQL statement of the same result

_COLUMNS = {
    "game_sales_raw": dict.fromkeys(["ranking", "name", "platform", "year", "genre", "publisher", "na_sales", "eu_sales",
                                     "jp_sales", "other_sales", "global_sales"], "string"),
    "specimen_feed": {"specimen_id": "bigint", "file_name": "string", "arrived_at": "timestamp", "collected_at": "timestamp",
                      "cap_shape": "string", "cap_surface": "string", "mushroom_classification": "double"},
    "geo_points": {"point_id": "string", "x": "double", "y": "double", "src_file": "string"},
    "specimens": {"specimen_id": "bigint", "mushroom_class": "string", "cap_shape": "string", "cap_surface": "string"},
}
PROFILE_LANDED_FILES_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS data_type, count(*) AS rows, "
    f"count({column}) AS non_null, count(DISTINCT {column}) AS distinct_values FROM {table}"
    for table, columns in _COLUMNS.items() for column, kind in columns.items())
