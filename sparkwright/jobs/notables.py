"""Runnable jobs over a collection of JSON documents whose fields vary.

The documents are landed as (doc_id, body) rows.  ``parse_notables`` reads
them into one table holding the union of their fields; the finds, updates and
deletes below work on that table, compare fields exactly (case-sensitive, no
trimming; an absent field never matches) and write any changed collection to
a new folder below the work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import documents as docs
from sparkwright.session import apply_session_defaults, fresh_dir, read_table, source_tag

FIELDS = {"name": "string", "birth": "string", "death": "string", "gender": "string", "knownFor": "array<string>",
          "notes": "string"}
TWIN_NAME = "Hugo Novak"
FOUND_NAMES = ["Hugo Novak", "Ines Szabo"]
RENAME_PATTERN, NEW_NAME = "Novak", "Admiral Novak"
DELETE_PATTERN = "S"
BIRTH_AFTER = "1900"
BIRTH_EXACT = "1949"


def parse_notables(spark: SparkSession, root: str) -> DataFrame:
    """One row per document with a column per field found in any body."""
    apply_session_defaults(spark)
    return docs.parse_documents(read_table(spark, root, "notables"), "body", ("doc_id",), FIELDS)


def notable_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many documents hold each top-level field with each JSON type."""
    apply_session_defaults(spark)
    return docs.field_profile(read_table(spark, root, "notables"), "body")


def _save(spark: SparkSession, root: str, df: DataFrame, what: str, counts: DataFrame) -> DataFrame:
    return docs.write_collection(df, fresh_dir(spark, f"notables-{what}", source_tag(root)), counts)


def delete_first_notable_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Delete only the first document named TWIN_NAME; returns the deleted one."""
    parsed = parse_notables(spark, root)
    remaining, deleted = docs.delete_one(parsed, F.col("name") == TWIN_NAME, "doc_id")
    _save(spark, root, remaining, "delete-first", docs.deleted_count(deleted))
    return deleted.select("doc_id", "name")


def delete_notables_matching(spark: SparkSession, root: str) -> DataFrame:
    """Delete every document whose name matches DELETE_PATTERN; returns them."""
    parsed = parse_notables(spark, root)
    remaining, deleted = docs.delete_many(parsed, F.col("name").rlike(DELETE_PATTERN))
    _save(spark, root, remaining, "delete-matching", docs.deleted_count(deleted))
    return deleted.select("doc_id", "name")


def delete_notables_born_after(spark: SparkSession, root: str) -> DataFrame:
    """Delete documents whose birth text sorts after BIRTH_AFTER (text order)."""
    parsed = parse_notables(spark, root)
    remaining, deleted = docs.delete_many(parsed, F.col("birth") > F.lit(BIRTH_AFTER))
    _save(spark, root, remaining, "delete-born-after", docs.deleted_count(deleted))
    return deleted.select("doc_id", "birth")


def rename_first_notable(spark: SparkSession, root: str) -> DataFrame:
    """Rename the first document whose name matches RENAME_PATTERN; report it."""
    parsed = parse_notables(spark, root)
    cond = F.col("name").rlike(RENAME_PATTERN)
    first = parsed.filter(F.coalesce(cond, F.lit(False))).agg(F.min("doc_id").alias("doc_id"))
    change = docs.update_one(parsed, cond, {"name": F.lit(NEW_NAME)}, "doc_id")
    changed = _save(spark, root, change.collection, "rename-first", change.counts)
    before = parsed.join(F.broadcast(first), "doc_id", "left_semi").select("doc_id", F.col("name").alias("name_before"))
    after = changed.join(F.broadcast(first), "doc_id", "left_semi").select("doc_id", F.col("name").alias("name_after"))
    return before.join(after, "doc_id").select(
        "doc_id", "name_before", "name_after",
        (~F.col("name_before").eqNullSafe(F.lit(NEW_NAME))).alias("modified"))


def update_notables_gender(spark: SparkSession, root: str) -> DataFrame:
    """Set gender 'female' where it is 'f'; one row of matched and modified counts."""
    parsed = parse_notables(spark, root)
    change = docs.update_many(parsed, F.col("gender") == "f", {"gender": F.lit("female")})
    _save(spark, root, change.collection, "update-gender", change.counts)
    return change.counts.select(F.col("matched").cast("bigint"), F.col("modified").cast("bigint"))


def find_notables_by_names(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose name is one of FOUND_NAMES, twins included."""
    parsed = parse_notables(spark, root)
    return parsed.filter((F.col("name") == FOUND_NAMES[0]) | (F.col("name") == FOUND_NAMES[1]))


def first_notable_with_birth(spark: SparkSession, root: str) -> DataFrame:
    """Name and birth of the first document born BIRTH_EXACT, or nothing."""
    parsed = parse_notables(spark, root)
    _rest, first = docs.delete_one(parsed, F.col("birth") == BIRTH_EXACT, "doc_id")
    return first.select("doc_id", "name", "birth")


def edit_notables(spark: SparkSession, root: str) -> DataFrame:
    """Insert all people as new documents, then delete and update, each change seeing the ones before.

    People come in pid order with ids above the greatest existing one.  Then
    the first document named TWIN_NAME and all that match DELETE_PATTERN go,
    the first that matches RENAME_PATTERN gets NEW_NAME, and gender 'f' becomes
    'female'.  Returns the collection as written to its new folder; the counts
    of each change (step, inserted, deleted, matched, modified) lie beside it.
    """
    notables = parse_notables(spark, root).select("doc_id", *FIELDS, F.lit(None).cast("string").alias("state"))
    people = read_table(spark, root, "people").select(
        "pid", F.concat("firstName", F.lit(" "), "lastName").alias("name"), F.col("birth").cast("string").alias("birth"),
        "state")
    grown = docs.write_collection(docs.insert_documents(notables, people, "doc_id", ["pid", "name", "birth", "state"]),
                                  fresh_dir(spark, "notables-inserted", source_tag(root)))
    rest, first_twin = docs.delete_one(grown, F.col("name") == TWIN_NAME, "doc_id")
    rest, matching = docs.delete_many(rest, F.col("name").contains(DELETE_PATTERN))
    renamed = docs.update_one(rest, F.col("name").contains(RENAME_PATTERN), {"name": F.lit(NEW_NAME)}, "doc_id")
    regendered = docs.update_many(renamed.collection, F.col("gender") == "f", {"gender": F.lit("female")})
    steps = [people.agg(F.count(F.lit(1)).alias("inserted")), docs.deleted_count(first_twin), docs.deleted_count(matching),
             renamed.counts, regendered.counts]
    counts = steps[0].withColumn("step", F.lit(1))
    for number, step in enumerate(steps[1:], 2):
        counts = counts.unionByName(step.withColumn("step", F.lit(number)), allowMissingColumns=True)
    return _save(spark, root, regendered.collection, "edited", counts)


# ---------------------------------------------------------------- SQL statements of the same results

_PARSED = """
WITH p AS (
  SELECT doc_id,
    json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.birth') AS birth,
    json_extract_string(body, '$.death') AS death, json_extract_string(body, '$.gender') AS gender,
    CAST(json_extract(body, '$.knownFor') AS VARCHAR[]) AS knownFor,
    json_extract_string(body, '$.notes') AS notes
  FROM notables)
"""
PARSE_NOTABLES_SQL = _PARSED + "SELECT * FROM p"
FIND_NOTABLES_BY_NAMES_SQL = _PARSED + "SELECT * FROM p WHERE name = 'Hugo Novak' OR name = 'Ines Szabo'"
DELETE_FIRST_NOTABLE_SQL = _PARSED + """
SELECT doc_id, name FROM p WHERE doc_id = (SELECT min(doc_id) FROM p WHERE name = 'Hugo Novak')"""
DELETE_NOTABLES_MATCHING_SQL = _PARSED + "SELECT doc_id, name FROM p WHERE regexp_matches(name, 'S')"
DELETE_NOTABLES_BORN_AFTER_SQL = _PARSED + "SELECT doc_id, birth FROM p WHERE birth > '1900'"
FIRST_NOTABLE_WITH_BIRTH_SQL = _PARSED + """
SELECT doc_id, name, birth FROM p WHERE doc_id = (SELECT min(doc_id) FROM p WHERE birth = '1949')"""
RENAME_FIRST_NOTABLE_SQL = _PARSED + """
SELECT doc_id, name AS name_before, 'Admiral Novak' AS name_after, name <> 'Admiral Novak' AS modified
FROM p WHERE doc_id = (SELECT min(doc_id) FROM p WHERE regexp_matches(name, 'Novak'))"""
UPDATE_NOTABLES_GENDER_SQL = _PARSED + """
SELECT CAST(count(*) FILTER (WHERE gender = 'f') AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE gender = 'f') AS BIGINT) AS modified FROM p"""
NOTABLE_FIELD_PROFILE_SQL = """
WITH k AS (SELECT doc_id, body, unnest(json_keys(body)) AS field FROM notables),
t AS (SELECT field, json_type(body, '$."' || replace(field, '"', '\\"') || '"') AS t FROM k)
SELECT field, CASE t WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
  CAST(count(*) AS BIGINT) AS documents
FROM t GROUP BY 1, 2
UNION ALL SELECT '*', 'object', CAST(count(*) AS BIGINT) FROM notables"""
EDIT_NOTABLES_SQL = _PARSED + """,
grown AS (
  SELECT *, CAST(NULL AS VARCHAR) AS state FROM p
  UNION ALL BY NAME
  SELECT (SELECT coalesce(max(doc_id), 0) FROM p) + row_number() OVER (
      ORDER BY pid NULLS FIRST, firstName || ' ' || lastName NULLS FIRST, CAST(birth AS VARCHAR) NULLS FIRST,
        state NULLS FIRST) AS doc_id,
    firstName || ' ' || lastName AS name, CAST(birth AS VARCHAR) AS birth, state
  FROM people),
rest AS (
  SELECT * FROM grown
  WHERE doc_id IS DISTINCT FROM (SELECT min(doc_id) FROM grown WHERE name = 'Hugo Novak')
    AND NOT coalesce(contains(name, 'S'), false))
SELECT doc_id,
  CASE WHEN doc_id = (SELECT min(doc_id) FROM rest WHERE contains(name, 'Novak')) THEN 'Admiral Novak' ELSE name END AS name,
  birth, death, CASE WHEN gender = 'f' THEN 'female' ELSE gender END AS gender, knownFor, notes, state
FROM rest"""
