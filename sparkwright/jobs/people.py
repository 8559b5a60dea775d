"""Runnable jobs over the person collection: lookups, array filters, group
statistics and changes.

Document fields compare exactly (case-sensitive, no trimming).  Changes write
the changed collection to a new folder below the work root and return the
statistics the caller asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import documents as docs
from sparkwright.operators.keys import global_position
from sparkwright.session import apply_session_defaults, fresh_dir, read_table, source_tag
from sparkwright.sources.generate import generate_people as _generate

PEOPLE_COLUMNS = ["pid", "firstName", "MI", "lastName", "state", "age", "birth", "weight", "height", "salary",
                  "numChildren", "children"]
# The state list of the regional report, kept as given (it holds MS but neither MO nor WI).
MIDWEST = ["ND", "SD", "NE", "KS", "MN", "IA", "MS", "IL", "IN", "MI", "OH"]
HIGH_SALARY = 82000
LOOKUP_PIDS = [0, 1999, 1000000123]
CHILD_PATTERN = "Hugo A"

_STATS = {"avg": "avgSalary", "min": "minSalary", "max": "maxSalary", "count": "numInGroup"}


def _people(spark: SparkSession, root: str) -> DataFrame:
    apply_session_defaults(spark)
    return read_table(spark, root, "people")


def people_with_seven_children(spark: SparkSession, root: str) -> DataFrame:
    """People whose numChildren field is 7, whatever their list holds."""
    return _people(spark, root).filter(F.col("numChildren") == 7)


def children_of_seven(spark: SparkSession, root: str) -> DataFrame:
    """pid, state and children names of people with seven children listed."""
    p = _people(spark, root)
    return p.filter((F.col("numChildren") == 7) & (F.size("children") == 7)).select(
        "pid", "state", docs.normalize_array_items("children", "name").alias("children"))


def ca_six_children(spark: SparkSession, root: str) -> DataFrame:
    """People in CA with six children, all fields."""
    return _people(spark, root).filter((F.col("state") == "CA") & (F.col("numChildren") == 6))


def ca_six_or_seven_children(spark: SparkSession, root: str) -> DataFrame:
    """People in CA with six or seven children and a list of six or seven items."""
    p = _people(spark, root)
    return p.filter((F.col("state") == "CA") & F.col("numChildren").isin(6, 7)
                    & F.coalesce(F.size("children").isin(6, 7), F.lit(False))).select(
        "pid", "numChildren", "children")


def children_name_match(spark: SparkSession, root: str) -> DataFrame:
    """People with any child item matching CHILD_PATTERN, with the whole list."""
    p = _people(spark, root)
    return p.filter(F.coalesce(F.exists("children", lambda x: x.rlike(CHILD_PATTERN)), F.lit(False))).select(
        "pid", "children")


def count_by_children(spark: SparkSession, root: str) -> DataFrame:
    """Head count per numChildren value."""
    return _people(spark, root).groupBy("numChildren").agg(F.count(F.lit(1)).alias("numInGroup"))


def salary_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean salary and head count per state."""
    return docs.group_stats(_people(spark, root), "state", "salary", ("avg", "count"), names=_STATS)


def salary_in_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean salary and head count of WI: one row, or none."""
    return docs.group_stats(_people(spark, root), "state", "salary", ("avg", "count"),
                            where=F.col("state") == "WI", names=_STATS)


def midwest_salary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, least and greatest salary and head count per listed state."""
    return docs.group_stats(_people(spark, root), "state", "salary", ("avg", "min", "max", "count"),
                            where=F.col("state").isin(MIDWEST), names=_STATS)


def high_salary_states(spark: SparkSession, root: str) -> DataFrame:
    """States whose mean salary is at least HIGH_SALARY."""
    return docs.group_stats(_people(spark, root), "state", "salary", ("avg", "count"),
                            min_avg=HIGH_SALARY, names=_STATS)


def midwest_high_salary_states(spark: SparkSession, root: str) -> DataFrame:
    """Listed states whose mean salary is at least HIGH_SALARY, with full statistics."""
    return docs.group_stats(_people(spark, root), "state", "salary", ("avg", "min", "max", "count"),
                            where=F.col("state").isin(MIDWEST), min_avg=HIGH_SALARY, names=_STATS)


def find_person_by_pid(spark: SparkSession, root: str) -> DataFrame:
    """Name, state and salary of each looked-up pid that exists."""
    return _people(spark, root).filter(F.col("pid").isin(LOOKUP_PIDS)).select(
        "pid", "firstName", "lastName", "state", "salary")


def people_by_salary(spark: SparkSession, root: str) -> DataFrame:
    """Every person in salary order (missing first, ties by pid) with a position."""
    p = _people(spark, root).select("pid", "salary")
    return global_position(p, [F.col("salary").asc_nulls_first(), F.col("pid").asc()], "position")


def generate_people(spark: SparkSession, root: str) -> DataFrame:
    """A seeded synthetic collection as large as the stored one."""
    n = _people(spark, root).count()
    return _generate(spark, n, seed=3)


def _state_stats(df: DataFrame, phase: str) -> DataFrame:
    return docs.group_stats(df, "state", "salary", ("avg", "count"), where=F.col("state").isin("WI", "CO"),
                            names=_STATS).select(F.lit(phase).alias("phase"), "state", "avgSalary", "numInGroup")


def _move_state(spark: SparkSession, root: str, first_only: bool) -> DataFrame:
    people = _people(spark, root)
    cond = F.col("state") == "WI"
    change = (docs.update_one(people, cond, {"state": F.lit("CO")}, "pid") if first_only
              else docs.update_many(people, cond, {"state": F.lit("CO")}))
    changed = docs.write_collection(change.collection, fresh_dir(spark, "people-changed", source_tag(root)),
                                    change.counts)
    return _state_stats(people, "before").unionByName(_state_stats(changed, "after"))


def update_first_person_state(spark: SparkSession, root: str) -> DataFrame:
    """Move the first person in WI to CO; state statistics before and after."""
    return _move_state(spark, root, first_only=True)


def update_all_people_state(spark: SparkSession, root: str) -> DataFrame:
    """Move everyone in WI to CO; state statistics before and after."""
    return _move_state(spark, root, first_only=False)


def delete_people_in_state(spark: SparkSession, root: str) -> DataFrame:
    """Delete everyone in SD; the remaining collection, as written."""
    remaining, deleted = docs.delete_many(_people(spark, root), F.col("state") == "SD")
    return docs.write_collection(remaining, fresh_dir(spark, "people-deleted", source_tag(root)),
                                 docs.deleted_count(deleted))


# ---------------------------------------------------------------- SQL statements of the same results

_ALL = ", ".join(PEOPLE_COLUMNS)
PEOPLE_WITH_SEVEN_CHILDREN_SQL = f"SELECT {_ALL} FROM people WHERE numChildren = 7"
CA_SIX_CHILDREN_SQL = f"SELECT {_ALL} FROM people WHERE state = 'CA' AND numChildren = 6"
CA_SIX_OR_SEVEN_CHILDREN_SQL = """
SELECT pid, numChildren, children FROM people
WHERE state = 'CA' AND numChildren IN (6, 7) AND len(children) IN (6, 7)"""
CHILDREN_NAME_MATCH_SQL = """
SELECT pid, children FROM people WHERE len(list_filter(children, lambda x: regexp_matches(x, 'Hugo A'))) > 0"""
CHILDREN_OF_SEVEN_SQL = """
SELECT pid, state, list_transform(children, lambda x: CASE
    WHEN json_valid(x) AND json_type(x) = 'OBJECT' AND json_type(x, '$.name') = 'VARCHAR'
    THEN json_extract_string(x, '$.name') ELSE x END) AS children
FROM people WHERE numChildren = 7 AND len(children) = 7"""
COUNT_BY_CHILDREN_SQL = "SELECT numChildren, count(*) AS numInGroup FROM people GROUP BY 1"
SALARY_BY_STATE_SQL = "SELECT state, avg(salary) AS avgSalary, count(*) AS numInGroup FROM people GROUP BY 1"
SALARY_IN_STATE_SQL = ("SELECT state, avg(salary) AS avgSalary, count(*) AS numInGroup FROM people "
                       "WHERE state = 'WI' GROUP BY 1")
_MIDWEST_SQL = ", ".join(f"'{s}'" for s in MIDWEST)
MIDWEST_SALARY_STATS_SQL = f"""
SELECT state, avg(salary) AS avgSalary, min(salary) AS minSalary, max(salary) AS maxSalary, count(*) AS numInGroup
FROM people WHERE state IN ({_MIDWEST_SQL}) GROUP BY 1"""
HIGH_SALARY_STATES_SQL = """
SELECT state, avg(salary) AS avgSalary, count(*) AS numInGroup FROM people GROUP BY 1 HAVING avg(salary) >= 82000"""
MIDWEST_HIGH_SALARY_STATES_SQL = MIDWEST_SALARY_STATS_SQL + " HAVING avg(salary) >= 82000"
FIND_PERSON_BY_PID_SQL = """
SELECT pid, firstName, lastName, state, salary FROM people WHERE pid IN (0, 1999, 1000000123)"""
PEOPLE_BY_SALARY_SQL = """
SELECT pid, salary, row_number() OVER (ORDER BY salary ASC NULLS FIRST, pid ASC) AS position FROM people"""
_STATE_STATS_SQL = """
WITH after AS (SELECT pid, CASE WHEN {cond} THEN 'CO' ELSE state END AS state, salary FROM people)
SELECT 'before' AS phase, state, avg(salary) AS avgSalary, count(*) AS numInGroup FROM people
WHERE state IN ('WI', 'CO') GROUP BY state
UNION ALL
SELECT 'after', state, avg(salary), count(*) FROM after WHERE state IN ('WI', 'CO') GROUP BY state"""
UPDATE_FIRST_PERSON_STATE_SQL = _STATE_STATS_SQL.format(
    cond="pid = (SELECT min(pid) FROM people WHERE state = 'WI')")
UPDATE_ALL_PEOPLE_STATE_SQL = _STATE_STATS_SQL.format(cond="state = 'WI'")
DELETE_PEOPLE_IN_STATE_SQL = f"SELECT {_ALL} FROM people WHERE state IS DISTINCT FROM 'SD'"
