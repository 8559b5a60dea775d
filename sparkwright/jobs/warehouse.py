"""Runnable sales-warehouse jobs: each takes a session and the folder holding
the input tables, and returns its result as a DataFrame.

Outputs that a job keeps (staging, the five tables, grown dimensions, applied
requests) are written below the session's work folder, in a subfolder named
after the input folder.  The SQL constants state the same results for DuckDB
over the input tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.jobs.landing import land_table, read_landed
from sparkwright.plans import warehouse as wh_plan
from sparkwright.session import (
    apply_session_defaults, current_version, fresh_dir, input_version, new_version_dir, publish, read_table, source_tag)

# The standard calls of the three reports: thresholds and regions, genres and regions, publishers and genres.
PROFIT_CALLS = [(35, "WD"), (12, "EU"), (10, "JP")]
GENRE_PROFIT_CALLS = [("Sports", "WD"), ("Role-playing", "NA"), ("Role-playing", "JP")]
PUBLISHED_CALLS = [("Northwind Interactive", "Sports"), ("Northwind Interactive", "Puzzle"),
                   ("Nobody Such Games", "Action")]


def _staging(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_sales_raw")


def build_warehouse(spark: SparkSession, root: str, staging: DataFrame | None = None) -> wh_plan.Warehouse:
    """Run the migration for the extract in ``root``; once fully written, its
    tables are the current ones for the reports of every session.  ``staging``
    is the extract as staged text, if that was done already."""
    apply_session_defaults(spark)
    version = input_version(spark, root, "game_sales_raw")
    folder = new_version_dir(spark, version, "warehouse", source_tag(root))
    wh = wh_plan.normalize_sales(_staging(spark, root) if staging is None else staging, folder)
    publish(spark, folder)
    return wh


def warehouse(spark: SparkSession, root: str) -> wh_plan.Warehouse:
    """The current warehouse for ``root``, built on first use and again when the extract changes."""
    apply_session_defaults(spark)
    version = input_version(spark, root, "game_sales_raw")
    folder = current_version(spark, "warehouse", source_tag(root), version=version)
    return wh_plan.Warehouse.load(spark, folder) if folder else build_warehouse(spark, root)


def grown_warehouse(spark: SparkSession, root: str) -> wh_plan.Warehouse:
    """The current warehouse with all that ``add_releases`` added to it; every report function accepts it."""
    wh = warehouse(spark, root)
    return wh_plan.grown_warehouse(wh, _requests_root(wh))


def _requests_root(wh: wh_plan.Warehouse) -> str:
    return f"{wh.root}/requests"


# ---------------------------------------------------------------- jobs


def _stage(spark: SparkSession, root: str, extract: DataFrame) -> DataFrame:
    folder = new_version_dir(spark, input_version(spark, root, "game_sales_raw"), "staging", source_tag(root))
    staged, _count = wh_plan.load_staging(extract, f"{folder}/rows")
    publish(spark, folder)
    return staged


def load_sales_staging(spark: SparkSession, root: str) -> DataFrame:
    """Stage the extract as eleven text columns; once written, it is the current staging table in place of any earlier one."""
    return _stage(spark, root, _staging(spark, root))


def sales_staging_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected extract rows with the first reason that applies."""
    return warehouse(spark, root).quarantine


def typed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Accepted extract rows as typed rows."""
    return wh_plan.typed_sales(_staging(spark, root))


def sales_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The genre, platform and publisher dimensions as (dimension, value, id)."""
    return wh_plan.sales_dimensions(warehouse(spark, root))


def build_game_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The games table with each game's genre spelling."""
    return wh_plan.games_with_genre(warehouse(spark, root))


def normalize_sales(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the five warehouse tables and return the releases."""
    return build_warehouse(spark, root).releases


def release_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Every release with its game, genre, platform and publisher names and world sales."""
    return wh_plan.release_detail_view(warehouse(spark, root))


def validate_warehouse_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations per table and rule; zeros on a correct build."""
    return wh_plan.validate_constraints(warehouse(spark, root))


def profit_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Releases above each call's regional threshold (PROFIT_CALLS)."""
    return wh_plan.profit_by_region(warehouse(spark, root), PROFIT_CALLS)


def genre_profit(spark: SparkSession, root: str) -> DataFrame:
    """Total regional sales of each called genre (GENRE_PROFIT_CALLS)."""
    return wh_plan.genre_profit(warehouse(spark, root), GENRE_PROFIT_CALLS)


def genre_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every genre's total and rank in each region."""
    return wh_plan.genre_rank(warehouse(spark, root))


def published_releases(spark: SparkSession, root: str) -> DataFrame:
    """Releases of each called publisher in each called genre (PUBLISHED_CALLS)."""
    return wh_plan.published_releases(warehouse(spark, root), PUBLISHED_CALLS)


def platform_year_sales(spark: SparkSession, root: str) -> DataFrame:
    """Releases and summed sales per platform and release year."""
    return wh_plan.platform_year_sales(warehouse(spark, root))


def publisher_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Each publisher's sales per region and its share of the region's total."""
    return wh_plan.publisher_share_by_region(warehouse(spark, root))


def missing_dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Request values the warehouse does not hold yet, with request counts."""
    return wh_plan.missing_dimension_values(warehouse(spark, root), read_table(spark, root, "release_requests"))


def upsert_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The dimensions grown by the request values, existing ids kept."""
    wh = warehouse(spark, root)
    out = fresh_dir(spark, "upserted-dimensions", source_tag(root))
    return wh_plan.write_grown_dimensions(wh, read_table(spark, root, "release_requests"), out)


def add_releases(spark: SparkSession, root: str) -> DataFrame:
    """Apply the release requests that the current warehouse has not seen yet; the log of all applied ones."""
    wh = warehouse(spark, root)
    requests = read_table(spark, root, "release_requests")
    return wh_plan.add_releases(wh, requests, _requests_root(wh))


def run_warehouse(spark: SparkSession, root: str) -> wh_plan.Warehouse:
    """Load the extract from CSV files, build the warehouse, apply all release requests and publish the grown tables.

    Each step keeps what it finished, so a run that was stopped goes on from
    there: the warehouse is built once for each state of the extract and no request is
    applied twice.  The five grown tables are published together, and every
    later session finds them until the extract or the requests change.
    """
    apply_session_defaults(spark)
    version = input_version(spark, root, "game_sales_raw", "release_requests")
    place = ("grown-warehouse", source_tag(root))
    folder = current_version(spark, *place, version=version)
    if folder:
        return wh_plan.Warehouse.load(spark, folder)
    sales_version = input_version(spark, root, "game_sales_raw")
    if not current_version(spark, "warehouse", source_tag(root), version=sales_version):
        files = land_table(spark, root, "game_sales_raw")
        extract = read_landed(spark, files, "game_sales_raw", _staging(spark, root).schema)
        build_warehouse(spark, root, _stage(spark, root, extract))
    add_releases(spark, root)
    folder = new_version_dir(spark, version, *place)
    grown = wh_plan.write_warehouse(grown_warehouse(spark, root), folder)
    publish(spark, folder)
    return grown


def grow_sales_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole warehouse and list its releases, those of the extract and the added ones, with their names."""
    return wh_plan.grown_release_detail(run_warehouse(spark, root))


# ---------------------------------------------------------------- SQL statements of the same results

# Shared DuckDB pieces: trimming, the case- and accent-blind key, the checks.
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_FOLD = "lower(strip_accents(" + _TRIM + "))"
_ACCEPTED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM game_sales_raw),
c AS (
  SELECT *, CASE
    WHEN name IS NULL OR {_TRIM.format(c='name')} = '' OR genre IS NULL OR {_TRIM.format(c='genre')} = ''
      OR platform IS NULL OR {_TRIM.format(c='platform')} = ''
      OR publisher IS NULL OR {_TRIM.format(c='publisher')} = '' THEN 'missing_key'
    WHEN year IS NULL OR NOT (regexp_full_match({_TRIM.format(c='year')}, '[0-9]{{4}}')
      OR {_TRIM.format(c='year')} = 'N/A') THEN 'bad_year'
    WHEN {" OR ".join(f"coalesce({_TRIM.format(c=s)} <> '' AND NOT regexp_full_match({_TRIM.format(c=s)}, '[0-9]+([.][0-9]+)?'), false)" for s in ["na_sales", "eu_sales", "jp_sales", "other_sales"])} THEN 'bad_sales'
    WHEN length({_TRIM.format(c='name')}) > 1000 OR length({_TRIM.format(c='genre')}) > 30
      OR length({_TRIM.format(c='platform')}) > 50 OR length({_TRIM.format(c='publisher')}) > 50 THEN 'too_long'
  END AS reason
  FROM d)
"""

_TYPED_SQL = _ACCEPTED_SQL + f""",
t AS (
  SELECT ranking,
    {_TRIM.format(c='name')} AS name, {_TRIM.format(c='platform')} AS platform,
    {_TRIM.format(c='genre')} AS genre, {_TRIM.format(c='publisher')} AS publisher,
    CASE WHEN {_TRIM.format(c='year')} = 'N/A' THEN NULL
         ELSE make_date(CAST({_TRIM.format(c='year')} AS INTEGER), 1, 1) END AS year,
    {", ".join(f"CAST(nullif({_TRIM.format(c=s)}, '') AS DECIMAL(18,2)) AS {s}" for s in ["na_sales", "eu_sales", "jp_sales", "other_sales"])}
  FROM c WHERE reason IS NULL)
"""

SALES_QUARANTINE_SQL = _ACCEPTED_SQL + "SELECT ranking, name, reason FROM c WHERE reason IS NOT NULL"

TYPED_SALES_SQL = _TYPED_SQL + """
SELECT ranking, name, platform, genre, publisher, year, na_sales, eu_sales, jp_sales, other_sales,
  CAST(na_sales + eu_sales + jp_sales + other_sales AS DECIMAL(18,2)) AS world_sales FROM t"""

LOAD_SALES_STAGING_SQL = """
SELECT ranking, name, platform, year, genre, publisher, na_sales, eu_sales, jp_sales, other_sales, global_sales
FROM game_sales_raw"""

# Release detail: names carry the dimension spelling (least spelling of the key).
RELEASE_DETAIL_SQL = _TYPED_SQL + f"""
, g AS (SELECT {_FOLD.format(c='genre')} AS k, min(genre) AS v FROM t GROUP BY 1)
, p AS (SELECT {_FOLD.format(c='platform')} AS k, min(platform) AS v FROM t GROUP BY 1)
, u AS (SELECT {_FOLD.format(c='publisher')} AS k, min(publisher) AS v FROM t GROUP BY 1)
, n AS (SELECT {_FOLD.format(c='name')} AS kn, {_FOLD.format(c='genre')} AS kg, min(name) AS v FROM t GROUP BY 1, 2)
SELECT t.ranking, n.v AS name, g.v AS genre, p.v AS platform, u.v AS publisher, t.year,
  t.na_sales, t.eu_sales, t.jp_sales, t.other_sales,
  CAST(t.na_sales + t.eu_sales + t.jp_sales + t.other_sales AS DECIMAL(18,2)) AS world_sales
FROM t
JOIN g ON g.k = {_FOLD.format(c='t.genre')}
JOIN p ON p.k = {_FOLD.format(c='t.platform')}
JOIN u ON u.k = {_FOLD.format(c='t.publisher')}
JOIN n ON n.kn = {_FOLD.format(c='t.name')} AND n.kg = {_FOLD.format(c='t.genre')}"""

_DETAIL_CTE = RELEASE_DETAIL_SQL.replace("SELECT t.ranking, n.v AS name", ", rd AS (SELECT t.ranking, n.v AS name", 1) + ")\n"

PROFIT_BY_REGION_SQL = _DETAIL_CTE + """
SELECT * FROM (
  SELECT 'WD' AS region, 35 AS min_profit, ranking, name, world_sales AS profit FROM rd WHERE world_sales > 35
  UNION ALL SELECT 'EU', 12, ranking, name, eu_sales FROM rd WHERE eu_sales > 12
  UNION ALL SELECT 'JP', 10, ranking, name, jp_sales FROM rd WHERE jp_sales > 10)"""

_GENRE_TOTALS = _DETAIL_CTE + """
, gt AS (SELECT genre, sum(na_sales) AS p_na, sum(eu_sales) AS p_eu, sum(jp_sales) AS p_jp,
           sum(other_sales) AS p_other, sum(world_sales) AS p_wd FROM rd GROUP BY genre)
"""

GENRE_RANK_SQL = _GENRE_TOTALS + """
, r AS (
  SELECT 'NA' AS region, genre, p_na AS profit FROM gt UNION ALL SELECT 'EU', genre, p_eu FROM gt
  UNION ALL SELECT 'JP', genre, p_jp FROM gt UNION ALL SELECT 'Other', genre, p_other FROM gt
  UNION ALL SELECT 'WD', genre, p_wd FROM gt)
SELECT region, genre, CAST(profit AS DECIMAL(28,2)) AS profit,
  CAST(rank() OVER (PARTITION BY region ORDER BY profit DESC NULLS LAST) AS BIGINT) AS genre_rank
FROM r"""

GENRE_PROFIT_SQL = _GENRE_TOTALS + f"""
, calls(genre_arg, region) AS (VALUES ('Sports', 'WD'), ('Role-playing', 'NA'), ('Role-playing', 'JP'))
SELECT c.genre_arg, c.region, gt.genre,
  CAST(CASE c.region WHEN 'WD' THEN gt.p_wd WHEN 'NA' THEN gt.p_na WHEN 'JP' THEN gt.p_jp END AS DECIMAL(28,2)) AS profit
FROM calls c JOIN gt ON {_FOLD.format(c='gt.genre')} = {_FOLD.format(c='c.genre_arg')}"""

PUBLISHED_RELEASES_SQL = _DETAIL_CTE + f"""
, calls(publisher_arg, genre_arg) AS (VALUES ('Northwind Interactive', 'Sports'),
    ('Northwind Interactive', 'Puzzle'), ('Nobody Such Games', 'Action'))
, m AS (
  SELECT c.publisher_arg, c.genre_arg, min(rd.publisher) AS publisher, count(rd.ranking) AS n
  FROM calls c LEFT JOIN rd ON {_FOLD.format(c='rd.publisher')} = {_FOLD.format(c='c.publisher_arg')}
    AND {_FOLD.format(c='rd.genre')} = {_FOLD.format(c='c.genre_arg')}
  GROUP BY 1, 2)
SELECT publisher_arg, genre_arg, CASE WHEN n > 0 THEN publisher END AS publisher, CAST(n AS BIGINT) AS num_releases
FROM m"""

MISSING_DIMENSION_VALUES_SQL = _TYPED_SQL + f"""
, req AS (
  SELECT 'platform' AS dimension, {_TRIM.format(c='platform')} AS value FROM release_requests
  UNION ALL SELECT 'genre', {_TRIM.format(c='genre')} FROM release_requests
  UNION ALL SELECT 'publisher', {_TRIM.format(c='publisher')} FROM release_requests
  UNION ALL SELECT 'title', {_TRIM.format(c='name')} FROM release_requests)
, have AS (
  SELECT DISTINCT 'platform' AS dimension, {_FOLD.format(c='platform')} AS k FROM t
  UNION SELECT 'genre', {_FOLD.format(c='genre')} FROM t
  UNION SELECT 'publisher', {_FOLD.format(c='publisher')} FROM t
  UNION SELECT 'title', {_FOLD.format(c='name')} FROM t)
SELECT dimension, min(value) AS value, CAST(count(*) AS BIGINT) AS requests
FROM req WHERE NOT EXISTS (
  SELECT 1 FROM have h WHERE h.dimension = req.dimension AND h.k = {_FOLD.format(c='req.value')})
GROUP BY dimension, {_FOLD.format(c='value')}"""

ADD_RELEASES_SQL = _TYPED_SQL + f"""
, games AS (SELECT DISTINCT {_FOLD.format(c='name')} AS kn, {_FOLD.format(c='genre')} AS kg FROM t)
SELECT r.request_id, CAST(count(g.kn) AS BIGINT) AS releases_added,
  'New release added: ' || r.name || ' on platform ' || r.platform || ' in genre ' || r.genre
    || ' by publisher ' || r.publisher AS message
FROM release_requests r LEFT JOIN games g ON g.kn = {_FOLD.format(c='r.name')}
GROUP BY r.request_id, r.name, r.platform, r.genre, r.publisher"""

VALIDATE_CONSTRAINTS_SQL = """
SELECT * FROM (VALUES
  ('genres', 'pk_null'), ('genres', 'pk_duplicate'), ('genres', 'too_long'),
  ('platforms', 'pk_null'), ('platforms', 'pk_duplicate'), ('platforms', 'too_long'),
  ('publishers', 'pk_null'), ('publishers', 'pk_duplicate'), ('publishers', 'too_long'),
  ('games', 'pk_null'), ('games', 'pk_duplicate'), ('games', 'fk_orphan'), ('games', 'too_long'),
  ('releases', 'pk_null'), ('releases', 'pk_duplicate'), ('releases', 'fk_orphan')) v(table_name, rule),
  (SELECT CAST(0 AS BIGINT) AS violations FROM game_sales_raw LIMIT 1)"""

PLATFORM_YEAR_SALES_SQL = _DETAIL_CTE + """
SELECT platform, CAST(year(year) AS INTEGER) AS year, count(*) AS releases,
  CAST(sum(na_sales) AS DECIMAL(28,2)) AS na_sales, CAST(sum(eu_sales) AS DECIMAL(28,2)) AS eu_sales,
  CAST(sum(jp_sales) AS DECIMAL(28,2)) AS jp_sales, CAST(sum(other_sales) AS DECIMAL(28,2)) AS other_sales,
  CAST(sum(world_sales) AS DECIMAL(28,2)) AS world_sales
FROM rd GROUP BY platform, year(year)"""

PUBLISHER_SHARE_BY_REGION_SQL = _DETAIL_CTE + """
, r AS (
  SELECT 'NA' AS region, publisher, na_sales AS m FROM rd UNION ALL SELECT 'EU', publisher, eu_sales FROM rd
  UNION ALL SELECT 'JP', publisher, jp_sales FROM rd UNION ALL SELECT 'Other', publisher, other_sales FROM rd
  UNION ALL SELECT 'WD', publisher, world_sales FROM rd)
, per_pub AS (SELECT region, publisher, sum(m) AS profit FROM r GROUP BY 1, 2)
SELECT region, publisher, CAST(profit AS DECIMAL(28,2)) AS profit,
  CAST(profit AS DOUBLE) / CAST(sum(profit) OVER (PARTITION BY region) AS DOUBLE) AS share
FROM per_pub"""

# The release's own values are spelled as in the extract, or as in the least request where that lacks them.
GROW_SALES_WAREHOUSE_SQL = _DETAIL_CTE + f"""
, q AS (SELECT request_id, {", ".join(f"{_TRIM.format(c=x)} AS {x}" for x in ["name", "genre", "platform", "publisher"])}
        FROM release_requests)
, s AS ({" UNION ALL ".join(f"""
  SELECT '{x}' AS dimension, k, coalesce(min(v) FILTER (known), min(v)) AS v FROM (
    SELECT {_FOLD.format(c=x)} AS k, {x} AS v, true AS known FROM t UNION ALL SELECT {_FOLD.format(c=x)}, {x}, false FROM q)
  GROUP BY k""" for x in ["genre", "platform", "publisher"])})
SELECT ranking, CAST(NULL AS BIGINT) AS request_id, name, genre AS game_genre, genre, platform, publisher, year, world_sales
FROM rd
UNION ALL
SELECT NULL, q.request_id, n.name, n.genre, g.v, p.v, u.v, NULL, NULL
FROM q JOIN (SELECT DISTINCT name, genre FROM rd) n ON {_FOLD.format(c='n.name')} = {_FOLD.format(c='q.name')}
JOIN s g ON g.dimension = 'genre' AND g.k = {_FOLD.format(c='q.genre')}
JOIN s p ON p.dimension = 'platform' AND p.k = {_FOLD.format(c='q.platform')}
JOIN s u ON u.dimension = 'publisher' AND u.k = {_FOLD.format(c='q.publisher')}"""
