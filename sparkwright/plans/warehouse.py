"""Sales warehouse: flat extract -> staging -> five linked tables -> reports.

The extract holds one text row per release (title, platform, year, genre,
publisher, four regional sales).  ``normalize_sales`` checks and types it,
builds the genre, platform and publisher dimensions and the games table with
stable surrogate ids, and writes the releases fact table that refers to them.
Names compare trimmed and ignoring case and accents (a collation), so
'Action', 'action ' and 'ACTION' are one genre; a dimension keeps the
code-point-least spelling seen.

Scale notes: the extract is deduplicated by its ``ranking`` key (copies share
it).  Collated keys can only be sorted, not hashed, so they are taken of the
distinct spellings alone; releases meet their ids by plain text.  Adaptive
execution turns those joins into broadcasts when the measured size allows and
splits a hot publisher's partition otherwise.  Ids come from hash buckets, never from a
single-partition window.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.sales import (
    SALES_COLUMNS,
    SALES_DECIMAL,
    WORLD,
    normalize_region,
    region_measure,
)
from sparkwright.functions.text import fold_key, strip_ws
from sparkwright.operators.keys import assign_surrogate_keys, global_position
from sparkwright.session import written

STAGING_COLUMNS = ["ranking", "name", "platform", "year", "genre", "publisher",
                   "na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales"]

# Longest names the warehouse accepts, in characters.
MAX_LENGTH = {"name": 1000, "genre": 30, "platform": 50, "publisher": 50}

# Dimension name -> (table name, id column, value column).
DIMENSIONS = {
    "genre": ("genres", "genre_id", "genre"),
    "platform": ("platforms", "platform_id", "platform"),
    "publisher": ("publishers", "publisher_id", "publisher"),
}
TABLES = ["genres", "platforms", "publishers", "games", "releases"]
REGIONS = ["NA", "EU", "JP", "Other", "WD"]

_DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"

# Rows numbered by one window partition when release ids are assigned.
ROWS_PER_ID_BUCKET = 2_000_000


# ---------------------------------------------------------------- staging


def load_staging(source: DataFrame, staging_path: str) -> tuple[DataFrame, int]:
    """Write the extract, every field as text, to the new folder
    ``staging_path`` and return the staged table and its row count, which is
    also written, as one row, to ``<staging_path>-counts``.

    Each load gets its own folder and the returned table is the staging table
    from then on, so a repeated load replaces the earlier one for its readers
    without anything being appended to it or deleted."""
    staged = source.select([F.col(c).cast("string").alias(c) for c in STAGING_COLUMNS])
    staged.write.parquet(staging_path)
    out = source.sparkSession.read.parquet(staging_path)
    loaded = out.count()
    source.sparkSession.range(1).select(F.lit(loaded).cast("bigint").alias("loaded")).write.parquet(f"{staging_path}-counts")
    return out, loaded


_TRIMMED = ["name", "genre", "platform", "publisher", "year"] + SALES_COLUMNS


def _reject_reason() -> Column:
    """First reason that keeps a row out of the warehouse, null if none.
    Reads the trimmed copies ``_t_<column>`` made by ``classify_staging``."""
    t = {c: F.col(f"_t_{c}") for c in _TRIMMED}
    missing = None
    for c in ["name", "genre", "platform", "publisher"]:
        cond = t[c].isNull() | (t[c] == "")
        missing = cond if missing is None else missing | cond
    bad_year = F.coalesce(~(t["year"].rlike(r"^[0-9]{4}$") | (t["year"] == "N/A")), F.lit(True))
    bad_sales = F.lit(False)
    for c in SALES_COLUMNS:
        bad_sales = bad_sales | F.coalesce((t[c] != "") & ~t[c].rlike(_DECIMAL_TEXT), F.lit(False))
    too_long = F.lit(False)
    for c, limit in MAX_LENGTH.items():
        too_long = too_long | (F.char_length(t[c]) > limit)
    return (F.when(missing, "missing_key").when(bad_year, "bad_year")
            .when(bad_sales, "bad_sales").when(too_long, "too_long"))


def classify_staging(staging: DataFrame) -> DataFrame:
    """Distinct staging rows (copies share a ranking), each with ``reason``
    (null for rows the warehouse accepts) and its typed values: trimmed
    names, year as a date, sales as decimals and their recomputed total."""
    # Copies meet by their ranking: looking for them before the rows are dealt would hold, and spill, nearly every row.
    distinct = staging.repartition("ranking").distinct()
    trimmed = distinct.select("*", *[strip_ws(c).alias(f"_t_{c}") for c in _TRIMMED])
    sales = {c: F.when(F.col(f"_t_{c}") != "", F.col(f"_t_{c}").try_cast(SALES_DECIMAL)) for c in SALES_COLUMNS}
    world = None
    for c in SALES_COLUMNS:
        world = sales[c] if world is None else world + sales[c]
    year = F.col("_t_year")
    return trimmed.select(
        "ranking", F.col("name").alias("raw_name"), _reject_reason().alias("reason"),
        F.col("_t_name").alias("name"), F.col("_t_platform").alias("platform"), F.col("_t_genre").alias("genre"),
        F.col("_t_publisher").alias("publisher"),
        F.when(year.rlike(r"^[0-9]{4}$"), F.make_date(year.cast("int"), F.lit(1), F.lit(1))).alias("year"),
        *[sales[c].alias(c) for c in SALES_COLUMNS], world.cast(SALES_DECIMAL).alias("world_sales"))


TYPED_COLUMNS = ["ranking", "name", "platform", "genre", "publisher", "year"] + SALES_COLUMNS + ["world_sales"]


def quarantine(staging: DataFrame) -> DataFrame:
    """Rejected distinct rows: ranking, name as given, first reason that applies."""
    return rejected(classify_staging(staging))


def rejected(classified: DataFrame) -> DataFrame:
    """Rows of a classified extract that the warehouse rejects, with the reason."""
    return classified.filter(F.col("reason").isNotNull()).select("ranking", F.col("raw_name").alias("name"), "reason")


def accepted(classified: DataFrame) -> DataFrame:
    """Typed rows of a classified extract that the warehouse accepts."""
    return classified.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def typed_sales(staging: DataFrame) -> DataFrame:
    """Accepted rows with trimmed names, year as a date and sales as decimals."""
    return accepted(classify_staging(staging))


# ---------------------------------------------------------------- dimensions


def build_dimensions(typed: DataFrame, buckets: int = 64) -> DataFrame:
    """All three dimensions in one pass over the typed rows, as
    (dimension, value, id); ids are unique across dimensions.

    The distinct spellings are written first: Spark drops a ``distinct`` right
    below a minimum, and would then sort the collated keys of every row."""
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value"))
                        for d, (_, _, c) in DIMENSIONS.items()])
    values = (written(typed.select(F.inline(entries)).distinct(), "spellings")
              .groupBy("dimension", fold_key("value").alias("_k")).agg(F.min("value").alias("value")))
    return assign_surrogate_keys(values.select("dimension", "value"), ["dimension", "value"], "id",
                                 buckets=buckets)


def title_spellings(typed: DataFrame) -> DataFrame:
    """Every spelling of a name and genre with ``title``, the least spelling of the same game under the collation.

    It is written, so that names are collated once: games and releases then meet by this plain text."""
    same_game = Window.partitionBy(fold_key("name"), fold_key("genre"))
    return written(typed.select("name", "genre").distinct().withColumn("title", F.min(strip_ws("name")).over(same_game)),
                   "spellings")


def build_games(typed: DataFrame, genres: DataFrame, buckets: int = 256, titles: DataFrame | None = None) -> DataFrame:
    """One game per distinct (title, genre) under the collation, linked to its genre id.

    ``titles`` are the ``title_spellings`` of the typed rows, if they are there already."""
    titles = title_spellings(typed) if titles is None else titles
    g = genres.select(fold_key("genre").alias("_kg"), "genre_id", "genre")
    games = (titles.select(F.col("title").alias("name"), fold_key("genre").alias("_kg")).join(g, "_kg")
             .select("name", "genre", "genre_id").distinct())
    return assign_surrogate_keys(games, ["name", "genre_id"], "game_id", buckets=buckets).select(
        "game_id", "name", "genre", "genre_id")


def build_releases(typed: DataFrame, genres: DataFrame, platforms: DataFrame, publishers: DataFrame,
                   games: DataFrame, buckets: int = 1024, titles: DataFrame | None = None) -> DataFrame:
    """The fact table: one release per accepted row, every reference resolved.

    ``games`` are those built from the same rows, and ``titles`` their ``title_spellings``, if they are there already.
    The ids of the distinct spellings are written first: Spark then knows how
    small these tables are and joins the small ones without moving the releases; games, of which there may be
    many, come last.  Releases are written without their texts before they are numbered, which reads them twice."""

    def spelling_ids(rows: DataFrame, table: DataFrame, col: str, id_col: str) -> DataFrame:
        spellings = rows.select(col).distinct().withColumn("_k", fold_key(col))
        return written(spellings.join(table.select(fold_key(col).alias("_k"), id_col), "_k").select(col, id_col), "spellings")

    titles = title_spellings(typed) if titles is None else titles
    game_ids = (titles.join(spelling_ids(titles, genres, "genre", "genre_id"), "genre")
                .join(games.select(F.col("name").alias("title"), "genre_id", "game_id"), ["title", "genre_id"])
                .select("name", "genre", "genre_id", "game_id"))
    joined = (typed.join(spelling_ids(typed, platforms, "platform", "platform_id"), "platform")
              .join(spelling_ids(typed, publishers, "publisher", "publisher_id"), "publisher")
              .join(written(game_ids, "spellings"), ["name", "genre"])
              .select("ranking", "game_id", "genre_id", "platform_id", "publisher_id", "year", *SALES_COLUMNS))
    return assign_surrogate_keys(written(joined, "releases"), ["ranking"], "release_id", buckets=buckets).select(
        "ranking", "release_id", "game_id", "genre_id", "platform_id", "publisher_id", "year", *SALES_COLUMNS)


@dataclass
class Warehouse:
    """The five written tables (and the quarantine) below one root folder."""

    root: str
    genres: DataFrame
    platforms: DataFrame
    publishers: DataFrame
    games: DataFrame
    releases: DataFrame
    quarantine: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Warehouse":
        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{root}/{name}")

        return cls(root, *(read(t) for t in TABLES), read("quarantine"))

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, DIMENSIONS[name][0])


def normalize_sales(staging: DataFrame, root: str) -> Warehouse:
    """Migrate the staged extract into genres, platforms, publishers, games and
    releases under the new folder ``root``, rejects to ``quarantine``.  A
    rerun writes a new root; the returned tables replace the earlier ones.

    The extract is checked and typed in one pass and written once; every later
    step reads that table instead of recomputing it.  Dimensions are written
    before the releases and read back, so releases refer to the stored ids and
    a recomputation can never renumber them.
    """
    spark = staging.sparkSession
    classify_staging(staging).write.parquet(f"{root}/_classified")
    classified = spark.read.parquet(f"{root}/_classified")
    rejected(classified).write.parquet(f"{root}/quarantine")
    typed = accepted(classified)
    build_dimensions(typed).write.parquet(f"{root}/_dimensions")
    dims = spark.read.parquet(f"{root}/_dimensions")
    for dim, (table, id_col, col) in DIMENSIONS.items():
        dims.filter(F.col("dimension") == dim).select(F.col("id").alias(id_col), F.col("value").alias(col)) \
            .write.parquet(f"{root}/{table}")
    genres = spark.read.parquet(f"{root}/genres")
    titles = title_spellings(typed)
    build_games(typed, genres, titles=titles).select("game_id", "name", "genre_id") \
        .write.parquet(f"{root}/games")
    platforms = spark.read.parquet(f"{root}/platforms")
    publishers = spark.read.parquet(f"{root}/publishers")
    games = spark.read.parquet(f"{root}/games")
    # Enough id buckets that each numbering window holds at most ~2M releases.
    buckets = max(1024, typed.count() // ROWS_PER_ID_BUCKET + 1)
    build_releases(typed, genres, platforms, publishers, games, buckets=buckets, titles=titles) \
        .write.parquet(f"{root}/releases")
    return Warehouse.load(spark, root)


# ---------------------------------------------------------------- views and checks


def games_with_genre(wh: Warehouse) -> DataFrame:
    """Games with their genre's stored spelling."""
    return wh.games.join(wh.genres, "genre_id").select("game_id", "name", "genre", "genre_id")


def sales_dimensions(wh: Warehouse) -> DataFrame:
    """All three dimensions as (dimension, value, id) rows."""
    parts = [wh.dimension(d).select(F.lit(d).alias("dimension"), F.col(c).alias("value"), F.col(i).alias("id"))
             for d, (_, i, c) in DIMENSIONS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def release_detail_view(wh: Warehouse) -> DataFrame:
    """Every release joined back to its names; world_sales recomputed."""
    world = region_measure(WORLD)
    return (
        wh.releases.drop("genre_id")
        .join(wh.games, "game_id")
        .join(wh.genres, "genre_id")
        .join(wh.platforms, "platform_id")
        .join(wh.publishers, "publisher_id")
        .select("ranking", "name", "genre", "platform", "publisher", "year", *SALES_COLUMNS,
                world.alias("world_sales"))
    )


def validate_constraints(wh: Warehouse) -> DataFrame:
    """Violations per table and rule: null or repeated ids, orphan references
    and over-long names.  A correct build gives zeros everywhere."""
    checks: list[DataFrame] = []

    def pk_rules(table: str, df: DataFrame, key: str) -> None:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        checks.append(df.agg(F.count_if(F.col(key).isNull()).alias("violations"))
                      .select(F.lit(table).alias("table_name"), F.lit("pk_null").alias("rule"), "violations"))
        checks.append(per_key.filter(F.col(key).isNotNull() & (F.col("n") > 1))
                      .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
                      .select(F.lit(table).alias("table_name"), F.lit("pk_duplicate").alias("rule"), "violations"))

    def too_long(table: str, df: DataFrame, col: str, limit: int) -> None:
        checks.append(df.agg(F.count_if(F.char_length(col) > limit).alias("violations"))
                      .select(F.lit(table).alias("table_name"), F.lit("too_long").alias("rule"), "violations"))

    for dim, (table, id_col, col) in DIMENSIONS.items():
        pk_rules(table, getattr(wh, table), id_col)
        too_long(table, getattr(wh, table), col, MAX_LENGTH[col])
    pk_rules("games", wh.games, "game_id")
    pk_rules("releases", wh.releases, "release_id")
    games_orphan = wh.games.withColumn("_rid", F.monotonically_increasing_id()).join(
        wh.genres.select("genre_id"), "genre_id", "left_anti")
    checks.append(games_orphan.agg(F.count(F.lit(1)).alias("violations"))
                  .select(F.lit("games").alias("table_name"), F.lit("fk_orphan").alias("rule"), "violations"))
    too_long("games", wh.games, "name", MAX_LENGTH["name"])
    rel = wh.releases.select("release_id", "ranking", "game_id", "genre_id", "platform_id", "publisher_id")
    orphan = (
        rel.join(wh.games.select("game_id", F.lit(True).alias("_g")).distinct(), "game_id", "left")
        .join(wh.genres.select("genre_id", F.lit(True).alias("_ge")).distinct(), "genre_id", "left")
        .join(wh.platforms.select("platform_id", F.lit(True).alias("_p")).distinct(), "platform_id", "left")
        .join(wh.publishers.select("publisher_id", F.lit(True).alias("_u")).distinct(), "publisher_id", "left")
    )
    bad = F.col("_g").isNull() | F.col("_ge").isNull() | F.col("_p").isNull() | F.col("_u").isNull()
    checks.append(orphan.agg(F.count_if(bad).alias("violations"))
                  .select(F.lit("releases").alias("table_name"), F.lit("fk_orphan").alias("rule"), "violations"))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("violations", F.col("violations").cast("bigint"))


# ---------------------------------------------------------------- reports


def _release_measures(wh: Warehouse) -> DataFrame:
    """Releases with one measure column per region code."""
    return wh.releases.select(
        "release_id", "ranking", "game_id", "genre_id", "publisher_id",
        *[region_measure(r).alias(f"_m_{normalize_region(r)}") for r in REGIONS])


def profit_by_region(wh: Warehouse, calls: Sequence[tuple[int, str]]) -> DataFrame:
    """Releases whose regional profit is strictly above each call's threshold.

    All calls are answered in one pass over the releases: each release carries
    one (region, threshold, profit) entry per call and keeps those that pass.
    """
    checked = [(int(m), r, normalize_region(r)) for m, r in calls]
    entries = F.array(*[
        F.struct(F.lit(r).alias("region"), F.lit(m).alias("min_profit"), F.col(f"_m_{code}").alias("profit"))
        for m, r, code in checked])
    hits = (
        _release_measures(wh)
        .select("ranking", "game_id", F.inline(entries))
        .filter(F.col("profit") > F.col("min_profit"))
    )
    return hits.join(wh.games.select("game_id", "name"), "game_id").select(
        "region", F.col("min_profit").cast("int").alias("min_profit"), "ranking", "name",
        F.col("profit").cast(SALES_DECIMAL).alias("profit"))


def genre_totals(wh: Warehouse) -> DataFrame:
    """Per genre id, the sum of each region's measure (nulls ignored)."""
    m = _release_measures(wh)
    codes = [normalize_region(r) for r in REGIONS]
    return m.groupBy("genre_id").agg(*[F.sum(f"_m_{c}").alias(f"_p_{c}") for c in codes])


def genre_profit(wh: Warehouse, calls: Sequence[tuple[str, str]]) -> DataFrame:
    """Total regional sales of named genres: one row per call whose genre exists."""
    spark = wh.genres.sparkSession
    checked = [(g, r, normalize_region(r)) for g, r in calls]
    args = spark.createDataFrame(checked, "genre_arg string, region string, code string")
    matched = args.join(wh.genres, fold_key(args["genre_arg"]) == fold_key(wh.genres["genre"]))
    totals = genre_totals(wh)
    picked = F.coalesce(*[F.when(F.col("code") == F.lit(c), F.col(f"_p_{c}"))
                          for c in sorted({c for _, _, c in checked})])
    return matched.join(totals, "genre_id", "left").select(
        "genre_arg", "region", "genre", picked.cast("decimal(28,2)").alias("profit"))


def genre_rank(wh: Warehouse, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Rank every genre with releases by its total sales in each region.

    Ties share a rank and skip the next; null totals rank after all others.
    The window runs over the grouped rows only (regions x genres).
    """
    totals = genre_totals(wh).join(wh.genres, "genre_id")
    entries = F.array(*[F.struct(F.lit(r).alias("region"), F.col(f"_p_{normalize_region(r)}").alias("profit"))
                        for r in regions])
    rows = totals.select("genre", F.inline(entries))
    w = Window.partitionBy("region").orderBy(F.col("profit").desc_nulls_last())
    return rows.select("region", "genre", F.col("profit").cast("decimal(28,2)").alias("profit"),
                       F.rank().over(w).cast("bigint").alias("genre_rank"))


def published_releases(wh: Warehouse, calls: Sequence[tuple[str, str]]) -> DataFrame:
    """Releases of a publisher's games in a genre (the game's genre); one row per call."""
    spark = wh.genres.sparkSession
    args = spark.createDataFrame(list(calls), "publisher_arg string, genre_arg string")
    counts = (wh.releases.select("game_id", "publisher_id")
              .join(wh.games.select("game_id", F.col("genre_id").alias("game_genre_id")), "game_id")
              .groupBy("publisher_id", "game_genre_id").agg(F.count(F.lit(1)).alias("n")))
    pubs = wh.publishers.select(fold_key("publisher").alias("_ku"), "publisher_id", "publisher")
    gens = wh.genres.select(fold_key("genre").alias("_kg"), F.col("genre_id").alias("game_genre_id"))
    resolved = (args.withColumn("_ku", fold_key("publisher_arg")).withColumn("_kg", fold_key("genre_arg"))
                .join(pubs, "_ku", "left").join(gens, "_kg", "left")
                .join(counts, ["publisher_id", "game_genre_id"], "left"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return resolved.select("publisher_arg", "genre_arg", F.when(n > 0, F.col("publisher")).alias("publisher"),
                           n.alias("num_releases"))


def platform_year_sales(wh: Warehouse) -> DataFrame:
    """Per platform and release year (null year kept as its own group): the
    number of releases and the summed regional and world sales."""
    world = region_measure(WORLD)
    grouped = wh.releases.groupBy("platform_id", F.year("year").alias("year")).agg(
        F.count(F.lit(1)).alias("releases"),
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in SALES_COLUMNS],
        F.sum(world).cast("decimal(28,2)").alias("world_sales"))
    return grouped.join(wh.platforms, "platform_id").select(
        "platform", F.col("year").cast("int").alias("year"), "releases", *SALES_COLUMNS, "world_sales")


def publisher_share_by_region(wh: Warehouse, regions: Iterable[str] = REGIONS) -> DataFrame:
    """Each publisher's sales in each region and its share of the region's
    total (null where that is 0).  Publishers are grouped first, so the window that sums a region
    runs over one row per publisher, never over releases."""
    m = _release_measures(wh)
    codes = [normalize_region(r) for r in regions]
    per_pub = m.groupBy("publisher_id").agg(*[F.sum(f"_m_{c}").alias(f"_p_{c}") for c in codes])
    entries = F.array(*[F.struct(F.lit(r).alias("region"), F.col(f"_p_{normalize_region(r)}").alias("profit"))
                        for r in regions])
    rows = per_pub.join(wh.publishers, "publisher_id").select("publisher", F.inline(entries))
    total = F.sum("profit").over(Window.partitionBy("region"))
    return rows.select("region", "publisher", F.col("profit").cast("decimal(28,2)").alias("profit"),
                       F.try_divide(F.col("profit").cast("double"), total.cast("double")).alias("share"))


# ---------------------------------------------------------------- incremental loads


def _request_values(requests: DataFrame, dim: str) -> DataFrame:
    col = "name" if dim == "title" else dim
    return requests.select(F.lit(dim).alias("dimension"), strip_ws(col).alias("value"))


def missing_dimension_values(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Request values (platform, genre, publisher, title) the warehouse lacks,
    with the number of requests naming each."""
    parts = []
    for dim in ["platform", "genre", "publisher", "title"]:
        stored = (wh.games.select(fold_key("name").alias("_k")) if dim == "title"
                  else wh.dimension(dim).select(fold_key(DIMENSIONS[dim][2]).alias("_k")))
        vals = _request_values(requests, dim).withColumn("_k", fold_key("value"))
        missing = vals.join(stored.distinct(), "_k", "left_anti")
        parts.append(missing.groupBy("_k").agg(F.first("dimension").alias("dimension"),
                                               F.min("value").alias("value"),
                                               F.count(F.lit(1)).alias("requests")).drop("_k"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "value", "requests")


def upsert_dimension(dim_table: DataFrame, values: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Get-or-create: existing rows keep id and value; each unseen value (under
    the collation) is added with an id above every existing one.  Adds an
    ``is_new`` flag.  Applying the same values again adds nothing."""
    existing = dim_table.select(id_col, value_col)
    batch = values.select(strip_ws(value_col).alias(value_col)).filter(F.col(value_col).isNotNull())
    unseen = (batch.withColumn("_k", fold_key(value_col))
              .join(existing.select(fold_key(value_col).alias("_k")), "_k", "left_anti")
              .groupBy("_k").agg(F.min(value_col).alias(value_col)).drop("_k"))
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    added = assign_surrogate_keys(unseen, [value_col], id_col, start=int(top) + 1, buckets=16)
    return (existing.withColumn("is_new", F.lit(False))
            .unionByName(added.withColumn("is_new", F.lit(True))))


def upsert_dimensions(wh: Warehouse, requests: DataFrame) -> dict[str, DataFrame]:
    """Grow the three dimensions with the values the requests name."""
    out = {}
    for dim, (table, id_col, col) in DIMENSIONS.items():
        out[dim] = upsert_dimension(wh.dimension(dim), requests.select(F.col(dim).alias(col)), col, id_col)
    return out


def write_grown_dimensions(wh: Warehouse, requests: DataFrame, root: str) -> DataFrame:
    """Write the grown dimension tables below ``root`` and return them as
    (dimension, value, id, is_new) rows."""
    spark = wh.genres.sparkSession
    grown = upsert_dimensions(wh, requests)
    parts = []
    for dim, df in grown.items():
        table, id_col, col = DIMENSIONS[dim]
        df.write.parquet(f"{root}/{table}")
        back = spark.read.parquet(f"{root}/{table}")
        parts.append(back.select(F.lit(dim).alias("dimension"), F.col(col).alias("value"),
                                 F.col(id_col).alias("id"), "is_new"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def release_message(requests: DataFrame) -> Column:
    """The confirmation text of a release request, with its values as given."""
    return F.concat(F.lit("New release added: "), F.col("name"), F.lit(" on platform "), F.col("platform"),
                    F.lit(" in genre "), F.col("genre"), F.lit(" by publisher "), F.col("publisher"))


def add_releases(wh: Warehouse, requests: DataFrame, state_root: str) -> DataFrame:
    """Apply release requests: grow the dimensions, then add one release per game
    whose title matches, with null year and sales.

    State below ``state_root``, one new folder per batch of requests:
    ``dims/batch=...`` holds the dimension values added, ``applied/batch=...``
    one row per applied request and release (a request that matches no game
    has one row without a release).  Requests already applied are skipped, so
    a rerun after a stop applies none twice; dimension values written by a
    stopped run are found again, not added twice.  Nothing is overwritten.
    Returns the log: one row per applied request with the releases it added.
    """
    import uuid

    spark = wh.genres.sparkSession
    applied_path = f"{state_root}/applied"
    applied = _read_or_empty(spark, applied_path, "request_id bigint, release_id bigint")
    pending = requests.join(applied.select("request_id"), "request_id", "left_anti").checkpoint(eager=True)
    if pending.limit(1).count():
        batch = uuid.uuid4().hex
        added_dims = f"{state_root}/dims"
        known = sales_dimensions(wh).unionByName(
            _read_or_empty(spark, added_dims, "dimension string, value string, id bigint")
            .select("dimension", "value", "id"))
        _grow_dimensions(known, pending).write.parquet(f"{added_dims}/batch={batch}")
        stored = known.unionByName(spark.read.parquet(f"{added_dims}/batch={batch}").select("dimension", "value", "id"))
        resolved = pending
        for dim, (table, id_col, col) in DIMENSIONS.items():
            ids = stored.filter(F.col("dimension") == dim).select(fold_key("value").alias(f"_k_{dim}"),
                                                                  F.col("id").alias(id_col))
            resolved = resolved.join(ids, fold_key(dim) == F.col(f"_k_{dim}")).drop(f"_k_{dim}")
        games = wh.games.select(fold_key("name").alias("_kn"), "game_id")
        # Every game of the title becomes a release, so the request's texts stay behind.
        new_rel = resolved.join(games, fold_key("name") == F.col("_kn")).select(
            "requested_at", "request_id", "game_id", "genre_id", "platform_id", "publisher_id").checkpoint(eager=True)
        top = wh.releases.select("release_id").unionByName(applied.select("release_id")).agg(
            F.coalesce(F.max("release_id"), F.lit(0))).first()[0]
        in_order = [F.col(c) for c in ("requested_at", "request_id", "game_id")]
        numbered = global_position(new_rel, in_order, "release_id").withColumn("release_id", F.col("release_id") + int(top))
        rows = pending.select("request_id", release_message(pending).alias("message")).join(
            numbered.select("request_id", "release_id", "game_id", "genre_id", "platform_id", "publisher_id"),
            "request_id", "left")
        rows.write.parquet(f"{applied_path}/batch={batch}")
    log = spark.read.parquet(applied_path)
    return log.groupBy("request_id").agg(F.count("release_id").alias("releases_added"),
                                         F.first("message").alias("message"))


def _grow_dimensions(known: DataFrame, requests: DataFrame) -> DataFrame:
    """(dimension, value, id) rows for request values no dimension holds yet:
    one per value under the collation, spelled as the least trimmed request
    spelling, with an id above every id already in its dimension."""
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), strip_ws(d).alias("value")) for d in DIMENSIONS])
    values = requests.select(F.inline(entries)).filter(F.col("value").isNotNull())
    have = known.select("dimension", fold_key("value").alias("_k")).distinct()
    unseen = (values.withColumn("_k", fold_key("value")).join(have, ["dimension", "_k"], "left_anti")
              .groupBy("dimension", "_k").agg(F.min("value").alias("value")).drop("_k"))
    # One row per dimension: the highest id each already holds.
    tops = {r["dimension"]: r["top"] for r in known.groupBy("dimension").agg(F.max("id").alias("top")).collect()}
    top = F.lit(0).cast("bigint")
    for d in DIMENSIONS:
        top = F.when(F.col("dimension") == d, F.lit(int(tops.get(d) or 0))).otherwise(top)
    numbered = assign_surrogate_keys(unseen, ["dimension", "value"], "_seq", buckets=16)
    return numbered.select("dimension", "value", (top + F.col("_seq")).cast("bigint").alias("id"))


def all_releases(wh: Warehouse, state_root: str) -> DataFrame:
    """The releases table including every release added by ``add_releases``, those with their ``request_id``."""
    spark = wh.releases.sparkSession
    applied = _read_or_empty(spark, f"{state_root}/applied", ", ".join(
        ["request_id bigint", "release_id bigint", "game_id bigint", "genre_id bigint", "platform_id bigint",
         "publisher_id bigint"]))
    added = applied.filter(F.col("release_id").isNotNull()).select(
        "request_id", F.lit(None).cast("string").alias("ranking"), "release_id", "game_id", "genre_id", "platform_id",
        "publisher_id", F.lit(None).cast("date").alias("year"),
        *[F.lit(None).cast(SALES_DECIMAL).alias(c) for c in SALES_COLUMNS])
    return wh.releases.withColumn("request_id", F.lit(None).cast("bigint")).unionByName(added)


def grown_warehouse(wh: Warehouse, state_root: str) -> Warehouse:
    """The warehouse with the releases and dimension values that ``add_releases`` added."""
    added = _read_or_empty(wh.releases.sparkSession, f"{state_root}/dims", "dimension string, value string, id bigint")
    tables = {table: wh.dimension(dim).unionByName(
        added.filter(F.col("dimension") == dim).select(F.col("id").alias(id_col), F.col("value").alias(col)))
        for dim, (table, id_col, col) in DIMENSIONS.items()}
    return replace(wh, releases=all_releases(wh, state_root), **tables)


def write_warehouse(wh: Warehouse, root: str) -> Warehouse:
    """Write all tables of a warehouse below the new folder ``root`` and load them from there."""
    for table in [*TABLES, "quarantine"]:
        getattr(wh, table).write.parquet(f"{root}/{table}")
    return Warehouse.load(wh.releases.sparkSession, root)


def grown_release_detail(wh: Warehouse) -> DataFrame:
    """Every release of a grown warehouse with its names: those of the extract by
    ranking, added ones by request_id.  ``game_genre`` is the genre of its game,
    ``genre`` the one that the release itself was given."""
    games = games_with_genre(wh).select("game_id", "name", F.col("genre").alias("game_genre"))
    # Summed before the join, so that one amount moves with a release instead of four.
    releases = wh.releases.select("ranking", "request_id", "game_id", "genre_id", "platform_id", "publisher_id", "year",
                                  region_measure(WORLD).cast(SALES_DECIMAL).alias("world_sales"))
    return (releases.join(games, "game_id").join(wh.genres, "genre_id").join(wh.platforms, "platform_id")
            .join(wh.publishers, "publisher_id")
            .select("ranking", "request_id", "name", "game_genre", "genre", "platform", "publisher", "year", "world_sales"))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder, or an empty table of ``schema`` if it does not exist yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:  # a missing folder is the first run
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
            return spark.createDataFrame([], schema)
        raise
