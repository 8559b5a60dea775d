"""Match records: compile landed replays, flatten, clean, reshape and correlate.

Listing pages name replay ids; payloads hold one API response per fetch.
``compile_matches`` resolves each listed id to its latest usable fetch and
parses it with the declared record schema into a nested table (match ->
team -> players[] -> stats).  Everything after that is DataFrame work on the
nested table: flattening by the fields the bodies actually hold, per-side and
per-player reshaping, profiles and a pairwise correlation of player stats.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.json_paths import json_leaf_paths
from sparkwright.session import bound_body_batches
from sparkwright.sources.html_links import extract_link_ids, extract_links
from sparkwright.sources.payloads import decode_fetches, latest_usable, reject_reasons

REPLAY_PREFIX = "/replay/"
SIDES = ["blue", "orange"]
CORE_STATS = ["shots", "shots_against", "goals", "goals_against", "saves", "assists", "score"]
POSITIONING_STATS = [
    "avg_distance_to_ball", "avg_distance_to_ball_possession", "avg_distance_to_ball_no_possession",
    "avg_distance_to_mates", "goals_against_while_last_defender",
    "time_defensive_third", "percent_defensive_third", "time_neutral_third", "percent_neutral_third",
    "time_offensive_third", "percent_offensive_third", "time_defensive_half", "percent_defensive_half",
    "time_offensive_half", "percent_offensive_half", "time_behind_ball", "percent_behind_ball",
    "time_infront_ball", "percent_infront_ball", "time_most_back", "percent_most_back",
    "time_most_forward", "percent_most_forward", "time_closest_to_ball", "percent_closest_to_ball",
    "time_farthest_from_ball", "percent_farthest_from_ball",
]
# Matches created before this day come in the older record format.
FORMAT_CHANGE = "2026-03-01"

PLAYER_TYPE = T.StructType([
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("car_id", T.IntegerType()),
    T.StructField("car_name", T.StringType()),
    T.StructField("mvp", T.BooleanType()),
    T.StructField("stats", T.StructType([
        T.StructField("core", T.StructType(
            [T.StructField(s, T.IntegerType()) for s in CORE_STATS] + [T.StructField("mvp", T.BooleanType())])),
        T.StructField("positioning", T.StructType([T.StructField(s, T.DoubleType()) for s in POSITIONING_STATS])),
    ])),
])
TEAM_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("stats", T.StructType([T.StructField("ball", T.StructType([
        T.StructField("possession_time", T.DoubleType()), T.StructField("time_in_side", T.DoubleType())]))])),
    T.StructField("players", T.ArrayType(PLAYER_TYPE)),
])
MATCH_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("overtime_seconds", T.DoubleType()),
    T.StructField("min_rank", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("blue", TEAM_TYPE),
    T.StructField("orange", TEAM_TYPE),
])


# ---------------------------------------------------------------- ingest


def replay_links(pages: DataFrame) -> DataFrame:
    """(page_id, pos, replay_id): one row per replay anchor of the pages."""
    return extract_link_ids(extract_links(pages), REPLAY_PREFIX, "replay_id")


def listed_ids(links: DataFrame) -> DataFrame:
    """Distinct replay ids named by the links."""
    return links.select("replay_id").distinct()


FETCH_KEY = ["replay_id", "fetched_at", "_fetch_hash"]


def fetch_keys(payloads: DataFrame) -> DataFrame:
    """(replay_id, fetched_at, _fetch_hash): the identity of each landed fetch."""
    return payloads.select("replay_id", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                           F.xxhash64("http_status", "codec", "body").alias("_fetch_hash"))


def compile_matches(links: DataFrame, payloads: DataFrame, earlier: DataFrame | None = None,
                    seen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(matches, rejects).  ``matches``: per listed id with a usable fetch, the
    latest one: replay_id, fetched_at, body_json and the parsed ``match``
    struct.  ``rejects``: listed ids without a usable fetch.

    Incremental use: ``earlier`` is a previous matches table and ``seen`` the
    fetch keys (see ``fetch_keys``) it was compiled from.  Only fetches not in
    ``seen`` are decoded; they are merged with ``earlier`` keeping the latest
    usable fetch per id, so newly landed fetches update a match and a rerun
    never repeats one."""
    bound_body_batches(payloads.sparkSession)
    ids = listed_ids(links)
    relevant = payloads.join(ids, "replay_id", "left_semi")
    fresh = relevant
    if seen is not None:
        keyed = relevant.withColumn("fetched_at", F.col("fetched_at").cast("timestamp")).withColumn(
            "_fetch_hash", F.xxhash64("http_status", "codec", "body"))
        fresh = keyed.join(seen.select(*FETCH_KEY), FETCH_KEY, "left_anti").drop("_fetch_hash")
    decoded = decode_fetches(fresh.select("replay_id", "fetched_at", "http_status", "codec", "body"))
    candidates = decoded.select("replay_id", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                                "body_json", "usable")
    if earlier is not None:
        candidates = candidates.unionByName(
            earlier.join(ids, "replay_id", "left_semi")
            .select("replay_id", "fetched_at", "body_json", F.lit(True).alias("usable")))
    best = latest_usable(candidates)
    matches = best.withColumn("match", F.from_json("body_json", MATCH_TYPE))
    rejects = reject_reasons(ids, relevant.select("replay_id", "http_status"), best.select("replay_id"))
    return matches, rejects


def rejects_for(links: DataFrame, payloads: DataFrame, matches: DataFrame) -> DataFrame:
    """Listed ids that ``matches`` lacks, with the reason (see ``reject_reasons``)."""
    ids = listed_ids(links)
    relevant = payloads.join(ids, "replay_id", "left_semi").select("replay_id", "http_status")
    return reject_reasons(ids, relevant, matches.select("replay_id"))


def match_summary(matches: DataFrame) -> DataFrame:
    """One row per match: timing, playlist, duration, overtime, rank, team sizes."""
    m = F.col("match")
    return matches.select(
        "replay_id", "fetched_at", F.to_timestamp(m["created"]).alias("created"),
        m["playlist_id"].alias("playlist_id"), m["duration"].alias("duration"),
        m["overtime_seconds"].alias("overtime_seconds"), m["min_rank"]["name"].alias("min_rank"),
        F.size(m["blue"]["players"]).cast("int").alias("blue_players"),
        F.size(m["orange"]["players"]).cast("int").alias("orange_players"))


def batch_of(matches: DataFrame) -> Column:
    """'early' for matches created before FORMAT_CHANGE, else 'late'."""
    created = F.to_timestamp(F.col("match")["created"])
    return F.when(created < F.lit(FORMAT_CHANGE).cast("timestamp"), "early").otherwise("late")


# ---------------------------------------------------------------- fields present


def present_paths(matches: DataFrame, by: Column | None = None) -> dict[str, set[str]]:
    """Leaf paths that any decoded body holds, per group (or under '*').

    Every array item is walked by itself: in a merged schema, a field that is
    null in one item and an object in the next would lose its own path.  A task
    keeps only the distinct paths of its bodies, so few rows are shuffled and
    only the distinct paths reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[str, str]] = set()
        for batch in batches:
            for group, body in zip(batch["_g"].to_pylist(), batch["body_json"]):
                if body.is_valid:
                    found.update((group, path) for path in json_leaf_paths(json.loads(body.as_py())))
        groups, paths = zip(*found) if found else ((), ())
        yield pa.record_batch({"_g": pa.array(groups, pa.string()), "path": pa.array(paths, pa.string())})

    bound_body_batches(matches.sparkSession)
    key = by if by is not None else F.lit("*")
    rows = (matches.select(key.alias("_g"), "body_json").mapInArrow(run, "_g string, path string")
            .groupBy("_g").agg(F.collect_set("path").alias("paths")).collect())
    return {r["_g"]: _without_empty_arrays(set(r["paths"])) for r in rows}


def _without_empty_arrays(paths: set[str]) -> set[str]:
    """Turn ``name[``, which an empty array gives, into ``name[]``, or drop it where other arrays show their items' paths."""
    closed = {p for p in paths if not p.endswith("[")}
    return closed | {f"{p}]" for p in paths - closed if not any(q.startswith(f"{p}]") for q in closed)}


def batch_paths(matches: DataFrame) -> dict[str, set[str]]:
    """Leaf paths present in the early and in the late batch (one pass)."""
    return present_paths(matches, batch_of(matches))


def schema_diff(matches: DataFrame, paths: dict[str, set[str]] | None = None) -> DataFrame:
    """(path, only_in): leaf paths present in only one of the early and late batches."""
    paths = paths if paths is not None else batch_paths(matches)
    early, late = paths.get("early", set()), paths.get("late", set())
    rows = [(p, "early") for p in sorted(early - late)] + [(p, "late") for p in sorted(late - early)]
    return matches.sparkSession.createDataFrame(rows, "path string, only_in string")


def _flat_columns(present: set[str] | None, scalars_only: bool = False) -> list[Column]:
    """Columns of the flattened table: nested objects become ``a_b_c`` columns,
    arrays stay whole, the body id is replaced by replay_id."""
    scalars: list[Column] = [F.col("replay_id")]
    arrays: list[Column] = []

    def has(path: str, prefix: bool = False) -> bool:
        if present is None:
            return True
        return any(p == path or p.startswith(path + ("[]" if prefix else ".")) for p in present)

    def walk(dtype: T.StructType, parts: list[str]) -> None:
        for f in dtype.fields:
            path = parts + [f.name]
            dotted = ".".join(path)
            ref = F.col("match")
            for p in path:
                ref = ref[p]
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, path)
            elif isinstance(f.dataType, T.ArrayType):
                if not scalars_only and has(dotted, prefix=True):
                    arrays.append(ref.alias("_".join(path)))
            elif dotted != "id" and has(dotted):
                col = F.to_timestamp(ref) if dotted == "created" else ref
                scalars.append(col.alias("_".join(path)))

    walk(MATCH_TYPE, [])
    return scalars + arrays


def flatten_matches(matches: DataFrame, present: set[str] | None = None, scalars_only: bool = False) -> DataFrame:
    """The flat match table: one column per field the bodies hold (all of
    ``present`` if given), player lists as array columns."""
    if present is None:
        present = present_paths(matches).get("*", set())
    return matches.select(*_flat_columns(present, scalars_only))


# ---------------------------------------------------------------- cleaning


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill nulls of the listed columns, skipping names the table lacks."""
    present = {k: v for k, v in values.items() if k in df.columns}
    return df.fillna(present) if present else df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any null, or NaN in a floating column."""
    bad = F.lit(False)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        bad = bad | c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            bad = bad | F.isnan(c)
    return df.filter(~bad)


def clean_and_combine(batches: dict[str, DataFrame], fill: dict[str, object]) -> DataFrame:
    """Fill, then drop incomplete rows, in each batch alone, then append by
    column name (a column one batch lacks is null in its rows)."""
    out = None
    for name, df in batches.items():
        cleaned = drop_incomplete(fill_missing(df, fill)).withColumn("batch", F.lit(name))
        out = cleaned if out is None else out.unionByName(cleaned, allowMissingColumns=True)
    return out


def clean_match_batches(matches: DataFrame, paths: dict[str, set[str]] | None = None) -> DataFrame:
    """Early and late matches, each flattened by its own fields and cleaned."""
    tagged = matches.withColumn("_batch", batch_of(matches))
    paths = paths if paths is not None else batch_paths(matches)
    batches = {b: flatten_matches(tagged.filter(F.col("_batch") == b), paths[b], scalars_only=True)
               for b in ["early", "late"] if b in paths}
    if not batches:
        return flatten_matches(matches.limit(0), set(), scalars_only=True).withColumn("batch", F.lit(""))
    combined = clean_and_combine(batches, {"overtime_seconds": 0.0, "blue_name": ""})
    everything = set().union(*paths.values()) if paths else set()
    order = [c for c in flatten_matches(matches.limit(0), everything, scalars_only=True).columns]
    return combined.select(*[c for c in order if c in combined.columns], "batch")


# ---------------------------------------------------------------- profiles


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, missing) for columns with any null (or NaN, if floating)."""
    counts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        counts.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*counts)
    long = wide.unpivot([], [F.col(f"`{f.name}`") for f in df.schema.fields], "column_name", "missing")
    return long.filter(F.col("missing") > 0).select("column_name", F.col("missing").cast("bigint"))


def table_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type, non_null, rows) for every column."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}")
                                                     for i, f in enumerate(df.schema.fields)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"_nn{i}").alias("non_null")) for i, f in enumerate(df.schema.fields)])
    return wide.select(F.inline(entries), F.col("_rows").alias("rows"))


# ---------------------------------------------------------------- reshaping


def _side_entries(matches: DataFrame) -> DataFrame:
    m = F.col("match")
    sides = F.array(*[F.struct(F.lit(s).alias("side"), m[s].alias("team")) for s in SIDES])
    return matches.select("replay_id", F.inline(sides))


def split_sides(matches: DataFrame) -> DataFrame:
    """One row per match and side with the team's stats under common names."""
    t = F.col("team")
    return _side_entries(matches).select(
        "replay_id", "side", t["name"].alias("team_name"),
        t["stats"]["ball"]["possession_time"].alias("possession_time"),
        t["stats"]["ball"]["time_in_side"].alias("time_in_side"),
        F.coalesce(F.size(t["players"]), F.lit(0)).cast("int").alias("n_players"))


def _team_metric(team: Column, metric: str) -> Column:
    if metric in ("possession_time", "time_in_side"):
        return team["stats"]["ball"][metric].cast("double")
    total = F.aggregate(team["players"], F.lit(0).cast("bigint"),
                        lambda acc, p: acc + F.coalesce(p["stats"]["core"][metric].cast("bigint"), F.lit(0)))
    return F.coalesce(total, F.lit(0)).cast("double")


def compare_sides(matches: DataFrame, metrics: Sequence[str] = ("possession_time", "time_in_side", "goals",
                                                                "shots", "saves", "score")) -> DataFrame:
    """Per match and metric, the blue and orange values and their difference."""
    m = F.col("match")
    rows = F.array(*[F.struct(F.lit(x).alias("metric"), _team_metric(m["blue"], x).alias("blue"),
                              _team_metric(m["orange"], x).alias("orange")) for x in metrics])
    return matches.select("replay_id", F.inline(rows)).withColumn("diff", F.col("blue") - F.col("orange"))


WIDE_FIELDS = ["name", "car_id", "car_name", "score", "goals", "assists", "saves", "shots"]


def players_wide(matches: DataFrame, slots: int = 3) -> DataFrame:
    """One row per match and side, slot k's main fields in pK_ columns."""
    cols = []
    for k in range(1, slots + 1):
        p = F.get(F.col("team")["players"], k - 1)
        for f in WIDE_FIELDS:
            v = p[f] if f in ("name", "car_id", "car_name") else p["stats"]["core"][f]
            cols.append(v.alias(f"p{k}_{f}"))
    return _side_entries(matches).select("replay_id", "side", *cols)


def players_long(matches: DataFrame, slots: int = 3) -> DataFrame:
    """One row per player in the first ``slots`` places of each side."""
    exploded = _side_entries(matches).select(
        "replay_id", "side", F.posexplode(F.slice(F.col("team")["players"], 1, slots)).alias("_pos", "p"))
    p = F.col("p")
    return exploded.select(
        "replay_id", "side", (F.col("_pos") + 1).cast("int").alias("slot"),
        p["start_time"].alias("start_time"), p["end_time"].alias("end_time"), p["name"].alias("name"),
        p["car_id"].alias("car_id"), p["car_name"].alias("car_name"),
        *[p["stats"]["core"][s].alias(s) for s in CORE_STATS],
        *[p["stats"]["positioning"][s].alias(s) for s in POSITIONING_STATS],
        F.coalesce(p["stats"]["core"]["mvp"], F.lit(False)).alias("mvp"))


def counts_by_slot(players: DataFrame, value: str, slots: int = 3) -> DataFrame:
    """Per distinct non-null value, the player rows in each slot and their total."""
    per_slot = [F.count_if(F.col("slot") == k).alias(f"slot_{k}") for k in range(1, slots + 1)]
    out = players.filter(F.col(value).isNotNull()).groupBy(value).agg(*per_slot)
    total = sum((F.col(f"slot_{k}") for k in range(2, slots + 1)), F.col("slot_1"))
    return out.select(value, *[F.col(f"slot_{k}").cast("bigint") for k in range(1, slots + 1)],
                      total.cast("bigint").alias("total"))


def top_by_total(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the greatest total (ties by key), with a position.
    Spark plans the sort with a limit as a distributed top-k."""
    top = counts.orderBy(F.col("total").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col(key).asc())  # over at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("position"), *counts.columns)


# ---------------------------------------------------------------- statistics


def correlation_pairs(df: DataFrame, variables: Sequence[tuple[str, Column]]) -> DataFrame:
    """Pearson r for every pair (a, b), a before b, over the rows where both are
    present and not NaN; null if fewer than two such rows or either variable is
    constant there.  Each row contributes one entry per pair to a grouped
    aggregate of co-moments, which Spark combines map-side before the shuffle,
    so only one partial row per pair and task crosses the network."""
    names = [n for n, _ in variables]
    k = len(names)
    values = F.array(*[F.when(~F.isnan(c.cast("double")), c.cast("double")) for _, c in variables])
    pair_codes = F.array(*[F.lit(i * k + j) for i in range(k) for j in range(i + 1, k)])
    long = df.select(values.alias("_v")).select("_v", F.explode(pair_codes).alias("_o")).select(
        "_o", F.element_at("_v", (F.col("_o") / k).cast("int") + 1).alias("x"),
        F.element_at("_v", (F.col("_o") % k).cast("int") + 1).alias("y"))
    agg = long.groupBy("_o").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    name_list = F.array(*[F.lit(n) for n in names])
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    return agg.select(F.element_at(name_list, (F.col("_o") / k).cast("int") + 1).alias("a"),
                      F.element_at(name_list, (F.col("_o") % k).cast("int") + 1).alias("b"),
                      r.alias("r"), F.col("n").cast("bigint").alias("n"), "_o")


def player_stat_correlation(players: DataFrame) -> DataFrame:
    """Pairwise Pearson r of the core and positioning statistics and mvp (as 1.0/0.0)."""
    variables = [(s, F.col(s)) for s in CORE_STATS + POSITIONING_STATS]
    variables.append(("mvp", F.when(F.col("mvp"), 1.0).otherwise(0.0)))
    return correlation_pairs(players, variables).drop("_o")

