"""Runnable match-record jobs over landed listing pages and API payloads.

``compile_match_payloads`` writes the decoded nested match table and the
reject table below the work root; later jobs, in any session, read the
written table instead of decoding again.  A later compile merges newly
landed fetches into the written table, keeping the latest usable one per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.plans import matches as mp
from sparkwright.plans import mvp
from sparkwright.sources.files import nested_as_json, read_csv, write_csv
from sparkwright.session import (
    apply_session_defaults, current_version, input_version, new_version_dir, publish, read_table, source_tag)

INPUTS = ("listing_pages", "match_payloads")
# The leaf paths found in each compiled version; a version never changes.
_PATHS: dict[str, dict[str, set[str]]] = {}


def _links(spark: SparkSession, root: str) -> DataFrame:
    apply_session_defaults(spark)
    return mp.replay_links(read_table(spark, root, "listing_pages"))


def compile_matches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Decode and write the matches and rejects; returns both as written.

    Each compile writes a new version folder; a later compile
    decodes only the fetches the previous version had not seen and merges them
    into its matches, so the table a reader holds is never overwritten."""
    out = _compile(spark, root)
    return spark.read.parquet(f"{out}/matches"), spark.read.parquet(f"{out}/rejects")


def _compile(spark: SparkSession, root: str) -> str:
    """Write a new version of the compiled tables and return its folder."""
    apply_session_defaults(spark)
    earlier_path = current_version(spark, "matches", source_tag(root))
    earlier = spark.read.parquet(f"{earlier_path}/matches") if earlier_path else None
    seen = spark.read.parquet(f"{earlier_path}/seen") if earlier_path else None
    version = input_version(spark, root, *INPUTS)
    links = _links(spark, root)
    payloads = read_table(spark, root, "match_payloads")
    matches, _rejects = mp.compile_matches(links, payloads, earlier, seen)
    out = new_version_dir(spark, version, "matches", source_tag(root))
    matches.write.parquet(f"{out}/matches")
    # The fetches this version covers, so the next compile decodes only new ones.
    mp.fetch_keys(payloads.join(mp.listed_ids(links), "replay_id", "left_semi")).write.parquet(f"{out}/seen")
    written = spark.read.parquet(f"{out}/matches")
    mp.rejects_for(links, payloads, written).write.parquet(f"{out}/rejects")
    publish(spark, out)
    return out


def _compiled(spark: SparkSession, root: str) -> str:
    """The folder compiled from the input files as they are now, compiled first if there is none."""
    apply_session_defaults(spark)
    version = input_version(spark, root, *INPUTS)
    return current_version(spark, "matches", source_tag(root), version=version) or _compile(spark, root)


def _matches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{_compiled(spark, root)}/matches")


def _batch_paths(spark: SparkSession, root: str) -> dict[str, set[str]]:
    """Leaf paths per batch of the compiled matches, found once per compiled
    version: the scan parses every body, so it is not repeated per job."""
    folder = _compiled(spark, root)
    if folder not in _PATHS:
        _PATHS[folder] = mp.batch_paths(spark.read.parquet(f"{folder}/matches"))
    return _PATHS[folder]


def _all_paths(spark: SparkSession, root: str) -> set[str]:
    return set().union(*_batch_paths(spark, root).values())


def _flat(spark: SparkSession, root: str, scalars_only: bool = False) -> DataFrame:
    return mp.flatten_matches(_matches(spark, root), _all_paths(spark, root), scalars_only)


def extract_replay_links(spark: SparkSession, root: str) -> DataFrame:
    """(page_id, pos, replay_id): one row per replay anchor of the landed listing pages."""
    return _links(spark, root)


def compile_match_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Compile (or recompile, merging the previous version) the matches; one summary row per match."""
    return mp.match_summary(compile_matches(spark, root)[0])


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Listed replay ids without a usable fetch, with the reason."""
    return spark.read.parquet(f"{_compiled(spark, root)}/rejects")


def match_schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Leaf paths present in only one of the early and late batches of match records."""
    return mp.schema_diff(_matches(spark, root), _batch_paths(spark, root))


def flatten_matches(spark: SparkSession, root: str) -> DataFrame:
    """The flat match table: one column per field the bodies hold, player lists as arrays."""
    return _flat(spark, root)


def clean_and_combine_matches(spark: SparkSession, root: str) -> DataFrame:
    """Early and late batches cleaned separately (fill, then drop incomplete rows) and appended by name."""
    return mp.clean_match_batches(_matches(spark, root), _batch_paths(spark, root))


def match_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per scalar column of the flat table."""
    return mp.null_profile(_flat(spark, root, scalars_only=True))


def match_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-null count of every column of the flat table, with its row count."""
    return mp.table_profile(_flat(spark, root))


def export_matches_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the flat matches as CSV (nested columns as JSON text) and return
    the rows read back from it.  Once fully written, a snapshot is the current
    one in place of the one before."""
    flat = nested_as_json(_flat(spark, root))
    version = input_version(spark, root, "listing_pages", "match_payloads")
    folder = new_version_dir(spark, version, "match-snapshot", source_tag(root))
    write_csv(flat, f"{folder}/files")
    publish(spark, folder)
    return read_csv(spark, f"{folder}/files", flat.schema)


def split_sides(spark: SparkSession, root: str) -> DataFrame:
    """One row per match and side with the team's statistics under common names."""
    return mp.split_sides(_matches(spark, root))


def compare_sides(spark: SparkSession, root: str) -> DataFrame:
    """Per match and metric, the two teams' values and their difference."""
    return mp.compare_sides(_matches(spark, root))


def players_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per match and side with the first three players in slot-prefixed columns."""
    return mp.players_wide(_matches(spark, root))


def players_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per player in the first three slots of each side."""
    return mp.players_long(_matches(spark, root))


def car_counts_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """How often each car is used in each player slot."""
    return mp.counts_by_slot(mp.players_long(_matches(spark, root)), "car_name")


def top_participants(spark: SparkSession, root: str) -> DataFrame:
    """The ten player names with the most appearances, with per-slot counts."""
    counts = mp.counts_by_slot(mp.players_long(_matches(spark, root)), "name")
    return mp.top_by_total(counts, "name", 10)


def predict_mvp(spark: SparkSession, root: str) -> DataFrame:
    """Score every player row for being named most valuable player, by a forest learned from seven matches in ten."""
    return mvp.predict_mvp(players_long(spark, root))


def player_stat_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between every pair of the 34 player statistics and the mvp flag."""
    return mp.player_stat_correlation(mp.players_long(_matches(spark, root)))

