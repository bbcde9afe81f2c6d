"""Whole-season flows: prepare the feeds, stage them as CSV, load initially, then incrementally.

``prepare_matches`` and ``prepare_team_match_stats`` write the prepared rows into a staging root
as headed CSV (``main/`` for the initial part, ``additional/`` for the later part) and load the
initial part, validated first. The end-to-end jobs then read the later part back with the fixed
schema and route it insert-only against the loaded table; the result must equal a one-shot load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import draws
from touchline.plans import loads
from touchline.plans import matches as mt
from touchline.plans import staging as st
from touchline.plans.warehouse import MATCHES, TEAM_MATCH_STATS
from touchline.runtime import materialize, new_run_dir
from touchline.sources.staged_csv import ADDITIONAL, MAIN, read_staging, write_staging
from touchline.sources.tables import STAGED_MATCH_FIELDS, STAGED_TEAM_STAT_FIELDS, read_table


def _staged_match_text(prepared: DataFrame) -> DataFrame:
    """Prepared matches in the staged file layout, as text."""
    return prepared.select(
        F.col("match_id").alias("fixture_id"),
        "home_team_id",
        "home_team_name",
        "away_team_id",
        "away_team_name",
        F.col("home_team_goals").alias("goals_home"),
        F.col("away_team_goals").alias("goals_away"),
        F.date_format("match_date", "yyyy-MM-dd").alias("match_date"),
        "match_time",
        "matchday_number",
        "referee_id",
        "load_part",
    )


def _staged_stat_text(prepared: DataFrame) -> DataFrame:
    """Prepared team stats in the staged file layout; possession goes back to ``NN%`` text."""
    return prepared.select(
        F.col("match_id").alias("fixture_id"),
        F.col("club_id").alias("team_id"),
        "team_name",
        *mt.STAT_COUNT_COLUMNS[:5],
        F.concat(F.col("ball_possession").cast("string"), F.lit("%")).alias("ball_possession"),
        *mt.STAT_COUNT_COLUMNS[5:],
        "expected_goals",
        F.when(F.col("is_home"), F.lit("1")).otherwise(F.lit("0")).alias("is_home"),
        "matchday_number",
        "load_part",
    )


def stage_parts(df: DataFrame, root: str, fields: tuple[str, ...]) -> None:
    """Write the initial part to ``main/`` and the later part to ``additional/``."""
    write_staging(df.where(F.col("load_part") == mt.INITIAL), root, MAIN, fields)
    write_staging(df.where(F.col("load_part") == mt.LATER), root, ADDITIONAL, fields)


def _prepared_matches(spark: SparkSession, tables_dir: str, seed: int, root: str) -> DataFrame:
    n = st.referee_count(spark, tables_dir)
    prepared = mt.prepared_matches(read_table(spark, tables_dir, "fixture_results"), n, seed)
    return materialize(prepared, f"{root}/_prepared/matches")


def _prepared_team_stats(spark: SparkSession, tables_dir: str, matches: DataFrame, root: str) -> DataFrame:
    prepared = mt.prepared_team_stats(
        read_table(spark, tables_dir, "home_team_stats"),
        read_table(spark, tables_dir, "away_team_stats"),
        matches,
    )
    return materialize(prepared, f"{root}/_prepared/team_stats")


def _load_initial_matches(spark: SparkSession, staging_root: str, n_referees: int, root: str) -> None:
    typed = st.typed_matches(read_staging(spark, staging_root, STAGED_MATCH_FIELDS, MAIN))
    violations, written = loads.initial_load_matches_into(spark, typed, n_referees, root)
    if not written:
        raise loads.LoadRejected("matches", violations.count(), f"{root}/_validation/matches")


def _load_initial_team_stats(spark: SparkSession, staging_root: str, root: str) -> None:
    typed = st.typed_team_stats(read_staging(spark, staging_root, STAGED_TEAM_STAT_FIELDS, MAIN))
    violations, written = loads.initial_load_team_stats_into(spark, typed, root)
    if not written:
        raise loads.LoadRejected(
            "team_match_stats", violations.count(), f"{root}/_validation/team_match_stats"
        )


def prepare_matches(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Prepared match rows; the parts are staged as CSV and the initial part loaded after validation."""
    root = new_run_dir(spark, "prepare_matches")
    prepared = _prepared_matches(spark, tables_dir, seed, root)
    stage_parts(_staged_match_text(prepared), f"{root}/staging/matches", STAGED_MATCH_FIELDS)
    _load_initial_matches(spark, f"{root}/staging/matches", st.referee_count(spark, tables_dir), root)
    return prepared.select(*mt.PREPARED_MATCH_COLUMNS)


def prepare_team_match_stats(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Prepared team-stat rows; parts staged as CSV and the initial part loaded after validation."""
    root = new_run_dir(spark, "prepare_team_match_stats")
    matches = _prepared_matches(spark, tables_dir, seed, root)
    prepared = _prepared_team_stats(spark, tables_dir, matches, root)
    stage_parts(_staged_stat_text(prepared), f"{root}/staging/team_stats", STAGED_TEAM_STAT_FIELDS)
    _load_initial_team_stats(spark, f"{root}/staging/team_stats", root)
    return prepared.select(*mt.PREPARED_TEAM_STAT_COLUMNS)


def export_staging_csv(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Stage prepared matches and team stats as CSV; report the files and rows read back per folder."""
    root = new_run_dir(spark, "export_staging_csv")
    matches = _prepared_matches(spark, tables_dir, seed, root)
    stats = _prepared_team_stats(spark, tables_dir, matches, root)
    stage_parts(_staged_match_text(matches), f"{root}/staging/matches", STAGED_MATCH_FIELDS)
    stage_parts(_staged_stat_text(stats), f"{root}/staging/team_stats", STAGED_TEAM_STAT_FIELDS)
    parts = []
    for entity, fields in (("matches", STAGED_MATCH_FIELDS), ("team_stats", STAGED_TEAM_STAT_FIELDS)):
        back = read_staging(spark, f"{root}/staging/{entity}", fields)
        parts.append(
            back.select(
                F.lit(entity).alias("entity"),
                F.substring_index("source_file", "/", 1).alias("folder"),
                "source_file",
            )
        )
    both = parts[0].unionByName(parts[1])
    return both.groupBy("entity", "folder").agg(
        F.countDistinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def season_load_end_to_end(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Prepare, stage, load the initial part, then route the later part insert-only; the final table."""
    root = new_run_dir(spark, "season_load_end_to_end")
    n = st.referee_count(spark, tables_dir)
    prepared = _prepared_matches(spark, tables_dir, seed, root)
    staging_root = f"{root}/staging/matches"
    stage_parts(_staged_match_text(prepared), staging_root, STAGED_MATCH_FIELDS)
    _load_initial_matches(spark, staging_root, n, root)
    later = st.typed_matches(read_staging(spark, staging_root, STAGED_MATCH_FIELDS, ADDITIONAL))
    paths = loads.LoadPaths.under(root, "matches")
    loads.load_matches_batch(spark, later, paths, n)
    return loads.loaded_rows(spark, paths, MATCHES)


def team_stats_load_end_to_end(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """The team-stat flow end to end; rows of fixtures missing from the results are never loaded."""
    root = new_run_dir(spark, "team_stats_load_end_to_end")
    matches = _prepared_matches(spark, tables_dir, seed, root)
    prepared = _prepared_team_stats(spark, tables_dir, matches, root)
    staging_root = f"{root}/staging/team_stats"
    stage_parts(_staged_stat_text(prepared), staging_root, STAGED_TEAM_STAT_FIELDS)
    _load_initial_team_stats(spark, staging_root, root)
    later = st.typed_team_stats(read_staging(spark, staging_root, STAGED_TEAM_STAT_FIELDS, ADDITIONAL))
    paths = loads.LoadPaths.under(root, "team_match_stats")
    loads.load_team_stats_batch(spark, later, paths)
    return loads.loaded_rows(spark, paths, TEAM_MATCH_STATS)
