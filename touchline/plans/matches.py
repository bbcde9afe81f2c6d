"""Preparation of the results feed and the per-side statistics into warehouse match rows.

The results feed delivers a fixture more than once (repeats, later corrections, late arrivals).
Every job here first keeps each fixture's latest delivery, then:

* splits the kickoff text into the local date and wall-clock time, never shifting by the offset;
* numbers each league season's fixtures in kickoff order and cuts them into matchdays of ten, so a
  postponed match changes matchday (numbered date by date, so even a season holding a large share
  of the feed is never sorted in one task);
* assigns each match a referee uniformly with replacement, repeatably for a seed;
* splits matches into the initial load (matchday below 30) and the later batch.

The per-side statistics are stacked into one row per side, counts zero-filled and possession parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import draws
from touchline.functions import text as tx
from touchline.operators.dedup import keep_latest
from touchline.operators.ordinal import ordinal_within
from touchline.sources.tables import read_table

INITIAL, LATER = "initial", "later"
SPLIT_MATCHDAY = 30  # matchdays below this go to the initial load
FIXTURES_PER_MATCHDAY = 10

STAT_COUNT_COLUMNS = (
    "shots_on_goal",
    "total_shots",
    "fouls",
    "corner_kicks",
    "offsides",
    "yellow_cards",
    "red_cards",
)


def latest_results(results: DataFrame) -> DataFrame:
    """One row per fixture_id: its delivery with the latest ``ingested_at``."""
    return keep_latest(results, ["fixture_id"], "ingested_at")


def with_kickoff(results: DataFrame) -> DataFrame:
    return results.withColumn("match_date", tx.kickoff_date("fixture_date")).withColumn(
        "match_time", tx.kickoff_time("fixture_date")
    )


def kickoff_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's local kickoff date and ``HH:mm:ss`` time, as written in its text."""
    results = read_table(spark, tables_dir, "fixture_results")
    return with_kickoff(results).select("fixture_id", "ingested_at", "match_date", "match_time")


def with_matchday(latest: DataFrame) -> DataFrame:
    """Add ``position`` (1-based kickoff order within the league season) and ``matchday_number``.

    The order is kickoff date, time, then fixture id; positions are numbered date by date (see
    :func:`touchline.operators.ordinal.ordinal_within`), so no task sorts a whole season.
    """
    ordered = ordinal_within(
        with_kickoff(latest), ["league_id", "season"], "match_date", ["match_time", "fixture_id"]
    )
    return ordered.withColumn(
        "matchday_number",
        ((F.col("position") - 1) / F.lit(FIXTURES_PER_MATCHDAY)).cast("int") + F.lit(1),
    )


def matchday_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kickoff position and matchday of every fixture within its league season."""
    latest = latest_results(read_table(spark, tables_dir, "fixture_results"))
    return with_matchday(latest).select("fixture_id", "league_id", "season", "position", "matchday_number")


def load_part(matchday: F.Column) -> F.Column:
    return F.when(matchday < SPLIT_MATCHDAY, F.lit(INITIAL)).when(matchday.isNotNull(), F.lit(LATER))


def referee_for(match_id: F.Column, n_referees: int, seed: int) -> F.Column:
    """A referee id drawn uniformly from 0..n-1 for each match, repeatably for ``seed``."""
    return draws.uniform_index(draws.uniform(seed, "referee", match_id), n_referees)


def prepared_matches(results: DataFrame, n_referees: int, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Warehouse match rows of the latest deliveries, with team names kept for staging files."""
    m = with_matchday(latest_results(results))
    return m.select(
        F.col("fixture_id").alias("match_id"),
        "league_id",
        "season",
        "match_date",
        "match_time",
        "home_team_id",
        "home_team_name",
        "away_team_id",
        "away_team_name",
        F.col("goals_home").alias("home_team_goals"),
        F.col("goals_away").alias("away_team_goals"),
        referee_for(F.col("fixture_id"), n_referees, seed).alias("referee_id"),
        "matchday_number",
        load_part(F.col("matchday_number")).alias("load_part"),
    )


PREPARED_MATCH_COLUMNS = (
    "match_id",
    "league_id",
    "season",
    "match_date",
    "match_time",
    "home_team_id",
    "away_team_id",
    "home_team_goals",
    "away_team_goals",
    "referee_id",
    "matchday_number",
    "load_part",
)


def _referee_count(spark: SparkSession, tables_dir: str) -> int:
    return read_table(spark, tables_dir, "referee_sheet").count()


def referee_assignment(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """How many matches each referee was drawn for."""
    n = _referee_count(spark, tables_dir)
    fixtures = read_table(spark, tables_dir, "fixture_results").select("fixture_id").distinct()
    return (
        fixtures.select(referee_for(F.col("fixture_id"), n, seed).alias("referee_id"))
        .groupBy("referee_id")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


# ---------------------------------------------------------------------------------------------
# Per-side statistics


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed({f"{side}_team_id": "team_id", f"{side}_team_name": "team_name"}).withColumn(
        "is_home", F.lit(side == "home")
    )


def stacked_side_stats(home: DataFrame, away: DataFrame) -> DataFrame:
    """Home and away rows stacked by column name with an ``is_home`` flag, repeats kept."""
    return _side(home, "home").unionByName(_side(away, "away"))


def team_stats_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides' statistic rows stacked, each with its fixture's matchday."""
    stacked = stacked_side_stats(
        read_table(spark, tables_dir, "home_team_stats"), read_table(spark, tables_dir, "away_team_stats")
    )
    days = matchday_numbers(spark, tables_dir).select("fixture_id", "matchday_number")
    return stacked.join(days, "fixture_id", "left").select(
        "fixture_id",
        "team_id",
        "team_name",
        "is_home",
        *STAT_COUNT_COLUMNS[:5],
        "ball_possession",
        *STAT_COUNT_COLUMNS[5:],
        "expected_goals",
        "matchday_number",
    )


def prepared_side_stats(home: DataFrame, away: DataFrame) -> DataFrame:
    """One row per side row: counts zero-filled and possession as an integer."""
    stacked = stacked_side_stats(home, away)
    stacked = stacked.fillna(0, subset=list(STAT_COUNT_COLUMNS))
    possession = tx.percent_by_suffix(F.col("ball_possession"), trim=True, signed=True).value
    return stacked.select(
        F.col("fixture_id").alias("match_id"),
        F.col("team_id").alias("club_id"),
        "is_home",
        *STAT_COUNT_COLUMNS[:5],
        possession.alias("ball_possession"),
        *STAT_COUNT_COLUMNS[5:],
        "expected_goals",
        F.col("team_name"),
        F.col("ball_possession").alias("ball_possession_text"),
    )


def prepared_team_stats(home: DataFrame, away: DataFrame, matches: DataFrame) -> DataFrame:
    """Warehouse rows of the side rows: prepared statistics with the matchday attached.

    ``matches`` are prepared matches; a fixture missing there leaves matchday and load part NULL.
    """
    days = matches.select("match_id", "matchday_number", "load_part")
    return prepared_side_stats(home, away).join(days, "match_id", "left")


SIDE_STAT_COLUMNS = (
    "match_id",
    "club_id",
    "is_home",
    *STAT_COUNT_COLUMNS[:5],
    "ball_possession",
    *STAT_COUNT_COLUMNS[5:],
    "expected_goals",
)
PREPARED_TEAM_STAT_COLUMNS = (*SIDE_STAT_COLUMNS, "matchday_number", "load_part")


def _parts_of(df: DataFrame, entity: str) -> DataFrame:
    return df.select(
        F.lit(entity).alias("entity"), F.coalesce(F.col("load_part"), F.lit("none")).alias("load_part")
    )


def season_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared matches and team-stat rows per load part (``none`` for rows with no matchday)."""
    n = _referee_count(spark, tables_dir)
    matches = prepared_matches(read_table(spark, tables_dir, "fixture_results"), n)
    stats = prepared_team_stats(
        read_table(spark, tables_dir, "home_team_stats"), read_table(spark, tables_dir, "away_team_stats"), matches
    )
    return (
        _parts_of(matches, "matches")
        .unionByName(_parts_of(stats, "team_stats"))
        .groupBy("entity", "load_part")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
