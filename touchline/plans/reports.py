"""Season reports over the prepared tables: standings, team statistics, squads and top players.

Results count with each fixture's latest delivery; a fixture with a missing goal is unplayed and
skipped. Every fixture contributes one row per club (home and away stacked), so standings and
head-to-head records are plain grouped aggregations. Rankings are windows partitioned by league
season (a bounded number of clubs); the top-k per position is a ``rank() <= k`` filter that Spark
plans as a partial per-task group limit before the shuffle, so a crowded position never sends all
its players to one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import draws
from touchline.functions import text as tx
from touchline.plans import matches as mt
from touchline.plans import players as pl
from touchline.operators.ordinal import ordinal_within
from touchline.plans.warehouse import ATTRIBUTES
from touchline.sources.tables import read_table

WIN_POINTS, DRAW_POINTS = 3, 1


def played_fixtures(results: DataFrame) -> DataFrame:
    """Latest deliveries with both goals present."""
    return mt.latest_results(results).dropna(subset=["goals_home", "goals_away"])


def club_results(played: DataFrame, *carried: str) -> DataFrame:
    """One row per (fixture, club) with goals for and against, and the ``carried`` columns."""
    cols = ["fixture_id", "league_id", "season", *carried]
    home = played.select(
        *cols,
        F.col("home_team_id").alias("club_id"),
        F.col("goals_home").alias("goals_for"),
        F.col("goals_away").alias("goals_against"),
    )
    away = played.select(
        *cols,
        F.col("away_team_id").alias("club_id"),
        F.col("goals_away").alias("goals_for"),
        F.col("goals_home").alias("goals_against"),
    )
    return home.unionByName(away)


def _tally(df: DataFrame, *keys: str) -> DataFrame:
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("played"),
        F.sum(F.when(won, 1).otherwise(0)).cast("bigint").alias("won"),
        F.sum(F.when(drawn, 1).otherwise(0)).cast("bigint").alias("drawn"),
        F.sum(F.when(~won & ~drawn, 1).otherwise(0)).cast("bigint").alias("lost"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    )


def club_totals(played: DataFrame) -> DataFrame:
    """Matches, wins, draws, losses and goals of each club per league season."""
    return _tally(club_results(played), "league_id", "season", "club_id")


def standings(results: DataFrame) -> DataFrame:
    """League table per league season, ranked by points, goal difference, goals scored."""
    return ranked(club_totals(played_fixtures(results)))


def ranked(totals: DataFrame) -> DataFrame:
    """The league tables that follow from :func:`club_totals`."""
    table = totals.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", (F.col("won") * WIN_POINTS + F.col("drawn") * DRAW_POINTS).cast("bigint")
    )
    order = Window.partitionBy("league_id", "season").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for")
    )
    return table.withColumn("position", F.rank().over(order)).select(
        "league_id",
        "season",
        "club_id",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
        "position",
    )


def report_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The league table of every league season."""
    return standings(read_table(spark, tables_dir, "fixture_results"))


def standings_by_matchday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative points, goal difference and position of every club after each matchday."""
    results = read_table(spark, tables_dir, "fixture_results")
    # Unplayed fixtures count for the numbering.
    played = mt.with_matchday(mt.latest_results(results)).dropna(subset=["goals_home", "goals_away"])
    per_club = club_results(played, "matchday_number")
    per_day = per_club.groupBy("league_id", "season", "club_id", "matchday_number").agg(
        F.count(F.lit(1)).alias("_played"),
        F.sum(
            F.when(F.col("goals_for") > F.col("goals_against"), WIN_POINTS)
            .when(F.col("goals_for") == F.col("goals_against"), DRAW_POINTS)
            .otherwise(0)
        ).alias("_points"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("_gd"),
        F.sum("goals_for").alias("_gf"),
    )
    season_clubs = per_day.select("league_id", "season", "club_id").distinct()
    last_day = per_day.groupBy("league_id", "season").agg(F.max("matchday_number").alias("_last"))
    grid = season_clubs.join(last_day, ["league_id", "season"]).select(
        "league_id", "season", "club_id", F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("matchday_number")
    )
    filled = grid.join(per_day, ["league_id", "season", "club_id", "matchday_number"], "left").fillna(
        0, subset=["_played", "_points", "_gd", "_gf"]
    )
    running = Window.partitionBy("league_id", "season", "club_id").orderBy("matchday_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = filled.select(
        "league_id",
        "season",
        "club_id",
        "matchday_number",
        F.sum("_played").over(running).cast("bigint").alias("played"),
        F.sum("_points").over(running).cast("bigint").alias("points"),
        F.sum("_gd").over(running).cast("bigint").alias("goal_difference"),
        F.sum("_gf").over(running).cast("bigint").alias("_goals_for"),
    )
    order = Window.partitionBy("league_id", "season", "matchday_number").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("_goals_for")
    )
    return cum.withColumn("position", F.rank().over(order)).drop("_goals_for")


def home_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home win, draw and away win shares and mean goals per side, per league season."""
    played = played_fixtures(read_table(spark, tables_dir, "fixture_results"))
    n = F.count(F.lit(1))
    return played.groupBy("league_id", "season").agg(
        n.alias("matches"),
        (F.sum(F.when(F.col("goals_home") > F.col("goals_away"), 1).otherwise(0)) / n).alias("home_win_share"),
        (F.sum(F.when(F.col("goals_home") == F.col("goals_away"), 1).otherwise(0)) / n).alias("draw_share"),
        (F.sum(F.when(F.col("goals_home") < F.col("goals_away"), 1).otherwise(0)) / n).alias("away_win_share"),
        F.avg("goals_home").alias("mean_home_goals"),
        F.avg("goals_away").alias("mean_away_goals"),
    )


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time record of every pair of clubs that met, the smaller id first."""
    played = played_fixtures(read_table(spark, tables_dir, "fixture_results"))
    a_home = F.col("home_team_id") < F.col("away_team_id")
    pairs = played.select(
        F.least("home_team_id", "away_team_id").alias("club_a"),
        F.greatest("home_team_id", "away_team_id").alias("club_b"),
        F.when(a_home, F.col("goals_home")).otherwise(F.col("goals_away")).alias("a_goals"),
        F.when(a_home, F.col("goals_away")).otherwise(F.col("goals_home")).alias("b_goals"),
    )
    return pairs.groupBy("club_a", "club_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.sum(F.when(F.col("a_goals") > F.col("b_goals"), 1).otherwise(0)).cast("bigint").alias("a_wins"),
        F.sum(F.when(F.col("a_goals") < F.col("b_goals"), 1).otherwise(0)).cast("bigint").alias("b_wins"),
        F.sum(F.when(F.col("a_goals") == F.col("b_goals"), 1).otherwise(0)).cast("bigint").alias("draws"),
        F.sum("a_goals").cast("bigint").alias("a_goals"),
        F.sum("b_goals").cast("bigint").alias("b_goals"),
    )


def expected_goals_vs_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club season: expected goals against goals scored, over fixtures that have both."""
    played = played_fixtures(read_table(spark, tables_dir, "fixture_results"))
    sides = mt.stacked_side_stats(
        read_table(spark, tables_dir, "home_team_stats"), read_table(spark, tables_dir, "away_team_stats")
    ).distinct()
    xg = (
        sides.where(F.col("expected_goals").isNotNull())
        .groupBy("fixture_id", F.col("team_id").alias("club_id"))
        .agg(F.avg("expected_goals").alias("_xg"))
    )
    goals = club_results(played).select("fixture_id", "season", "club_id", "goals_for")
    both = xg.join(goals, ["fixture_id", "club_id"], "inner")
    return (
        both.groupBy("club_id", "season")
        .agg(
            F.count(F.lit(1)).alias("fixtures"),
            F.sum("_xg").alias("xg"),
            F.sum("goals_for").cast("bigint").alias("goals"),
        )
        .withColumn("difference", F.col("goals") - F.col("xg"))
    )


def _season_stat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared team-stat rows, exact repeats removed, of fixtures in the results, with the season."""
    latest = mt.latest_results(read_table(spark, tables_dir, "fixture_results"))
    seasons = latest.select(F.col("fixture_id").alias("match_id"), "season")
    return _distinct_side_stats(spark, tables_dir).join(seasons, "match_id", "inner")


def _distinct_side_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared statistics of every side, exact repeats removed."""
    home, away = (read_table(spark, tables_dir, f"{side}_team_stats") for side in ("home", "away"))
    return mt.prepared_side_stats(home, away).select(*mt.SIDE_STAT_COLUMNS).distinct()


def discipline_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club season: fouls, yellow and red cards, and cards per match."""
    rows = _season_stat_rows(spark, tables_dir)
    return (
        rows.groupBy("club_id", "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("fouls").cast("bigint").alias("fouls"),
            F.sum("yellow_cards").cast("bigint").alias("yellow_cards"),
            F.sum("red_cards").cast("bigint").alias("red_cards"),
        )
        .withColumn("cards_per_match", (F.col("yellow_cards") + F.col("red_cards")) / F.col("matches"))
    )


def report_team_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club season and venue (home, away, all): totals and mean possession and expected goals."""
    rows = _season_stat_rows(spark, tables_dir)
    venue = F.when(F.col("is_home"), F.lit("home")).otherwise(F.lit("away"))
    # Each row counts for its own venue and for "all": one grouping pass instead of a rollup join.
    exploded = rows.withColumn("venue", F.explode(F.array(venue, F.lit("all"))))
    sums = [
        F.sum(c).cast("bigint").alias(c)
        for c in ("shots_on_goal", "total_shots", "fouls", "corner_kicks", "yellow_cards", "red_cards")
    ]
    return exploded.groupBy("club_id", "season", "venue").agg(
        F.count(F.lit(1)).alias("matches"),
        *sums,
        F.avg("ball_possession").alias("avg_possession"),
        F.avg("expected_goals").alias("avg_expected_goals"),
    )


def report_top_players(spark: SparkSession, tables_dir: str, k: int = 5, league: str = pl.DEFAULT_LEAGUE) -> DataFrame:
    """The k best players per main position by the mean of their six attributes; ties at the cut kept."""
    resolved = pl.resolved_league_cards(
        read_table(spark, tables_dir, "player_cards"), read_table(spark, tables_dir, "club_directory"), league
    )
    total = None
    for a in ATTRIBUTES:
        total = F.col(a) if total is None else total + F.col(a)
    scored = resolved.withColumn("score", total / F.lit(float(len(ATTRIBUTES)))).where(F.col("score").isNotNull())
    order = Window.partitionBy("main_position").orderBy(F.desc("score"))
    return (
        scored.withColumn("rank", F.rank().over(order))
        .where(F.col("rank") <= k)
        .select("main_position", "row_seq", "club_id", "name", "score", "rank")
    )


def report_squads(
    spark: SparkSession,
    tables_dir: str,
    league: str = pl.DEFAULT_LEAGUE,
    seed: int = draws.DEFAULT_SEED,
    as_of: _dt.date = draws.DEFAULT_AS_OF,
) -> DataFrame:
    """Per club: squad size, mean height, total market value, mean age, manager and stadium names."""
    clubs = read_table(spark, tables_dir, "club_directory")
    players = pl.described_players(
        read_table(spark, tables_dir, "player_cards"),
        clubs,
        read_table(spark, tables_dir, "player_values"),
        league,
        seed,
        as_of,
    )
    age = F.floor(F.months_between(F.lit(as_of), F.col("birth_date")) / F.lit(12))
    squads = players.groupBy("club_id").agg(
        F.count(F.lit(1)).alias("squad_size"),
        F.avg("height_cm").alias("mean_height"),
        F.sum("market_value").alias("total_value_m_eur"),
        F.avg(age).alias("mean_age"),
    )
    # The sheets name their club, so the names need no keys: one of each per club name.
    given, _ = tx.split_first_space(F.col("manager"))
    managers = read_table(spark, tables_dir, "manager_sheet").groupBy("club").agg(F.min(given).alias("manager_name"))
    stadiums = read_table(spark, tables_dir, "stadium_sheet").groupBy("club").agg(F.min("stadium_name").alias("stadium_name"))
    names = (
        clubs.select("club_id", F.col("club_name").alias("club"))
        .join(managers, "club", "left")
        .join(stadiums, "club", "left")
        .groupBy("club_id")
        .agg(F.min("manager_name").alias("manager_name"), F.min("stadium_name").alias("stadium_name"))
    )
    return squads.join(names, "club_id", "left").select(
        "club_id", "squad_size", "mean_height", "total_value_m_eur", "mean_age", "manager_name", "stadium_name"
    )


FORM_LENGTH = 5


def club_form_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each club's form after every played fixture of its league season.

    ``form`` holds the results (W, D, L) of the club's last five played fixtures in kickoff order,
    oldest first, and ``form_points`` their points; ``games`` counts the club's played fixtures so
    far. Fixtures are numbered per club with the bucketed ordinal, and each result is sent to the
    five positions whose form it belongs to by an equi-join on (club, position), so no task ever
    sorts one club's whole history.
    """
    latest = mt.with_kickoff(played_fixtures(read_table(spark, tables_dir, "fixture_results")))
    rows = club_results(latest, "match_date", "match_time")
    letter = (
        F.when(F.col("goals_for") > F.col("goals_against"), F.lit("W"))
        .when(F.col("goals_for") == F.col("goals_against"), F.lit("D"))
        .otherwise(F.lit("L"))
    )
    points = (
        F.when(F.col("goals_for") > F.col("goals_against"), WIN_POINTS)
        .when(F.col("goals_for") == F.col("goals_against"), DRAW_POINTS)
        .otherwise(0)
    )
    club = ["league_id", "season", "club_id"]
    numbered = ordinal_within(rows, club, "match_date", ["match_time", "fixture_id"], "games").withColumn(
        "_result", letter
    ).withColumn("_points", points)
    # A result counts towards the form at its own position and the next FORM_LENGTH - 1 positions.
    contributions = numbered.select(
        *club,
        F.explode(F.sequence(F.lit(0), F.lit(FORM_LENGTH - 1))).alias("_age"),
        F.col("games").alias("_from"),
        "_result",
        "_points",
    ).withColumn("games", F.col("_from") + F.col("_age"))
    gathered = contributions.groupBy(*club, "games").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_from"), F.col("_result")))).alias("_recent"),
        F.sum("_points").cast("bigint").alias("form_points"),
    )
    return numbered.select(*club, "fixture_id", "match_date", "games").join(gathered, [*club, "games"]).select(
        *club,
        "fixture_id",
        "match_date",
        F.col("games").cast("int").alias("games"),
        F.array_join(F.transform("_recent", lambda r: r["_result"]), "").alias("form"),
        "form_points",
    )


def referee_workload_by_season(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Matches per referee and league season in the prepared matches, and how they spread over clubs.

    ``clubs`` counts the distinct clubs a referee saw; ``busiest_club_matches`` is the most matches
    the referee had with any one club.
    """
    n = read_table(spark, tables_dir, "referee_sheet").count()
    matches = mt.prepared_matches(read_table(spark, tables_dir, "fixture_results"), n, seed)
    keys = ["referee_id", "league_id", "season"]
    per_club = (
        matches.select(*keys, F.col("home_team_id").alias("club_id"))
        .unionByName(matches.select(*keys, F.col("away_team_id").alias("club_id")))
        .groupBy(*keys, "club_id")
        .agg(F.count(F.lit(1)).alias("_with_club"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("clubs"), F.max("_with_club").alias("busiest_club_matches"))
    )
    totals = matches.groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
    return totals.join(per_club, keys).select(*keys, "matches", "clubs", "busiest_club_matches")


def player_value_by_position(
    spark: SparkSession,
    tables_dir: str,
    league: str = pl.DEFAULT_LEAGUE,
    seed: int = draws.DEFAULT_SEED,
    accuracy: int = 10000,
) -> DataFrame:
    """Market value per club and position of the chosen league's resolved players.

    ``listed_players`` counts players with a listed value; ``total_value`` sums listed and invented
    values; ``median_value`` is an approximate median (rank error at most 1/accuracy) computed with a
    mergeable sketch, so a crowded club never gathers its values in one task.
    """
    resolved = pl.with_name_parts(
        pl.resolved_league_cards(
            read_table(spark, tables_dir, "player_cards"), read_table(spark, tables_dir, "club_directory"), league
        )
    )
    valued = pl.with_market_value(resolved, read_table(spark, tables_dir, "player_values"), seed)
    return valued.groupBy("club_id", "main_position").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum(F.when(F.col("value_source") == "listed", 1).otherwise(0)).cast("bigint").alias("listed_players"),
        F.sum("market_value").alias("total_value"),
        F.percentile_approx("market_value", 0.5, accuracy).alias("median_value"),
    )


SHORT_REST_DAYS = 3
# Possession bands of the possession report: (label, lowest value, highest value), inclusive.
POSSESSION_BANDS = (("0-39", 0, 39), ("40-49", 40, 49), ("50-59", 50, 59), ("60-100", 60, 100))


def fixture_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rest between a club's consecutive fixtures, per club and league season.

    Over the latest deliveries (played or not), in kickoff order: ``fixtures`` counts the club's
    fixtures, ``min_rest_days`` and ``avg_rest_days`` describe the days since its previous fixture,
    and ``short_rests`` counts fixtures played within three days of the previous one.
    """
    latest = mt.with_kickoff(mt.latest_results(read_table(spark, tables_dir, "fixture_results")))
    cols = ["fixture_id", "league_id", "season", "match_date", "match_time"]
    sides = latest.select(*cols, F.col("home_team_id").alias("club_id")).unionByName(
        latest.select(*cols, F.col("away_team_id").alias("club_id"))
    )
    club = ["league_id", "season", "club_id"]
    # Each fixture meets the club's previous one by an equi-join on position, not a per-club window.
    numbered = ordinal_within(sides, club, "match_date", ["match_time", "fixture_id"], "_pos")
    previous = numbered.select(*club, (F.col("_pos") + 1).alias("_pos"), F.col("match_date").alias("_prev_date"))
    rested = numbered.join(previous, [*club, "_pos"], "left").withColumn(
        "_rest", F.datediff(F.col("match_date"), F.col("_prev_date"))
    )
    return rested.groupBy("league_id", "season", "club_id").agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.min("_rest").alias("min_rest_days"),
        F.avg("_rest").alias("avg_rest_days"),
        F.sum(F.when(F.col("_rest") < SHORT_REST_DAYS, 1).otherwise(0)).cast("bigint").alias("short_rests"),
    )


def possession_vs_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win, draw and loss shares of a side by its possession band, per league season.

    Input: prepared team-stat rows (repeats removed) with a possession value, joined to the played
    fixture's result for that side; a side row whose club played neither side of the fixture is
    left out. Possession outside 0 to 100 has the band ``other``.
    """
    results = read_table(spark, tables_dir, "fixture_results")
    rows = _distinct_side_stats(spark, tables_dir).where(F.col("ball_possession").isNotNull())
    outcome = club_results(played_fixtures(results)).select(
        F.col("fixture_id").alias("match_id"), "league_id", "season", "club_id", "goals_for", "goals_against"
    )
    joined = rows.join(outcome, ["match_id", "club_id"], "inner")
    band = None
    for label, low, high in POSSESSION_BANDS:
        cond = F.col("ball_possession").between(low, high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    n_rows = F.count(F.lit(1))
    return (
        joined.withColumn("possession_band", band.otherwise("other"))
        .groupBy("league_id", "season", "possession_band")
        .agg(
            n_rows.alias("sides"),
            (F.sum(F.when(F.col("goals_for") > F.col("goals_against"), 1).otherwise(0)) / n_rows).alias("win_share"),
            (F.sum(F.when(F.col("goals_for") == F.col("goals_against"), 1).otherwise(0)) / n_rows).alias("draw_share"),
            (F.sum(F.when(F.col("goals_for") < F.col("goals_against"), 1).otherwise(0)) / n_rows).alias("loss_share"),
        )
    )


def season_fixture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of host and guest that keep a league season from being complete: missing, unplayed or repeated.

    A season is complete when each of its clubs has hosted every other one exactly once.
    """
    fixtures = mt.latest_results(read_table(spark, tables_dir, "fixture_results"))
    season = ["league_id", "season"]
    clubs = fixtures.select(*season, F.explode(F.array("home_team_id", "away_team_id")).alias("home_team_id")).distinct()
    pairs = clubs.join(clubs.withColumnRenamed("home_team_id", "away_team_id"), season).where("home_team_id <> away_team_id")
    both = F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull()
    met = fixtures.groupBy(*season, "home_team_id", "away_team_id").agg(F.count("*").alias("scheduled"), F.count_if(both).alias("played"))
    found = pairs.join(met, [*season, "home_team_id", "away_team_id"], "left").fillna(0, ["scheduled", "played"])
    gap = F.when(F.col("scheduled") == 0, "missing").when(F.col("played") == 0, "unplayed").otherwise("repeated")
    return found.where("played <> 1").withColumn("gap", gap)
