"""What belongs together although it is written differently: clubs, players, and versions of a result.

Texts are compared in lower case, without spaces at both ends and with runs of spaces made one. All three jobs
first fold equal rows by grouped aggregation, so later steps see each spelling once however often it occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.dedup import keep_latest
from touchline.plans import matches as mt
from touchline.runtime import materialize, new_run_dir
from touchline.sources.tables import read_table


def plain_name(text: Column) -> Column:
    """A name without the differences that writers make: case and spare spaces."""
    return F.regexp_replace(F.trim(F.lower(text)), " +", " ")


def _club_key(text: Column) -> Column:
    return F.regexp_replace(plain_name(text), r" f\.c\.$", "")


def club_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The club meant by each club text that equals no name of the directory.

    Two clubs of one name are two candidates, and only a single candidate is named.
    """
    sources = {"manager": "manager_sheet", "stadium": "stadium_sheet", "card": "player_cards"}
    texts = [
        read_table(spark, tables_dir, table).select(F.lit(name).alias("source"), F.col("club").alias("club_text")) for name, table in sources.items()
    ]
    counted = reduce(DataFrame.unionByName, texts).groupBy("source", "club_text").agg(F.count("*").alias("rows"))
    directory = read_table(spark, tables_dir, "club_directory").select("club_id", "club_name")
    lost = counted.join(directory, F.col("club_text") == F.col("club_name"), "left_anti").withColumn("key", _club_key(F.col("club_text")))
    meant = directory.groupBy(_club_key(F.col("club_name")).alias("key")).agg(
        F.count("*").alias("candidates"), F.min(F.struct("club_id", "club_name")).alias("club")
    )
    only = F.when(F.col("candidates") == 1, F.col("club"))
    return lost.join(meant, "key", "left").select(
        "source", "club_text", "rows", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), only["club_id"].alias("club_id"), only["club_name"].alias("club_name")
    )


def master_players(cards: DataFrame) -> DataFrame:
    """One row per player over all spellings of name and club.

    Cards without a nation belong to the player of that name and club if only one nation occurs there.
    """
    newest = F.max(F.struct("row_seq", "name", "club", "league", "main_position")).alias("newest")
    identities = cards.groupBy("name", "club", "nation").agg(F.count("*").alias("cards"), newest)
    same = Window.partitionBy("name_key", "club_key")
    first, last = F.min("nation").over(same), F.max("nation").over(same)
    known = identities.select("*", plain_name(F.col("name")).alias("name_key"), plain_name(F.col("club")).alias("club_key"))
    known = known.withColumn("player_nation", F.coalesce("nation", F.when(first == last, first)))
    players = known.groupBy("name_key", "club_key", "player_nation").agg(
        F.max("newest").alias("newest"), F.count("*").alias("identities"), F.sum("cards").alias("cards")
    )
    return players.select(
        "newest.row_seq", "newest.name", "newest.club", F.col("player_nation").alias("nation"), "newest.league", "newest.main_position", "identities", "cards"
    )


def player_master_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player once, with how many spellings and cards belong to it."""
    return master_players(read_table(spark, tables_dir, "player_cards"))


RESULT = ("league_id", "season", "match_date", "match_time", "home_team_id", "away_team_id", "home_team_goals", "away_team_goals")


def result_versions(results: DataFrame) -> DataFrame:
    """Every version of each fixture with the time from and until which it was current.

    A delivery that repeats the values before it starts no version; a result that returns after another does.
    """
    one_each = mt.with_kickoff(keep_latest(results, ["fixture_id", "ingested_at"], "league_id"))
    one_each = one_each.withColumnsRenamed({"goals_home": "home_team_goals", "goals_away": "away_team_goals"})
    fixture = Window.partitionBy("fixture_id").orderBy("ingested_at")
    values = F.struct(*RESULT)
    changed = one_each.withColumn("_before", F.lag(values).over(fixture)).where(~values.eqNullSafe(F.col("_before")))
    return changed.select(
        "fixture_id",
        F.row_number().over(fixture).alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(fixture).alias("valid_to"),
        *RESULT,
    )


def match_result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of all results, written as a table, so that any report can be repeated as of a past date."""
    history = result_versions(read_table(spark, tables_dir, "fixture_results"))
    return materialize(history, f"{new_run_dir(spark, 'match_result_history')}/history")
