"""Player preparation: from card versions to warehouse players and their attributes.

Steps, in the order that matters:

1. Keep each identity's (name, club, nation) last card in file order, NULL nations equal. This
   comes **before** the league filter, so a player whose last card moved to another league drops
   out even if an earlier card was in the chosen league.
2. Keep the chosen league, resolve the club name to club ids (exact text; an unknown club drops
   the card, a name held by two clubs yields two rows).
3. Split names, read height, assign a shuffled ``player_id``, attach market values by (given name,
   surname) -- namesakes fan out, as the value list has no better key -- and invent what is
   missing: market value, better foot, contract expiry and birth date, repeatably for a seed.

Keep-latest is a grouped ``max`` of an ordered struct (map-side combined, so a hot identity or
league costs one partial row per task); joins to the club directory and the value list are
equi-joins that AQE turns into broadcasts when their run-time size is small, or skew-split
sort-merge joins otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import draws
from touchline.functions import text as tx
from touchline.operators.checks import outside, wider_than
from touchline.operators.dedup import keep_latest
from touchline.operators.ordinal import shuffled_keys
from touchline.plans.warehouse import ATTRIBUTES, PLAYER_ATTRIBUTES, PLAYERS
from touchline.runtime import materialize, new_run_dir
from touchline.sources.sinks import append_table, write_csv
from touchline.sources.tables import read_table

DEFAULT_LEAGUE = "Premier Tier"
IDENTITY = ("name", "club", "nation")

CARD_COLUMNS = (
    "row_seq",
    "name",
    "club",
    "nation",
    "league",
    "rating",
    "main_position",
    "alt_positions",
    "pace",
    "shooting",
    "passing",
    "dribbling",
    "defending",
    "physicality",
    "height",
    "weight",
    "card_date",
)


def latest_cards(cards: DataFrame) -> DataFrame:
    """Each identity's card with the highest ``row_seq``."""
    return keep_latest(cards.select(*CARD_COLUMNS), list(IDENTITY), "row_seq")


def latest_player_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last card of every player identity, before any league filter."""
    return latest_cards(read_table(spark, tables_dir, "player_cards"))


def resolved_league_cards(cards: DataFrame, clubs: DataFrame, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Latest cards of ``league`` with the ids of every club of that exact name; unknown clubs drop."""
    league_cards = latest_cards(cards).where(F.col("league") == F.lit(league))
    directory = clubs.select(F.col("club_name").alias("club"), "club_id").where(F.col("club").isNotNull())
    return league_cards.join(directory, "club", "inner")


def league_players_resolved(spark: SparkSession, tables_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Latest league cards resolved to club ids."""
    resolved = resolved_league_cards(
        read_table(spark, tables_dir, "player_cards"), read_table(spark, tables_dir, "club_directory"), league
    )
    return resolved.select("row_seq", "name", "club", "club_id")


def with_name_parts(df: DataFrame) -> DataFrame:
    given, surname = tx.player_name_parts(F.col("name"))
    return df.withColumn("player_name", given).withColumn("player_surname", surname)


def player_name_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card's name split into given name and surname; a lone name is the surname."""
    cards = with_name_parts(read_table(spark, tables_dir, "player_cards"))
    return cards.select("row_seq", "name", "player_name", "player_surname")


def player_height_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Height in centimetres from the first three characters, flagging text that cannot load."""
    cards = read_table(spark, tables_dir, "player_cards")
    return cards.select(
        "row_seq",
        tx.first_chars("height", 3).alias("height_text"),
        tx.height_cm("height").alias("height"),
    ).withColumn("violation", F.col("height").isNull() & F.col("height_text").isNotNull())


def synthetic_attributes(df: DataFrame, seed: int, as_of: _dt.date) -> DataFrame:
    """Add invented ``better_foot``, ``contract_expiration`` and ``birth_date``, keyed by ``row_seq``."""
    key = F.col("row_seq")
    return (
        df.withColumn(
            "better_foot",
            draws.weighted_choice(draws.uniform(seed, "better_foot", key), draws.BETTER_FOOT_WEIGHTS),
        )
        .withColumn("contract_expiration", draws.contract_expiry(draws.uniform(seed, "contract", key), as_of))
        .withColumn("birth_date", draws.birth_date(draws.uniform(seed, "birth_date", key)))
    )


def synthetic_player_attributes(
    spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED, as_of: _dt.date = draws.DEFAULT_AS_OF
) -> DataFrame:
    """Invented better foot, contract expiry and birth date for every latest card."""
    latest = latest_cards(read_table(spark, tables_dir, "player_cards")).select("row_seq")
    return synthetic_attributes(latest, seed, as_of).select(
        "row_seq", "better_foot", "contract_expiration", "birth_date"
    )


def with_market_value(players: DataFrame, values: DataFrame, seed: int) -> DataFrame:
    """Attach ``market_value`` and ``value_source`` by (given name, surname); namesakes fan out.

    A NULL given name in the value list is read as ``''``, so lone names match. Players without a
    listed value get a repeatable random value in 1.0..50.0 with one decimal.
    """
    listed = values.select(
        F.coalesce(F.col("player_name"), F.lit("")).alias("player_name"),
        F.col("player_surname"),
        F.col("market_value_in_eur").alias("_listed"),
    )
    joined = players.join(listed, ["player_name", "player_surname"], "left")
    imputed = draws.imputed_value(draws.uniform(seed, "market_value", F.col("row_seq"), F.col("club_id")))
    return joined.withColumn(
        "value_source", F.when(F.col("_listed").isNotNull(), F.lit("listed")).otherwise(F.lit("imputed"))
    ).withColumn("market_value", F.coalesce(F.col("_listed"), imputed)).drop("_listed")


def market_value_fill(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Each resolved league player's market value: listed, or invented when none is listed."""
    resolved = with_name_parts(
        resolved_league_cards(
            read_table(spark, tables_dir, "player_cards"), read_table(spark, tables_dir, "club_directory")
        )
    )
    valued = with_market_value(resolved, read_table(spark, tables_dir, "player_values"), seed)
    return valued.select("row_seq", "club_id", "player_name", "player_surname", "value_source", "market_value")


def described_players(
    cards: DataFrame,
    clubs: DataFrame,
    values: DataFrame,
    league: str = DEFAULT_LEAGUE,
    seed: int = draws.DEFAULT_SEED,
    as_of: _dt.date = draws.DEFAULT_AS_OF,
) -> DataFrame:
    """The league's resolved players with height, invented attributes and market value, not yet keyed."""
    resolved = with_name_parts(resolved_league_cards(cards, clubs, league))
    players = synthetic_attributes(resolved.withColumn("height_cm", tx.height_cm("height")), seed, as_of)
    return with_market_value(players, values, seed)


def prepared_players_wide(
    cards: DataFrame,
    clubs: DataFrame,
    values: DataFrame,
    league: str = DEFAULT_LEAGUE,
    seed: int = draws.DEFAULT_SEED,
    as_of: _dt.date = draws.DEFAULT_AS_OF,
) -> DataFrame:
    """The wide prepared player file: player columns, attributes and the card they came from."""
    resolved = resolved_league_cards(cards, clubs, league).select("row_seq", "club_id")
    keyed = shuffled_keys(resolved, seed=seed, salt="player_id", id_col="player_id")
    described = described_players(cards, clubs, values, league, seed, as_of)
    return described.join(keyed, ["row_seq", "club_id"]).select(
        "player_id",
        "club_id",
        "player_name",
        "player_surname",
        F.col("nation").alias("nationality"),
        F.col("main_position").alias("position"),
        "birth_date",
        "contract_expiration",
        F.col("height_cm").alias("height"),
        "better_foot",
        F.col("market_value").alias("market_value_in_m_eur"),
        *ATTRIBUTES,
        "row_seq",
        "name",
        "club",
        "main_position",
        "value_source",
    )


PLAYER_COLUMNS = tuple(f.name for f in PLAYERS.schema.fields)
PLAYER_ATTRIBUTE_COLUMNS = ("player_id", "club_id", "player_name", "player_surname", *ATTRIBUTES)


def _prepare(spark: SparkSession, tables_dir: str, league: str, seed: int, as_of: _dt.date, job: str) -> DataFrame:
    """Prepare players once into a run folder and write the players and player_attributes tables."""
    root = new_run_dir(spark, job)
    wide = materialize(
        prepared_players_wide(
            read_table(spark, tables_dir, "player_cards"),
            read_table(spark, tables_dir, "club_directory"),
            read_table(spark, tables_dir, "player_values"),
            league,
            seed,
            as_of,
        ),
        f"{root}/_prepared/players_wide",
    )
    write_csv(wide.select(*PLAYER_COLUMNS, *ATTRIBUTES), f"{root}/players_prepared_csv")
    append_table(wide.select(*[F.col(f.name).cast(f.dataType) for f in PLAYERS.schema.fields]), f"{root}/players")
    append_table(
        wide.select(*[F.col(f.name).cast(f.dataType) for f in PLAYER_ATTRIBUTES.schema.fields]),
        f"{root}/player_attributes",
    )
    return wide


def prepare_players(
    spark: SparkSession,
    tables_dir: str,
    league: str = DEFAULT_LEAGUE,
    seed: int = draws.DEFAULT_SEED,
    as_of: _dt.date = draws.DEFAULT_AS_OF,
) -> DataFrame:
    """Warehouse player rows of one league; writes players, player_attributes and the wide CSV."""
    return _prepare(spark, tables_dir, league, seed, as_of, "prepare_players").select(*PLAYER_COLUMNS)


def prepare_player_attributes(
    spark: SparkSession,
    tables_dir: str,
    league: str = DEFAULT_LEAGUE,
    seed: int = draws.DEFAULT_SEED,
    as_of: _dt.date = draws.DEFAULT_AS_OF,
) -> DataFrame:
    """The six attributes of each prepared player, under the same ``player_id``."""
    wide = _prepare(spark, tables_dir, league, seed, as_of, "prepare_player_attributes")
    return wide.select(*PLAYER_ATTRIBUTE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Profiles of the card population


def card_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows per (name, club, nation) with no NULL among them, exposing repeated identities."""
    cards = read_table(spark, tables_dir, "player_cards").dropna(subset=list(IDENTITY))
    return cards.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("copies"))


def _share_of_total(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Each group's share of the total of ``count_col``.

    The total is a window over the grouped rows, whose number is the number of distinct values of
    a low-cardinality column (nations, positions), not the number of cards.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(share_col, F.col(count_col) / total)


def nation_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows per non-NULL nation and their share of cards with a nation."""
    cards = read_table(spark, tables_dir, "player_cards").where(F.col("nation").isNotNull())
    counts = cards.groupBy("nation").agg(F.count(F.lit(1)).alias("count"))
    return _share_of_total(counts, "count", "share")


def position_value_counts(spark: SparkSession, tables_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Main positions of the league's latest cards, most frequent first."""
    latest = latest_cards(read_table(spark, tables_dir, "player_cards"))
    counts = (
        latest.where((F.col("league") == F.lit(league)) & F.col("main_position").isNotNull())
        .groupBy("main_position")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = Window.orderBy(F.desc("count"), F.asc("main_position"))
    return counts.withColumn("rank", F.row_number().over(order))


def preview_player_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three cards in file order, numbered 1 to 3 (a top-3 by ``row_seq``)."""
    cards = read_table(spark, tables_dir, "player_cards")
    first = cards.orderBy("row_seq").limit(3)
    return first.withColumn("position", F.row_number().over(Window.orderBy("row_seq"))).select(
        "position", "row_seq", "name", "club", "nation", "league", "rating", "main_position"
    )


def nation_representation(spark: SparkSession, tables_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Players per nation among the league's resolved players, with share and distinct clubs."""
    resolved = resolved_league_cards(
        read_table(spark, tables_dir, "player_cards"), read_table(spark, tables_dir, "club_directory"), league
    )
    counts = resolved.groupBy("nation").agg(
        F.count(F.lit(1)).alias("players"), F.countDistinct("club_id").alias("clubs")
    )
    return _share_of_total(counts, "players", "share").select("nation", "players", "share", "clubs")


def player_violations(spark: SparkSession, tables_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Breaches of the players and attributes rules among the league's resolved players, per rule."""
    resolved = with_name_parts(
        resolved_league_cards(
            read_table(spark, tables_dir, "player_cards"), read_table(spark, tables_dir, "club_directory"), league
        )
    )
    checks = [
        ("width", "player_name", wider_than(F.col("player_name"), 50)),
        ("width", "player_surname", wider_than(F.col("player_surname"), 50)),
        ("width", "nationality", wider_than(F.col("nation"), 50)),
        ("width", "position", wider_than(F.col("main_position"), 3)),
        ("conversion", "height", F.col("height").isNotNull() & tx.height_cm("height").isNull()),
    ] + [("range", a, outside(F.col(a), 1, 99)) for a in ATTRIBUTES]
    sums = resolved.agg(
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(f"{rule}:{col}") for rule, col, cond in checks]
    )
    stacked = sums.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"`{rule}:{col}`").alias("rows"))
                    for rule, col, _ in checks
                ]
            )
        ).alias("r")
    ).select("r.*")
    return stacked.where(F.col("rows") > 0).withColumn("rows", F.col("rows").cast("bigint"))


def prepared_player_violations(
    spark: SparkSession, tables_dir: str, league: str = DEFAULT_LEAGUE, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Keys of prepared players that the players table would refuse, with the rule and the rows concerned.

    A key may repeat because namesakes share the market values listed under their name; such rows are
    reported here, not dropped.
    """
    tables = [read_table(spark, tables_dir, name) for name in ("player_cards", "club_directory", "player_values")]
    prepared = prepared_players_wide(*tables, league, seed)
    breaches = [("primary_key", "player_id", F.when(F.count(F.lit(1)) > 1, F.count(F.lit(1))))]
    breaches += [("not_null", name, F.count_if(F.col(name).isNull())) for name in PLAYERS.required]
    breaches += [("allowed_values", name, F.count_if(~F.col(name).isin(*values))) for name, values in PLAYERS.allowed]
    found = [
        F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("column_name"), rows.alias("rows"))
        for rule, name, rows in breaches
    ]
    per_key = prepared.groupBy("player_id").agg(F.array(*found).alias("found"))
    return per_key.select("player_id", F.explode("found").alias("r")).select("player_id", "r.*").where("rows > 0")
