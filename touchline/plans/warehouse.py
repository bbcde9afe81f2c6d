"""The warehouse's table contracts: typed schemas plus the keys, checks and widths they enforce.

Parquet tables enforce none of ``PRIMARY KEY``, ``CHECK`` or ``NOT NULL``, so each contract is
recorded as data and enforced by the validation jobs before rows are written. The two error
tables hold a parent's columns as nullable text, so that any rejected row fits, plus the code and
column of its first violation.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.runtime import new_run_dir
from touchline.sources.tables import read_table


@dataclass(frozen=True)
class Contract:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    ranges: tuple[tuple[str, int | None, int | None], ...] = ()  # inclusive; NULL passes
    allowed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    widths: tuple[tuple[str, int], ...] = ()  # maximum characters
    domains: tuple[tuple[str, int, int], ...] = ()  # storage range, such as an unsigned byte
    notes: dict = field(default_factory=dict)


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


L, I, S, D, B, X = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType(), T.DoubleType()
UBYTE = (0, 255)

MATCHES = Contract(
    "matches",
    _schema(
        ("match_id", L, False),
        ("match_date", D, True),
        ("match_time", S, True),
        ("home_team_id", L, False),
        ("away_team_id", L, False),
        ("home_team_goals", I, True),
        ("away_team_goals", I, True),
        ("referee_id", L, False),
        ("matchday_number", I, True),
    ),
    primary_key=("match_id",),
    required=("match_id", "home_team_id", "away_team_id", "referee_id"),
    foreign_keys=(("referee_id", "referees", "referee_id"),),
    ranges=(("home_team_goals", 0, None), ("away_team_goals", 0, None), ("matchday_number", 0, 38)),
    domains=(("home_team_goals", *UBYTE), ("away_team_goals", *UBYTE), ("matchday_number", *UBYTE)),
)

TEAM_MATCH_STATS = Contract(
    "team_match_stats",
    _schema(
        ("match_id", L, False),
        ("club_id", L, False),
        ("is_home", B, False),
        ("shots_on_goal", I, True),
        ("total_shots", I, True),
        ("fouls", I, True),
        ("corner_kicks", I, True),
        ("offsides", I, True),
        ("ball_possession", I, True),
        ("yellow_cards", I, True),
        ("red_cards", I, True),
        ("expected_goals", X, True),
    ),
    required=("match_id", "club_id", "is_home"),
    ranges=tuple((c, 0, None) for c in ("shots_on_goal", "total_shots", "fouls", "corner_kicks", "offsides"))
    + (("ball_possession", 0, 100),),
    domains=tuple(
        (c, *UBYTE)
        for c in (
            "shots_on_goal",
            "total_shots",
            "fouls",
            "corner_kicks",
            "offsides",
            "ball_possession",
            "yellow_cards",
            "red_cards",
        )
    ),
)

PLAYERS = Contract(
    "players",
    _schema(
        ("player_id", L, False),
        ("club_id", L, False),
        ("player_name", S, True),
        ("player_surname", S, True),
        ("nationality", S, True),
        ("position", S, True),
        ("birth_date", D, True),
        ("contract_expiration", D, True),
        ("height", I, True),
        ("better_foot", S, True),
        ("market_value_in_m_eur", X, True),
    ),
    primary_key=("player_id",),
    required=("player_id", "club_id"),
    foreign_keys=(("club_id", "clubs", "club_id"),),
    allowed=(("better_foot", ("Left", "Right", "Both")),),
    widths=(("player_name", 50), ("player_surname", 50), ("nationality", 50), ("position", 3), ("better_foot", 5)),
    domains=(("height", *UBYTE),),
)

ATTRIBUTES = ("pace", "shooting", "passing", "dribbling", "defending", "physicality")

PLAYER_ATTRIBUTES = Contract(
    "player_attributes",
    _schema(("player_id", L, True), *[(a, I, True) for a in ATTRIBUTES]),
    foreign_keys=(("player_id", "players", "player_id"),),
    ranges=tuple((a, 1, 99) for a in ATTRIBUTES),
    domains=tuple((a, *UBYTE) for a in ATTRIBUTES),
)

CLUBS = Contract(
    "clubs",
    _schema(
        ("club_id", L, False),
        ("stadium_id", L, True),
        ("manager_id", L, True),
        ("club_name", S, False),
        ("name_abbreviation", S, True),
    ),
    primary_key=("club_id",),
    required=("club_id", "club_name"),
    widths=(("club_name", 50), ("name_abbreviation", 3)),
)

MANAGERS = Contract(
    "managers",
    _schema(
        ("manager_id", L, False),
        ("manager_name", S, True),
        ("manager_surname", S, True),
        ("nationality", S, True),
        ("birth_date", D, True),
        ("appointment_date", D, True),
    ),
    primary_key=("manager_id",),
    required=("manager_id",),
    widths=(("manager_name", 50), ("manager_surname", 50), ("nationality", 30)),
)

REFEREES = Contract(
    "referees",
    _schema(("referee_id", L, False), ("referee_name", S, True), ("referee_surname", S, True)),
    primary_key=("referee_id",),
    required=("referee_id",),
    widths=(("referee_name", 50), ("referee_surname", 50)),
)

STADIUMS = Contract(
    "stadiums",
    _schema(("stadium_id", L, False), ("stadium_name", S, True), ("city", S, True), ("capacity", I, True)),
    primary_key=("stadium_id",),
    required=("stadium_id",),
    ranges=(("capacity", 1, None),),
    widths=(("stadium_name", 60), ("city", 50)),
    notes={"capacity": "a 32-bit integer: grounds above 32,767 seats exist"},
)


def error_contract(parent: Contract, text_columns: tuple[str, ...]) -> Contract:
    """A quarantine table: where the row came from, the incoming fields as text, and the error."""
    cols = [("source_file", S, True), ("line_no", I, True)]
    cols += [(name, S, True) for name in text_columns]
    cols += [("error_code", I, True), ("error_column", S, True)]
    return Contract(f"{parent.name}_errors", _schema(*cols), widths=(("error_column", 150),))


TABLES = (MATCHES, TEAM_MATCH_STATS, PLAYERS, PLAYER_ATTRIBUTES, CLUBS, MANAGERS, REFEREES, STADIUMS)
# Incoming fields of a rejected row, kept as text under their staged names.
MATCH_ERROR_FIELDS = (
    "fixture_id",
    "match_date",
    "match_time",
    "home_team_id",
    "away_team_id",
    "goals_home",
    "goals_away",
    "referee_id",
    "matchday_number",
)
TEAM_STAT_ERROR_FIELDS = (
    "fixture_id",
    "team_id",
    "team_name",
    "shots_on_goal",
    "total_shots",
    "fouls",
    "corner_kicks",
    "offsides",
    "ball_possession",
    "yellow_cards",
    "red_cards",
    "expected_goals",
    "is_home",
    "matchday_number",
)
ERROR_TABLES = (
    error_contract(MATCHES, MATCH_ERROR_FIELDS),
    error_contract(TEAM_MATCH_STATS, TEAM_STAT_ERROR_FIELDS),
)
CONTRACTS = {c.name: c for c in TABLES + ERROR_TABLES}

_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", S),
        T.StructField("position", I),
        T.StructField("column_name", S),
        T.StructField("data_type", S),
        T.StructField("required", B),
        T.StructField("primary_key", B),
        T.StructField("references", S),
        T.StructField("check_rule", S),
        T.StructField("max_width", I),
        T.StructField("location", S),
    ]
)


def _column_rows(c: Contract, location: str) -> list[tuple]:
    rows = []
    fks = {col: f"{t}.{p}" for col, t, p in c.foreign_keys}
    ranges = {col: (lo, hi) for col, lo, hi in c.ranges}
    allowed = dict(c.allowed)
    widths = dict(c.widths)
    for i, f in enumerate(c.schema.fields):
        rule = None
        if f.name in ranges:
            lo, hi = ranges[f.name]
            rule = " and ".join(
                p for p in (f">= {lo}" if lo is not None else "", f"<= {hi}" if hi is not None else "") if p
            )
        if f.name in allowed:
            rule = "in (" + ", ".join(allowed[f.name]) + ")"
        rows.append(
            (
                c.name,
                i + 1,
                f.name,
                f.dataType.simpleString(),
                f.name in c.required,
                f.name in c.primary_key,
                fks.get(f.name),
                rule,
                widths.get(f.name),
                location,
            )
        )
    return rows


def contract_json(c: Contract) -> str:
    d = asdict(c)
    d["schema"] = json.loads(c.schema.json())
    return json.dumps(d, sort_keys=True)


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create every warehouse and error table, empty and typed, under ``root``.

    The contracts are written once, as JSON lines in ``root/_contracts`` (one line per table), so a
    loader can read the rules that belong to the table it writes.
    """
    rows = []
    for c in TABLES + ERROR_TABLES:
        location = f"{root}/{c.name}"
        spark.createDataFrame([], c.schema).write.mode("errorifexists").parquet(location)
        rows.extend(_column_rows(c, location))
    contracts = [(c.name, contract_json(c)) for c in TABLES + ERROR_TABLES]
    spark.createDataFrame(contracts, "table_name string, contract string").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{root}/_contracts")
    return spark.createDataFrame(rows, _CATALOG_SCHEMA)


def read_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The contracts recorded next to the tables under ``root``."""
    return spark.read.schema("table_name string, contract string").json(f"{root}/_contracts")


# The landing tables whose rows end up in each warehouse table.
FED_BY = {
    "matches": ("fixture_results",),
    "team_match_stats": ("home_team_stats", "away_team_stats"),
    "players": ("player_cards",),
    "player_attributes": ("player_cards",),
    "clubs": ("club_directory",),
    "managers": ("manager_sheet",),
    "referees": ("referee_sheet",),
    "stadiums": ("stadium_sheet",),
    "matches_errors": ("staged_matches",),
    "team_match_stats_errors": ("staged_team_stats",),
}


def create_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the eight warehouse tables and two error tables in a fresh folder; list their contracts.

    Each catalogue row also names the landing tables that feed its table and how many rows they
    hold now (``source_rows``), to size the first load.
    """
    root = new_run_dir(spark, "create_warehouse_tables")
    catalog = create_tables(spark, root)
    feeds = None
    for table, sources in FED_BY.items():
        for source in sources:
            counted = read_table(spark, tables_dir, source).agg(F.count(F.lit(1)).alias("_rows")).select(
                F.lit(table).alias("table_name"), F.lit(source).alias("_source"), "_rows"
            )
            feeds = counted if feeds is None else feeds.unionByName(counted)
    per_table = feeds.groupBy("table_name").agg(
        F.array_join(F.sort_array(F.collect_list("_source")), ",").alias("source_tables"),
        F.sum("_rows").cast("bigint").alias("source_rows"),
    )
    return catalog.join(per_table, "table_name", "left")
