"""Typed reading and validation of the staged match and team-stat files.

Staged files arrive as text. Each field is trimmed and typed by a fixed schema: integers are an
optional minus and digits, dates ``YYYY-MM-DD``, times ``HH:mm:ss``. An empty number reads as 0
and an empty date or time as NULL; a non-empty field that does not convert is reported, never
silently dropped. The same typing feeds the validation reports and both loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import text as tx
from touchline.operators.checks import (
    CHECK,
    CONVERSION,
    FOREIGN_KEY,
    PRIMARY_KEY,
    TYPE_DOMAIN,
    Rule,
    earlier_holder,
    first_violation,
    outside,
)
from touchline.sources.tables import (
    STAGED_MATCH_FIELDS,
    STAGED_TEAM_STAT_FIELDS,
    read_table,
    staged_folder,
)

MAIN, ADDITIONAL = "main", "additional"

# Staged match field -> (warehouse column, parser).
_MATCH_PARSERS = {
    "fixture_id": ("match_id", lambda c: tx.parse_integer(c, "bigint")),
    "home_team_id": ("home_team_id", lambda c: tx.parse_integer(c, "bigint")),
    "away_team_id": ("away_team_id", lambda c: tx.parse_integer(c, "bigint")),
    "goals_home": ("home_team_goals", lambda c: tx.parse_integer(c, "int")),
    "goals_away": ("away_team_goals", lambda c: tx.parse_integer(c, "int")),
    "match_date": ("match_date", tx.parse_iso_date),
    "match_time": ("match_time", tx.parse_clock),
    "matchday_number": ("matchday_number", lambda c: tx.parse_integer(c, "int")),
    "referee_id": ("referee_id", lambda c: tx.parse_integer(c, "bigint")),
}
# Fields typed, in file order (team names are not read).
MATCH_TYPED_FIELDS = tuple(f for f in STAGED_MATCH_FIELDS if f in _MATCH_PARSERS)
# Column order in which a match row reports its first violation.
MATCH_ERROR_ORDER = (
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
STAT_COUNTS = (
    "shots_on_goal",
    "total_shots",
    "fouls",
    "corner_kicks",
    "offsides",
    "yellow_cards",
    "red_cards",
)
_STAT_PARSERS = {
    "fixture_id": ("match_id", lambda c: tx.parse_integer(c, "bigint")),
    "team_id": ("club_id", lambda c: tx.parse_integer(c, "bigint")),
    **{c: (c, lambda col: tx.parse_integer(col, "int")) for c in STAT_COUNTS},
    "ball_possession": ("ball_possession", lambda c: tx.percent_by_suffix(c, trim=True, signed=True)),
    "expected_goals": ("expected_goals", tx.parse_decimal),
    "is_home": ("is_home", tx.parse_flag),
    "matchday_number": ("matchday_number", lambda c: tx.parse_integer(c, "int")),
}
STAT_TYPED_FIELDS = tuple(f for f in STAGED_TEAM_STAT_FIELDS if f in _STAT_PARSERS)
STAT_ERROR_ORDER = STAGED_TEAM_STAT_FIELDS


def in_folder(folder: str) -> Column:
    """Rows staged in ``folder``; a prefix test that the parquet scan can push down."""
    return F.col("source_file").startswith(f"{folder}/")


def _bad(field: str) -> str:
    return f"_bad_{field}"


def _typed(staged: DataFrame, parsers: dict, fields: tuple[str, ...]) -> DataFrame:
    cols: list[Column] = [F.col("source_file"), F.col("line_no"), staged_folder(F.col("source_file")).alias("folder")]
    cols += [F.col(f).alias(f"raw_{f}") for f in fields]
    for f in fields:
        target, parser = parsers[f]
        p = parser(F.col(f))
        cols += [p.value.alias(target), p.bad.alias(_bad(f))]
    typed = staged.select(*cols)
    bad_list = F.concat_ws(",", *[F.when(F.col(_bad(f)), F.lit(f)) for f in fields])
    return typed.withColumn("bad_fields", bad_list)


def typed_matches(staged: DataFrame) -> DataFrame:
    """Staged match rows typed: warehouse columns, ``raw_*`` text, ``_bad_*`` flags, ``bad_fields``."""
    return _typed(staged, _MATCH_PARSERS, MATCH_TYPED_FIELDS)


def typed_team_stats(staged: DataFrame) -> DataFrame:
    """Staged team-stat rows typed, as :func:`typed_matches`."""
    return _typed(staged, _STAT_PARSERS, STAT_TYPED_FIELDS)


def match_rules(n_referees: int) -> list[Rule]:
    """Rules of the matches table, codes 1 to 5 (the key rule is applied by the loader)."""
    rules = [Rule(CONVERSION, f, F.col(_bad(f))) for f in MATCH_TYPED_FIELDS]
    for f, col in (("goals_home", "home_team_goals"), ("goals_away", "away_team_goals"), ("matchday_number", "matchday_number")):
        rules.append(Rule(TYPE_DOMAIN, f, outside(F.col(col), 0, 255)))
    rules.append(Rule(CHECK, "matchday_number", outside(F.col("matchday_number"), 0, 38)))
    rules.append(Rule(FOREIGN_KEY, "referee_id", outside(F.col("referee_id"), 0, n_referees - 1)))
    return rules


def team_stat_rules() -> list[Rule]:
    """Rules of the team match stats table, codes 1, 2 and 4; it has no key. An empty ``is_home`` fails too."""
    rules = [Rule(CONVERSION, f, F.col(_bad(f))) for f in STAT_TYPED_FIELDS]
    rules.append(Rule(CONVERSION, "is_home", F.col("is_home").isNull()))
    rules += [Rule(TYPE_DOMAIN, c, outside(F.col(c), 0, 255)) for c in STAT_COUNTS]
    rules += [Rule(CHECK, c, outside(F.col(c), 0, None)) for c in STAT_COUNTS]
    rules.append(Rule(CHECK, "ball_possession", outside(F.col("ball_possession"), 0, 100)))
    return rules


def referee_count(spark: SparkSession, tables_dir: str) -> int:
    """Number of referee sheet rows: referee ids are 0..n-1."""
    return read_table(spark, tables_dir, "referee_sheet").count()


def read_staged_matches_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged match row typed by the fixed schema, with the fields that do not parse."""
    t = typed_matches(read_table(spark, tables_dir, "staged_matches"))
    return t.select(
        "source_file",
        "line_no",
        "folder",
        "match_id",
        "match_date",
        "match_time",
        "home_team_id",
        "away_team_id",
        "home_team_goals",
        "away_team_goals",
        "referee_id",
        "matchday_number",
        "bad_fields",
    )


def read_staged_team_stats_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged team-stat row typed by the fixed schema, with the fields that do not parse."""
    t = typed_team_stats(read_table(spark, tables_dir, "staged_team_stats"))
    return t.select(
        "source_file",
        "line_no",
        "folder",
        "match_id",
        "club_id",
        "is_home",
        *STAT_COUNTS[:5],
        "ball_possession",
        *STAT_COUNTS[5:],
        "expected_goals",
        "matchday_number",
        "bad_fields",
    )


def match_violations(typed: DataFrame, n_referees: int, key_holder_must_be_valid: bool) -> DataFrame:
    """First violation of each typed match row, code 6 included; valid rows get NULLs.

    Code 6 marks a row whose ``match_id`` an earlier row in (source_file, line_no) order already
    holds. With ``key_holder_must_be_valid`` only earlier rows free of codes 1 to 5 hold a key.
    """
    code, column = first_violation(match_rules(n_referees), MATCH_ERROR_ORDER)
    checked = typed.withColumn("_code", code).withColumn("_column", column)
    eligible = F.col("_code").isNull() if key_holder_must_be_valid else F.lit(True)
    checked = earlier_holder(checked, ["match_id"], ["source_file", "line_no"], eligible, "_taken")
    taken = F.col("_taken") & F.col("_code").isNull()
    return checked.withColumn(
        "error_code", F.when(taken, F.lit(PRIMARY_KEY)).otherwise(F.col("_code")).cast("int")
    ).withColumn("error_column", F.when(taken, F.lit("fixture_id")).otherwise(F.col("_column")))


def team_stat_violations(typed: DataFrame) -> DataFrame:
    code, column = first_violation(team_stat_rules(), STAT_ERROR_ORDER)
    return typed.withColumn("error_code", code.cast("int")).withColumn("error_column", column)


def staged_match_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged match row, any folder, that breaks a matches rule, with its first violation."""
    typed = typed_matches(read_table(spark, tables_dir, "staged_matches"))
    checked = match_violations(typed, referee_count(spark, tables_dir), key_holder_must_be_valid=True)
    return checked.where(F.col("error_code").isNotNull()).select(
        "source_file", "line_no", "error_code", "error_column"
    )


def staged_team_stats_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged team-stat row, any folder, that breaks a team match stats rule."""
    typed = typed_team_stats(read_table(spark, tables_dir, "staged_team_stats"))
    return (
        team_stat_violations(typed)
        .where(F.col("error_code").isNotNull())
        .select("source_file", "line_no", "error_code", "error_column")
    )


def possession_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possession read two ways (drop the last character; take the first two) and whether they agree."""
    staged = read_table(spark, tables_dir, "staged_team_stats")
    by_suffix = tx.percent_by_suffix(F.col("ball_possession"), trim=False, signed=False).value
    by_prefix = tx.percent_by_prefix(F.col("ball_possession"))
    return staged.select(
        "source_file",
        "line_no",
        "ball_possession",
        by_suffix.alias("by_suffix"),
        by_prefix.alias("by_prefix"),
    ).withColumn("agree", F.coalesce(F.col("by_suffix") == F.col("by_prefix"), F.lit(False)))
