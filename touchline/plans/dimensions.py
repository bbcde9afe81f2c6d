"""Dimension tables: clubs, managers, referees and stadiums, plus checks of their source sheets.

Managers, referees and stadiums come from the first sheet of their workbooks. Each sheet row gets
a shuffled surrogate key, a random but repeatable permutation of 0..n-1 computed without a
single-partition window (see :mod:`touchline.operators.ordinal`). Clubs come from the club
directory and pick up the keys of their manager and stadium by exact club name; a club with two
managers and two stadiums yields four rows, which the clubs primary-key check then reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import draws
from touchline.functions import text as tx
from touchline.operators.checks import outside, wider_than
from touchline.operators.ordinal import shuffled_keys
from touchline.plans.warehouse import CLUBS, MANAGERS, REFEREES, STADIUMS
from touchline.runtime import materialize, new_run_dir
from touchline.sources.sinks import append_table, write_csv
from touchline.sources.tables import read_table

# Salt of each sheet's key draw, so that the sheets' permutations are independent.
SHEET_SALTS = {"referee_sheet": "referees", "manager_sheet": "managers", "stadium_sheet": "stadiums"}


def keyed_sheet(sheet: DataFrame, sheet_name: str, id_col: str, seed: int) -> DataFrame:
    return shuffled_keys(sheet, seed=seed, salt=SHEET_SALTS[sheet_name], id_col=id_col)


def managers_frame(sheet: DataFrame, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    keyed = keyed_sheet(sheet, "manager_sheet", "manager_id", seed)
    given, rest = tx.split_first_space(F.col("manager"))
    return keyed.select(
        "manager_id",
        given.alias("manager_name"),
        rest.alias("manager_surname"),
        F.col("nation").alias("nationality"),
        F.col("date_of_birth").alias("birth_date"),
        F.col("appointed_from").alias("appointment_date"),
        "club",
        "manager",
    )


def referees_frame(sheet: DataFrame, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    keyed = keyed_sheet(sheet, "referee_sheet", "referee_id", seed)
    given, rest = tx.split_first_space(F.col("name"))
    return keyed.select("referee_id", given.alias("referee_name"), rest.alias("referee_surname"))


def stadiums_frame(sheet: DataFrame, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    keyed = keyed_sheet(sheet, "stadium_sheet", "stadium_id", seed)
    return keyed.select("stadium_id", "stadium_name", "city", F.col("capacity").cast("int"), "club")


def clubs_frame(directory: DataFrame, managers: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Each directory club with the keys of every manager and stadium of the same name (fan-out)."""
    m = managers.select(F.col("club").alias("_mclub"), "manager_id")
    s = stadiums.select(F.col("club").alias("_sclub"), "stadium_id")
    joined = directory.join(m, directory["club_name"] == m["_mclub"], "left").join(
        s, directory["club_name"] == s["_sclub"], "left"
    )
    return joined.select("club_id", "stadium_id", "manager_id", "club_name", "name_abbreviation")


def _write_dimension(df: DataFrame, contract, root: str, csv: bool) -> DataFrame:
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in contract.schema.fields])
    path = f"{root}/{contract.name}"
    append_table(rows, path)
    if csv:
        write_csv(rows, f"{root}/{contract.name}_csv")
    return df.sparkSession.read.parquet(path)


def build_managers(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """The managers dimension, written as a table."""
    root = new_run_dir(spark, "build_managers")
    return _write_dimension(managers_frame(read_table(spark, tables_dir, "manager_sheet"), seed), MANAGERS, root, False)


def build_referees(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """The referees dimension, written as a table and as headed CSV."""
    root = new_run_dir(spark, "build_referees")
    return _write_dimension(referees_frame(read_table(spark, tables_dir, "referee_sheet"), seed), REFEREES, root, True)


def build_stadiums(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """The stadiums dimension, written as a table."""
    root = new_run_dir(spark, "build_stadiums")
    return _write_dimension(stadiums_frame(read_table(spark, tables_dir, "stadium_sheet"), seed), STADIUMS, root, False)


def build_clubs(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """The clubs dimension with manager and stadium keys, written as a table and as headed CSV."""
    root = new_run_dir(spark, "build_clubs")
    managers = materialize(managers_frame(read_table(spark, tables_dir, "manager_sheet"), seed), f"{root}/_keyed/managers")
    stadiums = materialize(stadiums_frame(read_table(spark, tables_dir, "stadium_sheet"), seed), f"{root}/_keyed/stadiums")
    clubs = clubs_frame(read_table(spark, tables_dir, "club_directory"), managers, stadiums)
    return _write_dimension(clubs, CLUBS, root, True)


def shuffled_surrogate_keys(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Every row of the referee, manager and stadium sheets with its shuffled key and first column."""
    parts = []
    for sheet, first in (("referee_sheet", "name"), ("manager_sheet", "manager"), ("stadium_sheet", "stadium_name")):
        keyed = keyed_sheet(read_table(spark, tables_dir, sheet), sheet, "surrogate_id", seed)
        parts.append(keyed.select(F.lit(sheet).alias("sheet"), "surrogate_id", F.col(first).alias("row_text")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------------------------
# Checks of the source sheets against the dimension rules


def club_directory_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory rows breaking a clubs rule: repeated key, missing or over-long name, long abbreviation."""
    directory = read_table(spark, tables_dir, "club_directory")
    repeated = (
        directory.where(F.col("club_id").isNotNull())
        .groupBy("club_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("club_id", F.lit(True).alias("_repeated"))
    )
    checked = directory.join(repeated, "club_id", "left")
    key_rule = F.coalesce(F.col("_repeated"), F.lit(False)) | F.col("club_id").isNull()
    column = (
        F.when(key_rule, F.lit("club_id"))
        .when(F.col("club_name").isNull(), F.lit("club_name"))
        .when(wider_than(F.col("club_name"), 50), F.lit("club_name"))
        .when(wider_than(F.col("name_abbreviation"), 3), F.lit("name_abbreviation"))
    )
    rule = (
        F.when(key_rule, F.lit("primary_key"))
        .when(F.col("club_name").isNull(), F.lit("not_null"))
        .when(column.isNotNull(), F.lit("width"))
    )
    return checked.select("club_id", "club_name", column.alias("error_column"), rule.alias("error_rule")).where(
        F.col("error_column").isNotNull()
    )


def _each_breach(df: DataFrame, keep: list[str], checks: list[tuple[str, str, F.Column]]) -> DataFrame:
    """One row per (input row, broken rule); ``checks`` are (error_column, error_rule, violated)."""
    breaches = F.array(
        *[
            F.when(cond, F.struct(F.lit(col).alias("error_column"), F.lit(rule).alias("error_rule")))
            for col, rule, cond in checks
        ]
    )
    return (
        df.select(*keep, F.explode(F.filter(breaches, lambda x: x.isNotNull())).alias("_b"))
        .select(*keep, "_b.error_column", "_b.error_rule")
    )


def stadium_sheet_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stadium rows breaking a stadiums rule: capacity not above 0, over-long name or city."""
    sheet = read_table(spark, tables_dir, "stadium_sheet")
    return _each_breach(
        sheet,
        ["stadium_name", "club"],
        [
            ("stadium_name", "width", wider_than(F.col("stadium_name"), 60)),
            ("city", "width", wider_than(F.col("city"), 50)),
            ("capacity", "check", outside(F.col("capacity"), 1, None)),
        ],
    )


def manager_sheet_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manager rows whose split name or nationality is wider than the managers table allows."""
    sheet = read_table(spark, tables_dir, "manager_sheet")
    given, rest = tx.split_first_space(F.col("manager"))
    named = sheet.withColumn("_given", given).withColumn("_rest", rest)
    return _each_breach(
        named,
        ["manager", "club"],
        [
            ("manager_name", "width", wider_than(F.col("_given"), 50)),
            ("manager_surname", "width", wider_than(F.col("_rest"), 50)),
            ("nationality", "width", wider_than(F.col("nation"), 30)),
        ],
    ).select("manager", "club", "error_column")
