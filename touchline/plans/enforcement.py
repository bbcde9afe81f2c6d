"""Filling all warehouse tables under their declared rules.

The rules are compiled from the table contracts of :mod:`touchline.plans.warehouse`, so a changed declaration
changes what is refused, here and nowhere else. Tables are filled parents first. A row that breaks a rule is
diverted with the rule's code and column; a child whose parent was diverted follows it.

Two more jobs write every row and report the breaches instead: one for the whole warehouse, one that names the
players concerned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import draws
from touchline.operators.checks import (
    CHECK,
    FOREIGN_KEY,
    NOT_NULL,
    PRIMARY_KEY,
    TYPE_DOMAIN,
    Rule,
    earlier_holder,
    first_violation,
    outside,
    wider_than,
)
from touchline.plans import dimensions as dm
from touchline.plans import matches as mt
from touchline.plans import players as pl
from touchline.plans.warehouse import (
    CLUBS,
    MANAGERS,
    MATCHES,
    PLAYER_ATTRIBUTES,
    PLAYERS,
    REFEREES,
    STADIUMS,
    TEAM_MATCH_STATS,
    Contract,
)
from touchline.runtime import materialize, new_run_dir
from touchline.sources.sinks import append_table
from touchline.sources.tables import read_table

#: Offsides are carried along, without a rule of their own.
_STATS = replace(
    TEAM_MATCH_STATS,
    ranges=tuple(rule for rule in TEAM_MATCH_STATS.ranges if rule[0] != "offsides"),
    domains=tuple(rule for rule in TEAM_MATCH_STATS.domains if rule[0] != "offsides"),
)
#: Parents come before the tables that refer to them.
IN_ORDER = (REFEREES, MANAGERS, STADIUMS, CLUBS, PLAYERS, PLAYER_ATTRIBUTES, MATCHES, _STATS)


def row_rules(contract: Contract) -> list[Rule]:
    """The rules of a table that a row breaks or keeps by itself: widths, storage ranges, required values, checks."""
    col = F.col
    rules = [Rule(TYPE_DOMAIN, name, wider_than(col(name), width), "width") for name, width in contract.widths]
    rules += [Rule(TYPE_DOMAIN, name, outside(col(name), low, high), "range") for name, low, high in contract.domains]
    rules += [Rule(NOT_NULL, name, col(name).isNull(), "not_null") for name in contract.required]
    rules += [Rule(CHECK, name, outside(col(name), low, high), "range") for name, low, high in contract.ranges]
    rules += [Rule(CHECK, name, ~col(name).isin(*values), "allowed_value") for name, values in contract.allowed]
    return rules


def _orphan_flags(rows: DataFrame, contract: Contract, parents: Mapping[str, DataFrame]) -> tuple[DataFrame, list[Rule]]:
    """``rows`` with a flag for each reference whose parent is missing, and the rules that read them."""
    rules = []
    for column, table, parent_column in contract.foreign_keys:
        flag = f"_no_{column}"
        known = parents[table].select(F.col(parent_column).alias(column)).distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, column, "left").withColumn(flag, F.col(column).isNotNull() & F.col("_known").isNull()).drop("_known")
        rules.append(Rule(FOREIGN_KEY, column, F.col(flag), "foreign_key"))
    return rows, rules


def refusals(rows: DataFrame, contract: Contract, parents: Mapping[str, DataFrame], order: str) -> DataFrame:
    """``rows`` with the code and column of their first violation, both missing where the table accepts them.

    Of acceptable rows with one key, the first by ``order`` takes it.
    """
    flagged, orphaned = _orphan_flags(rows, contract, parents)
    code, column = first_violation([*row_rules(contract), *orphaned], contract.schema.names)
    checked = flagged.withColumn("error_code", code).withColumn("error_column", column)
    if contract.primary_key:
        checked = earlier_holder(checked, contract.primary_key, [order], F.col("error_code").isNull(), "_taken")
        taken = F.col("error_code").isNull() & F.col("_taken")
        checked = checked.withColumn("error_column", F.when(taken, F.lit(contract.primary_key[0])).otherwise(F.col("error_column")))
        checked = checked.withColumn("error_code", F.when(taken, F.lit(PRIMARY_KEY)).otherwise(F.col("error_code")))
    return checked.select(*rows.columns, "error_code", "error_column")


def prepared_tables(spark: SparkSession, tables_dir: str, root: str, seed: int = draws.DEFAULT_SEED) -> dict[str, DataFrame]:
    """The rows for each warehouse table, written once below ``root`` and numbered in ``_row``."""

    def source(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    def written(rows: DataFrame, name: str) -> DataFrame:
        return materialize(rows.withColumn("_row", F.monotonically_increasing_id()), f"{root}/_prepared/{name}")

    tables = {
        "referees": written(dm.referees_frame(source("referee_sheet"), seed), "referees"),
        "managers": written(dm.managers_frame(source("manager_sheet"), seed), "managers"),
        "stadiums": written(dm.stadiums_frame(source("stadium_sheet"), seed), "stadiums"),
    }
    tables["clubs"] = written(dm.clubs_frame(source("club_directory"), tables["managers"], tables["stadiums"]), "clubs")
    players = pl.prepared_players_wide(source("player_cards"), source("club_directory"), source("player_values"), seed=seed)
    tables["players"] = tables["player_attributes"] = written(players, "players")
    matches = mt.prepared_matches(source("fixture_results"), tables["referees"].count(), seed)
    tables["matches"] = written(matches, "matches")
    stats = mt.prepared_team_stats(source("home_team_stats"), source("away_team_stats"), tables["matches"])
    tables["team_match_stats"] = written(stats.where(F.col("load_part").isNotNull()), "team_match_stats")
    return tables


def _table_rows(rows: DataFrame, contract: Contract, *more: str) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in contract.schema.fields], *more)


def load_enforced(tables: Mapping[str, DataFrame], root: str, contracts: Sequence[Contract] = IN_ORDER) -> DataFrame:
    """Fills the tables of ``contracts`` below ``root`` in their order; rows per table, error code and column.

    Accepted rows go to ``{table}``, the others with code and column to ``{table}_refused``. Accepted rows count
    under code 0.
    """
    loaded, counts = {}, []
    for contract in contracts:
        rows = _table_rows(tables[contract.name], contract, "_row")
        checked = materialize(refusals(rows, contract, loaded, "_row"), f"{root}/_checked/{contract.name}")
        append_table(_table_rows(checked.where("error_code is null"), contract), f"{root}/{contract.name}")
        append_table(_table_rows(checked.where("error_code is not null"), contract, "error_code", "error_column"), f"{root}/{contract.name}_refused")
        loaded[contract.name] = checked.sparkSession.read.schema(contract.schema).parquet(f"{root}/{contract.name}")
        code, column = F.coalesce("error_code", F.lit(0)).alias("error_code"), F.coalesce("error_column", F.lit("")).alias("error_column")
        counts.append(checked.select(F.lit(contract.name).alias("table_name"), code, column))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "error_code", "error_column").agg(F.count("*").alias("rows"))


def enforced_warehouse_load(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """All eight tables filled under their rules: how many rows each accepted, and refused for which reason."""
    root = new_run_dir(spark, "enforced_warehouse_load")
    return load_enforced(prepared_tables(spark, tables_dir, root, seed), root)


def _any(rules: list[Rule]) -> Column:
    return reduce(or_, [F.coalesce(rule.violated, F.lit(False)) for rule in rules], F.lit(False))


def warehouse_build_end_to_end(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """All eight tables written with every row, and how many rows of each break its rules."""
    root = new_run_dir(spark, "warehouse_build_end_to_end")
    tables, built, reports = prepared_tables(spark, tables_dir, root, seed), {}, []
    for contract in IN_ORDER:
        path = f"{root}/{contract.name}"
        append_table(_table_rows(tables[contract.name], contract), path)
        rows = built[contract.name] = spark.read.schema(contract.schema).parquet(path)
        rules = row_rules(contract)
        missing = [rule for rule in rules if rule.code == NOT_NULL and rule.column not in contract.primary_key]
        flagged, orphaned = _orphan_flags(rows, contract, built)
        key = F.struct(*contract.primary_key) if contract.primary_key else None
        reports.append(
            flagged.agg(
                F.count("*").alias("rows"),
                (F.lit(0) if key is None else F.count("*") - F.count_distinct(key)).cast("long").alias("repeated_keys"),
                F.count_if(_any(missing)).alias("missing_values"),
                F.count_if(_any(orphaned)).alias("orphans"),
                F.count_if(_any([rule for rule in rules if rule.code == CHECK])).alias("check_breaches"),
            ).select(F.lit(contract.name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, reports)


def players_load_end_to_end(spark: SparkSession, tables_dir: str, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Players checked before they are written, with their attributes: each card with a breach, and the rule broken.

    Every row is written. All rows that share a ``player_id`` are reported, since none has a better claim to it.
    """
    root = new_run_dir(spark, "players_load_end_to_end")
    names = ("player_cards", "club_directory", "player_values")
    cards, directory, values = (read_table(spark, tables_dir, name) for name in names)
    players = materialize(pl.prepared_players_wide(cards, directory, values, seed=seed), f"{root}/_prepared/players")
    repeated = players.groupBy("player_id").count().where("count > 1").select("player_id", F.lit(True).alias("_repeated"))
    flagged, orphaned = _orphan_flags(players, PLAYERS, {"clubs": directory})
    flagged = flagged.join(repeated, "player_id", "left")
    own = [rule for rule in row_rules(PLAYERS) if rule.column not in PLAYERS.primary_key and (rule.name, rule.column) != ("width", "better_foot")]
    rules = [Rule(PRIMARY_KEY, "player_id", F.col("_repeated"), "primary_key"), *own, *orphaned, *row_rules(PLAYER_ATTRIBUTES)]
    found = [F.when(rule.violated, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.column).alias("column_name"))) for rule in rules]
    broken = flagged.withColumn("broken", F.explode(F.array_distinct(F.array_compact(F.array(*found)))))
    keys = ["row_seq", "club_id", "rule", "column_name", "player_name", "player_surname"]
    breaches = broken.select("row_seq", "club_id", "broken.*", "player_name", "player_surname").groupBy(*keys).agg(F.count("*").alias("rows"))
    breaches = materialize(breaches, f"{root}/breaches")
    append_table(_table_rows(players, PLAYERS), f"{root}/players")
    append_table(_table_rows(players, PLAYER_ATTRIBUTES), f"{root}/player_attributes")
    return breaches
