"""Rules compiled from table declarations, and tables filled parents first under them."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from touchline.plans import enforcement
from touchline.plans.warehouse import CLUBS, PLAYER_ATTRIBUTES, PLAYERS


def _tables(spark):
    clubs = [(1, "Real name", "ABC"), (1, "Real name", "ABC"), (2, None, "ABC"), (3, "x" * 51, None), (4, "Four", "FOUR"), (5, "é" * 50, "ÉÉÉ"), (None, "Keyless", None)]
    players = [
        (10, 1, "Left", 180, 50), (10, 1, "Left", 180, 50), (11, 2, "Left", 180, 50), (12, 5, "left", 180, 50), (13, 5, "Both", 256, 50),
        (14, None, "Both", 180, 50), (15, 5, None, None, None), (16, 5, "Right", 255, 100), (None, 5, "Right", 1, 1), (17, 99, "Both", 300, 0),
    ]
    clubs = spark.createDataFrame(clubs, "club_id long, club_name string, name_abbreviation string")
    players = spark.createDataFrame(players, "player_id long, club_id long, better_foot string, height int, pace int")
    filled = []
    for rows, contracts in ((clubs, [CLUBS]), (players, [PLAYERS, PLAYER_ATTRIBUTES])):
        for field in [field for contract in contracts for field in contract.schema.fields]:
            if field.name not in rows.columns:
                rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
        filled.append(rows.withColumn("_row", F.monotonically_increasing_id()))
    return {"clubs": filled[0], "players": filled[1], "player_attributes": filled[1]}


def _counts(df):
    return {tuple(row)[:3]: row["rows"] for row in df.collect()}


def test_first_violation_decides_and_children_follow_refused_parents(spark, scratch):
    found = _counts(enforcement.load_enforced(_tables(spark), scratch, [CLUBS, PLAYERS, PLAYER_ATTRIBUTES]))
    assert found == {
        ("clubs", 0, ""): 2, ("clubs", 2, "club_name"): 1, ("clubs", 2, "name_abbreviation"): 1,
        ("clubs", 3, "club_name"): 1, ("clubs", 3, "club_id"): 1, ("clubs", 6, "club_id"): 1,
        ("players", 0, ""): 3, ("players", 2, "height"): 2, ("players", 3, "club_id"): 1, ("players", 3, "player_id"): 1,
        ("players", 4, "better_foot"): 1, ("players", 5, "club_id"): 1, ("players", 6, "player_id"): 1,
        ("player_attributes", 0, ""): 4, ("player_attributes", 4, "pace"): 2, ("player_attributes", 5, "player_id"): 4,
    }
    assert sorted(row["player_id"] for row in spark.read.parquet(f"{scratch}/players").collect()) == [10, 15, 16]
    assert spark.read.parquet(f"{scratch}/players_refused").count() == 7


def test_a_changed_declaration_changes_what_is_refused(spark, scratch):
    wider = replace(CLUBS, widths=(("club_name", 60),), required=("club_id",))
    assert _counts(enforcement.load_enforced(_tables(spark), scratch, [wider])) == {
        ("clubs", 0, ""): 5, ("clubs", 3, "club_id"): 1, ("clubs", 6, "club_id"): 1
    }


def test_every_prepared_row_is_accepted_or_refused_once(spark, data_root):
    tables = f"{data_root}/odd"
    built = {row["table_name"]: row for row in enforcement.warehouse_build_end_to_end(spark, tables).collect()}
    enforced, codes = Counter(), Counter()
    for (table, code, _), rows in _counts(enforcement.enforced_warehouse_load(spark, tables)).items():
        enforced[table] += rows
        codes[table, code] += rows
    assert enforced == {table: row["rows"] for table, row in built.items()}
    for table in ("referees", "managers", "stadiums"):
        assert codes[table, 4] <= built[table]["check_breaches"] and built[table]["orphans"] == 0


def test_each_broken_player_rule_is_listed(spark, data_root):
    tables = f"{data_root}/odd"
    found = {(row["rule"], row["column_name"]) for row in enforcement.players_load_end_to_end(spark, tables).collect()}
    built = {row["table_name"]: row for row in enforcement.warehouse_build_end_to_end(spark, tables).collect()}
    assert (("primary_key", "player_id") in found) == (built["players"]["repeated_keys"] > 0)
    assert any(rule == "range" for rule, _ in found) == (built["player_attributes"]["check_breaches"] > 0)
