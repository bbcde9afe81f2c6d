"""Jobs whose results are partly random or approximate, checked against brute force and their laws."""

from __future__ import annotations

import collections
import math

import duckdb
import pandas as pd
import pytest

from touchline.plans import dimensions, players, reports, season
from touchline.plans.matches import referee_assignment


def _pdf(path: str) -> pd.DataFrame:
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}')").df()


def _split(name):
    if name is None or " " not in name:
        return name, None
    i = name.index(" ")
    return name[:i], name[i + 1:]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sheet_dimensions_keep_every_row_with_permutation_keys(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    refs = dimensions.build_referees(spark, tables).toPandas()
    sheet = _pdf(f"{tables}/referee_sheet.parquet")
    assert sorted(refs["referee_id"]) == list(range(len(sheet)))
    got = sorted(zip(refs["referee_name"], refs["referee_surname"].where(refs["referee_surname"].notna(), None)), key=repr)
    want = sorted((_split(n) for n in sheet["name"]), key=repr)
    assert got == want
    managers = dimensions.build_managers(spark, tables).toPandas()
    assert sorted(managers["manager_id"]) == list(range(len(_pdf(f"{tables}/manager_sheet.parquet"))))
    stadiums = dimensions.build_stadiums(spark, tables).toPandas()
    stadium_sheet = _pdf(f"{tables}/stadium_sheet.parquet")
    assert sorted(stadiums["stadium_id"]) == list(range(len(stadium_sheet)))
    assert stadiums["capacity"].max() == stadium_sheet["capacity"].max()


def test_clubs_fan_out_by_manager_and_stadium_matches(spark, data_root):
    tables = f"{data_root}/odd"
    clubs = dimensions.build_clubs(spark, tables).toPandas()
    directory = _pdf(f"{tables}/club_directory.parquet")
    managers = _pdf(f"{tables}/manager_sheet.parquet")["club"].value_counts()
    stadiums = _pdf(f"{tables}/stadium_sheet.parquet")["club"].value_counts()
    for _, club in directory.iterrows():
        expected = max(managers.get(club["club_name"], 0), 1) * max(stadiums.get(club["club_name"], 0), 1)
        assert (clubs["club_id"] == club["club_id"]).sum() == expected


def test_surrogate_keys_are_the_same_across_jobs(spark, data_root):
    tables = f"{data_root}/sf0.01"
    keyed = dimensions.shuffled_surrogate_keys(spark, tables).toPandas()
    managers = dimensions.build_managers(spark, tables).toPandas()
    from_keys = keyed[keyed["sheet"] == "manager_sheet"]
    assert sorted(from_keys["surrogate_id"]) == sorted(managers["manager_id"])
    sheet = _pdf(f"{tables}/manager_sheet.parquet")
    assert sorted(from_keys["row_text"]) == sorted(sheet["manager"])


def test_referee_counts_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    counts = referee_assignment(spark, tables).toPandas()
    m = duckdb.connect().execute(f"SELECT count(DISTINCT fixture_id) FROM '{tables}/fixture_results.parquet'").fetchone()[0]
    n = len(_pdf(f"{tables}/referee_sheet.parquet"))
    assert counts["matches"].sum() == m
    assert counts["referee_id"].between(0, n - 1).all()
    assert (abs(counts["matches"] - m / n) <= 5 * math.sqrt(m / n)).all()


def test_squads_fixed_columns_match_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.01"
    squads = reports.report_squads(spark, tables).toPandas().set_index("club_id")
    wide = players.prepare_players(spark, tables).toPandas()
    grouped = wide.groupby("club_id")
    for club_id, rows in grouped:
        assert squads.loc[club_id, "squad_size"] == len(rows)
        assert math.isclose(squads.loc[club_id, "mean_height"], rows["height"].mean(), rel_tol=1e-9)
    assert len(squads) == grouped.ngroups


def test_prepared_players_resolve_every_league_card(spark, data_root):
    tables = f"{data_root}/odd"
    prepared = players.prepare_players(spark, tables).toPandas()
    attributes = players.prepare_player_attributes(spark, tables).toPandas()
    fill = players.market_value_fill(spark, tables).toPandas()
    assert len(prepared) == len(fill) == len(attributes)
    assert sorted(prepared["player_id"].unique()) == list(range(prepared["player_id"].nunique()))
    assert set(prepared["better_foot"]) <= {"Left", "Right", "Both"}
    merged = prepared.merge(attributes, on=["player_id", "club_id", "player_name", "player_surname"])
    assert len(merged) >= len(prepared)


def test_staging_export_reads_back_every_prepared_row(spark, data_root):
    tables = f"{data_root}/sf0.01"
    summary = season.export_staging_csv(spark, tables).toPandas().set_index(["entity", "folder"])["rows"]
    matches = season.prepare_matches(spark, tables).toPandas()["load_part"].value_counts()
    assert summary[("matches", "main")] == matches["initial"]
    assert summary[("matches", "additional")] == matches["later"]


def test_player_value_by_position_matches_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = reports.player_value_by_position(spark, tables).toPandas().set_index(["club_id", "main_position"])
    fill = players.market_value_fill(spark, tables).toPandas()
    cards = players.league_players_resolved(spark, tables).toPandas()
    positions = _pdf(f"{tables}/player_cards.parquet")[["row_seq", "main_position"]]
    rows = fill.merge(positions, on="row_seq")
    assert len(cards) <= len(rows)
    for (club, position), group in rows.groupby(["club_id", "main_position"]):
        row = got.loc[(club, position)]
        assert row["players"] == len(group)
        assert row["listed_players"] == (group["value_source"] == "listed").sum()
        assert math.isclose(row["total_value"], group["market_value"].sum(), rel_tol=1e-9)
        values = sorted(group["market_value"])
        assert values[0] <= row["median_value"] <= values[-1]
    assert len(got) == rows.groupby(["club_id", "main_position"]).ngroups


def test_prepared_players_carry_what_their_card_says(spark, data_root):
    tables = f"{data_root}/sf0.01"
    wide = players.prepare_players(spark, tables).toPandas()
    attributes = players.prepare_player_attributes(spark, tables).toPandas()
    con = duckdb.connect()
    cards = con.execute(
        f"""
        SELECT d.club_id, l.nation, l.main_position, TRY_CAST(l.height[1:3] AS INTEGER) AS height, l.pace, l.physicality
        FROM (FROM '{tables}/player_cards.parquet'
              QUALIFY row_number() OVER (PARTITION BY name, club, nation ORDER BY row_seq DESC) = 1) l
        JOIN '{tables}/club_directory.parquet' d ON d.club_name = l.club WHERE l.league = 'Premier Tier'
        """
    ).fetchall()
    one_each = wide.drop_duplicates("player_id")
    values = attributes.drop_duplicates("player_id").set_index("player_id")
    got = [
        (r.club_id, r.nationality, r.position, r.height, values.pace[r.player_id], values.physicality[r.player_id])
        for r in one_each.itertuples()
    ]

    def counted(rows):
        return collections.Counter(tuple(None if x is None or x != x else x for x in row) for row in rows)

    assert counted(got) == counted(cards)


def test_keys_shared_by_namesakes_are_reported(spark, data_root):
    tables = f"{data_root}/odd"
    copies = players.prepare_players(spark, tables).toPandas()["player_id"].value_counts()
    found = players.prepared_player_violations(spark, tables).collect()
    assert {r["rule"] for r in found} <= {"primary_key", "not_null"}
    repeated = {r["player_id"]: r["rows"] for r in found if r["rule"] == "primary_key"}
    assert repeated == copies[copies > 1].to_dict()
