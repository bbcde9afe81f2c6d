"""Whole-season flows: the staged initial and later loads equal a one-shot load."""

from __future__ import annotations

from touchline.plans import season
from touchline.plans import staging as st
from touchline.plans.matches import prepared_matches


def test_season_load_equals_one_shot_load(spark, sf001):
    table = season.season_load_end_to_end(spark, sf001)
    n = st.referee_count(spark, sf001)
    prepared = prepared_matches(spark.read.parquet(f"{sf001}/fixture_results.parquet"), n)
    assert table.count() == prepared.count()
    assert table.select("match_id").distinct().count() == table.count()
    # Unplayed fixtures have no goals; an empty number is staged as 0.
    compared = ["match_id", "referee_id", "matchday_number", "home_team_goals", "away_team_goals"]
    assert table.join(prepared.fillna(0, ["home_team_goals", "away_team_goals"]).select(*compared), compared).count() == table.count()
