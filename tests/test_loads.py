"""Insert-only loads: routing order, keys, replays, and the initial load's all-or-nothing rule."""

from __future__ import annotations
from touchline.plans import staging as st
from touchline.sources.tables import STAGED_MATCH_SCHEMA, STAGED_TEAM_STAT_SCHEMA


def _match_rows(spark, rows, folder="additional"):
    """Staged match text; each row is (line, fixture_id, goals_home, referee_id, matchday)."""
    data = [
        (f"{folder}/b.csv", line, fid, "10", "Home", "11", "Away", goals, "0", "2024-01-01", "15:00:00", md, ref)
        for line, fid, goals, ref, md in rows
    ]
    return st.typed_matches(spark.createDataFrame(data, STAGED_MATCH_SCHEMA))


def _routes(df):
    return {r["line_no"]: (r["route"], r["error_code"]) for r in df.collect()}


def _stat_rows(spark, pairs, folder):
    data = [
        (f"{folder}/s.csv", i + 1, str(m), str(c), "T", "1", "2", "3", "4", "0", "50%", "1", "0", "1.2", "1", "5")
        for i, (m, c) in enumerate(pairs)
    ]
    return st.typed_team_stats(spark.createDataFrame(data, STAGED_TEAM_STAT_SCHEMA))


def test_team_stat_rules(spark):
    data = [
        ("additional/s.csv", 1, "7", "3", "T", "-2", "2", "3", "4", "0", "50%", "1", "0", "1.2", "1", "5"),
        ("additional/s.csv", 2, "7", "3", "T", "1", "2", "3", "4", "0", "1OO%", "1", "0", "1.2", "1", "5"),
        ("additional/s.csv", 3, "7", "3", "T", "1", "2", "3", "4", "0", "50%", "1", "0", "n/a", "2", "5"),
        ("additional/s.csv", 4, "7", "", "T", "1", "2", "3", "4", "0", "", "1", "0", "", "0", "5"),
    ]
    typed = st.typed_team_stats(spark.createDataFrame(data, STAGED_TEAM_STAT_SCHEMA))
    got = {r["line_no"]: (r["error_code"], r["error_column"]) for r in st.team_stat_violations(typed).collect()}
    assert got == {1: (2, "shots_on_goal"), 2: (1, "ball_possession"), 3: (1, "expected_goals"), 4: (None, None)}
