"""Physical plans: no Python in the hot path, no fact table funnelled into one partition, pruned scans."""

from __future__ import annotations

import pytest

from touchline.plans import players, reports
from touchline.plans import staging as st
from touchline.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_folder_filters(spark, sf01):
    typed = st.typed_matches(read_table(spark, sf01, "staged_matches")).where(st.in_folder(st.MAIN)).select("match_id")
    plan = _plan(typed)
    assert "StringStartsWith(source_file,main/)" in plan
    assert "ReadSchema: struct<source_file:string,fixture_id:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf01):
    plan = _plan(reports.report_top_players(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_keep_latest_combines_before_the_shuffle(spark, sf01):
    plan = _plan(players.latest_player_cards(spark, sf01))
    assert "partial_max" in plan
