"""Streaming jobs survive restarts and replays and end equal to their batch counterparts."""

from __future__ import annotations

import datetime as dt
import os

from compare import multiset_diff, rows_of
from touchline.plans import reports
from touchline.plans.matches import latest_results
from touchline.streaming import feeds

_RESULTS = (
    "fixture_id bigint, league_id bigint, season int, fixture_date string, home_team_id bigint, home_team_name string, "
    "home_winner boolean, away_team_id bigint, away_team_name string, away_winner boolean, goals_home int, "
    "goals_away int, ingested_at timestamp_ntz"
)


def _result(fid, home, away, gh, ga, day):
    return (fid, 1, 2024, "2024-08-10T15:00:00+01:00", home, "H", None, away, "A", None, gh, ga, dt.datetime(2024, 8, day, 18))


def _same(a, b):
    cols = a.columns
    only_a, only_b = multiset_diff(rows_of(a.toPandas(), cols), rows_of(b.select(*cols).toPandas(), cols))
    return not only_a and not only_b


def test_results_stream_restart_and_late_correction(spark, scratch):
    source = f"{scratch}/landing"
    root = f"{scratch}/state"
    first = [_result(1, 10, 20, 1, 0, 10), _result(2, 20, 30, None, None, 10), _result(3, 30, 10, 2, 2, 11)]
    later = [_result(1, 10, 20, 1, 3, 12), _result(2, 20, 30, 0, 0, 12), _result(3, 30, 10, 5, 5, 9)]
    spark.createDataFrame(first, _RESULTS).coalesce(1).write.parquet(f"{source}/a")
    os.rename(f"{source}/a", f"{source}/tmp_a")
    for name in os.listdir(f"{source}/tmp_a"):
        if name.endswith(".parquet"):
            os.rename(f"{source}/tmp_a/{name}", f"{source}/batch1.parquet")
    feeds.maintain_live_standings(spark, source, "*.parquet", root)
    spark.createDataFrame(later, _RESULTS).coalesce(1).write.parquet(f"{source}/tmp_b")
    for name in os.listdir(f"{source}/tmp_b"):
        if name.endswith(".parquet"):
            os.rename(f"{source}/tmp_b/{name}", f"{source}/batch2.parquet")
    standings = feeds.maintain_live_standings(spark, source, "*.parquet", root)
    everything = spark.createDataFrame(first + later, _RESULTS)
    assert _same(standings, reports.standings(everything))
    current = {r["fixture_id"]: (r["goals_home"], r["goals_away"]) for r in latest_results(everything).collect()}
    assert current == {1: (1, 3), 2: (0, 0), 3: (2, 2)}


def _land(spark, rows, schema, folder, name):
    """Write rows as one parquet file named ``name`` in ``folder`` (a file arriving in the landing zone)."""
    tmp = f"{folder}/_tmp_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.rename(f"{tmp}/{part}", f"{folder}/{name}")


_CARDS = (
    "row_seq bigint, name string, club string, nation string, league string, rating int, main_position string, "
    "alt_positions string, pace int, shooting int, passing int, dribbling int, defending int, physicality int, "
    "height string, weight string, card_date date"
)


def _card(seq, name, nation, rating):
    # Invented card rows, made up for this test.
    return (seq, name, "Club", nation, "L", rating, "CM", "", 1, 1, 1, 1, 1, 1, "180cm", "70kg", dt.date(2020, 1, 1))


def test_latest_cards_ignore_older_versions_arriving_late(spark, scratch):
    source, root = f"{scratch}/landing", f"{scratch}/state"
    os.makedirs(source)
    _land(spark, [_card(5, "Ann", "X", 70), _card(2, "Bo", None, 60)], _CARDS, source, "a.parquet")
    feeds.maintain_latest_cards(spark, source, "*.parquet", root)
    _land(spark, [_card(3, "Ann", "X", 10), _card(9, "Bo", None, 65), _card(4, "Bo", "Y", 50)], _CARDS, source, "b.parquet")
    current = {(r["name"], r["nation"]): (r["row_seq"], r["rating"]) for r in feeds.maintain_latest_cards(spark, source, "*.parquet", root).collect()}
    assert current == {("Ann", "X"): (5, 70), ("Bo", None): (9, 65), ("Bo", "Y"): (4, 50)}


def test_side_stats_copies_survive_a_restart(spark, scratch, sf001):
    source, root = f"{scratch}/landing", f"{scratch}/state"
    os.makedirs(source)
    home = spark.read.parquet(f"{sf001}/home_team_stats.parquet")
    away = spark.read.parquet(f"{sf001}/away_team_stats.parquet")
    first_half = home.orderBy("fixture_id").limit(100)
    _land(spark, first_half.collect(), home.schema, source, "home_1.parquet")
    _land(spark, away.collect(), away.schema, source, "away_1.parquet")
    globs = {"home": "home_*.parquet", "away": "away_*.parquet"}
    feeds.maintain_side_stats(spark, source, root, globs)
    _land(spark, home.collect(), home.schema, source, "home_2.parquet")
    result = feeds.maintain_side_stats(spark, source, root, globs)
    home_rows = result.where("side = 'home'")
    assert home_rows.agg({"copies": "sum"}).first()[0] == home.count() + 100
    assert home_rows.count() == home.distinct().count()


def test_live_standings_follow_moved_and_withdrawn_results(spark, scratch):
    source, root = f"{scratch}/landing", f"{scratch}/state"
    os.makedirs(source)

    def in_season(row, season):
        return (*row[:2], season, *row[3:])

    files = [
        [_result(1, 10, 20, 1, 0, 10), _result(2, 20, 30, 2, 2, 10), in_season(_result(3, 10, 30, 4, 0, 10), 2022)],
        # Fixture 1 moves to another season, and the only result of 2022 is withdrawn.
        [in_season(_result(1, 10, 20, 1, 0, 11), 2023), in_season(_result(3, 10, 30, None, None, 11), 2022)],
        # An older delivery arrives late and changes nothing.
        [_result(1, 10, 20, 9, 9, 9)],
    ]
    for number, rows in enumerate(files):
        _land(spark, rows, _RESULTS, source, f"{number}.parquet")
        standings = feeds.maintain_live_standings(spark, source, "*.parquet", root)
        delivered = [row for earlier in files[: number + 1] for row in earlier]
        assert _same(standings, reports.standings(spark.createDataFrame(delivered, _RESULTS)))
