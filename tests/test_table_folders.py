"""Stream jobs read a landing table that is a folder of files as they read one file."""

from __future__ import annotations

from compare import multiset_diff, rows_of
from touchline.streaming import feeds


def _same_from_folders(spark, scratch, sf001, job, *tables):
    for name in tables:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    one_file, folder = (job(spark, tables_dir) for tables_dir in (sf001, scratch))
    assert one_file.count() > 0
    assert multiset_diff(*(rows_of(rows.toPandas(), one_file.columns) for rows in (one_file, folder))) == ([], [])


def test_latest_cards_from_a_folder(spark, scratch, sf001):
    _same_from_folders(spark, scratch, sf001, feeds.latest_cards_stream, "player_cards")


def test_latest_results_from_a_folder(spark, scratch, sf001):
    _same_from_folders(spark, scratch, sf001, feeds.latest_results_stream, "fixture_results")


def test_live_standings_from_a_folder(spark, scratch, sf001):
    _same_from_folders(spark, scratch, sf001, feeds.live_standings_stream, "fixture_results")


def test_side_statistics_from_folders(spark, scratch, sf001):
    _same_from_folders(spark, scratch, sf001, feeds.side_stats_stream_dedup, "home_team_stats", "away_team_stats")
