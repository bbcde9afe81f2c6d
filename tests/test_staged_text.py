"""Values, clock times and file names keep their meaning in staged CSV files."""

from __future__ import annotations

import os

from touchline.functions import text as tx


def test_clock_time_in_an_hour_that_the_session_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2023-03-12T02:30:00-05:00",)], "v string").select(tx.kickoff_time("v")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "02:30:00"
