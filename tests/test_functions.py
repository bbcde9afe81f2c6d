"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from touchline.functions import draws
from touchline.functions import text as tx
from touchline.operators.checks import outside
from touchline.plans.matches import load_part


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_kickoff_keeps_local_wall_clock(spark):
    df = spark.createDataFrame([("2022-08-05T23:30:00-02:00",)], "v string")
    row = df.select(tx.kickoff_date("v").alias("d"), tx.kickoff_time("v").alias("t")).first()
    assert row["d"] == dt.date(2022, 8, 5)
    assert row["t"] == "23:30:00"


def test_utc_offset(spark):
    df = spark.createDataFrame([("2022-08-05T23:30:00-02:00",), ("2020-02-03T20:30:00+05:30",)], "v string")
    assert [r[0] for r in df.select(tx.utc_offset_seconds("v")).collect()] == [-7200, 19800]


def test_split_first_space(spark):
    df = spark.createDataFrame([("A",), ("A B C",), ("A ",)], "v string")
    before, after = tx.split_first_space("v")
    assert [tuple(r) for r in df.select(before, after).collect()] == [("A", None), ("A", "B C"), ("A", "")]


def test_player_name_parts(spark):
    df = spark.createDataFrame([("A B C",), ("A",), ("A ",), ("A  B",), ("Dan van Holt",)], "v string")
    given, surname = tx.player_name_parts("v")
    got = [tuple(r) for r in df.select(given, surname).collect()]
    assert got == [("A", "B C"), ("", "A"), ("", "A"), ("A", " B"), ("Dan", "van Holt")]


def test_height(spark):
    df = spark.createDataFrame([("190cm",), ("99cm",), (None,)], "v string")
    assert [r[0] for r in df.select(tx.height_cm("v")).collect()] == [190, None, None]


def test_possession_two_ways(spark):
    df = spark.createDataFrame([("55%",), ("5%",), ("100%",), (None,), (" 58%",), ("1OO%",)], "v string")
    suffix = tx.percent_by_suffix("v", trim=True)
    rows = df.select(suffix.value, suffix.bad, tx.percent_by_prefix("v")).collect()
    assert [tuple(r) for r in rows] == [
        (55, False, 55),
        (5, False, None),
        (100, False, 10),
        (None, False, None),
        (58, False, None),
        (None, True, None),
    ]


def test_strict_integer_text(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), (None,), ("-1",), ("x",), ("99999999999999999999",)], "v string")
    p = tx.parse_integer("v", "bigint")
    assert [tuple(r) for r in df.select(p.value, p.bad).collect()] == [
        (12, False),
        (0, False),
        (0, False),
        (-1, False),
        (None, True),
        (None, True),
    ]


def test_iso_date_rejects_other_layouts(spark):
    df = spark.createDataFrame([("2024-02-29",), ("05/08/2019",), ("2023-02-30",), ("",)], "v string")
    p = tx.parse_iso_date("v")
    assert [tuple(r) for r in df.select(p.value, p.bad).collect()] == [
        (dt.date(2024, 2, 29), False),
        (None, True),
        (None, True),
        (None, False),
    ]


def test_add_whole_years_leap_day(spark):
    out = _one(spark, dt.date(2024, 2, 29), draws.add_whole_years(F.col("v"), F.lit(1)), "v date")
    assert out == dt.date(2025, 2, 28)


def test_load_part(spark):
    df = spark.createDataFrame([(29,), (30,), (None,)], "v int")
    assert [r[0] for r in df.select(load_part(F.col("v"))).collect()] == ["initial", "later", None]


def test_range_check_passes_null(spark):
    df = spark.createDataFrame([(0,), (1,), (99,), (100,), (None,)], "v int")
    assert [r[0] for r in df.select(outside(F.col("v"), 1, 99)).collect()] == [True, False, False, True, False]


def test_uniform_draw_matches_published_value(spark):
    df = spark.createDataFrame([(7,)], "k int")
    assert df.select(draws.uniform(42, "foot", "k")).first()[0] == 0.44502777815796435


def test_weighted_choice_shares(spark):
    n = 20000
    df = spark.range(n).select(draws.weighted_choice(draws.uniform(1, "foot", "id"), draws.BETTER_FOOT_WEIGHTS).alias("f"))
    shares = {r["f"]: r["count"] / n for r in df.groupBy("f").count().collect()}
    for value, weight in draws.BETTER_FOOT_WEIGHTS:
        assert abs(shares[value] - weight) < 4 / n**0.5


def _py_integer(text):
    """Plain-Python statement of the staged integer rule: trimmed optional minus and ASCII digits."""
    t = (text or "").strip(" ")
    if t == "":
        return 0, False
    body = t[1:] if t.startswith("-") else t
    if body and body.isascii() and body.isdigit():
        value = int(t)
        if -(2**63) <= value < 2**63:
            return value, False
    return None, True


def _py_name(name):
    if name is None:
        return None, None
    if " " not in name:
        return "", name
    before, after = name.split(" ", 1)
    if after == "":
        return "", before
    return before, after


def test_parsers_against_plain_python_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st_

    alphabet = st_.sampled_from(list("0123456789 -+.%xAé٣"))
    samples = []

    @settings(max_examples=300, deadline=None)
    @given(st_.one_of(st_.none(), st_.text(alphabet, max_size=22)))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    parsed = tx.parse_integer("v", "bigint")
    given_name, surname = tx.player_name_parts("v")
    rows = df.select("v", parsed.value, parsed.bad, given_name, surname).collect()
    for row in rows:
        assert (row[1], row[2]) == _py_integer(row[0]), row[0]
        assert (row[3], row[4]) == _py_name(row[0]), row[0]
