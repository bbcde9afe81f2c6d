"""Player preparation: dedup before the league filter, club resolution, keys and invented values."""

from __future__ import annotations

import datetime as dt

from touchline.functions import draws
from touchline.operators.ordinal import shuffled_keys
from touchline.plans import players as pl


def _cards(spark, rows):
    schema = (
        "row_seq bigint, name string, club string, nation string, league string, rating int, main_position string, "
        "alt_positions string, pace int, shooting int, passing int, dribbling int, defending int, physicality int, "
        "height string, weight string, card_date date"
    )
    data = [
        (seq, name, club, nation, league, 60, "CM", "", 50, 50, 50, 50, 50, 50, "180cm", "70kg", dt.date(2020, 1, 1))
        for seq, name, club, nation, league in rows
    ]
    return spark.createDataFrame(data, schema)


def test_dedup_comes_before_the_league_filter(spark):
    # Invented players and clubs, made up for this test.
    cards = _cards(
        spark,
        [
            (1, "Ari Vale", "A", "X", "T"),
            (2, "Ari Vale", "A", "X", "T"),
            (3, "Bo Lund", "A", "X", "T"),
            (4, "Bo Lund", "A", "X", "O"),
            (5, "Zito", "B", None, "T"),
            (6, "Zito", "B", None, "T"),
            (7, "Cy Marsh", "N", "X", "T"),
            (8, "Dan van Holt", "B", "Y", "T"),
        ],
    )
    clubs = spark.createDataFrame([(1, "A", "AAA"), (2, "B", "BBB")], "club_id bigint, club_name string, name_abbreviation string")
    resolved = pl.with_name_parts(pl.resolved_league_cards(cards, clubs, "T"))
    got = sorted((r["row_seq"], r["player_name"], r["player_surname"]) for r in resolved.collect())
    assert got == [(2, "Ari", "Vale"), (6, "", "Zito"), (8, "Dan", "van Holt")]


def test_shuffled_keys_are_a_permutation_independent_of_partitioning(spark):
    df = spark.createDataFrame([(i % 37, f"n{i % 11}") for i in range(500)], "a int, b string")
    one = shuffled_keys(df.repartition(1), seed=3, salt="s")
    many = shuffled_keys(df.repartition(9), seed=3, salt="s")
    ids = sorted(r["surrogate_id"] for r in one.collect())
    assert ids == list(range(500))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    first = [r["surrogate_id"] for r in one.orderBy("surrogate_id").limit(50).collect()]
    assert first == list(range(50))


def test_synthetic_attributes_follow_their_distributions(spark):
    n = 20000
    df = pl.synthetic_attributes(spark.range(n).withColumnRenamed("id", "row_seq"), seed=5, as_of=dt.date(2024, 2, 29))
    rows = df.collect()
    for value, weight in draws.BETTER_FOOT_WEIGHTS:
        share = sum(r["better_foot"] == value for r in rows) / n
        assert abs(share - weight) < 4 / n**0.5
    years = {r["contract_expiration"] for r in rows}
    assert years == {dt.date(2025, 2, 28), dt.date(2026, 2, 28), dt.date(2027, 2, 28), dt.date(2028, 2, 29)}
    births = [r["birth_date"] for r in rows]
    assert min(births) >= dt.date(1985, 1, 1) and max(births) <= dt.date(2001, 12, 31)
    mean_days = sum((b - dt.date(1985, 1, 1)).days for b in births) / n
    assert abs(mean_days - (dt.date(1993, 7, 2) - dt.date(1985, 1, 1)).days) < 4 * 1793 / n**0.5


def test_prepared_players_share_keys_with_attributes(spark, sf001):
    wide = pl.prepared_players_wide(
        spark.read.parquet(f"{sf001}/player_cards.parquet"),
        spark.read.parquet(f"{sf001}/club_directory.parquet"),
        spark.read.parquet(f"{sf001}/player_values.parquet"),
    )
    rows = wide.collect()
    resolved = pl.league_players_resolved(spark, sf001).count()
    assert sorted({r["player_id"] for r in rows}) == list(range(resolved))
    assert all(1.0 <= r["market_value_in_m_eur"] <= 50.0 for r in rows if r["value_source"] == "imputed")


def test_ordinal_within_groups_matches_a_plain_ranking(spark):
    import random

    from touchline.operators.ordinal import ordinal_within

    rng = random.Random(7)
    # One hot group holding most rows, plus small ones; ties on the bucket are broken by the order.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(1, 5)}", rng.randint(1, 30), rng.random(), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, day int, t double, id int")
    got = {r["id"]: r["position"] for r in ordinal_within(df, ["grp"], "day", ["t", "id"]).collect()}
    expected = {}
    for grp in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == grp), key=lambda r: (r[1], r[2], r[3]))
        expected.update({r[3]: i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_many_copies_of_one_row_are_numbered_without_gaps(spark):
    n = 150_000
    df = spark.range(n).selectExpr("if(id < 1000, id, -1) AS k")
    keyed = shuffled_keys(df, seed=3, salt="s")
    ids = sorted(r["surrogate_id"] for r in keyed.collect())
    assert ids == list(range(n))
    assert keyed.where("k = -1").count() == n - 1000
