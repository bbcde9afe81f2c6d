"""Warehouse tables are created empty and typed, with their contracts recorded beside them."""

from __future__ import annotations

import json

from touchline.plans.warehouse import CONTRACTS, create_tables, read_contracts


def test_tables_and_contracts(spark, scratch):
    catalog = create_tables(spark, scratch).collect()
    assert {r["table_name"] for r in catalog} == set(CONTRACTS)
    for name, contract in CONTRACTS.items():
        table = spark.read.parquet(f"{scratch}/{name}")
        assert table.count() == 0
        assert [f.name for f in table.schema.fields] == [f.name for f in contract.schema.fields]
        assert [f.dataType for f in table.schema.fields] == [f.dataType for f in contract.schema.fields]
    recorded = {r["table_name"]: json.loads(r["contract"]) for r in read_contracts(spark, scratch).collect()}
    assert recorded["matches"]["primary_key"] == ["match_id"]
    assert ["capacity", 1, None] in recorded["stadiums"]["ranges"]
    keys = {(r["table_name"], r["column_name"]) for r in catalog if r["primary_key"]}
    assert ("players", "player_id") in keys and ("team_match_stats", "match_id") not in keys
