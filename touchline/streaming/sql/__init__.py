"""Plain-SQL statements of what the streaming jobs end with, once every delivery has arrived.

Each ``NAME.sql`` file states the final table of the streaming job ``NAME`` over the landing tables
registered as views under their own names. The statements are written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
