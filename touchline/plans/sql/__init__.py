"""Plain-SQL statements of what some jobs return, for checking the jobs against another engine.

Each ``NAME.sql`` file states the result of the job ``NAME`` over the landing tables registered as
views under their own names. The statements are written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
