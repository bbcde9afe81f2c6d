"""Sinks of the warehouse load: headed CSV folders and parquet tables.

CSV is written UTF-8 with a header and quoting, keeping leading and trailing spaces, so that a
staged file reads back to the same text. Tables are parquet folders; loads only ever append to
them (insert-only), reports are overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", max_rows_per_file: int = 0) -> None:
    """Write a headed UTF-8 CSV folder; ``overwrite`` replaces an earlier report."""
    writer = df.write.mode(mode).options(**_CSV_OPTIONS)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.csv(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a parquet table, creating it on first use."""
    df.write.mode("append").parquet(path)


def create_table(df: DataFrame, path: str) -> None:
    """Create a parquet table; fails if one already exists at ``path``."""
    df.write.mode("errorifexists").parquet(path)
