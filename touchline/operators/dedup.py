"""Keep-latest and distinct-with-copies, written as aggregations.

Both are hash aggregations, so Spark combines rows map-side before the shuffle: a key that holds a
third of all rows is reduced to one partial row per task instead of being sorted in one task, as
a ``row_number`` window partitioned by that key would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``keys`` (NULLs form a group of their own): the one with the largest ``order_col``.

    Rows that tie on ``order_col`` are ordered by their other columns in column order (a missing
    value ranks below any value), so the choice never depends on arrival order or partitioning
    and a delivery with goals wins over an equally recent one without. The row travels as one
    struct led by ``order_col``, and ``max`` of that struct is the wanted row.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(F.col(order_col), *[F.col(c) for c in others if c != order_col])
    latest = df.groupBy(*keys).agg(F.max(ranked).alias("_latest"))
    return latest.select(*[F.col(c) for c in keys], *[F.col(f"_latest.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def distinct_with_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Each distinct row once (NULLs equal), with how many times it was delivered."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))
