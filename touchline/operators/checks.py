"""Row rules and the "first violation" of a row.

A warehouse table's constraints (required columns, keys, ranges, widths, parents) become boolean
columns. A rejected row reports one violation: the lowest error code, and within it the first
column in the table's column order. Both are computed in one expression with ``least`` over
encoded integers, so validation stays a narrow, codegen'd projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.runtime import materialize, new_run_dir

# Error codes, in precedence order.
CONVERSION = 1  # a non-empty field does not convert to the column's type
TYPE_DOMAIN = 2  # a value outside the range its storage type allows (unsigned byte, width)
NOT_NULL = 3  # a required column is missing
CHECK = 4  # a value breaks a check constraint
FOREIGN_KEY = 5  # a reference to a parent row that does not exist
PRIMARY_KEY = 6  # a key already held by an earlier row

_SLOTS = 1000


@dataclass(frozen=True)
class Rule:
    """``violated`` is true when the row breaks the rule; NULL counts as passing."""

    code: int
    column: str
    violated: Column
    name: str = ""


def outside(c: Column, low: int | None, high: int | None) -> Column:
    """True when ``c`` is below ``low`` or above ``high``; NULL passes."""
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return F.coalesce(cond, F.lit(False))


def wider_than(c: Column, width: int) -> Column:
    """True when text has more than ``width`` characters (code points); NULL passes."""
    return F.coalesce(F.char_length(c) > F.lit(width), F.lit(False))


def first_violation(rules: Sequence[Rule], column_order: Sequence[str]) -> tuple[Column, Column]:
    """(error_code, error_column) of the first broken rule, both NULL when none is broken."""
    order = {name: i for i, name in enumerate(column_order)}
    encoded = [
        F.when(F.coalesce(r.violated, F.lit(False)), F.lit(r.code * _SLOTS + order[r.column]))
        for r in rules
    ]
    best = F.least(*encoded) if len(encoded) > 1 else encoded[0]
    code = (best / F.lit(_SLOTS)).cast("int")
    names = F.array(*[F.lit(n) for n in column_order])
    column = F.when(best.isNotNull(), F.element_at(names, (best % F.lit(_SLOTS)).cast("int") + 1))
    return code, column


def first_holders(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], eligible: Column) -> DataFrame:
    """One row per key without NULLs: ``_first_holder``, its first eligible row's order, and ``_rows``.

    Each task combines its own rows first, so a hot key costs one partial row per task.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.min(F.when(eligible, order)).alias("_first_holder"), F.count(F.lit(1)).alias("_rows"))
    )


def earlier_holder(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    eligible: Column,
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``: true when an earlier eligible row (by ``order_cols``) holds the same key.

    The first holders of repeated keys are written before they are joined back, so that Spark can split
    the rows of a hot key over several tasks; rows with a NULL key are never flagged.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    firsts = first_holders(df, key_cols, order_cols, eligible).where("_rows > 1").drop("_rows")
    firsts = materialize(firsts, new_run_dir(df.sparkSession, "first-holders"))
    joined = df.join(firsts, list(key_cols), "left")
    return joined.withColumn(
        flag_col, F.coalesce(F.col("_first_holder") < order, F.lit(False))
    ).drop("_first_holder")
