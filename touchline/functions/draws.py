"""Repeatable random draws as column expressions.

Invented attributes (better foot, contract expiry, birth date, a missing market value, a referee
per match) must not change between runs or with the partitioning. Each draw therefore comes from
a per-row uniform value ``u`` in [0, 1): the first 8 hex digits of
``md5("{seed}|{salt}|{row key}")`` divided by 2**32, with one salt per column so that columns are
independent. The same formula is easy to reproduce in any SQL engine.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
# Reference date for "today" in invented contract expiries and ages, so runs are repeatable.
DEFAULT_AS_OF = _dt.date(2024, 8, 1)

# Better-foot shares of the invented attribute: right 62%, both 30%, left 8%.
BETTER_FOOT_WEIGHTS = (("Right", 0.62), ("Both", 0.30), ("Left", 0.08))
# Invented birth dates are uniform over the 6,210 days starting 1985-01-01.
BIRTH_DATE_START = _dt.date(1985, 1, 1)
BIRTH_DATE_DAYS = 6210
# Contract expiry is as_of plus 1, 2, 3 or 4 whole years, each equally likely.
CONTRACT_YEARS = (1, 2, 3, 4)
# Missing market values are drawn from U(1, 50) million euros, one decimal.
IMPUTED_VALUE_LOW, IMPUTED_VALUE_HIGH = 1.0, 50.0


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A repeatable uniform value in [0, 1) for the row identified by ``keys``."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def weighted_choice(u: Column, weights: Sequence[tuple[str, float]]) -> Column:
    """Pick a category by cumulative weight: the first whose running share exceeds ``u``."""
    expr = None
    running = 0.0
    for i, (value, w) in enumerate(weights):
        running += w
        cond = u < F.lit(running) if i < len(weights) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def uniform_index(u: Column, n: Column | int) -> Column:
    """``floor(u * n)`` as bigint: a uniform draw from 0..n-1."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.floor(u * n_col).cast("bigint")


def add_whole_years(as_of: Column, years: Column) -> Column:
    """``as_of`` plus whole years; 29 February becomes 28 February in a common year."""
    return F.add_months(as_of, (years * 12).cast("int"))


def contract_expiry(u: Column, as_of: _dt.date) -> Column:
    years = F.lit(CONTRACT_YEARS[0]) + uniform_index(u, len(CONTRACT_YEARS))
    return add_whole_years(F.lit(as_of), years)


def birth_date(u: Column) -> Column:
    return F.date_add(F.lit(BIRTH_DATE_START), uniform_index(u, BIRTH_DATE_DAYS).cast("int"))


def imputed_value(u: Column) -> Column:
    """A value in [1.0, 50.0] with one decimal."""
    span = IMPUTED_VALUE_HIGH - IMPUTED_VALUE_LOW
    return F.bround(F.lit(IMPUTED_VALUE_LOW) + F.lit(span) * u, 1)
