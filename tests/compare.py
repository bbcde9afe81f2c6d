"""Compare a Spark result with a DuckDB statement over the same landing tables, as multisets."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        v = round(v, 6)
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    frame = df[columns].astype(object).where(df[columns].notna(), None)
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=2.5e-6):
                return False
        elif x != y:
            return False
    return len(a) == len(b)


def multiset_diff(left: list[tuple], right: list[tuple]) -> tuple[list, list]:
    """Rows only in ``left`` and only in ``right``; floats match within a small tolerance."""
    from collections import Counter, defaultdict

    lc, rc = Counter(map(repr, left)), Counter(map(repr, right))
    by_repr = {repr(r): r for r in left + right}
    only_l = [by_repr[k] for k in (lc - rc).elements()]
    only_r = [by_repr[k] for k in (rc - lc).elements()]
    pool = defaultdict(list)
    for r in only_r:
        pool[tuple(v for v in r if not isinstance(v, float))].append(r)
    left_over = []
    for r in only_l:
        candidates = pool[tuple(v for v in r if not isinstance(v, float))]
        match = next((c for c in candidates if _close(r, c)), None)
        if match is None:
            left_over.append(r)
        else:
            candidates.remove(match)
    right_over = [r for rs in pool.values() for r in rs]
    return sorted(map(repr, left_over)), sorted(map(repr, right_over))


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
