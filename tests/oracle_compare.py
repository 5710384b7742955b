"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb

TABLES = (
    "fetch_runs",
    "feed_pages",
    "temperature_records",
    "coefficient_records",
    "temperature_store",
    "coefficient_store",
    "school_periods",
    "public_holiday_rules",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("n", "nan")
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", None)
    return ("s", str(v))


def _sort_key(row):
    # Floats are rounded for sorting only; the comparison itself uses a tolerance.
    out = []
    for kind, v in row:
        if kind == "n" and isinstance(v, float):
            out.append((kind, round(v, 6)))
        else:
            out.append((kind, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n" and isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    return a == b


def diff_rows(left: Sequence[Sequence], right: Sequence[Sequence], limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    ln = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    rn = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    problems = []
    if len(ln) != len(rn):
        problems.append(f"row counts differ: {len(ln)} vs {len(rn)}")
        ls, rs = set(ln), set(rn)
        problems += [f"only left: {r}" for r in list(ls - rs)[:limit]]
        problems += [f"only right: {r}" for r in list(rs - ls)[:limit]]
        return problems
    for a, b in zip(ln, rn):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
