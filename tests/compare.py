"""Compare a Spark result with a DuckDB result as multisets of rows, floats within tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

RAW_TABLES = ("loyalty_members", "flight_activity", "calendar_days", "segment_playbook", "campaign_outcomes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_rows, duck_rows, columns, rel: float = 1e-9) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        bad = [c for c, x, y in zip(columns, a, b) if not _close(x, y, rel)]
        if bad:
            problems.append(f"row {i}: {bad}: {a} vs {b}")
        if len(problems) > 5:
            break
    return problems
