"""Order-insensitive comparison of result tables with float tolerance."""

from __future__ import annotations

import math

import duckdb

PROJECT_TABLES = ["und_entities", "cloc_files", "cpd_files", "cpd_duplications", "metric_history"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "__float__") and not isinstance(v, (int, float, bool)):
        return float(v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v)))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_tables(cols_a, rows_a, cols_b, rows_b, limit: int = 5) -> list[str]:
    """Differences between two tables compared as multisets of rows."""
    problems = []
    if list(cols_a) != list(cols_b):
        return [f"columns differ: {list(cols_a)} vs {list(cols_b)}"]
    a = sorted(([_norm(v) for v in r] for r in rows_a), key=_sort_key)
    b = sorted(([_norm(v) for v in r] for r in rows_b), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if len(problems) >= limit:
            break
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
    return problems
