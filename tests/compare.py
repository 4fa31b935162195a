"""Compare a Spark result with a DuckDB query over the same source tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["race_history", "race_exports", "report_requests"]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (x if not isinstance(x, float) else round(x, 6))) for x in row)


def close(a, b, rel=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def diff(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    cols = spark_df.columns
    names, drows = duck_rows(tables_dir, sql)
    problems = []
    if names != cols:
        problems.append(f"columns differ: spark {cols} sql {names}")
        return problems
    srows = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    drows = [tuple(_norm(x) for x in r) for r in drows]
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} sql {len(drows)}")
    srows.sort(key=_key)
    drows.sort(key=_key)
    for s, d in zip(srows, drows):
        if not all(close(x, y, rel) for x, y in zip(s, d)):
            problems.append(f"spark {s} != sql {d}")
            if len(problems) >= show:
                break
    return problems
