"""Run a reference SQL statement in DuckDB over a folder of tables and
compare its rows with a Spark DataFrame, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from courtline.plans.sql import load

TABLES = ["box_lines", "box_games", "roster_players", "league_teams", "api_pages"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(df, name: str, root: str, digits: int = 6):
    """Return a list of differences (empty when the results agree)."""
    cols, expected = duck(root, load(name))
    got_cols = df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: sql={cols} spark={got_cols}")
        return problems
    got = normalise([tuple(r) for r in df.collect()], digits)
    want = normalise(expected, digits)
    if len(got) != len(want):
        problems.append(f"row count spark={len(got)} sql={len(want)}")
    mism = 0
    for a, b in zip(got, want):
        if a != b:
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 10 ** (-digits + 1) * max(1, abs(y)):
                    continue
                if x != y:
                    mism += 1
                    if mism <= 3:
                        problems.append(f"row differs: spark={a} sql={b}")
                    break
    if mism:
        problems.append(f"{mism} differing rows")
    return problems
