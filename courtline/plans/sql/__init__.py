"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is one statement over views named after the tables
(box_lines, box_games, roster_players, league_teams, api_pages). The text
``{common}`` is replaced by the shared definitions in ``common.sql``: the
cleaned fact and the views built on it. Tests run these statements in DuckDB
and compare the results with the Spark queries.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(HERE, name), encoding="utf-8") as fh:
        return fh.read()


def load(name: str) -> str:
    text = _read(f"{name}.sql")
    return text.replace("{common}", _read("common.sql").strip().rstrip(","))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and f != "common.sql")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
