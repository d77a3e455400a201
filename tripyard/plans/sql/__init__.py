"""DuckDB queries stating what each query returns, used to test them.

``base.sql`` holds shared definitions (clean trips, the hourly and daily marts,
the zone profile); each other file is one query written against them.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql")) as f:
        return f.read()


def expected_sql(name: str) -> str:
    """The full DuckDB query for ``name`` over views named after the tables."""
    return "WITH " + _read("base") + "\nSELECT * FROM (\n" + _read(name) + "\n) AS result"


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and f != "base.sql")
