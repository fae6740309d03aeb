"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``*.sql`` file beside a module is named for what it computes; tests
run it over the same snapshot tables and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIRS = [Path(__file__).parent / "operators" / "sql"]


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for d in _SQL_DIRS:
        for f in sorted(d.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
