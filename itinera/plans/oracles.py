"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, over the input tables registered as
views under their own names, the rows the Spark job of the same name returns.
They are written for DuckDB and serve as independent checks of the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
