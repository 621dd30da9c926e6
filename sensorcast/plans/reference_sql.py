"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``.sql`` file in ``sql/`` is named for the query it checks and runs
over the stored tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
