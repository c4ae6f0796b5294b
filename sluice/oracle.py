"""DuckDB statements of what some jobs return, used to test them.

Each statement lives in ``sluice/plans/sql/<job>.sql`` beside the jobs, reads the raw
feeds as views named after them, and returns the job's columns with times as naive
UTC timestamps.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql()
