"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `sql/<job>.sql` computes the job's result straight from the stored tables,
registered as views under their table names, and shares no logic with the Spark code;
tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
