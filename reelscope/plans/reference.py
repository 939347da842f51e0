"""Reference SQL statements of what the catalog queries return.

Each ``sql/<query>.sql`` file states one query's result in plain SQL (DuckDB
dialect) over views named after the raw tables. They are independent, slower
single-machine statements of the same definitions, used to test the Spark
plans on small catalogs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every statement shipped with the library."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
