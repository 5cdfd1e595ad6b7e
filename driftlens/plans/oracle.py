"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each statement lives in ``sql/<query>.sql`` beside the jobs and reads the input tables registered
as views under their own names.  Tests run it and compare its rows with the Spark job of the
same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load() -> dict[str, str]:
    """Query name -> SQL text for every statement in ``sql/``."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load()
