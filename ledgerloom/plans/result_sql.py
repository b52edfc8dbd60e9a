"""DuckDB statements that state what some jobs return, used to test those jobs.

Each ``sql/<name>.sql`` file computes the result of the job registered as ``name``
over the raw tables, registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def result_statements() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has a result statement."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
