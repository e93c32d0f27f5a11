"""DuckDB SQL stating what some jobs return, kept as .sql files beside the jobs.

Each file is named after the job result it computes and reads the tables
as views named after them. Tests compare the jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """SQL text per job name, for the jobs that have a statement."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
