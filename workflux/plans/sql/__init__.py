"""Plain-SQL statements of what some jobs compute, over the raw tables by name.

Each file states one job's result in standard SQL (written for DuckDB), so
the Spark job can be checked against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """The SQL text for job ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
