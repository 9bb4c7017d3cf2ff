"""Runnable jobs of ``(spark, tables_dir)``.

Beside the job modules, ``<job>.sql`` files state in SQL, over the tables
registered as views under their own names, what a job returns; the tests
compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """The SQL statement of every job that has one, keyed by job name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
