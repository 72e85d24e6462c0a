"""DuckDB statements that state what some queries return.

Each ``sql/<query>.sql`` file runs over the lab's tables registered as views
under their own names; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """The DuckDB statements by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
