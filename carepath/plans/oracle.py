"""Reference SQL (DuckDB dialect) for queries whose result is exactly
defined. Each ``<query>.sql`` beside the plans states what that query returns
over the source tables registered as views under their own names; the tests
compare the Spark jobs with it."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
