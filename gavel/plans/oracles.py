"""DuckDB SQL that states what a job returns, for tests of the Spark jobs.

Each ``gavel/plans/sql/<job>.sql`` file is a standalone query over views
named after the tables (registrations, ledger, commands, bids, teams,
budgets). Jobs whose result is random, approximate or written elsewhere
have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
