"""Expected-result SQL for the deterministic jobs, in plain SQL for DuckDB.

Each ``sql/<job>.sql`` file computes what the job of that name returns, over
the tables registered as views under their names. Tests run the job on Spark and
the SQL on DuckDB and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
