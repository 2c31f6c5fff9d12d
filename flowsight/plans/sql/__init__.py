"""DuckDB SQL stating what a query returns, one ``.sql`` file per query.

Each file reads the site's tables as views named ``flow_log``, ``fw_lines``,
``watch_requests`` and ``saved_searches``. The tests run the Spark job and the
SQL over the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_sql(name: str) -> str:
    """The SQL text of one query."""
    return (_HERE / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Every query with SQL, by name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
