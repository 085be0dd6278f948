"""Independent DuckDB statements of what some queries return.

Each ``plans/sql/<query>.sql`` file computes one query's result from the raw
feeds (registered as views under their feed names) in plain SQL.  Files marked
``-- uses: _star`` build on the shared definitions in ``_star.sql``, which
rebuild the star schema in SQL.  Tests run them in DuckDB and compare with the
Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
SHARED = "_star"


def _compose(text: str) -> str:
    if f"-- uses: {SHARED}" not in text:
        return text
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    return f"WITH\n{shared}\n{text}"


def oracle_queries() -> dict[str, str]:
    """Query name → complete DuckDB SQL."""
    return {p.stem: _compose(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}


def statement(name: str) -> str:
    """A complete statement by file name, including the unexported ``_``-prefixed ones."""
    return _compose((SQL_DIR / f"{name}.sql").read_text())
