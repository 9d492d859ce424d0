"""Plain SQL statements of what some jobs return, for checking them in DuckDB.

Each ``<name>.sql`` file sits in a ``sql`` folder beside the code of the job it
describes and reads the input tables by their names as views.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Job name to the path of its SQL statement."""
    return {p.stem: p for p in sorted(_PACKAGE.glob("*/sql/*.sql"))}


def sql_text(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    return sql_files()[name].read_text()


def all_sql() -> dict[str, str]:
    """Every job name with its SQL statement."""
    return {name: path.read_text() for name, path in sql_files().items()}
