"""SQL statements of what some queries return, kept beside their code.

Each ``.sql`` file next to a module states one query's result in plain
DuckDB SQL over the catalog tables (registered as views under their own
names), with the query's default parameters written in. Tests compare the
Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def sql_text(relative: str) -> str:
    """The text of ``<package>/<relative>``, for example 'operators/add_feed.sql'."""
    return (_PACKAGE / relative).read_text(encoding="utf-8")


def available() -> dict[str, str]:
    """Every shipped statement, keyed by its file name without suffix."""
    return {path.stem: path.read_text(encoding="utf-8")
            for path in sorted(_PACKAGE.rglob("*.sql"))}
