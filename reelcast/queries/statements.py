"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Tests compare each query with the statement of the same name under ``sql/``. Input tables must be
registered as views. A ``${name}`` placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _SQL_DIR.glob("*/*.sql")}


def names() -> set[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return set(_find_sql_files())


def render_statement(name: str) -> str:
    """Return the named SQL statement with its subquery placeholders expanded recursively."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
