"""Reference DuckDB SQL over the corpus tables, used to cross-check selected query results."""

from collections.abc import Callable
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query`` from the ``sql`` directory, or None if missing."""
    path = Path(__file__).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
