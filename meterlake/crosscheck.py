"""Reference implementations of the queries in DuckDB SQL over the published tables.

Each SQL file is named after its query and stored in the ``sql`` directory next to the query's
module. The SQL computes the result directly from the tables and shares no code with the Spark
implementation, so tests that compare the two cover every intermediate write and read.
``meterlake/sql/shared_views.sql`` defines the views shared across the SQL files.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS = Path(__file__).parent / "sql" / "shared_views.sql"


def get_query_sql(query: Callable) -> str | None:
    """Return self-contained reference SQL for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_views(sql: str) -> str:
    """Prepend the shared view definitions to ``sql``."""
    return f"{_SHARED_VIEWS.read_text(encoding='utf-8')}SELECT * FROM (\n{sql}\n)"
