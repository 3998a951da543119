"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a not-null predicate for ``columns``. Unlike ``dropna``, it pushes down to Parquet."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def concat_true_condition_names(conditions: Mapping[str, str]) -> str:
    """Build SQL that returns the comma-separated names of the conditions that are true."""
    name_exprs = (
        f"IF({predicate}, {literal(name)}, NULL)"
        for name, predicate in conditions.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def decoded(column: str, labels: Mapping[int, str]) -> str:
    """Build SQL that maps codes to labels, returning 'invalid' for null or unmapped codes."""
    cases = " ".join(
        f"WHEN {code} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {column} {cases} ELSE 'invalid' END"


def named(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword name."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
