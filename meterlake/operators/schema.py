"""Normalize column names and types to handle schema drift between DataFrames."""

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.sql import literal, quoted
from meterlake.functions.text import parse_text
from meterlake.schemas import Columns

BAD_VALUES = "bad_values"

INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOATING_TYPES = ("float", "double")

# A cast to a later type in this list never fails.
_TYPE_WIDENING_ORDER = (*INTEGRAL_TYPES, *FLOATING_TYPES, "string")


def lower_names(rows: DataFrame) -> DataFrame:
    """Lower-case the column names, raising ValueError if any would collide."""
    names = [name.lower() for name in rows.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Column names collide once lower-cased: {', '.join(duplicates)}"
        )
    return rows if names == rows.columns else rows.toDF(*names)


def conform_to_schema(rows: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing columns with null."""
    rows = lower_names(rows)
    source_types = dict(rows.dtypes)
    if list(source_types.items()) == list(schema.items()):
        return rows

    def build_select_expr(name: str, data_type: str) -> str:
        if source_types.get(name) == data_type:
            return quoted(name)
        return f"CAST({quoted(name) if name in source_types else 'NULL'} AS {data_type}) AS {quoted(name)}"

    return rows.selectExpr(
        *(build_select_expr(name, data_type) for name, data_type in schema.items())
    )


def cast_columns(rows: DataFrame, schema: Columns) -> DataFrame:
    """Cast the columns of ``rows`` that appear in ``schema`` and pass the others through."""
    rows = lower_names(rows)
    return conform_to_schema(
        rows, {name: schema.get(name, source_type) for name, source_type in rows.dtypes}
    )


def try_cast_column(name: str, source_type: str, target_type: str) -> Column:
    """Cast column ``name`` from ``source_type`` to ``target_type``, yielding null on failure."""
    column = quoted(name)
    if source_type == "string":
        return parse_text(column, target_type)
    if source_type in FLOATING_TYPES and target_type == "bigint":
        # 2 ** 63 overflows bigint by one, but Spark would silently clamp it to the maximum.
        column = f"nullif({column}, pow(2, 63))"
    return F.expr(f"try_cast({column} AS {target_type})")


def cast_columns_checked(
    rows: DataFrame, schema: Columns, lenient: bool = False
) -> DataFrame:
    """Like :func:`cast_columns`, but never silently nulls a value, regardless of ANSI mode.

    A value that can't be cast to its target type fails the job. If ``lenient``, it becomes null
    instead and is counted in a new column, ``bad_values``. Casts that only truncate a fraction or
    lose precision are allowed; :func:`count_rounded_values` counts those.
    """
    rows = lower_names(rows)
    unsafe_casts = {
        name: source_type
        for name, source_type in rows.dtypes
        if _cast_can_fail(source_type, schema.get(name, source_type))
    }
    temp_names = {
        name: f"_converted_{position}" for position, name in enumerate(unsafe_casts)
    }
    converted_df = rows.withColumns(
        {
            temp_names[name]: try_cast_column(name, source_type, schema[name])
            for name, source_type in unsafe_casts.items()
        }
    )
    failure_predicates = {
        name: f"{quoted(name)} IS NOT NULL AND {temp_names[name]} IS NULL"
        for name in unsafe_casts
    }
    output_exprs = {name: temp_names.get(name, quoted(name)) for name in rows.columns}
    if lenient:
        output_exprs[BAD_VALUES] = (
            " + ".join(f"INT({predicate})" for predicate in failure_predicates.values())
            or "0"
        )
    else:
        for name, predicate in failure_predicates.items():
            error_message = literal(
                f"Column {name} holds a value that is no valid {schema[name]}: "
            )
            output_exprs[name] = (
                f"IF({predicate}, raise_error({error_message} || STRING({quoted(name)})), {temp_names[name]})"
            )
    checked_df = converted_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in output_exprs.items())
    )
    return cast_columns(checked_df, schema)


def cast_columns_lossless(rows: DataFrame, schema: Columns) -> DataFrame:
    """Like :func:`cast_columns`, but fails the job if a round-trip cast would change a value."""
    rows = lower_names(rows)

    def build_checked_expr(name: str, source_type: str) -> str:
        column = quoted(name)
        target_type = schema.get(name, source_type)
        if source_type in (target_type, "void"):
            return column
        error_message = literal(
            f"Column {name} is stored as {target_type}, which would alter the value "
        )
        error_expr = f"raise_error({error_message} || STRING({column}))"
        return f"IF({_round_trip_predicate(name, source_type, target_type)}, {column}, {error_expr}) AS {column}"

    if all(
        schema.get(name, source_type) == source_type
        for name, source_type in rows.dtypes
    ):
        return rows
    return cast_columns(
        rows.selectExpr(*(build_checked_expr(*column) for column in rows.dtypes)),
        schema,
    )


def count_rounded_values(rows: DataFrame, schema: Columns) -> dict[str, int]:
    """Count the values a narrowing numeric cast changes per column, reading only those columns."""
    count_exprs = [
        f"count_if(try_cast({quoted(name)} AS {target_type}) IS NOT NULL "
        f"AND NOT {_round_trip_predicate(name, source_type, target_type)}) AS {quoted(name)}"
        for name, source_type in rows.dtypes
        if (source_type in FLOATING_TYPES or source_type.startswith("decimal"))
        and _cast_can_fail(source_type, target_type := schema.get(name, source_type))
    ]
    rounded_counts = (
        rows.selectExpr(*count_exprs).first().asDict() if count_exprs else {}
    )
    return {name: count for name, count in rounded_counts.items() if count}


def union_by_name(dfs: Iterable[DataFrame], schema: Columns | None = None) -> DataFrame:
    """Union DataFrames by lower-cased column name, filling missing columns with null.

    Each input is cast to ``schema`` first, so those columns' types don't depend on input order.
    """
    aligned_dfs = (cast_columns(df, schema or {}) for df in dfs)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def to_data_dictionary_type(data_type: str) -> str:
    """Map a Spark type to its data dictionary name, where all timestamps are timezone-naive."""
    return data_type.removesuffix("_ntz")


def _cast_can_fail(source_type: str, target_type: str) -> bool:
    if source_type in _TYPE_WIDENING_ORDER and target_type in _TYPE_WIDENING_ORDER:
        return _TYPE_WIDENING_ORDER.index(source_type) > _TYPE_WIDENING_ORDER.index(
            target_type
        )
    return source_type != target_type


def _round_trip_predicate(name: str, source_type: str, target_type: str) -> str:
    return f"(try_cast(try_cast({quoted(name)} AS {target_type}) AS {source_type}) <=> {quoted(name)})"
