"""Schema audits: drift from the declared schema, lossy casts, and type inference."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    rint,
    struct,
    when,
)

from meterlake.functions.sql import literal, named, quoted
from meterlake.functions.text import parse_text
from meterlake.operators.schema import (
    FLOATING_TYPES,
    INTEGRAL_TYPES,
    try_cast_column,
    to_data_dictionary_type,
    lower_names,
    union_by_name,
)
from meterlake.profiling.columns import filled_counts
from meterlake.schemas import Columns

_CAST_OUTCOMES = ("null_values", "failing_values", "truncated_values", "exact_values")

# Candidate types for string columns, narrowest first.
_TYPE_CANDIDATES = ("bigint", "double", "timestamp_ntz")


def build_drift_report(
    source_tables: Mapping[str, DataFrame], declared_df: DataFrame
) -> DataFrame:
    """Report the schema drift status and populated row count of each actual or declared column.

    ``source_tables`` maps table names to DataFrames; the dataset name is the table name up to the
    first underscore. ``declared_df`` has one row per ``dataset_name`` and ``column_name``, with
    the ``data_type``.
    """
    actual_df = union_by_name(
        filled_counts(df).selectExpr(
            f"{literal(table_name)} AS source_table",
            "lower(column_name) AS column_name",
            "column_name AS found_name",
            "data_type AS found_type",
            "filled_rows",
        )
        for table_name, df in source_tables.items()
    )
    expected_df = (
        declared_df.withColumn("source_table", explode(lit(list(source_tables))))
        .filter("dataset_name = substring_index(source_table, '_', 1)")
        .selectExpr("source_table", "column_name", "data_type AS declared_type")
    )
    return actual_df.join(
        expected_df, ["source_table", "column_name"], "full"
    ).selectExpr(
        "source_table",
        "column_name",
        "found_name",
        "found_type",
        "declared_type",
        """CASE WHEN found_name IS NULL THEN 'missing'
                WHEN declared_type IS NULL THEN 'undeclared'
                WHEN found_type <> declared_type THEN 'type_differs'
                WHEN found_name <> column_name THEN 'case_differs'
                ELSE 'same' END AS status""",
        "coalesce(filled_rows, 0) AS filled_rows",
    )


def count_cast_losses(
    df: DataFrame, target_schema: Columns, by: Sequence[str]
) -> DataFrame:
    """Count the values that casting ``df`` to ``target_schema`` would lose or preserve.

    Returns one row per group and column whose type differs, counting the values that are null,
    would fail to cast, would be truncated, and would cast exactly.
    """
    df = lower_names(df)
    mismatched_types = {
        name: dtype
        for name, dtype in df.dtypes
        if target_schema.get(name, dtype) != dtype
    }
    count_structs = []
    for name, dtype in mismatched_types.items():
        value = col(quoted(name))
        cast_value = try_cast_column(name, dtype, target_schema[name])
        may_truncate = dtype in FLOATING_TYPES and target_schema[name] in INTEGRAL_TYPES
        is_truncated = value != rint(value) if may_truncate else lit(False)
        outcome = (
            when(value.isNull(), 0)
            .when(cast_value.isNull(), 1)
            .when(is_truncated, 2)
            .otherwise(3)
        )
        counts = (
            count_if(outcome == i).alias(label)
            for i, label in enumerate(_CAST_OUTCOMES)
        )
        count_structs.append(struct(lit(name).alias("column_name"), *counts))
    struct_fields = ", ".join(
        ["column_name: string", *(f"{label}: bigint" for label in _CAST_OUTCOMES)]
    )
    counts_array = (
        array(*count_structs).cast(f"array<struct<{struct_fields}>>").alias("tallies")
    )
    return df.groupBy(*by).agg(counts_array).select(*by, inline("tallies"))


def infer_column_types(df: DataFrame, min_percent: int = 95) -> DataFrame:
    """Suggest the type that parses the most values for each string column.

    Ties go to the narrowest type, and a type must parse at least ``min_percent`` of the populated
    values. ``filled_values`` counts values that are neither null nor blank, and
    ``unreadable_values`` counts how many of those fail to parse as the suggested type. A column
    with no qualifying type stays a string.
    """
    df = lower_names(df)
    string_columns = [
        quoted(name) for name, data_type in df.dtypes if data_type == "string"
    ]
    count_columns = {dtype: f"as_{dtype}" for dtype in _TYPE_CANDIDATES}
    counts_df = (
        df.unpivot([], string_columns, "column_name", "text")
        .groupBy("column_name")
        .agg(
            *named(filled_values="count_if(trim(text) <> '')"),
            *(
                count(parse_text("text", dtype)).alias(count_col)
                for dtype, count_col in count_columns.items()
            ),
        )
    )
    type_cases = []
    loss_cases = []
    max_parsed = f"greatest(1, {', '.join(count_columns.values())})"
    for dtype, count_col in count_columns.items():
        is_best_type = f"{count_col} = {max_parsed} AND {count_col} * 100 >= filled_values * {min_percent}"
        type_cases.append(
            f"WHEN {is_best_type} THEN {literal(to_data_dictionary_type(dtype))}"
        )
        loss_cases.append(f"WHEN {is_best_type} THEN filled_values - {count_col}")
    return counts_df.selectExpr(
        "column_name",
        f"CASE {' '.join(type_cases)} ELSE 'string' END AS suggested_type",
        "filled_values",
        f"CASE {' '.join(loss_cases)} ELSE 0 END AS unreadable_values",
    )
