"""Column expressions for parsing strings into typed values."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate, trim

from meterlake.functions.sql import literal

# Accepted formats for each type. Spark's casts alone would also accept '1e3', '12d' or a bare
# year, all of which indicate corrupt data in a trip file.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?|(?i:nan)"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
PATTERNS_BY_TYPE = {
    "tinyint": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "float": _NUMBER_PATTERN,
    "double": _NUMBER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp": _TIMESTAMP_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def parse_text(text_col: str, data_type: str) -> Column:
    """Trim a string column and cast it to ``data_type``, returning null for malformed values."""
    cast_expr = f"try_cast(trim({text_col}) AS {data_type})"
    if data_type not in PATTERNS_BY_TYPE:
        return expr(cast_expr)
    pattern = literal(rf"\A *({PATTERNS_BY_TYPE[data_type]}) *\z")
    return expr(f"IF({text_col} RLIKE {pattern}, {cast_expr}, NULL)")


def normalize_code(text_col: str) -> Column:
    """Trim a code and uppercase its ASCII letters, leaving other characters unchanged."""
    return translate(trim(text_col), string.ascii_lowercase, string.ascii_uppercase)
