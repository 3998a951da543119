"""Time-zone-independent arithmetic on wall-clock timestamps.

``date_trunc`` and ``timestampdiff`` interpret a ``timestamp_ntz`` in the session time zone, which
shifts timestamps that fall in a DST gap. These functions return the same result in any time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400
SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800

_MONTH_LABELS = ", ".join(f"'{month:02d}'" for month in range(1, 13))


def to_epoch_seconds(time_col: str) -> Column:
    """Convert a timestamp to Unix epoch seconds, dropping fractional seconds."""
    # unix_timestamp is cheaper, but it rounds pre-1970 timestamps up instead of down.
    return expr(
        f"""IF({time_col} >= TIMESTAMP_NTZ '1970-01-01', unix_timestamp({time_col}),
               BIGINT({time_col} - TIMESTAMP_NTZ '0001-01-01') - {SECONDS_FROM_YEAR_ONE_TO_1970})"""
    )


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(DATE({time_col}) AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour({time_col})"
    )


def is_weekend(time_col: str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return expr(f"weekday({time_col}) >= 5")


def format_year(time_col: str) -> Column:
    """Format the year of a date or timestamp as a four-digit string."""
    return expr(
        f"IF(year({time_col}) >= 1000, STRING(year({time_col})), lpad(year({time_col}), 4, '0'))"
    )


def month_partition_columns(time_col: str) -> dict[str, Column]:
    """The partition columns ``ano`` and ``mes`` for a date or time; null for null.

    They are computed for every row, so they do without the far slower ``date_format``.
    """
    month = expr(f"get(array({_MONTH_LABELS}), month({time_col}) - 1)")
    return {"ano": format_year(time_col), "mes": month}


def partition_month_start() -> Column:
    """Return the first day of the month given by the ``ano`` and ``mes`` partition columns."""
    return expr("make_date(INT(ano), INT(mes), 1)")
