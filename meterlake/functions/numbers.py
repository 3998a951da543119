"""Column expressions for floating-point values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

BUCKETS_PER_DOUBLING = 256
# Every non-zero finite double lies between 2 ** -EXPONENT_LIMIT and 2 ** EXPONENT_LIMIT.
EXPONENT_LIMIT = 1075


def is_finite(value_col: str) -> Column:
    """Return whether the value is neither NaN nor infinite, preserving nulls."""
    return expr(f"abs({value_col}) < DOUBLE('inf')")


def cents(amount_col: str) -> Column:
    """Convert a finite dollar amount to integer cents, rounding half away from zero.

    Only amounts close to a half-cent boundary use the slower decimal arithmetic.
    """
    return expr(
        f"""IF(abs({amount_col} * 100 - rint({amount_col} * 100)) < 0.49D,
               BIGINT(rint({amount_col} * 100)), BIGINT(rint(round({amount_col}, 2) * 100)))"""
    )


def log_bucket(value_col: str) -> Column:
    """Map a value to a monotonically non-decreasing log-scale bucket index.

    Each bucket is 0.3% wide. About a million cover all doubles, so no data scan is needed to
    choose the boundaries. NaN shares the last bucket with infinity.
    """
    return expr(
        f"""IF({value_col} < 0, -1, 1) * IF({value_col} = 0, 0, floor({BUCKETS_PER_DOUBLING} *
               (least(log2(abs({value_col})), {EXPONENT_LIMIT}) + {EXPONENT_LIMIT})))"""
    )
