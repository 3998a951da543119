"""Profiling report for assessing a new range of months and choosing its cleaning rule."""

from pyspark.sql import DataFrame

from meterlake.functions.sql import named
from meterlake.profiling import columns
from meterlake.quality import checks
from meterlake.schemas import PICKUP, REPORTING_PERIOD, Period
from meterlake.session import create_small_dataframe


def extent(trips: DataFrame) -> DataFrame:
    """Return the row count, column count and pickup time range, including outliers."""
    return trips.agg(
        *named(
            row_count="count(*)",
            column_count=str(len(trips.columns)),
            first_pickup=f"min({PICKUP})",
            last_pickup=f"max({PICKUP})",
        )
    )


def build_full_profile(
    trips: DataFrame, period: Period = REPORTING_PERIOD
) -> dict[str, DataFrame]:
    """Build all profile sections, keyed by name, for raw trips expected to fall in ``period``."""
    all_checks = checks.build_checks(period)
    review_checks = {name: all_checks[name] for name in checks.MANUAL_REVIEW_CHECKS}
    return {
        "extent": extent(trips),
        "schema": create_small_dataframe(
            trips.sparkSession, trips.dtypes, "name string, data_type string"
        ),
        "missing_values": columns.missing_values(trips),
        "summary": columns.summary(trips),
        "violations": checks.violation_counts(trips, checks=all_checks),
        "samples": checks.violation_samples(trips, checks=review_checks),
    }
