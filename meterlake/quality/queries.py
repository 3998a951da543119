"""Data quality reports on a directory of published tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.schema import lower_names
from meterlake.quality import (
    amounts,
    checks,
    completeness,
    deliveries,
    layouts,
    refunds,
)
from meterlake.quality.rules import DETAILED_RULE, STANDARD_RULE, STRICT_RULE
from meterlake.schemas import DROPOFF, MONTH_KEYS, PICKUP, YELLOW_COLUMNS
from meterlake.sources.feeds import (
    CURRENT_FEED,
    DELIVERY_COLUMNS,
    EARLY_FEED,
    RESENT_FEED,
    TEXT_FEED,
    TRIP_TABLES,
    Feeds,
    by_month,
    filter_by_months,
    list_feed_months,
    filter_latest_deliveries,
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips that fail each of the thirteen quality checks.

    Returns one row per check, including those with no violations. Start here when reviewing a new
    delivery.
    """
    return checks.violation_counts(Feeds(spark, data_dir).yellow()).drop("share")


def quality_by_month_and_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each check by file month and meter vendor, to trace their source.

    ``share`` is relative to the vendor's rows in that month, so vendors of any size are comparable.
    """
    return checks.violation_counts(
        by_month(Feeds(spark, data_dir).yellow()), [*MONTH_KEYS, "vendorid"]
    )


def quality_check_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by their exact set of failed checks, to show which violations co-occur.

    Each trip is counted once; trips that pass every check are grouped under ``none``.
    """
    return checks.check_overlap(Feeds(spark, data_dir).yellow())


def violation_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five failing trips for each check that is reviewed manually.

    Example rows help diagnose violations that counts alone can't explain. Sampling is deterministic.
    """
    return checks.violation_samples(Feeds(spark, data_dir).yellow())


def faulty_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failing trip's full record and failed check names, to send to its vendor."""
    return checks.with_faults(by_month(Feeds(spark, data_dir).yellow()))


def governance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cleaned trips that still have an invalid code, distance, speed or total.

    The cleaning rules don't cover these checks, so such trips reach silver. Returns one row per
    trip, with a flag for each violation.
    """
    trips = DETAILED_RULE(by_month(Feeds(spark, data_dir).yellow()))
    output_columns = [*MONTH_KEYS, "vendorid", PICKUP, DROPOFF, "total_amount"]
    return checks.find_violations(trips, output_columns, checks.GOVERNANCE_CHECKS)


def cleaning_impact_on_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly averages under no cleaning, the standard rule and the strict rule.

    Returns three rows per file month, showing how sensitive the published results are to the rule.
    """
    predicates = {
        "none": "true",
        "standard": STANDARD_RULE.accepts,
        "strict": STRICT_RULE.accepts,
    }
    return amounts.cleaning_impact(
        by_month(Feeds(spark, data_dir).yellow()), predicates
    )


def amount_gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down discrepancies between trip totals and the sum of their fare components.

    Returns one row per vendor and likely cause, with the trip count and signed difference in cents.
    """
    return amounts.gap_breakdown(Feeds(spark, data_dir).yellow())


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of refunds, which silver overstates by keeping refunded charges.

    Returns one row per pickup month and vendor. A reversal cancels one charge with the same journey
    key and the opposite amount.
    """
    return refunds.restated_revenue(Feeds(spark, data_dir).located_yellow())


def settled_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clean trip counts and revenue per file month, excluding duplicate and refunded trips."""
    return refunds.compute_settled_revenue(Feeds(spark, data_dir).yellow())


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip records within or across files.

    No layer deduplicates them. Returns one row per set of records that match on all 19 columns,
    with the number of copies.
    """
    feed_df = Feeds(spark, data_dir).located_yellow()
    return deliveries.repeated_records(feed_df, list(YELLOW_COLUMNS))


def resent_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each month's latest republished file against the original delivery.

    Trips have no ID, so the diff compares occurrence counts of whole records. A corrected trip
    yields two rows: one removed and one added.
    """
    feeds = Feeds(spark, data_dir)
    original_df = feeds.yellow(CURRENT_FEED)
    resent_df = feeds.yellow(RESENT_FEED)
    common_columns = [
        name
        for name in YELLOW_COLUMNS
        if name in original_df.columns and name in resent_df.columns
    ]
    return deliveries.diff_records(
        by_month(filter_by_months(original_df, list_feed_months(resent_df))),
        by_month(filter_latest_deliveries(resent_df)),
        [*MONTH_KEYS, *common_columns],
    )


def resent_month_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removed, added and corrected journeys per republished month, with the changed columns."""
    return deliveries.summarize_corrections(resent_month_diff(spark, data_dir))


def pickup_month_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each monthly file comes from trips picked up in other months.

    The monthly marts assign such trips to the file month. ``months_late`` is negative for pickups
    after that month.
    """
    return deliveries.lateness(STANDARD_RULE(by_month(Feeds(spark, data_dir).yellow())))


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour in each vendor's pickups, which may indicate missing data.

    Returns one row per gap between consecutive pickups in the reporting period, across all files.
    """
    return completeness.reporting_gaps(_vendor_hours(spark, data_dir))


def vendor_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's daily trip count with its weekday baseline to detect incomplete days."""
    return completeness.daily_volume(_vendor_hours(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip table's schema with the ``declared_columns`` table.

    A column's status is ``missing``, ``undeclared``, ``type_differs``, ``case_differs`` or
    ``same``. ``filled_rows`` is the number of values affected.
    """
    *dfs, declared_df = Feeds(spark, data_dir).read_each(
        [*TRIP_TABLES, "declared_columns"]
    )
    source_tables = {
        name: df.drop(*DELIVERY_COLUMNS) for name, df in zip(TRIP_TABLES, dfs)
    }
    return layouts.build_drift_report(source_tables, declared_df)


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the data loss from casting the legacy feed to the current bronze schema.

    Run this before such a load. Returns one row per month and column whose type differs.
    """
    early_df, current_df = Feeds(spark, data_dir).read_each([EARLY_FEED, CURRENT_FEED])
    return layouts.count_cast_losses(
        by_month(early_df), dict(lower_names(current_df).dtypes), MONTH_KEYS
    )


def infer_text_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for an all-string file by scanning all of its values."""
    return layouts.infer_column_types(Feeds(spark, data_dir).read(TEXT_FEED))


def _vendor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return completeness.vendor_hours(by_month(Feeds(spark, data_dir).yellow()))
