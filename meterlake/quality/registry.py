"""Registry of audits that a config can reference by name. Each is a mart over uncleaned bronze."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from meterlake.marts.mart import Mart
from meterlake.models import anomalies, fares
from meterlake.profiling import columns
from meterlake.quality import amounts, checks, checksums, completeness, refunds
from meterlake.registry import Registry
from meterlake.schemas import MONTH_KEYS, REPORTING_PERIOD, Period


def _build_check_audit(report_fn: Callable[..., DataFrame], **options) -> Mart:
    """Build an audit that runs ``report_fn`` with the thirteen checks for the reporting period."""

    def build(trips: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
        return report_fn(trips, checks=checks.build_checks(period), **options)

    return Mart(build, takes_period=True)


AUDITS: Registry[Mart] = Registry(
    "audit",
    {
        "filled_columns": Mart(partial(columns.filled_counts, by=MONTH_KEYS)),
        "missing_patterns": Mart(partial(columns.missing_patterns, by=MONTH_KEYS)),
        "checksums": Mart(checksums.column_checksums),
        # The remaining audits require the yellow taxi columns.
        "violations": _build_check_audit(
            checks.violation_counts, by=[*MONTH_KEYS, "vendorid"]
        ),
        "faulty_trips": _build_check_audit(checks.with_faults),
        "check_overlap": _build_check_audit(checks.check_overlap, by=MONTH_KEYS),
        "amount_gaps": Mart(
            partial(amounts.gap_breakdown, by=[*MONTH_KEYS, "vendorid"])
        ),
        "refunds": Mart.of_days(refunds.restated_days, refunds.restated_months),
        "reporting_gaps": Mart.across_months(
            completeness.reporting_gaps,
            summarize=completeness.vendor_hours,
            takes_period=True,
        ),
        "daily_volume": Mart.across_months(
            completeness.daily_volume,
            summarize=completeness.vendor_hours,
            takes_period=True,
        ),
        "fare_outliers": Mart.across_months(fares.fare_outliers),
        "anomaly_scores": Mart.across_months(anomalies.score_trips, takes_period=True),
    },
)
