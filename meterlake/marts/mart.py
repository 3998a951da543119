"""Mart definition: how a run builds and refreshes a table derived from stored trips."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from meterlake.schemas import Period


@dataclass(frozen=True)
class Mart:
    """Build specification for a derived table.

    Attributes:
        build: takes the trips, followed by one DataFrame for each table named in ``lookups``.
        by_month: whether each row depends on a single file month, so a run overwrites only the
            months it processes. Otherwise the whole mart is overwritten.
        summarize: pre-aggregates trips to a few rows per file month, which ``build`` receives
            instead of the trips. A run persists these rows so that it reads only changed months.
        per_day: like ``summarize``, but aggregates per ``trip_date`` over trips from any file that
            start or end on that day. A run recomputes only the days affected by its months.
        takes_period: whether ``build`` accepts the lake's reporting period as ``period``.
    """

    build: Callable[..., DataFrame]
    lookups: tuple[str, ...] = ()
    by_month: bool = True
    summarize: Callable[[DataFrame], DataFrame] | None = None
    per_day: Callable[[DataFrame], DataFrame] | None = None
    takes_period: bool = False

    @classmethod
    def across_months(cls, build: Callable[..., DataFrame], **options) -> "Mart":
        return cls(build, by_month=False, **options)

    @classmethod
    def of_days(
        cls,
        per_day: Callable[[DataFrame], DataFrame],
        build: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "Mart":
        return cls(build, by_month=False, per_day=per_day)

    def __call__(self, trips: DataFrame, *lookups: DataFrame) -> DataFrame:
        """Build the mart from ``trips`` without persisting intermediate aggregates."""
        pre_aggregate = self.summarize or self.per_day
        return self.build(pre_aggregate(trips) if pre_aggregate else trips, *lookups)

    def for_period(self, period: Period) -> "Mart":
        """Return this mart configured for the given reporting period."""
        if not self.takes_period:
            return self
        return replace(self, build=partial(self.build, period=period))
