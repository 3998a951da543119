"""Registry of streaming jobs that can be started by name for a configured dataset."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterlake.plans.lake import Lake
from meterlake.registry import Registry
from meterlake.sources.feeds import ZONES_TABLE
from meterlake.streaming import closing, jobs, matching


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for running a streaming job in a lake.

    ``job`` takes the source stream, then a live table for each name in ``tables``, then a DataFrame
    for each name in ``lookups``. If ``cleans`` is true, it also receives the dataset's ``rule``.
    """

    job: Callable[..., DataStreamWriter]
    tables: tuple[str, ...]
    lookups: tuple[str, ...] = ()
    cleans: bool = True

    def build(self, lake: Lake, dataset: str, arrivals: DataFrame) -> DataStreamWriter:
        """Build an unstarted stream writer that updates the dataset's live tables."""
        tables = [lake.live(dataset, name) for name in self.tables]
        rule_kwargs = (
            {"rule": lake.rule(lake.dataset(dataset).rule_name)} if self.cleans else {}
        )
        return self.job(
            arrivals, *tables, *map(lake.lookup, self.lookups), **rule_kwargs
        )


STREAMS: Registry[StreamConfig] = Registry(
    "stream",
    {
        "bronze": StreamConfig(jobs.ingest, ("bronze",), cleans=False),
        "silver": StreamConfig(jobs.clean, ("silver",)),
        "monthly_revenue": StreamConfig(
            jobs.track_monthly_revenue, ("monthly_revenue",)
        ),
        "hourly_passengers": StreamConfig(
            jobs.track_hourly_passengers, ("hourly_passengers",)
        ),
        "rejections": StreamConfig(jobs.watch_rejections, ("rejections",)),
        "closed_hours": StreamConfig(
            closing.close_hours, ("closed_hours", "open_hours", "set_aside")
        ),
        # Requires the columns retained by the yellow_taxi_detailed rule.
        "borough_demand": StreamConfig(
            jobs.track_borough_demand, ("borough_demand",), (ZONES_TABLE,)
        ),
        # These jobs consume raw street-taxi rows.
        "first_copies": StreamConfig(
            matching.drop_repeats, ("first_copies",), cleans=False
        ),
        "refunds": StreamConfig(
            matching.report_refunds, ("refunds", "refund_ledger"), cleans=False
        ),
        "newest_delivery": StreamConfig(
            jobs.track_newest_delivery, ("newest_delivery",), cleans=False
        ),
    },
)
